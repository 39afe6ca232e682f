"""Mixing sources to target weights.

Documents are added up by membership pattern, the set of sources that hold them. Token
capacity flows from the source quotas through the patterns at least cost, where each
further repetition of a document costs more than the one before. The driver solves this
small network. When there are many patterns, it solves it for sources that overlap only: any
other source has one pattern, which takes the source's whole quota. The documents themselves are then chosen by a seeded hash, with one cutoff
for each pattern, so that no list of documents is ever sorted or collected as a whole.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlestat.llm.workspace import stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
REPEATS = 2
SEED = 17
MAX_PATTERNS = 20_000
_NO_SOURCE = "~"  # sorts after every name, which all begin with "="
_BUCKET_BITS = 16
_PLAN = "pattern array<string>, source_size long, target double, full int, extra long"


def source_targets(sizes: dict[str, int], weights=WEIGHTS, share: float = SHARE,
                   most: float = REPEATS) -> dict[str, float]:
    """Split ``share`` times all tokens by weight, at most ``most`` times a source's size.

    Weights repeat over the sources in the order of their names. What a full source cannot
    take is shared among the others by weight until none is above its limit.
    """
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes))}
    left, open_sources, targets = share * sum(sizes.values()), set(sizes), {}
    while open_sources:
        total = sum(weight[s] for s in sorted(open_sources))
        full = {s for s in open_sources if left * weight[s] / total > most * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in sorted(full))
        open_sources -= full
    return targets


def route_tokens(patterns: dict[tuple[str, ...], int], targets: dict[str, float],
                 repeats: int = REPEATS) -> dict[tuple[str, ...], int]:
    """How many tokens each pattern gives, by minimum-cost flow.

    The ``k``-th use of a pattern's documents costs ``2 k - 1`` a token, so that repetition
    is spread before it is deepened.
    """
    start, end = "start", "end"
    edges: list[list] = []  # to, capacity left, cost; the reverse edge is next to it
    out = defaultdict(list)

    def connect(a, b, capacity, cost):
        for x, y, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(edges))
            edges.append([y, room, price])

    for source, target in sorted(targets.items()):
        connect(start, ("source", source), round(target), 0)
    uses = {}
    for pattern, size in sorted(patterns.items()):
        for source in pattern:
            connect(("source", source), pattern, repeats * size, 0)
        uses[pattern] = len(edges)
        for k in range(1, repeats + 1):
            connect(pattern, end, size, 2 * k - 1)
    while True:
        cost, came, queue = {start: 0}, {}, deque([start])
        while queue:
            node = queue.popleft()
            for e in out[node]:
                to, room, price = edges[e]
                if room and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], came[to] = cost[node] + price, e
                    queue.append(to)
        if end not in came:
            break
        path, node = [], end
        while node != start:
            path.append(came[node])
            node = edges[came[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    return {p: sum(edges[first + 2 * k + 1][1] for k in range(repeats))
            for p, first in uses.items()}


def _names(documents: DataFrame, source_col: str) -> Column:
    name = lambda s: F.coalesce(F.concat(F.lit("="), s.cast("string")), F.lit(_NO_SOURCE))
    if documents.schema[source_col].dataType.typeName() == "array":
        return F.array_sort(F.array_distinct(F.coalesce(
            F.transform(source_col, name), F.array(F.lit(_NO_SOURCE)))))
    return F.array(name(F.col(source_col)))


def _cutoffs(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """For each pattern, the seeded hash up to which documents are used once more.

    Sizes are added up in 65,536 hash ranges first; only the documents of the range in
    which the quota is reached are put in order.
    """
    bucket = F.shiftrightunsigned("chance", 63 - _BUCKET_BITS).alias("bucket")
    ranges = rows.groupBy("pattern", bucket).agg(F.sum("size").alias("size"))
    so_far = Window.partitionBy("pattern").orderBy("bucket")
    edge = (ranges.withColumn("upto", F.sum("size").over(so_far)).join(plan, "pattern")
            .where("upto - size < extra and extra <= upto")
            .select("pattern", "bucket", "extra", F.expr("upto - size").alias("before")))
    same = Window.partitionBy("pattern").orderBy("chance")
    near = (rows.withColumn("bucket", bucket).join(edge, ["pattern", "bucket"])
            .groupBy("pattern", "chance", "extra", "before").agg(F.sum("size").alias("size"))
            .withColumn("upto", F.col("before") + F.sum("size").over(same)))
    # The nearest cut may also lie before the first document of the range.
    choices = near.select("pattern", F.explode(F.array(
        F.struct(F.abs(F.expr("upto - extra")).alias("off"), F.col("chance").alias("cut")),
        F.struct(F.abs(F.expr("upto - size - extra")).alias("off"),
                 F.expr("chance - 1").alias("cut")))).alias("choice"))
    return choices.groupBy("pattern").agg(F.min("choice")["cut"].alias("cut"))


def _many_targets(sizes: DataFrame, weights, share: float, most: int) -> DataFrame:
    """:func:`source_targets` for a table ``(source, size)``, as ``(source, size, target)``.

    The driver sees one row for each weight and round, and one for each sorted partition.
    """
    spark = sizes.sparkSession
    place = F.monotonically_increasing_id()  # the partition, then 33 bits for the row in it
    ordered = stored(sizes.orderBy("source").select("source", "size", place.alias("place")),
                     "sorted-sources").withColumn("part", F.shiftright("place", 33))
    before, starts = 0, []
    for part, count in sorted(ordered.groupBy("part").count().collect()):
        starts.append((part, before))
        before += count
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    by_weight = F.array(*(F.lit(float(w)) for w in weights))
    ranked = stored(
        ordered.join(F.broadcast(spark.createDataFrame(starts, "part long, before long")), "part")
        .withColumn("weight", F.get(by_weight, (rank % len(weights)).cast("int")))
        .select("source", "size", "weight",
                F.try_divide(most * F.col("size"), F.col("weight")).alias("limit")),
        "weighted-sources")
    # A source is full when the level, words for each unit of weight, exceeds its limit.
    total, level, n_full = ranked.agg(F.sum("size")).first()[0], 0.0, -1
    while True:
        full = F.col("limit") < level
        sums = sorted(ranked.groupBy("weight").agg(
            F.count_if(full), F.count_if(~full),
            F.coalesce(F.sum(F.when(full, F.col("size"))), F.lit(0))).collect())
        now, open_weight = sum(x[1] for x in sums), sum(x[0] * x[2] for x in sums)
        if now == n_full or not open_weight:
            break
        n_full, level = now, (share * total - most * sum(x[3] for x in sums)) / open_weight
    return ranked.select("source", "size", F.when(F.col("limit") < level, most * F.col("size"))
                         .otherwise(level * F.col("weight")).cast("double").alias("target"))


def _plan_of_many(patterns: DataFrame, weights, share: float, repeats: int) -> DataFrame:
    """The use of each pattern in ``patterns (pattern, n)``, however many sources there are."""
    member = patterns.select("pattern", "n", F.explode("pattern").alias("source"))
    sources = stored(member.groupBy("source").agg(
        F.sum("n").alias("size"), F.max(F.size("pattern") > 1).alias("overlaps")), "source-sizes")
    targets = _many_targets(sources.select("source", "size"), weights, share, repeats)
    known = stored(member.join(targets, "source").join(sources.select("source", "overlaps"), "source"),
                   "source-targets")
    shared = known.where("overlaps").groupBy("pattern").agg(
        F.first("n"), F.collect_list(F.struct("source", "size", "target")))
    found = shared.limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"over {MAX_PATTERNS} different sets of overlapping sources")
    quotas = route_tokens({tuple(p): n for p, n, _ in found},
                          {s.source: s.target for *_, own in found for s in own}, repeats)
    routed = patterns.sparkSession.createDataFrame(
        [(p, sum(s["size"] for s in own), float(sum(s.target for s in own)),
          quotas[tuple(p)] // n if n else 0, quotas[tuple(p)] % n if n else 0)
         for p, n, own in found], _PLAN)
    quota = F.least(F.rint("target").cast("long"), repeats * F.col("n"))
    alone = known.where("not overlaps").withColumn("quota", quota).selectExpr(
        "pattern", "size source_size", "target", "cast(if(n = 0, 0, quota div n) as int) full",
        "if(n = 0, 0, quota % n) extra")
    return stored(alone.unionAll(routed), "pattern-plan")


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights=WEIGHTS, share: float = SHARE,
                repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """How often the mix uses each row of ``documents``.

    Returns ``id_col``, ``size`` (words), ``source_size`` and ``target`` (of the row's
    source, or added up over its sources when ``source_col`` is an array), ``copies``,
    ``taken`` (``copies * size``) and ``row_key``, a hash of id and text.

    A null source is a source of its own, the last one. Null and empty texts have size 0.
    Rows that share an id are used equally often within a source. Reruns choose alike.
    Any number of sources is mixed. Only more than 20,000 different sets among sources that
    overlap with others raise an error, since the driver holds one number for each.
    """
    rows = stored(documents.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_key"),
        _names(documents, source_col).alias("pattern"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1).alias("chance")), "sizes")
    found = stored(rows.groupBy("pattern").agg(F.sum("size").alias("n")), "pattern-sizes")
    if found.limit(MAX_PATTERNS + 1).count() > MAX_PATTERNS:
        plan = _plan_of_many(found, weights, share, repeats)
    else:
        patterns = {tuple(p): n for p, n in found.collect()}
        sizes: dict[str, int] = defaultdict(int)
        for pattern, n in patterns.items():
            for source in pattern:
                sizes[source] += n
        targets = source_targets(sizes, weights, share, repeats)
        quotas = route_tokens(patterns, targets, repeats)
        plan = rows.sparkSession.createDataFrame(
            [(list(p), sum(sizes[s] for s in p), float(sum(targets[s] for s in p)),
              quotas[p] // n if n else 0, quotas[p] % n if n else 0)
             for p, n in patterns.items()], _PLAN)
    cuts = stored(_cutoffs(rows, plan.where("extra > 0")), "mix-cutoffs")
    plan = stored(plan.join(cuts, "pattern", "left").drop("extra"), "mix-plan")
    copies = F.col("full") + F.coalesce((F.col("chance") <= F.col("cut")).cast("int"), F.lit(0))
    return rows.join(plan, "pattern").select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"), "row_key")
