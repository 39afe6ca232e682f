"""The sets that have most in common with each set, without writing down all pairs.

Two owners meet when their sets share a member, and the pairs that meet are far more than the
sets. The owners are therefore dealt into groups. Each group meets all sets once, in one pass, in
which shared members are counted for a few sets at a time and only the best matches so far are
kept. What is moved is the sets, once for each group, and never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups of owners, more only where a group would hold more members than this.
GROUPS = 24
GROUP_MEMBERS = 20_000_000
# A small table is dealt into groups of so many members.
FEW_MEMBERS = 100_000
# Shared members that are counted at once. The first steps are smaller: once every owner has some
# matches, most others are seen to be worse and need no ranking.
STEP = 4_000_000
FIRST_STEP = 100_000

# Takes the shared members of pairs and the traits of both owners; gives what pairs are ranked by,
# first and second, greatest first.
Measure = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of all lists, null ones empty, and their values in one array."""
    return (column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64),
            column.flatten().to_numpy(zero_copy_only=False))


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for every start, as many as its length."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class _Group:
    """The owners of one group and the best matches found for them so far."""

    def __init__(self, own: pa.Table, k: int, measure: Measure):
        self.k, self.measure, self.step = k, measure, min(STEP, FIRST_STEP)
        self.owner, self.trait = own["owner"].to_numpy(), own["trait"].to_numpy()
        lengths, members = _lists(own["members"].combine_chunks())
        row = np.repeat(np.arange(len(self.owner)), lengths)
        self.row = row[np.argsort(members, kind="stable")]
        self.start = np.concatenate([[0], np.cumsum(np.bincount(members))])
        lengths, barred = _lists(own["barred"].combine_chunks())
        self.barred = np.sort((np.repeat(np.arange(len(self.owner)), lengths) << 32) | barred)
        # row, first and second measure, other owner
        self.best = [np.empty(0, t) for t in (np.int64, np.float64, np.int64, np.int64)]
        self.waiting, self.n_waiting = [], 0
        # What a match must reach to be among the best.
        self.last = [np.full(len(self.owner), v, t)
                     for v, t in ((-np.inf, np.float64), (0, np.int64), (0, np.int64))]

    def meet(self, sets: pa.RecordBatch) -> None:
        owner, trait = sets["owner"].to_numpy(), sets["trait"].to_numpy()
        lengths, members = _lists(sets["members"])
        column = np.repeat(np.arange(len(owner)), lengths)
        known = members < len(self.start) - 1
        column, members = column[known], members[known]
        starts = self.start[members]
        shared = self.start[members + 1] - starts
        total = np.concatenate([[0], np.cumsum(np.bincount(column, shared, len(owner)).astype(np.int64))])
        begins = np.searchsorted(column, np.arange(len(owner) + 1))
        at = 0
        while at < len(owner):
            # As many sets as fit one step, at least one.
            to = max(at + 1, int(np.searchsorted(total, total[at] + self.step, "right")) - 1)
            part = slice(begins[at], begins[to])
            if total[to] > total[at]:
                self._count(self.row[_spread(starts[part], shared[part])],
                            np.repeat(column[part] - at, shared[part]), owner[at:to], trait[at:to])
                self.step = min(STEP, 2 * self.step)
            at = to

    def _count(self, row: np.ndarray, column: np.ndarray, owner: np.ndarray, trait: np.ndarray) -> None:
        width = len(owner)
        key = row * width + column
        if len(self.owner) * width <= 4 * len(key):
            counts = np.bincount(key)
            key = np.flatnonzero(counts)
            shared = counts[key]
        else:
            key.sort()
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            shared = np.diff(np.append(first, len(key)))
            key = key[first]
        row, column = np.divmod(key, width)
        value, second = self.measure(shared, self.trait[row], trait[column])
        other = owner[column].astype(np.int64)
        least, least_second, greatest_other = (x[row] for x in self.last)
        good = (value > least) | ((value == least) & (
            (second > least_second) | ((second == least_second) & (other < greatest_other))))
        good &= self.owner[row] != other
        found = [x[good] for x in (row, value, second, other)]
        if len(self.barred):
            pair = (found[0] << 32) | found[3]
            place = np.minimum(np.searchsorted(self.barred, pair), len(self.barred) - 1)
            found = [x[self.barred[place] != pair] for x in found]
        self.waiting.append(found)
        self.n_waiting += len(found[0])
        if self.n_waiting > max(self.step // 10, len(self.best[0])):
            self.rank()

    def rank(self) -> np.ndarray:
        """Keep the best matches of each row; gives their ranks."""
        row, value, second, other = (np.concatenate(x) for x in zip(self.best, *self.waiting))
        order = np.lexsort((other, -second, -value, row))
        sizes = np.bincount(row, minlength=len(self.owner))
        rank = _spread(np.ones(len(sizes), np.int64), sizes)
        order, rank = order[rank <= self.k], rank[rank <= self.k]
        self.best = [x[order] for x in (row, value, second, other)]
        self.waiting, self.n_waiting = [], 0
        full = rank == self.k
        for last, x in zip(self.last, self.best[1:]):
            last[self.best[0][full]] = x[full]
        return rank


def _matches(batches: Iterator[pa.RecordBatch], k: int, measure: Measure) -> Iterator[pa.RecordBatch]:
    """The best matches of one group, whose own sets come first."""
    own, group = [], None
    for batch in batches:
        n_own = batch["own"].true_count
        if n_own:
            own.append(batch.slice(0, n_own))
        if n_own < len(batch):
            group = group or _Group(pa.Table.from_batches(own), k, measure)
            group.meet(batch.slice(n_own))
    if group:
        rank = group.rank()
        row, value, second, other = group.best
        yield from pa.table({
            "owner": group.owner[row], "rank": rank.astype(np.int32), "other": other.astype(np.int32),
            "value": value, "second": second}).to_batches(100_000)


def best_matches(sets: DataFrame, k: int, measure: Measure) -> DataFrame:
    """``(owner, rank, other, value, second)``: the ``k`` best other owners for each owner.

    ``sets`` has a row ``(owner int, members array<int>, trait bigint, barred array<int>)`` for each
    owner. Only owners with a member in common match, and none in ``barred``. ``value`` and
    ``second`` are what ``measure`` gives; ties go to the smaller owner. ``sets`` is read twice.
    """
    n = sets.agg(F.sum(F.size("members"))).first()[0] or 0
    groups = max(min(GROUPS, 1 + n // FEW_MEMBERS), 1 + n // GROUP_MEMBERS)
    own = sets.select(F.pmod(F.xxhash64("owner"), F.lit(groups)).cast("int").alias("group"),
                      F.lit(True).alias("own"), "owner", "members", "trait", "barred")
    others = sets.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
                         F.lit(False).alias("own"), "owner", "members", "trait",
                         F.lit(None).cast("array<int>").alias("barred"))
    return (own.unionByName(others).repartitionById(groups, F.col("group"))
            .sortWithinPartitions(F.desc("own")).drop("group")
            .mapInArrow(lambda batches: _matches(batches, k, measure),
                        "owner int, rank int, other int, value double, second bigint"))
