"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key set that is replicated to every task; beyond it the join shuffles.
DEFAULT_BROADCAST_ROWS = 500_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast only when it has at most ``max_rows`` rows.

    The check runs one cheap job (it stops counting after ``max_rows + 1`` rows).  A
    larger side is returned unmarked, so the planner falls back to a shuffled join,
    which adaptive execution may still turn into a broadcast from measured sizes.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def semi_join(big: DataFrame, keys: DataFrame, on: str | list[str],
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` with a match in ``keys``; repeated keys never multiply a row.

    When the distinct keys fit the broadcast limit they are broadcast and ``big`` is not
    shuffled, however often each of them repeats.  Otherwise ``big`` is joined with the keys as they are, without a
    ``distinct``: a semi join ignores repeats, and with a plain shuffle on both sides
    adaptive execution can split the partition of a key that holds a large share of
    ``big`` (a hot business, say) across several tasks.
    """
    names = [on] if isinstance(on, str) else list(on)
    key_rows = keys.select(*names)
    distinct = key_rows.distinct()

    def fits(rows: DataFrame) -> bool:
        return rows.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows

    # Few raw rows prove few distinct ones without a shuffle.
    if fits(key_rows) or fits(distinct):
        joined = big.join(F.broadcast(distinct), names, "left_semi")
    else:
        joined = big.join(key_rows, names, "left_semi")
    return joined.select(*big.columns)
