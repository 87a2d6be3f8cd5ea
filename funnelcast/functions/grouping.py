"""Per-key aggregation that keeps text minima on hash aggregation.

Spark's hash aggregate holds only fixed-width buffers.  One ``min`` over a
text column (a user's smallest device, say) turns the whole aggregate into a
sort aggregate, which sorts every input row before the map-side step.  Over
an event log that is a sort of the full log per query.

Text columns are fine as grouping keys, though.  :func:`group_with_text_minima`
first groups by the key *and* the text columns, computing the other
aggregates there (hash aggregation, partial per map task), which leaves one
row per distinct combination (a few per key).  A second aggregation over
those rows takes the text minima and merges the partial results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

# An aggregate output: its name, the aggregate over input rows, and how two
# partial results of it combine (F.min, F.max or F.sum, applied to the name).
Part = tuple[str, Column, Callable[[str], Column]]


def group_with_text_minima(df: DataFrame, key: str, texts: Sequence[str], parts: Sequence[Part]) -> DataFrame:
    """``df.groupBy(key)``: the smallest value of each column in ``texts``, then ``parts``."""
    if not texts:
        return df.groupBy(key).agg(*[agg.alias(name) for name, agg, _ in parts])
    combos = df.groupBy(key, *texts).agg(*[agg.alias(name) for name, agg, _ in parts])
    # min_by(t, t) is min(t).  Spelled plain, Catalyst would drop the first
    # level whenever only the minima are used (a distinct under aggregates
    # that ignore duplicates), and the sort over input rows would return.
    return combos.groupBy(key).agg(
        *[F.min_by(t, t).alias(t) for t in texts],
        *[merge(name).alias(name) for name, _, merge in parts],
    )


def quantile_from_counts(value: str, cum: str, total: str, part: WindowSpec, q: float) -> Column:
    """Exact ``q`` quantile of a group whose distinct values carry running counts.

    Over rows of one group ordered by ``value``, ``cum`` is the number of
    values up to and including this row and ``total`` the group's count.  The
    result is the one Spark's ``percentile`` gives: position ``(total - 1) * q``,
    linearly interpolated between the values at its floor and ceiling ranks.
    """
    pos = (F.col(total) - 1).cast("double") * F.lit(q)
    lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
    v_lo = F.min(F.when(F.col(cum) > lo_rank, F.col(value))).over(part)
    v_hi = F.min(F.when(F.col(cum) > hi_rank, F.col(value))).over(part)
    interpolated = (hi_rank - pos) * v_lo + (pos - lo_rank) * v_hi
    return F.when((lo_rank == hi_rank) | (v_lo == v_hi), v_lo.cast("double")).otherwise(interpolated)
