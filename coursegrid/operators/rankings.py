"""Top-k with ties per group, without sending a whole group to one task.

``rank`` is 1 plus the number of rows of the group with a strictly better value. A plain
``rank()`` window over the group would sort every row of a group in one task. Instead rows are
first ranked inside ``salts`` hash slices of each group, and only rows within the top ``k`` of
their slice go on to the exact rank over the group.

This is exact: every row whose rank over the group is at most ``k`` is within the top ``k`` of
its slice, and every row strictly better than such a row is too, so counting among the
candidates gives the true rank of every row that is returned; a candidate outside the group's top
``k`` still sees at least ``k`` strictly better candidates and is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    k: int,
    salt_by: Sequence[str],
    descending: bool = True,
    salts: int = 64,
) -> DataFrame:
    """Rows of ``df`` with ``rank`` at most ``k`` within ``group``; adds ``rank`` (int).

    ``salt_by`` names columns that spread a group's rows over ``salts`` slices (for example the
    row's own key). Ties share a rank, so a group can return more than ``k`` rows.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    slice_col = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salts))
    sliced = df.withColumn("_slice", slice_col)
    local = Window.partitionBy(*group, "_slice").orderBy(order)
    candidates = sliced.withColumn("_local", F.rank().over(local)).filter(F.col("_local") <= k)
    final = Window.partitionBy(*group).orderBy(order)
    ranked = candidates.withColumn("rank", F.rank().over(final).cast("int"))
    return ranked.filter(F.col("rank") <= k).drop("_slice", "_local")
