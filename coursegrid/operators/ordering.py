"""Dense 1-based positions in a global sort, computed without funnelling a group into one task.

A ``row_number()`` window over a whole report would send every row of that report to one task.
Instead the rows are range-partitioned and sorted on ``(group, key)``, each row records its
partition and its place inside it, and a small table of per-partition counts turns those local
places into positions within the group. The sorted, tagged rows are checkpointed on the shared
folder so that the counts and the rows refer to the same materialized order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegrid import storage

_PART_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33

#: A key with more rows than this is spread over several tasks; the rows of any other are sorted in one.
LARGE_KEY = 200_000


def positions_within_groups(df: DataFrame, group: str, key: str, pos: str = "pos") -> DataFrame:
    """Adds ``pos``: the 1-based place of each row within its ``group`` in ascending ``key``
    order (string keys compare by their UTF-8 bytes). Tied keys take adjacent positions."""
    storage.ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(group, key)
        .sortWithinPartitions(group, key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _PART_BITS))
        .checkpoint()
    )
    # One row per (group, partition) that holds the group: at most partitions + groups rows,
    # because each range partition holds a contiguous run of groups.
    spans = tagged.groupBy(group, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    placed = tagged.join(F.broadcast(spans.select(group, "_part", "_first", "_offset")), [group, "_part"])
    return placed.withColumn(
        pos, F.col("_offset") + F.col("_local") - F.col("_first") + 1
    ).drop("_part", "_local", "_first", "_offset")


def scan_by_key(
    df: DataFrame,
    key: str,
    order: list[str],
    last_before: dict[str, str] | None = None,
    last_upto: dict[str, str] | None = None,
    running_sum: dict[str, str] | None = None,
    next_after: dict[str, str] | None = None,
) -> DataFrame:
    """Ordered scans within each ``key`` that stay balanced however many rows one key holds.

    Adds, per row and in ``order`` within its key:
    ``last_before[out] = col``: the last non-NULL ``col`` strictly before the row;
    ``last_upto[out] = col``: the same, up to and including the row;
    ``running_sum[out] = col``: the sum of ``col`` up to and including the row;
    ``next_after[out] = col``: the first non-NULL ``col`` strictly after the row.

    A window over ``key`` would sort all rows of a key in one task. Here the rows are
    range-partitioned on ``(key, order...)``, which splits a large key across many tasks; each
    task scans its own run of rows, and a small table of per-task summaries (one row per task a
    key spans) supplies what the earlier (or later) tasks contribute.
    """
    last_before, last_upto = last_before or {}, last_upto or {}
    running_sum, next_after = running_sum or {}, next_after or {}
    storage.ensure_checkpoint_dir(df.sparkSession)
    tagged = df.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    ordered = Window.partitionBy(key, "_part").orderBy(*order)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    # Read backwards, what follows a row is what came before it; such a frame is kept up as it grows.
    backwards = Window.partitionBy(key, "_part").orderBy(*[F.desc(c) for c in order])
    after = backwards.rowsBetween(Window.unboundedPreceding, -1)
    local = {}
    summaries = []
    for out, c in {**last_before, **last_upto}.items():
        frame = before if out in last_before else upto
        local[out] = F.last(c, ignorenulls=True).over(frame)
        summaries.append(F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))).alias(f"_s_{out}"))
    for out, c in running_sum.items():
        local[out] = F.sum(c).over(upto)
        summaries.append(F.sum(c).alias(f"_s_{out}"))
    for out, c in next_after.items():
        local[out] = F.last(c, ignorenulls=True).over(after)
        summaries.append(F.min(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))).alias(f"_s_{out}"))
    scanned = tagged.withColumns({f"_l_{k}": v for k, v in local.items()})
    spans = tagged.groupBy(key, "_part").agg(*summaries)
    w_prev = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    w_next = Window.partitionBy(key).orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    carried = {}
    for out in {**last_before, **last_upto}:
        carried[f"_c_{out}"] = F.last(f"_s_{out}", ignorenulls=True).over(w_prev)["v"]
    for out in running_sum:
        carried[f"_c_{out}"] = F.coalesce(F.sum(f"_s_{out}").over(w_prev), F.lit(0))
    for out in next_after:
        carried[f"_c_{out}"] = F.first(f"_s_{out}", ignorenulls=True).over(w_next)["v"]
    spans = spans.select(key, "_part", *[v.alias(k) for k, v in carried.items()])
    joined = scanned.join(spans, [key, "_part"])
    final = {}
    for out in {**last_before, **last_upto, **next_after}:
        final[out] = F.coalesce(F.col(f"_l_{out}"), F.col(f"_c_{out}"))
    for out in running_sum:
        final[out] = F.col(f"_l_{out}") + F.col(f"_c_{out}")
    result = joined.withColumns(final)
    drop = ["_part", *[f"_l_{k}" for k in local], *[f"_c_{k}" for k in local]]
    return result.drop(*drop)


def scan_within_keys(
    df: DataFrame,
    key: str,
    order: list[str],
    last_before: dict[str, str] | None = None,
    last_upto: dict[str, str] | None = None,
    running_sum: dict[str, str] | None = None,
    next_after: dict[str, str] | None = None,
) -> DataFrame:
    """What :func:`scan_by_key` adds, for keys whose rows one task can sort.

    Rows that are already gathered by ``key`` are not moved again.
    """
    ordered = Window.partitionBy(key).orderBy(*order)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    added = {out: F.last(c, ignorenulls=True).over(before) for out, c in (last_before or {}).items()}
    added |= {out: F.last(c, ignorenulls=True).over(upto) for out, c in (last_upto or {}).items()}
    added |= {out: F.coalesce(F.sum(c).over(upto), F.lit(0)) for out, c in (running_sum or {}).items()}
    added |= {out: F.last(c, ignorenulls=True).over(after) for out, c in (next_after or {}).items()}
    return df.withColumns(added)


def scanned_by_size(df: DataFrame, key: str, steps: Callable[[DataFrame, Callable[..., DataFrame]], DataFrame]) -> DataFrame:
    """``steps(rows, scan)`` over all rows, where ``scan`` suits the number of rows that a key has.

    Rows are gathered by ``key`` once, and all steps that group or scan by it work in place. Only keys with
    more than LARGE_KEY rows go through :func:`scan_by_key`, which moves rows at each scan. Every step
    has to treat each key by itself.
    """
    counts = df.groupBy(key).count().filter(F.col("count") > LARGE_KEY)
    large = [row[0] for row in counts.select(key).collect()]
    if not large:
        return steps(df.repartition(key), scan_within_keys)
    is_large = F.coalesce(F.col(key).isin([k for k in large if k is not None]), F.lit(None in large))
    return steps(df.filter(~is_large).repartition(key), scan_within_keys).unionByName(steps(df.filter(is_large), scan_by_key))
