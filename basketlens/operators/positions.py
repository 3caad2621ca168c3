"""Exact positions and ranks of all rows without funnelling them into one task.

``Window.orderBy`` without a partition moves every row into a single task.
``exact_positions`` instead range-partitions on (group, value, tie-break),
counts each range, turns the counts into offsets on a table with one row per
(range, group), and ranks locally inside each range.  The range boundaries
include the tie-break, so a single hot value is spread over many ranges.
The result is exact; the sampled boundaries only affect balance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import shuffle_partitions


def exact_positions(df: DataFrame, order_col: str, group_cols: Sequence[str] = (),
                    tie_cols: Sequence[str] = (), weight_col: str | None = None,
                    num_ranges: int | None = None,
                    pos_col: str = "_pos", rank_col: str = "_rank", n_col: str = "_n",
                    cached: list | None = None) -> DataFrame:
    """Add global positions of each row within its group, ordered by ``order_col``.

    - ``pos_col``: running total of the weight (1 per row by default) up to and
      including this row in (order, tie) order; with unit weights and unique
      ties this is ``row_number()``.
    - ``rank_col``: 1 + weight of the group's rows with a smaller order value,
      i.e. ``rank()`` with ties sharing the lowest rank.
    - ``n_col``: total weight of the group's rows with a non-null order value.

    Rows with a null order value are kept with null position and rank.  With
    a weight column, order values must be distinct within a group
    (pre-aggregated counts).  Frames persisted on the way are appended to
    ``cached`` so the caller can release them once the result is materialised.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    tie_cols = list(tie_cols)
    parts = num_ranges or shuffle_partitions(spark)
    value = F.col(order_col)
    w = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    base = df.withColumn("_w", F.when(value.isNull(), F.lit(0).cast("bigint")).otherwise(w))

    ranged = (base.repartitionByRange(parts, *group_cols, order_col, *tie_cols)
              .withColumn("_range", F.spark_partition_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    if cached is not None:
        cached.append(ranged)

    keys = ["_range"] + group_cols
    # Null values weigh 0 but still give their range a statistics row.
    per_value = ranged.groupBy(*keys, order_col).agg(F.sum("_w").alias("_c"))
    stats = per_value.groupBy(*keys).agg(
        F.sum("_c").alias("_cnt"),
        F.min(order_col).alias("_minv"),
        F.max(order_col).alias("_maxv"),
        F.max_by("_c", order_col).alias("_cmax"),
    )
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    stats = (stats
             .withColumn("_offset", F.coalesce(
                 F.sum("_cnt").over(by_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                 F.lit(0)))
             .withColumn("_total", F.sum("_cnt").over(by_group)))
    # First position of each value that starts or ends a range: a value that
    # spans ranges takes its rank from its first occurrence.
    firsts = (stats.select(*group_cols, F.col("_maxv").alias("_v"),
                           (F.col("_offset") + F.col("_cnt") - F.col("_cmax") + 1).alias("_first"))
              .unionByName(stats.select(*group_cols, F.col("_minv").alias("_v"),
                                        (F.col("_offset") + 1).alias("_first")))
              .groupBy(*group_cols, "_v").agg(F.min("_first").alias("_minv_first")))
    stats = (stats.join(firsts.withColumnRenamed("_v", "_minv"), group_cols + ["_minv"], "left")
             .select(*keys, "_offset", "_total", "_minv", "_minv_first"))

    local = Window.partitionBy(*keys).orderBy(order_col, *tie_cols)
    running = F.sum("_w").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if weight_col:
        local_rank = running - F.col("_w") + 1
    else:
        nulls_first = F.sum(F.when(value.isNull(), 1).otherwise(0)).over(Window.partitionBy(*keys))
        local_rank = F.rank().over(Window.partitionBy(*keys).orderBy(order_col)) - nulls_first
    ranked = (ranged.withColumn("_lpos", running).withColumn("_lrank", local_rank)
              .join(stats, keys, "left"))
    return (ranked
            .withColumn(pos_col, F.when(value.isNotNull(), F.col("_offset") + F.col("_lpos")).cast("bigint"))
            .withColumn(rank_col, F.when(value == F.col("_minv"), F.col("_minv_first"))
                        .when(value.isNotNull(), F.col("_offset") + F.col("_lrank")).cast("bigint"))
            .withColumn(n_col, F.coalesce(F.col("_total"), F.lit(0)).cast("bigint"))
            .drop("_range", "_w", "_lpos", "_lrank", "_offset", "_total", "_minv", "_minv_first"))
