"""Shards that each hold the corpus' mixture of sources.

Rows of a source are shuffled by a seeded hash and ranked; sorting all rows by
rank divided by the source's size interleaves the sources in proportion, and
cutting that order into equal parts gives every shard the same mixture.

Ranks need no global sort: hash values and fractional ranks are spread evenly,
so a row's bucket follows from its own value.  Buckets are counted, the counts
give each bucket its offset, and rows are numbered inside their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import stored

# Rows that one bucket holds on average.
BUCKET_ROWS = 2_000


def _numbered(rows: DataFrame, group: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the position from 0 within ``group``, and ``_size``, the group's rows."""
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy(*group, "_bucket").agg(F.count("*").alias("_count"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"),
                            F.sum("_count").over(Window.partitionBy(*group)).alias("_size"))
    place = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)) - 1
    return (rows.withColumn("_place", place).join(offsets, [*group, "_bucket"])
            .withColumn(name, F.col("_before") + F.col("_place")).drop("_bucket", "_before", "_place"))


def assign_shards(rows: DataFrame, shards: int, id_col: str = "doc_id", source_col: str = "source",
                  seed: int = 42) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps) to every row.

    Shard sizes differ by one row at most.  A null source is a source of its
    own; repeated rows each get a slot.  Pass only the columns that are needed,
    as the rows are written once on the way.
    """
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    keyed = stored(rows.select("*", source.alias("_source"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("_key")),
                   "shard-keys")
    buckets = keyed.count() // BUCKET_ROWS + 1
    by_key = F.floor((F.col("_key") / F.lit(2.0 ** 64) + 0.5) * buckets)
    ranked = _numbered(keyed, ["_source"], by_key, ["_key", id_col], "_rank")
    ranked = ranked.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_size")).drop("_rank", "_size")
    ranked = stored(ranked.withColumn("_all", F.lit(0)), "shard-ranks")
    placed = _numbered(ranked, ["_all"], F.floor(F.col("_share") * buckets), ["_share", "_key", id_col], "_at")
    shard = F.expr(f"_at * {shards} div _size")
    first = F.expr(f"(_shard * _size + {shards - 1}) div {shards}")
    return (placed.withColumn("_shard", shard).withColumn("slot", (F.col("_at") - first).cast("bigint"))
            .withColumn("shard", F.col("_shard").cast("int"))
            .drop("_source", "_key", "_share", "_all", "_at", "_size", "_shard"))
