"""Streaming jobs: deduplicated ingestion, late-aware daily revenue and customer upserts.

Each job reads a folder of Parquet files as a stream (new files are picked up
as they land), keeps its progress in a checkpoint folder, and runs with
``availableNow`` so a scheduled run processes everything that has arrived and
stops.  A restart resumes from the checkpoint.  Every sink write is
idempotent, so a micro-batch replayed after a failure leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schema as S
from basketlens.operators import cleaning as C
from basketlens.sources.files import nan_to_null
from basketlens.sources.sinks import latest_version, read_table, replace_table, table_exists

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"   # where partitioned tables keep rows without a partition value


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice lines arriving as Parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(S.INVOICE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return nan_to_null(reader.parquet(source))


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ----------------------------------------------------------------------------- ingestion


def _same_line(left: str, right: str) -> Column:
    cond = None
    for c in S.LINE_FIELDS:
        eq = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = eq if cond is None else cond & eq
    return cond & F.col(f"{left}.invoice_day").eqNullSafe(F.col(f"{right}.invoice_day"))


def append_new_lines(batch: DataFrame, lines_table: str) -> None:
    """Append the batch's lines that the table does not hold yet, each once, earliest arrival kept.

    The table is partitioned by invoice day, so the duplicate check lists and
    reads only the days present in the batch; the table itself is the
    duplicate-detection state, so no streaming state grows.  Replaying a batch
    appends nothing new.
    """
    spark = batch.sparkSession
    incoming = (batch.groupBy(*S.LINE_FIELDS).agg(F.min("ingested_at").alias("ingested_at"))
                .withColumn("invoice_day", F.to_date("invoice_date")))
    days = [r[0] or NULL_FOLDER for r in incoming.select(F.col("invoice_day").cast("string")).distinct().collect()]
    folders = f"{lines_table}/invoice_day={{{','.join(days)}}}"
    if days and table_exists(spark, folders):
        existing = (spark.read.schema(S.INVOICE_LINES).parquet(folders)
                    .withColumn("invoice_day", F.to_date("invoice_date")))
        incoming = incoming.alias("n").join(existing.alias("o"), _same_line("n", "o"), "left_anti")
    # A day's lines are brought together, so that its folder gets few files; large days are split.
    incoming.select(*S.INVOICE_LINES.fieldNames(), "invoice_day").hint("rebalance", F.col("invoice_day")) \
        .write.mode("append").partitionBy("invoice_day").parquet(lines_table)


def ingest_lines(spark: SparkSession, source: str, lines_table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving lines to the lines table without re-sent copies; returns the table."""
    stream = line_stream(spark, source, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(lambda df, _: append_new_lines(df, lines_table)),
                        checkpoint)
    return spark.read.parquet(lines_table).select(*S.INVOICE_LINES.fieldNames())


# ----------------------------------------------------------------------------- daily revenue


def daily_revenue(spark: SparkSession, source: str, result_table: str, checkpoint: str,
                  lateness_days: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily revenue by invoice day, accepting rows that arrive within ``lateness_days`` after the day.

    A line is on time when it arrived before the end of its invoice day plus
    the allowance; later lines are counted in ``late_lines`` and never change
    revenue, so a day is closed once that time has passed.  Every micro-batch
    appends its own sums per day, and the result adds them up: no streaming
    state is kept, neither for open days nor for closed ones.
    """
    day = F.to_date("invoice_date")
    deadline = F.timestamp_add("DAY", F.lit(1 + lateness_days), day.cast("timestamp_ntz"))
    on_time = F.coalesce(F.col("ingested_at") < deadline, F.lit(False))
    revenue = F.col("quantity").cast("double") * F.col("price")

    def add_sums(batch: DataFrame, batch_id: int) -> None:
        sums = (batch.where(~C.is_cancellation(F.col("invoice"))).groupBy(day.alias("day")).agg(
            F.count_if(on_time).alias("lines"),
            F.coalesce(F.sum(F.when(on_time, revenue)), F.lit(0.0)).alias("revenue"),
            F.count_if(~on_time).alias("late_lines")))
        append_changes(sums, batch_id, result_table)

    run_until_caught_up(line_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(add_sums), checkpoint)
    # A batch replayed after a failure may have written its sums twice.
    sums = spark.read.parquet(f"{result_table}/changes").dropDuplicates(["batch", "day"])
    return sums.groupBy("day").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
                                   F.sum("late_lines").alias("late_lines"))


# ----------------------------------------------------------------------------- customer upserts


def append_changes(rows: DataFrame, batch_id: int, table: str) -> None:
    """Append a micro-batch's rows to ``table`` with the batch's number; nothing stored is rewritten.

    The numbers count up as long as the stream keeps its checkpoint, so a table
    belongs to one checkpoint.
    """
    rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{table}/changes")


def newest_rows(spark: SparkSession, table: str, key: str, compact_after: int = 50) -> DataFrame:
    """The last row that ``append_changes`` wrote for each key; a batch written twice does no harm.

    Once ``compact_after`` batches have come since the last snapshot, the newest rows
    become the next one.  Reading combines the snapshot with the changes after it;
    older changes are skipped by their files' statistics.
    """
    changes = spark.read.parquet(f"{table}/changes")
    snapshot = f"{table}/snapshot"
    if latest_version(spark, snapshot) is None:
        since, rows = -1, changes
    else:
        stored = read_table(spark, snapshot)
        since = stored.agg(F.max("batch")).first()[0]
        rows = changes.where(F.col("batch") > since).unionByName(stored)
    values = F.struct(*[c for c in changes.columns if c not in (key, "batch")])
    newest = rows.groupBy(key).agg(F.max_by(values, "batch").alias("row"), F.max("batch").alias("batch"))
    last = changes.agg(F.max("batch")).first()[0]
    if last is not None and last - since >= compact_after:
        replace_table(newest.select(key, "row.*", F.lit(last).alias("batch")), snapshot)
        return read_table(spark, snapshot).drop("batch")
    return newest.select(key, "row.*")


def _customer_aggregate(stream: DataFrame, with_first: bool) -> DataFrame:
    """Per customer: latest (and earliest) purchase, distinct invoices and spend, from a line stream.

    Invoice counting deduplicates (customer, invoice) pairs in streaming
    state keyed by the pair, so a customer with many invoices is spread over
    many state partitions; the customer aggregate then combines partial sums.
    """
    spend = F.col("quantity").cast("double") * F.col("price")
    every_line = stream.select("customer_id", F.col("invoice_date").alias("_first"),
                               F.col("invoice_date").alias("_last"), spend.alias("_spend"),
                               F.lit(0).cast("bigint").alias("_new"))
    first_of_invoice = stream.dropDuplicates(["customer_id", "invoice"]).select(
        "customer_id", F.lit(None).cast("timestamp_ntz").alias("_first"),
        F.lit(None).cast("timestamp_ntz").alias("_last"), F.lit(0.0).alias("_spend"),
        F.lit(1).cast("bigint").alias("_new"))
    cols = [F.max("_last").alias("last_purchase"), F.sum("_new").alias("frequency"),
            F.sum("_spend").alias("_total")]
    if with_first:
        cols.insert(0, F.min("_first").alias("first_purchase"))
    return every_line.unionByName(first_of_invoice).groupBy("customer_id").agg(*cols)


def customer_rfm_upsert(spark: SparkSession, source: str, customer_table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep last purchase, distinct invoices and spend per customer up to date from the stream."""
    stream = C.drop_cancellations(C.drop_incomplete(line_stream(spark, source, max_files_per_trigger)))
    agg = _customer_aggregate(stream, with_first=False).select(
        "customer_id", "last_purchase", "frequency", F.col("_total").alias("monetary"))
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: append_changes(df, batch_id, customer_table)), checkpoint)
    return newest_rows(spark, customer_table, "customer_id")


def lifetime_summary_upsert(spark: SparkSession, source: str, summary_table: str, checkpoint: str,
                            country: str = C.DEFAULT_COUNTRY, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep first and last purchase, distinct invoices and spend per customer of one country up to date."""
    lines = line_stream(spark, source, max_files_per_trigger)
    stream = C.positive_quantity(C.drop_cancellations(C.drop_incomplete(C.filter_market(lines, country))))
    agg = _customer_aggregate(stream, with_first=True).select(
        "customer_id", "first_purchase", "last_purchase", "frequency", F.col("_total").alias("total_spend"))
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: append_changes(df, batch_id, summary_table)), checkpoint)
    return newest_rows(spark, summary_table, "customer_id")

