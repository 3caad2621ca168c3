"""Taking cancelled purchases back out of the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.cleaning import drop_incomplete, is_cancellation


def remove_cancelled_purchases(lines: DataFrame) -> DataFrame:
    """Purchase lines that no later cancellation took back, all columns unchanged.

    Incomplete lines are dropped.  A purchase has a positive quantity, and a
    cancellation has a marked invoice and a negative one; other lines are left
    out.  A cancellation takes back the latest purchase still standing with the
    same customer, product (in any case), price and opposite quantity that is not
    later than itself, or none.  Among purchases of one time the greatest by
    invoice, stock code, description, country and arrival goes first.

    The purchases of such a group form a stack, which cancellations pop.  With
    purchases counting +1 and cancellations -1, a purchase is popped exactly when
    the running balance later falls below the balance it left.  That takes one
    shuffle and two ordered windows.  A group is one customer's lines of one
    product, price and quantity, so a large account spreads over many groups.
    """
    cancelled = is_cancellation(F.col("invoice"))
    step = F.when(~cancelled & (F.col("quantity") > 0), 1).when(cancelled & (F.col("quantity") < 0), -1)
    # Ready-made columns, so that both windows see the same partitioning; adding 0.0 makes -0.0 and 0.0 one price.
    keys = {"_code": F.lower("stock_code"), "_size": F.abs("quantity"), "_price": (F.col("price") + F.lit(0.0)).cast("string")}
    group = Window.partitionBy("customer_id", *keys)
    in_time = group.orderBy("invoice_date", F.desc("_step"), "invoice", "stock_code", "description", "country",
                            "ingested_at")
    # Running backwards keeps the window linear: a frame that ends at the last row is summed anew for every row.
    later = group.orderBy(F.desc("_position")).rowsBetween(Window.unboundedPreceding, -1)
    balanced = (drop_incomplete(lines).withColumns({"_step": step, **keys}).where("_step is not null")
                .withColumn("_position", F.row_number().over(in_time))
                .withColumn("_balance", F.sum("_step").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("_lowest_later", F.min("_balance").over(later)))
    return (balanced.where("_step = 1 and (_lowest_later is null or _lowest_later >= _balance)")
            .select(*lines.columns))
