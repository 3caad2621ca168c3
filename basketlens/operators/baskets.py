"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.sources.sinks import stored


def product_partners(lines: DataFrame, top: int = 5) -> DataFrame:
    """For every product the products that share its invoices most often beyond chance.

    ``excess`` is the number of invoices holding both products less the number
    expected if the two sold independently; only partners above 0 are returned,
    the smaller code first where two are equal.  Expects cleaned lines.

    Each invoice becomes one sorted array of its distinct products, no longer
    than the catalogue, and its pairs are counted before they are shuffled.
    """
    baskets = stored(lines.groupBy("invoice").agg(F.sort_array(F.collect_set("stock_code")).alias("products")),
                     "baskets")
    invoices = baskets.agg(F.count(F.lit(1)).cast("decimal(20,0)").alias("_all"))
    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(
        F.count(F.lit(1)).cast("decimal(19,0)").alias("sold"))
    pairs = (baskets.select(F.posexplode("products").alias("_at", "a"), "products")
             .select("a", F.explode(F.slice("products", F.col("_at") + 2, F.size("products"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
    # Whole numbers keep equal excesses equal: the excess times the number of invoices.
    above = F.col("together").cast("decimal(18,0)") * F.col("_all") - F.col("sold_a") * F.col("sold_b")
    scored = (pairs.join(sold.select(F.col("product").alias("a"), F.col("sold").alias("sold_a")), "a")
              .join(sold.select(F.col("product").alias("b"), F.col("sold").alias("sold_b")), "b")
              .crossJoin(F.broadcast(invoices)).withColumn("_above", above).where("_above > 0"))
    excess = F.col("_above").cast("double") / F.col("_all").cast("double")

    def offer(product: str, partner: str) -> Column:
        return F.struct(F.col(product).alias("stock_code"), F.col(partner).alias("partner"))

    both = scored.select("together", "_above", excess.alias("excess"), F.inline(F.array(offer("a", "b"), offer("b", "a"))))
    best = Window.partitionBy("stock_code").orderBy(F.desc("_above"), "partner")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("stock_code", "rank", "partner", "together", "excess"))
