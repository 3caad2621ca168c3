"""Find licence notices in documents by diagonal voting.

Every run of three words of every document is joined by its hash to the places
it has in the notices.  Hits of one copy of a notice share the offset between
document and notice, so votes add up on that diagonal; a word added or left
out moves the rest to a neighbouring diagonal, and those are merged.  A merged
span is verified by the notice's words that it holds, each counted once, so a
fragment repeated many times is no notice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.license_texts import NOTICES, PHRASES

GRAM = 3
DOC = ["id", "text", "n_words"]


def license_words(text: Column) -> Column:
    """Lower-case words of ASCII letters and digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(words: Column) -> Column:
    return F.when(F.size(words) >= GRAM, F.transform(
        F.sequence(F.lit(0), F.size(words) - GRAM),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(GRAM)]))).otherwise(F.array().cast("array<bigint>"))


def template_grams(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """One row per place of a word run in a phrase or notice; as many as the templates have words."""
    rows = [(label, True, text) for label, text in phrases.items()]
    rows += [(label, False, text) for label, text in notices.items()]
    templates = spark.createDataFrame(rows, "label string, exact boolean, text string")
    words = templates.select("label", "exact", license_words(F.col("text")).alias("words"))
    return words.select("label", "exact", F.size("words").alias("size"),
                        F.posexplode(_grams(F.col("words"))).alias("place", "gram"))


def _scan(docs: DataFrame, id_col: str, text_col: str, phrases: Mapping[str, str], notices: Mapping[str, str],
          min_cover: float, max_shift: int) -> DataFrame:
    """Every merged span of votes, whether it is ``found``, and one row without a label per document."""
    places = template_grams(docs.sparkSession, phrases, notices)
    # A row without place or label keeps every document, whatever it matches.
    every = places.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("label"), F.lit(False).alias("exact"), F.lit(1).alias("size"),
        F.lit(0).alias("place"), F.lit(None).cast("bigint").alias("gram"))
    places = places.union(every).withColumn("first", F.col("gram").isNull()).withColumn(
        "gram", F.coalesce("gram", F.lit(0)))
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"),
                        license_words(F.col(text_col)).alias("words"))
    runs = words.select("id", "text", F.size("words").cast("bigint").alias("n_words"),
                        F.posexplode(F.concat(F.array(F.lit(0).cast("bigint")), _grams(F.col("words"))))
                        .alias("at", "gram")).withColumn("first", F.col("at") == 0)
    hits = runs.join(F.broadcast(places), ["gram", "first"])
    start = F.col("at") - 1 - F.col("place")
    diagonals = (hits.groupBy(*DOC, "label", "exact", "size", start.alias("diagonal"))
                 .agg(F.collect_set("place").alias("places"), F.min("at").alias("low"), F.max("at").alias("high"),
                      F.count("*").alias("hits")))
    near = Window.partitionBy(*DOC, "label", "exact").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(near) > max_shift)
    merged = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("apart").over(near))
              .groupBy(*DOC, "label", "exact", "size", "span")
              .agg(F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                   F.sum("hits").alias("hits"), F.min("low").alias("low"),
                   (F.max("high") - F.min("low") + GRAM).alias("length")))
    # A vote stands for GRAM words of the notice, which its neighbours' votes share.
    held = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + GRAM - 1))))
    cover = F.least(F.lit(1.0), F.size(held) / F.col("size"))
    exact = F.col("exact") & (F.size("places") == F.col("size") - GRAM + 1)
    fuzzy = ~F.col("exact") & (cover >= min_cover) & (F.col("length") <= 1.5 * F.col("size"))
    return merged.withColumn("base", exact).withColumn("found", exact | fuzzy).withColumn("cover", cover)


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  min_cover: float = 0.8, max_shift: int = 3) -> DataFrame:
    """One row per licence phrase or notice found: where it stands and how much of it.

    ``exact`` tells phrases from notices; the find covers ``length`` words from
    word ``start`` on, and ``cover`` of the template's words.  Rows equal in id
    and text count as one document.
    """
    spans = _scan(docs, id_col, text_col, phrases, notices, min_cover, max_shift)
    return spans.where(F.col("found") & F.col("label").isNotNull()).select(
        F.col("id").alias(id_col), "label", "exact", (F.col("low") - 1).cast("bigint").alias("start"),
        F.col("length").cast("bigint").alias("length"), "cover")


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  min_cover: float = 0.8, max_shift: int = 3) -> DataFrame:
    """One row per document: its licence phrases and notices, summed up from their spans.

    ``n_base``, ``first_word`` and ``last_word`` count and place the exact
    phrases (of at least three words); ``labels`` adds notices found with at
    least ``min_cover`` of their words, and ``score`` is the best cover of any
    find.  Null texts count as empty.  Repeated rows are scanned together and each returned.
    """
    found = _scan(docs, id_col, text_col, phrases, notices, min_cover, max_shift)
    base, label = F.col("base"), F.col("label")

    def joined(condition: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, label))), ",")

    scanned = found.groupBy(*DOC).agg(
        # Each of the document's rows met the row without a label once.
        F.max(F.when(label.isNull(), F.col("hits"))).alias("copies"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("found")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), F.col("cover"))), F.lit(0.0)).alias("score"),
    )
    return (scanned.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("text", "copies").withColumnRenamed("id", id_col))
