"""Quality rules per document, relaxed for hosts whose documents seldom fail them.

Every document is measured once.  Failures are counted per host, each host's
failure rate is shrunk towards the corpus rate with a beta prior fitted to all
hosts, and the verdict on the host is joined back to its documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import SPACE, packed, space_words, stored

WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _window_hashes(words: Column) -> Column:
    """A hash of every window of five words, in order; null for shorter texts."""
    return F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))


def _covered_by_repeats(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more.

    Sorting (hash, position) brings equal windows together; the sorted
    positions of the repeated ones then each cover up to five new words.
    """
    def covered(order: Column) -> Column:
        repeated = F.filter(order, lambda x, j: F.get(order, j - 1)["h"].eqNullSafe(x["h"])
                            | F.get(order, j + 1)["h"].eqNullSafe(x["h"]))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return bound(starts, lambda s: F.aggregate(
            F.transform(s, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(s, j + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, new: total + new))

    order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return (F.when(hashes.isNull() | (F.size(F.array_distinct(hashes)) == F.size(hashes)), F.lit(0))
            .otherwise(bound(order, covered)))


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def measure_quality(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                    keep: Sequence[str] | None = None) -> DataFrame:
    """One row per document: ``_row`` (the columns in ``keep``, default all), ``_host`` and the measures.

    A null text has no words; a null host counts as a host of its own.
    ``n_dup_lines`` counts lines holding a word that equal an earlier line;
    ``n_repeat_words`` counts words in five-word windows found at least twice.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = docs.select(*keep) if keep is not None else docs
    base = docs.select(packed(kept), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("_host"),
                       text.alias("_text"), space_words(text).alias("_words"),
                       F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    hashed = base.withColumn("_hashes", _window_hashes(F.col("_words")))
    return hashed.select(
        "_row", "_host",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace("_text", SPACE, "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        _covered_by_repeats(F.col("_hashes")).cast("bigint").alias("n_repeat_words"))


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def any_rule_failed() -> Column:
    """A base rule, many symbols, many repeated lines, or words of an unusual mean length."""
    return (base_failed() | (F.col("n_symbols") > 0.1 * F.col("n_words"))
            | (F.col("n_dup_lines") > 0.3 * F.col("n_lines"))
            | (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")))


def host_verdicts(measured: DataFrame, trusted_share: float = 0.5) -> DataFrame:
    """Per host: documents, failures, shrunk failure rate and whether the host is trusted.

    A host is trusted if its rate is below ``trusted_share`` of the corpus' rate.

    The beta prior's mean is the corpus failure rate; its weight comes from
    how far the hosts' rates spread beyond what chance alone explains.
    """
    hosts = stored(measured.groupBy("_host").agg(
        F.count("*").alias("docs"), F.sum(any_rule_failed().cast("bigint")).alias("failures")), "host-failures")
    total = hosts.agg(F.sum("docs").alias("docs"), F.sum("failures").alias("failures"),
                      F.count("*").alias("hosts"), F.sum(F.col("docs") * F.col("docs")).alias("squares")).first()
    n = total["docs"] or 0
    mean = (total["failures"] or 0) / n if n else 0.0
    spread = hosts.agg(F.sum(F.col("docs") * F.pow(F.col("failures") / F.col("docs") - mean, 2))).first()[0] or 0.0
    chance = mean * (1 - mean)
    # Method of moments for unequal host sizes: variance between hosts without sampling noise.
    room = n - (total["squares"] or 0) / n if n else 0.0
    between = max((spread - (total["hosts"] - 1) * chance) / room, 0.0) if room > 0 else 0.0
    weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    rate = (F.col("failures") + weight * mean) / (F.col("docs") + weight)
    return hosts.select("*", rate.alias("failure_rate"), (rate < trusted_share * mean).alias("trusted"))


def judge_documents(measured: DataFrame, trusted_share: float = 0.5) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    Documents failing a base rule go everywhere.  One that fails any other rule
    goes as well, unless its host is trusted; clean documents stay on every host.
    """
    trusted = host_verdicts(measured, trusted_share).where("trusted").select("_host", "trusted")
    return (measured.join(stored(trusted, "trusted-hosts"), "_host", "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("trusted").isNotNull() | ~any_rule_failed())))


def filter_quality(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                   trusted_share: float = 0.5) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    measured = stored(measure_quality(docs, text_col, host_col), "measured-documents")
    return judge_documents(measured, trusted_share).where("kept").select("_row.*")
