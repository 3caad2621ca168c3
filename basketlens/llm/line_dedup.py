"""Delete later copies of runs of lines that the corpus repeats.

The corpus is a sequence of line ids per document.  Prefix doubling groups the
suffixes that agree on their first 1, 2, 4, ... lines: two suffixes agree on
2k lines if they agree on k lines and so do the suffixes k lines further on.
A group's name is its earliest position, so the first copy is known at once,
and a suffix alone in its group leaves.  Doubling ends when no group is left.
The groups are the intervals of the suffix array whose common prefix has that
many lines; the last one in which a suffix is a later copy names the place that
it copies for longest.  Such prefixes that overlap on one diagonal of document
and source join to a run, and what the runs cover goes.
A single line goes as well if it has enough words to be a passage of its own;
short lines, such as headings, may recur between different lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import packed, space_words, stored


def _line_id(line: Column) -> Column:
    """128 bits, as 64 could collide over hundreds of billions of lines."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def _named(suffixes: DataFrame, label: Column, *more: Column) -> DataFrame:
    """Suffixes whose label another one shares, named after the earliest of them, with the columns ``more``."""
    labelled = suffixes.select("at", label.alias("label"), *more)
    names = (labelled.groupBy("label").agg(F.min("at").alias("name"), F.max("at").alias("_last"))
             .where(F.col("name") != F.col("_last")).drop("_last"))
    # Stored on its own, so that Spark can split the rows of a very common label in the join.
    names = stored(names, "line-names")
    return labelled.join(names, "label").drop("label")


def _doubled(groups: DataFrame, step: int) -> DataFrame:
    """Groups that agree on ``step`` more lines, at most as many as ``groups`` agree on."""
    ahead = groups.select(F.struct(F.col("at.doc").alias("doc"), (F.col("at.line") - step).alias("line")).alias("at"),
                          F.col("name").alias("next"))
    pairs = groups.join(ahead, "at").select("at", F.struct("name", "next").alias("pair"))
    return stored(_named(pairs, F.col("pair")), "line-groups")


def _later(groups: DataFrame, lines: int) -> DataFrame:
    """The suffixes that are not the first of their group, which agrees on so many lines."""
    return groups.where(F.col("at") != F.col("name")).select("at", "name", F.lit(lines).alias("lines"))


def _joined(stretches: DataFrame, *keys: str) -> DataFrame:
    """Number the overlapping or touching stretches of each key alike, as ``_run``."""
    order = Window.partitionBy(*keys).orderBy("first", "past")
    before = F.max("past").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = stretches.withColumn("_new", F.coalesce(F.col("first") > before, F.lit(False)).cast("int"))
    return starts.withColumn("_run", F.sum("_new").over(order)).drop("_new")


def repeated_runs(lines: DataFrame, min_lines: int, passage_words: int) -> DataFrame:
    """Runs of lines that copy an earlier place: ``doc``, ``first`` and ``past`` line, ``source`` and ``shift``.

    ``lines`` has ``at`` (struct of doc and line number) and ``line``.  The run's
    lines equal those ``shift`` lines before them in the document ``source``.
    Runs with different sources may overlap.
    """
    # So many words need at least as many characters and the spaces between them.
    passage = ((F.length("line") >= 2 * passage_words - 1) & (F.size(space_words(F.col("line"))) >= passage_words))
    groups = stored(_named(lines, _line_id(F.col("line")), passage.alias("passage")), "line-groups")
    later, depth = [_later(groups if min_lines == 1 else groups.where("passage"), 1)], 1
    while not groups.isEmpty():
        # Reaches min_lines exactly, so that no run of that length is missed.
        step = min(depth, min_lines - depth) if depth < min_lines else depth
        groups, depth = _doubled(groups, step), depth + step
        if depth >= min_lines:
            later.append(_later(groups, depth))
    longest = reduce(DataFrame.union, later).groupBy("at").agg(F.max(F.struct("lines", "name")).alias("match"))
    stretches = longest.select(
        "at.doc", F.col("at.line").alias("first"), (F.col("at.line") + F.col("match.lines")).alias("past"),
        F.col("match.name.doc").alias("source"), (F.col("at.line") - F.col("match.name.line")).alias("shift"))
    # One shuffle by document serves all that follows.
    return (_joined(stretches.repartition("doc"), "doc", "source", "shift").groupBy("doc", "source", "shift", "_run")
            .agg(F.min("first").alias("first"), F.max("past").alias("past")).drop("_run"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = 2,
                passage_words: int = 50) -> DataFrame:
    """``_row`` (all columns of ``docs``), ``n_lines``, ``n_removed``, ``n_runs``, ``copies`` and the remaining ``kept_text``.

    A run of at least ``min_lines`` lines, or a line of at least
    ``passage_words`` words, goes where an equal one starts earlier, in order of
    document id and line; within one document too.  ``n_runs`` counts the
    stretches that go, and ``copies`` tells where their lines stand already:
    lines ``first`` to before ``past`` equal those of document ``source`` from
    ``source_line`` on (null if nothing goes).  The copies may overlap.  A null text stays
    null; a text whose lines all go becomes empty, and its row stays.  Rows
    equal in id and text count as one document and lose the same lines; a null
    id sorts first.
    """
    text = F.col(text_col)
    # The text's hash tells rows apart that share an id.
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text"))
    lines = (docs.where(text.isNotNull())
             .select(key.alias("doc"), F.posexplode(F.split(text, "\n")).alias("number", "line"))
             .select(F.struct("doc", F.col("number").alias("line")).alias("at"), "line"))
    copy = F.struct("first", "past", F.col("source.id").alias("source"),
                    (F.col("first") - F.col("shift")).alias("source_line"))
    found = (_joined(repeated_runs(lines, min_lines, passage_words), "doc").groupBy("doc", "_run")
             .agg(F.min("first").alias("first"), F.max("past").alias("past"), F.collect_list(copy).alias("copies"))
             .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "past"))).alias("_runs"),
                                 F.sort_array(F.flatten(F.collect_list("copies"))).alias("copies")))
    found = stored(found, "line-runs").select(F.col("doc.id").alias("_id"), F.col("doc.text").alias("_hash"), "_runs",
                                              "copies")
    rows = docs.select(packed(docs), F.col(id_col).alias("_key"), F.xxhash64(text).alias("_h"))
    # The same plan at every size: each text is shuffled once.
    joined = rows.join(found.hint("merge"), F.col("_key").eqNullSafe(F.col("_id")) & (F.col("_h") == F.col("_hash")), "left")
    text = F.col("_row")[text_col]
    split = joined.select("_row", text.alias("_text"), "_runs", "copies", F.split(text, "\n").alias("_lines"))
    # The stretches between the removed runs, each copied once.
    gaps = F.transform("_runs", lambda run, i: F.struct(
        F.coalesce(F.get("_runs", i - 1)["past"], F.lit(0)).alias("first"), run["first"].alias("past")))
    gaps = F.concat(gaps, F.array(F.struct(F.element_at("_runs", -1)["past"].alias("first"),
                                           F.size("_lines").alias("past"))))
    kept = F.flatten(F.transform(gaps, lambda g: F.slice("_lines", g["first"] + 1, g["past"] - g["first"])))
    removed = F.aggregate("_runs", F.lit(0), lambda n, run: n + run["past"] - run["first"])
    return split.select(
        "_row", F.when(F.col("_text").isNull(), 0).otherwise(F.size("_lines")).cast("bigint").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("bigint").alias("n_removed"),
        F.when(F.col("_runs").isNull(), 0).otherwise(F.size("_runs")).cast("bigint").alias("n_runs"),
        "copies",
        F.when(F.col("_runs").isNull(), F.col("_text")).otherwise(F.array_join(kept, "\n")).alias("kept_text"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_lines: int = 2, passage_words: int = 50) -> DataFrame:
    """The documents, columns unchanged, with ``text_col`` reduced to the remaining lines."""
    done = dedup_lines(docs, id_col, text_col, min_lines, passage_words)
    return done.select(*[F.col("kept_text").alias(c) if c == text_col else F.col(f"_row.`{c}`").alias(c)
                         for c in docs.columns])
