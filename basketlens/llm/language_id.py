"""Language identification by cross-parsing.

Each language is known by a sample of labelled text, held as a suffix automaton:
a state machine that follows every string of the sample.  A text is read by each
machine into phrases, every phrase the longest string that the sample holds from
there on.  The better the language fits, the longer and fewer the phrases; the
fewest, weighted by what a phrase costs in a sample of that size, win.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
STRETCH = 2048   # bytes parsed in one go; a phrase also ends with its stretch
# Lower-case letters and the bytes of non-ASCII characters count, all else separates words.
COUNTED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _normalised(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(COUNTED).split())


def _suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions per state; state 0 is the start, and every path from it spells a string of ``data``."""
    step: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in data:
        new, at = len(step), last
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            there = step[at][symbol]
            if length[there] != length[at] + 1:
                # The state also stands for longer strings, which end elsewhere: split it.
                split = len(step)
                step.append(dict(step[there]))
                length.append(length[at] + 1)
                link.append(link[there])
                link[there] = split
                while at >= 0 and step[at].get(symbol) == there:
                    step[at][symbol] = split
                    at = link[at]
                there = split
            link[new] = there
        last = new
    return step


@dataclass
class LanguageModel:
    """One table for all languages: row and column give twice the next row's start, plus one if a phrase begins."""
    languages: list[str]
    columns: np.ndarray    # column of each byte value
    starts: np.ndarray     # first row's start per language
    moves: np.ndarray
    costs: np.ndarray      # bits to name a place in the sample, per language


def build_model(samples: dict[str, bytes]) -> LanguageModel:
    """The machines of all languages over the byte values that any sample holds."""
    samples = {lang: data for lang, data in sorted(samples.items()) if data}
    seen = sorted(set(b"".join(samples.values())))
    columns = np.zeros(256, np.int64)   # column 0: in no sample
    columns[seen] = np.arange(1, len(seen) + 1)
    width, tables, starts, offset = len(seen) + 1, [], [], 0
    for data in samples.values():
        automaton = _suffix_automaton(data)
        moves = np.full((len(automaton), width), -1, np.int64)
        for state, step in enumerate(automaton):
            moves[state, columns[list(step)]] = list(step.values())
        # Where the sample does not go on, the next phrase begins with this very byte.
        begin = 2 * (np.maximum(moves[0], 0) * width + offset) + 1
        table = np.where(moves >= 0, 2 * (moves * width + offset), begin)
        table[0] = begin
        tables.append(table.ravel())
        starts.append(offset)
        offset += table.size
    return LanguageModel(list(samples), columns, np.array(starts, np.int64),
                         np.concatenate(tables).astype(np.int32) if tables else np.zeros(0, np.int32),
                         np.log2([len(data) + 1 for data in samples.values()]))


def learn_languages(docs: DataFrame, sample_docs: int = 100, sample_chars: int = 400) -> LanguageModel:
    """Learn every value of ``lang`` from the labelled rows of ``docs``.

    The sample is bounded: per language ``sample_docs`` different texts with the
    rarest hashes, and of each one stretch of ``sample_chars`` characters at a place
    that the hash decides.  Rows with a null language or text are no examples.
    """
    spread = F.shiftrightunsigned(F.xxhash64("text"), 1)
    stretch = F.substring(F.col("text"), (F.col("h") % F.greatest(F.lit(1), F.length("text") - sample_chars) + 1).cast("int"),
                          F.lit(sample_chars))
    # How many zero bits a hash ends with tells how rare it is.
    labelled = (docs.where("lang is not null and text is not null").select("lang", "text", spread.alias("h"))
                .select("lang", "h", F.bit_count(F.col("h").bitwiseAND(-F.col("h")) - 1).alias("zeros"), stretch.alias("stretch")))
    counts = labelled.groupBy("lang", "zeros").agg(F.approx_count_distinct("h").alias("n")).orderBy(F.desc("zeros")).collect()
    found: dict[str, int] = {}
    least: dict[str, int] = {}
    for lang, zeros, n in counts:
        if found.get(lang, 0) < 2 * sample_docs:   # the counts are estimates
            found[lang], least[lang] = found.get(lang, 0) + n, zeros
    limits = docs.sparkSession.createDataFrame(list(least.items()), "lang string, least int")
    order = Window.partitionBy("lang").orderBy(F.desc("zeros"), "h")
    # One row per language, made here.
    chosen = (labelled.join(F.broadcast(limits), "lang").where("zeros >= least").dropDuplicates(["lang", "h"])
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_docs))
    samples: dict[str, list[bytes]] = {}
    for lang, text in chosen.orderBy("lang", "place").select("lang", "stretch").collect():
        samples.setdefault(lang, []).append(_normalised(text))
    return build_model({lang: b" ".join(texts) for lang, texts in samples.items()})


def count_phrases(texts: Sequence[bytes], model: LanguageModel) -> np.ndarray:
    """Phrases of each text (down) in each language (across); all stretches advance together."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    pieces = -(-sizes // STRETCH)
    text_of = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(np.cumsum(sizes) - sizes, pieces) + nth * STRETCH
    length = np.minimum(STRETCH, sizes[text_of] - nth * STRETCH)
    longest_first = np.argsort(-length, kind="stable")
    text_of, begin, length = text_of[longest_first], begin[longest_first], length[longest_first]
    symbols = model.columns[np.frombuffer(b"".join(texts), np.uint8)]
    at = np.repeat(model.starts[:, None], len(begin), axis=1)
    phrases = np.zeros_like(at)
    still = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    for i, n in enumerate(still):
        move = model.moves[at[:, :n] + symbols[begin[:n] + i]]
        phrases[:, :n] += move & 1
        at[:, :n] = move >> 1
    return np.stack([np.bincount(text_of, row, len(texts)) for row in phrases], axis=1)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` for the text column of ``docs``.

    The score is the share of the runner-up's cost that the winner saves, 0 on a tie
    and 1 where only one language was learned.  A text that is null or has no letter,
    and any text if nothing was learned, is ``und`` with score 0.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        costs = count_phrases([_normalised(t) for t in texts.to_pylist()], model) * model.costs
        best = costs.argmin(axis=1)
        two = np.sort(costs, axis=1)[:, :2]
        saved = 1 - two[:, 0] / np.maximum(two[:, 1], 1e-9) if len(model.languages) > 1 else np.ones(len(costs))
        return pa.StructArray.from_arrays([pa.array(np.array(model.languages, object)[best], pa.string()), pa.array(saved)],
                                          fields=list(kind))

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.col(text).rlike(r"\p{L}"), F.arrow_udf(predict, "lang string, score double")(text)).otherwise(unknown)
