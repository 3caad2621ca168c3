"""A text quality classifier trained without labels.

Several heuristics vote on every document; they overlap and err.  Expectation
maximisation over the counts of all vote patterns estimates how far to trust
each heuristic and how likely every pattern is a good text.  Those posteriors
then serve as soft labels for a linear scorer over hashed words and word
shapes, which also judges texts on which the heuristics are silent.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))
SYMBOLS = b"#*$%&|<>"
BEYOND_ASCII = bytes(range(128, 256))
BLANKS = b" \t\n\r\x0b\x0c"
GOOD, BAD, SILENT = 0, 1, 2
LABELLERS = 7


def votes(text: str) -> list[int]:
    """Votes on symbols, repeated words, capitals, exclamation marks, sentence length, words said
    twice in a row and share of letters."""
    data, words = text.encode(), text.split()
    n = len(words)
    if not n:
        return [BAD] * LABELLERS
    count = lambda chars: len(data) - len(data.translate(None, chars))
    letters = count(LETTERS)
    stops = count(b".!?")
    return [
        int(count(SYMBOLS) > 0.1 * n),
        SILENT if n < 20 else int(len(set(words)) < 0.3 * min(n, 1000)),
        SILENT if letters < 20 else int(count(UPPER) > 0.5 * letters),
        int(data.count(b"!") > 0.2 * n),
        SILENT if n < 40 else int(n > 60 * max(stops, 1)),
        SILENT if n < 20 else int(sum(map(eq, words, words[1:])) > 0.15 * n),
        SILENT if n < 5 else int(letters + count(BEYOND_ASCII) < 0.92 * (len(data) - count(BLANKS))),
    ]


def vote_pattern(text: Column) -> Column:
    """All votes on a text as one number in base 3; a null text counts as empty."""
    @F.pandas_udf("int")
    def patterns(texts: pd.Series) -> pd.Series:
        base = 3 ** np.arange(LABELLERS)
        return pd.Series([int(np.dot(votes(t or ""), base)) for t in texts], dtype="int32")

    return patterns(text)


def good_probability(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """For every vote pattern the probability of a good text, by expectation maximisation.

    Each labeller has its own vote rates for good and for bad texts.  It starts
    from the share of bad votes, so that 'good' keeps its meaning.  A silent
    labeller says nothing about a text.
    """
    cast = patterns[:, None] // 3 ** np.arange(LABELLERS) % 3
    bad, good = (cast == BAD).sum(1), (cast == GOOD).sum(1)
    posterior = (good + 1) / (good + 4.0 * bad + 2)
    seen = np.stack([cast == v for v in (GOOD, BAD)], axis=2).astype(float)
    for _ in range(steps):
        log_odds = []
        for weight in (counts * posterior, counts * (1 - posterior)):
            cast_votes = np.einsum("p,plv->lv", weight, seen) + 0.5
            rates = cast_votes / cast_votes.sum(1, keepdims=True)
            log_odds.append(np.log(weight.sum() + 1) + np.einsum("plv,lv->p", seen, np.log(rates)))
        posterior = 1 / (1 + np.exp(np.clip(log_odds[1] - log_odds[0], -500, 500)))
    return posterior


class WordSlots(dict):
    """Feature slots of a word: one for the word, one for its shape."""

    def __init__(self, slots: int):
        super().__init__()
        self.slots = slots

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= 500_000:
            self.clear()
        shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_A-Z]", "a", re.sub("[A-Z]", "A", word)))
        pair = self[word] = tuple(xxh32_intdigest(s) % self.slots for s in ("w" + word, "s" + shape))
        return pair


def features(text: str, slots: WordSlots) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of a text and their weights: word shares, and the share of distinct words."""
    words = text.split()
    fresh = int(10 * len(set(words)) / (min(len(words), 1000) or 1))
    at = np.array([x for w in words for x in slots[w]] or [0], dtype=np.int64)
    found, counts = np.unique(at, return_counts=True)
    extra = xxh32_intdigest(f"fresh{min(fresh, 10)}") % slots.slots
    return np.append(found, extra), np.append(counts / max(len(words), 1), 1.0)


@dataclass(frozen=True)
class LinearScorer:
    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability of a good text; the mean weight of its words decides."""
        slots = WordSlots(len(self.weights))
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            at, share = features(text or "", slots)
            out[i] = self.weights[at] @ share + self.bias
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, slots: int,
               steps: int = 150, rate: float = 0.5, ridge: float = 1e-5) -> LinearScorer:
    """Logistic regression on soft labels by Adagrad over the whole sample."""
    row = np.repeat(np.arange(len(rows)), [len(at) for at, _ in rows])
    at = np.concatenate([a for a, _ in rows]) if rows else np.zeros(0, dtype=np.int64)
    share = np.concatenate([s for _, s in rows]) if rows else np.zeros(0)
    weights, bias, seen, seen_bias = np.zeros(slots), 0.0, np.full(slots, 1e-8), 1e-8
    for _ in range(steps if len(rows) else 0):
        margin = np.bincount(row, share * weights[at], len(rows)) + bias
        error = (1 / (1 + np.exp(-margin)) - target) / len(rows)
        slope = np.bincount(at, share * error[row], slots) + ridge * weights
        seen += slope ** 2
        weights -= rate * slope / np.sqrt(seen)
        seen_bias += error.sum() ** 2
        bias -= rate * error.sum() / np.sqrt(seen_bias)
    return LinearScorer(weights.astype(np.float32), float(bias))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = 8_000,
          slots: int = 1 << 16) -> LinearScorer:
    """Fit the scorer.  Vote patterns are counted over all documents.

    The linear model is fitted on at most ``sample_docs`` documents, drawn by a
    hash of their id.
    """
    pattern = vote_pattern(F.col(text_col))
    counted = docs.select(pattern.alias("pattern")).groupBy("pattern").count().toPandas()
    patterns, counts = counted["pattern"].to_numpy(), counted["count"].to_numpy()
    posterior = dict(zip(patterns.tolist(), good_probability(patterns, counts).tolist()))
    share = min(1.0, 0.9 * sample_docs / max(int(counts.sum()), 1))
    drawn = docs.where(F.pmod(F.xxhash64(F.lit(7), F.col(id_col)), F.lit(1_000_000)) < share * 1_000_000)

    def rows(batches):
        words = WordSlots(slots)
        for batch in batches:
            found = [features(t or "", words) for t in batch["text"]]
            yield pd.DataFrame({"pattern": batch["pattern"], "at": [a for a, _ in found], "share": [s for _, s in found]})

    sample = (drawn.limit(sample_docs).select(F.col(text_col).alias("text"), pattern.alias("pattern"))
              .mapInPandas(rows, "pattern int, at array<bigint>, share array<double>").toPandas())
    target = np.array([posterior.get(p, 0.5) for p in sample["pattern"]])
    return fit_scorer(list(zip(sample["at"], sample["share"])), target, slots)


def score_quality(docs: DataFrame, scorer: LinearScorer, text_col: str = "text") -> Column:
    """Probability that a text is good; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return scores(F.col(text_col))
