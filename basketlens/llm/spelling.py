"""Spelling variants: words one letter apart, found with a trie of letter-group counts.

Letters fall into sixteen groups, and a word's counts per group are its path in
the trie.  One inserted letter raises one count by one; one replaced letter also
lowers one.  So a depth-first search for a word's neighbours may leave the word's
own path upwards once and downwards once, and compares letters at the leaves only.

The trie is never in one place.  Its top levels are cut off: every subtree is a
group of a shuffle, and a word is sent to the few subtrees that its budget
reaches.  The larger the vocabulary, the more levels are cut off, so that
subtrees keep their size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import stored

GROUPS = 16
SUBTREE_WORDS = 50_000   # words per subtree aimed at
CHUNK = 1 << 20          # search states, or letters compared, held at once
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def corpus_words(docs: DataFrame, min_letters: int = 7, slip_every: int = 31) -> DataFrame:
    """``word`` and its number of occurrences ``n``, with sparse slips of the pen built in.

    Words are runs of letters A-Z, a-z and U+00C0 to U+00FF, of which A-Z are
    lower-cased.  Where the CRC-32 of ``<doc_id>:<word>`` is a multiple of
    ``slip_every``, the word loses the letter at that number modulo its length, so
    that a known share of words is misspelled.  Words of documents without id stay
    as they are.  Words of fewer than ``min_letters`` letters and null texts give
    nothing.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_letters},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", UPPER, LOWER).alias("run"))
    words = words.select("run", F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("run"))).alias("h"))
    at = (F.col("h") % F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    word = F.when(F.col("h") % slip_every == 0, slipped).otherwise(F.col("run"))
    return words.groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.length("word") >= min_letters)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All letters as bytes, and the words' lengths: the alphabet ends at U+00FF."""
    texts = [w.encode("latin-1") for w in words.to_pylist()]
    return np.frombuffer(b"".join(texts), np.uint8), np.fromiter(map(len, texts), np.int64, len(texts))


def _group_counts(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    of = np.repeat(np.arange(len(lengths)) * GROUPS, lengths)
    return np.bincount(of + letters % GROUPS, minlength=len(lengths) * GROUPS).reshape(-1, GROUPS)


def _reach(top: int) -> list[tuple[int, np.ndarray]]:
    """(added letters, change per cut-off level) of every subtree that a word must search.

    Only longer words and, among equally long ones, paths that first leave upwards
    are searched, so each pair of words is found from one side.
    """
    unit, same = np.eye(top, dtype=np.int64), np.zeros(top, np.int64)
    ways = [(1, same), (0, same)] + [(longer, unit[i]) for longer in (1, 0) for i in range(top)]
    return ways + [(0, unit[i] - unit[j]) for i in range(top) for j in range(i + 1, top)]


def _send_to_subtrees(top: int):
    ways = _reach(top)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, lengths = _letters(batch["word"])
            own = np.column_stack([lengths, _group_counts(letters, lengths)[:, :top]])
            everyone = np.arange(len(own))
            for searches, (longer, change) in [(False, (0, ways[1][1])), *[(True, way) for way in ways]]:
                there = own + np.concatenate([[longer], change])
                rows = everyone[(there >= 0).all(axis=1)]
                subtree = np.ascontiguousarray(there[rows], dtype="<i4")
                keys = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(4 * (top + 1)), len(rows), [None, pa.py_buffer(subtree)]).cast(pa.binary())
                sent = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([keys, pa.array(np.full(len(rows), searches)), sent["word"], sent["n"]],
                                                 ["subtree", "searches", "word", "n"])
    return send


class _Trie:
    """Words of one length, sorted by their group counts; a node is a run of this order."""

    def __init__(self, counts: np.ndarray, first: int, largest: int):
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        self.width = largest + 3   # a search looks up counts from -1 to one above the largest
        node, self.children = np.zeros(len(counts), np.int64), {}
        for level in range(first, GROUPS):
            keys = node * self.width + counts[:, level] + 1
            self.children[level], node = np.unique(keys, return_inverse=True)
        self.starts = np.searchsorted(node, np.arange(node[-1] + 2))

    def search(self, counts: np.ndarray, longer: np.ndarray, up: np.ndarray, down: np.ndarray,
               first: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Chunks of (query, word, has left upwards) whose counts differ within the budget, deepest first."""
        stack = [(first, np.arange(len(counts)), np.zeros(len(counts), np.int64), up, down)]
        while stack:
            level, query, node, up, down = stack.pop()
            if len(query) > CHUNK:
                half = len(query) // 2
                stack += [(level, query[part], node[part], up[part], down[part]) for part in (slice(half), slice(half, None))]
                continue
            if level == GROUPS:
                sizes = self.starts[node + 1] - self.starts[node]
                for part in _parts(sizes, CHUNK):
                    size = sizes[part]
                    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    yield (np.repeat(query[part], size), self.order[np.repeat(self.starts[node[part]], size) + within],
                           np.repeat(up[part], size))
                continue
            keys = node * self.width + counts[query, level] + 1
            may_rise = np.flatnonzero(~up)
            may_fall = np.flatnonzero(up & ~down & ~longer[query])
            at = np.concatenate([np.arange(len(query)), may_rise, may_fall])
            keys = np.concatenate([keys, keys[may_rise] + 1, keys[may_fall] - 1])
            up = np.concatenate([up, np.ones(len(may_rise), bool), up[may_fall]])
            down = np.concatenate([down, down[may_rise], np.ones(len(may_fall), bool)])
            child = np.searchsorted(self.children[level], keys)
            there = self.children[level][np.minimum(child, len(self.children[level]) - 1)] == keys
            if there.any():
                stack.append((level + 1, query[at[there]], child[there], up[there], down[there]))


def _parts(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a row of sizes into slices that add up to about ``limit`` each."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, "right")))
        yield slice(start, stop)
        start = stop


def _one_inserted(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether each longer word is the shorter one with one more letter."""
    after_first = np.logical_or.accumulate(shorter != longer[:, :-1], axis=1)
    return ~(after_first & (shorter != longer[:, 1:])).any(axis=1)


def _one_replaced(query: np.ndarray, word: np.ndarray, from_one_side: np.ndarray) -> np.ndarray:
    """Whether the words differ in one letter; words that search each other count from the smaller one only."""
    differs = query != word
    smaller = (differs & (query < word)).any(axis=1)
    return (differs.sum(axis=1) == 1) & (from_one_side | smaller)


def _search_subtree(table: pa.Table) -> pa.Table:
    """All pairs of near words that one subtree and its searches give, each written from both sides."""
    top = len(table["subtree"][0].as_py()) // 4 - 1
    searches = table["searches"].to_numpy()
    word, n = table["word"].combine_chunks(), table["n"].to_numpy()
    entries, queries = np.flatnonzero(~searches), np.flatnonzero(searches)
    found = [(entries[:0], entries[:0])]
    if len(entries) and len(queries):
        letters, lengths = _letters(word.take(pa.array(entries)))
        size, counts = int(lengths[0]), _group_counts(letters, lengths)
        letters = letters.reshape(-1, size)
        q_letters, q_lengths = _letters(word.take(pa.array(queries)))
        q_counts, q_starts = _group_counts(q_letters, q_lengths), np.cumsum(q_lengths) - q_lengths
        change = counts[0, :top] - q_counts[:, :top]
        trie = _Trie(counts, top, int(max(counts.max(), q_counts.max())))
        step = max(1, CHUNK // size)
        for query, entry, up in trie.search(q_counts, q_lengths < size, (change > 0).any(axis=1),
                                            (change < 0).any(axis=1), top):
            for q_size in (size - 1, size):
                mine = np.flatnonzero(q_lengths[query] == q_size)
                for start in range(0, len(mine), step):
                    part = mine[start:start + step]
                    q, e = query[part], entry[part]
                    spelled = q_letters[q_starts[q][:, None] + np.arange(q_size)]
                    near = _one_inserted(spelled, letters[e]) if q_size < size else _one_replaced(spelled, letters[e], up[part])
                    found.append((queries[q[near]], entries[e[near]]))
    a, b = (np.concatenate([pair[side] for pair in found]) for side in (0, 1))
    one, other = word.take(pa.array(a)), word.take(pa.array(b))
    return pa.table({"word": pa.chunked_array([one, other], pa.string()),
                     "near": pa.chunked_array([other, one], pa.string()),
                     "near_n": np.concatenate([n[b], n[a]])})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of distinct words one letter apart, from both sides.

    ``words`` has one row per ``word`` with its count ``n``; the letters' code
    points end at U+00FF.  Words of any length take part, empty ones do not.
    """
    words = words.where("word != ''").select("word", "n")
    subtrees = max(1, words.count() / SUBTREE_WORDS)
    top = min(GROUPS, 1 + math.ceil(math.log2(subtrees) / 2))
    sent = words.mapInArrow(_send_to_subtrees(top), "subtree binary, searches boolean, word string, n bigint")
    return sent.groupBy("subtree").applyInArrow(_search_subtree, "word string, near string, near_n bigint")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word with the form it is probably a variant of, and the form that this leads to.

    A word's ``form`` is its most frequent near word (the smaller on a tie) if that
    is at least ``ratio`` times as frequent, else null.  ``root`` follows forms to
    the last one and is the word itself where there is none.  ``n_near`` counts
    near words.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    is_variant = form_n >= ratio * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", F.when(is_variant, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(is_variant, form_n).alias("form_n")), "word-forms")
    # Counts grow by the ratio along a chain of forms, so few doublings reach the end of each.
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(int(math.log(most, max(ratio, 2))).bit_length()):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
