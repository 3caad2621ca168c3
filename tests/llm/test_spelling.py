"""Spelling variants, against comparing all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from basketlens.llm import jobs, spelling
from tests.conftest import data_dir


def near(a: str, b: str) -> bool:
    """Exactly one inserted, deleted or replaced letter apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(n: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    shortened = {}
    for w in n:
        for i in range(len(w)):
            for hole in (w[:i] + w[i + 1:], w[:i] + "*" + w[i + 1:]):
                shortened.setdefault(hole, set()).add(w)
    found = {w: set() for w in n}
    for hole, words in shortened.items():
        for a in words | ({hole} & n.keys()):
            found[a] |= {b for b in words | ({hole} & n.keys()) if a != b and near(a, b)}
    form = {}
    for w, others in found.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(found[w]), n.get(form[w])) for w in n}


def result(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len(rows) == len({r["word"] for r in rows})
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def expected_words(docs) -> Counter:
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    return counts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_corpus(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    words = {w: n for w, n in expected_words(docs).items() if len(w) >= 7 and n >= 2}
    assert result(jobs.spelling_groups(spark, data_dir(folder))) == expected_variants(words)


@pytest.mark.parametrize("subtree_words", [1, 50_000])
def test_made_up_words(spark, monkeypatch, subtree_words):
    """Random words over few letters have many neighbours; small subtrees cut off many levels of the trie."""
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree_words)
    monkeypatch.setattr(spelling, "CHUNK", 500)
    rng = random.Random(3)
    n = {"".join(rng.choice("abqrÉé") for _ in range(rng.randrange(1, 7))): rng.choice([1, 2, 30, 400, 5000])
         for _ in range(900)}
    n["a" * 30_000], n["a" * 15_000 + "q" + "a" * 15_000] = 5, 60
    words = spark.createDataFrame(list(n.items()), "word string, n bigint").repartition(3)
    long_ones = {w: n.pop(w) for w in list(n) if len(w) > 100}
    got = result(spelling.spelling_variants(words))
    a, b = sorted(long_ones, key=len)
    assert got.pop(a) == (b, b, 5, 1, 60) and got.pop(b) == (None, b, 60, 1, None)
    assert got == expected_variants(n)


def test_nothing_to_compare(spark):
    docs = spark.createDataFrame([(1, None, 7), (2, "", 7), (None, "Wonderful WONDERFUL", 7), (3, "one two", 7)],
                                 "doc_id long, text string, word long")
    words = spelling.corpus_words(docs)
    assert [tuple(r) for r in words.collect()] == [("wonderful", 2)]
    assert result(spelling.spelling_variants(words)) == {"wonderful": (None, "wonderful", 2, 0, None)}
    assert spelling.spelling_variants(words.where("n > 2")).count() == 0
