"""Small made-up corpora for the corpus operators' tests."""

import random

SCHEMA = "doc_id long, text string, source string, n_words long, kept string"
SENTENCE = "the quick brown fox jumps over the lazy dog near the old river bank on a cold morning"


def prose(seed: int, words: int) -> str:
    """Made-up words, so that texts of different seeds share no phrases."""
    rng = random.Random(seed)
    made = ["".join(rng.choice("abcdeéilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(words)]
    return "".join(w + (".\n" if k % 17 == 16 else " ") for k, w in enumerate(made)).strip()


def odd_documents(spark):
    """Null and empty texts, repeats, shared passages, a very long text, and columns named like results."""
    long_text = prose(1, 30_000)
    rows = [(1, None, "a", 7, "x"), (2, "", "a", None, None), (3, " \n\t ", None, 7, "x"), (4, SENTENCE, "a", 7, "x"),
            (5, SENTENCE, "b", 7, "x"), (6, prose(6, 80) + " " + SENTENCE, "a", 7, "x"), (7, long_text, "a", 7, "x"),
            (8, long_text[500:9000] + " " + prose(8, 50), "b", 7, "x"), (9, "é" * 70 + "\0" * 60, "b", 7, "x"),
            (10, "é" * 60, "c", 7, "x"), (11, "spam " * 200, "c", 7, "x")]
    rows += [(12 + k, prose(12 + k, 40 + 5 * k), "abc"[k % 3], 7, "x") for k in range(20)]
    return spark.createDataFrame(rows + rows[10:12], SCHEMA), rows
