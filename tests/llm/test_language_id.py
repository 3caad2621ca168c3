"""Language identification: phrases against plain substring search, and accuracy on held-out documents."""

import random

import numpy as np
import pytest

from basketlens.llm import jobs, language_id
from tests.conftest import data_dir


def phrases_in(text: bytes, sample: bytes) -> int:
    """Cut ``text`` greedily into the longest strings that ``sample`` holds, unknown bytes standing alone."""
    count = 0
    for start in range(0, len(text), language_id.STRETCH):
        part, at = text[start:start + language_id.STRETCH], 0
        while at < len(part):
            end = at + 1
            while end < len(part) and part[at:end + 1] in sample:
                end += 1
            at, count = end, count + 1
    return count


def test_phrases(monkeypatch):
    monkeypatch.setattr(language_id, "STRETCH", 50)
    rng = random.Random(1)
    samples = {name: bytes(rng.choices(letters, k=400)) for name, letters in [("x", b"aab c"), ("y", b"abcd\xc3\xa9 ")]}
    texts = [b"", b"z", b"zzaz"] + [bytes(rng.choices(b"abcdz\xc3 ", k=rng.randrange(1, 170))) for _ in range(40)]
    model = language_id.build_model(samples)
    expected = [[phrases_in(text, samples[lang]) for lang in model.languages] for text in texts]
    assert np.array_equal(language_id.count_phrases(texts, model), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, folder):
    found = jobs.document_languages(spark, data_dir(folder))
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    assert found.count() == docs.count()
    checked = found.where("held_out").join(docs.where("lang is not null and text rlike '[a-z]'"), "doc_id").toPandas()
    assert len(checked) > 200 and checked["score"].between(0, 1).all()
    assert (checked["lang_pred"] == checked["lang"]).mean() > 0.98


def test_odd_texts(spark):
    rows = [("en", "the cat and the dog"), ("en", "the cat and the dog"), ("fr", "le chat et le chien"), (None, "the hat"),
            ("fr", None), ("xx", "123"), ("fr", ""), (None, "12 ½ !?"), (None, "Ж"), (None, "the dog, " * 50_000)]
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    model = language_id.learn_languages(docs)
    assert model.languages == ["en", "fr"]
    found = docs.select("text", language_id.identify_language(docs, model).alias("lang")).collect()
    assert [r["lang"]["lang"] for r in found] == ["en", "en", "fr", "en", "und", "und", "und", "und", "en", "en"]
    assert found[8]["lang"]["score"] == pytest.approx(0, abs=0.1)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(None, "the cat")], "lang string, text string")
    model = language_id.learn_languages(docs)
    assert docs.select(language_id.identify_language(docs, model).alias("l")).first()["l"]["lang"] == "und"
    assert docs.limit(0).select(language_id.identify_language(docs, model)).count() == 0
    one = language_id.learn_languages(spark.createDataFrame([("en", "the cat")], "lang string, text string"))
    assert tuple(docs.select(language_id.identify_language(docs, one).alias("l")).first()["l"]) == ("en", 1.0)
