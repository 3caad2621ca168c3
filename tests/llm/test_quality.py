"""Quality rules, the weakly labelled classifier and the licence scan."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from basketlens.llm import licenses, quality_rules, weak_quality
from basketlens.llm.license_texts import NOTICES
from tests.llm.texts import odd_documents, prose


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_match_brute_force(spark):
    df, rows = odd_documents(spark)
    extra = spark.createDataFrame([(99, "a b # c d e f\na b # c d e f\n\n \na b", None, 1, "y")], df.schema)
    got = quality_rules.measure_quality(df.union(extra)).select("_row.text", *quality_rules.MEASURES).collect()
    assert len(got) == len(rows) + 3
    for text, *values in got:
        assert tuple(values) == measures(text)


def test_bad_host_loses_doubtful_documents_only(spark):
    symbols = " ".join(w + "#" for w in prose(5, 40).split())
    rows = [(i, symbols, "bad") for i in range(60)] + [(100, prose(9, 40), "bad"), (101, symbols, "good")]
    rows += [(200 + i, prose(200 + i, 40), "good") for i in range(60)] + [(300, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in quality_rules.filter_quality(df).collect()}
    assert kept == {100, 101, *range(200, 260)}
    assert quality_rules.filter_quality(df.limit(0)).count() == 0


def test_doubtful_documents_stay_on_clearly_better_hosts_only(spark):
    symbols = " ".join(w + "#" for w in prose(5, 40).split())
    # A tenth to a fifth of the usual hosts' documents is doubtful, and one in a hundred of the better host's.
    rows = [(1000 * h + i, symbols if i < 10 + 2 * h else prose(i, 40), f"host{h}") for h in range(6) for i in range(100)]
    rows += [(9000 + i, symbols if i < 1 else prose(i, 40), "better") for i in range(100)]
    kept = {r["doc_id"] for r in quality_rules.filter_quality(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i for i, text, _ in rows if text != symbols} | {9000}


def test_classifier_learns_without_labels(spark):
    rows = [(i, prose(i, 60)) for i in range(200)]
    rows += [(1000 + i, " ".join(w + "%%%" for w in prose(1000 + i, 60).split())) for i in range(40)]
    rows += [(2000 + i, "word " * 30 + "again " * 30) for i in range(40)]
    df = spark.createDataFrame(rows + [(3000, None), (3001, "")], "doc_id long, text string")
    train, test = df.where("doc_id % 2 = 0"), df.where("doc_id % 2 = 1 and doc_id < 3000")
    scorer = weak_quality.train(train, slots=1 << 12)
    scored = test.select("doc_id", weak_quality.score_quality(test, scorer).alias("score")).collect()
    right = [(r["score"] >= 0.5) == (r["doc_id"] < 1000) for r in scored]
    assert sum(right) >= 0.97 * len(right)
    nothing = df.limit(0)
    assert nothing.select(weak_quality.score_quality(nothing, weak_quality.train(nothing, slots=64))).count() == 0


def test_every_license_find_has_its_place(spark):
    size = len(re.findall("[a-z0-9]+", NOTICES["mit"].lower()))
    text = f"one two {NOTICES['mit']} {'word ' * 40} {NOTICES['mit']} end"
    df = spark.createDataFrame([(1, text), (2, "a b under the mit license"), (3, None)], "doc_id long, text string")
    spans = licenses.license_spans(df).collect()
    assert sorted((r["start"], r["length"], r["cover"]) for r in spans if not r["exact"]) == [
        (2, size, 1.0), (size + 42, size, 1.0)]
    assert [(r["label"], r["start"]) for r in spans if r["doc_id"] == 2] == [("mit", 2)]


def test_repeated_fragments_are_no_notice(spark):
    isc = " ".join(NOTICES["isc"].split())
    edited = isc.replace("any purpose", "any lawful purpose").replace("modify, and/or", "modify and")
    rows = [(1, "permission to use " * 7), (2, "to use copy modify " * 5 + "permission to use"), (3, edited), (4, isc)]
    got = {r["doc_id"]: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i]["labels"] for i in range(1, 5)] == ["", "", "isc", "isc"]
    assert got[1]["score"] == 0 and 0.8 <= got[3]["score"] < 1 and got[4]["score"] == 1


def places(text, phrase):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = len(phrase.split())
    return len(words), [i for i in range(len(words) - size + 1) if words[i:i + size] == phrase.split()]


def test_phrases_match_brute_force(spark):
    rng = random.Random(3)
    pool = " ".join(licenses.PHRASES.values()).split() + ["MIT", "License", "É", "cc-by", "by-nc"]
    docs = [(i, " ".join(rng.choices([*pool, *licenses.PHRASES.values()], k=rng.randint(0, 40)))) for i in range(80)]
    df = spark.createDataFrame(docs + [(99, None)], "doc_id long, text string")
    for r in licenses.find_licenses(df).collect():
        found = {label: places(dict(docs).get(r["doc_id"]), phrase) for label, phrase in licenses.PHRASES.items()}
        starts = sorted(i for _, at in found.values() for i in at)
        assert (r["n_words"], r["n_base"]) == (found["mit"][0], len(starts))
        assert (r["first_word"], r["last_word"]) == ((starts[0], starts[-1]) if starts else (None, None))
        assert r["base_labels"] == ",".join(sorted(label for label, (_, at) in found.items() if at))


def test_license_phrases_and_notices(spark):
    notice = " ".join(NOTICES["mit"].split())
    changed = notice.replace("free of charge", "entirely free of any charge").replace("publish, ", "")
    rows = [(1, f"{prose(1, 30)} Released UNDER the MIT-License. under the mit license"), (2, changed), (3, None),
            (4, "Licensed under CC BY-NC 4.0"), (5, "permission is hereby granted"), (6, ""), (7, prose(7, 5000)),
            (8, "Apache License, Version 2.0 cc by")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit("clash"))
    got = {r["doc_id"]: r for r in licenses.find_licenses(df).collect()}
    assert len(got) == len(rows)
    start = len(prose(1, 30).lower().replace(".\n", " ").split()) + 1
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"]) == (2, start, start + 4)
    assert got[1]["base_labels"] == "mit" and got[1]["score"] == 1.0
    assert (got[2]["n_base"], got[2]["first_word"], got[2]["labels"]) == (0, None, "mit")
    assert [got[i]["labels"] for i in (3, 4, 5, 6, 7, 8)] == ["", "cc-by-nc", "", "", "", "apache-2"]
    assert licenses.find_licenses(df.union(df)).count() == 2 * len(rows)
    assert licenses.find_licenses(df.limit(0)).count() == 0
