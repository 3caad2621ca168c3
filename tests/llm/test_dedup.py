"""Near-duplicate, substring and line deduplication against brute force."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm import line_dedup, simhash, substring_dedup
from basketlens.llm.suffix_array import suffix_array
from tests.llm.texts import odd_documents, prose


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=30))
def test_suffix_array_orders_all_suffixes(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def strings_removed(docs, size):
    """Per document id the bytes left, comparing every string with every earlier document's."""
    first = {}
    data = {i: (t or "").encode() for i, t in docs}
    for i in sorted(data):
        for k in range(len(data[i]) - size + 1):
            first.setdefault(data[i][k:k + size], i)
    left = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - size + 1):
            if first[b[k:k + size]] < i:
                gone[k:k + size] = b"\1" * size
        left[i] = bytes(x for x, g in zip(b, gone) if not g)
    return left


def test_repeated_strings_match_brute_force(spark):
    df, rows = odd_documents(spark)
    got = substring_dedup.remove_repeated_strings(df, min_bytes=50).select("row.doc_id", "kept").collect()
    expected = strings_removed([r[:2] for r in rows], 50)
    assert len(got) == df.count()
    assert all(bytes(r["kept"]) == expected[r["doc_id"]] for r in got)
    assert len(expected[8]) < 500 and expected[5] == b""


def test_repeated_strings_with_many_borders(spark):
    # Passages cut at random places meet different neighbours in every document.
    rng = random.Random(4)
    pool = [prose(100 + k, 60) for k in range(5)]
    docs = [(i, "".join(p[a:a + rng.randint(20, 120)] for p in rng.choices(pool, k=6) for a in [rng.randrange(200)]))
            for i in range(60)]
    got = substring_dedup.remove_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string"), min_bytes=50)
    expected = strings_removed(docs, 50)
    assert {r["doc_id"]: bytes(r["kept"]) for r in got.select("row.doc_id", "kept").collect()} == expected


def test_passages_keep_whole_characters_and_columns(spark):
    df, _ = odd_documents(spark)
    kept = substring_dedup.remove_repeated_passages(df)
    assert kept.columns == df.columns and kept.count() == df.count()
    assert all("�" not in (r["text"] or "") for r in kept.collect())
    assert substring_dedup.remove_repeated_passages(df.limit(0)).count() == 0


def components(values, bits):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_fingerprint_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2 ** 64, 12, dtype=np.uint64)
    values = [0, 0, 1, 2 ** 63]
    for c in centres.tolist():
        for _ in range(15):
            for bit in rng.integers(0, 64, rng.integers(0, 4)).tolist():
                c ^= 1 << bit
            values.append(c)
    signed = [v - 2 ** 64 if v >= 2 ** 63 else v for v in values]
    df = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")
    got = dict(simhash.near_duplicates(df, "id", 2).select("id", "component_id").collect())
    assert [got[i] for i in range(len(values))] == components(values, 2)


def test_one_document_of_each_group_stays(spark):
    df, rows = odd_documents(spark)
    kept = simhash.keep_one_per_group(df)
    ids = sorted(r["doc_id"] for r in kept.collect())
    # Texts without words are one group, the repeated sentence another; repeated rows leave one.
    assert kept.columns == df.columns and len(ids) == len(set(ids))
    assert {1, 4, 7} <= set(ids) and not {2, 3, 5} & set(ids)
    assert simhash.keep_one_per_group(df.limit(0)).count() == 0


def lines_left(docs, size):
    first, left = {}, {}
    lines = {i: t.split("\n") for i, t in docs if t is not None}
    for i in sorted(lines):
        for k in range(len(lines[i]) - size + 1):
            first.setdefault(tuple(lines[i][k:k + size]), (i, k))
    for i, ls in lines.items():
        gone = {k + d for k in range(len(ls) - size + 1) if first[tuple(ls[k:k + size])] != (i, k) for d in range(size)}
        left[i] = "\n".join(x for k, x in enumerate(ls) if k not in gone)
    return left


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(5)
    docs = [(i, "\n".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 12)))) for i in range(40)]
    df = spark.createDataFrame(docs + [(90, None), (91, "")], "doc_id long, text string")
    for size in (1, 2, 3):
        got = dict(line_dedup.dedup_lines(df, min_lines=size).select("_row.doc_id", "kept_text").collect())
        expected = lines_left(docs + [(91, "")], size)
        assert got.pop(90) is None and got == expected


def test_long_line_between_different_lines_goes(spark):
    long, short = " ".join(prose(1, 50).split()), " ".join(prose(2, 49).split())
    docs = [(1, f"a\n{long}\nb\n{short}"), (2, f"c\n{long}\nd\n{short}\ne"), (3, long), (4, f"{long}\n{short}\ne\nf"),
            (5, f"g\n{long}\n{long}\nh")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r[0]: r[1:] for r in line_dedup.dedup_lines(df).select("_row.doc_id", "n_removed", "n_runs", "kept_text").collect()}
    assert got == {1: (0, 0, docs[0][1]), 2: (1, 1, f"c\nd\n{short}\ne"), 3: (1, 1, ""), 4: (3, 1, "f"), 5: (2, 1, "g\nh")}


def test_copied_lines_name_the_place_they_copy_for_longest(spark):
    docs = [(1, "a\nb\nx"), (2, "a\nb\nc\nd\ne\nf\ng"), (3, "h\na\nb\nc\nd\ne\nf\ni"), (4, "c\nj\nd\nk\nd\nk")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = dict(line_dedup.dedup_lines(df).select("_row.doc_id", "copies").collect())
    assert got[1] is None and got[2] == [(0, 2, 1, 0)] and got[4] == [(4, 6, 4, 2)]
    # Two lines stand in document 1 first, but all six in document 2.
    assert (1, 7, 2, 0) in got[3]


def test_every_copy_equals_its_source(spark):
    rng = random.Random(8)
    docs = {i: [rng.choice("abc") for _ in range(rng.randint(1, 30))] for i in range(30)}
    df = spark.createDataFrame([(i, "\n".join(x)) for i, x in docs.items()], "doc_id long, text string")
    for doc, removed, copies in line_dedup.dedup_lines(df, min_lines=3).select("_row.doc_id", "n_removed", "copies").collect():
        covered = set()
        for first, past, source, line in copies or []:
            assert past - first >= 3 and (source, line) < (doc, first)
            assert docs[doc][first:past] == docs[source][line:line + past - first]
            covered.update(range(first, past))
        assert len(covered) == removed


def test_line_dedup_keeps_rows_and_columns(spark):
    df, _ = odd_documents(spark)
    kept = line_dedup.remove_repeated_lines(df)
    assert kept.columns == df.columns and kept.count() == df.count()
    assert line_dedup.remove_repeated_lines(df.limit(0)).count() == 0
