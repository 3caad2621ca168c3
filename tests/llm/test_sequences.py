"""Tokens, packing, shards and nearest neighbours."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from basketlens.llm import neighbours, packing, piece_coding, sharding
from basketlens.llm.jobs import tokenizer_file
from tests.llm.texts import odd_documents


def test_pieces_equal_the_model_and_decode(spark):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    df, rows = odd_documents(spark)
    got = piece_coding.encode_documents(df, tokenizer_file("piece_bpe_32k.model")).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert len(got) == df.count()
    for r in got:
        assert list(r["ids"]) == model.encode(texts[r["doc_id"]]) and r["exact"]


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    df, rows = odd_documents(spark)
    got = packing.pack_documents(df.dropDuplicates(["doc_id"]), tokenizer_file("byte_bpe_50k.json"), length=512).collect()
    sizes = {r[0]: len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows}
    placed, bins = defaultdict(list), defaultdict(list)
    for r in got:
        placed[r["doc_id"]].append((r["start"], r["length"]))
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces, size in [*((p, sizes[d]) for d, p in placed.items()), *((b, 0) for b in bins.values())]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at == size or not size and at <= 512
    assert placed.keys() == sizes.keys() and len(bins) <= sum(sizes.values()) // 512 + 2


def test_sequences_hold_the_documents_tokens(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    df, rows = odd_documents(spark)
    got = packing.pack_documents(df.dropDuplicates(["doc_id"]), tokenizer_file("byte_bpe_50k.json"), length=512).collect()
    tokens = defaultdict(list)
    for r in sorted(got, key=lambda r: (r["doc_id"], r["piece"])):
        assert len(r["ids"]) == r["length"]
        tokens[r["doc_id"]] += r["ids"]
    assert tokens == {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}


def test_groups_share_their_last_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    lengths = np.random.default_rng(1).integers(1, 60, 2000).tolist()
    df = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    got = packing.pack_pieces(df, 128).collect()
    filled = Counter()
    for r in got:
        filled[r["sequence_id"]] += r["length"]
    assert sorted((r["id"], r["length"]) for r in got) == list(enumerate(lengths)) and max(filled.values()) <= 128
    assert len(filled) <= sum(lengths) // 128 + 2


def test_fullest_combination():
    counts = np.bincount([3, 3, 5, 9], minlength=20)
    assert sorted(packing.fullest(11, counts)) == [3, 3, 5]
    assert packing.fullest(2, counts) == [] and sum(packing.fullest(13, counts)) == 12


def test_shards_match_the_mixture(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 7}") for i in range(6000)] + [(7000, None), (7000, None)]
    df = spark.createDataFrame(rows, "doc_id long, source string").withColumn("shard_note", F.lit(1))
    got = sharding.assign_shards(df, 16).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(got) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in got} == {(s, k) for s, n in sizes.items() for k in range(n)}
    for source in ("big", "s0", "s3"):
        share = Counter(r["shard"] for r in got if r["source"] == source)
        assert all(abs(share[s] - share.total() / 16) <= 2 for s in range(16))
    assert sharding.assign_shards(df.limit(0), 16).count() == 0


def test_neighbours_by_recall_and_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 24))
    vectors[200:600] = vectors[0]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 50 = 0"), 5, block_rows=600).collect()
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: r["rank"]):
        found[r["query_id"]].append(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -2
        hits += len(set(np.lexsort((np.arange(1500), -cosine))[:5].tolist()) & set(found[q]))
    assert found.keys() == set(range(0, 1500, 50)) and hits >= 0.9 * 5 * 30
    assert found[0] == [200, 201, 202, 203, 204] and found[250] == [0, 200, 201, 202, 203]
