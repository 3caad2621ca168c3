"""Corpus jobs over stored tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import (conversation_trie, language_id, licenses, line_dedup, neighbours, packing, piece_coding, quality_rules, sharding,
                            simhash, spelling, substring_dedup, weak_quality)
from basketlens.llm.common import read_table, stored


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector by id."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that 50-byte strings of earlier documents cover, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    done = substring_dedup.remove_repeated_strings(docs, min_bytes=50)
    return done.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it stays, given its source's record."""
    docs = read_table(spark, tables_dir, "documents")
    measured = stored(quality_rules.measure_quality(docs, keep=["doc_id"]), "quality-measures")
    return quality_rules.judge_documents(measured).select(
        "_row.doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def coded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    return piece_coding.encode_documents(read_table(spark, tables_dir, "documents"),
                                         tokenizer_file("piece_bpe_32k.model"))


def _ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC32 of each row's ids as little-endian 32-bit integers."""
    values, offsets = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A digest of every document's token pieces and their place in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  "doc_id", "text", length=2048)
    digest = F.arrow_udf(_ids_crc32, "bigint")
    return packing.pack_pieces(pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length",
                                             digest("ids").alias("ids_crc32")), length=2048)


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards with the corpus' mixture of sources, their rows' sizes and checksums."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group of near duplicates."""
    docs = read_table(spark, tables_dir, "documents")
    prints = stored(docs.select("doc_id", simhash.simhash(F.col("text"), 3).alias("fingerprint")), "document-prints")
    return simhash.near_duplicates(prints, "doc_id", max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines and the long lines that an earlier place holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, min_lines=2, passage_words=50).select(
        "_row.doc_id", "n_lines", "n_removed", "n_runs", "copies", "kept_text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being a good text, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    scorer = weak_quality.train(docs)
    return (docs.select("doc_id", weak_quality.score_quality(docs, scorer).alias("score"))
            .withColumn("kept", F.col("score") >= 0.5))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(F.lit(2))
    found = language_id.identify_language(docs, language_id.learn_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def shared_conversation_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all beginnings that conversations share within families of twenty, with subtree totals."""
    turns = conversation_trie.conversation_turns(read_table(spark, tables_dir, "conversations"))
    return conversation_trie.prefix_trie(conversation_trie.share_beginnings(stored(turns, "turns"), family=20, most=3))


def spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeated word of seven letters or more, and the frequent word it is a variant of."""
    words = spelling.corpus_words(read_table(spark, tables_dir, "documents"), min_letters=7)
    return spelling.spelling_variants(words.where("n >= 2"), ratio=10)
