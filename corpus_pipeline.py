"""Turn stored documents into packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, with
the columns of ``docs``; the last one returns the sequences.  Between stages
the result is written and read again, so a lost executor repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm import line_dedup, packing, quality_rules, simhash, substring_dedup
from basketlens.llm.common import read_table, stored
from basketlens.llm.jobs import tokenizer_file


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, given their source's record."""
    return quality_rules.filter_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete runs of two or more lines, and single lines of 50 or more words, that an earlier place holds."""
    return line_dedup.remove_repeated_lines(docs, min_lines=2, passage_words=50)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group whose SimHash fingerprints nearly agree."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of 50 bytes or more that an earlier document holds."""
    return substring_dedup.remove_repeated_passages(docs, min_bytes=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack everything that is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), length=2048)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
