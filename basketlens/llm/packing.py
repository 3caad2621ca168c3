"""Pack documents into training sequences of a fixed number of tokens.

Longer documents are cut into full pieces, the first of which may be shorter.
A full piece is a sequence of its own.  The rest is packed by minimum bin slack:
the longest piece left opens a
sequence, and a subset-sum table over the lengths still available, one bit per
sum, finds the fullest way to fill it; those pieces are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import stored

# Pieces that are packed together.
GROUP_PIECES = 10_000
# How the byte-level vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=1)
def load_encoding(tokenizer_file: str):
    """A byte-level BPE tokenizer file as a tiktoken encoding, which gives the same ids in a quarter of the time."""
    import json

    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        stored = json.load(f)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    # The file writes each byte as a printable character: itself, or the next one from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank
             for token, rank in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("stored", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, length: int,
                 end_id: int = 0) -> DataFrame:
    """Pieces of every document's token ids, each document closed by ``end_id``.

    Columns ``id``, ``piece``, ``start`` (ids before it), ``length`` and
    ``ids``.  A null text is empty: one piece with the closing id.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_file)
        end = np.array([end_id], dtype=np.int32)
        for batch in batches:
            rows, places, ids = [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids += [encoding.encode_to_numpy(text or "", allowed_special="all").astype(np.int32), end]
                n = len(ids[-2]) + 1
                cuts = [0, *range(n % length or length, n + 1, length)]
                rows += [row] * (len(cuts) - 1)
                places += [(k, a, b - a) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if rows:
                piece, start, size = np.array(places, dtype=np.int64).T
                offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))],
                    names=["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pieces, f"id {kind}, piece int, start bigint, length bigint, ids array<int>")


def fullest(room: int, counts: np.ndarray) -> list[int]:
    """Lengths, each available ``counts[length]`` times, with the largest sum up to ``room``."""
    sums, mask, steps = 1, (1 << room + 1) - 1, []
    for size in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        for _ in range(min(int(counts[size]), room // size)):
            grown = sums | (sums << size) & mask
            if grown == sums:
                break
            steps.append((size, sums))
            sums = grown
            if sums >> room:
                break
        if sums >> room:
            break
    left, chosen = sums.bit_length() - 1, []
    for size, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(size)
            left -= size
    return chosen


def minimum_slack_bins(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece, packed into bins of ``size``."""
    order = np.argsort(lengths, kind="stable")
    ends = np.cumsum(np.bincount(lengths, minlength=size + 1))
    counts = np.bincount(lengths, minlength=size + 1)
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    bin_no, longest = 0, size
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return bins, offsets
        counts[longest] -= 1
        chosen, at = [longest], 0
        for more in fullest(size - longest, counts):
            counts[more] -= 1
            chosen.append(more)
        for piece in chosen:
            ends[piece] -= 1
            row = order[ends[piece]]
            bins[row], offsets[row] = bin_no, at
            at += piece
        bin_no += 1


def pack_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces``, which have a ``length`` column, with their ``sequence_id`` and ``offset``.

    Sequences hold up to ``length`` tokens without gaps.  Pieces are packed by
    their lengths alone, in groups of about ``GROUP_PIECES`` drawn by a hash, so the
    work spreads over the cluster.  The pieces of each group's emptiest sequences
    are packed again with those of other groups, until one group is left.
    """
    def packs(batches: Iterator[pd.DataFrame], turn: int, last: bool) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"length": []})], ignore_index=True)
        if len(rows):
            # The same order in every attempt, so that a repeated task gives the same sequences.
            rows = rows.sort_values(["length", "_key"], ignore_index=True)
            bins, offsets = minimum_slack_bins(rows["length"].to_numpy(), length)
            filled = np.bincount(bins, rows["length"])
            # At most a tenth of the sequences, so that every turn is much smaller than the one before.
            again = (filled < length) & (np.argsort(np.argsort(filled, kind="stable")) <= len(filled) // 10) & (not last)
            # Lower ids are those of full pieces.
            first = (turn << 56) + (TaskContext.get().partitionId() << 32)
            yield rows.assign(sequence_id=first + bins, offset=offsets, again=again[bins])

    pieces = stored(pieces.withColumn("_key", F.monotonically_increasing_id()), "token-pieces")
    full, short = pieces.where(F.col("length") == length), pieces.where(F.col("length") < length)
    left, groups, turn, places = short.select("_key", "length"), short.count() // GROUP_PIECES + 1, 1, None
    while groups:
        placed = stored(left.repartition(groups, F.xxhash64("_key")).mapInPandas(
            partial(packs, turn=turn, last=groups == 1),
            "_key bigint, length bigint, sequence_id bigint, offset bigint, again boolean"), "piece-places")
        done = placed.where(~F.col("again")).select("_key", "sequence_id", "offset")
        places = places.union(done) if places else done
        left = placed.where("again").select("_key", "length")
        groups, turn = min(left.count() // GROUP_PIECES + 1, groups - 1), turn + 1
    alone = full.withColumn("sequence_id", F.col("_key")).withColumn("offset", F.lit(0).cast("bigint"))
    # The same plan at every size: each short piece is shuffled once.
    return alone.unionByName(short.join(places.hint("merge"), "_key")).drop("_key")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 2048) -> DataFrame:
    """Every document's token pieces with their ``ids``, ``sequence_id`` and ``offset``.

    The ids of a sequence's pieces, in order of ``offset``, are its tokens.
    """
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col, length)
    return pack_pieces(pieces, length).withColumnRenamed("id", id_col)
