"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Distinct fingerprints are joined with themselves in a binary trie: pairs of
nodes are traversed together from the top, differing bits add up, and a pair
is dropped once they exceed the budget.  To spread the trie over the cluster,
the 64 bits are cut into one block more than the budget: two fingerprints
within the budget agree on at least one block, so each rotation that puts a
block on top is split by that block's value, without further checks there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketlens.llm.common import packed, stored
from basketlens.llm.components import connected_components
from basketlens.session import shuffle_partitions

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
# Node pairs that one step of the traversal holds.
FRONTIER = 1_000_000


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash over word shingles; a bit is set if over half of the shingle hashes have it."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, words: int) -> Column:
    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return prints(text)


def trie_links(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, top: int, budget: int) -> Iterator:
    """Pairs of positions whose values differ in at most ``budget`` bits.

    ``values`` is sorted within every range from ``starts`` to ``ends``, whose
    values agree above bit ``top``.  Ranges are trie nodes; a pair of nodes
    with one value each is compared at once.
    """
    ranges = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])
    stack = [(top, ranges[:, ends - starts > 1])]
    while stack:
        bit, pairs = stack.pop()
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(values[a] ^ values[b]) <= budget
        yield a[near], b[near]
        pairs = pairs[:, ~single]
        if bit < 0 or not pairs.shape[1]:
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_lo, a_hi, b_lo, b_hi, used = pairs
        a_mid, b_mid = a_hi - (ones[a_hi] - ones[a_lo]), b_hi - (ones[b_hi] - ones[b_lo])
        children = [(a_lo, a_mid, b_lo, b_mid, used), (a_mid, a_hi, b_mid, b_hi, used),
                    (a_lo, a_mid, b_mid, b_hi, used + 1)]
        mixed = a_lo != b_lo  # a node paired with itself has one mixed pair of children only
        children.append(tuple(x[mixed] for x in (a_mid, a_hi, b_lo, b_mid, used + 1)))
        pairs = np.concatenate([np.stack(c) for c in children], axis=1)
        filled = (pairs[1] > pairs[0]) & (pairs[3] > pairs[2]) & (pairs[4] <= budget)
        alone = (pairs[0] == pairs[2]) & (pairs[1] - pairs[0] == 1)
        stack.append((bit - 1, pairs[:, filled & ~alone]))


def spanning_labels(n: int, links: Iterator) -> np.ndarray:
    """For n nodes the smallest node that the links connect each one with."""
    label = np.arange(n)
    for a, b in links:
        while len(a):
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while (label[label] != label).any():
                label = label[label]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
    return label


def _block_links(block_bits: int, budget: int):
    """Links within the blocks of one partition, sorted by block and value; at most one per fingerprint."""
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(rows: pd.DataFrame) -> pd.DataFrame:
            turned = rows["turned"].to_numpy().view(np.uint64)
            turn = rows["turn"].to_numpy().astype(np.uint64)
            group = turned >> np.uint64(64 - block_bits)
            new = np.flatnonzero((group[1:] != group[:-1]) | (turn[1:] != turn[:-1])) + 1
            starts, ends = np.r_[0, new], np.r_[new, len(turned)]
            label = spanning_labels(len(turned), trie_links(turned, starts, ends, 63 - block_bits, budget))
            at = np.flatnonzero(label != np.arange(len(label)))
            back = lambda v, t: ((v >> t) | (v << (np.uint64(64) - t) % np.uint64(64))).view(np.int64)
            return pd.DataFrame({"a": back(turned[at], turn[at]), "b": back(turned[label[at]], turn[at])})

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows["turn"] == rows["turn"].iloc[-1]) & (rows["block"] == rows["block"].iloc[-1])
            held = rows[last]
            if not last.all():
                yield found(rows[~last])
        if held is not None and len(held):
            yield found(held)

    return links


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_bits`` of each other."""
    blocks = max_bits + 1
    size = 64 // blocks
    turns = []
    for k in range(blocks):
        value, turn = F.col("fingerprint"), k * size
        turned = F.shiftleft(value, turn).bitwiseOR(F.shiftrightunsigned(value, 64 - turn)) if turn else value
        turns.append(F.struct(F.lit(turn).alias("turn"), turned.alias("turned"),
                              F.shiftrightunsigned(turned, 64 - size).alias("block")))
    spread = prints.select(F.explode(F.array(*turns)).alias("t")).select("t.*")
    # Signed order is fine below the top block, where all values of a block agree.
    sorted_blocks = (spread.repartition(shuffle_partitions(prints.sparkSession), "turn", "block")
                     .sortWithinPartitions("turn", "block", "turned"))
    return sorted_blocks.mapInPandas(_block_links(size, max_bits), "a bigint, b bigint")


def near_duplicates(fingerprints: DataFrame, id_col: str, max_bits: int) -> DataFrame:
    """Add ``component_id``, the smallest id reachable over links of ``max_bits`` or fewer differing bits.

    ``fingerprints`` is a stored table with ``fingerprint``.  Equal fingerprints
    are reduced to one before the search, however many rows share them.
    """
    prints = stored(fingerprints.groupBy("fingerprint").agg(F.min(id_col).alias("_first")), "fingerprints")
    roots = connected_components(fingerprint_links(prints, max_bits))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "_first", F.coalesce("root", "fingerprint").alias("_root"))
    first = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    members = stored(rooted.join(first, "_root").select("fingerprint", "component_id"), "fingerprint-groups")
    return fingerprints.join(members, "fingerprint")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id; columns unchanged.

    Texts without words share fingerprint zero and so are one group.  Of rows
    that share the smallest id, one stays.
    """
    rows = stored(docs.select(packed(docs), F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_at"),
                              simhash(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprinted-documents")
    groups = near_duplicates(rows.select("_id", "_at", "fingerprint"), "_id", max_bits)
    groups = stored(groups.select("component_id", "_id", "_at"), "near-duplicates")
    first = groups.groupBy("component_id").agg(F.min(F.struct("_id", "_at"))["_at"].alias("_at"))
    gone = stored(groups.join(first, "_at", "left_anti").select("_at"), "near-duplicates-gone")
    return rows.join(gone, "_at", "left_anti").select("_row.*")
