"""Remove byte strings that an earlier document holds already.

Two equal strings of ``min_bytes`` share an anchor: a run of ``GRAM`` bytes
whose hash is the smallest in the string.  So every document names its anchors
only, and an anchor seen in one place needs no more work.  Around the others,
each document sends the context in which such strings can lie.  Equal contexts
collapse to one with the smallest document id; contexts that share an anchor
but differ are sorted by a suffix array, in which equal strings are
neighbours.  Every string that an earlier document holds is marked, and the
marks are applied to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import compress, decompress

from basketlens.llm.common import packed
from basketlens.llm.suffix_array import suffix_array

GRAM = 24
PART_BYTES = 16_000_000
MAX_BUCKETS = 1 << 15
# Bytes hashed together, few enough to stay in a processor's cache.
CHUNK = 1 << 16
HASHES = np.random.default_rng(11).integers(1, 2 ** 32, 256, dtype=np.uint32)
ODD = np.uint32(0x9E3779B1)


def _slide(values: np.ndarray, width: int, combine) -> np.ndarray:
    """``combine`` over each run of ``width`` values, at its first position."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = combine(values[:-step], values[step:]), have + step
    return values


def anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Start positions of all anchors in one document's bytes."""
    if len(data) < min_bytes:
        return np.zeros(0, dtype=np.int64)
    width = min_bytes - GRAM + 1

    def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mixed = a * ODD
        mixed ^= mixed >> np.uint32(15)
        mixed += b
        return mixed

    eight = HASHES[data]
    for step in (1, 2, 4):
        eight = mix(eight[:-step], eight[step:])
    hashes = mix(mix(eight[:-16], eight[8:-8]), eight[16:]) * ODD
    lowest = _slide(hashes, width, np.minimum)
    # A place is an anchor if it holds the lowest hash of any string around it.
    edge = np.zeros(width - 1, dtype=np.uint32)
    return np.flatnonzero(_slide(np.concatenate([edge, lowest, edge]), width, np.maximum) == hashes)


def _ordered(table: pa.Table) -> pa.Table:
    """The part's rows in an order that does not depend on how they arrived, so that a row's number names it."""
    return table.sort_by([("rank", "ascending"), ("hash", "ascending")])


def _documents(table: pa.Table, min_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, text in enumerate(table["text"].to_pylist()):
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        if len(data) >= min_bytes:
            # Long texts are hashed in chunks that overlap by one string less a byte.
            at = [anchors(data[a:a + CHUNK + min_bytes - 1], min_bytes) + a for a in range(0, len(data), CHUNK)]
            yield row, data, np.unique(np.concatenate(at))


def _keys(data: np.ndarray, at: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 more bits of the anchors' content, in one number."""
    grams = np.lib.stride_tricks.sliding_window_view(data, GRAM)[at].view("<u8")
    mixed = grams[:, 0] * np.uint64(0x9E3779B97F4A7C15)
    for k in (1, 2):
        mixed = ((mixed ^ (mixed >> np.uint64(29))) + grams[:, k]) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(32)
    return (mixed >> np.uint64(40)) % np.uint64(buckets) << np.uint64(32) | mixed & np.uint64(0xFFFFFFFF)


def _by_bucket(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Slices of sorted keys that share a bucket."""
    bucket = (keys >> np.uint64(32)).astype(np.int64)
    cuts = np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(bucket)]
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b > a:
            yield int(bucket[a]), slice(a, b)


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of bytes in order, and which of them each row is."""
    found, of = np.unique(np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel(), return_inverse=True)
    return found.view(np.uint8).reshape(-1, rows.shape[1]), of.ravel()


class SubstringDedup:
    """The steps that run on the executors; ``min_bytes`` is the length of the strings compared."""

    def __init__(self, min_bytes: int, buckets: int, whole_characters: bool):
        self.min_bytes, self.buckets, self.whole_characters = min_bytes, buckets, whole_characters
        self.margin = min_bytes - GRAM

    def name_anchors(self, key: tuple, table: pa.Table) -> pa.Table:
        """The part's distinct anchors by bucket; ``many`` holds those that occur in it more than once."""
        found = [_keys(data, at, self.buckets) for _, data, at in _documents(table, self.min_bytes)]
        keys, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        rows = [(key[0].as_py(), b, keys[s].astype("<u4").tobytes(), np.packbits(counts[s] > 1).tobytes())
                for b, s in _by_bucket(keys)]
        return _table(rows, "part", "bucket", "keys", "many")

    def shared_anchors(self, key: tuple, table: pa.Table) -> pa.Table:
        """Tell every part which of its anchors occur elsewhere or more than once."""
        keys = [np.frombuffer(x, "<u4") for x in table["keys"].to_pylist()]
        many = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(k))
                               for x, k in zip(table["many"].to_pylist(), keys)])
        _, of, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        again = np.split((counts[of] > 1) | (many > 0), np.cumsum([len(k) for k in keys])[:-1])
        rows = [(part, key[0].as_py(), k[a].tobytes()) for part, k, a in zip(table["part"].to_pylist(), keys, again)
                if a.any()]
        return _table(rows, "part", "bucket", "keys")

    def send_contexts(self, key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        """The bytes around shared anchors, by bucket: anchor, left side, right side and the sides' lengths."""
        known = np.sort(np.concatenate([np.frombuffer(k, "<u4") | np.uint64(b << 32) for b, k in
                                        zip(shared["bucket"].to_pylist(), shared["keys"].to_pylist())]
                                       or [np.zeros(0, np.uint64)]))
        table, side, pad = _ordered(table), self.margin, np.zeros(self.margin, np.uint8)
        keys, contexts, places = [], [], []
        ids = table["rank"].to_numpy()
        for row, data, at in _documents(table, self.min_bytes) if len(known) else ():
            own = _keys(data, at, self.buckets)
            hit = known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own
            at, own = at[hit], own[hit]
            around = np.lib.stride_tricks.sliding_window_view(np.concatenate([pad, data, pad]), GRAM + 2 * side)[at]
            reach = np.stack([np.minimum(at, side), np.minimum(len(data) - GRAM - at, side)], 1).astype(np.uint8)
            contexts.append(np.hstack([around[:, side:side + GRAM], around[:, :side], around[:, side + GRAM:], reach]))
            keys.append(own)
            places.append(np.stack([np.full(len(at), ids[row]), np.full(len(at), row), at], 1))
        if not keys:
            return _table([], "part", "bucket", "contexts", "copies", "places")
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        contexts, places = np.concatenate(contexts)[order], np.concatenate(places)[order]
        rows = []
        for b, s in _by_bucket(keys[order]):
            # A passage that many documents hold leaves the part once.
            distinct, of = _distinct(contexts[s])
            rows.append((key[0].as_py(), b, compress(distinct.tobytes()), compress(of.astype("<u4").tobytes()),
                         compress(places[s].T.astype("<i8").tobytes())))
        return _table(rows, "part", "bucket", "contexts", "copies", "places")

    def mark_repeats(self, key: tuple, table: pa.Table) -> pa.Table:
        """For every context the strings, by offset, that start in an earlier document."""
        size = GRAM + 2 * self.margin + 2
        raw = [np.frombuffer(decompress(x), np.uint8).reshape(-1, size) for x in table["contexts"].to_pylist()]
        begins = np.cumsum([0, *map(len, raw)]).tolist()
        distinct, of = _distinct(np.concatenate(raw))
        del raw
        of = np.concatenate([of[begin + np.frombuffer(decompress(x), "<u4").astype(np.int64)]
                             for begin, x in zip(begins, table["copies"].to_pylist())])
        sent = [np.frombuffer(decompress(x), "<i8").reshape(3, -1) for x in table["places"].to_pylist()]
        places = np.concatenate(sent, axis=1).T
        first = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(first, of, places[:, 0])
        possible = self._possible(distinct)
        repeated = np.zeros((len(distinct), self.margin + 1), dtype=bool)
        anchor = distinct[:, :GRAM].copy().view(f"V{GRAM}").ravel()
        anchor = np.cumsum(np.r_[0, anchor[1:] != anchor[:-1]])
        # How far each side agrees with another context at most bounds the strings that can repeat.
        left = self._agreement(anchor, distinct[:, GRAM:GRAM + self.margin][:, ::-1])
        right = self._agreement(anchor, distinct[:, GRAM + self.margin:-2])
        chosen = np.flatnonzero(left + right >= self.margin)
        cuts = np.r_[0, np.flatnonzero(np.diff(anchor[chosen])) + 1, len(chosen)]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a > 1:
                self._sort_contexts(distinct, first, possible, repeated, chosen[a:b].tolist(), left, right)
        # A later copy of a whole context repeats every string in it.
        marks = np.where((places[:, 0] > first[of])[:, None], possible[of], repeated[of])
        hit = marks.any(1)
        ends = np.cumsum([x.shape[1] for x in sent]).tolist()
        rows = []
        for part, start, end in zip(table["part"].to_pylist(), [0, *ends], ends):
            mine = start + np.flatnonzero(hit[start:end])
            if len(mine):
                rows.append((part, np.ascontiguousarray(places[mine, 1:]).tobytes(), np.packbits(marks[mine], axis=1).tobytes()))
        return _table(rows, "part", "places", "marks")

    def _possible(self, contexts: np.ndarray) -> np.ndarray:
        """Offsets at which a string lies within the document."""
        offset = np.arange(self.margin + 1)
        return (offset >= self.margin - contexts[:, -2:-1]) & (offset <= contexts[:, -1:])

    def _agreement(self, anchor: np.ndarray, side: np.ndarray) -> np.ndarray:
        """The longest common prefix of each row's ``side`` with any other row of the same anchor."""
        rows = np.hstack([anchor.astype(">u4")[:, None].view(np.uint8), side])
        order = np.argsort(rows.view(f"V{rows.shape[1]}").ravel(), kind="stable")
        equal = rows[order[1:]] == rows[order[:-1]]
        common = np.where(equal[:, :4].all(1), np.logical_and.accumulate(equal[:, 4:], axis=1).sum(1), 0)
        longest = np.empty(len(rows), dtype=np.int64)
        longest[order] = np.maximum(np.r_[common, 0], np.r_[0, common])
        return longest

    def _sort_contexts(self, contexts: np.ndarray, first: np.ndarray, possible: np.ndarray, repeated: np.ndarray,
                       rows: list[int], left: np.ndarray, right: np.ndarray) -> None:
        """Compare contexts that share their anchor and differ beside it.

        The common anchor counts as one symbol, 255, which UTF-8 never holds;
        a string then has ``margin`` + 1 symbols.
        """
        ids = first[rows].tolist()
        if min(ids) == max(ids):
            return
        side, middle = self.margin, GRAM + self.margin
        text, strings = bytearray(), {}
        for k, row in enumerate(rows):
            context, before, after = contexts[row].tobytes(), int(left[row]), int(right[row])
            inside = possible[row].tolist()
            for offset in range(side - before, after + 1):
                if inside[offset]:
                    strings[len(text) + offset - side + before] = (k, offset)
            text += context[middle - before:middle] + b"\xff" + context[middle:middle + after]
        group: list[tuple[int, int]] = []
        last = None

        def close() -> None:
            lowest = min(ids[k] for k, _ in group)
            for k, offset in group:
                repeated[rows[k], offset] = ids[k] > lowest

        for at in suffix_array(text):
            if at in strings:
                string = text[at:at + side + 1]
                if string != last:
                    if len(group) > 1:
                        close()
                    group, last = [], string
                group.append(strings[at])
        if len(group) > 1:
            close()

    def remove(self, key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        """Cut the marked strings out of the part's texts."""
        table = _ordered(table)
        places = np.frombuffer(b"".join(found["places"].to_pylist()), "<i8").reshape(-1, 2)
        marks = np.frombuffer(b"".join(found["marks"].to_pylist()), np.uint8).reshape(len(places), self.margin // 8 + 1)
        place, offset = np.nonzero(np.unpackbits(marks, axis=1, count=self.margin + 1))
        rows, starts = places[place, 0], places[place, 1] - self.margin + offset
        order = np.argsort(rows, kind="stable")
        rows, starts = rows[order], starts[order]
        kept, sizes, removed, spans = [], [], [], []
        for row, text in enumerate(table["text"].to_pylist()):
            raw = (text or "").encode()
            mine = starts[np.searchsorted(rows, row):np.searchsorted(rows, row, "right")]
            sizes.append(len(raw))
            if not len(mine):
                kept.append(raw)
                removed.append(0)
                spans.append(0)
                continue
            data = np.frombuffer(raw, np.uint8)
            change = np.bincount(mine, minlength=len(raw) + 1) - np.bincount(mine + self.min_bytes,
                                                                            minlength=len(raw) + 1)
            gone = np.cumsum(change)[:-1] > 0
            if self.whole_characters:
                lead = data & 0xC0 != 0x80
                gone = np.logical_and.reduceat(gone, np.flatnonzero(lead))[np.cumsum(lead) - 1]
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
        return pa.table({"row": table["row"], "n_bytes": pa.array(sizes, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})


KINDS = {"part": ("bigint", pa.int64()), "bucket": ("bigint", pa.int64())}


def _table(rows: list[tuple], *names: str) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table({n: pa.array(c, KINDS.get(n, ("", pa.binary()))[1]) for n, c in zip(names, columns)})


def _fields(*names: str) -> str:
    return ", ".join(f"{n} {KINDS.get(n, ('binary',))[0]}" for n in names)


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 50,
                            whole_characters: bool = False, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns in ``keep``, default all but the text), ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    A byte goes if any string of ``min_bytes`` bytes that covers it also starts
    in a document with a smaller integer id.  Strings are compared in the texts
    as given and never cross documents; repeats within one document, or between
    rows that share an id, stay.  A null text is empty; a null id comes first.
    ``kept`` is binary; with ``whole_characters`` no character is cut in two.
    """
    if not GRAM + 2 <= min_bytes <= GRAM + 255:
        raise ValueError(f"min_bytes must lie between {GRAM + 2} and {GRAM + 255}")
    keep = [c for c in docs.columns if c != text_col] if keep is None else keep
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = total // PART_BYTES + 1
    work = SubstringDedup(min_bytes, min(parts, MAX_BUCKETS), whole_characters)
    rank = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-2 ** 63))
    texts = docs.select(packed(docs.select(*keep), "row"), F.col(text_col).alias("text"), rank.alias("rank"),
                        F.xxhash64(text_col).alias("hash"), F.pmod(F.xxhash64(rank), F.lit(parts)).alias("part"))
    part = texts.groupBy("part")
    named = part.applyInArrow(lambda key, rows: work.name_anchors(key, rows), _fields("part", "bucket", "keys", "many"))
    shared = named.groupBy("bucket").applyInArrow(lambda key, rows: work.shared_anchors(key, rows), _fields("part", "bucket", "keys"))
    contexts = part.cogroup(shared.groupBy("part")).applyInArrow(
        lambda key, texts, found: work.send_contexts(key, texts, found), _fields("part", "bucket", "contexts", "copies", "places"))
    marks = contexts.groupBy("bucket").applyInArrow(lambda key, rows: work.mark_repeats(key, rows), _fields("part", "places", "marks"))
    row = texts.schema["row"].dataType.simpleString()
    return part.cogroup(marks.groupBy("part")).applyInArrow(
        lambda key, texts, found: work.remove(key, texts, found), f"row {row}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_bytes: int = 50) -> DataFrame:
    """The documents, columns unchanged, with ``text_col`` reduced to what no earlier document holds."""
    done = remove_repeated_strings(docs, id_col, text_col, min_bytes, whole_characters=True)
    text = F.decode("kept", "UTF-8")
    return done.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
