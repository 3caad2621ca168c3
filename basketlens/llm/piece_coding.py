"""SentencePiece encoding and decoding of whole batches through a suffix array.

The words of a batch that are new are written one after the other and every
position is sorted by what follows it.  A binary search then finds the range of
all occurrences of each vocabulary piece.  The occurrences are edges from start
to end; taken by end position, each edge is accepted if the encoder would keep
its piece apart from the one before it, which is true of one edge per position.
The accepted edges lead back from a word's end to its pieces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
BORDER = b"\xc0"  # never part of UTF-8
UNITS = re.compile(" +[^ ]*")
CHUNK_BYTES = 1 << 19
CACHED_WORDS = 1_000_000


class Borders(dict):
    """Whether two pieces side by side stay apart, by their pair number; worked out when first asked."""

    def __init__(self, stay_apart):
        super().__init__()
        self.stay_apart = stay_apart

    def __missing__(self, pair: int) -> bool:
        apart = self[pair] = self.stay_apart(pair)
        return apart


class PieceCoder:
    """Encodes like the BPE model in ``model_file``, with its byte pieces for unknown characters."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes_of = [b""] * size
        self.byte_piece, self.score = {}, {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_piece[value], self.bytes_of[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.score[piece] = (-model.get_score(i), i)
                self.bytes_of[i] = piece.replace(BLANK, " ").encode()
        # A piece that the merges never reach is never used.
        self.halves: dict[str, list[str]] = {}
        used = sorted((piece.encode(), i) for piece, (_, i) in self.score.items() if self.merge(piece) == [piece])
        self.length = max(len(p) for p, _ in used)
        self.pieces = np.array([p for p, _ in used], dtype=f"S{self.length + 1}")
        self.after = np.array([p + b"\xff" for p, _ in used], dtype=f"S{self.length + 1}")
        self.ids = np.array([i for _, i in used])
        self.sizes = np.array([len(p) for p, _ in used])
        self.ends = {i: self.edge_parts(p.decode(), 1) for p, i in used}
        self.starts = {i: self.edge_parts(p.decode(), 0) for p, i in used}
        self.flat = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.widths = np.array([len(b) for b in self.bytes_of])
        self.offsets = np.cumsum(self.widths) - self.widths
        # A word's begin and characters without a piece count as pieces that never merge.
        self.begin, self.unknown, self.pairs = size, size + 1, size + 2
        for i in (self.begin, self.unknown):
            self.ends[i] = self.starts[i] = []
        self.apart = Borders(self.stay_apart)
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text: the best-scored pair first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best = min((self.score.get(a + b, (float("inf"),))[0], k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if best[0] == float("inf"):
                break
            pair = parts[best[1]:best[1] + 2]
            merged = "".join(pair)
            self.halves[merged] = pair
            parts[best[1]:best[1] + 2] = [merged]
        return parts

    def edge_parts(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that held the piece's last (0: first) character while it was merged.

        Each comes with the rank of the merge that ended it; nothing ends the piece itself.
        """
        found = [(piece, float("inf"))]
        while found[-1][0] in self.halves:
            part = found[-1][0]
            found.append((self.halves[part][side], self.score[part][0]))
        return found

    def stay_apart(self, pair: int) -> bool:
        """Whether two pieces side by side are encoded as these two.

        They are not if parts that meet at the border make a piece that ranks
        before the merges which end the parts; of equal ranks the left goes first.
        """
        first, second = divmod(pair, self.pairs)
        for left, left_end in self.ends[first]:
            for right, right_end in self.starts[second]:
                joined = self.score.get(left + right)
                if joined is not None and joined[0] < left_end and joined[0] <= right_end:
                    return False
        return True

    def sorted_suffixes(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Positions sorted by what follows them, up to a piece's length, and what follows."""
        padded = np.frombuffer(text + bytes(self.length + 8), np.uint8)
        follows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.length)[:len(text)])
        follows = follows.view(f"S{self.length}").ravel()
        # Eight bytes as one number decide most places; only the ties compare strings.
        eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(text)]
        eight = np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64)
        suffixes = np.argsort(eight)
        same = np.diff(eight[suffixes]) == 0
        tied = np.flatnonzero(np.r_[same, False] | np.r_[False, same])
        suffixes[tied] = suffixes[tied][np.argsort(follows[suffixes[tied]])]
        return suffixes, follows[suffixes]

    def edges(self, text: bytes) -> tuple[list[int], list[int], list[int]]:
        """Start, end and piece of all occurrences of all pieces, by end position, long ones first.

        Characters without a piece are edges of their own, with the piece ``unknown``.
        """
        suffixes, ordered = self.sorted_suffixes(text)
        low, high = ordered.searchsorted(self.pieces), ordered.searchsorted(self.after)
        counts = high - low
        which = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = suffixes[low[which] + within]
        odd = [m.span() for c in set(text.decode(errors="ignore")) - self.score.keys()
               for m in re.finditer(re.escape(c.encode()), text)]
        odd = np.array(odd, dtype=np.int64).reshape(-1, 2)
        starts, ends = np.r_[starts, odd[:, 0]], np.r_[starts + self.sizes[which], odd[:, 1]]
        ids = np.r_[self.ids[which], np.full(len(odd), self.unknown)]
        order = np.argsort(ends * (len(text) + 1) + starts)
        return starts[order].tolist(), ends[order].tolist(), ids[order].tolist()

    def learn(self, words: list[str]) -> None:
        """Encode new words together and remember them."""
        data = [w.replace(" ", BLANK).encode() for w in words]
        text = BORDER.join(data)
        last: list[int | None] = [None] * (len(text) + 1)
        back = [0] * (len(text) + 1)
        at, first = 0, []
        for word in data:
            last[at] = self.begin
            first.append(at)
            at += len(word) + 1
        apart, pairs, unknown = self.apart, self.pairs, self.unknown
        for start, end, piece in zip(*self.edges(text)):
            if last[end] is None and apart[last[start] * pairs + piece]:
                last[end], back[end] = piece, start
        for word, raw, start in zip(words, data, first):
            found, end = [], start + len(raw)
            while end > start:
                piece, before = last[end], back[end]
                if piece == unknown:
                    found += [self.byte_piece[b] for b in reversed(text[before:end])]
                else:
                    found.append(piece)
                end = before
            found.reverse()
            self.known[word] = array("i", found).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of every text."""
        units = [UNITS.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new, held = [], 0
        for word in set().union(*units) - self.known.keys():
            new.append(word)
            held += len(word)
            if held > CHUNK_BYTES:
                self.learn(new)
                new, held = [], 0
        if new:
            self.learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in units]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the blank that encoding puts in front."""
        widths = self.widths[ids]
        shift = self.offsets[ids] - np.cumsum(widths) + widths
        return self.flat[np.repeat(shift, widths) + np.arange(widths.sum())].tobytes().decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def coder(model_file: str) -> PieceCoder:
    """One coder for all tasks of a Python worker, so that words stay known between them."""
    return PieceCoder(model_file)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` (piece ids), ``n_ids`` and ``exact``: whether decoding them gives the text back.

    A null text counts as empty and has no ids.
    """
    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = coder(model_file)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at:at + 1000]
                texts = [t or "" for t in rows["text"]]
                ids = own.encode(texts)
                yield pd.DataFrame({"id": rows["id"].to_numpy(), "ids": ids, "n_ids": [len(i) for i in ids],
                                    "exact": [own.decode(i) == t for i, t in zip(ids, texts)]})

    kind = docs.schema[id_col].dataType.simpleString()
    coded_docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        coded, f"id {kind}, ids array<int>, n_ids bigint, exact boolean")
    return coded_docs.withColumnRenamed("id", id_col)
