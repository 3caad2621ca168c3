"""The trie of shared beginnings, against walking every conversation."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from basketlens.llm import conversation_trie as T
from basketlens.llm import jobs
from tests.conftest import data_dir


def rebuilt(rows, family=20, most=3) -> dict[int, list]:
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    out = {}
    for c, turns in convs.items():
        h = zlib.crc32(str(c).encode()) % (most + 1)
        out[c] = convs.get(c - c % family, [])[:h] + turns[h:]
    return out


def expected_trie(convs: dict[int, list]) -> dict[tuple, tuple]:
    members = defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
    kids, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        words = len([w for w in re.split(r"[\x20\x09-\x0D]+", path[-1][1]) if w]) if path else 0
        saved[path] += (len(members[path]) - 1) * words
        leaves[path] += kids[path] == 0
        if path:
            kids[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    out = {}
    for path, m in members.items():
        ends = ",".join(str(c) for c in m if len(convs[c]) == len(path))
        out[m[0], len(path)] = (members[path[:-1]][0] if path else None, len(m), kids[path], leaves[path], saved[path],
                                hashlib.sha256(ends.encode()).hexdigest())
    return out


def result(df) -> dict[tuple, tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2:] for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/conversations.parquet").collect()
    assert result(jobs.shared_conversation_starts(spark, data_dir(folder))) == expected_trie(rebuilt(map(tuple, rows)))


def test_deep_chains_and_crowds(spark, monkeypatch):
    """Made-up turns: one long conversation, snapshots of it cut at many places, and many copies."""
    monkeypatch.setattr(T, "IDS_PER_TEXT", 3)
    rng = random.Random(2)
    story = [("user", f"line {i} " * rng.randrange(4)) for i in range(90)]
    rows = [(c, turn, *said) for c in range(1, 40) for turn, said in enumerate(story[:rng.choice([0, 1, 2, 30, 60, 89, 90])])]
    rows += [(c, turn, "user", "hi") for c in range(40, 90) for turn in range(2)]
    rows += [(95, None, None, None), (95, None, "user", "x"), (95, 2, None, ""), (95, 2, None, ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, words int")
    trie = T.prefix_trie(T.share_beginnings(T.conversation_turns(turns.repartition(3))))
    assert result(trie) == expected_trie(rebuilt(rows))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert T.prefix_trie(T.share_beginnings(T.conversation_turns(none))).count() == 0
