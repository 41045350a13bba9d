"""The conversation trie against a plain version; all turns are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from farebox.llm import conversation_trie as ct

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string, n bigint"  # the last two clash with columns of the operator


def brute_force(turns, more=()):
    convs = collections.defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in turns:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(rows)] for c, rows in convs.items()}
    members = collections.defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    kids = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, ids in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not kids[p]
            saved[p[:d]] += (len(ids) - 1) * len(p[-1][1]) if p else 0
    return sorted((
        min(ids), len(p), min(members[p[:-1]]) if p else -1, len(ids), kids[p], leaves[p], saved[p],
        hashlib.sha256(",".join(map(str, sorted(c for c in ids if len(paths[c]) == len(p)))).encode()).hexdigest(),
    ) for p, ids in members.items())


def check(spark, turns, more=()):
    names = spark.createDataFrame([(c,) for c in more], "conv_id bigint") if more else None
    frame = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)
    got = sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in ct.prefix_trie(frame, names).collect())
    assert got == brute_force(turns, more)


def branching(seed, count):
    """Conversations that share their first turns, and often all of them."""
    pick = random.Random(seed)
    return [
        (c, turn, "user" if turn % 2 else "assistant", pick.choice(["hi", "go on", "é" * 5]) if turn < 4 else pick.choice("abcdef"))
        for c in range(count) for turn in range(pick.choice([1, 2, 3, 5, 9]))
    ]


@pytest.mark.parametrize("size", [50_000, 3])
def test_matches_a_plain_version(spark, monkeypatch, size):
    monkeypatch.setattr(ct, "PATHS_PER_TRIE", size)
    check(spark, branching(1, 300))


def test_odd_conversations(spark):
    long = [(900, i, "user", str(i)) for i in range(3000)] + [(901, i, "user", str(i)) for i in range(2500)]
    copies = [(c, 0, "user", "the same") for c in range(1000, 3500)]
    odd = [(1, None, None, None), (1, 2, "user", None), (1, 2, "user", None), (2, None, "", ""), (None, 1, "user", "x"), (3, 1, "us", "er"), (4, 1, "user", "")]
    check(spark, odd + copies, more=[1, 2, 77, 78])
    check(spark, long[:40] + long[3000:3030] + odd)
    rows = ct.prefix_trie(spark.createDataFrame([(*t, "x", 1) for t in long], SCHEMA)).collect()
    assert len(rows) == 3001 and {r.n_leaves for r in rows} == {1} and max(r.saved_tokens for r in rows) == sum(len(str(i)) for i in range(2500))
    check(spark, [], more=[5])
    check(spark, [])


def test_the_search_finds_every_node(spark):
    pick = random.Random(3)
    trie, seen = ct.ZFastTrie(), {}
    for _ in range(2000):
        turns = [pick.choice("ab") for _ in range(pick.randint(0, 12))]
        path = b"".join(hashlib.blake2b("".join(turns[: d + 1]).encode(), digest_size=16).digest() for d in range(len(turns)))
        node = trie.insert(path)
        assert seen.setdefault(path, node) == node == trie.locate(path)
    assert len(trie.reach) < 2 * len(seen) + 1
