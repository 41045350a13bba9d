"""Operators across texts, and file formats, against plain Python versions; all texts are made up for the tests."""

from __future__ import annotations

import collections
import glob
import hashlib
import os
import random
import re
import tempfile
import time
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from farebox.llm import bpe, common, components, id_files, jaccard, repeats, sharding, suffixes, warc

DOCS = "doc_id bigint, text string, root bigint, n bigint"  # columns that operators use themselves


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, 2) for r in rows], DOCS)


def near_copies(seed):
    """Texts with a few changed words each, a line that many share, and odd rows."""
    pick = random.Random(seed)
    bases = [[pick.choice("abcdefghijklmnop") + str(pick.randint(0, 9)) for _ in range(pick.randint(5, 60))] for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "a b"), (3, "A  b"), (4, "x"), (5, "y " * 3000)]
    for i in range(6, 250):
        words = list(pick.choice(bases))
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(len(words))] = pick.choice("xyz") + str(pick.randint(0, 99))
        rows.append((i, " ".join(words) + (" the same closing line of many texts here" if pick.random() < 0.3 else "")))
    return rows


def test_similar_groups(spark):
    rows = near_copies(5)
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(frame(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def changed_copies(count, seed):
    """Copies of one text, each with some words replaced, dropped or put in; their links by brute force."""
    pick, base = random.Random(seed), [f"w{i}" for i in range(60)]
    texts = []
    for i in range(count):
        words = list(base)
        for _ in range(pick.randint(1, 5)):
            at = pick.randrange(len(words))
            words[at : at + pick.randint(0, 2)] = [f"{pick.choice('xyz')}{pick.randint(0, 9)}"] * pick.randint(0, 1)
        texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(count))
    for i in range(count):
        for j in range(i):
            if root[i] != root[j] and 7 * len(sets[i] & sets[j]) >= 3 * (len(sets[i]) + len(sets[j])):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return list(enumerate(texts)), dict(enumerate(root))


@pytest.mark.parametrize("crowd", [1, jaccard.CROWD])
def test_large_groups_of_near_copies_need_few_comparisons(spark, monkeypatch, crowd):
    compare, compared = jaccard.compare, []

    def counting(texts, sets, pairs, *args, **settings):
        compared.append(pairs.count())
        return compare(texts, sets, pairs, *args, **settings)

    monkeypatch.setattr(jaccard, "CROWD", crowd)
    monkeypatch.setattr(jaccard, "compare", counting)
    rows, root = changed_copies(500, 3)
    assert len(set(root.values())) > 50
    assert {r.doc_id: r.component_id for r in jaccard.similar_groups(frame(spark, rows)).collect()} == root
    assert sum(compared) < 20 * len(rows)


def test_stored_tables_leave_no_shuffle_files(spark):
    folder = spark.conf.get("spark.local.dir", os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()))

    def shuffled():
        return set(glob.glob(f"{folder}/**/blockmgr-*/*/shuffle_*.data", recursive=True))

    before = shuffled()
    assert common.stored(spark.range(1000).repartition(3, "id"), "numbers").count() == 1000
    deadline = time.monotonic() + 20
    while (left := {f for f in shuffled() - before if os.path.getsize(f) > 1000}) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left


def test_rows_without_an_id_are_grouped_and_kept(spark):
    base = [f"w{i}" for i in range(40)]
    alone, named = " ".join(base), " ".join(f"v{i}" for i in range(40))
    rows = [
        (None, alone), (None, alone), (None, alone + " more"), (None, alone + " other"), (None, "only one"), (None, None), (None, None), (None, ""),
        (2**60 + 1, named), (None, named + " more"), (2**60 + 3, named + " other"), (5, "apart"),
    ]
    groups = collections.Counter((r.doc_id, r.component_id) for r in jaccard.similar_groups(frame(spark, rows)).collect())
    assert groups == {(None, None): 8, (2**60 + 1, 2**60 + 1): 1, (None, 2**60 + 1): 1, (2**60 + 3, 2**60 + 1): 1, (5, 5): 1}
    docs = frame(spark, rows)
    kept = jaccard.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    got = collections.Counter((r.doc_id, r.text) for r in kept.collect())
    copies = [t for i, t in got if i is None and (t or "").startswith(alone)]
    assert len(copies) == 1 and got.pop((None, copies[0])) == 1
    assert got == {(None, "only one"): 1, (None, None): 2, (None, ""): 1, (2**60 + 1, named): 1, (5, "apart"): 1}


def test_lists_that_their_hub_answers_are_not_searched_again(spark):
    words = [f"w{i}" for i in range(30)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "more"])), (3, " ".join(["first", "second", *words[15:]]))]
    texts = frame(spark, rows[:2]).select("doc_id", "text", F.lit(False).alias("no_id"))
    counters = spark.sparkContext.broadcast(np.zeros(jaccard.COUNTERS, np.int64))
    lists = jaccard.index_lists(texts.repartition(1), counters).collect()
    assert lists and all(r.set_id != r.hub for r in lists)
    assert sum(r.more for r in lists) <= 2  # the first and the last list of a batch
    assert {r.doc_id: r.component_id for r in jaccard.similar_groups(frame(spark, rows)).collect()} == {1: 1, 2: 1, 3: 3}


def test_keeping_one_per_group_moves_few_texts(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(f"{pick.getrandbits(60):x}" for _ in range(100))) for i in range(1000)]
    rows += [(1000 + i, rows[i][1]) for i in range(20)]
    folder = spark.conf.get("spark.local.dir", os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()))

    def shuffled():
        return {f: os.path.getsize(f) for f in glob.glob(f"{folder}/**/blockmgr-*/*/shuffle_*.data", recursive=True)}

    joins = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = jaccard.keep_one_per_group(frame(spark, rows))
        before = shuffled()
        assert sorted(r.doc_id for r in kept.collect()) == list(range(1000))
        moved = sum(size for f, size in shuffled().items() if f not in before)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)
    assert moved < sum(len(text) for _, text in rows) / 5


def test_similar_groups_of_no_rows(spark):
    assert jaccard.similar_groups(frame(spark, [(1, "a")]).limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, components.connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 140), 100)}


def test_suffix_order_and_common_prefixes():
    pick = random.Random(1)
    for trial in range(60):
        text = bytes(pick.choice(b"ab\0" if trial % 2 else b"abcdefgh") for _ in range(pick.randint(1, 300))) * 2
        padded = np.frombuffer(text + bytes(136), np.uint8)
        order = suffixes.suffix_array(padded, 136)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffixes.common_prefixes(padded, order, 100)
        raw = padded.tobytes()
        for k in range(1, len(order)):
            a, b = raw[order[k - 1] :][:100], raw[order[k] :][:100]
            assert shared[k] == next((i for i in range(100) if a[i] != b[i]), 100)


@pytest.mark.parametrize("shard_bytes", [repeats.SHARD_BYTES, 300])
def test_repeated_strings(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    pick = random.Random(2)
    bases = ["".join(pick.choice("abcdé \n") for _ in range(pick.randint(60, 400))) for _ in range(8)]
    rows = [(0, None), (1, ""), (2, "a" * 5000), (3, "ab" * 90), (4, "b" * 99), (5, "b" * 99)]
    for i in range(6, 120):
        parts = (pick.choice([pick.choice(bases), pick.choice(bases)[: pick.randint(0, 200)], "x" * pick.randint(0, 60)]) for _ in range(pick.randint(0, 5)))
        rows.append((i, "".join(parts)))
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            covered[k : k + 100] |= data[k : k + 100] in seen
            seen.add(data[k : k + 100])
        edges = np.diff(np.concatenate([[0], covered.astype(int)]))
        expected[i] = len(data), int(covered.sum()), int((edges == 1).sum()), np.frombuffer(data, np.uint8)[~covered].tobytes()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(frame(spark, rows)).collect()}
    assert got == expected


def test_repeated_strings_of_shared_and_missing_ids(spark):
    pick = random.Random(9)
    first, second, own = ("".join(pick.choices("abcdef ", k=300)) for _ in range(3))
    rows = [(1, first), (2, None), (2, second + "!"), (2, second + "!"), (2, "x" + own), (3, first[:150] + own), (3, None), (None, first), (None, None), (4, "y" + second)]
    got = collections.Counter((r.doc_id, r.n_bytes, bytes(r.kept).decode()) for r in repeats.remove_repeats(frame(spark, rows)).collect())
    assert got == collections.Counter([
        (1, 300, first), (2, 0, ""), (2, 301, second + "!"), (2, 301, second + "!"), (2, 301, "x" + own), (3, 450, ""), (3, 0, ""),
        (None, 300, first), (None, 0, ""), (4, 301, "y")])
    assert repeats.remove_repeats(frame(spark, rows).limit(0)).count() == 0


def test_repeated_strings_of_texts_cut_into_pieces(spark):
    pick = random.Random(3)
    long = "".join(pick.choices("abcdefgh \n", k=repeats.SLICE_BYTES + 5000))  # longer than one piece
    seam = repeats.SLICE_BYTES
    rows = [(1, long), (2, "-" + long[seam - 200 : seam + 200] + "-"), (3, long)]
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(frame(spark, rows)).collect()}
    assert got == {1: (0, 0, long.encode()), 2: (400, 1, b"--"), 3: (len(long), 1, b"")}


def test_id_blocks_round_trip():
    pick = np.random.default_rng(1)
    for size in (0, 1, 1023, 1024, 5000):
        for high in (1, 2, 300, 49_000, 2**32 - 1):
            ids = pick.integers(0, high, size, dtype=np.uint32)
            ids[pick.random(size) < 0.02] = high - 1
            assert [i for b in id_files.pack(ids) for i in id_files.unpack(b).tolist()] == ids.tolist()


def test_id_files_round_trip(spark):
    rows = [(5, "the same"), (3, None), (9, "word " * 3000), (1, ""), (4, "the same")]
    files = id_files.write_ids(frame(spark, rows))
    encoded = {r.doc_id: bytes(r.ids) + b"\1\0\0\0" for r in bpe.encode_texts(frame(spark, rows)).collect()}
    start, expected = 0, []
    for i in sorted(encoded):
        expected.append((i, start, len(encoded[i]) // 4, zlib.crc32(encoded[i])))
        start += len(encoded[i]) // 4
    assert sorted(map(tuple, id_files.read_ids(files).collect())) == expected
    assert id_files.read_ids(id_files.write_ids(frame(spark, rows).limit(0))).count() == 0


def test_archives(spark):
    long = "<p>é" * 60
    rows = [(3, "http://www.b.example/x?q=1", long), (1, "https://a.example/", None), (2, None, long), (4, "http://b.example:80/x?q=1", "short"),
            (5, "http://[bad", "short"), (6, "http://b.example/\r\ny", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    captures = warc.write_archives(pages)
    directory = warc.write_index(captures)
    got = {r.page_id: r for r in warc.read_captures(directory).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 2), 4: ("response", None), 5: ("response", None), 6: ("revisit", 2)}
    for i, _, html in rows:
        assert (got[i].payload_bytes, got[i].payload_digest) == (len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest())
    index = warc.CaptureIndex(directory)
    found = list(index.find("http://b.example/x?q=1"))
    assert sorted(f["WARC-Record-ID"] for f, _ in found) == ["<urn:page:3>", "<urn:page:4>"]
    assert list(index.find("http://none.example/")) == []


def test_archives_are_read_through_their_index(spark, monkeypatch):
    monkeypatch.setattr(warc, "INDEX_BLOCK_ENTRIES", 7)
    pick = random.Random(4)
    contents = ["<p>" + "".join(pick.choices("abc é<>", k=pick.randint(90, 400))) for _ in range(30)]
    rows = [(i, f"http://h{i % 9}.example/{i % 40}", pick.choice([*contents, "short", "", None])) for i in range(400)]
    rows += [rows[5], rows[5]]  # repeated rows
    first = {}
    for i, _, html in rows:
        first.setdefault(html or "", i)
    expected = collections.Counter()
    for i, _, html in rows:
        data = (html or "").encode()
        revisit = len(data) >= 100 and first[html] != i
        expected[i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first[html] if revisit else None] += 1
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    captures = warc.write_archives(pages)
    assert collections.Counter(map(tuple, warc.read_captures(warc.write_index(captures)).collect())) == expected
    swapped = captures.withColumn("page_id", F.col("page_id") + 1)  # entries that lead to other pages' records
    with pytest.raises(PythonException, match="index entry of page"):
        warc.read_captures(warc.write_index(swapped)).collect()
    assert warc.read_captures(warc.write_index(warc.write_archives(pages.limit(0)))).count() == 0


def test_shards(spark):
    rows = [(i, None if i % 50 == 0 else f"text {i % 90}" * (i % 17)) for i in range(600)]
    got = sharding.assign_shards(frame(spark, rows), shards=5).collect()
    slots, loads, homes, texts = collections.defaultdict(list), collections.Counter(), collections.defaultdict(set), dict(rows)
    for r in got:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 8 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
        homes[texts[r.doc_id] or ""].add(r.shard)
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert max(loads.values()) - min(loads.values()) <= max(sum(r.size for r in got if (texts[r.doc_id] or "") == t) for t in homes)
    assert sharding.assign_shards(frame(spark, rows).limit(0)).count() == 0
