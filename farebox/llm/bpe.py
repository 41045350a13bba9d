"""Byte-pair encoding and decoding by speculation and verification.

A word is first cut greedily into the longest vocabulary entries. That guess is
the right encoding exactly when no merge could have crossed a border between
two neighbouring tokens, which numpy tests for all borders of all new words at
once. Only words that fail are merged step by step.

The tokenizer is a ``tokenizers`` JSON file of a BPE model with word ends: text
is brought to NFC and lower case, white space only separates words.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import SLICE_BYTES, read_texts, slices

TOKENIZER_FILE = "word_bpe_49k.json"
# Bytes, about, of words whose encoding a worker remembers; when they are full, those not met lately are forgotten.
REMEMBERED_BYTES = 48 << 20
ENTRY_BYTES = 200  # what a remembered word takes besides its text and ids
# Unicode's white space outside ASCII, as the tokenizer sees it.
WIDE_SPACES = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
NO_RANK = np.int64(1) << 22  # later than any merge
END = 256  # the symbol after a word's last byte


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    def __init__(self, config: str):
        spec = json.loads(config)
        model = spec["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"]:
            raise ValueError("the tokenizer must be BPE with a word-end suffix and no decoder")
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] | None = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*self.vocab.values(), *self.special.values()]) + 1)
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.find_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        # Signs before which the pattern ends any word. Cut there early, a word is the same chunk with and without them.
        signs = [c for c in string.punctuation + string.digits if all(self.words.findall(f"ab{c}{after}")[0] == "ab" for after in ("", "c", "s", "t"))]
        self.cut = f"([a-z])([{''.join(map(re.escape, signs))}])" if signs else "$^"
        self._index_entries()
        self._index_merges(model["merges"])
        self.vocab = None  # the tables hold it now
        self.known: dict[str, bytes] = {}  # ids of chunks met lately
        self.older: dict[str, bytes] = {}
        self.known_bytes = 0

    def _index_merges(self, merges: list) -> None:
        size = len(self.tokens)
        self.rank = np.full(size, -1, np.int64)  # of the merge that makes a token; -1: none does
        self.left, self.right = np.arange(size), np.arange(size)
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in merges]
        ids = np.array([(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in pairs], np.int64)
        made = np.bincount(ids[:, 2], minlength=size)
        order = np.argsort(ids[:, 0] << 32 | ids[:, 1])
        self.pair_keys, self.pair_ranks = (ids[:, 0] << 32 | ids[:, 1])[order], order
        self.rank[ids[:, 2]] = np.arange(len(ids))
        self.left[ids[:, 2]], self.right[ids[:, 2]] = ids[:, 0], ids[:, 1]
        self.made = ids[:, 2].copy()
        # A token can be trusted if it is the encoding of its own text: one merge
        # makes it, from trusted parts made earlier, and none crosses their border first.
        a, b, c = ids.T
        sound = (made[c] == 1) & (self.rank[a] < self.rank[c]) & (self.rank[b] < self.rank[c])
        sound &= self.compatible(a, b, 2 * self.rank[c])
        trusted = [True] * size
        for x, y, z, ok in zip(a.tolist(), b.tolist(), c.tolist(), sound.tolist(), strict=True):
            trusted[z] = ok and trusted[x] and trusted[y]
        self.trusted = np.array(trusted)

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NO_RANK) -> np.ndarray:
        """Whether tokens ``a[i]`` and ``b[i]`` stay apart when they stand side by side.

        Undoes, last first, the merges that made the two symbols at the border.
        At each step the pair there must have no merge that comes before the next
        merge of either. Times are doubled ranks; at equal ranks the merge further
        left comes first, so one on the right side counts as half a step later.
        """
        a, b = a.copy(), b.copy()
        before = np.broadcast_to(np.asarray(before, np.int64), a.shape).copy()
        apart = np.ones(len(a), bool)
        active = np.arange(len(a))
        while len(active):
            x, y = a[active], b[active]
            crossing = 2 * self.pair_rank(x, y) < before[active]
            apart[active[crossing]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            undo_left = rank_x > rank_y
            a[active] = np.where(undo_left, self.right[x], x)
            b[active] = np.where(undo_left, y, self.left[y])
            before[active] = np.where(undo_left, 2 * rank_x, 2 * rank_y + 1)
            active = active[~crossing & (np.maximum(rank_x, rank_y) >= 0)]
        return apart

    def _index_entries(self) -> None:
        """A tree of the vocabulary's byte strings; END follows the last byte of entries that end words."""
        byte = {c: b for b, c in enumerate(byte_alphabet())}
        edges: dict[int, int] = {}
        entry = [-1]
        for token, i in self.vocab.items():
            ends = token.endswith(self.end)
            node = 0
            for symbol in [*map(byte.__getitem__, token.removesuffix(self.end) if ends else token), *[END] * ends]:
                key = node * (END + 1) + symbol
                if key not in edges:
                    edges[key] = len(entry)
                    entry.append(-1)
                node = edges[key]
            entry[node] = i
        self.entry = np.array(entry)
        self._place_edges(np.fromiter(edges, np.int64, len(edges)), np.fromiter(edges.values(), np.int64, len(edges)))
        #: Token of each byte, inside a word and at its end.
        self.base = np.array([[self.vocab[c + e] for c in byte_alphabet()] for e in ("", self.end)])

    def _place_edges(self, keys: np.ndarray, to: np.ndarray) -> None:
        """Lay the rows of all nodes over each other in one table, each shifted so that no two edges share a place.

        The edge of a symbol is at ``shift[node] + symbol``, if ``edge_from`` has the node there.
        """
        order = np.argsort(keys)
        nodes, symbols, to = keys[order] // (END + 1), keys[order] % (END + 1), to[order]
        first = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        sizes = np.diff(np.append(first, len(nodes)))
        self.shift = np.zeros(len(self.entry), np.int64)
        taken, free, single = bytearray(1), 0, False
        for row in np.argsort(-sizes, kind="stable").tolist():  # full rows first; rows of one edge fill the gaps
            own = symbols[first[row] : first[row] + sizes[row]].tolist()
            taken.extend(bytes(END + 1))  # so that there is room at the end
            if len(own) == 1 and not single:
                free, single = 0, True
            free = taken.index(0, free)
            place = free if free >= own[0] else taken.index(0, own[0])
            while any(taken[place - own[0] + s] for s in own):
                place = taken.index(0, place + 1)
            for s in own:
                taken[place - own[0] + s] = 1
            free = free if single else place
            self.shift[nodes[first[row]]] = place - own[0]
        places = self.shift[nodes] + symbols
        self.edge_from, self.edge_to = np.full(self.shift.max() + END + 1, -1), np.zeros(self.shift.max() + END + 1, np.int64)
        self.edge_from[places], self.edge_to[places] = nodes, to

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens, NO_RANK where there is none."""
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def guess(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut words from the left into the longest vocabulary entries, all words in step.

        Word i is ``symbols[starts[i]:ends[i]]`` with END at ``ends[i]``. Returns the
        tokens of all words in order, and the number of the word that each belongs to.
        """
        word = np.arange(len(starts))
        at, stop, node = starts.copy(), ends, np.zeros(len(starts), np.int64)
        after, found = at.copy(), np.full(len(at), -1)
        tokens, owners = [], []
        while len(word):
            edge = self.shift[node] + symbols[np.minimum(at, stop)]
            on = (self.edge_from[edge] == node) & (at <= stop)
            node = np.where(on, self.edge_to[edge], 0)
            at = at + on
            # An entry that takes the last byte but not the word's end would leave the end alone.
            full = on & (self.entry[node] >= 0) & (at != stop)
            after, found = np.where(full, at, after), np.where(full, self.entry[node], found)
            if not on.all():
                tokens.append(found[~on])
                owners.append(word[~on])
                at = np.where(on, at, after)
                going = on | (after <= stop)
                if not going.all():
                    word, at, stop, node, after, found = (x[going] for x in (word, at, stop, node, after, found))
        owner = np.concatenate([*owners, np.zeros(0, np.int64)])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([*tokens, np.zeros(0, np.int64)])[order], owner[order]

    def merge(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact encoding of words, given as in :meth:`guess`: in each, again and again the leftmost merge of the lowest rank."""
        sizes = ends - starts
        owner = np.repeat(np.arange(len(starts)), sizes)
        index = np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        last = np.append(owner[1:] != owner[:-1], True)
        ids = self.base[last.astype(int), symbols[index]]
        ranks = np.where(last, NO_RANK, self.pair_rank(ids, np.append(ids[1:], 0)))
        done_ids, done_owners = [], []
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(ranks << 40 | np.arange(len(ids)), first)
            going = best < NO_RANK << 40
            if not going.all():
                still = np.repeat(going, np.diff(np.append(first, len(ids))))
                done_ids.append(ids[~still])
                done_owners.append(owner[~still])
                best = best[going]
                best = best >> 40 << 40 | (np.cumsum(still) - 1)[best & (1 << 40) - 1]
                ids, owner, ranks = ids[still], owner[still], ranks[still]
                if not len(ids):
                    break
            at = best & (1 << 40) - 1
            ids[at] = self.made[best >> 40]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                within = (right > left) & (owner[left] == owner[right])
                ranks[left] = np.where(within, self.pair_rank(ids[left], ids[right]), NO_RANK)
        owner = np.concatenate([*done_owners, np.zeros(0, np.int64)])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([*done_ids, np.zeros(0, np.int64)])[order], owner[order]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that each match the split pattern as a whole."""
        coded = [w.encode() for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        ends = np.cumsum(sizes + 1) - 1
        symbols = np.frombuffer(b"\0".join([*coded, b""]), np.uint8).astype(np.int64)
        symbols[ends] = END
        starts = ends - sizes
        ids, owner = self.guess(symbols, starts, ends)
        wrong = np.zeros(len(words), bool)
        wrong[owner[~self.trusted[ids]]] = True
        border = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(ids[border] << 32 | ids[border + 1], return_inverse=True)
        apart = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        wrong[owner[border[~apart[which]]]] = True
        again = np.flatnonzero(wrong)
        merged, merged_owner = self.merge(symbols, starts[again], ends[again])
        right = ~wrong[owner]
        ids, owner = np.concatenate([ids[right], merged]), np.concatenate([owner[right], again[merged_owner]])
        order = np.argsort(owner, kind="stable")
        stops = np.cumsum(np.bincount(owner, minlength=len(words))) * 4
        flat = ids[order].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=False)] if words else []

    def spaced(self, text: str) -> str:
        """The text in NFC and lower case, with a blank for each white space outside ASCII."""
        if text.isascii():
            return text.lower()
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # no final form of sigma
        return WIDE_SPACES.sub(" ", text)

    def marked(self, text: str | None) -> str:
        """The text as :meth:`spaced`, with special tokens named by their id after an S, which no lower-case text has."""
        if not text or not self.find_special or "<|" not in text:
            return self.spaced(text or "")
        pieces = self.find_special.split(text)
        pieces[::2] = map(self.spaced, pieces[::2])
        pieces[1::2] = (f" S{self.special[token]} " for token in pieces[1::2])
        return "".join(pieces)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; NULL counts as empty.

        Arrow cuts the texts into chunks and numbers the different ones, so that Python handles each of those once.
        """
        column = pa.array(map(self.marked, texts), pa.large_string())
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(column, self.cut, r"\1 \2"))
        chunks = split.flatten().dictionary_encode()
        different = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._ids_of(different), pa.large_binary()).take(chunks.indices)  # one after another in one buffer
        flat = memoryview(ids.buffers()[2] or b"")
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[split.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(split) + 1)
        return [bytes(flat[a:b]) for a, b in zip(ends, ends[1:], strict=False)]

    def _ids_of(self, chunks: list[str]) -> list[bytes]:
        """Ids of different chunks. Those not met for long are forgotten, and learned again when they come back."""
        if self.known_bytes > REMEMBERED_BYTES // 2:
            self.older, self.known, self.known_bytes = self.known, {}, 0
        found = list(map(self.known.get, chunks))
        missing = [i for i, ids in enumerate(found) if ids is None]
        again = {c: ids for c in map(chunks.__getitem__, missing) if (ids := self.older.get(c)) is not None}
        self._remember(again)
        self._learn([c for c in map(chunks.__getitem__, missing) if c not in again])
        for i in missing:
            found[i] = self.known[chunks[i]]
        return found

    def _remember(self, new: dict[str, bytes]) -> None:
        self.known |= new
        self.known_bytes += sum(map(len, new)) + sum(map(len, new.values())) + ENTRY_BYTES * len(new)

    def _learn(self, chunks: Iterable[str]) -> None:
        # Most chunks are a word; the split pattern cuts the rest.
        plain, mixed, new = [], {}, {}
        for c in chunks:
            if c.isalpha():
                plain.append(c)
            elif c[:1] == "S":
                new[c] = np.uint32(int(c[1:])).tobytes()
            else:
                mixed[c] = self.words.findall(c)
        words = list({*plain, *(w for ws in mixed.values() for w in ws)})
        ids = dict(zip(words, self.encode_words(words), strict=True))
        new |= {c: ids[c] for c in plain}
        new |= {c: b"".join([ids[w] for w in ws]) for c, ws in mixed.items()}
        self._remember(new)

    def decode(self, ids: bytes) -> str:
        """Text of encoded ids: the tokens, parted by blanks, as a tokenizer without a decoder gives them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def broadcast_tokenizer(spark: SparkSession, folder: str | None = None, name: str = TOKENIZER_FILE) -> Broadcast[WordBpe]:
    """Build the encoder of a tokenizer file once and hand its tables to all workers (a few MB, whatever the corpus).

    ``folder`` defaults to TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(WordBpe(f.read()))


def encode_texts(docs: DataFrame, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every row's text: doc_id and ``ids`` (little-endian unsigned 32-bit integers).

    NULL and empty texts have no ids. Repeated rows are encoded each. Other columns are ignored.
    """
    shared = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            for piece in slices(batch, 1, SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(bpe.encode(piece.column(1).to_pylist()), pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(encode, "doc_id bigint, ids binary")


def round_trip(docs: DataFrame, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and give the count and digests of both, row by row."""
    shared = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            for piece in slices(batch, 1, SLICE_BYTES):
                encoded = bpe.encode(piece.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([
                    piece.column(0),
                    pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                    pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(ids).encode()).hexdigest() for ids in encoded], pa.string()),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )


def bpe_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    return round_trip(read_texts(spark, root, "documents"))
