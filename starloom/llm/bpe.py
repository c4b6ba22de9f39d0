"""Byte-level BPE encoding and decoding of text columns.

Two neighbouring bytes that stand together in no vocabulary token can never
end up in one token, so a text may be cut between them. The encoder cuts
every text at such places, encodes each distinct fragment once and joins the
results. It reads the JSON files of byte-level BPE tokenizers.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from .text_arrays import Words, byte_class, hash_words, text_bytes, text_chunks

#: How byte-level tokenizers split a text before any merge.
WHITE = "\\t-\\r " + "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: Distinct fragments that a task remembers before it starts afresh.
MAX_FRAGMENTS = 1 << 20


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, one after the other."""
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start - (ends - count), count)


class Vocabulary:
    """Tokens, merges and certain cuts of a byte-level BPE tokenizer."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, letters = spec["model"], byte_letters()
        pre = spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(letters[c] for c in t) for t, i in model["vocab"].items()}
        together = np.zeros((256, 256), bool)
        for t in tokens.values():
            together[list(t[:-1]), list(t[1:])] = True
        tokens |= {i: t for t, i in self.special.items()}
        size = max(tokens) + 1
        self.bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)), np.uint8)
        self.length = np.array([len(tokens.get(i, b"")) for i in range(size)])
        self.start = np.cumsum(self.length) - self.length
        self.of_byte = np.array([model["vocab"][c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = np.array([[model["vocab"][a], model["vocab"][b], model["vocab"][a + b]] for a, b in merges]).reshape(-1, 3)
        keys = ids[:, 0] << 32 | ids[:, 1]
        order = np.argsort(keys, kind="stable")
        self.pairs, self.rank, self.merged = keys[order], order, ids[:, 2]
        self.cuts = self._certain_cuts(together)

    @staticmethod
    def _certain_cuts(together: np.ndarray) -> np.ndarray:
        """Byte pairs between which both sides can be encoded on their own.

        Besides occurring in no token, a pair must not stand inside a
        character, before an apostrophe (it may begin a contraction only
        after a letter) or between white space and what follows it (the
        last blank of several is split off).
        """
        blank = byte_class((0x09, 0x0D), (0x20, 0x20))
        may_end_blank = blank | byte_class((0x80, 0x8A), (0x9F, 0xA0), (0xA8, 0xA9), (0xAF, 0xAF))
        cuts = ~together
        cuts[:, 0x80:0xC0] = False
        cuts[:, 0x27] = False
        cuts[np.ix_(may_end_blank, ~blank)] = False
        return cuts

    def fragments(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the fragments of a batch start."""
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.cuts[data[:-1], data[1:]]
        cut[offsets] = True
        blob = data.tobytes()
        for token in self.special:
            at = blob.find(token)
            while at >= 0:
                end = at + len(token)
                if not np.any((offsets > at) & (offsets < end)):
                    cut[at:end + 1] = False
                    cut[[at, end]] = True
                at = blob.find(token, end)
        return np.flatnonzero(cut[:-1])

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, and how many each has.

        All pieces advance together: each round joins, in every piece, all
        occurrences of its pair of lowest rank, from the left.
        """
        count = np.array([len(p) for p in pieces], np.int64)
        ids = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        out_ids, out_owner = [], []
        owner = np.repeat(np.arange(len(pieces)), count)
        none = len(self.pairs)
        while len(ids):
            key = ids[:-1] << 32 | ids[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), none - 1)
            rank = np.where((self.pairs[at] == key) & (owner[:-1] == owner[1:]), self.rank[at], none)
            rank = np.append(rank, none)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(rank, first)
            size = np.diff(first, append=len(ids))
            done = np.repeat(best == none, size)
            if done.any():
                out_ids.append(ids[done])
                out_owner.append(owner[done])
            hit = (rank == np.repeat(best, size)) & ~done
            place = np.arange(len(ids))
            since = place - np.maximum.accumulate(np.where(hit & ~np.concatenate([[False], hit[:-1]]), place, 0))
            hit &= since % 2 == 0
            ids = np.where(hit, self.merged[np.minimum(rank, none - 1)], ids)
            keep = ~done & ~np.concatenate([[False], hit[:-1]])
            ids, owner = ids[keep], owner[keep]
        if not out_ids:
            return np.zeros(0, np.int64), count
        all_ids, all_owner = np.concatenate(out_ids), np.concatenate(out_owner)
        return all_ids[np.argsort(all_owner, kind="stable")], np.bincount(all_owner, minlength=len(pieces))


class Encoder:
    """Encodes batches of texts and remembers the fragments it has met.

    A fragment is known by the 64-bit hash of its bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        tokens = list(self.vocabulary.special)
        ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
        starts = np.append(0, ends)[:-1]
        h = hash_words(np.frombuffer(b"".join(tokens), np.uint8), Words(starts, ends, starts))
        self.code = np.argsort(h)
        self.known = h[self.code]
        self.ids = np.array(list(self.vocabulary.special.values()), np.int32)
        self.start, self.count = np.arange(len(tokens)), np.ones(len(tokens), np.int64)

    def _learn(self, hashes: np.ndarray, fragments: list[bytes]) -> None:
        """Encode new fragments; their hashes come sorted."""
        split = [[p.encode() for p in PIECES.findall(f.decode())] for f in fragments]
        ids, count = self.vocabulary.merge([p for s in split for p in s])
        count = np.diff(np.concatenate([[0], np.cumsum(count)])[np.cumsum([0, *map(len, split)])])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.code = np.insert(self.code, at, len(self.count) + np.arange(len(hashes)))
        self.start = np.append(self.start, len(self.ids) + np.cumsum(count) - count)
        self.count = np.append(self.count, count)
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and each text's offset in them."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        if len(self.known) > MAX_FRAGMENTS:
            self._forget()
        start = self.vocabulary.fragments(data, offsets)
        end = np.append(start[1:], len(data))
        h = hash_words(data, Words(start, end, offsets))
        order = np.argsort(h)
        fresh = np.diff(h[order], prepend=~h[order[0]]) != 0
        distinct, sample = h[order[fresh]], order[fresh]
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            blob = data.tobytes()
            self._learn(distinct[new], [blob[a:b] for a, b in zip(start[sample[new]].tolist(), end[sample[new]].tolist())])
            at = np.searchsorted(self.known, distinct)
        codes = np.empty(len(h), np.int64)
        codes[order] = self.code[at][np.cumsum(fresh) - 1]
        count = self.count[codes]
        total = np.concatenate([[0], np.cumsum(count)])
        return self.ids[ranges(self.start[codes], count)], total[np.searchsorted(start, offsets)]


@lru_cache(2)
def shared_encoder(source: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs after each other."""
    return Encoder(Vocabulary(source))


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer's JSON file.

    Without a path, ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names. Only the session's own process reads it.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encoded_batches(source: str, columns: Iterator[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and offsets for each column of texts; memory stays bounded by chunks."""
    encoder = shared_encoder(source)
    for column in columns:
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for low, high in text_chunks(column):
            chunk, at = encoder.encode(*text_bytes(column.slice(low, high - low)))
            ids.append(chunk)
            counts.append(np.diff(at))
        yield np.concatenate(ids), np.cumsum(np.concatenate(counts))


def encoder(path: str | None = None) -> Callable[[Column | str], Column]:
    """A function from a text column to its array of token ids.

    A special token's own text becomes that token, as in the tokenizers
    library. NULL and empty texts give an empty array.
    """
    source = read_tokenizer(path)

    @F.arrow_udf(ArrayType(IntegerType(), False))
    def bpe_encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, offsets in encoded_batches(source, columns):
            yield pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))

    return bpe_encode


def decoder(path: str | None = None) -> Callable[[Column | str], Column]:
    """A function from an array of token ids to its text.

    Special tokens appear as their text, unknown and NULL ids as nothing,
    and bytes that are no UTF-8 as replacement characters. A NULL array
    gives an empty text.
    """
    source = read_tokenizer(path)

    @F.arrow_udf(StringType())
    def bpe_decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        v = shared_encoder(source).vocabulary
        for column in columns:
            yield pa.concat_arrays([decode_lists(v, column.slice(row, 1000)) for row in range(0, max(1, len(column)), 1000)])

    return bpe_decode


def round_trip(path: str | None = None) -> Callable[[Column | str], Column]:
    """A function from a text column to its ``ids`` and the text ``decoded``
    from them, in one Python step instead of two.

    Equals :func:`decoder` applied to the result of :func:`encoder`.
    """
    source = read_tokenizer(path)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def bpe_round_trip(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        v = shared_encoder(source).vocabulary
        for ids, offsets in encoded_batches(source, columns):
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            decoded = pa.concat_arrays([decode_lists(v, lists.slice(row, 1000)) for row in range(0, max(1, len(lists)), 1000)])
            yield pa.StructArray.from_arrays([lists, decoded], ["ids", "decoded"])

    return bpe_round_trip


def decode_lists(v: Vocabulary, lists: pa.ListArray) -> pa.Array:
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ids = lists.flatten().cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
    known = (ids >= 0) & (ids < len(v.length))
    ids = np.where(known, ids, 0)
    count = np.where(known, v.length[ids], 0)
    blob = v.bytes[ranges(v.start[ids], count)].tobytes()
    at = np.concatenate([[0], np.cumsum(count)])[np.concatenate([[0], np.cumsum(lengths)])]
    try:
        blob.decode()
        whole = all(b >= len(blob) or blob[b] & 0xC0 != 0x80 for b in at.tolist())
    except UnicodeDecodeError:
        whole = False
    if whole:
        return pa.Array.from_buffers(pa.string(), len(lists), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(blob)])
    return pa.array([blob[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])], pa.string())
