"""Byte-pair encoding and decoding of documents with a word-end vocabulary."""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.llm.words import gathered, text_slices

_NONE = np.int32(1 << 30)
# Longest word, in bytes, that is encoded in the batched rank arrays; longer ones use a heap.
_SHORT = 48
# Distinct chunks a task remembers before it starts afresh.
_REMEMBERED = 600_000
# White space as Unicode defines it; four control characters that str.split() also takes for space are not.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CHUNK = regex.compile(f"[^{_SPACE}]+")
_CONTROLS = regex.compile("[\x1c-\x1f]")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BpeModel:
    """Vocabulary, merges and split pattern of a tokenizer file, ready to be sent to tasks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, i in {**vocab, **self.special}.items():
            self.tokens[i] = token
        self.pattern = next(s["pattern"]["Regex"] for s in spec["pre_tokenizer"]["pretokenizers"] if "pattern" in s)
        alphabet = byte_alphabet()
        self.inner = np.array([vocab[c] for c in alphabet], np.int32)
        self.last = np.array([vocab[c + end] for c in alphabet], np.int32)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.size, self.keys = size, keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair of neighbouring parts; a huge rank where they don't merge."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)


def encode_short(model: BpeModel, data: np.ndarray, starts: np.ndarray,
                 lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode words of similar length together: all their ids, and how many each word has.

    ``data`` holds the words' bytes, each word from its start on. A word is a row
    of parts with the ranks of adjacent parts beside it. A step finds every
    row's smallest rank, leftmost first, deletes the boundary there by moving
    the rest of the row up, and refreshes the ranks on both sides. Rows without a
    rank left are finished.
    """
    places = np.arange(int(lengths.max()))
    raw = data[np.minimum(starts[:, None] + places, len(data) - 1)]
    rows = np.arange(len(lengths))
    parts = np.where(places < lengths[:, None], model.inner[raw], np.int32(-1))
    parts[rows, lengths - 1] = model.last[raw[rows, lengths - 1]]
    parts = np.pad(parts, ((0, 0), (0, 1)), constant_values=-1)
    ranks = model.rank(parts[:, :-1], parts[:, 1:])
    out = np.full_like(parts, -1)
    while len(rows):
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(len(rows)), at]
        done = best == _NONE
        if done.any():
            out[rows[done]] = parts[done]
            rows, parts, ranks, at, best = rows[~done], parts[~done], ranks[~done], at[~done], best[~done]
        here = np.arange(len(rows))
        moved = places[None, :] > at[:, None]
        parts[:, :-1] = np.where(moved, parts[:, 1:], parts[:, :-1])
        ranks[:, :-1] = np.where(moved[:, :-1], ranks[:, 1:], ranks[:, :-1])
        parts[:, -1], ranks[:, -1] = -1, _NONE
        parts[here, at] = model.merged[best]
        ranks[here, at] = model.rank(parts[here, at], parts[here, at + 1])
        before = np.flatnonzero(at > 0)
        ranks[before, at[before] - 1] = model.rank(parts[before, at[before] - 1], parts[before, at[before]])
    filled = out >= 0
    return out[filled], filled.sum(axis=1)


def encode_long(model: BpeModel, word: bytes) -> np.ndarray:
    """Encode one long word: the same merges, with the pairs in a heap and the parts in a linked list."""
    codes = np.frombuffer(word, np.uint8)
    ids = model.inner[codes]
    ids[-1] = model.last[codes[-1]]
    ranks = model.rank(ids[:-1], ids[1:])
    parts, n = ids.tolist(), len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    table = dict(zip(model.keys.tolist(), model.ranks.tolist(), strict=True))
    heap = [(int(r), i, parts[i], parts[i + 1]) for i, r in enumerate(ranks) if r != _NONE]
    heapq.heapify(heap)
    while heap:
        rank, i, left, right = heapq.heappop(heap)
        j = after[i]
        if parts[i] != left or j >= n or parts[j] != right:
            continue
        parts[i], parts[j], after[i] = int(model.merged[rank]), -1, after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (r := table.get(parts[a] * model.size + parts[b])) is not None:
                heapq.heappush(heap, (r, a, parts[a], parts[b]))
    return np.array([p for p in parts if p >= 0], np.int32)


class Encoder:
    """Encodes texts, remembering the ids of every chunk between white space that it has met."""

    def __init__(self, model: BpeModel):
        self.model = model
        self._split = regex.compile(model.pattern)
        self._special = regex.compile("(" + "|".join(map(regex.escape, model.special)) + ")")
        self._forget()

    def _forget(self) -> None:
        # Special tokens are kept under a key with a space, which no chunk holds.
        self._places = {" " + t: k for k, t in enumerate(self.model.special)}
        self._ids = np.array(list(self.model.special.values()), np.int32)
        self._starts = np.arange(len(self._ids) + 1)

    def _plain(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return _CHUNK.findall(text) if _CONTROLS.search(text) else text.split()

    def chunks(self, text: str | None) -> list[str]:
        """The normalised chunks of a text, in order."""
        if not text:
            return []
        if not any(t in text for t in self.model.special):
            return self._plain(text)
        out = []
        for k, piece in enumerate(self._special.split(text)):
            out += [" " + piece] if k % 2 else self._plain(piece)
        return out

    def _learn(self, chunks: list[str]) -> None:
        split = [(c,) if c.isalpha() else self._split.findall(c) for c in chunks]
        words = {w: None for ws in split for w in ws}
        coded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        order = np.argsort(lengths, kind="stable")
        words = dict(zip(words, np.argsort(order).tolist(), strict=True))
        data = np.frombuffer(b"".join(coded), np.uint8)
        starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        ids, sizes, at = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
        short = int(np.searchsorted(lengths, _SHORT, "right"))
        while at < short:
            wide = np.searchsorted(lengths[:short], max(4, lengths[at] * 5 // 4), "right")
            to = min(at + 20_000, int(wide))
            found = encode_short(self.model, data, starts[at:to], lengths[at:to])
            ids.append(found[0])
            sizes.append(found[1])
            at = to
        for i in order[short:]:
            ids.append(encode_long(self.model, coded[i]))
            sizes.append(np.array([len(ids[-1])]))
        edges = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        used = np.fromiter((words[w] for ws in split for w in ws), np.int64)
        flat, ends = gathered(np.concatenate(ids), edges, used)
        ends = ends[np.concatenate([[0], np.cumsum([len(ws) for ws in split])]).astype(np.int64)]
        self._places.update(zip(chunks, range(len(self._places), len(self._places) + len(chunks)), strict=True))
        self._starts = np.concatenate([self._starts, ends[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, flat])

    def encode(self, texts: list[str | None]) -> pa.Array:
        """A list of token ids for each text; null texts have none."""
        cut = [self.chunks(t) for t in texts]
        seen = set().union(*cut)
        if len(self._places) + len(seen) > _REMEMBERED:
            self._forget()
        if fresh := seen - self._places.keys():
            self._learn(list(fresh))
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        used = np.fromiter(map(self._places.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
        ids, ends = gathered(self._ids, self._starts, used)
        edges = ends[np.concatenate([[0], np.cumsum(sizes)])]
        return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids))


def _beside(docs: DataFrame, column: str, name: str, function: Callable) -> DataFrame:
    """Each row as a struct ``doc`` beside ``function`` of one column, which alone is sent to Python."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                       function.asNondeterministic()(F.col(column)).alias(name))


def encoded(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Each row as a struct ``doc`` beside ``ids``, the token ids of its whole text.

    ``tokenizer_path`` is a tokenizer file with a byte-level vocabulary that
    marks word ends; it is read where the job is planned. Texts are composed
    (NFC), lower-cased and split on white space; special tokens written in a
    text are recognised, none are added. A null text has no tokens.
    """
    model = docs.sparkSession.sparkContext.broadcast(BpeModel(tokenizer_path))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model.value)
        for texts in text_slices(arrays):
            yield encoder.encode(texts.to_pylist())

    return _beside(docs, text_col, "ids", encode)


def decoded(rows: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Each row as a struct ``doc`` beside ``decoded``, the tokens of its ids joined by spaces.

    This is the plain decoding of a vocabulary without a decoder: word ends and
    byte characters stay as the vocabulary writes them, special tokens too. No
    ids, or a null list, give the empty string.
    """
    tokens = rows.sparkSession.sparkContext.broadcast(BpeModel(tokenizer_path).tokens)

    @F.arrow_udf(T.StringType())
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        name = tokens.value.__getitem__
        for lists in arrays:
            for at in range(0, max(len(lists), 1), 512):
                ids = lists.slice(at, 512).fill_null([])
                flat, edges = ids.flatten().to_pylist(), np.concatenate([[0], np.cumsum(ids.value_lengths())])
                texts = [" ".join(map(name, flat[a:b])) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.array(texts, pa.string())

    return _beside(rows, ids_col, "decoded", decode)
