"""Scoring documents with an n-gram model smoothed by deleted interpolation."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.staging import staged
from lexiflow.llm.words import WordHasher, mix, slices

# Documents fall in three kinds: counted, counted but set aside while mixing weights are learned, and held out.
COUNTED, DELETED, HELD_OUT = range(3)

_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_STEP = np.uint64(0xD6E8FEB86659FD93)
# Tokens of one block of documents, and about how many grams one task sums.
_BLOCK_TOKENS, _PART_GRAMS = 1 << 20, 1 << 21
# Bins per power of two for the estimates that mixing weights are learned from.
_BINS = 4

BLOCKS = "block long, kind int, ids array<long>, sizes array<int>, words binary, codes binary"


def _pack(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane."""
    planes = np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def token_blocks(docs: DataFrame, id_col: str, text_col: str, folds: int, held_out: int) -> DataFrame:
    """Documents gathered in blocks of about a million tokens, all of one kind (``BLOCKS``).

    Each task fills blocks from its own rows, so nothing is shuffled. A block keeps
    its distinct word hashes and, per token, the place of its word among them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, serial = WordHasher(), TaskContext.get().partitionId() << 32
        open_blocks: dict[int, list] = {kind: [[], [], []] for kind in range(3)}

        def flushed(kind: int) -> pa.RecordBatch:
            nonlocal serial
            ids, sizes, hashes = open_blocks[kind]
            open_blocks[kind] = [[], [], []]
            words, codes = np.unique(np.concatenate(hashes), return_inverse=True)
            serial += 1
            return pa.RecordBatch.from_arrays(
                [pa.array([serial]), pa.array([kind], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([np.concatenate(sizes)], pa.list_(pa.int32())), pa.array([_pack_sorted(words)], pa.binary()),
                 pa.array([_pack(codes.astype(np.uint32))], pa.binary())],
                ["block", "kind", "ids", "sizes", "words", "codes"])

        for batch in slices(batches, "text"):
            hashes, first = hasher.words(batch.column("text"))
            counts = np.diff(first)
            ids = batch.column("id").to_pylist()
            fold = np.array([zlib.crc32(b"" if i is None else str(i).encode()) % folds for i in ids], np.int64)
            kinds = np.where(fold == held_out, HELD_OUT, np.where(fold == (held_out + 1) % folds, DELETED, COUNTED))
            owner = np.repeat(kinds, counts)
            for kind in np.unique(kinds).tolist():
                block = open_blocks[kind]
                block[0] += [i for i, k in zip(ids, kinds, strict=True) if k == kind]
                block[1].append(counts[kinds == kind].astype(np.int32))
                block[2].append(hashes[owner == kind])
                if sum(map(len, block[2])) >= _BLOCK_TOKENS:
                    yield flushed(kind)
        for kind, block in open_blocks.items():
            if block[0]:
                yield flushed(kind)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, BLOCKS)


class BlockGrams:
    """The grams of a block: for each order, distinct hashes and the place of every position's gram among them.

    A text is preceded by ``order`` start marks and followed by one end. Positions
    are its last start mark, its words and its end; ``real`` marks all but the first.
    """

    def __init__(self, sizes: np.ndarray, words: bytes, codes: bytes, order: int):
        hashes = _unpack_sorted(words)[_unpack(codes, np.uint32)]
        sizes = sizes.astype(np.int64)
        ends = np.cumsum(sizes + order + 1)
        flat = np.full(int(ends[-1]) if len(ends) else 0, _START)
        at = np.arange(len(hashes)) + np.repeat(np.arange(1, len(sizes) + 1) * order + np.arange(len(sizes)), sizes)
        flat[at], flat[ends - 1] = hashes, _END
        starts = ends - sizes - 2
        self.edges = np.concatenate([[0], np.cumsum(sizes + 2)])
        places = np.arange(self.edges[-1]) + np.repeat(starts - self.edges[:-1], sizes + 2)
        self.real = np.ones(len(places), bool)
        self.real[self.edges[:-1]] = False
        self.distinct, self.of = [], []
        grams = flat
        for _ in range(order):
            found, inverse = np.unique(grams[places], return_inverse=True)
            self.distinct.append(found)
            self.of.append(inverse)
            before = np.concatenate([[_START], grams[:-1]]).astype(np.uint64)
            grams = mix(before * _STEP + flat)


def _cut(grams: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2^bits parts of the hash range begins among sorted grams (one more at the end)."""
    bounds = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(grams, bounds), [len(grams)]])


def gram_counts(blocks: DataFrame, order: int) -> DataFrame:
    """Corpus counts of every block's grams: block, kind, level, part, counted, trained, known, total_counted, total.

    Every block sends its distinct grams with their counts, cut by hash range;
    one task sums a range over all blocks and answers each block in the order it
    asked. A gram takes one place per block however often it occurs, so frequent
    words and phrases weigh no more than others. ``counted`` leaves out the
    deleted documents, ``trained`` only the held-out ones. Rows without a block
    hold the number of distinct grams and the totals of a range.
    """
    tokens = blocks.agg(F.sum(F.size("ids") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0]
    bits = max(2, int(np.ceil(np.log2(max(tokens or 1, 1) / _PART_GRAMS + 1))))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block, kind, _, sizes, words, codes = (batch.column(c)[k] for c in range(6))
                grams = BlockGrams(sizes.values.to_numpy(), words.as_py(), codes.as_py(), order)
                rows = []
                for level, (found, of) in enumerate(zip(grams.distinct, grams.of, strict=True)):
                    counts = np.bincount(of, minlength=len(found)).astype(np.uint32)
                    cut = _cut(found, bits)
                    rows += [(block.as_py(), kind.as_py(), level, part, _pack_sorted(found[a:b]), _pack(counts[a:b]))
                             for part, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), asked, strict=True)],
                    ["block", "kind", "level", "part", "grams", "counts"])

    asked = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        grams = [_unpack_sorted(r["grams"]) for r in rows]
        found, of = np.unique(np.concatenate(grams), return_inverse=True)
        edges = np.cumsum([0, *map(len, grams)])
        counted, trained = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
        for row, a, b in zip(rows, edges[:-1], edges[1:], strict=True):
            if row["kind"] != HELD_OUT:
                counts = _unpack(row["counts"], np.uint32)
                trained[of[a:b]] += counts
                if row["kind"] == COUNTED:
                    counted[of[a:b]] += counts
        out = [(r["block"], r["kind"], r["level"], r["part"], _pack(counted[of[a:b]]), _pack(trained[of[a:b]]), 0, 0, 0)
               for r, a, b in zip(rows, edges[:-1], edges[1:], strict=True)]
        word = found != _START
        out.append((None, None, rows[0]["level"], rows[0]["part"], None, None, int((trained[word] > 0).sum()),
                    int(counted[word].sum()), int(trained[word].sum())))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*out, strict=True), [*asked, pa.int64(), pa.int64(), pa.int64()], strict=True)], names=[
                "block", "kind", "level", "part", "counted", "trained", "known", "total_counted", "total"])

    questions = blocks.mapInArrow(ask, "block long, kind int, level int, part int, grams binary, counts binary")
    return questions.groupBy("level", "part").applyInArrow(
        answer, "block long, kind int, level int, part int, counted binary, trained binary, known long, "
                "total_counted long, total long")


def estimates(grams: BlockGrams, answers: list[dict], column: str, total: int,
              order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of a block: its count, its maximum-likelihood estimate at each order, and its bucket.

    The bucket is the number of binary digits of how often the longest context
    occurs, 0 for a new one.
    """
    counts = []
    for level, of in enumerate(grams.of):
        parts = sorted((a for a in answers if a["level"] == level), key=lambda a: a["part"])
        counts.append(np.concatenate([_unpack(a[column], np.int64) for a in parts])[of])
    at = np.flatnonzero(grams.real)
    seen = [np.full(len(at), total)] + [counts[level][at - 1] for level in range(order - 1)]
    values = np.stack([counts[level][at] / np.maximum(seen[level], 1) for level in range(order)], axis=1)
    return counts[0][at], values, np.frexp(seen[-1].astype(float))[1]


def learn_weights(buckets: np.ndarray, values: np.ndarray, counts: np.ndarray, rounds: int = 200) -> dict[int, np.ndarray]:
    """Mixture weights per bucket by expectation-maximisation.

    ``values`` has a column per component. A share goes to each component by its
    part in the estimates, weighted by ``counts``; one count spread over all
    components keeps every weight above zero.
    """
    weights = {}
    for bucket in np.unique(buckets).tolist():
        own, n = values[buckets == bucket], counts[buckets == bucket]
        w = np.full(own.shape[1], 1 / own.shape[1])
        for _ in range(rounds):
            parts = own * w
            shares = (parts / parts.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) + 1 / len(w)
            before, w = w, shares / shares.sum()
            if np.abs(w - before).max() < 1e-7:
                break
        weights[bucket] = w
    return weights


def scored(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, order: int = 2, folds: int = 5,
           held_out: int = 1) -> DataFrame:
    """Score whole texts: id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words split on ASCII white space, A-Z lower-cased, and one end
    per text. Texts are held out if the CRC-32 of their id as text leaves
    ``held_out`` when divided by ``folds``; the others train the model. A token's
    probability mixes its maximum-likelihood estimates after 0 to ``order - 1``
    words with a uniform share for unknown words. The mixing weights depend on
    how often the context was seen. They are learned from one more fold: its
    tokens are held against counts without it.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of single tokens with half a count added to each, ``n_known`` the tokens that
    training texts hold, ``train_tokens`` their number. A null text is empty: it has the end
    alone. A null id counts as an empty one. Rows are scored one by one, so
    repeated ids do no harm. Without training texts the score is that of the
    uniform share.
    """
    blocks = staged(token_blocks(docs, id_col, text_col, folds, held_out), "blocks")
    answers = staged(gram_counts(blocks, order), "counts")
    totals = answers.where("block is null and level = 0").agg(
        F.sum("known"), F.sum("total_counted"), F.sum("total")).first()
    known, counted, total = (int(x or 0) for x in totals)
    replies = answers.where("block is not null").select("block", "kind", "level", "part", "counted", "trained")

    def grams_of(row: dict) -> BlockGrams:
        return BlockGrams(np.array(row["sizes"], np.int64), row["words"], row["codes"], order)

    def binned(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        _, values, buckets = estimates(grams_of(mine.to_pylist()[0]), theirs.to_pylist(), "counted", counted, order)
        with np.errstate(divide="ignore"):
            bins = np.maximum(np.round(np.log2(values) * _BINS), -1000).astype(np.int32)
        found, n = np.unique(np.column_stack([buckets.astype(np.int32), bins]), axis=0, return_counts=True)
        return pa.table({"bins": pa.array(list(found), pa.list_(pa.int32())), "n": pa.array(n, pa.int64())})

    def score(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        row = mine.to_pylist()[0]
        grams = grams_of(row)
        counts, values, buckets = estimates(grams, theirs.to_pylist(), "trained", total, order)
        mixed = np.column_stack([np.full(len(values), 1 / (known + 1)), values])
        table = np.stack([weights.get(b, default) for b in range(buckets.max() + 1)])
        chance = np.log10((mixed * table[buckets]).sum(axis=1))
        base = np.log10((counts + 0.5) / (total + 0.5 * (known + 1)))
        heads = grams.edges[:-1] - np.arange(len(grams.edges) - 1)
        return pa.table({
            "id": pa.array(row["ids"], pa.int64()), "held_out": pa.array([row["kind"] == HELD_OUT] * len(heads)),
            "n_tokens": pa.array(np.array(row["sizes"], np.int64) + 1),
            "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64), heads)),
            "train_tokens": pa.array(np.full(len(heads), total)),
            "base_score": pa.array(np.add.reduceat(base, heads)), "score": pa.array(np.add.reduceat(chance, heads))})

    # The bins bound this table whatever the size of the corpus.
    held = (blocks.where(f"kind = {DELETED}").groupBy("block")
            .cogroup(replies.where(f"kind = {DELETED}").groupBy("block")).applyInArrow(binned, "bins array<int>, n long")
            .groupBy("bins").agg(F.sum("n").alias("n")).toArrow())
    bins = np.array(held.column("bins").to_pylist(), np.int64).reshape(-1, order + 1)
    values = np.where(bins[:, 1:] > -1000, 2.0 ** (np.maximum(bins[:, 1:], -1000) / _BINS), 0.0)
    uniform = np.full((len(bins), 1), 1 / (known + 1))
    weights = learn_weights(bins[:, 0], np.hstack([uniform, values]), held.column("n").to_numpy())
    default = np.full(order + 1, 1 / (order + 1))
    return (blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double").withColumnRenamed("id", id_col))
