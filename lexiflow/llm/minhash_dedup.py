"""Near-duplicate documents by MinHash banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.cells import by_cell, chained_codes, dealt, each_cell, whole_cells
from lexiflow.llm.staging import connected_components, small_side, staged
from lexiflow.llm.words import WordHasher, gathered, mix, shingles, slices

# Documents whose minima are computed together: small enough for the processor's cache.
_BLOCK = 1 << 15
# Candidates that are sent to every task, 8 bytes each, to pick their texts; more are joined by shuffle.
_NODES = 1_000_000


def minima(values: np.ndarray, first: np.ndarray, hashes: int, seed: int = 1) -> np.ndarray:
    """The smallest value of each text's shingles under ``hashes`` universal hash functions.

    Rows are texts, all of which have a shingle; the functions are x -> a*x + b
    modulo 2^64 with odd random a.
    """
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 1 << 63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 1 << 63, hashes, np.uint64)
    out = np.empty((hashes, len(first) - 1), np.uint64)
    at = 0
    while at < len(first) - 1:
        to = max(at + 1, int(np.searchsorted(first, first[at] + _BLOCK, "right")) - 1)
        part, heads = values[first[at]: first[to]], first[at:to] - first[at]
        for k in range(hashes):
            out[k, at:to] = np.minimum.reduceat(part * a[k] + b[k], heads)
        at = to
    return out.T


def band_keys(mins: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per text and band, equal when all minima of the band are."""
    rows = mins.shape[1] // bands
    keys = np.zeros((len(mins), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys) + mins[:, k::rows][:, :bands]
    return mix(keys)


def sketch(mins: np.ndarray) -> np.ndarray:
    """One bit per minimum, packed into signed 64-bit words."""
    bits = (mix(mins) & np.uint64(1)).astype(np.uint8)
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows).view(np.int64)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1)))


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle: int, bands: int, rows: int) -> DataFrame:
    """Per document: node (its id), n_shingles, set_key (equal for equal sets), keys per band and the bit sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches, "text", 4 << 20):
            runs, first = shingles(*hasher.words(batch.column("text")), shingle)
            counts = np.zeros(batch.num_rows, np.int64)
            sums = np.zeros(batch.num_rows, np.uint64)
            for i in np.flatnonzero(np.diff(first)):
                own = np.unique(runs[first[i]: first[i + 1]])
                counts[i], sums[i] = len(own), mix(own).sum()
            some = counts > 0
            mins = minima(runs, np.append(first[:-1][some], first[-1]), bands * rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").filter(pa.array(some)), pa.array(counts[some]),
                 pa.array(mix(sums[some] ^ counts[some].astype(np.uint64)).view(np.int64)),
                 _lists(band_keys(mins, bands)), _lists(sketch(mins))],
                ["node", "n_shingles", "set_key", "keys", "bits"])

    source = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    return source.mapInArrow(
        run, "node long, n_shingles long, set_key long, keys array<long>, bits array<long>")


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, nodes: DataFrame, shingle: int) -> DataFrame:
    """The distinct shingle hashes of the documents in ``nodes``: id, hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches, "text"):
            runs, first = shingles(*hasher.words(batch.column("text")), shingle)
            sets = [np.unique(runs[first[i]: first[i + 1]]).tobytes() for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "hashes"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.join(small_side(nodes, _NODES), "id", "left_semi").mapInArrow(run, "id long, hashes binary")


def _linked(cell: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join the documents of a cell whose full sets are similar: each one and the lowest id it reaches."""
    ids, block = cell.column("id").to_numpy(), cell.column("block").to_numpy()
    own = cell.column("own")[0].as_py()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in cell.column("hashes")]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(ids)), sizes)[np.argsort(codes, kind="stable")]
    edges = np.concatenate([[0], np.cumsum(np.bincount(codes))])
    first = np.concatenate([[0], np.cumsum(sizes)])
    labels = ids.copy()
    for i in range(len(ids)):
        holders, _ = gathered(owners, edges, codes[first[i]: first[i + 1]])
        common = np.bincount(holders, minlength=len(ids))
        near = (100 * common >= percent * (sizes + sizes[i] - common)) & (common > 0)
        if not own:
            near &= block != block[i]
        near[i] = True
        met = np.unique(labels[near])
        if len(met) > 1:
            labels[np.isin(labels, met)] = met[0]
    moved = labels != ids
    return ids[moved], labels[moved]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 5,
                    percent: int = 75, bands: int = 40, rows: int = 5) -> DataFrame:
    """Group documents whose word-shingle sets are similar: id, n_shingles, component_id, kept.

    Two documents link when 100 * intersection >= ``percent`` * union of their
    sets of distinct ``shingle``-word runs (A-Z lower-cased, split on ASCII
    white space; a shorter text has one run of all its words). Candidates share
    all ``rows`` minima of one of ``bands`` bands; at a similarity of 0.75 the
    defaults miss 2 pairs in 100,000. Within the buckets, signatures of one bit
    per minimum are compared, and what chains together is one candidate group.
    All documents of such a group are then compared by their full sets.

    Both comparisons run in blocks inside the tasks. No pairs are written out,
    only each document's link to the lowest id it reaches. Equal sets are one node.

    Null, empty and blank texts have no run and link with nothing; rows sharing
    an id are one document that links by any of its texts; a null id links with
    nothing and its row is kept with a null component. One row returns for each
    input row; other columns are ignored.
    """
    sigs = staged(signatures(docs, id_col, text_col, shingle, bands, rows), "minhash")
    first = sigs.groupBy("set_key").agg(F.min("node").alias("node"))
    copies = (sigs.select("set_key", F.col("node").alias("a"))
              .join(first.withColumnRenamed("node", "b"), "set_key").where("a <> b").select("a", "b"))
    filed = (sigs.join(first, ["set_key", "node"], "left_semi").select("node", F.explode("keys").alias("key")))
    shared = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = staged(filed.join(shared, "key").distinct(), "buckets")
    # At the threshold (1 - similarity) / 2 of the bits differ; 4.5 standard deviations more pass.
    n, p = bands * rows, (100 - percent) / 200
    radius = int(n * p + 4.5 * (n * p * (1 - p)) ** 0.5)
    codes = members.join(sigs.select("node", F.col("bits").alias("code")), "node").withColumnRenamed("node", "id")
    groups = connected_components(chained_codes(codes, "key", radius)).withColumnRenamed("node", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            for cell in each_cell(table):
                a, b = _linked(cell, percent)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    sets = shingle_sets(docs, id_col, text_col, groups.select("id"), shingle)
    links = by_cell(dealt(groups, "component").join(sets, "id")).mapInArrow(compare, "a long, b long")
    found = connected_components(links.unionByName(copies))

    sizes = sigs.groupBy("node").agg(F.max("n_shingles").alias("n"))
    out = (docs.select(F.col(id_col).alias("id")).join(sizes, F.col("id") == F.col("node"), "left").drop("node")
           .join(found, F.col("id") == F.col("node"), "left"))
    component = F.coalesce("component", F.col("id").cast("long"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_shingles"),
                      component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
