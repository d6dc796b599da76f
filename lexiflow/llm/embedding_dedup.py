"""Near-duplicate embeddings by learned binary codes, Hamming tables and exact comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.cells import by_cell, chained_codes, dealt, each_cell, whole_cells
from lexiflow.llm.staging import connected_components, staged

_BYTES = 8


def learn_rotation(vectors: np.ndarray, steps: int = 30, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Iterative quantisation: the centre and the projection whose signs are 64 balanced bits.

    Unit vectors are projected on their main axes, then a rotation is learned
    that brings them close to the corners of a cube: codes and rotation are
    fitted to each other in turn. With under 64 dimensions several rotations,
    each from another start, fill the code.
    """
    rng = np.random.default_rng(seed)
    centre = vectors.mean(axis=0)
    data = vectors - centre
    _, axes = np.linalg.eigh(data.T @ data)
    axes = axes[:, ::-1][:, : 8 * _BYTES]
    flat = data @ axes
    parts = []
    while sum(p.shape[1] for p in parts) < 8 * _BYTES:
        turn, _ = np.linalg.qr(rng.standard_normal((axes.shape[1],) * 2))
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
            turn = (left @ right).T
        parts.append(axes @ turn)
    return centre, np.concatenate(parts, axis=1)[:, : 8 * _BYTES]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as unit rows in double precision; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def candidate_groups(vectors: DataFrame, width: int, *, sample: int = 20_000, radius: int = 12,
                     rotations: int = 2) -> DataFrame:
    """Groups of vectors whose codes chain within ``radius`` bits: node, component.

    Each vector gets a code from each of ``rotations`` rotations, which are learned
    on a bounded sample: the ``sample`` vectors with the lowest hash of the id.
    Every code is filed in 28 tables, one for each two of its eight bytes, and
    compared within its buckets. Codes up to six bits apart always share a
    bucket, most others within the radius share one too.
    """
    # A column of Arrow lists comes back as whole batches, which _matrix reads at once.
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()
    known = _matrix(drawn.column("vector").combine_chunks(), width) if len(drawn) else None
    spins = [learn_rotation(known, seed=k) for k in range(rotations if len(drawn) else 0)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = _matrix(batch.column("vector"), width)
            for turn, (centre, axes) in enumerate(spins if len(data) else ()):
                bits = np.packbits((data - centre) @ axes >= 0, axis=1)
                codes = np.ascontiguousarray(bits).view(np.int64).reshape(-1)
                turns = np.full(len(data), turn, np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(turns), pa.array(codes)],
                                                 ["id", "turn", "code"])

    codes = staged(vectors.select("id", "vector").mapInArrow(encode, "id long, turn int, code long"), "codes")
    byte = [F.shiftrightunsigned("code", 8 * k).bitwiseAND(255) for k in range(_BYTES)]
    keys = F.array(*(F.shiftleft(F.col("turn") * 28 + n, 16) + F.shiftleft(byte[i], 8) + byte[j]
                     for n, (i, j) in enumerate(combinations(range(_BYTES), 2))))
    filed = codes.select("id", F.array("code").alias("code"), F.explode(keys).alias("key"))
    return connected_components(chained_codes(filed, "key", radius))


def _compared(table: pa.Table, width: int, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each cell: ids, the number of other vectors linked there, and each one's lowest relative."""
    for part in each_cell(table):
        ids, copies, sizes, block = (part.column(c).to_numpy() for c in ("id", "copies", "size", "block"))
        data = _matrix(part.column("vector").combine_chunks(), width)
        own = part.column("own")[0].as_py()
        near = np.empty((len(ids), len(ids)), bool)
        for k in range(0, len(ids), 512):
            near[k: k + 512] = data[k: k + 512] @ data.T >= cosine
        near &= sizes[:, None] == sizes
        if not own:
            near &= block[:, None] != block
        np.fill_diagonal(near, False)
        labels, before = ids.copy(), None
        while before is None or (labels != before).any():
            before = labels
            labels = np.minimum(before, np.where(near, before, np.iinfo(np.int64).max).min(axis=1))
        yield ids, near @ copies, labels


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *,
                           cosine: float = 0.95, sample: int = 20_000, radius: int = 12) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more: id, n_links, component_id, kept.

    Candidates come from binary codes (``candidate_groups``), links from the
    original vectors in double precision: all vectors of a candidate group are
    compared with each other, in blocks, so ``n_links`` misses only links
    between groups. Equal vectors are one until the end. Each row counts as a vector of its own;
    ``n_links`` is the number of others linked directly, ``component_id`` the
    smallest id reachable, ``kept`` marks the vector with that id.

    Vectors that are null, empty or zero, or that hold nulls or non-finite
    numbers, link with nothing, as do vectors of different lengths; so do rows
    with a null id, whose component is null and which are kept. One row returns
    for each input row; other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(F.coalesce(x, F.lit(0.0))))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull(), F.lit(False))
    content = F.when(usable, F.xxhash64(F.transform(vector, lambda x: x + F.lit(0.0))))
    named = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), content.alias("content"))
    known = named.where("content is not null")
    firsts = staged(known.groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    unique = staged(known.join(firsts, ["content", "id"]).dropDuplicates(["content"]), "vectors")
    width = unique.agg(F.max(F.size("vector"))).first()[0] or 1

    # Rows that share an id but not a vector get their own nodes: nodes are contents, named by the vector's hash.
    nodes = unique.select(F.col("content").alias("id"), "vector", "copies", F.size("vector").alias("size"))
    groups = staged(candidate_groups(nodes, width, sample=sample, radius=radius), "groups")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            for ids, links, labels in _compared(table, width, cosine):
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(labels)], ["a", "links", "b"])

    together = nodes.join(groups.withColumnRenamed("node", "id"), "id")
    found = staged(by_cell(dealt(together, "component")).mapInArrow(compare, "a long, links long, b long"), "links")
    linked = found.groupBy(F.col("a").alias("content")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("a", "b")).withColumnRenamed("node", "content")
    labelled = (firsts.join(linked, "content", "left").join(parts, "content", "left")
                .withColumn("component", F.coalesce("component", "content")))
    lowest = labelled.groupBy("component").agg(F.min("id").alias("lowest"))
    facts = labelled.join(lowest, "component").select(
        "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "lowest")
    component = F.coalesce("lowest", "id")
    return named.select("id", "content").join(facts, "content", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
