"""Comparing all rows of a group in blocks, so that no task or row ever holds a whole large group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.staging import small_side, staged

_BLOCK = 2048


def dealt(rows: DataFrame, group: str, block: int = _BLOCK) -> DataFrame:
    """Deal the rows of each group to cells in which every two rows of the group meet.

    Groups of up to ``block`` rows are one cell. Larger ones are split in blocks
    by a hash of the ``id``, and each two blocks share a cell. Replaces the group by
    ``cell``, ``block`` and ``own``: rows of different blocks meet in one cell
    only, rows of one block in the cell that ``own`` marks.
    """
    large = rows.groupBy(group).agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    split = (rows.join(small_side(staged(large, "groups")), group, "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))))
    cell = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    return (split.withColumn("cell", cell).withColumn("own", F.col("block") == F.col("other"))
            .drop(group, "blocks", "other"))


def by_cell(rows: DataFrame) -> DataFrame:
    """Bring the rows of each cell together, in the order that ``whole_cells`` expects."""
    return rows.repartition("cell").sortWithinPartitions("cell", "id")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that each table holds its cells whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy()
        if held and held[-1].column("cell")[-1].as_py() != cells[0]:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        cut = int(np.flatnonzero(cells[:-1] != cells[1:])[-1]) + 1 if (cells[:-1] != cells[1:]).any() else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def each_cell(table: pa.Table) -> Iterator[pa.Table]:
    """The cells of a table of whole cells, one by one."""
    cells = table.column("cell").to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
    for at, to in zip(edges[:-1], edges[1:], strict=True):
        yield table.slice(at, to - at)


def chained_codes(rows: DataFrame, group: str, radius: int) -> DataFrame:
    """Links that join all rows of a group whose bit codes chain within ``radius`` bits: a, b.

    ``rows`` has ``id``, the group and ``code``, a list of longs. Each row of a cell is linked
    with the lowest id that it reaches there, so links never outnumber rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            a, b = _chained(table, radius)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return by_cell(dealt(rows, group)).mapInArrow(run, "a long, b long").distinct()


def _chained(table: pa.Table, radius: int) -> tuple[np.ndarray, np.ndarray]:
    cell, ids, block, own = (table.column(c).to_numpy() for c in ("cell", "id", "block", "own"))
    codes = table.column("code").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
    labels = ids.copy()
    while True:
        before = labels.copy()
        left, shift = np.arange(len(ids)), 1
        while len(left):
            left = left[left + shift < len(ids)]
            left = left[cell[left] == cell[left + shift]]
            right = left + shift
            near = own[left] | (block[left] != block[right])
            near &= np.bitwise_count(codes[left] ^ codes[right]).sum(axis=1, dtype=np.int64) <= radius
            a, b = left[near], right[near]
            low = np.minimum(labels[a], labels[b])
            labels[a] = np.minimum(labels[a], low)
            labels[b] = np.minimum(labels[b], low)
            shift += 1
        if (labels == before).all():
            moved = labels != ids
            return ids[moved], labels[moved]
