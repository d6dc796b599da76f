"""Repeated sums over the edges of a large graph, a block of nodes at a time.

Nodes are numbered from 0 and dealt to blocks by their number; a *cell* holds, as three
arrays, all edges between two blocks. A sweep sends each cell the values of its two
blocks, adds up in NumPy what its edges pass on, and gives each block its total. Cells are
written once and stay where they are; only the blocks' values travel.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed, work_dir

# Edges that a cell holds on average, at most.
CELL_EDGES = 1_000_000

_STATE = "block INT, sent BINARY, kept BINARY, note ARRAY<DOUBLE>"


class BlockGraph:
    """Edges ``a``, ``b`` (node numbers below ``nodes``) and ``w`` (DOUBLE), cut into cells.

    Values of a block are float64 arrays with one number per node or, where
    ``width`` is given, a row of so many.
    """

    def __init__(self, edges: DataFrame, nodes: int, width: int | None = None, cell_edges: int = CELL_EDGES):
        self.nodes, self.width = nodes, width
        self.spark = edges.sparkSession
        self.blocks = max(1, math.ceil(math.sqrt(edges.count() / cell_edges)))
        self.cells = self._cut(edges)

    def _cut(self, edges: DataFrame) -> DataFrame:
        blocks = self.blocks

        def pack(key: tuple, edges: pd.DataFrame) -> pd.DataFrame:
            edges = edges.sort_values(["a", "b"])
            a, b = (edges[c].to_numpy() // blocks for c in "ab")
            return pd.DataFrame({"cell": [key[0]], "a": [a.astype(np.int32).tobytes()], "b": [b.astype(np.int32).tobytes()],
                                 "w": [edges["w"].to_numpy(dtype=float).tobytes()]})

        cell = (F.col("a") % blocks * blocks + F.col("b") % blocks).cast("int")
        packed = (edges.select(cell.alias("cell"), "a", "b", F.col("w").cast("double").alias("w"))
                  .groupBy("cell").applyInPandas(pack, "cell INT, a BINARY, b BINARY, w BINARY"))
        parts = min(blocks ** 2, max(4 * self.spark.sparkContext.defaultParallelism, blocks ** 2 // 3))
        # A checkpoint is known to be dealt by cell, and not dealt anew by each sweep, if its plan was a fixed one.
        adaptive = self.spark.conf.get("spark.sql.adaptive.enabled")
        packed = checkpointed(packed)
        self.spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return checkpointed(packed.repartition(parts, "cell"))
        finally:
            self.spark.conf.set("spark.sql.adaptive.enabled", adaptive)

    def start(self) -> DataFrame:
        """Blocks whose nodes all have the value 0 and keep nothing."""
        nodes, blocks, width = self.nodes, self.blocks, self.width

        def zeros(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for block in batch["id"]:
                    size = len(range(block, nodes, blocks))
                    yield pd.DataFrame({"block": [block], "sent": [np.zeros(size * (width or 1)).tobytes()], "kept": [b""], "note": [[]]})

        return self.spark.range(blocks).mapInPandas(zeros, _STATE)

    def sweep(self, state: DataFrame, send: Callable, update: Callable) -> tuple[DataFrame, np.ndarray]:
        """The blocks' next values, and the notes of all blocks as rows of an array.

        ``send(cell, a, b, w, left, right)`` returns what the edges of a cell add to the nodes of
        its two blocks, whose values are ``left`` and ``right``; ``a`` and ``b`` are row numbers in them.
        ``update(sent, kept, total)`` returns a block's next values, an array that only the block
        itself sees again, and numbers for the caller.
        """
        blocks, shape = self.blocks, (-1, self.width) if self.width else (-1,)

        def values(data):
            return np.frombuffer(data).reshape(shape)

        def send_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = {}
            for batch in batches:
                for r in batch.itertuples(index=False):
                    added = send(r.cell, np.frombuffer(r.a, np.int32), np.frombuffer(r.b, np.int32), np.frombuffer(r.w),
                                 values(r.left), values(r.right))
                    for block, part in zip(divmod(r.cell, blocks), added):
                        totals[block] = totals[block] + part if block in totals else part
            for block, total in totals.items():
                yield pd.DataFrame({"block": [block], "total": [total.tobytes()], "sent": [None], "kept": [None]})

        def gather(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, block = 0.0, None
            for part in parts:
                for r in part.itertuples(index=False):
                    if r.total is None:
                        block, sent, kept = r.block, values(r.sent), np.frombuffer(r.kept)
                    else:
                        total = total + values(r.total)
            sent, kept, note = update(sent, kept, total + np.zeros_like(sent))
            yield pd.DataFrame({"block": [block], "sent": [sent.tobytes()], "kept": [kept.tobytes()], "note": [list(note)]})

        others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        left = state.select("block", F.col("sent").alias("left"), others.alias("o")).select(
            (F.col("block") * blocks + F.col("o")).alias("cell"), "left")
        right = state.select("block", F.col("sent").alias("right"), others.alias("o")).select(
            (F.col("o") * blocks + F.col("block")).alias("cell"), "right")
        sums = (self.cells.join(left, "cell").join(right, "cell")
                .mapInPandas(send_all, "block INT, total BINARY, sent BINARY, kept BINARY"))
        old = state.select("block", F.lit(None).cast("binary").alias("total"), "sent", "kept")
        # Read back from files, the values have their real size. After a checkpoint Spark would estimate it
        # from the sweeps before, as a product that grows without end and soon takes longer than the sweep.
        path = work_dir(self.spark, "graph-values")
        sums.unionByName(old).groupBy("block").applyInPandas(gather, _STATE).write.parquet(path)
        state = self.spark.read.schema(_STATE).parquet(path)
        return state, np.array([r["note"] for r in state.select("note").collect()])
