"""A Merkle tree over a dataset, with inclusion proofs for its rows that tasks share the work of."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.llm.staging import small_side, staged
from lexiflow.operators.ranking import global_positions

# Nodes that are hashed together to give the node above them.
RUN = 16
# Neighbouring leaves whose proofs are made together: three full levels of the tree.
_BLOCK = RUN ** 3
_DIGEST = 64


class Manifest(NamedTuple):
    """A dataset's tree: ``leaves`` with their places, all ``nodes`` of two leaves or more, and the ``root``.

    The root is null for an empty dataset.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its length in bytes, ``:`` and its text, or ``-`` where it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def grown(layer: DataFrame) -> DataFrame:
    """All nodes of the trees over ``layer``: tree, level, pos, width, digest.

    ``layer`` has the leaves' tree, pos, digest and the tree's ``width``, its
    number of leaves. Each level joins runs of neighbouring nodes until one is left.
    """
    layer = staged(layer.select("tree", F.lit(0).alias("level"), "pos", "width", "digest"), "nodes")
    nodes = layer
    while not (wide := layer.where("width > 1")).isEmpty():
        runs = wide.groupBy("tree", "level", "width", F.floor(F.col("pos") / RUN).alias("up")).agg(
            F.array_sort(F.collect_list(F.struct("pos", "digest"))).alias("run"))
        layer = staged(runs.select("tree", (F.col("level") + 1).alias("level"), F.col("up").alias("pos"),
                                   F.ceil(F.col("width") / RUN).alias("width"),
                                   F.sha2(F.array_join("run.digest", ""), 256).alias("digest")), "nodes")
        nodes = nodes.unionByName(layer)
    return nodes


def build_manifest(rows: DataFrame, id_col: str, group_col: str, leaf_col: str) -> Manifest:
    """Build the tree of a dataset whose rows carry their digest in ``leaf_col``.

    Each group has a tree of its own over its rows by ascending id (then digest), and one
    more tree joins the groups' roots by ascending group. Nulls come first. The leaves
    keep each row as a struct ``doc``. Groups of any size are spread over tasks by range.
    """
    named = staged(rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("doc"),
                               F.col(group_col).alias("group"), F.col(id_col).alias("id"),
                               F.col(leaf_col).alias("digest")), "leaves")
    placed = staged(global_positions(named, [F.asc_nulls_first(c) for c in ("group", "id", "digest")], "place"), "leaves")
    groups = placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("width"))
    trees = staged(global_positions(groups, [F.col("first")], "tree").withColumn("tree", F.col("tree") - 1), "trees")
    count = trees.count()
    numbered = trees.withColumnRenamed("group", "of")
    leaves = staged(placed.join(small_side(numbered), F.col("group").eqNullSafe(F.col("of")))
                    .select("doc", "tree", (F.col("place") - F.col("first")).alias("pos"), "width",
                            F.lit(count).alias("trees"), "digest"), "leaves")
    nodes = grown(leaves)
    tops = nodes.where("width = 1").select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("pos"),
                                           F.lit(count).cast("long").alias("width"), "digest")
    above = grown(tops)
    root = above.where("width = 1").first()
    return Manifest(leaves, nodes.unionByName(above), root and root.digest)


def _levels(tree: int, held: np.ndarray, width: int, trees: int) -> Iterator[tuple[int, int, np.ndarray, int]]:
    """The levels that a proof passes, up to the root: tree, level, the places held there and the level's width."""
    for name, held, width in ((tree, held, width), (-1, np.array([tree]), trees)):
        level = 0
        while width > 1:
            yield name, level, held, width
            held, width, level = np.unique(held // RUN), -(-width // RUN), level + 1


def missing_nodes(leaves: pa.Table) -> pa.Table:
    """The nodes that the proofs of one block of leaves need and that these leaves don't give."""
    tree, block, width, trees = (leaves.column(c)[0].as_py() for c in ("tree", "block", "width", "trees"))
    found = []
    for of, level, held, wide in _levels(tree, np.unique(leaves.column("pos").to_numpy()), width, trees):
        beside = (np.unique(held // RUN)[:, None] * RUN + np.arange(RUN)).ravel()
        found += [(tree, block, of, level, p) for p in np.setdiff1d(beside[beside < wide], held).tolist()]
    names = ["tree", "block", "of", "level", "pos"]
    return pa.table({c: pa.array([row[k] for row in found], pa.int64()) for k, c in enumerate(names)})


def expanded_proofs(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Each leaf of a block with its proof, from the block's leaves and the nodes fetched for it."""
    tree, width, trees = (leaves.column(c)[0].as_py() for c in ("tree", "width", "trees"))
    known: dict[tuple[int, int], dict[int, str]] = {}
    for of, level, pos, digest in zip(*(fetched.column(c).to_pylist() for c in ("of", "level", "pos", "digest")), strict=True):
        known.setdefault((of, level), {})[pos] = digest
    path = leaves.column("pos").to_numpy()
    own = dict(zip(path.tolist(), leaves.column("digest").to_pylist(), strict=True))
    before, after, steps, subroot = [], [], [], None
    for of, level, held, wide in _levels(tree, np.unique(path), width, trees):
        if of == -1 and subroot is None:
            subroot, path = own[0], np.full(len(path), tree)
            own = {tree: subroot}
        nodes, above, at = own | known.get((of, level), {}), {}, {}
        for run in np.unique(held // RUN).tolist():
            low = run * RUN
            joined = "".join(nodes[p] for p in range(low, min(low + RUN, wide)))
            above[run] = hashlib.sha256(joined.encode()).hexdigest()
            for p in range(low, min(low + RUN, wide)):
                if p in own:
                    at[p] = len(before)
                    before.append(joined[: _DIGEST * (p - low)])
                    after.append(joined[_DIGEST * (p - low + 1):])
        steps.append([at[p] for p in path.tolist()])
        own, path = above, path // RUN
    used = pa.array(np.array(steps, np.int64).T.ravel())
    sides = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(used) for side in (before, after)], ["before", "after"])
    proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(path) + 1, dtype=np.int32) * len(steps)), sides)
    return pa.table({"doc": leaves.column("doc"), "leaf": leaves.column("digest"),
                     "subroot": pa.array([own[0] if subroot is None else subroot] * len(path), pa.string()), "proof": proofs})


def inclusion_proofs(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Proofs that rows belong to the dataset: doc, leaf, subroot, proof.

    ``leaves`` may be any part of the manifest's leaves. A proof lists, level by
    level up to the root, the digests ``before`` and ``after`` the row's own node
    in its run; ``subroot`` is the root of the row's group.

    Neighbouring leaves form a block. Each block finds the nodes that its proofs
    lack together, fetches each of them once, works out the nodes that its leaves share
    and writes the single proofs from both.
    """
    leaves = (manifest.leaves if leaves is None else leaves).withColumn("block", F.floor(F.col("pos") / _BLOCK))
    wanted = leaves.drop("doc", "digest").groupBy("tree", "block").applyInArrow(
        missing_nodes, "tree long, block long, of long, level long, pos long")
    nodes = manifest.nodes.select(F.col("tree").alias("of"), F.col("level").cast("long").alias("level"), "pos", "digest")
    fetched = wanted.join(nodes, ["of", "level", "pos"])
    proof = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
    schema = T.StructType([leaves.schema["doc"], T.StructField("leaf", T.StringType()),
                           T.StructField("subroot", T.StringType()), T.StructField("proof", proof)])
    return (leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
            .applyInArrow(expanded_proofs, schema))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to; it equals the dataset's only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda own, run: F.sha2(F.concat(run["before"], own, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf's level to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)
