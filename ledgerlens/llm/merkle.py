"""A manifest of a table: a tree of SHA-256 hashes that keeps running states.

Every row is a leaf. The leaves of a group, in the order of their ids, and then
the groups' roots, are hashed eight at a time until one root is left. A parent
keeps the state its hash had before each child. To put another row in place of
a leaf, hashing resumes at the leaf's state and reads only the new leaf and the
siblings behind it, level by level up to the root.

Trees are built and paths are found by joins on ``(tree, node)``. No step takes
all leaves of a group together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored
from ledgerlens.llm.sha_states import START, finish, hex_blocks, resume, stored_bytes, words
from ledgerlens.session import ship_package

#: Children of a node.
FAN = 8

_NODE = "tree string, size long, node long, digest binary"
_STEPS = "array<struct<state: binary, left: binary, right: binary>>"


def row_digest(columns: Sequence[str]) -> Column:
    """The SHA-256 of a row: each value's length in UTF-8 bytes, a colon and its
    text, or a hyphen for null, one after another."""
    texts = [F.col(name).cast("string") for name in columns]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def _placed(nodes: DataFrame, name: str) -> DataFrame:
    """``nodes (tree, id, digest)`` with their place in the tree, ``node``, by id
    (null first) and then digest, and the tree's ``size``. The sort cuts large trees
    into ranges; a node's place is its place in the range and all before it."""
    order = [F.col("tree"), F.col("id").asc_nulls_first(), F.col("digest")]
    rows = stored(nodes.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("*", F.monotonically_increasing_id().alias("row")), name)
    rows = rows.withColumn("range", F.shiftright("row", 33))
    ranges = rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("row").alias("rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("tree", "range", F.sum("rows").over(tree).alias("size"),
                           (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(ranges, ["tree", "range"]).select(
        "tree", "size", (F.col("row") + F.col("shift")).alias("node"), "digest", "id")


def _hash_families(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each family of up to ``FAN`` siblings with its parent's digest, and the
    states of the parent's hash before each of them."""
    for batch in batches:
        families = batch.column("children")
        counts = np.diff(families.offsets.to_numpy())
        digests = words(b"".join(families.flatten().field("digest").to_pylist()))
        first = np.cumsum(counts) - counts
        running = np.tile(START, (len(counts), 1))
        states = np.zeros_like(digests)
        for slot in range(FAN):
            has = np.flatnonzero(counts > slot)
            states[first[has] + slot] = running[has]
            running[has] = resume(running[has], hex_blocks(digests[first[has] + slot]))
        cut = list(zip(32 * first, 32 * (first + counts)))
        yield pa.record_batch(
            [batch.column("tree"), batch.column("size"), batch.column("node"),
             *(pa.array([data[a:b] for a, b in cut], pa.binary()) for data, cut in (
                 (stored_bytes(finish(running, counts)), [(32 * i, 32 * i + 32) for i in range(len(counts))]),
                 (stored_bytes(digests), cut), (stored_bytes(states), cut)))],
            ["tree", "size", "node", "digest", "children", "states"])


def _grown(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``(tree, digest)`` of each tree's root, and the parents of every level."""
    roots, levels = leaves.where("size = 1").select("tree", "digest"), []
    nodes, size = leaves, leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        above = F.floor(F.col("size") / F.lit(FAN) - F.lit(1) / (2 * FAN)).cast("long") + 1
        families = nodes.where("size > 1").groupBy(
            "tree", above.alias("size"), F.shiftright("node", 3).alias("node")
        ).agg(F.array_sort(F.collect_list(F.struct((F.col("node") % FAN).alias("slot"), "digest"))).alias("children"))
        nodes = stored(families.mapInArrow(_hash_families, _NODE + ", children binary, states binary"), "hash-tree")
        levels.append(nodes)
        roots = roots.unionByName(nodes.where("size = 1").select("tree", "digest"))
        size = -(-size // FAN)
    return roots, levels


def _with_steps(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``nodes`` with the ``steps`` from each to the root of its tree: in a parent,
    the state before the node and the siblings on both sides. The steps of small
    upper levels are found first and handed down."""
    place = (F.col("node") % FAN * 32).cast("int")
    step = F.struct(F.substring("up.states", place + 1, F.lit(32)).alias("state"),
                    F.substring("up.children", F.lit(1), place).alias("left"),
                    F.substring("up.children", place + 33, F.lit(32 * FAN)).alias("right"))
    none = F.array().cast(_STEPS)
    parents = None
    for level in [*reversed(levels), nodes]:
        if parents is None:
            level = level.withColumn("steps", none)
        else:
            # A root has no parent.
            steps = F.when(F.col("up").isNull(), none).otherwise(F.concat(F.array(step).cast(_STEPS), "up.steps"))
            level = level.withColumn("parent", F.shiftright("node", 3)).join(parents, ["tree", "parent"], "left")
            level = level.withColumn("steps", steps).drop("up", "parent")
        if "children" in level.columns:
            parents = level.select("tree", F.col("node").alias("parent"), F.struct("states", "children", "steps").alias("up"))
    return level


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each ``digest`` hashed up its ``steps``, and the digest of all siblings."""
    for batch in batches:
        paths = [[(s["state"], s["left"], s["right"]) for s in steps] for steps in batch.column("steps").to_pylist()]
        digests = words(b"".join(batch.column("digest").to_pylist()))
        for level in range(max(map(len, paths), default=0)):
            rows = np.array([i for i, path in enumerate(paths) if len(path) > level])
            steps = [paths[i][level] for i in rows]
            running = resume(words(b"".join(s[0] for s in steps)), hex_blocks(digests[rows]))
            behind = np.array([len(s[2]) // 32 for s in steps])
            siblings, first = words(b"".join(s[2] for s in steps)), np.cumsum(behind) - behind
            for slot in range(behind.max()):
                has = np.flatnonzero(behind > slot)
                running[has] = resume(running[has], hex_blocks(siblings[first[has] + slot]))
            digests[rows] = finish(running, np.array([len(s[1]) // 32 for s in steps]) + 1 + behind)
        folded = stored_bytes(digests)
        proofs = [hashlib.sha256(b"".join(left + right for _, left, right in path).hex().encode()).hexdigest() for path in paths]
        yield pa.record_batch(
            [*(batch.column(c) for c in ("id", "tree", "leaf")), pa.array(proofs),
             pa.array([folded[i:i + 32].hex() for i in range(0, len(folded), 32)], pa.string())],
            ["id", "tree", "leaf", "proof_sha256", "folded_root"])


@dataclass(frozen=True)
class Manifest:
    """``leaves (tree, size, node, digest, id)``, the parents of each of their
    ``levels``, the steps from each group's root ``on_top``, ``subroots (tree, digest)``
    of the groups, and the ``root`` in hex, None for an empty table."""

    columns: tuple[str, ...]
    leaves: DataFrame
    levels: list[DataFrame]
    on_top: DataFrame
    subroots: DataFrame
    root: str | None

    def check(self, received: DataFrame, id_column: str) -> DataFrame:
        """Put every row of ``received`` in the place of the leaf with its id and
        fold it to a root, which is the manifest's if the row is unchanged.

        Returns a row per leaf: ``id``, its own ``leaf`` and ``subroot``, the
        ``root``, ``proof_sha256`` over all siblings on its path, ``folded_root``
        and ``verified``. Of a row that was not received the last two are null and
        false. Rows that share an id are matched in the order of their digests."""
        same_id = Window.partitionBy("id").orderBy("digest")
        copies = received.select(F.col(id_column).alias("id"), row_digest(self.columns).alias("digest"))
        copies = copies.select(F.col("id").alias("copy_id"), F.col("digest").alias("copy"), F.row_number().over(same_id).alias("copy_number"))
        leaves = self.leaves.withColumn("number", F.row_number().over(same_id))
        matched = leaves.join(copies, F.col("id").eqNullSafe(F.col("copy_id")) & (F.col("number") == F.col("copy_number")), "left")
        matched = matched.select(
            "id", "tree", "node", F.struct("digest", F.col("copy").isNotNull().alias("received")).alias("leaf"),
            F.coalesce("copy", "digest").alias("digest"))
        # Siblings are many times as long as a leaf, so they come last.
        folded = _with_steps(matched, self.levels).join(self.on_top, "tree").select(
            "id", "tree", "leaf", "digest", F.concat("steps", "on_top").alias("steps"))
        id_type = folded.schema["id"].dataType.simpleString()
        folded = folded.mapInArrow(_fold, f"id {id_type}, tree string, leaf struct<digest: binary, received: boolean>, "
                                          "proof_sha256 string, folded_root string")
        subroots = self.subroots.select("tree", F.lower(F.hex("digest")).alias("subroot"))
        found = F.when(F.col("leaf.received"), F.col("folded_root"))
        return folded.join(subroots, "tree").select(
            "id", F.lower(F.hex("leaf.digest")).alias("leaf"), "subroot", F.lit(self.root).alias("root"), "proof_sha256",
            found.alias("folded_root"), F.coalesce(found == self.root, F.lit(False)).alias("verified"))


def build_manifest(table: DataFrame, columns: Sequence[str], id_column: str, group: str) -> Manifest:
    """The manifest over ``columns`` of all rows, a null id or group included.

    Leaves are ordered by id, null first, and rows that share one by their digest.
    Groups are ordered by the bytes of their text, null first.
    """
    ship_package(table.sparkSession)
    # An equals sign before every group's text keeps null, the empty text here, apart and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _placed(table.select(tree.alias("tree"), F.col(id_column).alias("id"), row_digest(columns).alias("digest")), "manifest-leaves")
    subroots, levels = _grown(leaves)
    subroots = stored(subroots, "manifest-subroots")

    groups = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest"), "manifest-groups")
    top, top_levels = _grown(groups)
    root = top.select(F.lower(F.hex("digest"))).first()
    on_top = _with_steps(groups, top_levels).select(F.col("id").alias("tree"), F.col("steps").alias("on_top"))
    return Manifest(tuple(columns), leaves, levels, on_top, subroots, root and root[0])
