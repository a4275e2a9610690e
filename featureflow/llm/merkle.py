"""Merkle manifest of a dataset: one hash that stands for all rows, with a proof for each.

Every row is a leaf. The leaves of one part of the data (a source, say) are hashed together in
runs, level by level, up to the part's root, and the parts' roots likewise up to the root of
the whole. A row's proof is the list of nodes beside its path; with it, the row alone
reproduces the root, and a row that was changed doesn't.

The tree is persistent. A changed leaf makes a new version that shares every node with the
first version except its own ancestors, and only these are copied. The tree is cut into aligned
blocks of a few levels, each small enough for one task. Going up, blocks pass on their top
nodes, which are the leaves of the blocks above. Going down, every block gets the nodes beside
its own path, so that each version made inside it continues up to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureflow.session import materialise, ship_package

#: Consecutive nodes that are hashed together.
RUN = 3

#: Levels of a block: at most RUN ** LEVELS leaves are gathered in one row.
LEVELS = 6


def node_hash(*parts: str) -> str:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """The hash of a row: each value with its length in bytes before it, a null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def block_levels(leaves: list[str], alone: bool, height: int) -> list[list[str]]:
    """All levels of a block from the leaves up.

    A block that is a whole tree (``alone``) ends at its first single node; others always
    have ``height`` levels above the leaves.
    """
    levels = [leaves]
    while len(levels[-1]) > 1 if alone else len(levels) <= height:
        below = levels[-1]
        levels.append([node_hash(*below[i : i + RUN]) for i in range(0, len(below), RUN)])
    return levels


def siblings(levels: list[list[str]], leaf: int) -> list[str]:
    """What stands to the left and to the right of a leaf's path in each run, level by level."""
    beside = []
    for level in levels[:-1]:
        start = leaf - leaf % RUN
        beside += ["".join(level[start:leaf]), "".join(level[leaf + 1 : start + RUN])]
        leaf //= RUN
    return beside


def new_version(levels: list[list[str]], position: int, leaf: str) -> str:
    """The top of a block's version with another leaf.

    Only the leaf's ancestors are copied; the version shares all other nodes with the first.
    """
    for level in levels[:-1]:
        start = position - position % RUN
        leaf = node_hash(*level[start:position], leaf, *level[position + 1 : start + RUN])
        position //= RUN
    return leaf


def continued(top: str, above: list[str]) -> str:
    """The root that a block's version leads to, with the nodes beside the block's path."""
    for left, right in zip(above[::2], above[1::2], strict=True):
        top = node_hash(left, top, right)
    return top


def with_positions(leaves: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add ``position`` of each row among those of its ``tree``, from 0, nulls first, and ``last``, that of the last.

    Rows are sorted over all tasks together, so that a tree with most of the rows is spread
    over many. A tree that spans several tasks starts in each where the ones before ended.
    Rows that are equal in all of ``order`` stand in any order. ``leaves`` must be materialised.
    """
    keys = [F.asc_nulls_first(c) for c in (tree, *order)]
    numbered = leaves.withColumn("_at", F.monotonically_increasing_id())
    ranged = materialise(numbered.repartitionByRange(*keys, "_at").sortWithinPartitions(*keys, "_at").drop("_at").withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    parts = ranged.groupBy("_task", tree).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(tree).orderBy("_task")
    parts = parts.withColumns({
        "_before": F.coalesce(F.sum("_rows").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "last": F.sum("_rows").over(Window.partitionBy(tree)) - 1,
    }).select(F.col("_task").alias("_part"), F.col(tree).alias("_tree"), "_first", "_before", "last")
    same = (F.col("_task") == F.col("_part")) & F.col(tree).eqNullSafe(F.col("_tree"))
    return ranged.join(parts, same).withColumn("position", F.col("_row") - F.col("_first") + F.col("_before")).select(*leaves.columns, "position", "last")


def _blocks(nodes: DataFrame, tree: str, height: int, *columns: str) -> DataFrame:
    """Gather nodes into rows of one block each: ``tree``, ``block``, ``last`` (the tree's last block) and sorted ``nodes``."""
    size = RUN**height
    block = F.floor(F.col("position") / size)
    leaves = F.sort_array(F.collect_list(F.struct("position", "digest", *columns)))
    return nodes.groupBy(tree, block.alias("block")).agg(F.floor(F.first("last") / size).alias("last"), leaves.alias("nodes"))


def _tops(height: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [block_levels([n["digest"] for n in nodes], last == 0, height)[-1][0] for last, nodes in zip(batch["last"].to_pylist(), batch["nodes"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch[0], batch["block"], batch["last"], pa.array(digests, pa.string())], [batch.schema.names[0], "position", "last", "digest"])


def grow(nodes: DataFrame, tree: str, height: int, *columns: str) -> tuple[list[DataFrame], DataFrame]:
    """Tables of blocks from the leaves up, and ``tree`` with its root as ``digest``.

    ``nodes`` has ``tree``, ``position``, ``last`` and ``digest``; ``columns`` stay with the leaves.
    """
    tables = []
    while True:
        blocks = materialise(_blocks(nodes, tree, height, *columns))
        tables.append(blocks)
        kind = blocks.schema[tree].dataType.simpleString()
        tops = blocks.select(tree, "block", "last", F.transform("nodes", lambda n: F.struct(n["digest"].alias("digest"))).alias("nodes"))
        tops = materialise(tops.mapInArrow(partial(_tops, height), f"`{tree}` {kind}, position long, last long, digest string"))
        if tops.where("last > 0").isEmpty():
            return tables, tops.select(tree, "digest")
        nodes, columns = tops, ()


def _paths(height: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every node of a block: the nodes beside its path up to the root."""
    for batch in batches:
        for row in range(batch.num_rows):
            nodes = batch["nodes"][row].as_py()
            levels = block_levels([n["digest"] for n in nodes], batch["last"][row].as_py() == 0, height)
            above = batch["above"][row].as_py()
            beside = [siblings(levels, i) + above for i in range(len(nodes))]
            trees = pa.array([batch[0][row].as_py()] * len(nodes), batch[0].type)
            yield pa.RecordBatch.from_arrays([trees, pa.array([n["position"] for n in nodes], pa.int64()), pa.array(beside, pa.list_(pa.string()))], [batch.schema.names[0], "position", "beside"])


def _with_above(blocks: DataFrame, above: DataFrame, tree: str) -> DataFrame:
    """Add ``above``, the nodes beside each block's path, from a table of ``tree``, ``position`` and ``beside``."""
    above = above.select(F.col(tree).alias("_tree"), F.col("position").alias("_block"), F.col("beside").alias("above"))
    return blocks.join(above, F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))).drop("_tree", "_block")


def descend(tables: list[DataFrame], above: DataFrame, tree: str, height: int) -> DataFrame:
    """The blocks of the leaves with ``above``, given that of every tree's root."""
    kind = above.schema[tree].dataType.simpleString()
    for blocks in reversed(tables[1:]):
        above = _with_above(blocks, above, tree).mapInArrow(partial(_paths, height), f"`{tree}` {kind}, position long, beside array<string>")
    return _with_above(tables[0], above, tree)


def _verified(height: int, shared: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every row of a block: its proof, and the root of the version with the leaf as it arrived.

    The last ``shared`` nodes beside a block's path belong to the tree over all parts.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            nodes, above = batch["nodes"][row].values, batch["above"][row].as_py()
            leaves, arrived = nodes.field("digest").to_pylist(), nodes.field("arrived").to_pylist()
            levels = block_levels(leaves, batch["last"][row].as_py() == 0, height)
            subroot = continued(levels[-1][0], above[: len(above) - shared])
            first = continued(subroot, above[len(above) - shared :])
            roots = [first if a == leaf else continued(new_version(levels, i, a), above) for i, (leaf, a) in enumerate(zip(leaves, arrived, strict=True))]
            yield pa.RecordBatch.from_arrays([
                nodes.field("id"), pa.array(leaves), pa.array([subroot] * len(leaves)),
                pa.array([node_hash(*siblings(levels, i), *above) for i in range(len(leaves))]), pa.array(roots),
            ], ["id", "leaf", "subroot", "proof_sha256", "folded_root"])


def verify_rows(table: DataFrame, columns: list[str], arrived: dict[str, str] | None = None, id: str = "doc_id", part: str = "source", levels: int = LEVELS) -> DataFrame:
    """Build the manifest of a table and check every row, as it arrived, against its root.

    A row's leaf covers ``columns``. ``arrived`` names, for columns whose values came back from
    a copy, the column that holds them; without it rows are checked as they are. Leaves are
    ordered by ``id`` within each ``part``, and parts by their names' bytes, null first.

    The result has one row per row of the table: its id, ``leaf``, ``subroot`` (of its part),
    ``root``, ``proof_sha256`` (the hash of the proof), ``folded_root`` (the root of the version
    with the leaf as it arrived) and ``verified``, whether the two roots agree. Repeated rows
    are leaves of their own, rows that share an id are ordered by their hashes, and an empty
    table gives an empty result.
    """
    ship_package(table.sparkSession)
    values = [F.col(f"`{c}`") for c in columns]
    copied = [F.col(f"`{(arrived or {}).get(c, c)}`") for c in columns]
    leaves = materialise(table.select(F.col(part).cast("string").alias("part"), F.col(id).alias("id"), leaf_digest(*values).alias("digest"), leaf_digest(*copied).alias("arrived")))
    tables, subroots = grow(with_positions(leaves, "part", "id", "digest", "arrived"), "part", levels, "id", "arrived")

    parts = with_positions(subroots.withColumn("whole", F.lit(0)), "whole", "part", "digest")
    upper, root = grow(parts, "whole", levels, "part")
    top = upper[0].sparkSession.createDataFrame([(0, 0, [])], "whole int, position long, beside array<string>")
    above = descend(upper, top, "whole", levels)
    paths = above.mapInArrow(partial(_paths, levels), "whole int, position long, beside array<string>").join(parts, ["whole", "position"])
    paths = materialise(paths.select("part", F.lit(0).cast("long").alias("position"), "beside"))

    blocks = descend(tables, paths, "part", levels)
    shared = paths.agg(F.max(F.size("beside"))).first()[0] or 0  # the same for every part
    kind = leaves.schema["id"].dataType.simpleString()
    checked = blocks.mapInArrow(partial(_verified, levels, shared), f"id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    found = root.select("digest").first()
    whole = F.lit(found["digest"] if found else None).cast("string")
    return checked.select(F.col("id").alias(id), "leaf", "subroot", whole.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == whole).alias("verified"))
