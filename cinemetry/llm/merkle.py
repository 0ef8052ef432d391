"""A manifest of a dataset as a tree of hashes, and checks of rows against it.

Every row is hashed to a leaf.  In each group (say, a source), 16 neighbouring
nodes at a time are hashed to one above them until one is left, the group's
root; the groups' roots are hashed the same way to the root of the dataset.  A
row is proven by its siblings on the way up.

Rows are checked in blocks of neighbouring leaves.  Most nodes that their proofs
need follow from the block itself; missing are only those beside it on each
level.  These are found from the block's borders, fetched once for the whole
block, and spread out to single proofs inside the task that checks them.

A manifest is a folder: ``leaves``, ``groups``, and one folder of nodes for each level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetry.session import materialize

WIDTH = 16
BLOCK = 4096  # leaves that are checked together

_TOP = -1  # the tree over the groups' roots; other trees are named by their first leaf
_CHECKED = "leaf string, subroot string, proof_sha256 string, folded_root string"


def row_hash(columns: list[str]) -> Column:
    """Hash of a row's values in lowercase hex: each with its length in bytes before it, null as ``-``."""
    values = (F.col(c).cast("string") for c in columns)
    parts = (F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """The rows with their place, from 0, in the order of some columns.

    Ranges of rows are sorted side by side; only the size of each range is summed up in one place.
    """
    ordered = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return (ordered.withColumn("_part", part).join(before, "_part")
            .withColumn(name, F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_row", "_part", "_before"))


def _write_levels(leaves: DataFrame, path: str, name: str) -> DataFrame:
    """Write all levels above (tree, at, width, hash); the top node of each tree.

    ``width`` is the number of nodes that a tree has on this level.
    """
    spark, level, tops = leaves.sparkSession, 0, []
    nodes = leaves.select("tree", "at", "width", "hash")
    while True:
        tops.append(nodes.where("width = 1").select("tree", "hash"))
        if nodes.where("width > 1").isEmpty():
            return reduce(DataFrame.unionAll, tops)
        level += 1
        run = F.array_sort(F.collect_list(F.struct("at", "hash")))["hash"]
        parents = nodes.where("width > 1").groupBy("tree", F.expr(f"at div {WIDTH}").alias("at")).agg(
            F.expr(f"(max(width) - 1) div {WIDTH} + 1").alias("width"),
            F.sha2(F.array_join(run, "").cast("binary"), 256).alias("hash"))
        parents.write.parquet(f"{path}/{name}-{level}")
        nodes = spark.read.parquet(f"{path}/{name}-{level}")


def write_manifest(rows: DataFrame, path: str, key: str, group: str, columns: list[str]) -> None:
    """Write the manifest of a dataset to a new folder.

    Leaves hash ``columns``.  Groups are in the order of their names, null
    first, and leaves in the order of ``key``, of equal keys by hash.
    """
    spark = rows.sparkSession
    own = rows.select(F.col(group).cast("string").alias("name"), F.col(key).alias("key"), row_hash(columns).alias("hash"))
    placed = _numbered(own, ["name", "key", "hash"], "place")
    groups = placed.groupBy("name").agg(F.min("place").alias("tree"), F.count("*").alias("width"))
    groups = materialize(_numbered(groups, ["tree"], "rank"))
    named = groups.select(F.col("name").alias("_name"), "tree", "width", "rank")
    (placed.join(named, F.col("name").eqNullSafe(F.col("_name")))
     .select("place", "tree", (F.col("place") - F.col("tree")).alias("at"), "width", "rank", "key", "hash")
     .write.parquet(f"{path}/leaves"))
    roots = _write_levels(spark.read.parquet(f"{path}/leaves"), path, "nodes")
    groups.join(roots, "tree").select("name", "tree", "width", "rank", "hash").write.parquet(f"{path}/groups")
    root = _write_levels(_group_leaves(spark, path), path, "tops")
    root.select("hash").coalesce(1).write.parquet(f"{path}/root")


def _group_leaves(spark: SparkSession, path: str) -> DataFrame:
    groups = spark.read.parquet(f"{path}/groups")
    count = groups.agg(F.count("*")).first()[0]
    return groups.select(F.lit(_TOP).cast("long").alias("tree"), F.col("rank").alias("at"), F.lit(count).cast("long").alias("width"), "hash")


def read_root(spark: SparkSession, path: str) -> str | None:
    """The hash of the whole dataset; None if it has no rows."""
    row = spark.read.parquet(f"{path}/root").first()
    return row and row["hash"]


def _levels(width: int) -> int:
    levels = 0
    while width > 1:
        width, levels = -(-width // WIDTH), levels + 1
    return levels


def _missing(ranges: DataFrame, levels: int) -> DataFrame:
    """Coordinates of the nodes beside (block, tree, low, high, width) that its proofs need.

    On each level the block knows the nodes from ``low`` to ``high``; the rest
    of the first and of the last run of siblings is missing.
    """
    sides = []
    for level in range(levels):
        size = WIDTH ** level
        low, high, last = (F.expr(e) for e in (f"low div {size}", f"high div {size}", f"(width - 1) div {size}"))
        run = lambda x: x - x % WIDTH
        sides += [F.struct(F.lit(level).alias("level"), run(low).alias("a"), (low - 1).alias("b")),
                  F.struct(F.lit(level).alias("level"), (high + 1).alias("a"), F.least(run(high) + WIDTH - 1, last).alias("b"))]
    if not sides:
        sides = [F.struct(F.lit(0).alias("level"), F.lit(1).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))]
    return (ranges.select("block", "tree", F.explode(F.array(*sides)).alias("side")).where("side.a <= side.b")
            .select("block", "tree", "side.level", F.explode(F.sequence("side.a", "side.b")).alias("at")))


class _Block:
    """The part of the trees that the proofs of one block run through."""

    def __init__(self, nodes: dict[tuple[int, int, int], str]):
        self.nodes = nodes
        self.runs: dict[tuple[int, int, int], str] = {}

    def grow(self, tree: int, low: int, high: int, width: int) -> str:
        """Derive all nodes above those from ``low`` to ``high``; the top one."""
        level = 0
        while width > 1:
            for up in range(low // WIDTH, high // WIDTH + 1):
                run = "".join([self.nodes[tree, level, i] for i in range(up * WIDTH, min(up * WIDTH + WIDTH, width))])
                self.runs[tree, level, up] = run
                self.nodes[tree, level + 1, up] = _sha256(run)
            low, high, width, level = low // WIDTH, high // WIDTH, -(-width // WIDTH), level + 1
        return self.nodes[tree, level, 0]

    def way(self, tree: int, at: int, width: int) -> Iterator[tuple[str, int]]:
        """Runs of siblings from a leaf to the top, each with the place of its own hash."""
        level = 0
        while width > 1:
            yield self.runs[tree, level, at // WIDTH], at % WIDTH * 64
            at, width, level = at // WIDTH, -(-width // WIDTH), level + 1


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _checker(groups: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def check(leaves: pa.Table, missing: pa.Table) -> pa.Table:
        own = leaves.to_pylist()
        block = _Block({(m["tree"], m["level"], m["at"]): m["hash"] for m in missing.to_pylist()})
        trees: dict[int, list[int]] = {}
        for row in own:
            block.nodes[row["tree"], 0, row["at"]] = row["hash"]
            low, high, *_ = trees.get(row["tree"], (row["at"], row["at"]))
            trees[row["tree"]] = [min(low, row["at"]), max(high, row["at"]), row["width"], row["rank"]]
        for tree, (low, high, width, rank) in trees.items():
            block.nodes[_TOP, 0, rank] = block.grow(tree, low, high, width)
        ranks = [t[3] for t in trees.values()]
        block.grow(_TOP, min(ranks), max(ranks), groups)
        above = {rank: list(block.way(_TOP, rank, groups)) for rank in ranks}
        rows = []
        for row in own:
            way = [*block.way(row["tree"], row["at"], row["width"]), *above[row["rank"]]]
            folded = row["now"]
            if folded is not None:
                for run, at in way:
                    folded = _sha256(run[:at] + folded + run[at + 64:])
            rows.append({"key": row["key"], "leaf": row["hash"], "subroot": block.nodes[_TOP, 0, row["rank"]],
                         "proof_sha256": _sha256("".join([run[:at] + run[at + 64:] for run, at in way])), "folded_root": folded})
        columns = ["leaf", "subroot", "proof_sha256", "folded_root"]
        return pa.table({"key": leaves["key"], **{c: pa.array([r[c] for r in rows], pa.string()) for c in columns}})

    return check


def check_rows(rows: DataFrame, path: str, key: str, columns: list[str]) -> DataFrame:
    """Check a dataset against a manifest: key, leaf, subroot, root, proof_sha256, folded_root, verified.

    There is one row for each row of the manifest.  ``folded_root`` is what the
    present row and the siblings in the manifest hash to, null if the row is
    gone; it is verified if this is the root.  ``proof_sha256`` hashes all
    siblings of a leaf on its way up.  Rows that share a key count as one, of
    the smallest hash.  Rows that the manifest lacks are not reported.
    """
    spark = rows.sparkSession
    now = rows.select(F.col(key).alias("_key"), row_hash(columns).alias("now")).groupBy("_key").agg(F.min("now").alias("now"))
    leaves = spark.read.parquet(f"{path}/leaves").withColumn("block", F.expr(f"place div {BLOCK}"))
    tops = _group_leaves(spark, path)
    groups, widest = tops.count(), leaves.agg(F.max("width")).first()[0] or 0
    found = leaves.join(now, F.col("key").eqNullSafe(F.col("_key")), "left").drop("_key")

    placed = spark.read.parquet(f"{path}/leaves").withColumn("block", F.expr(f"place div {BLOCK}"))
    inside = placed.groupBy("block", "tree").agg(F.min("at").alias("low"), F.max("at").alias("high"), F.max("width").alias("width"))
    across = placed.groupBy("block").agg(F.min("rank").alias("low"), F.max("rank").alias("high")).select(
        "block", F.lit(_TOP).cast("long").alias("tree"), "low", "high", F.lit(groups).cast("long").alias("width"))
    missing = _missing(inside, _levels(widest)).unionAll(_missing(across, _levels(groups)))
    nodes = [d.select("tree", F.lit(0).alias("level"), "at", "hash") for d in (spark.read.parquet(f"{path}/leaves"), tops)]
    for name, levels in (("nodes", _levels(widest)), ("tops", _levels(groups))):
        nodes += [spark.read.parquet(f"{path}/{name}-{i}").select("tree", F.lit(i).alias("level"), "at", "hash") for i in range(1, levels)]
    fetched = reduce(DataFrame.unionAll, nodes).join(missing, ["tree", "level", "at"])

    kind = leaves.schema["key"].dataType.simpleString()
    checked = found.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(_checker(groups), f"key {kind}, {_CHECKED}")
    root = F.lit(read_root(spark, path)).cast("string")
    return checked.select(F.col("key").alias(key), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                          F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
