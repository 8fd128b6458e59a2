"""A hash tree over the rows of a table, with a proof for each row that it belongs to it.

Every row becomes a leaf, the hash of its fields. The rows of a group, such as a language, form a tree of their own, and the
roots of these trees form the tree of the whole table. Its root names the exact content of the data set. A row with its proof,
the hashes beside its way to the root, can be checked against the root without any other row.

A level of all trees is one aggregation: each parent's children are spread into ``FANOUT`` columns, one by one by their slot.
All columns together give the parent's hash, and leaving out a child's own column gives its siblings. Each level is stored,
with an ``FANOUT``-th of the rows of the level below; then the proofs are handed down from the root to the leaves. Texts are
read once and never shuffled. A group may hold any share of the rows, as its tree is dealt out by parents.

Defined results: a null group has a tree of its own and comes first; rows with equal order columns are ordered by their leaf;
a group of one row has its leaf as root; an empty table has no rows and no root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.skew import join_dimension
from curbside.session import run_dir

FANOUT = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PATH = "array<struct<before: string, after: string>>"


def record_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each written with its length, so that no two rows give the same bytes."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-"))
             for f in fields]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda h, step: F.sha2(F.concat(step["before"], h, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All hashes beside the way to the root, from the leaf up."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def with_places(nodes: DataFrame, order_cols: list[str], folder: str) -> DataFrame:
    """The nodes with their place in their tree's order, from 0, and the size of the tree.

    The order is cut into runs that are numbered on their own and begin where the runs before them end.
    """
    runs = nodes.repartitionByRange("tree", *order_cols).withColumn("run", F.spark_partition_id())
    runs.write.parquet(folder)  # the cuts may differ when they are made again
    runs = nodes.sparkSession.read.parquet(folder)
    sizes = runs.groupBy("tree", "run").agg(F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    starts = sizes.select("tree", "run", F.sum("rows").over(tree).alias("size"),
                          (F.sum("rows").over(tree.orderBy("run")) - F.col("rows")).alias("start"))
    within = Window.partitionBy("tree", "run").orderBy(*order_cols)
    return (runs.join(starts, ["tree", "run"])
            .withColumn("place", F.col("start") + F.row_number().over(within) - 1).drop("run", "start"))


def tree_levels(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The parents on each level with their children in one column for each slot, stored."""
    spark, levels = nodes.sparkSession, []
    keys = [F.expr(e) for e in ("tree", f"place div {FANOUT} AS place", f"CAST(ceil(size / {FANOUT}) AS bigint) AS size")]
    slots = [F.expr(f"any_value(node) FILTER (WHERE place % {FANOUT} = {i}) AS slot{i}") for i in range(FANOUT)]
    own = F.expr(f"named_struct('hash', sha2({_joined_slots(range(FANOUT))}, 256))")
    while True:
        stored = f"{folder}/{len(levels)}"
        nodes.where("size > 1").groupBy(*keys).agg(*slots).withColumn("node", own).write.parquet(stored)
        nodes = spark.read.parquet(stored)
        levels.append(nodes)
        if nodes.where("size > 1").isEmpty():
            return levels


def _joined_slots(slots) -> str:
    return f"concat_ws('', {', '.join(f'slot{i}.hash' for i in slots) or 'NULL'})"


def tree_tops(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(tree, hash) of the node at the top of every tree."""
    return reduce(DataFrame.union, [level.where("size = 1").select("tree", "node.hash") for level in [nodes, *levels]])


def proofs(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(tree, node, path, top) of every node: the steps to the top of its tree, and the hash there."""
    children = ", ".join(
        f"""named_struct('place', place * {FANOUT} + {i}, 'node', slot{i}, 'step', named_struct(
            'before', {_joined_slots(range(i))}, 'after', {_joined_slots(range(i + 1, FANOUT))}))""" for i in range(FANOUT))
    known = None  # of the level above
    for level in reversed(levels):
        ways = level.where("size = 1").selectExpr("*", f"CAST(array() AS {PATH}) AS path", "node.hash AS top")
        if known is not None:
            ways = ways.union(level.where("size > 1").join(known.drop("node"), ["tree", "place"]).select(ways.columns))
        known = (ways.selectExpr("tree", "path", "top", f"explode(array({children})) AS child").where("child.node IS NOT NULL")
                 .selectExpr("tree", "child.place", "child.node", "concat(array(child.step), path) AS path", "top"))
    alone = nodes.where("size = 1").selectExpr("tree", "node", f"CAST(array() AS {PATH}) AS path", "node.hash AS top")
    return alone if known is None else alone.union(known.drop("place"))


def with_proofs(rows: DataFrame, leaf_col: str, group_col: str, order_cols: list[str], into: str = "proof") -> DataFrame:
    """The rows with a struct column ``into``: path, subroot (of the row's group) and root."""
    folder = run_dir(rows.sparkSession, "manifest")
    keys = [f"key{i}" for i in range(len(order_cols) + 1)]
    leaves = rows.select(
        F.concat(F.lit("="), F.col(group_col).cast("string")).alias("tree"),
        *[F.col(c).alias(k) for c, k in zip([*order_cols, leaf_col], keys)],
        F.struct(F.col(leaf_col).alias("hash"), F.struct(*[F.col(c) for c in rows.columns]).alias("row")).alias("node"))
    leaves.na.fill({"tree": ""}).write.parquet(f"{folder}/leaves")
    leaves = rows.sparkSession.read.parquet(f"{folder}/leaves")
    leaves = with_places(leaves, keys, f"{folder}/order").drop(*keys)
    levels = tree_levels(leaves, f"{folder}/levels")
    groups = tree_tops(leaves, levels).select(
        F.lit("").alias("tree"), F.col("tree").alias("group"), F.struct("hash", F.col("tree").alias("group")).alias("node"))
    groups = with_places(groups, ["group"], f"{folder}/groups").drop("group")
    own, whole = proofs(leaves, levels), proofs(groups, tree_levels(groups, f"{folder}/top"))
    tops = whole.select(F.col("node.group").alias("tree"), F.col("path").alias("rest"), F.col("top").alias("root"))
    proof = F.struct(F.concat("path", "rest").alias("path"), F.col("top").alias("subroot"), "root")
    return join_dimension(own, tops, "tree").select("node.row.*", proof.alias(into))


def manifest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree over the documents, and which of them it finds changed where a third has its letters lower-cased."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = record_hash(*map(F.col, fields), F.translate("text", UPPER, LOWER))
    leaves = documents.select(
        "doc_id", "lang", record_hash(*map(F.col, fields), F.col("text")).alias("leaf"),
        F.when(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0, changed).alias("changed"))
    root = folded(F.coalesce("changed", "leaf"), F.col("proof.path"))
    return with_proofs(leaves, "leaf", "lang", ["doc_id"]).select(
        "doc_id", "leaf", "proof.subroot", "proof.root", F.sha2(siblings(F.col("proof.path")), 256).alias("proof_sha256"),
        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
