"""Merkle manifest of a table: one digest for all rows and a proof for each.

Rows become leaves, ordered by key within their group.  Every run of
``FANOUT`` neighbours is hashed into a parent until one node is left, the
group's subroot.  The subroots, ordered by group, are hashed the same way into
the root.

The trees grow inside windows.  A node stands on the row of its first leaf, so
the nodes of one level lie a fixed number of rows apart: ``lag`` and ``lead``
with that offset, masked by a node's slot and the length of its run, are its
siblings, and the first child's row takes the parent's digest.  A window holds
a block of ``FANOUT**LEVELS`` rows, whatever the size of the group; the tops of
the blocks are the rows of the next pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.session import written

#: Nodes that share a parent.
FANOUT = 2
#: Levels of one pass; a window holds ``FANOUT**LEVELS`` rows.
LEVELS = 8


def digest(*texts: Column) -> Column:
    """SHA-256 of the joined texts, in lower-case hex."""
    return F.sha2(F.concat(*texts), 256)


def field(value: Column) -> Column:
    """A value as part of a leaf: its length in bytes, a colon and its text, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """Digest of one row's values, which no other values can give."""
    return digest(*map(field, values))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to over its path of siblings."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings(path: Column) -> Column:
    """All digests of a path in one text: level by level, each from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``_at``, their place in their ``_group``, and ``_n``, its size.

    The rows are sorted over all tasks.  What is counted per group is one row
    for each task that holds a part of it.
    """
    spread = rows.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
    placed = written(spread.withColumn("_id", F.monotonically_increasing_id()), "leaves")
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    parts = placed.groupBy("_group", "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy("_group")
    before = F.sum("_rows").over(group.orderBy("_part")) - F.col("_rows")
    parts = parts.select("_group", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(group).alias("_n"))
    return placed.join(parts, ["_group", "_part"]).withColumn("_at", F.expr("_id + _shift")).drop("_id", "_part", "_shift")


def _climb(nodes: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with ``_path``, their siblings up to the top of their block
    ``_up``, and those tops as the nodes of the next pass."""
    block = fanout**levels
    rows = nodes.withColumn("_up", F.expr(f"_at div {block}"))
    window = Window.partitionBy("_group", "_up").orderBy("_at")
    node = F.col("_node")
    for level in range(levels):
        width = fanout**level
        slot = F.expr(f"_at div {width} % {fanout}")
        run = F.least(F.lit(fanout), F.expr(f"(_n + {width - 1}) div {width} - _at div {width}") + slot)
        left = [F.when(slot >= i, F.lag(node, i * width).over(window)).otherwise("") for i in range(fanout - 1, 0, -1)]
        right = [F.when(slot + i < run, F.lead(node, i * width).over(window)).otherwise("") for i in range(1, fanout)]
        has_parent = F.expr(f"_at % {width} = 0 and _n > {width}")
        step = F.struct(F.concat(*left).alias("left"), F.concat(*right).alias("right"))
        rows = rows.withColumn(f"_step{level}", F.when(has_parent, step))
        parent = digest(node, F.col(f"_step{level}.right"))
        rows = rows.withColumn("_node", F.when(has_parent & (slot == 0), parent).otherwise(node))
    tops = rows.filter(f"_at % {block} = 0").select(
        "_group", F.col("_up").alias("_at"), F.expr(f"(_n + {block - 1}) div {block}").alias("_n"), "_node"
    )
    # The siblings of a node stand on the row of its first leaf: the last row before each one that has any.
    so_far = window.rowsBetween(Window.unboundedPreceding, 0)
    steps = [f"_step{level}" for level in range(levels)]
    path = F.array_compact(F.array(*(F.last(step, ignorenulls=True).over(so_far) for step in steps)))
    return rows.withColumn("_path", path).drop("_n", "_node", *steps), tops


def _grow(nodes: DataFrame, fanout: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The rows of every pass, lowest first, and one top node per group."""
    largest = nodes.agg(F.max("_n")).first()[0] or 0
    passes = []
    while not passes or largest > 1:
        rows, tops = _climb(nodes, fanout, levels)
        passes.append(rows)
        nodes = written(tops, "nodes")
        largest = -(-largest // fanout**levels)
    return passes, nodes


def _whole_paths(passes: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """The rows of the lowest pass, each path continued by those of the passes
    over it and of ``above``, which holds one row per group."""
    for rows in reversed(passes):
        if above is not None:
            upper = above.withColumnsRenamed({"_at": "_up", "_path": "_rest"})
            rows = rows.join(upper, ["_group", "_up"]).withColumn("_path", F.concat("_path", "_rest")).drop("_rest")
        above = rows.drop("_up")
    return above


def manifest(
    leaves: DataFrame,
    key: str = "doc_id",
    group: str = "lang",
    leaf: str = "leaf",
    fanout: int = FANOUT,
    levels: int = LEVELS,
) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the siblings on a leaf's way to the root.

    ``leaf`` holds each row's digest.  ``path`` has one step per level with the
    digests ``left`` and ``right`` of the node; ``fold`` computes the root from it.
    A null key or group comes before all others.  Rows with equal keys are
    ordered by digest, so repeated rows are leaves of their own.  Columns named
    like a new one are replaced; an empty table gives an empty result.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(name.alias("_group"), F.col(key).alias("_key"), F.col(leaf).alias("_node"), F.struct("*").alias("_row"))
    passes, subroots = _grow(_numbered(rows, "_key", "_node").drop("_key"), fanout, levels)
    tops = subroots.select(F.lit("").alias("_group"), F.col("_group").alias("_name"), "_node", F.col("_node").alias("_subroot"))
    upper_passes, top = _grow(_numbered(tops, "_name"), fanout, levels)
    root = top.first()
    groups = _whole_paths(upper_passes).select(F.col("_name").alias("_group"), F.lit(0).cast("long").alias("_at"), "_path", "_subroot")
    kept = [F.col("_row")[c].alias(c) for c in leaves.columns if c.lower() not in ("subroot", "root", "path")]
    return _whole_paths(passes, groups).select(
        *kept, F.col("_subroot").alias("subroot"), F.lit(root and root["_node"]).cast("string").alias("root"), F.col("_path").alias("path")
    )
