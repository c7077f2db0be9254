"""Merkle manifests: one digest for a dataset, and for every row a short proof that it belongs to it.

Rows are leaves. Each group of rows has a tree of its own, and the groups' roots are the leaves of one more tree. A level is
built by joining its nodes with themselves on the computed places of their siblings; the first node of each run then
emits the parent. No task sees more than its share of a level, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.sources.storage import scratch_folder

HASH_BITS = 256


def digest(*parts: str | Column) -> Column:
    """Lowercase hex SHA-256 of the texts in a row; each must not be null."""
    return F.sha2(F.concat(*parts).cast("binary"), HASH_BITS)


def record_digest(*values: str | Column) -> Column:
    """Digest of a record. A value counts as its length in UTF-8 bytes, a colon and its text, and a null as a hyphen,
    so that no two records give the same bytes."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf and the siblings along its path lead to."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda own, s: digest(s["before"], own, s["after"]))


def proof_text(path: str | Column) -> Column:
    """All sibling digests along a path, from the leaf upwards and from left to right within a run."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def numbered(df: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``df`` with ``__rank``, each row's place in the given order from 0 without gaps.

    The rows are sorted in ranges. Only the ranges' sizes, one row a partition, are added up in one task and broadcast.
    """
    place = F.monotonically_increasing_id()
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = _written(ranges.select("*", F.shiftright(place, 33).alias("__range"), place.bitwiseAND(2**33 - 1).alias("__at")), folder)
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("__range").count().select("__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    ranked = rows.join(F.broadcast(starts), "__range").withColumn("__rank", F.col("__start") + F.col("__at"))
    return ranked.drop("__range", "__at", "__start")


def _parent(digests: Column) -> Column:
    """Digest, as bytes, of the hex texts of digests that are given as bytes."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)).cast("binary"), HASH_BITS))


def with_siblings(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes of one level with ``siblings``: the digests of the other nodes of their run, from left to right.

    A sibling's place follows from a node's own: with two nodes a run its last bit is flipped, else the slot
    within the run moves on by 1, 2 and so on, and starts anew at the run's end.
    """
    slot, found = F.col("place") % width, nodes
    for step in range(1, width):
        sibling = F.col("place").bitwiseXOR(1) if width == 2 else F.col("place") - slot + (slot + step) % width
        others = nodes.select("tree", F.col("place").alias("__sibling"), F.col("digest").alias(f"__{step}"))
        found = found.withColumn("__sibling", sibling).join(others, ["tree", "__sibling"], "left").drop("__sibling")
    none = F.lit(b"")
    before = [F.coalesce(F.when(slot + step >= width, F.col(f"__{step}")), none) for step in range(1, width)]
    after = [F.coalesce(F.when(slot + step < width, F.col(f"__{step}")), none) for step in range(1, width)]
    return found.select(*nodes.columns, F.concat(*before, *after).alias("siblings"))


def _sides(path: str, place: str, width: int) -> Column:
    """The siblings on each level of a path as hex texts, divided into those before and after the node."""

    def divide(siblings: Column, level: Column) -> Column:
        slot = F.call_function("div", F.col(place), F.pow(F.lit(width), level).cast("long")) % width
        text = F.lower(F.hex(siblings))
        return F.struct(F.substring(text, F.lit(1), 64 * slot).alias("before"), F.substring(text, 64 * slot + 1, F.length(text)).alias("after"))

    return F.transform(path, divide)


def grow_trees(leaves: DataFrame, width: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Roots ``(tree, digest)`` of trees given by their leaves ``(tree, place, size, digest)``, and the leaves with their ``path``.

    Every level is written and read again, so that a lost executor costs one level and plans stay short. A tree that has come
    down to one node waits for the larger ones. Paths are then handed down from the roots, one join a level. Digests are
    kept as bytes; other columns of the leaves stay with them.
    """
    most = leaves.agg(F.max("size")).first()[0] or 0
    nodes, levels = leaves, []
    while True:
        levels.append(_written(with_siblings(nodes, width), f"{folder}/{len(levels)}"))
        if most <= 1:
            break
        most = -(-most // width)
        parent = F.when(F.col("size") > 1, _parent(F.concat("digest", "siblings"))).otherwise(F.col("digest")).alias("digest")
        size = F.ceil(F.col("size") / width).alias("size")
        nodes = levels[-1].where(F.col("place") % width == 0).select("tree", F.expr(f"place div {width}").alias("place"), size, parent)
    roots = levels[-1].select("tree", "digest")
    below = levels[-1].withColumn("path", F.array().cast("array<binary>"))
    for level in reversed(levels[:-1]):
        up = below.select("tree", F.col("place").alias("__parent"), "path")
        found = level.withColumn("__parent", F.expr(f"place div {width}")).join(up, ["tree", "__parent"])
        path = F.when(F.col("size") > 1, F.concat(F.array("siblings"), "path")).otherwise(F.col("path"))
        below = found.select(*[c for c in level.columns if c != "siblings"], path.alias("path"))
    return roots, below.withColumn("path", _sides("path", "place", width)).drop("siblings")


def manifest(leaves: DataFrame, key: str, group: str, width: int = 2) -> DataFrame:
    """``leaves`` with each row's ``subroot``, ``root`` and ``path``.

    ``leaf`` holds a row's digest. Within a ``group``, leaves follow in the order of ``key``; rows with the same key follow in
    the order of their digests, and equal rows are leaves of their own. Every ``width`` successive nodes become the digest of
    their digests, and the last run may be shorter, until one is left: the ``subroot``. The subroots, in the order of their groups,
    give the ``root`` in the same way. Null groups and keys come first. ``path`` lists the siblings before and after a row's node,
    level by level up to the root; :func:`folded` recomputes the root from them. No rows give no rows. Other columns stay as
    they are.
    """
    folder = scratch_folder(leaves.sparkSession, "manifest")
    row = F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row")
    named = leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), F.unhex("leaf").alias("digest"), row)
    ranked = numbered(_written(named, f"{folder}/leaves"), ["group", "key", "digest"], f"{folder}/ranked")
    # A group's tree is named by the rank of its first leaf.
    groups = ranked.groupBy("group").agg(F.min("__rank").alias("tree"), F.count("*").alias("size"))
    trees = _written(groups, f"{folder}/groups")
    placed = ranked.join(trees, ranked["group"].eqNullSafe(trees["group"]))
    nodes = _written(placed.select("tree", (F.col("__rank") - F.col("tree")).alias("place"), "size", "digest", "row"), f"{folder}/nodes")
    subroots, rows = grow_trees(nodes, width, f"{folder}/trees")

    order = numbered(subroots, ["tree"], f"{folder}/subroots")
    whole = F.lit(trees.count()).cast("long").alias("size")
    top = order.select(F.lit(0).cast("long").alias("tree"), F.col("__rank").alias("place"), whole, "digest", F.col("tree").alias("below"))
    roots, ends = grow_trees(top, width, f"{folder}/top")
    root = roots.first()
    hex_ = lambda digest: F.lower(F.hex(digest))
    ends = ends.select(F.col("below").alias("tree"), hex_("digest").alias("subroot"), F.col("path").alias("top"))
    found = rows.join(ends, "tree")
    return found.select("row.*", "subroot", hex_(F.lit(root and bytes(root.digest))).alias("root"), F.concat("path", "top").alias("path"))
