"""A Merkle manifest of a dataset: one root checksum, and for each row a proof that it belongs to it.

Rows are the leaves, hashed field by field. The leaves of a source, in ascending id order, are hashed in
runs of a few into nodes, those again, and so on up to the source's own root. The sources' roots
are joined in the same way into the root of the dataset.

A row's proof are the siblings of all nodes on its way to the root. They are found by pointer jumping:
each node starts with its parent and its own siblings, the segment of the way up to there. The
table is then joined with itself: a node takes over its ancestor's ancestor and appends the ancestor's
segment, which doubles the distance. After as many joins as the height has binary digits, every leaf is
at the root. Only nodes whose level is a multiple of the distance are still an ancestor of
others, so the other inner nodes drop out.

Rows are numbered by ranges of the sort order, and no step gathers a source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tradelake.llm.frames import settled

RUN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The tree over the sources' roots stands beside theirs.
TOP = -1


def field(value: Column) -> Column:
    """A field as bytes that no other value has: its length before it, or a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(values: list[Column]) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def joined_hash(digests: Column) -> Column:
    """The checksum of digests that follow each other, as hexadecimal text."""
    return F.sha2(F.lower(F.concat_ws("", F.transform(digests, F.hex))), 256)


def numbered(rows: DataFrame, group: str, order: list[str], out: str) -> DataFrame:
    """Number the rows of each group from 0 in the order of ``order``.

    Spark deals the rows out by ranges of that order, each range is numbered in its own task, and the
    sizes of the ranges before it are added.
    """
    ranged = settled(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_range").alias("_of"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_range", group).orderBy(*order)
    return (ranged.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(starts, (F.col("_range") == F.col("_of")) & (F.col(group) == F.col("_group")))
            .withColumn(out, F.col("_start") + F.col("_inside"))
            .drop("_range", "_of", "_group", "_start", "_inside"))


def parents(nodes: DataFrame, run: int) -> DataFrame:
    """One level up: every ``run`` consecutive nodes of a tree hashed into one."""
    members = F.sort_array(F.collect_list(F.struct("place", "digest")))
    return (nodes.groupBy("tree", F.floor(F.col("place") / run).alias("place"), F.ceil(F.col("size") / run).alias("size"))
            .agg(members.alias("members"))
            .select("tree", "place", "size", F.unhex(joined_hash(F.col("members.digest"))).alias("digest"),
                    F.col("members.digest").alias("children")))


def grow(nodes: DataFrame, most: int, run: int) -> tuple[DataFrame | None, DataFrame]:
    """All levels above ``nodes`` (``tree``, its ``size``, ``place`` and ``digest``) and each tree's root.

    ``most`` is the size of the largest tree. Trees of one node are their own root. An inner node has its
    ``level`` and its ``children``.
    """
    inner, roots, level = None, None, 0
    while True:
        top = nodes.where("size = 1").select("tree", F.lit(level).alias("level"), "digest")
        roots = top if roots is None else roots.unionByName(top)
        if most <= 1:
            return inner, roots
        level, most = level + 1, -(-most // run)
        nodes = settled(parents(nodes.where("size > 1"), run).withColumn("level", F.lit(level)))
        inner = nodes if inner is None else inner.unionByName(nodes)


def hops_of(inner: DataFrame, run: int) -> DataFrame:
    """Each child's way to its parent: the digests of its siblings on the left and on the right."""
    return inner.select("tree", "level", "place", "children", F.posexplode("children").alias("at", "digest")).select(
        "tree", (F.col("level") - 1).alias("level"), (F.col("place") * run + F.col("at")).alias("place"),
        F.struct("tree", "level", "place").alias("up"), F.array(F.struct(
            F.slice("children", F.lit(1), F.col("at")).alias("left"),
            F.slice("children", F.col("at") + 2, F.lit(run)).alias("right"))).alias("way"))


def jump(hops: DataFrame, height: int) -> DataFrame:
    """Follow ``hops`` (a node's ``tree``, ``level`` and ``place``, its ancestor ``up`` and the ``way`` there) up
    to the root from every leaf. A node whose ancestor has no way on is there."""
    distance = 1
    while distance < height:
        ahead = hops.where((F.col("tree") == TOP) | (F.col("level") >= distance)).select(
            F.struct("tree", "level", "place").alias("_node"), F.col("up").alias("_up"), F.col("way").alias("_way"))
        distance *= 2
        still_met = (F.col("tree") == TOP) | (F.col("level") % distance == 0)
        hops = settled(hops.where(still_met).join(ahead, F.col("up") == F.col("_node"), "left").select(
            "tree", "level", "place", F.coalesce("_up", "up").alias("up"),
            F.concat("way", F.coalesce("_way", F.expr("slice(way, 1, 0)"))).alias("way")))
    return hops


def fold(leaf: Column, way: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to, as hexadecimal text."""
    return F.lower(F.hex(F.aggregate(way, F.unhex(leaf), lambda below, step: F.unhex(joined_hash(
        F.concat(step["left"], F.array(below), step["right"]))))))


def manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, key: str = "doc_id", source: str = "source",
             run: int = RUN, also: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``leaf``, its source's root ``subroot``, the ``root``, and
    its proof ``way``: for each node up to the root, the digests ``left`` and ``right`` of it.

    ``leaf`` hashes the ``fields``. ``also`` names further columns to compute from ``docs`` and carry along.
    Sources are ordered by their bytes, null first. Rows that share an id are ordered by their leaves; a null
    id comes first. A single row is its own root and has an empty way. A table without rows gives none.
    """
    also = also or {}
    leaves = settled(docs.select(
        F.col(key).alias("doc_id"), leaf_hash([F.col(f) for f in fields]).alias("leaf"),
        # Sorts and joins like the source, with a null one first.
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("named"),
        *[value.alias(name) for name, value in also.items()]))
    leaves = numbered(leaves, "named", ["doc_id", "leaf"], "place")
    sources = settled(numbered(leaves.groupBy("named").agg(F.count("*").alias("size")).withColumn("all", F.lit(0)),
                               "all", ["named"], "tree"))
    n_sources, largest = sources.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    leaves = settled(leaves.join(sources.select("named", "tree", "size"), "named"))
    inner, subroots = grow(leaves.select("tree", "size", "place", F.unhex("leaf").alias("digest")), largest, run)
    subroots = settled(subroots)
    above, root = grow(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(n_sources).alias("size"),
                                       F.col("tree").alias("place"), "digest"), n_sources, run)
    height = subroots.agg(F.max("level")).first()[0] or 0
    hops = hops_of(inner, run) if inner is not None else None
    if above is not None:
        # The lowest nodes above are the sources' roots, and known by their name there.
        own = subroots.select(F.col("tree").alias("_tree"), F.col("level").alias("_level"))
        top = hops_of(above, run).join(own, (F.col("level") == 0) & (F.col("place") == F.col("_tree")), "left")
        top = top.select(F.coalesce("_tree", "tree").alias("tree"), F.coalesce("_level", "level").alias("level"), F.when(
            F.col("_tree").isNull(), F.col("place")).otherwise(0).alias("place"), "up", "way")
        hops = top if hops is None else hops.unionByName(top)
        height += above.agg(F.max("level")).first()[0]
    rooted = leaves.join(subroots.select("tree", F.lower(F.hex("digest")).alias("subroot")), "tree")
    if hops is None:
        rooted = rooted.withColumn("way", F.expr(
            "cast(array() as array<struct<left:array<binary>,right:array<binary>>>)"))
    else:
        ways = jump(settled(hops), height).where((F.col("level") == 0) & (F.col("tree") != TOP))
        rooted = rooted.join(ways.select("tree", "place", "way"), ["tree", "place"])
    known = root.first()
    return rooted.select("doc_id", "leaf", "subroot", F.lit(known and known["digest"].hex()).alias("root"), "way", *also)


def proof_hash(way: Column) -> Column:
    """The checksum of all siblings on the way, level by level."""
    return joined_hash(F.flatten(F.transform(way, lambda step: F.concat(step["left"], step["right"]))))
