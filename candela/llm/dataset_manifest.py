"""A Merkle tree over all rows of a dataset, one subtree for each source, with a proof for each row.

Each row is a leaf, numbered within its source. A node is labelled with the interval of
leaf numbers below it, so an interval inside another one is a descendant. A run of ``FAN_OUT``
neighbouring nodes has one parent; its first leaf number, divided by the width of the level, names
the run. Nodes are joined with their ancestors level by level on that number, with the
containment of the intervals as the condition. What is left of a parent's interval without the node's
own are its siblings, and the siblings on the way to the root prove that a row belongs to the dataset.

Rows are numbered by ranges, not in one window for each source, so that a source with most of
the rows is spread over many tasks. A digest is a lowercase SHA-256 in hexadecimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.session import staged

FAN_OUT = 16


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: for each value ``-`` if null, else its number of UTF-8 bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with ``low``, their place from 0 among those of their group, and ``size``, how many the group has.

    Rows are written in order; each file then needs only the number of rows that the
    files before it have of the same group. ``group`` must not hold nulls.
    """
    kept = rows.columns
    written = staged(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                     .withColumn("part", F.spark_partition_id()), "numbered_rows", maxRecordsPerFile=0)
    written = written.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    stretches = written.groupBy(group, "part", "file").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    along = Window.partitionBy(group).orderBy("part")
    earlier = F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = staged(stretches.select(group, "file", "first", earlier.alias("earlier"),
                                        F.sum("n").over(Window.partitionBy(group)).alias("size")), "stretches")
    return written.join(stretches, [group, "file"]).select(
        *kept, (F.col("at") - F.col("first") + F.col("earlier")).alias("low"), "size")


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes by level, the leaves first: ``tree, size, low, high, digest`` and, above the leaves, their ``children``.

    A tree ends with the level on which one node is left.
    """
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        run = F.floor(F.col("low") / (width * FAN_OUT)).alias("run")
        runs = (levels[-1].filter(F.col("size") > width).groupBy("tree", "size", run)
                .agg(F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children")))
        levels.append(staged(runs.select(
            "tree", "size", F.col("children")[0].low.alias("low"), F.element_at("children", -1).high.alias("high"),
            digest(F.array_join("children.digest", "")).alias("digest"), "children"), "tree_nodes"))
        width *= FAN_OUT
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, size, digest`` of the node in which each tree ends."""
    tops = [nodes.filter((F.col("size") <= FAN_OUT ** n) & (F.col("size") > (FAN_OUT ** n // FAN_OUT)))
            .select("tree", "size", "digest") for n, nodes in enumerate(levels)]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def with_ancestors(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with their ``path``: for each level up to the root, the digests of the siblings before and after.

    ``roots`` has ``tree, size, path, above``: the path that goes on above each tree's root, and anything to hand down.
    """
    parents = None
    for n in reversed(range(len(levels))):
        width = FAN_OUT ** n
        tops = (roots.filter((F.col("size") <= width) & (F.col("size") > width // FAN_OUT))
                .select("tree", F.lit(0).cast("long").alias("run"), F.lit(0).cast("long").alias("from"), (F.col("size") - 1).alias("to"),
                        F.lit(None).cast("array<struct<low:long,high:long,digest:string>>").alias("family"), "path", "above"))
        parents = tops if parents is None else parents.unionByName(tops)
        nodes = levels[n].withColumn("run", F.floor(F.col("low") / (width * FAN_OUT)))
        inside = (F.col("from") <= F.col("low")) & (F.col("high") <= F.col("to"))
        before = F.filter("family", lambda node: node.high < F.col("low"))
        after = F.filter("family", lambda node: node.low > F.col("high"))
        siblings = F.struct(*[F.array_join(F.transform(side, lambda node: node.digest), "").alias(name)
                              for name, side in (("before", before), ("after", after))])
        found = (nodes.join(parents, ["tree", "run"]).filter(inside)
                 .withColumn("path", F.when(F.col("family").isNull(), F.col("path"))
                             .otherwise(F.concat(F.array(siblings), F.col("path")))).drop("run", "from", "to", "family"))
        if n == 0:
            return found
        parents = found.select("tree", F.floor(F.col("low") / width).alias("run"), F.col("low").alias("from"),
                               F.col("high").alias("to"), F.col("children").alias("family"), "path", "above")


def manifest(docs: DataFrame, fields: list[str], doc_id: str = "doc_id", source: str = "source",
             carry: list[str] | None = None) -> DataFrame:
    """``id, leaf, subroot, root, path, row`` for each row of the table; ``row`` is a struct of the ``carry`` columns.

    The leaf covers the ``fields`` in their order. Leaves ascend by id within a source, sources by
    their UTF-8 bytes; nulls come first and form a source of their own. Rows that share an id are ordered by
    their digest, so equal rows are leaves side by side. A source with one row has its leaf as
    subroot. An empty table gives an empty result.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(None).cast("int")
    # With a sign in front, no source is equal to the key of the missing one, which sorts first.
    key = F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit(""))
    leaves = staged(docs.select(key.alias("tree"), F.col(f"`{doc_id}`").alias("id"),
                                leaf_digest(*[F.col(f"`{c}`") for c in fields]).alias("digest"), row.alias("row")), "leaves")
    levels = tree_levels(numbered(leaves, "tree", ["id", "digest"]).withColumn("high", F.col("low")))
    sources = staged(tree_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest",
                                               F.col("size").alias("rows")), "subroots")
    upper = tree_levels(numbered(sources, "tree", ["source"]).withColumn("high", F.col("low")))
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    top = tree_roots(upper).select("tree", "size", no_path.alias("path"), F.struct(F.col("digest").alias("root")).alias("above"))
    roots = staged(with_ancestors(upper, top).select(
        F.col("source").alias("tree"), F.col("rows").alias("size"), "path",
        F.struct(F.col("digest").alias("subroot"), "above.root").alias("above")), "source_paths")
    return with_ancestors(levels, roots).select("id", F.col("digest").alias("leaf"), "above.subroot", "above.root", "path", "row")


def proof_digest(path: Column) -> Column:
    """The digest of all siblings on the path, level by level, left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level.before, level.after)), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: digest(level.before, node, level.after))
