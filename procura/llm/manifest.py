"""A manifest of a dataset as a tree of digests, by which any one record can be checked.

Each record is a leaf. Within its source, records are ordered by id; every 16
neighbours are digested into one node, and so on up to the source's own root.
The roots of the sources are joined the same way into the root of the dataset.
Whoever holds the root can check one record with the digests beside its way up,
without the rest of the data.

A node is labelled with the interval of leaf ranks it covers. The parent of a
node is the one of the next level whose interval contains its own. The siblings
are what the parent's interval holds besides it. Nodes are looked up by level
and by their interval's place on that level, so each lookup is an ordinary join
with evenly spread keys, whatever the size of a source.

Defined results: a null field has a mark of its own, so it differs from an empty
one. Records without a source form the first one. Repeated rows are leaves of
their own, side by side; rows that share an id are ordered by their digests. An
empty table has no root and gives no rows. Further columns are not digested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.frames import materialize
from procura.llm.ordering import in_ranges, running_sums

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NO_PATH = "CAST(array() AS array<struct<before: string, after: string>>)"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts written one after another."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(fields: list[Column]) -> Column:
    """Digest of a record: each field with its length in bytes, so that no two records are written alike."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                    for t in texts])


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level from the leaves (tree, lo, hi, size, digest) upwards.

    A tree of `size` leaves ends at the first level where one node covers them all.
    """
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        width *= FAN_OUT
        runs = levels[-1].where(F.col("size") > width // FAN_OUT) \
            .groupBy("tree", F.expr(f"lo div {width}").alias("run")) \
            .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("size").alias("size"),
                 F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))  # 16 at most
        levels.append(materialize(runs.drop("run").withColumn("digest", digest(_joined(F.col("children.digest"))))))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The root of every tree, with the level it is on."""
    roots = [nodes.where(F.col("size") <= FAN_OUT**level).select("tree", "digest", F.lit(level).alias("level"))
             for level, nodes in enumerate(levels)]
    out = roots[0]
    for more in roots[1:]:
        out = out.union(more)
    return out


def _siblings() -> Column:
    """Digests left and right of a node within its parent."""
    def outside(keep):
        return _joined(F.transform(F.filter("family", keep), lambda child: child["digest"]))
    return F.struct(outside(lambda child: child["hi"] <= F.col("lo")).alias("before"),
                    outside(lambda child: child["lo"] >= F.col("hi")).alias("after"))


def _with_paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with the siblings on their way up, as the column `path`.

    `roots` has a row for each tree: `tree`, `level`, the `path` above its root and further columns for its leaves.
    """
    known = [c for c in roots.columns if c not in ("level", "path")]
    nothing = F.lit(None).cast("array<struct<lo: bigint, hi: bigint, digest: string>>")
    parents = None
    for level in reversed(range(len(levels))):
        above = roots.where(F.col("level") == level).select(
            *known, F.lit(0).cast("long").alias("run"), nothing.alias("family"), "path")
        if parents is not None:
            above = above.union(parents.select(
                *known, F.expr(f"lo div {FAN_OUT ** (level + 1)}").alias("run"), F.col("children").alias("family"), "path"))
        nodes = levels[level].withColumn("run", F.expr(f"lo div {FAN_OUT ** (level + 1)}"))
        nodes = nodes.join(above, ["tree", "run"]).withColumn(
            "path", F.when(F.col("family").isNull(), F.col("path"))
            .otherwise(F.concat(F.array(_siblings()), "path"))).drop("family", "run")
        parents = materialize(nodes) if level else nodes
    return parents


def _ranked(records: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with their rank in their tree as the interval from `lo` to `hi`, and the tree's size."""
    ranged = in_ranges(records, ["tree"], order)
    return running_sums(ranged, ["tree"], order, {"hi": F.lit(1)}) \
        .withColumn("lo", F.col("hi") - 1).withColumnRenamed("hi_all", "size").drop("part")


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Add `subroot`, `root` and `path` to records with `source`, `doc_id` and `digest`.

    `path` lists the siblings level by level, from the record's own up to the root of the dataset.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # no source comes first
    records = materialize(_ranked(materialize(leaves.withColumn("tree", tree)), ["doc_id", "digest"]))
    levels = _levels(records)
    sources = materialize(_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"),
                                                "digest", F.col("level").alias("source_level")))
    upper = _levels(materialize(_ranked(sources, ["source_tree"])))
    top = _roots(upper).select("tree", "level", F.expr(_NO_PATH).alias("path"), F.col("digest").alias("root"))
    roots = materialize(_with_paths(upper, top).select(
        F.col("source_tree").alias("tree"), F.col("source_level").alias("level"), "path",
        F.col("digest").alias("subroot"), "root"))
    return _with_paths(levels, roots).drop("tree", "lo", "hi", "size")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def check_received(records: DataFrame) -> DataFrame:
    """Build the manifest of `records` and check the text that came back for each one, `received_text`.

    Returns for each record its digest, its source's root and the root, a digest of the siblings on its way up, the
    root that follows from the received text, and whether that is the root of the manifest.
    """
    fields = [F.col(name) for name in FIELDS]
    leaves = records.select("doc_id", "source", record_digest(fields).alias("digest"),
                            record_digest([*fields[:-1], F.col("received_text")]).alias("received"))
    siblings = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    return build_manifest(leaves).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", digest(_joined(siblings)).alias("proof_sha256"),
        fold(F.col("received"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
