"""The tree of beginnings that conversations share.

A conversation may be stored as a branch: the first turns of another one, then
its own. Two conversations that begin alike share those nodes of the tree, so a
trainer or a server that keeps state per node handles the shared text once.

Every beginning has a fingerprint: a sum over its turns of the turn's hash times
a power of a base, modulo a prime. Fingerprints of pieces combine without their
texts: with n turns before it, a piece counts times the n-th power. So the
beginnings of a branch follow from those of the other conversation and of its
own turns, and no rebuilt text is ever written.

Beginnings with one fingerprint form a node once they are proven equal: all must
refer to the same stored content of the last turn (by its SHA-256) and continue
the same node. If any differ, everything is done again with another base.

Defined results: null roles and texts count as empty. Turns without a number come
first, and turns that share one are ordered by their digests. A branch of a
missing conversation, or of one with fewer turns, starts with what there is. A
conversation without turns ends at the root. Repeated branches count once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.frames import materialize
from procura.llm.ordering import in_ranges, running_sums
from procura.llm.turns import turn_digest, turn_order

PRIME = 2**61 - 1
BASES = (1_000_000_007, 998_244_353, 1_234_567_891, 2_147_483_647)


def _shifted(value: Column, places: Column, base: int) -> Column:
    """A fingerprint moved behind `places` more turns (before them, if negative)."""
    @F.pandas_udf("long")
    def times_power(values: pd.Series, exponents: pd.Series) -> pd.Series:
        return pd.Series([v * pow(base, e, PRIME) % PRIME for v, e in zip(values.tolist(), exponents.tolist())],
                         dtype="int64")
    return times_power(value, places.cast("long"))


def _modulo(value: Column) -> Column:
    return F.pmod(value, F.lit(PRIME)).cast("long")


def stored_turns(conversations: DataFrame) -> DataFrame:
    """Each turn with its place in its conversation, from 1, its length and two halves of its digest."""
    digest = F.col("digest")
    turns = materialize(conversations.select("conv_id", "turn", turn_digest().alias("digest"),
                                             F.coalesce(F.char_length("text"), F.lit(0)).alias("chars")))
    order = ["turn", "digest"]  # nulls sort first
    ranged = in_ranges(turns, ["conv_id"], order)
    placed = running_sums(ranged, ["conv_id"], turn_order("digest"), {"place": F.lit(1)})
    return materialize(placed.select(
        "conv_id", "part", "place", F.col("place_all").alias("turns"), "chars",
        *[F.conv(F.substring(digest, start, 15), 16, 10).cast("long").alias(name)
          for name, start in (("content", 1), ("content_2", 16))]))


def _fingerprints(turns: DataFrame, base: int) -> DataFrame:
    """Add the fingerprints of each conversation up to and before each of its turns, as `upto` and `before`."""
    terms = materialize(turns.withColumn("term", _shifted(F.col("content"), F.col("place"), base)))
    sums = running_sums(terms, ["conv_id"], ["place"], {"total": F.col("term").cast("decimal(28,0)")})
    return materialize(sums.select("conv_id", "place", "turns", "chars", "content", "content_2",
                                   _modulo(F.col("total")).alias("upto"),
                                   _modulo(F.col("total") - F.col("term")).alias("before")))


def _beginnings(turns: DataFrame, branches: DataFrame, base: int) -> DataFrame:
    """Every beginning of every rebuilt conversation, as its depth, fingerprints and last turn."""
    last_turn = ["chars", "content", "content_2"]
    heads = materialize(branches.join(turns.withColumnRenamed("conv_id", "source_id"), "source_id")
                        .where("place <= head")
                        .select("conv_id", F.col("place").alias("depth"), "upto", "before", *last_turn))
    joints = heads.groupBy("conv_id").agg(F.max(F.struct("depth", "upto")).alias("joint"))
    left_out = turns.join(branches.select("conv_id", "head"), "conv_id").where("place = head") \
        .select("conv_id", F.col("upto").alias("left_out"))
    shapes = branches.select("conv_id", "head").join(joints, "conv_id", "left").join(left_out, "conv_id", "left") \
        .select("conv_id", "head", F.coalesce("left_out", F.lit(0)).alias("left_out"),
                F.coalesce("joint.depth", F.lit(0)).alias("joint_depth"),
                F.coalesce("joint.upto", F.lit(0)).alias("joint_upto"))

    def combined(own: str) -> Column:
        moved = _shifted(_modulo(F.col(own) - F.col("left_out")), F.col("joint_depth") - F.col("head"), base)
        return _modulo(F.col("joint_upto").cast("decimal(20,0)") + moved)

    tails = turns.join(shapes, "conv_id").where("place > head").select(
        "conv_id", (F.col("joint_depth") + F.col("place") - F.col("head")).alias("depth"),
        combined("upto").alias("upto"), combined("before").alias("before"), *last_turn)
    zero = F.lit(0).cast("long")
    roots = branches.select("conv_id", *[zero.alias(c) for c in ("depth", "upto", "before")],
                            F.lit(0).alias("chars"), zero.alias("content"), zero.alias("content_2"))
    return heads.union(tails).union(roots)


def _nodes(beginnings: DataFrame) -> DataFrame:
    """Beginnings with one fingerprint together, with the least and greatest of what must be equal in them."""
    same = [F.struct(*[pick(c).alias(c) for c in ("before", "content", "content_2")]).alias(name)
            for name, pick in (("least", F.min), ("most", F.max))]
    return beginnings.groupBy("depth", "upto").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"), *same)


def _verified(turns: DataFrame, branches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Beginnings and nodes by the first base under which no two different beginnings share a fingerprint."""
    for base in BASES:
        beginnings = materialize(_beginnings(_fingerprints(turns, base), branches, base))
        nodes = materialize(_nodes(beginnings))
        if nodes.where("least <> most").isEmpty():
            return beginnings, nodes
    raise ValueError("different beginnings share a fingerprint under every base")


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows of one node; holds one running digest, however long the run."""
    node, running, done = None, None, []
    for batch in batches:
        for *key, conv_id in zip(*[column.to_pylist() for column in batch.columns]):
            if key == node:
                running.update(b",%d" % conv_id)
                continue
            if node:
                done.append((*node, running.hexdigest()))
            node, running = key, hashlib.sha256(b"%d" % conv_id)
        if done:
            yield _batch(done)
            done = []
    if node:
        yield _batch([(*node, running.hexdigest())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["depth", "upto", "ends_sha256"])


def _ends(beginnings: DataFrame) -> DataFrame:
    """Digest of the ids, in order, of the conversations that end at each node."""
    last = beginnings.groupBy("conv_id").agg(F.max(F.struct("depth", "upto")).alias("end"))
    return last.select("end.depth", "end.upto", "conv_id").repartition("depth", "upto") \
        .sortWithinPartitions("depth", "upto", "conv_id") \
        .mapInArrow(_digest_ends, "depth long, upto long, ends_sha256 string")


def _branch_totals(nodes: DataFrame) -> DataFrame:
    """Totals below every place where a chain of nodes leaves another one.

    The nodes with one smallest member form a chain, which leaves the chain of
    another conversation. Each round adds what lies twice as far below.
    """
    chains = nodes.groupBy("conv_id").agg(
        F.min(F.struct("depth", "parent_conv_id")).alias("top"),
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")) \
        .select("conv_id", F.col("top.parent_conv_id").alias("onto"), (F.col("top.depth") - 1).alias("depth"),
                F.col("top.parent_conv_id").alias("up"), "leaves", "saved")
    chains = materialize(chains)
    while not chains.where("up IS NOT NULL").isEmpty():
        below = chains.where("up IS NOT NULL").groupBy(F.col("up").alias("conv_id")) \
            .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = chains.select(F.col("conv_id").alias("up"), F.col("up").alias("next_up"))
        chains = materialize(chains.join(below, "conv_id", "left").join(further, "up", "left").select(
            "conv_id", "onto", "depth", F.col("next_up").alias("up"),
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")))
    return chains.where("onto IS NOT NULL").groupBy(F.col("onto").alias("conv_id"), "depth") \
        .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))


def prefix_tree(conversations: DataFrame, branches: DataFrame) -> DataFrame:
    """The nodes of the tree of `branches`: (conv_id, source_id, head), each conversation to be rebuilt.

    Such a conversation has the first `head` turns of `source_id`, then its own after its first `head`. A node is
    named by the smallest conversation through it and its depth. `saved_tokens` counts, over the node and all below
    it, the characters of a node's last turn that are not repeated for its other conversations.
    """
    branches = materialize(branches.select("conv_id", "source_id", F.col("head").cast("long").alias("head"))
                           .dropDuplicates(["conv_id"]))
    beginnings, found = _verified(stored_turns(conversations), branches)
    above = found.select((F.col("depth") + 1).alias("depth"), F.col("upto").alias("before"),
                         F.col("conv_id").alias("parent_conv_id"))
    nodes = found.withColumn("before", F.when(F.col("depth") > 0, F.col("least.before"))) \
        .join(above, ["depth", "before"], "left")
    nodes = materialize(nodes.select("conv_id", "depth", "upto", "parent_conv_id", "n_convs",
                                     ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), F.col("depth") - 1) \
        .agg(F.count(F.lit(1)).alias("n_children")).toDF("conv_id", "depth", "n_children")
    nodes = materialize(nodes.join(children, ["conv_id", "depth"], "left").na.fill(0, ["n_children"])
                        .withColumn("leaves", (F.col("n_children") == 0).cast("long")))
    full = in_ranges(materialize(nodes.join(_branch_totals(nodes), ["conv_id", "depth"], "left").na.fill(
        0, ["more_leaves", "more_saved"])), ["conv_id"], ["depth"])
    leaves, saved = F.col("leaves") + F.col("more_leaves"), F.col("saved") + F.col("more_saved")
    totals = running_sums(full, ["conv_id"], ["depth"], {"n_leaves": leaves, "saved_tokens": saved})
    return totals.join(_ends(beginnings), ["depth", "upto"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("n_leaves_all") - F.col("n_leaves") + leaves).alias("n_leaves"),
        (F.col("saved_tokens_all") - F.col("saved_tokens") + saved).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
