"""Near-duplicate documents by weighted minwise sketches made of darts.

A document is the multiset of its five-word shingles. Every counted shingle is a
region of unit weight into which darts fall at hashed ranks. Each dart belongs to
one coordinate of the sketch, and a coordinate keeps its earliest dart. Darts are
thrown only up to a rank that depends on the document's weight, so a sketch of k
coordinates costs about k log k darts plus one look at each shingle, however long
the text is. Two documents agree in a coordinate with a probability equal to
their weighted similarity.

Bands of five coordinates meet in buckets. Each member of a bucket is tied to the
first, which costs one row a member and never a list of pairs. Texts tied
together this way form a neighbourhood, and only inside it can similar texts be.
There every text is compared on its exact counted shingles, growing one class at a
time: a new member looks only at texts that no class holds yet. A neighbourhood of
many texts is cut into blocks, and each two blocks are a task of their own, so no
task holds more than a fixed amount of text and no link is lost.

Defined results: equal texts, also null or empty ones, always share a class. A
row without an id takes part through its text, under an id from 2^62 upwards. Ids
name documents: of two different texts that share one, only one is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.llm.frames import hold_row, materialize, read_table
from procura.llm.graph import components
from procura.llm.words import counted_cells, hashed_words, mix, shingles

BANDS, BAND_ROWS = 24, 5
SIMILARITY = 0.8
NO_ID = 1 << 62
BLOCK_BYTES = 8 << 20  # text compared in one task is twice this at most, or two single texts
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def dart_sketch(cells: np.ndarray, text: np.ndarray, texts: int, k: int) -> np.ndarray:
    """One row of k 32-bit values for each text, from its counted shingles sorted by text."""
    weight = np.bincount(text, minlength=texts)
    reach = (math.log(k) + 4) / np.maximum(weight, 1)  # leaves about k/e^4 of k coordinates in e^k empty
    best = np.full(texts * k, EMPTY)
    cell, owner = cells, text
    rank = np.zeros(len(cells))
    throw = 0
    while len(cell):
        throw += 1
        drawn = mix(cell + np.uint64(throw * 0x24BAED4963EE407 % (1 << 64)))
        rank = rank - np.log((drawn >> np.uint64(11)).astype(float) * 2.0 ** -53 + 2.0 ** -54) / k
        near = rank <= reach[owner]
        cell, owner, rank = cell[near], owner[near], rank[near]
        dart = mix(drawn[near] + np.uint64(1))
        at = owner * k + (dart % np.uint64(k)).astype(np.int64)
        early = (rank / reach[owner] * (2.0 ** 32 - 2)).astype(np.uint64)
        np.minimum.at(best, at, (early << np.uint64(32)) | (dart >> np.uint64(32)))
    return (best & np.uint64(0xFFFFFFFF)).reshape(texts, k)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    k = BANDS * BAND_ROWS
    for batch in batches:
        for words in hashed_words(batch.column("text")):
            cells, text = counted_cells(*shingles(words))
            sketch = dart_sketch(cells, text, words.texts, k).reshape(words.texts, BANDS, BAND_ROWS)
            key = np.tile(np.arange(BANDS, dtype=np.uint64), (words.texts, 1))
            for row in range(BAND_ROWS):
                key = mix(key * np.uint64(0x9FB21C651E98DF25) + sketch[:, :, row])
            ids = batch.column("id").slice(words.first_row, words.texts)
            lists = pa.ListArray.from_arrays(
                np.arange(0, key.size + 1, BANDS, dtype=np.int32), key.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays([ids, lists], ["id", "bands"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text by its counted shingles."""
    for batch in batches:
        kept = [n for n in batch.schema.names if n != "text"]
        for words in hashed_words(batch.column("text")):
            cells, text = counted_cells(*shingles(words))
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=words.texts))])
            rows = [batch.column(n).slice(words.first_row, words.texts) for n in kept]
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), cells.view(np.int64))
            yield pa.RecordBatch.from_arrays([*rows, lists], [*kept, "cells"])


def similar_links(ids: np.ndarray, begins: np.ndarray, cells: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that join all texts whose weighted similarity reaches `least`, directly or through others."""
    sizes = np.diff(begins)
    values, code = np.unique(cells, return_inverse=True)
    present = np.zeros(len(values) + 1, bool)
    free = np.flatnonzero(sizes > 0)
    found: list[tuple[int, int]] = []
    while len(free):
        grown, free = [free[0]], free[1:]
        while grown and len(free):
            at = grown.pop()
            own = code[begins[at]:begins[at + 1]]
            near = free[(sizes[free] >= least * len(own)) & (len(own) >= least * sizes[free])]
            if not len(near):
                continue
            present[own] = True
            starts = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
            places = np.arange(sizes[near].sum()) + np.repeat(begins[near] - starts, sizes[near])
            shared = np.add.reduceat(present[code[places]].astype(np.int64), starts)
            present[own] = False
            new = near[shared >= least * (len(own) + sizes[near] - shared)]
            found += [(int(ids[at]), int(ids[x])) for x in new]
            grown += list(new)
            free = np.setdiff1d(free, new, assume_unique=True)
    return found


def row_id(doc_id: Column, text: Column) -> Column:
    """The id, or for a row without one a number from 2^62 upwards made from its text."""
    stand_in = F.xxhash64(text).bitwiseAND(F.lit(NO_ID - 1)) + F.lit(NO_ID)
    return F.coalesce(doc_id.cast("long"), stand_in)


def links(docs: DataFrame, first: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of ids that join all similar texts of `docs` (id, text).

    `first` holds the ids that stand for each distinct text.
    """
    member = materialize(docs.mapInArrow(_bands, "id long, bands array<long>").join(first, "id", "left_semi")
                         .select("id", F.explode("bands").alias("band")))
    lead = member.groupBy("band").agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = components(member.join(lead, "band").select(F.col("id").alias("a"), F.col("lead").alias("b")))
    size = docs.select("id", F.octet_length("text").alias("size")).join(near, F.col("id") == F.col("node"))
    blocks = size.groupBy("class").agg(F.ceil(F.sum("size") / BLOCK_BYTES).cast("int").alias("blocks"))
    placed = materialize(near.join(blocks, "class").select(
        F.col("node").alias("id"), F.col("class").alias("near"), F.greatest("blocks", F.lit(1)).alias("blocks"),
        F.pmod(F.xxhash64("node"), F.greatest("blocks", F.lit(1))).cast("int").alias("block")))
    cells = docs.join(placed.hint("merge"), "id").select("id", "near", "block", "blocks", "text") \
        .mapInArrow(_cells, "id long, near long, block int, blocks int, cells array<long>")
    # Each text goes to every task that compares its block with another.
    dealt = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("near", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "id", "cells")

    def compare(group: pa.Table) -> pa.Table:
        lists = group.column("cells").combine_chunks()
        found = similar_links(group.column("id").to_numpy(), lists.offsets.to_numpy().astype(np.int64),
                              lists.values.to_numpy(), least)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.groupBy("near", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Add `class_id`, the smallest id of the row's class, to rows (id, text).

    Equal texts are one text from here on, whatever their number.
    """
    keyed = docs.select("id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key"))
    first = materialize(keyed.groupBy("text_key").agg(F.min("id").alias("first")))
    linked = components(links(docs, first.select(F.col("first").alias("id")), least))
    known = first.join(linked, first["first"] == linked["node"], "left") \
        .select("text_key", F.coalesce("class", "first").alias("class_id"))
    return keyed.join(known, "text_key").select("id", "class_id")


def drop_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest id, with its columns unchanged."""
    held = hold_row(docs).withColumn("id", row_id(F.col("row.doc_id"), F.col("row.text")))
    classes = materialize(near_duplicate_classes(held.select("id", F.col("row.text").alias("text")), least))
    first = classes.where("id = class_id").select("id").distinct()
    # The ids grow with the corpus, so they are never broadcast. Rows that repeat an id meet here too.
    again = F.row_number().over(Window.partitionBy("id").orderBy(F.lit(1)))
    return held.join(first.hint("merge"), "id").withColumn("again", again).where("again = 1").select("row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-identical documents that each document belongs to."""
    docs = read_table(spark, folder, "documents")
    classes = near_duplicate_classes(docs.select(row_id(F.col("doc_id"), F.col("text")).alias("id"), "text"))
    return classes.select(F.when(F.col("id") < NO_ID, F.col("id")).alias("doc_id"), "class_id",
                          (F.col("id") == F.col("class_id")).alias("is_first"))
