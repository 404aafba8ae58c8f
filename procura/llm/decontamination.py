"""Finding documents that contain items of an evaluation benchmark.

An item is looked for in every window of a document that has as many words as the
item. Each window gets a 64-bit fingerprint (SimHash) of its five-word shingles.
Fingerprints are indexed in four blocks of 16 bits: two that differ in at most 19
bits differ in at most 4 bits of some block, so looking up each block with all its
neighbours finds every item within that radius. What it finds is then checked on
the exact weighted similarity: shared shingle counts over the larger counts.

Windows without any shingle of the benchmark have a similarity of zero. They are
passed over before fingerprints are made, which loses nothing and leaves little to
compare. The benchmark is handled in blocks of bounded size, one pass over the
documents each, so it may grow as well.

Items of fewer than five words have no shingle. Those with at least `least_words`
words are found where exactly their words stand one after another. The default is
five, which leaves them all out, since ordinary text is full of such phrases.

Defined results: null and empty texts contain nothing. Repeated items are each
reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.frames import hold_row, read_table
from procura.llm.words import SHINGLE, Words, counted_cells, hashed_words, mix, shingles

SIMILARITY = 0.8
RADIUS = 19
PARTS, PART_BITS = 4, 16
ITEMS_A_PASS = 2000
HIT_BITS = 22

NEIGHBOURS = np.array([sum(1 << b for b in bits) for n in range(RADIUS // PARTS + 1)
                       for bits in combinations(range(PART_BITS), n)], np.uint64)
BITS = np.arange(64, dtype=np.uint64)


def signs(shingle: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each shingle's hash."""
    return ((shingle[:, None] >> BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """The majority of each bit, as one 64-bit number a row."""
    return np.packbits(sums > 0, axis=1, bitorder="little").view(np.uint64).ravel()


def phrase_hashes(words: Words, size: int) -> np.ndarray:
    """One hash for the `size` words from each word on, whichever texts they belong to."""
    count = max(0, len(words.hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = mix(out + words.hashes[k:k + count])
    return out


@dataclass
class ItemIndex:
    """One block of benchmark items: counted shingles, fingerprints and the blocks that find them."""

    item: list
    words: np.ndarray
    cells: list[np.ndarray]
    prints: np.ndarray
    known: np.ndarray         # all shingles, sorted
    maybe: np.ndarray         # whether any shingle ends in these bits
    begins: np.ndarray        # for each part and value, where its items begin in `found`
    found: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: sorted hashes, and the item of each

    @classmethod
    def of(cls, item: list, texts: list[str], least_words: int = SHINGLE) -> ItemIndex:
        ids, sizes, cells, prints, known, phrases = [], [], [], [], [], []
        for words in hashed_words(pa.array(texts, pa.string())):
            shingle, text = shingles(words)
            cell, owner = counted_cells(shingle, text)
            for i in range(words.texts):
                size = int(words.begins[i + 1] - words.begins[i])
                if size >= SHINGLE:
                    ids.append(item[words.first_row + i])
                    sizes.append(size)
                    cells.append(cell[owner == i])
                    known.append(shingle[text == i])
                    prints.append(fingerprints(signs(known[-1]).sum(axis=0, keepdims=True))[0])
                elif size >= max(1, least_words):
                    phrases.append((size, phrase_hashes(words, size)[words.begins[i]], item[words.first_row + i]))
        every = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        maybe = np.zeros(1 << HIT_BITS, bool)
        maybe[(every & np.uint64((1 << HIT_BITS) - 1)).astype(np.int64)] = True
        prints = np.array(prints, np.uint64)
        short = {}
        for size in {p[0] for p in phrases}:
            same = sorted((h, len(ids) + n) for n, (words, h, _) in enumerate(phrases) if words == size)
            short[size] = np.array([h for h, _ in same], np.uint64), np.array([n for _, n in same])
        begins, found, at = [], [], 0
        for part in range(PARTS):
            value = (prints >> np.uint64(part * PART_BITS)) & np.uint64((1 << PART_BITS) - 1)
            near = (value[:, None] ^ NEIGHBOURS).ravel().astype(np.int64)
            order = np.argsort(near, kind="stable")
            begins.append(at + np.searchsorted(near[order], np.arange((1 << PART_BITS) + 1)))
            found.append(order // len(NEIGHBOURS))
            at += len(order)
        return cls(ids + [p[2] for p in phrases], np.array(sizes + [p[0] for p in phrases], np.int64), cells, prints,
                   every, maybe, np.array(begins), np.concatenate(found).astype(np.int32), short)

    def phrases(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(text, item, first word) for the first place of each short item in each text."""
        for size, (hashes, items) in self.short.items():
            here = phrase_hashes(words, size)
            low, high = np.searchsorted(hashes, here, "left"), np.searchsorted(hashes, here, "right")
            seen = set()
            for at in np.flatnonzero((high > low) & (words.text[:len(here)] == words.text[size - 1:])):
                text = int(words.text[at])
                for item in items[low[at]:high[at]].tolist():
                    if (text, item) not in seen:
                        seen.add((text, item))
                        yield text, item, int(at - words.begins[text])

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (row, item) whose fingerprints differ in at most RADIUS bits."""
        rows, items = [], []
        for part in range(PARTS):
            value = ((prints >> np.uint64(part * PART_BITS)) & np.uint64((1 << PART_BITS) - 1)).astype(np.int64)
            low, high = self.begins[part][value], self.begins[part][value + 1]
            n = high - low
            rows.append(np.repeat(np.arange(len(prints)), n))
            items.append(self.found[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)])
        row, item = np.concatenate(rows), np.concatenate(items)
        close = np.bitwise_count(prints[row] ^ self.prints[item]) <= RADIUS
        pair = np.unique(row[close] * len(self.item) + item[close])
        return pair // len(self.item), pair % len(self.item)

    def search(self, shingle: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int]]:
        """Best similarity and first word for each item found in one text.

        `shingle` holds the text's shingles in order and `hits` the places of
        those that the benchmark has too.
        """
        best: dict[int, tuple[float, int]] = {}
        reach = int(self.words.max())
        cuts = np.flatnonzero(np.diff(hits) > reach) + 1
        for near in np.split(hits, cuts):
            low, high = max(0, int(near[0]) - reach), min(len(shingle), int(near[-1]) + reach)
            sums = np.zeros((high - low + 1, 64), np.int32)
            np.cumsum(signs(shingle[low:high]), axis=0, out=sums[1:])
            for size in np.unique(self.words[:len(self.cells)]):  # the others are short
                width = min(int(size) - SHINGLE + 1, high - low)  # a shorter text is one window
                prints = fingerprints(sums[width:] - sums[:-width])
                for row, item in zip(*self.within_radius(prints)):
                    if self.words[item] != size:
                        continue
                    start = low + int(row)
                    window, _ = counted_cells(shingle[start:start + width], np.zeros(width, np.int64))
                    own = self.cells[item]
                    shared = len(np.intersect1d(window, own, assume_unique=True))
                    score = shared / (len(window) + len(own) - shared)
                    if score > best.get(item, (0.0, 0))[0]:
                        best[int(item)] = (score, start)
        return best


def _matches(docs: DataFrame, index: ItemIndex, item_type: str, least: float) -> DataFrame:
    """(key, item_id, similarity, first_word, n_words) for each item found in rows (key, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(index)  # one block of items: bounded

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        low_bits = np.uint64((1 << HIT_BITS) - 1)
        for batch in batches:
            rows, items, scores, starts = [], [], [], []
            for words in hashed_words(batch.column("text")):
                for at, item, start in own.phrases(words):
                    rows.append(words.first_row + at)
                    items.append(item)
                    scores.append(1.0)
                    starts.append(start)
                if not len(own.cells):
                    continue
                shingle, text = shingles(words)
                maybe = np.flatnonzero(own.maybe[(shingle & low_bits).astype(np.int64)])
                hits = maybe[np.isin(shingle[maybe], own.known)]
                for at in np.unique(text[hits]):
                    begin, end = np.searchsorted(text, [at, at + 1]) if words.begins[at + 1] - words.begins[at] \
                        >= SHINGLE else (0, 0)
                    if begin == end:
                        continue
                    inside = hits[(hits >= begin) & (hits < end)] - begin
                    for item, (score, start) in own.search(shingle[begin:end], inside).items():
                        if score >= least:
                            rows.append(words.first_row + int(at))
                            items.append(item)
                            scores.append(score)
                            starts.append(start)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows, pa.int64())), pa.array(items, pa.int32()),
                 pa.array(scores, pa.float64()), pa.array(starts, pa.int64())],
                ["key", "item", "similarity", "first_word"])

    names = docs.sparkSession.createDataFrame(
        [(i, x, int(n)) for i, (x, n) in enumerate(zip(index.item, index.words))],
        f"item int, item_id {item_type}, n_words long")
    key_type = docs.schema["key"].dataType.simpleString()
    found = docs.mapInArrow(search, f"key {key_type}, item int, similarity double, first_word long")
    return found.join(F.broadcast(names), "item").drop("item")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY,
                      least_words: int = SHINGLE) -> DataFrame:
    """All benchmark items (item_id, text) of at least `least_words` words found in rows (key, text)."""
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    benchmark = benchmark.where("text IS NOT NULL")
    passes = -(-benchmark.count() // ITEMS_A_PASS)
    out = []
    for n in range(passes):
        block = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n).select("item_id", "text").collect()
        index = ItemIndex.of([r["item_id"] for r in block], [r["text"] for r in block], least_words)
        if index.item:
            out.append(_matches(docs, index, item_type, least))
    if not out:
        key_type = docs.schema["key"].dataType.simpleString()
        return docs.sparkSession.createDataFrame(
            [], f"key {key_type}, similarity double, first_word long, item_id {item_type}, n_words long")
    return reduce(DataFrame.union, out)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY,
                      least_words: int = SHINGLE) -> DataFrame:
    """The documents in which no benchmark item is found, with their columns unchanged."""
    held = hold_row(docs).withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    found = benchmark_matches(held.select("key", F.col("row.text").alias("text")), benchmark, least, least_words)
    # What is found grows with the corpus, so it is never broadcast.
    return held.join(found.select("key").distinct().hint("merge"), "key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items, and where."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("key"), "text")
    found = benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    return found.select(F.col("key").alias("doc_id"), "item_id", F.round("similarity", 6).alias("similarity"),
                        "first_word", "n_words")
