"""Scoring texts with a hierarchical Pitman-Yor language model.

Words have a restaurant for every context: the two words before, the one word before,
and none. A table in one restaurant is a customer of the restaurant with the shorter
context. A new table in the last of them orders a word from a model of spelling. All
words outside the training texts are one unknown word, whose probability is what the
model leaves to spellings it has not seen. Spelling has a restaurant for every context
of up to three letters. How customers sit is sampled: Gibbs sweeps seat the customers
of each dish anew, given how all restaurants were seated before. For words in context the
probabilities after the last sweeps are averaged; without context the last seating counts.

Runs of three words are dealt out by their middle word, packed in columns, so all restaurants
that a run needs are seated in one task, except that without context. Its customers are
gathered from all tasks, and it is seated before texts are scored. A middle word with more than
`BUCKET` tokens would be too much for a task: it has a restaurant for each of several shares of
the words before it. Both words of one context always stay in one task. The spelling model has a
fixed largest size, whatever the corpus. The most frequent words (a fixed number) are looked up
where a text is read.

Words are what stands between ASCII white space, with A-Z as a-z, and each text ends
with one more token, which also stands before the first word. Defined results: a null or
empty text is that one token. Repeated rows and rows with null ids are scored one by one.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.frames import hashed_share, materialize, read_table, shuffles_released
from procura.llm.words import BASE, located_words, mix

FOLDS, HELD_OUT = 7, 2
FREQUENT = 200_000            # words looked up without a join
DISCOUNT, STRENGTH = 0.5, 1.0
CONTEXT_DISCOUNT = 0.8        # of restaurants whose context has words
SWEEPS, KEPT_SWEEPS = 8, 4
WORD_SWEEPS, KEPT_WORD_SWEEPS = 4, 2
BUCKET = 1_000_000            # tokens whose contexts are seated together
PART_ROWS, PART_BYTES = 5000, 8_000_000
LETTERS = 64


def _letter_classes() -> np.ndarray:
    """Class of each byte: small letters and common marks alone, rarer bytes together."""
    out = np.full(256, 28, np.int64)
    out[ord("a"):ord("z") + 1] = np.arange(1, 27)
    out[ord("0"):ord("9") + 1] = 27
    for place, mark in enumerate(b".,!|$%&#*-'\"()?"):
        out[mark] = 29 + place
    out[0x80:0xC0] = 44 + np.arange(64) % 16   # second bytes of accented letters
    out[0xC0:] = 61
    out[0xC3] = 60
    return out


CLASS = _letter_classes()     # 0 is the end of a word
NOT_BLANK = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
MEMBERS = np.maximum(1, np.bincount(CLASS, minlength=LETTERS))


def coded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of some texts, and how many each text has.

    The end (hash 0) stands twice before each text as well, which `sizes` doesn't count.
    """
    found = [(words.hashes, np.diff(words.begins)) for words, *_ in located_words(texts, pc.ascii_lower, NOT_BLANK)]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
    out = np.zeros(len(hashes) + 3 * len(sizes), np.uint64)
    out[np.arange(len(hashes)) + np.repeat(3 * np.arange(len(sizes)) + 2, sizes)] = hashes
    return out, sizes + 1


def word_hashes(words: pa.Array) -> np.ndarray:
    """The hash that `coded` gives each of these words."""
    hashes, sizes = coded(words.cast(pa.binary()).view(pa.string()))
    return hashes[np.cumsum(sizes + 2) - sizes]


def token_places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each token, and where it stands in what `coded` returns."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    return text, np.arange(len(text)) + 2 * (text + 1)


def seat(customers: np.ndarray, new_table: np.ndarray, rng: np.random.Generator,
         discount: float = DISCOUNT) -> np.ndarray:
    """Sample how many tables the customers of each dish sit at.

    `new_table` is the weight of opening one: the free mass of the restaurant
    times the parent's probability of the dish. Customers come in one by one, and
    beyond 64 of a dish in groups of a twentieth of those seated.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    open_ = np.flatnonzero(customers > 1)
    all_, weight, own, seated = customers[open_], new_table[open_], np.ones(len(open_)), 1
    while len(open_):
        chance = weight / (seated - discount * own + weight)
        if seated < 64:
            group, drawn = 1, rng.random(len(open_))
            own += np.where(chance > 0.5, drawn <= chance, drawn > 1 - chance)  # as `binomial` draws one
        else:
            group = seated // 20
            own += rng.binomial(np.minimum(group, all_ - seated), np.clip(chance, 0, 1))
        seated += group
        stay = all_ > seated
        tables[open_[~stay]] = own[~stay]
        open_, all_, weight, own = (x[stay] for x in (open_, all_, weight, own))
    return tables


@dataclass
class Spelling:
    """Averaged predictive probabilities of a letter after the three before it."""

    log10: np.ndarray  # context of three letters by letter

    @classmethod
    def fit(cls, code: np.ndarray, count: np.ndarray, seed: int = 7) -> Spelling:
        """From the counts of letter runs, coded as numbers in base 64."""
        rng, average = np.random.default_rng(seed), 0
        parents = [np.full((LETTERS ** max(0, n - 1), LETTERS), 1 / LETTERS) for n in range(4)]
        for sweep in range(SWEEPS):
            cells, customers, levels = code, count.astype(np.int64), []
            for order in range(3, -1, -1):
                context, letter = cells // LETTERS, cells % LETTERS
                size = LETTERS ** order
                above = parents[order][context % max(1, size // LETTERS), letter]
                total = np.bincount(context, minlength=size)
                tables = np.minimum(customers, 1)
                for _ in range(2):  # the number of all tables follows from the seating itself
                    free = STRENGTH + DISCOUNT * np.bincount(context, tables, minlength=size)
                    tables = seat(customers, free[context] * above, rng)
                total = np.bincount(context, customers, minlength=size)
                levels.append((order, context, letter, customers, tables, total,
                               np.bincount(context, tables, minlength=size)))
                if order:  # each table is a customer of the shorter context
                    cells, place = np.unique(cells % (LETTERS ** order), return_inverse=True)
                    customers = np.bincount(place, tables).astype(np.int64)
            predictive = np.full((1, LETTERS), 1 / LETTERS)
            for order, context, letter, customers, tables, total, all_tables in reversed(levels):
                size = LETTERS ** order
                parents[order] = predictive.astype(np.float32)
                free = (STRENGTH + DISCOUNT * all_tables) / (STRENGTH + total)
                own = np.tile(parents[order], (size // len(predictive), 1))
                own *= free[:, None].astype(np.float32)
                own[context, letter] += (customers - DISCOUNT * tables) / (STRENGTH + total[context])
                predictive = own
            if sweep >= SWEEPS - KEPT_SWEEPS:
                predictive /= KEPT_SWEEPS  # in place: these are the largest arrays
                predictive += average
                average = predictive
        average /= MEMBERS.astype(np.float32)
        return cls(np.log10(average, out=average))

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word's letters and its end."""
        if not words:
            return np.zeros(0)
        code, starts = letter_codes(words)
        return np.add.reduceat(self.log10.ravel()[code].astype(float), starts)


def letter_codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter with the three before it as one number, and where each word begins."""
    letters = CLASS[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    letters[starts + sizes - 1] = 0
    at = np.arange(len(letters)) - np.repeat(starts, sizes)
    code = letters.copy()
    for back in (1, 2, 3):
        before = np.zeros_like(letters)
        before[back:] = letters[:-back]
        code += np.where(at >= back, before, 0) * LETTERS ** back
    return code, starts


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, counted where they are read and then added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            found, shift = [], 0
            for words, data, start, end in located_words(part.column("text"), pc.ascii_lower, NOT_BLANK):
                found.append((words.hashes, data, start + shift, end - start))
                shift += len(data)
            hashes, data, start, size = (np.concatenate(x) for x in zip(*found, strict=True))
            number, place = numbered(hashes)
            start, size = start[place], size[place]
            ends = np.cumsum(size)
            letters = data[np.arange(size.sum()) + np.repeat(start - ends + size, size)]
            # The last one is the end, which has no letters.
            offsets = np.concatenate([[0], ends, ends[-1:] if len(ends) else [0]]).astype(np.int32)
            word = pa.Array.from_buffers(pa.binary(), len(place) + 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
            n = np.append(np.bincount(number, minlength=len(place)), part.num_rows)
            yield pa.RecordBatch.from_arrays([word, pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Buckets:
    """How runs of words are dealt out: by their middle word, so that all its contexts meet.

    `ranked` has the hashes of the most frequent words, whose ids are their places in it; all others have
    negative ids of 62 bits. A word with more than `BUCKET` tokens goes to several buckets, by the word before
    it (`spread`).
    """

    ranked: np.ndarray
    spread: np.ndarray
    number: int

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, tokens: int) -> Buckets:
        number = 1 + tokens // BUCKET
        return cls(hashes, np.minimum(number, 1 + counts // BUCKET).astype(np.uint64), number)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        rank = pc.index_in(pa.array(hashes), value_set=pa.array(self.ranked)).fill_null(-1).to_numpy()
        return np.where(rank < 0, -1 - (hashes >> np.uint64(2)).view(np.int64), rank)

    def deal(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The bucket of each word after the one before. Words without a rank have one bucket each."""
        number = np.uint64(self.number)
        out = mix(word.view(np.uint64) + np.uint64(1)) % number
        spread = np.append(self.spread, np.uint64(1))[np.maximum(word, -1)]
        wide = np.flatnonzero(spread > 1)
        out[wide] = (out[wide] + mix(mix(before[wide].view(np.uint64) + np.uint64(1))) % spread[wide]) % number
        return out.astype(np.int64)


def run_ids(ids: np.ndarray) -> np.ndarray:
    """Shorter ids of words without a rank, for telling contexts apart."""
    return np.where(ids < 0, ids >> 14, ids)


def packed(*columns: np.ndarray) -> bytes:
    """64-bit columns of one length, compressed byte by byte: most values are small."""
    return pa.compress(np.ascontiguousarray(np.stack(columns).view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpacked(data: bytes, columns: int, size: int) -> np.ndarray:
    flat = np.frombuffer(pa.decompress(data, columns * size * 8, "zstd"), np.uint8)
    return np.ascontiguousarray(flat.reshape(8, -1).T).view(np.int64).reshape(columns, size)


def all_unpacked(table: pa.Table, columns: int) -> list[np.ndarray]:
    """The columns of all packs, each in an array of its own, so that it can be given up alone."""
    sizes = table["size"].to_pylist()
    out, end = [np.empty(sum(sizes), np.int64) for _ in range(columns)], 0
    for data, size in zip(table["data"], sizes, strict=True):
        begin, end = end, end + size
        for column, values in zip(out, unpacked(data.as_buffer(), columns, size), strict=True):
            column[begin:end] = values
    return out


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with a bounded number of rows and, but for single long texts, of bytes."""
    sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64)
    begin = 0
    while begin < batch.num_rows:
        n = max(1, int(np.searchsorted(np.cumsum(sizes[begin:begin + PART_ROWS]), PART_BYTES, "right")))
        yield batch.slice(begin, n)
        begin += n


def word_runs(texts: DataFrame, buckets: Broadcast) -> DataFrame:
    """Each token with the two before it, packed by bucket and part of the input.

    Only the middle word keeps its whole id. If `texts` has a column `who`, each token has its value too.
    """
    known = "who" in texts.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            hashes, sizes = coded(part.column("text"))
            ids = buckets.value.ids(hashes)
            text, at = token_places(sizes)
            bucket = buckets.value.deal(ids[at - 2], ids[at - 1])
            # Equal middle words together take less room.
            low, high = len(at).bit_length(), buckets.value.number.bit_length()
            order = bucket.view(np.uint64) << np.uint64(64 - high)
            order += hashes[at - 1] >> np.uint64(high + low) << np.uint64(low)
            order += np.arange(len(at), dtype=np.uint64)
            del hashes, at, bucket
            order.sort()
            bucket = (order >> np.uint64(64 - high)).view(np.int64)
            cuts = np.array([0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)])
            bucket = bucket[cuts[:-1]]
            order = (order & np.uint64((1 << low) - 1)).view(np.int64)
            text = text[order]
            at, short = order + 2 * (text + 1), run_ids(ids)
            columns, first = [short[at - 2], ids[at - 1], short[at]], 0
            if known:
                who = part.column("who").to_numpy()
                first = int(who.min()) & ~1
                columns.append((who - first)[text])
            del ids, short, order, text, at
            data = [packed(*(c[begin:end] for c in columns)) for begin, end in itertools.pairwise(cuts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.astype(np.int32)), pa.array(np.full(len(data), first)), pa.array(np.diff(cuts)),
                 pa.array(data, pa.binary())], ["bucket", "part", "size", "data"])

    return texts.select("text", *["who"] * known).mapInArrow(deal, "bucket int, part long, size long, data binary")


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each 64-bit value among the distinct ones, as they appear, and the first place of each of them."""
    size = len(keys)
    low = np.uint64((1 << size.bit_length()) - 1)
    keys = keys.view(np.uint64) * np.uint64(BASE)
    # The upper bits of each value with its place below them: plain numbers are sorted fastest.
    order = keys & ~low
    order |= np.arange(size, dtype=np.uint64)
    order.sort()
    order &= low
    found = keys[order.view(np.int64)]
    change = found[1:] ^ found[:-1]
    if ((change > 0) & (change <= low)).any():  # different values with the same upper bits
        order = np.argsort(keys, kind="stable")
        found = keys[order]
        change = found[1:] ^ found[:-1]
    del keys, found
    order, begins = order.view(np.int64), np.flatnonzero(np.append(size > 0, change > 0))
    del change
    first = np.zeros(size, bool)
    first[order[begins]] = True
    number = np.cumsum(first, dtype=np.int32)
    number -= 1
    number[order] = np.repeat(number[order[begins]], np.diff(np.append(begins, size)))
    return number, np.flatnonzero(first)


class Restaurants:
    """All restaurants of one bucket: for contexts of two words, and for the last of them alone."""

    def __init__(self, first: np.ndarray, second: np.ndarray, third: np.ndarray, count: np.ndarray | None = None):
        a, b, c = (x.view(np.uint64) for x in (first, second, third))
        context = mix(mix(b) + ~a)
        self.run, place = numbered(mix(context) + c)
        self.customers = np.bincount(self.run, count, len(place)).astype(np.int64)
        self.pair, pair_place = numbered(mix(mix(b[place]) + c[place]))
        self.context = numbered(context[place])[0]
        self.word = third[place][pair_place]
        self.before = numbered(second[place][pair_place])[0]

    def seat(self, p: np.ndarray, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Seat all customers in several sweeps, given the probability of each pair's word without context.

        Gives, after each sweep, the tables of each pair and of each run, and the probability of each pair.
        """
        rng = np.random.default_rng(seed)
        # A lone customer always has one table, so only the others are drawn.
        many = np.flatnonzero(self.customers > 1)
        their_pair, their_context, they = self.pair[many], self.context[many], self.customers[many]
        tables = np.minimum(self.customers, 1)
        by_pair, by_context = np.bincount(self.pair, tables), np.bincount(self.context, tables)
        pair_tables, more = np.minimum(by_pair, 1), np.zeros(len(many))
        for _ in range(WORD_SWEEPS):
            customers = (by_pair + np.bincount(their_pair, more, len(by_pair))).astype(np.int64)
            weight = free(np.bincount(self.before, pair_tables))[self.before] * p
            pair_tables = seat(customers, weight, rng, CONTEXT_DISCOUNT)
            shorter = customers - CONTEXT_DISCOUNT * pair_tables + free(np.bincount(self.before, pair_tables))[self.before] * p
            shorter /= (STRENGTH + np.bincount(self.before, customers))[self.before]
            left = free(by_context + np.bincount(their_context, more, len(by_context)))
            tables[many] = seat(they, left[their_context] * shorter[their_pair], rng, CONTEXT_DISCOUNT)
            more = tables[many] - 1
            yield pair_tables, tables, shorter

    def ordered(self, p: np.ndarray) -> np.ndarray:
        """The tables of each pair after the last sweep."""
        for tables, _, _ in self.seat(p, 1):
            pass
        return tables

    def chances(self, p: np.ndarray) -> np.ndarray:
        """The probability of each run, averaged over the last sweeps."""
        own, size = 0.0, STRENGTH + np.bincount(self.context, self.customers)
        for sweep, (_, tables, shorter) in enumerate(self.seat(p, 2)):
            if sweep >= WORD_SWEEPS - KEPT_WORD_SWEEPS:
                left = free(np.bincount(self.context, tables))
                own = own + self.customers - CONTEXT_DISCOUNT * tables + left[self.context] * shorter[self.pair]
        return own / size[self.context] / KEPT_WORD_SWEEPS


def free(tables: np.ndarray) -> np.ndarray:
    """Mass that restaurants whose context has words leave to the shorter context."""
    return STRENGTH + CONTEXT_DISCOUNT * tables


def root_customers(texts: DataFrame, buckets: Broadcast, shares: Broadcast, rare: float) -> DataFrame:
    """(bucket, id, customers): tables that the restaurants of each bucket order from that without context."""

    def ordered(table: pa.Table) -> pa.Table:
        found = Restaurants(*all_unpacked(table, 3))
        p = np.where(found.word >= 0, shares.value[np.maximum(found.word, 0)], rare)
        tables = found.ordered(p)
        word, place = numbered(found.word)
        return pa.table({"bucket": pa.array(np.full(len(place), table["bucket"][0].as_py(), np.int32)),
                         "id": found.word[place], "customers": np.bincount(word, tables).astype(np.int64)})

    return word_runs(texts, buckets).select("bucket", "size", "data").groupBy("bucket") \
        .applyInArrow(ordered, "bucket int, id long, customers long")


@dataclass
class LanguageModel:
    """`words` has (id, n, score) for every word of the training texts.

    `score` is the log10 probability of the word without context, and `ranked` has n and score of
    the words with a rank. `rare` has (bucket, id, n, score) for words without a rank: once where
    they are middle words, and with n = 0 where restaurants of a bucket need their probability.
    """

    words: DataFrame
    ranked: tuple[np.ndarray, np.ndarray]
    rare: DataFrame
    texts: DataFrame
    buckets: Broadcast
    tokens: int
    types: int
    left: float   # probability of the unknown word without context

    def base(self, n):
        """log10 of the smoothed share of a word seen n times, as a plain comparison."""
        return F.log10((n + 1) / F.lit(float(self.tokens + self.types + 1)))

    def scored(self) -> DataFrame:
        """(id, n, base, score) with the log10 probability of each word without context."""
        return self.words.select("id", "n", self.base(F.col("n")).alias("base"), "score")

    def unknown(self) -> float:
        """log10 probability of the unknown word."""
        return math.log10(self.left)


def train(texts: DataFrame) -> LanguageModel:
    counts = materialize(word_counts(texts))
    # How many words are seen how often: few rows, as large counts are rare.
    seen = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    often, words = seen["n"].to_numpy(), seen["count"].to_numpy()
    n, types = int((often * words).sum()), int(words.sum())
    least = int(often[:1 + np.searchsorted(np.cumsum(words), FREQUENT)].min(initial=n))  # of the most frequent words

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            if words:
                code, many = np.unique(letter_codes(words)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(many)], ["code", "n"])

    # At most 64^4 runs of four letter classes exist, however many words there are.
    letters = counts.select("word").mapInArrow(runs, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")) \
        .toArrow()
    spelling = Spelling.fit(letters["code"].to_numpy(), letters["n"].to_numpy())
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(spelling)
    frequent = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    often = frequent["n"].to_numpy().astype(np.int64)
    buckets = context.broadcast(Buckets.of(word_hashes(frequent["word"].combine_chunks()), often, n))
    # The first seating takes plain shares, and one share for all words without a rank.
    shares = context.broadcast(np.append(often, 0) / max(1, n))
    asked = materialize(root_customers(texts, buckets, shares, (n - often.sum()) / max(1, types - len(often)) / max(1, n)))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = buckets.value.ids(word_hashes(batch.column("word")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(buckets.value.deal(ids, ids).astype(np.int32)), batch.column("n"),
                 pa.array(10.0 ** shared.value.score(batch.column("word").to_pylist()))], ["id", "bucket", "n", "spelled"])

    words = counts.mapInArrow(spelled, "id long, bucket int, n long, spelled double").withColumn("run_id", run_id("id"))
    words = materialize(words.join(
        asked.groupBy(F.col("id").alias("run_id")).agg(F.sum("customers").alias("customers")), "run_id").drop("run_id"))
    sums = words.agg(F.sum("customers"), F.sum("spelled")).first()
    size, seen, tables = STRENGTH + (sums[0] or 0), sums[1] or 0.0, types
    for sweep in range(WORD_SWEEPS):
        left = STRENGTH + DISCOUNT * tables
        tables = root_tables(words, left, sweep).agg(F.sum("tables")).first()[0] or 0
    # Tables were drawn with the mass left by those before; the same draw is repeated here.
    own = F.col("customers") - DISCOUNT * F.col("tables")
    words = root_tables(words, left, sweep)
    left = STRENGTH + DISCOUNT * tables
    words = words.select("id", "bucket", "n", F.log10((own + left * F.col("spelled")) / size).alias("score"))
    ranked = words.where("id >= 0").toArrow().sort_by("id")
    others = words.where("id < 0")
    rare = asked.where("id < 0").select("bucket", "id").join(
        others.select(run_id("id").alias("id"), F.lit(0).cast("long").alias("n"), "score"), "id").unionByName(others)
    return LanguageModel(words, (ranked["n"].to_numpy(), ranked["score"].to_numpy()), rare, texts, buckets, n, types,
                         left / size * max(1e-9, 1 - seen))


def run_id(name: str) -> Column:
    """The same as `run_ids`, of a column."""
    return F.when(F.col(name) < 0, F.shiftright(name, 14)).otherwise(F.col(name))


def root_tables(words: DataFrame, left: float, sweep: int) -> DataFrame:
    """Add the sampled `tables` of each word in the restaurant without context."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            customers, spelled = (batch.column(c).to_numpy() for c in ("customers", "spelled"))
            rng = np.random.default_rng([sweep, batch.num_rows, int(customers.sum())])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(seat(customers, left * spelled, rng))],
                                             [*batch.schema.names, "tables"])

    return words.select("id", "bucket", "n", "customers", "spelled").mapInArrow(
        sample, "id long, bucket int, n long, customers long, spelled double, tables long")


def found_in(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Where each id stands in `keys`, -1 if nowhere."""
    return pc.index_in(pa.array(ids), value_set=pa.array(keys)).fill_null(-1).to_numpy()


def context_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """(row, n_known, base_score, score): what the words before each token add to the log10 probability of a text.

    Words without a rank are looked up here too, where they are the middle word, and counted in all three.
    `texts` has (who, text); `who` is twice the row, plus 1 if the text is one the model learns
    from, and -1 for one that it learns from without a score.
    """
    shared = texts.sparkSession.sparkContext.broadcast(np.append(10.0 ** model.ranked[1], 1))
    unknown, smoothed = model.unknown(), model.tokens + model.types + 1

    def gains(runs: pa.Table, rare: pa.Table) -> pa.Table:
        out = []
        if runs.num_rows:
            first, second, third, who = all_unpacked(runs, 4)
            found = Restaurants(first, second, third, who & 1)
            del first, third
            ids, n, score = (rare[c].to_numpy() for c in ("id", "n", "score"))
            # Where a word was never seen after the one before, its own probability cancels out.
            p = np.where(found.word >= 0, shared.value[np.maximum(found.word, 0)], 1e-9)
            others = np.flatnonzero(found.word < 0)
            at = found_in(ids[n == 0], found.word[others])
            p[others[at >= 0]] = 10.0 ** score[n == 0][at[at >= 0]]
            gain = np.log10(found.chances(p) / p[found.pair])[found.run]
            del found, p
            other = np.flatnonzero(second < 0)
            at = found_in(ids[n > 0], second[other])
            times, own = np.append(n[n > 0], 0)[at], np.append(score[n > 0], unknown)[at]
            gain[other] += own
            end = 0
            for part, size in zip(runs["part"].to_pylist(), runs["size"].to_pylist(), strict=True):
                rows, begin, end = who[end:end + size] >> 1, end, end + size
                number, place = numbered(rows)
                sums = np.bincount(number, gain[begin:end]).astype(np.float32)
                scored = rows[place] + part // 2 >= 0
                texts, sums = rows[place][scored], sums[scored]
                if len(texts):
                    here = slice(*np.searchsorted(other, [begin, end]))
                    words = rows[other[here] - begin], times[here]
                    words = [x[words[0] + part // 2 >= 0] for x in words]
                    out.append((part, len(texts), packed(texts, sums.view(np.int32).astype(np.int64)),
                                len(words[0]), packed(*words)))
        kinds = {"part": pa.int64(), "size": pa.int64(), "data": pa.binary(), "words": pa.int64(), "counts": pa.binary()}
        return pa.table([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds.values())], [*kinds])

    def summed(table: pa.Table) -> pa.Table:
        rows, sums = all_unpacked(table, 2)
        number, place = numbered(rows)
        sums = np.bincount(number, sums.astype(np.int32).view(np.float32))
        texts, times = all_unpacked(table.select(["words", "counts"]).rename_columns(["size", "data"]), 2)
        texts = found_in(rows[place], texts)
        return pa.table({"row": rows[place] + table["part"][0].as_py() // 2,
                         "n_known": np.bincount(texts[times > 0], minlength=len(place)),
                         "base_score": np.bincount(texts, np.log10((times + 1) / smoothed), len(place)).astype(float), "score": sums})

    return word_runs(texts, model.buckets).groupBy("bucket").cogroup(model.rare.groupBy("bucket")) \
        .applyInArrow(gains, "part long, size long, data binary, words long, counts binary") \
        .groupBy("part").applyInArrow(summed, "row long, n_known long, base_score double, score double")


def score_texts(docs: DataFrame, model: LanguageModel, learned: Column | None = None) -> DataFrame:
    """n_tokens, n_known, base_score and score for each row (row, doc_id, text).

    If the texts that the model learns from are all among them, `learned` tells which they are.
    """
    who = F.col("row") * 2
    if learned is None:
        runs = docs.select(who.alias("who"), "text").union(model.texts.select(F.lit(-1).cast("long"), "text"))
    else:
        runs = docs.select((who + learned.cast("long")).alias("who"), "text")
    buckets, (n, score) = model.buckets, model.ranked
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.append(np.log10((n + 1) / (model.tokens + model.types + 1)), 0), np.append(score, 0)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the words with a rank add to each text."""
        for part in (p for batch in batches for p in parts(batch)):
            hashes, sizes = coded(part.column("text"))
            text, at = token_places(sizes)
            ids = np.maximum(buckets.value.ids(hashes[at]), -1)
            yield pa.RecordBatch.from_arrays([
                part.column("row"), part.column("doc_id"), pa.array(sizes),
                pa.array(np.bincount(text[ids >= 0], minlength=part.num_rows)),
                *(pa.array(np.bincount(text, x[ids], part.num_rows)) for x in shared.value)],
                ["row", "doc_id", "n_tokens", "n_known", "base_score", "score"])

    looked = docs.mapInArrow(look_up, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double")
    every = looked.unionByName(materialize(context_scores(runs, model)), allowMissingColumns=True)
    return every.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *[
        F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document's text is under a model of the documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    held_out = hashed_share(F.col("doc_id"), FOLDS) == HELD_OUT
    with shuffles_released(spark):
        model = train(docs.where(~held_out))
        scored = score_texts(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), model, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
