"""Packing tokenised documents into sequences of a fixed number of tokens.

Every document is tokenised whole and ends with one separator token. Only a
document longer than a sequence is cut: into full sequences, after a first piece
that holds the rest. Pieces are then packed by minimum bin slack: for each
sequence, a subset-sum search over the lengths still available finds the fullest
feasible combination, which is taken out before the next one is sought.

The search sees only how many pieces there are of each length, at most as many
numbers as a sequence has tokens, whatever the size of the corpus. A combination
is used as often as its lengths allow, so the plan stays small too. Spark numbers
the pieces of each length and looks up the sequence and offset of each.

Defined results: a null or empty text is one piece that holds only the separator.
Repeated rows and rows with null ids are packed like any other.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from procura.llm.frames import materialize, read_table
from procura.llm.numbering import numbered

CAPACITY = 2048
SEPARATOR = 0
LONG_BLANKS = 10_000
MANY_BLANKS = re.compile(rf"(?<!\s)\s{{{LONG_BLANKS}}}")
# How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class Encoder:
    """The tokenizer of a file, and a faster one that gives the same ids for all but unusual texts."""

    tokenizer: Tokenizer
    fast: tiktoken.Encoding
    added: tuple[str, ...]

    def ids(self, text: str) -> list[int]:
        if any(token in text for token in self.added) or (len(text) >= LONG_BLANKS and MANY_BLANKS.search(text)):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """The byte-level BPE of a tokenizer JSON file whose ids follow the order of its merges.

    Unusual are texts with a token that was added to the vocabulary, which stays whole, and very long runs of white
    space, for which the faster one lacks the memory. Such files write each byte as a printable character: itself where it is
    printable, else the next free code point from 256 upwards.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return Encoder(Tokenizer.from_file(vocabulary),
                   tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}),
                   tuple(sorted(special)))


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of a document's pieces: the rest first, then full ones."""
    rest = tokens % capacity
    return ([rest] if rest else []) + [capacity] * (tokens // capacity)


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise (doc_id, text) and cut what is too long: one row for each piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column("text")):
                ids = bpe.ids(text.as_py() or "")
                ids.append(SEPARATOR)
                data = np.array(ids, "<u4")
                start = 0
                for piece, length in enumerate(piece_lengths(len(ids), capacity)):
                    rows.append((at, piece, start, length, zlib.crc32(data[start:start + length].tobytes())))
                    start += length
            at, piece, start, length, crc = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill `room` best.

    Bit i of a whole number says that total i can be reached. Adding a piece
    shifts the number, and the steps are kept to read the choice back.
    """
    reach, steps = 1, []
    inside = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((reach, length, take))
            reach |= (reach << (length * take)) & inside
            left -= take
            take *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences to fill with each.

    The longest piece left is always in the next combination, since it is the
    hardest to place later.
    """
    left, out = {k: v for k, v in counts.items() if v}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[x] // n for x, n in chosen.items())
        for x, n in chosen.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
        out.append((chosen, times))
    return out


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to stored pieces with a `length` and a stored `part`."""
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    ranges, used, sequence = [], dict.fromkeys(counts, 0), 0
    for chosen, times in plan(counts, capacity):
        offset = 0
        for length, n in chosen.items():
            ranges.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    places = cut.sparkSession.createDataFrame(
        ranges, "size long, low long, high long, each long, first long, base long")
    # `places` has a few entries for each possible length, so it is small for any corpus.
    nth = numbered(cut, ["length"], ["doc_id", "piece", "ids_crc32"], "nth")
    at = F.col("nth") - F.col("low")
    return nth.join(F.broadcast(places), (F.col("length") == F.col("size")) & (F.col("nth") >= F.col("low"))
                    & (F.col("nth") < F.col("high"))) \
        .withColumn("sequence_id", F.col("first") + F.floor(at / F.col("each"))) \
        .withColumn("offset", F.col("base") + at % F.col("each") * F.col("length")) \
        .drop("size", "low", "high", "each", "first", "base", "nth", "part")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack the documents of any frame with `doc_id` and `text`; one row for each piece."""
    cut = pieces(docs, vocabulary or default_vocabulary(), capacity)
    return pack(materialize(cut.withColumn("part", F.spark_partition_id())), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and offset of every document's pieces, ready for a training loader."""
    return pack_documents(read_table(spark, folder, "documents"))
