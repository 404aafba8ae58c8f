"""Removing byte strings that occur more than once in the corpus, by sorting suffixes.

A byte goes when it is covered by a string of 100 bytes that also starts earlier: in a
document with a smaller id, or earlier in the same one. Every string of that length has
an anchor, the run of 32 bytes inside it with the smallest hash, so equal strings meet
at equal anchors wherever they are. An anchor stands for all strings that choose it and
keeps the short piece of text they cover.

Pieces with the same anchor are compared by their sorted suffixes. The order is built
by grouping: each suffix belongs to the group of its longest Lyndon prefix, found from
the end of the text with pointers to the next smaller suffix. Groups are ordered once.
Then each suffix that is placed puts those that point to it next in their groups, so
nothing is ever ranked again. Equal strings end up as neighbours.

Equal pieces are told by their hashes before that, so thousands of copies cost no more
than one. Only anchors with several different pieces ship any text. Defined results: a null
text is empty, texts under 100 bytes keep every byte, and rows that repeat an id are
one document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.llm.frames import materialize, read_table
from procura.llm.near_duplicates import NO_ID, row_id
from procura.llm.words import CHUNK_BYTES, VALUE, _powers, mix, text_bytes

LENGTH = 100   # bytes of a string that must not repeat
ANCHOR = 32    # bytes of an anchor
SORTED_BYTES = 1 << 16    # text whose suffixes are sorted together, at least
MOST_PIECES = 20_000      # different pieces of one anchor that one task compares


def suffix_order(text: bytes) -> list[int]:
    """The starts of all suffixes of `text` in lexicographic order."""
    n = len(text)
    words = [b""] * n                # the longest Lyndon prefix of each suffix
    smaller = [n] * n                # where the next smaller suffix starts
    first, following = [-1] * (n + 1), [-1] * n    # chains of the suffixes that point to one place
    for i in range(n - 1, -1, -1):
        j = i + 1
        word = text[i:j]
        while j < n and word < words[j]:
            j = smaller[j]
            word = text[i:j]
        words[i], smaller[i] = word, j
        following[i], first[j] = first[j], i
    sizes, groups, place = Counter(words), {}, 0
    for word in sorted(sizes):
        groups[word] = place
        place += sizes[word]
    order = [0] * n
    for at in chain([n], order):     # `order` fills up ahead of its own reader
        i = first[at]
        while i >= 0:
            word = words[i]
            place = groups[word]
            order[place] = i
            groups[word] = place + 1
            i = following[i]
    return order


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each anchor: its text, hash and place in the text, the first and last string it stands for, and their hash."""
    none = (np.zeros(0, np.int64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64))
    if len(data) < LENGTH:
        return none
    power, inverse = _powers(max(19, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUE[data] * power[:len(data)], out=total[1:])
    grams = len(data) - ANCHOR + 1
    hashes = mix((total[ANCHOR:] - total[:-ANCHOR]) * inverse[:grams])
    # Smallest hash first, then the leftmost place.
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams, dtype=np.uint64)
    span, size = LENGTH - ANCHOR + 1, 1
    while 2 * size <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if span > size:
        low = np.minimum(low[:size - span], low[span - size:])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(low)]
    start = np.flatnonzero(np.arange(len(low)) + LENGTH <= offsets[text + 1])
    if not len(start):
        return none
    at, text = (low[start] & np.uint64(0xFFFFFFFF)).astype(np.int64), text[start]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(new[1:], len(start)) - 1
    text, at, first, last = text[new], at[new], start[new], start[last]
    covered = mix((total[last + LENGTH] - total[first]) * inverse[first])
    shape = ((at - first) * 2 * LENGTH + last - first).astype(np.uint64)
    begin = offsets[text]
    return text, hashes[at], at - begin, first - begin, last - begin, mix(covered + shape)


def _chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of texts handled together."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All anchors; `again` marks those whose surroundings stand earlier in the same batch."""
    for batch in batches:
        found = []
        ids = batch.column("id").to_numpy()
        for row, data, offsets in _chunks(batch.column("text")):
            text, key, at, first, last, covered = anchors(data, offsets)
            found.append((key.view(np.int64), covered.view(np.int64), ids[text + row],
                          *(x.astype(np.int32) for x in (at, first, last + LENGTH))))
        if found:
            columns = [np.concatenate(parts) for parts in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*columns, seen_before(*columns[:4]))],
                                             ["anchor", "hash", "id", "at", "start", "end", "again"])


def seen_before(anchor: np.ndarray, covered: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether an equal (anchor, covered) has a smaller (doc, at)."""
    order = np.lexsort((at, doc, covered, anchor))
    anchor, covered, doc, at = (x[order] for x in (anchor, covered, doc, at))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (covered[1:] != covered[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    out = np.empty(len(order), bool)
    out[order] = (doc != doc[first]) | (at != at[first])
    return out


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each anchor listed in `places`; those in `crowded` are marked."""
    for batch in batches:
        for row, data, offsets in _chunks(batch.column("text")):
            text, key, at, first, last, _ = anchors(data, offsets)

            def listed(column: str) -> np.ndarray:
                places = batch.column(column).slice(row, len(offsets) - 1)
                sizes = places.value_lengths().to_numpy()
                wanted = np.repeat(np.arange(len(sizes)), sizes) << 40 | places.flatten().to_numpy().astype(np.int64)
                return np.isin(text << 40 | at, wanted)

            keep, crowded = listed("places"), listed("crowded")
            text, key, at, first, last, crowded = (x[keep] for x in (text, key, at, first, last, crowded))
            raw, begin = data.tobytes(), offsets[text]
            piece = [raw[a:b] for a, b in zip((begin + first).tolist(), (begin + last + LENGTH).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch.column("id").take(pa.array(text + row)), pa.array(first),
                 pa.array((at - first).astype(np.int32)), pa.array(piece, pa.binary()), pa.array(crowded)],
                ["anchor", "id", "first", "lead", "piece", "crowded"])


def repeated_strings(pieces: list[bytes], earlier: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(piece, start, end) of all strings that an earlier piece has too.

    `earlier` says where each piece stands, as (id, place); its strings follow on.
    """
    # Falling order and a zero byte between pieces keep Lyndon prefixes within one piece.
    falling = sorted(range(len(pieces)), key=pieces.__getitem__, reverse=True)
    text = b"\0".join([pieces[i] for i in falling])
    sizes = np.array([len(pieces[i]) for i in falling])
    begins = np.cumsum(sizes + 1) - sizes - 1
    order = np.array(suffix_order(text), np.int64)
    owner = np.searchsorted(begins, order, "right") - 1
    at = order - begins[owner]
    whole = at + LENGTH <= sizes[owner]
    found = []
    strings = zip(order[whole].tolist(), np.array(falling)[owner[whole]].tolist(), at[whole].tolist())
    for _, same in groupby(strings, lambda s: text[s[0]:s[0] + LENGTH]):
        run = [(i, place) for _, i, place in same]
        if len(run) > 1:
            kept = min(run, key=lambda p: (earlier[p[0]][0], earlier[p[0]][1] + p[1]))
            found.extend((i, place, place + LENGTH) for i, place in run if (i, place) != kept)
    return found


def _reach(sides: list[bytes]) -> list[int]:
    """How many first bytes each of `sides` has in common with the one most like it."""
    order, reach = sorted(range(len(sides)), key=sides.__getitem__), [0] * len(sides)
    for one, other in zip(order, order[1:]):
        size = min(len(sides[one]), len(sides[other]))
        differing = int.from_bytes(sides[one][:size]) ^ int.from_bytes(sides[other][:size])
        same = size - (differing.bit_length() + 7) // 8
        reach[one], reach[other] = max(reach[one], same), max(reach[other], same)
    return reach


def shared_parts(group: list[tuple[int, int, int, bytes]]) -> dict[tuple[bytes, int], list[tuple[int, int]]]:
    """What pieces (id, first, lead, piece) of one anchor may share, and where it stands.

    Equal strings have the anchor at the same place. So a piece is cut where it differs
    from all others, to the left and to the right of the anchor, and goes if less than
    one string is left.
    """
    before = _reach([piece[:lead][::-1] for _, _, lead, piece in group])
    after = _reach([piece[lead:] for _, _, lead, piece in group])
    parts: dict[tuple[bytes, int], list[tuple[int, int]]] = {}
    for (doc, first, lead, piece), left, right in zip(group, before, after):
        if left + right >= LENGTH:
            parts.setdefault((piece[lead - left:lead + right], left), []).append((doc, first + lead - left))
    return parts


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges to remove from pieces that arrive in the order of their anchors."""
    pieces, places, ranges, size = [], [], [], 0

    def found() -> pa.RecordBatch:
        merged: list[list[int]] = []
        for i, start, end in sorted(repeated_strings(pieces, places)) if pieces else []:
            if merged and merged[-1][0] == i and start <= merged[-1][2]:
                merged[-1][2] = end
            else:
                merged.append([i, start, end])
        ranges.extend((places[i][0], places[i][1] + start, places[i][1] + end) for i, start, end in merged)
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in ranges], pa.int64()) for k in range(3)],
                                          ["id", "start", "end"])

    rows = (row for batch in batches
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "id", "first", "lead", "piece"))))
    for _, group in groupby(rows, itemgetter(0)):
        parts = shared_parts([row[1:] for row in group])
        for (part, _), spots in parts.items():
            kept = min(spots)
            ranges += [(doc, at, at + len(part)) for doc, at in spots if (doc, at) != kept]
            if len(parts) > 1:
                pieces.append(part)
                places.append(kept)
                size += len(part)
        # Equal strings share their anchor, so whole groups can be sorted together.
        if size >= SORTED_BYTES:
            yield found()
            pieces, places, ranges, size = [], [], [], 0
    yield found()


def _compare_strings(pieces: DataFrame) -> DataFrame:
    """The same ranges for anchors with too many pieces for one task: each string is a row."""
    strings = pieces.select("id", "first", "piece", F.explode(F.expr(f"sequence(0, length(piece) - {LENGTH})")).alias("s")) \
        .select("id", (F.col("first") + F.col("s")).alias("start"),
                F.expr(f"substring(piece, s + 1, {LENGTH})").alias("string"))
    kept = strings.groupBy("string").agg(F.min(F.struct("id", "start")).alias("kept"))
    return strings.join(kept, "string").where(F.struct("id", "start") != F.col("kept")) \
        .select("id", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(id, start, end) of byte ranges to remove from rows (id, text); ranges may overlap."""
    # One shuffle of anchors without text tells equal pieces, and which others need a comparison. Places that are
    # known as copies where they are read need neither, so they are spread over all tasks.
    equal = Window.partitionBy("anchor", "spread", "hash").orderBy("id", "at")
    seen = docs.mapInArrow(_anchor_rows, "anchor long, hash long, id long, at int, start int, end int, again boolean") \
        .withColumn("spread", F.when(F.col("again"), F.col("id"))).repartition("anchor", "spread") \
        .withColumn("copy", F.col("again") | (F.rank().over(equal) > 1)) \
        .withColumn("kinds", F.count_if(~F.col("copy")).over(Window.partitionBy("anchor", "spread"))) \
        .where("copy OR kinds > 1")
    seen = materialize(seen.select("id", "at", "start", "end", "copy", "kinds"))
    # Of equal pieces the earliest stays and all others go, without a look at their suffixes.
    copies = seen.where("copy").select("id", F.col("start").cast("long"), F.col("end").cast("long"))
    places = seen.where("NOT copy AND kinds > 1").groupBy("id").agg(
        F.collect_set("at").alias("places"),
        F.collect_set(F.when(F.col("kinds") > MOST_PIECES, F.col("at"))).alias("crowded"))
    pieces = materialize(docs.join(places.hint("merge"), "id").select("id", "text", "places", "crowded").mapInArrow(
        _pieces, "anchor long, id long, first long, lead int, piece binary, crowded boolean"))
    compared = pieces.where("NOT crowded").repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(_compare, "id long, start long, end long")
    return copies.union(compared).union(_compare_strings(pieces.where("crowded")))


def merged_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for each row (id, text); `kept` holds the bytes that stay."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                data, last, parts = (text.as_py() or "").encode(), 0, []
                merged = merged_ranges([(r["start"], r["end"]) for r in ranges.as_py() or []])
                for start, end in merged:
                    parts.append(data[last:start])
                    last = end
                kept.append(b"".join([*parts, data[last:]]))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                spans.append(len(merged))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)),
                 pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    ranges = repeated_ranges(docs).distinct().groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return docs.join(ranges.hint("merge"), "id", "left").select("id", "text", "ranges").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select(row_id(F.col("doc_id"), F.col("text")).alias("id"), "text")
    return without_repeats(docs).select(
        F.when(F.col("id") < NO_ID, F.col("id")).alias("doc_id"), "n_bytes", "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))

