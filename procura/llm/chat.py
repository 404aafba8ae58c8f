"""Conversations as training texts, with the parts that a model learns to write marked.

A template gives the format. The strings by which it marks turns may also occur
in what people write. There, a backslash is put before the closing bracket (one
more, if there are some already), so such text can't end its turn or open
another one, and the original is restored when the text is read back.

The turns of a conversation are sorted and streamed through the template. The
text of a very long conversation comes in several rows, `part` 0, 1, …, so
neither its length nor a very common conversation id needs much memory.

Defined results: null roles and texts count as empty. Turns without a number come
first, and turns that share one are ordered by their digests; repeated rows are
repeated turns. An empty table gives an empty one. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.templates import compile_template
from procura.llm.turns import turn_digest, turn_order

INSTRUCTION_FORMAT = """
{%- for turn in turns -%}
  {%- if turn.role == 'user' -%}
    [INST]{{ ' ' + turn.text + ' ' }}[/INST]
  {%- elif turn.role == 'assistant' -%}
    {%- generation -%}{{ turn.text }}{%- endgeneration -%}</s>
  {%- else -%}
    [ROLE]{{ turn.role }}[/ROLE]{{ turn.text }}</s>
  {%- endif -%}
{%- endfor -%}
"""

# A turn mark of the format above, or one that has been escaped.
_MARK = re.compile(r"(\[/?(?:INST|ROLE)|</s)(\\*)([]>])")
_PLAIN_MARK = re.compile(r"(\[/?(?:INST|ROLE)\]|</s>)")

BATCH_CHARS = 1_000_000
FORMATTED = "conv_id long, part int, text string, generated array<struct<start: int, end: int>>"
READ_BACK = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


def escape(text: str) -> str:
    return _MARK.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _MARK.sub(lambda m: m[1] + m[2][:-1] + m[3], text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], names: list[str], weight: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as batches that are sent once their weights add up to BATCH_CHARS."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += weight(row)
        if total >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names)


def _parts(conv_id: int, pieces: Iterator[tuple[str, bool]], part_chars: int) -> Iterator[tuple]:
    """Pieces joined to texts of about `part_chars` characters, with the places that the model writes."""
    part, texts, length, generated = 0, [], 0, []
    for text, by_model in pieces:
        if length >= part_chars:
            yield conv_id, part, "".join(texts), generated
            part, texts, length, generated = part + 1, [], 0, []
        if by_model and text:
            generated.append({"start": length, "end": length + len(text)})
        texts.append(text)
        length += len(text)
    yield conv_id, part, "".join(texts), generated


def format_conversations(conversations: DataFrame, template: str = INSTRUCTION_FORMAT,
                         part_chars: int = 1_000_000) -> DataFrame:
    """The text of each conversation, and the places in it that the model writes, in characters.

    The rows of a conversation follow one another in the order of `part`; a new one starts after `part_chars`. A
    template loops over `turns` once; each has a `role` and a `text`.
    """
    compile_template(template)  # a faulty template fails here, not in a task

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)

        def texts() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                turns = ({"role": escape(role), "text": escape(text)} for _, role, text in rows)
                yield from _parts(conv_id, write({"turns": turns}), part_chars)
        schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("generated", pa.list_(
            pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        for batch in _batches(texts(), schema.names, lambda row: len(row[2])):
            yield batch.cast(schema)

    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"), turn_digest().alias("digest")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", *turn_order("digest")) \
        .select("conv_id", "role", "text").mapInArrow(fill, FORMATTED)


def read_turns(texts: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in the parts of a conversation in the instruction format."""
    role, opened, last = "", "", ""
    for text in texts:
        for at, token in enumerate(_PLAIN_MARK.split(text)):
            if at % 2 == 0:
                last += token
                continue
            if token == "[/INST]":
                yield "user", unescape(last[1:-1])
            elif token == "[/ROLE]":
                role = unescape(last)
            elif token == "</s>":
                yield (role if opened == "[ROLE]" else "assistant"), unescape(last)
            opened = "[ROLE]" if token == "[/ROLE]" else token
            last = ""


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted texts say: turns, and the text that the model writes, as counts and digests.

    Takes the rows as `format_conversations` returns them, in its instruction format and order.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for conv_id, parts in groupby(_rows(batches), key=lambda row: row[0]):
                yield _contents(conv_id, parts)
        names = [field.split()[0] for field in READ_BACK.split(", ")]
        yield from _batches(results(), names, lambda row: 200)
    return formatted.mapInArrow(read, READ_BACK)


def _contents(conv_id: int, parts: Iterator[tuple]) -> tuple:
    turns, written = hashlib.sha256(), hashlib.sha256()
    counts = {"turns": 0, "written": 0, "all": 0}

    def texts() -> Iterator[str]:
        for _, _, text, generated in parts:
            counts["all"] += len(text)
            for span in generated:
                original = unescape(text[span["start"]:span["end"]])
                counts["written"] += len(original)
                written.update(original.encode())
            yield text
    for role, text in read_turns(texts()):
        counts["turns"] += 1
        turns.update(f"{role}\n{text}\n".encode())
    return conv_id, counts["turns"], turns.hexdigest(), counts["written"], written.hexdigest(), counts["all"]
