"""Texts that are unusually long, without spaces or full of special strings, and the whole pipeline.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from procura.llm import packing, quality, sharding


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulrnst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("text", ["a<|endoftext|>b <|endoftext|>", " " * 1_200_000 + "x", "x" + "\n" * 1_200_000, "a  \n\t b" * 999,
                                  "é中　文  x" * 50, None, "<|endoftext|"])
def test_token_ids_are_those_of_the_tokenizer(spark, text):
    ids = Tokenizer.from_file(packing.default_vocabulary()).encode(text or "", add_special_tokens=False).ids + [0]
    rows = packing.pieces(documents(spark, [text]), packing.default_vocabulary()).orderBy("piece").collect()
    assert [(r.start, r.length, r.ids_crc32) for r in rows] == [
        (r.start, r.length, zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())) for r in rows]
    assert rows[-1].start + rows[-1].length == len(ids)


def test_clean_texts_without_spaces_are_kept(spark):
    rng = random.Random(8)
    scripts = {"Chinese": (range(0x4E00, 0x5200), "，。"), "Japanese": ([*range(0x3042, 0x3090), *range(0x4E00, 0x4F00)], "、。"),
               "Thai": (range(0x0E01, 0x0E2F), "  ")}
    texts = ["".join("".join(map(chr, rng.choices(letters, k=rng.randint(5, 20)))) + rng.choice(marks) for _ in range(60))
             for letters, marks in scripts.values()]
    junk = ["字" * 900, "".join(map(chr, range(0x4E00, 0x4E05))) * 200, "字"]
    kept = quality.keep_good(documents(spark, texts + junk)).orderBy("doc_id").collect()
    assert [r.doc_id for r in kept] == [0, 1, 2] and [r.text for r in kept] == texts


def test_shards_of_documents(spark, tmp_path):
    texts = [prose(i, i % 40) or None for i in range(500)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharding.document_shards(spark, str(tmp_path), shards=3).collect()
    assert sorted(r.doc_id for r in rows) == list(range(500))
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data)) and r.grown_shard in (r.shard, 3)
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_pipeline_applies_every_stage(spark, tmp_path):
    item = prose(500, 30)
    texts = [prose(i, 150) for i in range(20)]
    texts += [texts[3], texts[4] + " end", f"{prose(600)} {item} {prose(601)}", "!!! ### " * 40, None]
    mail = f"{prose(700)} write to a.b@example.com {prose(701)}"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate([*texts, mail])],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept & {3, 20}) == len(kept & {4, 21}) == 1
    assert kept - {3, 4, 20, 21} == {*range(20), 25} - {3, 4}
    masked = mail.replace("a.b@example.com", "<email>")
    ids = Tokenizer.from_file(packing.default_vocabulary()).encode(masked, add_special_tokens=False).ids
    assert [r.length for r in rows if r.doc_id == 25] == [len(ids) + 1]
