"""The corpus operators on small invented texts, against brute force or hand-made expectations.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import subprocess
import sys
import tracemalloc
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from procura.llm import (decontamination, language_model, licenses, near_duplicates, packing, quality,
                         repeats, sharding, toxicity)
from procura.llm.graph import components
from procura.llm.words import BASE, hashed_words, shingles

SCHEMA = "doc_id long, text string, words string, row string, id long"  # extra columns clash on purpose


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulrnst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "w", "r", 5) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty texts, blanks, repeated rows, a row without an id and one very long text."""
    texts = [None, "", " \n\t", prose(1), prose(1), "é" * 3, prose(2, 30_000)]
    repeated = spark.createDataFrame([(3, prose(1), "w", "r", 5), (None, prose(3), None, None, None),
                                      (None, None, None, None, None)], SCHEMA)
    return documents(spark, texts).union(repeated)


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 60))) + "\nab | #x\n\nab | #x" for _ in range(40)]
    rows = quality.with_measures(quality.hold_row(documents(spark, texts))).select("row.text", "m").collect()
    for text, m in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        count = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if count[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (m.n_words, m.n_repeat_words, m.n_dup_lines) == (len(words), len(covered), 1)


def test_quality_keeps_scripts_without_small_letters(spark):
    rng = random.Random(6)
    scripts = ["ابتدرسلمن", "אבגדהלמנ", ["का", "मि", "ल", "ने", "सु"], "가나다라마바사"]  # made-up words
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(60)) for letters in scripts]
    assert quality.keep_good(documents(spark, texts)).count() == len(texts)


def test_near_duplicates_by_group(spark):
    base = prose(7, 200).split()
    near = base[:100] + ["changed"] + base[101:]
    classes = near_duplicates.near_duplicate_classes(documents(
        spark, [" ".join(base), prose(8), " ".join(near), " ".join(base), None, ""]).selectExpr("doc_id AS id", "text"))
    assert {r.id: r.class_id for r in classes.collect()} == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 4}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40)], "a long, b long")
    got = {r["node"]: r["class"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(21)}, 40: 40, 50: 40}


def test_benchmark_item_is_found_in_any_case(spark):
    item = prose(11, 40)
    docs = documents(spark, [prose(12), prose(13) + ", " + item.upper() + ". " + prose(14), None])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "two words")], "item_id int, text string")
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [0, 2]


def test_suffix_order_and_repeats(spark):
    rng = random.Random(5)
    for _ in range(100):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 40)))
        assert repeats.suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])
    shared = prose(21, 40)
    texts = [prose(22) + shared, "é" + shared + prose(23), shared * 2]
    seen, expected = set(), []
    for text in texts:
        data, gone = text.encode(), set()
        for i in range(len(data) - 99):
            gone |= set(range(i, i + 100)) if data[i:i + 100] in seen else set()
            seen.add(data[i:i + 100])
        expected.append(bytes(b for i, b in enumerate(data) if i not in gone))
    rows = repeats.without_repeats(documents(spark, texts).selectExpr("doc_id AS id", "text")).orderBy("id").collect()
    assert [bytes(r.kept) for r in rows] == expected


def test_anchor_with_many_pieces_gives_the_same_ranges(spark, monkeypatch):
    passage = prose(70)[:150]
    docs = documents(spark, [f"{prose(80 + i)[:200]}{passage}{prose(90 + i)[:200]}" for i in range(6)]) \
        .selectExpr("doc_id AS id", "text")
    expected = sorted(map(tuple, repeats.without_repeats(docs).collect()))
    monkeypatch.setattr(repeats, "MOST_PIECES", 1)
    assert sorted(map(tuple, repeats.without_repeats(docs).collect())) == expected
    assert sum(row[2] > 0 for row in expected) == 5


def test_rows_that_repeat_an_id_are_one_document(spark):
    docs = documents(spark, [prose(60)]).selectExpr("doc_id AS id", "text")
    assert [r.n_removed for r in repeats.without_repeats(docs.union(docs)).collect()] == [0, 0]


def test_packing_round_trip(spark):
    texts = [prose(i, 5 + 37 * i) for i in range(60)]
    rows = packing.pack_documents(documents(spark, texts), capacity=256).collect()
    filled = Counter()
    for r in rows:
        filled[r.sequence_id] += r.length
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    assert max(filled.values()) <= 256 and len(filled) <= -(-sum(filled.values()) // 256) + 1
    assert all(a[0] != b[0] or a[1] + a[2] == b[1] for a, b in zip(places, places[1:]))


def test_slot_map_moves_slots_only_to_the_new_shard():
    old = sharding.first_map(8)
    new = sharding.grow(old)
    assert {b for a, b in zip(old.shard, new.shard) if a != b} == {8}
    held = Counter(new.shard)
    assert max(held.values()) - min(held.values()) <= 1
    load = {slot: 1 + slot % 50 for slot in range(sharding.SLOTS)}
    even = Counter()
    for slot, shard in enumerate(sharding.rebalance(old, load).shard):
        even[shard] += load[slot]
    assert max(even.values()) <= 1.02 * min(even.values()) + 50


def test_licence_notice_with_a_missing_word(spark):
    docs = documents(spark, ["x\nLicensed under Apache License version 2.0", "All  rights, reserved", "the license"])
    rows = {r.doc_id: (r.n_base, r.first_word, r.labels) for r in licenses.license_notices(docs).collect()}
    assert rows == {0: (0, None, "apache"), 1: (1, 0, "reserved"), 2: (0, None, "")}


def test_licence_notice_wrapped_over_lines(spark):
    notice = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided"
    docs = documents(spark, [notice, notice.replace("\n", "\n" + "x\n" * 9)])
    rows = {r.doc_id: r.labels for r in licenses.license_notices(docs).collect()}
    assert rows == {0: "bsd", 1: ""}


def test_short_licence_statements_and_full_notices(spark):
    full = {label: text for label, _, text in licenses.FULL_NOTICES}
    texts = {"Released under the MIT License.": "mit", "available under the terms of the\nBSD 3-Clause licence": "bsd",
             "She studied at MIT under a license": "", full["mit"].replace("Permission is hereby granted", ""): "mit",
             full["cc-by-nc"].split("To view")[1]: "", full["mpl"]: "mpl"}
    rows = {r.doc_id: r.labels for r in licenses.license_notices(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == list(texts.values())


def test_misspelled_terms_match():
    matcher = toxicity.Matcher.of([toxicity.Term("blorfy", True), toxicity.Term("zann", False)])
    data = {"blorfy": 2, "blorfi": 1, "blrfy": 1, "bloorfy": 1, "blarfi": 0, "blorfyer": 0, "zannish": 2, "zan": 0,
            "blürfy": 1, "xlorfy": 1, "lorfy": 1, "xblorfy": 1, "xlürfy": 0}
    for word, expected in data.items():
        letters = np.array([ord(c) for c in word])
        assert matcher.match(letters, np.array([0]), np.array([len(word)]))[0] == expected


def test_a_large_lexicon_is_used_whole():
    terms = list(dict.fromkeys(prose(7, 3000).split()))[:1000]  # made up for the test
    matcher = toxicity.Matcher.of([toxicity.Term(term, True) for term in terms])
    letters = np.array([ord(c) for c in "".join(terms)])
    ends = np.cumsum([len(term) for term in terms])
    assert len(terms) == 1000 and set(matcher.match(letters, ends - [len(term) for term in terms], ends)) == {2}


def test_misspelled_words_match_beside_a_stem(spark):
    forms = ["blorfy", "blorfyer", "blorfyish", "blorfyness", "blorfying"]  # made up for the test
    texts = [(f"{form} {prose(i, 5)}", 1) for i in range(6) for form in forms] + [(prose(50 + i), 0) for i in range(6)]
    terms = toxicity.learn_terms(spark.createDataFrame(texts, "text string, toxic int"))
    assert any("blorfy".startswith(t.text) for t in terms if not t.whole)
    word = np.frombuffer(b"blxrfy", np.uint8)
    assert toxicity.Matcher.of(terms).match(word, np.array([0]), np.array([6]))[0] == 1


def test_language_model_prefers_known_prose(spark):
    docs = documents(spark, [prose(i) for i in range(30)])
    model = language_model.train(docs)
    rows = language_model.score_texts(documents(spark, [prose(3), prose(99)]).selectExpr(
        "doc_id AS row", "doc_id", "text"), model).orderBy("row").collect()
    assert rows[0].n_known == rows[0].n_tokens == 121 and rows[0].score < 0
    total = model.scored().selectExpr("sum(pow(10, score))").first()[0] + 10 ** model.unknown()
    assert total == pytest.approx(1, abs=1e-6)


def test_language_model_knows_the_order_of_words(spark):
    docs = documents(spark, [prose(i) for i in range(10)] * 2)
    words = prose(3).split()
    mixed = random.Random(1).sample(words, len(words))
    rows = language_model.score_texts(documents(spark, [" ".join(words), " ".join(mixed)]).selectExpr(
        "doc_id AS row", "doc_id", "text"), language_model.train(docs)).orderBy("row").collect()
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score > rows[1].score + 50


def test_language_model_probabilities_of_all_texts_add_up(spark):
    model = language_model.train(documents(spark, ["", "a", "", "a a", "", "a", ""]))
    texts = [" ".join(words) for n in range(9) for words in itertools.product(["a", "unseen"], repeat=n)]
    rows = language_model.score_texts(documents(spark, texts).selectExpr("doc_id AS row", "doc_id", "text"), model)
    assert 0.97 < sum(10 ** r.score for r in rows.collect()) < 1 + 1e-6  # the rest are longer texts


def test_word_hashes_ignore_case_and_marks():
    a, b = (next(iter(hashed_words(pa.array([t])))) for t in ("Éa, b-C d e f", "éa b c D. e F"))
    assert list(shingles(a)[0]) == list(shingles(b)[0]) and len(a.hashes) == 6


def test_runs_of_words_take_few_bytes_and_share_buckets(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET", 400)
    texts = [" ".join(f"the {w}" for w in prose(i % 20).split()) for i in range(40)]
    docs = documents(spark, texts).coalesce(1)
    model = language_model.train(docs)
    runs = language_model.word_runs(docs.selectExpr("doc_id * 2 AS who", "text"), model.buckets).toArrow()
    assert sum(runs["size"].to_pylist()) == model.tokens == 40 * 241
    assert sum(map(len, runs["data"].to_pylist())) < 10 * model.tokens
    # Half of all tokens follow "the", and no bucket has more than a small part of them.
    assert max(Counter(dict(zip(runs["bucket"].to_pylist(), runs["size"].to_pylist()))).values()) < model.tokens / 4
    contexts = {}
    for bucket, size, data in zip(*(runs[c].to_pylist() for c in ("bucket", "size", "data"))):
        for context in set(zip(*language_model.unpacked(data, 4, size)[:2].tolist())):
            assert contexts.setdefault(context, bucket) == bucket
    rows = language_model.score_texts(docs.selectExpr("doc_id AS row", "doc_id", "text"), model).collect()
    assert len(rows) == 40 and all(r.n_known == 241 and r.base_score < r.score < 0 for r in rows)


def test_words_without_a_rank_are_counted_and_scored(spark, monkeypatch):
    texts = [prose(i % 20) for i in range(30)] + [None, "", "unseen " + prose(3), "É é\x0bÉ"]
    docs = documents(spark, texts)
    learned = "doc_id < 30"
    words = [(t or "").translate({c: c + 32 for c in range(65, 91)}).split() + [""] for t in texts]
    count = Counter(w for every in words[:30] for w in every)
    n = sum(count.values())
    scores = []
    for frequent in (10, 100_000):
        monkeypatch.setattr(language_model, "FREQUENT", frequent)
        model = language_model.train(docs.where(learned))
        rows = language_model.score_texts(docs.selectExpr("doc_id AS row", "doc_id", "text"), model, F.expr(learned)).collect()
        rows = {r.row: r for r in rows}
        for i, every in enumerate(words):
            assert (rows[i].doc_id, rows[i].n_tokens, rows[i].n_known) == (i, len(every), sum(w in count for w in every))
            assert rows[i].base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in every))
        scores.append([rows[i].score for i in range(len(texts))])
    assert scores[0] == pytest.approx(scores[1], rel=0.1)


def test_dealing_out_many_different_words_takes_little_memory():
    class Texts:
        """Hands out the function that a task would run."""
        columns = ("text",)

        def select(self, *_):
            return self

        def mapInArrow(self, task, _):
            return task

    @dataclass
    class Shared:
        value: object

    none = np.zeros(0, np.int64)
    task = language_model.word_runs(Texts(), Shared(language_model.Buckets.of(none.view(np.uint64), none, 2_000_000)))
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(map(str, range(i, i + 1000))) for i in range(0, 2_000_000, 1000)]})
    tracemalloc.start()
    try:
        assert sum(sum(out["size"].to_pylist()) for out in task(iter([batch]))) == 2_002_000
        assert tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()


def test_seating_many_customers_takes_little_memory():
    # A process of its own, since Arrow's memory counts too and the peak of this one may be higher already.
    code = """
import resource
import numpy as np
from procura.llm.language_model import Restaurants
peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 1024
runs = np.random.default_rng(1).zipf(1.3, (3, 2_000_000)) % 1_000_000
before = peak()
found = Restaurants(*runs)
assert found.customers.sum() == 2_000_000
print(peak() - before)
"""
    run = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)},
                         capture_output=True, text=True, check=True)
    assert float(run.stdout) < 90  # MB


def test_numbers_follow_the_order_of_appearance():
    rng = np.random.default_rng(2)
    # Multiples of the inverse of BASE have equal upper bits once they are spread.
    close = (np.arange(50, dtype=np.uint64) * np.uint64(pow(BASE, -1, 1 << 64)))[rng.integers(0, 50, 1000)]
    for keys in (np.zeros(0, np.int64), np.array([7, -1, 7]), rng.integers(-300, 300, 1000), close):
        number, place = language_model.numbered(keys)
        first = list(dict.fromkeys(keys.tolist()))
        assert keys[place].tolist() == first and [first[i] for i in number] == keys.tolist()
