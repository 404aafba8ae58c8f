"""The corpus reports against plain Python versions of what they state, on one small folder.

The texts mix prose with notices, addresses, numbers and copies, all made up for the tests, and
include nulls, empty texts and blanks.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from procura.llm import decontamination, language_model, licenses, near_duplicates, quality

BLANK = "[^\x20\x09-\x0D]+"
PARTS = ["cc by", "CC-BY", "General Public\nLicense", "all rights reserved", "All rights", "a.b@example.com", "x@y", "10.0.0.255",
         "1.2.3.256", "4111 1111 1111 1111", "4111 1111 1111 1112", "+44 20 7946 0958", "+1 (2)", "# | <b>", "\n\n", "\nab ab\nab ab\n",
         "naïve", "İstanbul", " ", "字字字", "a b c d e f a b c d e f", "😀"]


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("aeiorst") for _ in range(rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def items() -> dict[int, str]:
    rng = random.Random(2)
    return {i: " ".join(prose(rng, 12 + i)) for i in range(6)}


@pytest.fixture(scope="module")
def texts(items) -> dict[int, str | None]:
    rng = random.Random(1)
    out: list[str | None] = [None, "", " \n\t "]
    for i in range(90):
        words = prose(rng, rng.randint(0, 60))
        for part in rng.sample(PARTS, rng.randint(0, 5)):
            words.insert(rng.randint(0, len(words)), part)
        if i % 9 == 0:
            item = items[i // 9 % 6].split()
            item[rng.randrange(len(item))] += "x" * (i % 2)  # some with one word changed
            words += item + prose(rng, 5)
        out.append(" ".join(words))
    for text in out[10:30]:  # copies with no, one or several words changed
        words = text.split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "other"
        out.append(" ".join(words))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def folder(spark, texts, items, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def small(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingle_counts(text: str | None) -> Counter:
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return windows(words)


def windows(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_licence_phrases(spark, folder, texts):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    rows = {r.doc_id: r for r in licenses.document_licenses(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for key, text in texts.items():
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(text))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts, labels, r = [i for i, _ in places], {label for _, label in places}, rows[key]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_quality_measures(spark, folder, texts):
    rows = {r.doc_id: r for r in quality.document_quality(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for key, text in texts.items():
        words, r = re.findall(BLANK, text or ""), rows[key]
        lines = [line for line in (text or "").split("\n") if re.search(BLANK, line)]
        count = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = len({i + k for i in range(len(words) - 4) if count[tuple(words[i:i + 5])] > 1 for k in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r.kept)


def test_word_counts_and_plain_score(spark, folder, texts):
    held_out = {key: zlib.crc32(str(key).encode()) % 7 == 2 for key in texts}
    tokens = {key: [*re.findall(BLANK, small(text)), ""] for key, text in texts.items()}
    count = Counter(t for key, every in tokens.items() if not held_out[key] for t in every)
    total = sum(count.values())
    rows = {r.doc_id: r for r in language_model.document_likelihood(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for key, every in tokens.items():
        r = rows[key]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[key], len(every), sum(t in count for t in every), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in every))
        assert r.score < 0


def test_benchmark_items_in_all_windows(spark, folder, texts, items):
    expected = set()
    for key, text in texts.items():
        words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        for item, wanted in items.items():
            size, own = len(wanted.split()), windows(wanted.split())
            if len(words) >= 5 and max(similarity(windows(words[i:i + size]), own)
                                       for i in range(max(1, len(words) - size + 1))) >= 0.8:
                expected.add((key, item))
    rows = decontamination.contaminated_documents(spark, folder).collect()
    assert len(expected) >= 5 and {(r.doc_id, r.item_id) for r in rows} == expected


def test_short_benchmark_items_on_request(spark):
    docs = spark.createDataFrame([(0, "He said: Red, green blue!"), (1, "red green"), (2, "blue"), (3, "green blue red"), (4, None)],
                                 "key long, text string")
    benchmark = spark.createDataFrame([(1, "red green blue"), (2, "Green blue"), (3, "blue")], "item_id long, text string")

    def found(least_words: int) -> set:
        rows = decontamination.benchmark_matches(docs, benchmark, least_words=least_words).collect()
        return {(r.key, r.item_id, r.first_word) for r in rows}

    assert found(2) == {(0, 1, 2), (0, 2, 3), (3, 2, 0)}
    assert found(1) == found(2) | {(0, 3, 4), (2, 3, 0), (3, 3, 1)}
    assert found(5) == set()


def test_near_duplicate_classes(spark, folder, texts):
    counts = {key: shingle_counts(text) for key, text in texts.items()}
    smallest = {key: key for key in texts}
    for a in texts:
        for b in range(a):
            if (texts[a] or "") == (texts[b] or "") or similarity(counts[a], counts[b]) >= 0.8:
                old, new = sorted((smallest[a], smallest[b]), reverse=True)
                smallest = {key: new if value == old else value for key, value in smallest.items()}
    rows = near_duplicates.near_duplicates(spark, folder).collect()
    assert {r.doc_id: r.class_id for r in rows} == smallest


def test_seating_in_groups_is_close_to_one_by_one():
    def one_by_one(customers: int, weight: float, rng: np.random.Generator) -> int:
        tables = 1
        for seated in range(1, customers):
            tables += rng.random() < weight / (seated - language_model.DISCOUNT * tables + weight)
        return tables

    for weight in (0.5, 20.0):
        rng = np.random.default_rng(3)
        plain = np.mean([one_by_one(2000, weight, rng) for _ in range(200)])
        grouped = language_model.seat(np.full(4000, 2000), np.full(4000, weight), rng).mean()
        assert grouped == pytest.approx(plain, rel=0.05)
