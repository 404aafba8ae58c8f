"""Toxicity scores from a learned lexicon, matched with spelling errors and weighed by context.

The lexicon is learned from labelled documents: words, and beginnings of words, that
occur in toxic texts and hardly ever in others. The terms form a trie, which is
intersected with a Levenshtein automaton: one table of states that reads a word
letter by letter and accepts every term, and the longer ones with one error too. All
words of many texts run through the table together, and most leave it after a few
letters.

A match inside quotation marks, or close to a word of reporting, is likely a quote
and counts apart from a match in the writer's own voice. A small logistic
regression weighs the counts. Lexicon and weights are learned from about
`TRAINING_ROWS` labelled documents at most; every document is scored whole.

Defined results: null and empty texts have no matches and get the score that such
texts have. Repeated rows are scored one by one, and texts that repeat among the
labelled ones count once. Without labelled rows of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.frames import hashed_share, materialize, read_table
from procura.llm.words import located_words

TRAINING_ROWS = 20_000
FOLDS, HELD_OUT = 3, 1
DECISION = 0.7
STEM_LENGTHS = range(4, 9)     # characters of a beginning that may become a term
LEAST_PRECISION = 0.97         # share of a term's occurrences that are in toxic texts
FUZZY_LENGTH = 5               # letters from which on a whole word may have an error
CONTEXT = 5                    # words before a match that may show that it is reported
REPORTING = ("said", "says", "called", "quote", "quoted", "wrote", "word", "dit", "sagte", "dijo")
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Term:
    text: str
    whole: bool  # a whole word; otherwise any word that begins like this


def learn_terms(labelled: DataFrame) -> list[Term]:
    """Terms from rows (text, toxic).

    Words are counted once a text. A beginning of words adds up the counts of its
    words, so a stem is found even if each of its forms is rare. Of beginnings that
    extend each other the shortest precise one is kept. Whole words stay beside their
    beginnings, since only they are also found with an error. The bounded training rows bound the terms.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    counted = labelled.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")).where("bad > 0 OR all > 1")
    counted = materialize(counted)
    toxic = labelled.agg(F.sum("toxic")).first()[0] or 0
    least = max(5, toxic // 200)
    sure = (F.col("bad") >= least) & (F.col("bad") >= LEAST_PRECISION * F.col("all"))
    order = [F.desc("bad"), F.asc("word")]
    whole = counted.where(sure & (F.length("word") >= 3)).orderBy(*order).collect()
    lengths = F.array(*[F.lit(n) for n in STEM_LENGTHS])
    stems = counted.select("bad", "all", "word", F.explode(lengths).alias("n")).where(F.length("word") > F.col("n")) \
        .groupBy(F.expr("substring(word, 1, n)").alias("word")).agg(
            F.sum("bad").alias("bad"), F.sum("all").alias("all"), F.count(F.lit(1)).alias("forms")) \
        .where(sure & (F.col("forms") >= 4)).orderBy(*order).collect()
    begins = {r["word"] for r in stems}
    shortest = sorted(s for s in begins if not any(s[:n] in begins for n in range(1, len(s))))
    return [Term(r["word"], True) for r in whole] + [Term(s, False) for s in shortest]


@dataclass
class Matcher:
    """The trie of all terms intersected with a Levenshtein automaton for one error.

    `letter[code point]` is the number of a letter among those of the terms, 0 for any other one. `step[state, letter]`
    is the next state; 0 has no way to accept. `accepts[state]` is 2 for a term as it stands, 1 for one with an error,
    and 0 otherwise.
    """

    letter: np.ndarray
    step: np.ndarray
    accepts: np.ndarray

    @classmethod
    def of(cls, terms: Iterable[Term]) -> Matcher:
        terms = list(terms)
        letters = sorted({ord(c) for term in terms for c in term.text})
        letter = np.zeros(max(letters, default=0) + 2, np.int32)
        letter[letters] = np.arange(1, len(letters) + 1)
        next_of: list[dict[int, int]] = [{}]
        whole, open_end, fuzzy = set(), set(), set()
        for term in terms:
            at, path = 0, [0]
            for c in term.text:
                at = next_of[at].setdefault(letter[ord(c)], len(next_of))
                if at == len(next_of):
                    next_of.append({})
                path.append(at)
            (whole if term.whole else open_end).add(at)
            if term.whole and len(term.text) >= FUZZY_LENGTH:
                fuzzy.update(path)  # only these nodes may spend an error
        skipped = [[(n, 1) for n in after.values() if n in fuzzy] if node in fuzzy else []
                   for node, after in enumerate(next_of)]

        def closed(places: set[tuple[int, int]]) -> frozenset:
            """Add what is reached by leaving out a letter of the term."""
            out = places.union(*[skipped[node] for node, errors in places if not errors])
            return frozenset(p for p in out if p[1] == 0 or (p[0], 0) not in out)

        def after(state: frozenset, c: int) -> frozenset:
            out = set()
            for node, errors in state:
                if node in open_end and not errors:
                    return frozenset({(node, 0)})  # any continuation is accepted
                if c in next_of[node]:
                    out.add((next_of[node][c], errors))
                if not errors and node in fuzzy:  # another letter was put in, or in place of the right one
                    out.add((node, 1))
                    out.update(skipped[node])
            return closed(out)

        begin = closed({(0, 0)})
        number, order = {frozenset(): 0, begin: 1}, [frozenset(), begin]
        rows = []
        for state in order:  # grows while it is read
            used = {c for node, _ in state for c in next_of[node]} if state else set()
            row = None
            for c in (0, *used):  # 0 first: no term has such a letter, nor do these terms have the unused ones
                new = after(state, c)
                if new not in number:
                    number[new] = len(order)
                    order.append(new)
                if row is None:
                    row = np.full(len(letters) + 1, number[new], np.int32)
                row[c] = number[new]
            rows.append(row)
        accepts = np.array([max([0, *(2 - e for n, e in s if n in whole or (n in open_end and not e))])
                            for s in order], np.int8)
        return cls(letter, np.array(rows), accepts)

    def match(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How each word text[start:end] is accepted; `text` holds code points."""
        letters = self.letter[np.minimum(text, len(self.letter) - 1)]
        out = np.zeros(len(start), np.int8)
        word, at, state = np.arange(len(start)), start, np.ones(len(start), np.int32)
        while len(word):
            state = self.step[state, letters[at]]
            at = at + 1
            over = at == end[word]
            out[word[over]] = self.accepts[state[over]]
            on = ~over & (state > 0)
            word, at, state = word[on], at[on], state[on]
        return out


def code_points(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes as code points, and where the words data[start:end] lie in them."""
    begins = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=begins[1:])
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), begins[start], begins[end]


@dataclass
class ToxicityModel:
    matcher: Matcher
    reporting: Matcher = field(default_factory=lambda: Matcher.of([Term(w, True) for w in REPORTING if len(w) < 5]
                                                                  + [Term(w, False) for w in REPORTING if len(w) >= 5]))
    weights: np.ndarray | None = None

    def features(self, column: pa.Array) -> np.ndarray:
        """For each text: own and quoted matches, those with an error, and the share of matches."""
        out = np.zeros((len(column), 5))
        for words, data, start, end in located_words(column):
            data, start, end = code_points(data, start, end)
            found = self.matcher.match(data, start, end)
            hit = np.flatnonzero(found)
            if not len(hit):
                continue
            marks = np.concatenate([[0], np.cumsum(data == ord('"'))])
            text = words.text[hit]
            begin = start[words.begins[text]]
            quoted = (marks[start[hit]] - marks[begin]) % 2 == 1
            near = hit[:, None] - np.arange(1, CONTEXT + 1)
            inside = near >= words.begins[text][:, None]
            near = np.where(inside, near, hit[:, None])
            told = self.reporting.match(data, start[near.ravel()], end[near.ravel()]).reshape(near.shape) == 2
            quoted |= (told & inside).any(axis=1)
            exact = found[hit] == 2
            for place, chosen in enumerate((exact & ~quoted, ~exact & ~quoted, exact & quoted, ~exact & quoted)):
                out[words.first_row:words.first_row + words.texts, place] = np.bincount(
                    text[chosen], minlength=words.texts)
            n = np.maximum(1, np.diff(words.begins))
            out[words.first_row:words.first_row + words.texts, 4] = 100 * np.bincount(text, minlength=words.texts) / n
        return np.log1p(out)

    def score(self, column: pa.Array) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(column))
        return 1 / (1 + np.exp(-np.clip(self.features(column) @ self.weights[1:] + self.weights[0], -30, 30)))


def fit_weights(x: np.ndarray, y: np.ndarray, rounds: int = 30, decay: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty on all but the constant."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [decay] * (x.shape[1] - 1))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def training_labels(labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """About `rows` of the labels (doc_id, toxic), chosen by a hash of the id before any text is read."""
    known = labels.where("toxic IN (0, 1)")
    share = 1_000_000 * min(1.0, rows / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)


def train(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows (text, toxic), of which there are few enough for one machine; see `training_labels`."""
    used = materialize(labelled.where("toxic IN (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
                       .dropDuplicates(["text"]))
    model = ToxicityModel(Matcher.of(learn_terms(used)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column("toxic")],
                                             ["x", "toxic"])

    # A few numbers for each training row, whose count is bounded.
    kept = used.select("text", F.col("toxic").cast("int")).mapInArrow(measure, "x array<double>, toxic int") \
        .groupBy("x", "toxic").count().collect()
    if len({r["toxic"] for r in kept}) == 2:
        repeat = np.array([r["count"] for r in kept])
        model.weights = fit_weights(np.repeat([r["x"] for r in kept], repeat, axis=0),
                                    np.repeat([r["toxic"] for r in kept], repeat))
    return model


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for each row of `docs`."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = hashed_share(F.col("doc_id"), FOLDS) == HELD_OUT
    labels = training_labels(read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out))
    model = train(docs.join(F.broadcast(labels), "doc_id"))  # `training_labels` bounds their number
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))
