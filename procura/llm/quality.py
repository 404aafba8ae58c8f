"""Quality filtering by weak supervision.

No single rule decides. Each rule votes that a text is good (+1) or bad (-1),
or abstains (0). Expectation-maximisation estimates how often each rule is
right from the way the rules agree over the whole corpus, without labels, and a
text is kept when its posterior probability of being good is high enough. Only
the counts of distinct vote patterns (at most 3 to the number of rules, however
large the corpus) reach the Spark driver. Everything else is DataFrame
expressions over whole texts.

Defined results: a null or empty text has no words, fails the base rule and is
rejected. Repeated rows and rows with null ids are judged one by one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.frames import hold_row, materialize, read_table

# Letters of scripts that put no spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
SPACE = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 5  # words in a repeated window


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 10
    max_repeat_pct: int = 20      # share of words in repeated windows
    keep_probability: float = 0.5
    prior_good: float = 0.8       # starting points of the estimation
    prior_accuracy: float = 0.85
    prior_votes: float = 0.05     # weight of the starting accuracy, as a share of all texts
    rounds: int = 50


DEFAULT = QualityRules()


def with_spaces(text: Column) -> Column:
    """The text with a space after every three letters of a script that has none, so that it can be judged by words.

    Such letters take three bytes each. Texts with at most 1.5 bytes a letter have few of them and stay as they are.
    """
    many_bytes = 2 * F.octet_length(text) > 3 * F.char_length(text)
    return F.when(many_bytes, F.regexp_replace(text, f"([{UNSPACED}]{{3}})", "$1 ")).otherwise(text)


def with_measures(held: DataFrame, text: str = "row.text") -> DataFrame:
    """Add the struct `m` of text measures to a frame whose `text` column may be null.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words inside
    5-word windows that occur twice or more, the first occurrence included),
    n_lines, n_distinct (distinct words), n_upper (pairs of capitals), n_marked
    (doubled marks and lone bars) and n_flow (steps from one word in small
    letters, or in letters without case, to the next).
    """
    t = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(t, F.lit(BLANKS))
    df = held.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>"))
                         .otherwise(F.split(trimmed, SPACE + "+")))
    df = df.withColumn("lines", F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    df = df.withColumn("windows", F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice("words", i, WINDOW)))))
    # Only texts that repeat a window at all need its places.
    df = df.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    places = F.sort_array(F.transform(
        F.filter("sorted", lambda s, i: s["h"].isin(F.get("sorted", i - 1)["h"], F.get("sorted", i + 1)["h"])),
        lambda s: s["at"]))
    df = df.withColumn("places", F.when(F.col("sorted").isNotNull(), places))
    covered = F.aggregate(
        F.transform("places", lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda a, x: a + x)
    count = lambda pattern: F.regexp_count(t, F.lit(pattern)).cast("long")
    return df.withColumn("m", F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count("[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        count(r"\p{Lu}\p{Lu}").alias("n_upper"),
        count(r"[!?#*$%&|<>]{2}|\x20\|").alias("n_marked"),
        count(r"[\p{Ll}\p{Lo}\p{M}][.,;:\u060C\u061B]?\x20[\p{Ll}\p{Lo}]").alias("n_flow"),
    )).drop("words", "lines", "windows", "sorted", "places")


def base_failed(m: Column, rules: QualityRules = DEFAULT) -> Column:
    return (m["n_words"] < rules.min_words) \
        | (100 * m["n_repeat_words"] > rules.max_repeat_pct * m["n_words"])


def votes(m: Column, rules: QualityRules = DEFAULT) -> dict[str, Column]:
    """The votes: -1 bad, +1 good, 0 abstains. Each kind of junk is seen by several rules."""
    n = F.greatest(m["n_words"], F.lit(1))

    def rule(bad: Column, good: Column | None = None) -> Column:
        out = F.when(bad, -1)
        return (out if good is None else out.when(good, 1)).otherwise(0)

    return {
        "symbols": rule(10 * m["n_symbols"] > n),
        "marks": rule(10 * m["n_marked"] > n),
        "capitals": rule(2 * m["n_upper"] > n),
        "repeats": rule(100 * m["n_repeat_words"] > rules.max_repeat_pct * n),
        "variety": rule((n >= 30) & (m["n_distinct"] * 100 < n * 12)),
        "lines": rule(10 * m["n_dup_lines"] > 3 * m["n_lines"]),
        "length": rule(m["n_words"] < rules.min_words),
        "flow": rule(8 * m["n_flow"] < n, 3 * m["n_flow"] > n),
        "word_size": rule((m["word_chars"] < 2 * n) | (m["word_chars"] > 12 * n)),
    }


@dataclass(frozen=True)
class VoteModel:
    """Prior of a good text, and for each rule how often its votes are right."""

    prior: float
    accuracy: dict[str, float]

    def log_odds(self, vote: dict[str, Column]) -> Column:
        out = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, v in vote.items():
            a = self.accuracy[name]
            out = out + v * F.lit(math.log(a / (1 - a)))
        return out

    def probability(self, vote: dict[str, Column]) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.log_odds(vote)))


def fit_votes(patterns: list[tuple[dict[str, int], int]], names: list[str],
              rules: QualityRules = DEFAULT) -> VoteModel:
    """Expectation-maximisation over the counted vote patterns.

    The starting accuracy enters as a share of all votes, so that a rule that no
    other rule ever supports or contradicts keeps it.
    """
    total = sum(n for _, n in patterns)
    prior, accuracy = rules.prior_good, {k: rules.prior_accuracy for k in names}
    if not total:
        return VoteModel(prior, accuracy)
    extra = max(1.0, rules.prior_votes * total)
    for _ in range(rules.rounds):
        good = 0.0
        right = {k: extra * rules.prior_accuracy for k in names}
        cast = {k: extra for k in names}
        for vote, n in patterns:
            z = math.log(prior / (1 - prior)) + sum(
                v * math.log(accuracy[k] / (1 - accuracy[k])) for k, v in vote.items())
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))
            good += n * p
            for k, v in vote.items():
                if v:
                    cast[k] += n
                    right[k] += n * (p if v > 0 else 1 - p)
        prior = (good + extra * rules.prior_good) / (total + extra)
        accuracy = {k: min(0.99, max(0.55, right[k] / cast[k])) for k in names}
    return VoteModel(prior, accuracy)


def judge(measured: DataFrame, rules: QualityRules = DEFAULT) -> DataFrame:
    """Add `base_failed`, `probability` and `kept` to a stored frame with measures `m`."""
    vote = votes(F.col("m"), rules)
    counted = measured.groupBy(*[v.alias(k) for k, v in vote.items()]).count().collect()
    model = fit_votes([({k: r[k] for k in vote}, r["count"]) for r in counted], list(vote), rules)
    failed = base_failed(F.col("m"), rules)
    return measured.withColumn("base_failed", failed) \
        .withColumn("probability", model.probability(vote)) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= rules.keep_probability))


def keep_good(docs: DataFrame, rules: QualityRules = DEFAULT) -> DataFrame:
    """The documents worth keeping, with their columns unchanged.

    Scripts without spaces are judged like others. The measured documents are written once: the votes of all of them
    are needed before the first can be judged.
    """
    held = hold_row(docs).withColumn("spaced", with_spaces(F.col("row.text")))
    return judge(materialize(with_measures(held, "spaced").drop("spaced")), rules).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document: is it worth training on?"""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    measured = materialize(with_measures(hold_row(docs)).select("row.doc_id", "m"))
    return judge(measured).select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        "base_failed", "kept", F.round("probability", 6).alias("probability"))
