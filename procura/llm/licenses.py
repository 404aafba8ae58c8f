"""Finding licence notices: exact phrases, and lines that contain a known notice nearly whole.

The search for notices is an exact set-similarity join between runs of neighbouring
lines and a short list of templates. A run has as many lines as the template may be
wrapped over. Words are ordered by how rare they are in the corpus. A run holds at least `CONTAINMENT` of a template's words only if it has
one of the template's few rarest words (prefix filter), has enough words of any
template (length filter), and enough of them from that word on (positional
filter). Only runs that pass all three are compared in full, so nothing above the
threshold is missed. All of it is DataFrame expressions.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z
as a-z. Defined results: a null or empty text has no words and no labels. Repeated
rows are each reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.frames import read_table

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
OTHER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CONTAINMENT = 0.8
WORDS_A_LINE = 8  # fewest words of a wrapped line

PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# Opening lines of common public licence notices, and the label of each.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike license"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights"),
]

# Full notices as the public licence texts give them: label, words that must be there since they tell it from a
# similar notice, and text.
FULL_NOTICES = [
    ("apache", "apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
     in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
     an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
     specific language governing permissions and limitations under the License."""),
    ("cc-by-nc", "noncommercial", """This work is licensed under the Creative Commons Attribution-NonCommercial 4.0
     International License. To view a copy of this license, visit http://creativecommons.org/licenses/by-nc/4.0/"""),
    ("cc-by-sa", "sharealike", """This work is licensed under the Creative Commons Attribution-ShareAlike 4.0
     International License. To view a copy of this license, visit http://creativecommons.org/licenses/by-sa/4.0/"""),
    ("gpl", "gnu", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
     option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
     without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
     License for more details. You should have received a copy of the GNU General Public License along with this program.
     If not, see https://www.gnu.org/licenses/"""),
    ("mit", "sublicense", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
     and associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
     Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
     LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
     THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
     CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
     THE SOFTWARE."""),
    ("bsd", "redistributions", """Redistribution and use in source and binary forms, with or without modification, are
     permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above
     copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
     reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
     and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
     CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
     MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
     CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
     BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
     INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
     NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
     SUCH DAMAGE."""),
    ("mpl", "mozilla", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
     the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("cc0", "waived", """To the extent possible under law, the person who associated CC0 with this work has waived all
     copyright and related or neighboring rights to this work."""),
]
NOTICES = [(label, "", text) for label, text in TEMPLATES] + FULL_NOTICES

# How short statements ("released under the ...") name each licence.
NAMES = {
    "apache": ["apache license", "apache licence", "apache 2"],
    "bsd": ["bsd license", "bsd licence", "bsd 2 clause", "bsd 3 clause"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial"],
    "cc-by-sa": ["cc by sa", "cc by nc sa", "creative commons attribution sharealike",
                 "creative commons attribution noncommercial sharealike"],
    "cc0": ["cc0"],
    "gpl": ["gnu general public license", "gnu general public licence", "gpl", "gplv2", "gplv3"],
    "mit": ["mit license", "mit licence"],
    "mpl": ["mozilla public license", "mozilla public licence", "mpl"],
}


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(WORD + "+"), F.lit(0))


def _any_of(words: list[str]) -> str:
    """A pattern for any of these words or phrases, standing alone, capitals or not."""
    options = "|".join(w.replace(" ", OTHER + "+") for w in sorted(words))
    return f"(?i)(?<!{WORD})(?:{options})(?!{WORD})"


def template_words() -> dict[str, set[str]]:
    """Distinct words of each template, by its text."""
    small = str.maketrans({c: " " for c in map(chr, range(128)) if not c.isalnum()})
    return {text: set(text.lower().translate(small).split()) for _, _, text in NOTICES}


def stated_licenses(text: Column) -> Column:
    """Labels of the licences that a text says it is under, within a few words and over any line breaks."""
    def stated(names: list[str]) -> Column:
        return text.rlike(rf"(?i)(?<!{WORD})under{OTHER}+(?:{WORD}+{OTHER}+){{0,6}}?" + _any_of(names)[4:])

    every = [name for names in NAMES.values() for name in names]
    return F.when(text.rlike(_any_of(every)), F.array_compact(F.array(
        *[F.when(stated(names), F.lit(label)) for label, names in NAMES.items()])))


def word_order(texts: DataFrame) -> list[str]:
    """All template words, from the rarest in the corpus to the most common."""
    vocabulary = sorted(set().union(*template_words().values()))
    found = texts.select(F.explode(F.regexp_extract_all("text", F.lit(_any_of(vocabulary)), F.lit(0))).alias("w"))
    counts = {r["w"]: r["count"] for r in found.groupBy(F.lower("w").alias("w")).count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def wrapped_lines(words: int) -> int:
    """Neighbouring lines that a notice of so many words may touch."""
    return 1 + math.ceil(words / WORDS_A_LINE)


def similar_notices(rows: DataFrame, order: list[str]) -> DataFrame:
    """(key, labels, score) for each row (key, text) with neighbouring lines that contain a template.

    `score` is the largest share of a template's words that one run of lines has.
    """
    spark, rank = rows.sparkSession, {w: i for i, w in enumerate(order)}
    index, first_words, least = [], set(), {}
    for (label, named, text), words in zip(NOTICES, template_words().values()):
        ranks, span = sorted(rank[w] for w in words), wrapped_lines(len(text.split()))
        need = math.ceil(CONTAINMENT * len(ranks) - 1e-9)
        least[span] = min(need, least.get(span, need))
        for place, r in enumerate(ranks[:len(ranks) - need + 1]):
            index.append((label, ranks, need, place, r, span, rank.get(named)))
            first_words.add(order[r])
    prefixes = F.broadcast(spark.createDataFrame(  # as small as the list of templates
        index, "label string, template array<int>, need int, place int, word int, span int, named int"))
    known = F.array(*[F.lit(w) for w in order])
    # Words of no template can't be shared, so a line keeps the others.
    lines = rows.where(F.col("text").rlike(_any_of(sorted(first_words)))) \
        .select("key", F.posexplode(F.split("text", "\n")).alias("line", "words")) \
        .select("key", "line", F.transform(F.array_intersect(known, words_of(F.col("words"))),
                                           lambda w: (F.array_position(known, w) - 1).cast("int")).alias("ranks")) \
        .where(F.size("ranks") > 0)
    texts = lines.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("line", "ranks"))).alias("lines"))

    def runs(span: int) -> Column:
        """Words of the lines from each one on, rarest first."""
        every = F.transform("lines", lambda first, i: F.struct(F.lit(span).alias("span"), F.sort_array(F.array_distinct(
            F.flatten(F.transform(
                F.filter(F.slice("lines", i + 1, span), lambda x: x["line"] < first["line"] + span),
                lambda x: x["ranks"])))).alias("ranks")))
        return F.filter(every, lambda run: F.size(run["ranks"]) >= least[span])

    ranked = texts.select("key", F.explode(F.array_distinct(F.concat(*[runs(s) for s in sorted(least)]))).alias("run")) \
        .select("key", "run.span", "run.ranks")
    pairs = ranked.select("key", "span", "ranks", F.posexplode("ranks").alias("at", "word")) \
        .join(prefixes, ["word", "span"]) \
        .where("size(ranks) >= need AND size(ranks) - at >= need AND size(template) - place >= need") \
        .where(F.col("named").isNull() | F.array_contains("ranks", F.col("named")))
    share = F.size(F.array_intersect("ranks", "template"))
    return pairs.where(share >= F.col("need")).groupBy("key").agg(
        F.collect_set("label").alias("labels"), F.max(share / F.size("template")).alias("score"))


def phrase_places(words: Column, phrase: str) -> Column:
    """Where the words of a phrase stand one after another, counted from 0."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        out = F.get(words, i) == parts[0]
        for n, part in enumerate(parts[1:], 1):
            out = out & (F.get(words, i + n) == part)
        return out

    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)


def license_notices(docs: DataFrame) -> DataFrame:
    """Phrases and notices of each row with `doc_id` and `text`."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("key", F.xxhash64("doc_id", "text"))
    # Only texts with a phrase need their words one by one.
    base = rows.select("doc_id", "key", F.regexp_count("text", F.lit(WORD + "+")).cast("long").alias("n_words"),
                       F.when(F.col("text").rlike(_any_of(list(PHRASES.values()))), words_of(F.col("text"))).alias("w"),
                       stated_licenses(F.col("text")).alias("stated"))
    places = {label: F.coalesce(phrase_places(F.col("w"), phrase), F.array().cast("array<int>"))
              for label, phrase in PHRASES.items()}
    base = base.select("doc_id", "key", "n_words", "stated", F.when(F.col("w").isNotNull(), F.struct(
        *[p.alias(label) for label, p in places.items()])).alias("p"))
    every = F.concat(*[F.col("p")[label] for label in PHRASES])
    base = base.select(
        "doc_id", "key", "n_words", "stated", every.alias("places"),
        F.array_compact(F.array(*[F.when(F.size(F.col("p")[label]) > 0, F.lit(label)) for label in PHRASES]))
        .alias("base"))
    found = similar_notices(rows.select("key", "text"), word_order(rows))
    nothing = F.array().cast("array<string>")
    n_base = F.greatest(F.size("places"), F.lit(0))
    return base.join(found, "key", "left").select(
        "doc_id", "n_words", n_base.cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.sort_array("base"), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(F.array_union("base", F.coalesce("stated", nothing)),
                                                F.coalesce("labels", nothing))), ",").alias("labels"),
        F.when((n_base > 0) | (F.size(F.coalesce("stated", nothing)) > 0), 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence notices each document carries."""
    return license_notices(read_table(spark, folder, "documents"))
