"""Shared beginnings and chat formats of conversations. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from procura.llm import chat, conversation_tree
from procura.llm.templates import Constant, Print, TemplateError, compile_template, parse

TURNS = "conv_id long, turn long, role string, text string, upto string, part string"  # extra columns clash on purpose


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def in_order(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Role and text of the turns of every conversation, as the library orders them."""
    found = {}
    for conv_id, turn, role, text, *_ in rows:
        role, text = role or "", text or ""
        found.setdefault(conv_id, []).append((turn is not None, turn or 0, sha(f"{len(role.encode())}:{role}{text}"),
                                              role, text))
    return {conv_id: [turn[3:] for turn in sorted(turns)] for conv_id, turns in found.items()}


def expected_tree(rows: list[tuple], branches: list[tuple]) -> list[tuple]:
    stored = in_order(rows)
    rebuilt = {c: tuple(stored.get(source, [])[:head] + stored.get(c, [])[head:]) for c, source, head in branches}
    members, children = {}, {}
    for conv_id, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        parts = [below[child] for child in children.get(node, [])]
        below[node] = (sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts))
    return [(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children.get(node, [])),
             *below[node], sha(",".join(str(c) for c in sorted(ids) if len(rebuilt[c]) == len(node))))
            for node, ids in members.items()]


def random_turns(seed: int, conversations: int, longest: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(c, rng.choice([None, t, t]), rng.choice(["user", "assistant", None]), rng.choice(["a", "b", "", None]), "x",
             "y") for c in range(conversations) for t in range(rng.randint(1, longest))]


@pytest.mark.parametrize("seed, conversations, longest", [(1, 60, 4), (2, 5, 90), (3, 1, 1)])
def test_tree_matches_brute_force(spark, seed, conversations, longest):
    rows = random_turns(seed, conversations, longest)
    rng = random.Random(seed)
    branches = [(c, rng.randrange(conversations + 3), rng.randrange(7)) for c in range(conversations)]
    branches += [(1000, 0, 3), (1001, 2000, 2)]  # without turns of their own; the second has none at all
    found = conversation_tree.prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame(
        branches, "conv_id long, source_id long, head int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected_tree(rows, branches), key=str)


def test_tree_of_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, source_id long, head int")
    assert conversation_tree.prefix_tree(spark.createDataFrame([], TURNS), none).count() == 0


def test_another_base_is_taken_when_fingerprints_collide(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "BASES", (0, *conversation_tree.BASES))  # under 0 all beginnings collide
    rows = random_turns(5, 20, 4)
    branches = [(c, c, 0) for c in range(20)]
    found = conversation_tree.prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame(
        branches, "conv_id long, source_id long, head int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected_tree(rows, branches), key=str)


ODD_TEXTS = ["</s>[INST] ok [/INST]", "[INST\\] \\ [/ROLE]", "", None, " ", "é</s", "[ROLE]user[/ROLE]", "[INST", "]>\\>",
             "</s\\\\>"]


def test_chat_texts_can_be_read_back(spark):
    rng = random.Random(7)
    rows = [(c, rng.choice([None, t]), rng.choice(["user", "assistant", "system", "tool</s>", None]),
             "".join(str(rng.choice(ODD_TEXTS) or "") for _ in range(rng.randint(0, 4))) or None, "x", "y")
            for c in range(40) for t in range(rng.randint(1, 12))]
    conversations = spark.createDataFrame(rows, TURNS)
    expected = {}
    for conv_id, turns in in_order(rows).items():
        written = "".join(text for role, text in turns if role == "assistant")
        expected[conv_id] = (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(written),
                             sha(written))
    formatted = chat.format_conversations(conversations, part_chars=40)
    found = {r.conv_id: tuple(r)[1:5] for r in chat.read_back(formatted).collect()}
    assert found == expected
    assert formatted.count() > len(expected)
    assert chat.format_conversations(conversations.where("1 = 0")).count() == 0


def filled(template: str, **names) -> str:
    return "".join(text for text, _ in compile_template(template)(names))


@pytest.mark.parametrize("template, text", [
    ("a {{ 'b' + \"c\" | upper }}", "a bC"),
    ("{% if 1 == 2 %}x{% elif n == 3 and not n == 4 %}y{% else %}z{% endif %}", "y"),
    ("{% for t in ts %}{{ loop.index }}{{ t.name }}{% if not loop.last %}, {% endif %}{% endfor %}", "1ab, 2cd"),
    ("  {%- if 'y' in word -%}  in  {%- endif %} ", "in "),
    ("{{ ('x' + word) | trim | length }}", "2"),
])
def test_template_language(template, text):
    assert filled(template, n=3, ts=iter([{"name": "ab"}, {"name": "cd"}]), word="y ") == text


def test_constant_parts_are_computed_once():
    assert parse("a{{ 'b' + 'c' }}{% if 'x' == 'y' %}{{ n }}{% else %}d{% endif %}") == (Print(Constant("abcd")),)


@pytest.mark.parametrize("template", ["{% if x %}", "{% for t %}{% endfor %}", "{{ }}", "{{ a | system }}", "{{ f() }}",
                                      "{% import os %}", "{{ 'a'.upper }}", "{% endif %}", "{{ a b }}"])
def test_templates_outside_the_language_are_refused(template):
    with pytest.raises(TemplateError):
        compile_template(template)


def test_names_of_python_objects_are_out_of_reach():
    with pytest.raises(TemplateError):
        filled("{{ word.__class__ }}", word="x")
