"""The manifest of digests against a plain recomputation. All records are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from procura.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, tree int, run int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields) -> str:
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the digests and the siblings on each one's way up."""
    paths, covered = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        for start in range(0, len(digests), 16):
            run = digests[start:start + 16]
            for at, leaves in enumerate(covered[start:start + 16]):
                for i in leaves:
                    paths[i].append(("".join(run[:at]), "".join(run[at + 1:])))
        covered = [sum(covered[s:s + 16], []) for s in range(0, len(digests), 16)]
        digests = [sha(*digests[s:s + 16]) for s in range(0, len(digests), 16)]
    return digests[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0], leaf(*row[:5]), row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {name: sorted(sources[name], key=lambda r: (r[0] is not None, r[0], r[1])) for name in names}
    trees = {name: tree([r[1] for r in ordered[name]]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    out = []
    for name, path_up in zip(names, above):
        subroot, paths = trees[name]
        for (doc_id, digest, row), path in zip(ordered[name], paths):
            node, whole = leaf(*row[:4], row[5]), path + path_up
            for before, after in whole:
                node = sha(before, node, after)
            out.append((doc_id, digest, subroot, root, sha(*[b + a for b, a in whole]), node, node == root))
    return out


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 300, "é": 17, None: 2, "": 16, "b": 1},
                                   {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_matches_a_plain_tree(spark, sizes):
    rows = [(i, source, None if i % 5 else "en", i, text, text if i % 4 else "altered", 1, 2)
            for source, n in sizes.items() for i in range(n)
            for text in [(None, "", "Some Text é", "x" * 50_000)[i % 4]]]
    assert ordered(manifest.check_received(spark.createDataFrame(rows, SCHEMA)).collect()) == ordered(expected(rows))


def test_repeated_rows_and_no_rows(spark):
    row = (3, "a", "en", 4, "text", "text", 1, 2)
    rows = [row] * 20 + [(3, "a", "en", 5, "other", "text", 1, 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert ordered(manifest.check_received(docs).collect()) == ordered(expected(rows))
    assert manifest.check_received(docs.where("1 = 0")).count() == 0
