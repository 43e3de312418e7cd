"""Dropping lines that many documents share, against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from shearline.llm import line_dedup

BLANKS = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, row long, id string, positions int, hash string"


def brute_force(docs: list[tuple[int | None, str | None]], min_chars: int, min_docs: int) -> list[tuple]:
    def key(line: str) -> str:
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))

    holders = defaultdict(set)
    for number, (doc_id, text) in enumerate(docs):
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add((doc_id is not None, doc_id or 0, number))
    keepers = {line: max(rows)[:2] for line, rows in holders.items() if len(rows) >= min_docs}
    result = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if keepers.get(key(line), own := (doc_id is not None, doc_id or 0)) == own]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=repr)


def test_shared_lines_match_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    lines = ["All rights reserved, été %d" % i for i in range(8)] + ["short", "", " ", "ÀÉ" * 15, "one of a kind"]
    docs: list = [(i, "\n".join(rng.choice([" ", "\t", ""]) + rng.choice([str.upper, str])(rng.choice(lines)) + "\r" for _ in range(rng.randrange(9)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, lines[0] * 9000 + "\n" + lines[1]), (None, lines[0]), (None, lines[2] + "\nmine")]
    docs += [docs[5], docs[5], (7, lines[3])]
    table = spark.createDataFrame([(i, t, 1, "x", 2, "y") for i, t in docs], SCHEMA).repartition(3)
    for frequent in [1e-4, 0.1, 1]:
        monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
        found = line_dedup.drop_shared_lines(table, min_chars=20, min_docs=5)
        assert found.columns == ["doc_id", "n_lines", "n_dropped", "text"]
        assert sorted((tuple(r) for r in found.collect()), key=repr) == brute_force(docs, 20, 5)


def test_lines_below_the_limits_stay(spark):
    docs = [(i, "x" * 39 + "\n" + "y" * 40) for i in range(5)] + [(i, "z" * 40) for i in range(5, 9)]
    found = line_dedup.drop_shared_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["n_dropped"] for r in found.collect()} == {i: int(i < 4) for i in range(9)}


def test_no_documents(spark):
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
