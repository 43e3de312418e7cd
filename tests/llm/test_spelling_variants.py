"""Spelling variants against brute force.  All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shearline.llm import spelling_variants


def is_near(a: str, b: str) -> bool:
    """Whether one edit turns ``a`` into ``b``, tried one by one."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if is_near(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_counts(seed: int) -> dict[str, int]:
    rng = random.Random(seed)
    words = {"aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "ÿ" * 6, "日本語日本語", "日本語本語", "x" * 300, "x" * 301, "x" * 299 + "y"}
    for _ in range(400):
        words.add("".join(rng.choice("abé") for _ in range(rng.randrange(5, 10))))
    return {word: rng.choice([3, 4, 6, 9, 50, 200, 1000]) for word in words}


@pytest.mark.parametrize("block_chars, matrix_rows, compared", [(1 << 15, 512, 256), (150, 20, 7), (40, 1, 1)])
def test_variants_match_brute_force(spark, monkeypatch, block_chars, matrix_rows, compared):
    monkeypatch.setattr(spelling_variants, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(spelling_variants, "MATRIX_ROWS", matrix_rows)
    monkeypatch.setattr(spelling_variants, "COMPARED_TOGETHER", compared)
    counts = made_up_counts(block_chars)
    rare = [("seldom", 2), ("abba", 70)]
    table = spark.createDataFrame([*counts.items(), *rare], "word string, n long")
    found = spelling_variants.spelling_variants(table).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == brute_force(counts)
    assert len(found) == len(counts)


def test_word_counts(spark):
    docs = ["Été ÉTÉ été", "don't stop_it x2y", None, "", "Ünder×÷ 日本 naïvé a", "word " * 50_000, "word"]
    expected: Counter = Counter()
    for text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected["".join(c.lower() if c.isascii() else c for c in run)] += 1
    table = spark.createDataFrame([(t, 1, "x") for t in docs], "text string, n long, word string")
    assert {r["word"]: r["n"] for r in spelling_variants.word_counts(table).collect()} == expected


def test_no_words(spark):
    counts = spelling_variants.word_counts(spark.createDataFrame([], "text string"))
    assert spelling_variants.spelling_variants(counts).count() == 0
