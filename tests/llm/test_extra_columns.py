"""Operators on tables whose other columns have the names that operators use themselves."""

from __future__ import annotations

import random

import pytest

from shearline.llm import (
    conversation_trie,
    fingerprints,
    line_dedup,
    mixing,
    packing,
    pii,
    quality_rules,
    simhash_dedup,
    spelling_variants,
    substring_dedup,
    token_counts,
    url_filter,
)

NAMES = """quality best target copies source_size size _mark _row _key _of _source _whole _limit row id key position first hash
positions fingerprint component_id vertex component path shard part ids length offset piece start word n near form root host
path_ rule verdict prefix kept spans n_words taken below interval""".split()
WORDS = """the old harbour town wakes early and its fishing boats leave before sunrise while bakers carry warm bread through
narrow streets children walk to school past painted doors an elderly teacher reads newspapers under trees nobody hurries because
every morning here begins with coffee talk about weather prices football and what visitors might bring this summer""".split()
TEXTS = [" ".join(random.Random(i).sample(WORDS, len(WORDS))) for i in range(7)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 2}", "https://a.example.org/x", 1, "user", *["own"] * len(NAMES)) for i, text in enumerate([*TEXTS, TEXTS[0]])]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", "url", "turn", "role", *NAMES])


def test_filters_keep_the_columns_of_the_input(docs):
    def mix(table):
        return mixing.mix(table, mixing.source_targets(mixing.cyclic_weights(mixing.source_sizes(table))))

    for keep in [quality_rules.quality_filter, lambda d: simhash_dedup.drop_near_duplicates(d, shingle_words=4, max_bits=4), pii.redact_pii, mix]:
        kept = keep(docs)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(row[name] == "own" for row in rows for name in NAMES)


def test_reports_ignore_other_columns(spark, docs):
    rules = spark.createDataFrame([("org", "/", "allow")], "host string, path string, verdict string")
    plain = docs.select("doc_id", "text", "source", "url", "turn", "role")
    reports = [
        lambda d: url_filter.filter_urls(d, rules).select("doc_id", "rule", "verdict"),
        lambda d: conversation_trie.prefix_trie(d, key="doc_id"),
        lambda d: spelling_variants.spelling_variants(spelling_variants.word_counts(d), min_chars=1),
        line_dedup.drop_shared_lines,
        substring_dedup.remove_repeats,
        lambda d: simhash_dedup.near_duplicates(d, shingle_words=4, max_bits=4),
        lambda d: packing.pack_documents(d, with_ids=False).drop("sequence_id", "offset"),
        pii.pii_report,
        mixing.mixed_sizes,
        token_counts.section_tokens,
        fingerprints.fingerprint_report,
    ]
    for report in reports:
        assert sorted(map(repr, report(docs).collect())) == sorted(map(repr, report(plain).collect()))
