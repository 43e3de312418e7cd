"""One entry point per corpus operator: ``query(spark, tables_dir)`` returns a DataFrame.

``tables_dir`` holds the corpus tables ``documents``, ``pages`` and ``labels`` as
``<name>.parquet``.  Each query applies its operator to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shearline.llm import (
    fingerprints,
    line_dedup,
    mixing,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    simhash_dedup,
    substring_dedup,
    token_counts,
    url_filter,
)

# Sites that the crawl takes or leaves out.
URL_RULES = """
SELECT * FROM VALUES
  ('org', '/', 'allow'),
  ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'),
  ('com', '/de/', 'block')
AS rules(host, path, verdict)
"""


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash_dedup.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.pii_report(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixing.mixed_sizes(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    measured = quality_rules.quality_measures(table(spark, tables_dir, "documents").select("doc_id", "text"))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    others = [name for name in quality_rules.MEASURES.names if name not in first]
    return measured.select("doc_id", *(f"quality.{name}" for name in first + others))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), with_ids=False)


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.section_tokens(table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones.

    The other fifth, by a checksum of the document's id, is held out to measure the scores.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, tables_dir, "labels").filter(~held_out)
    model = quality_classifier.train(docs, labels, key="doc_id", text="text", label="quality")
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the site rules allow or block every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, spark.sql(URL_RULES)).drop("url")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it responds to edits."""
    return fingerprints.fingerprint_report(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that are left when passages of 35 repeated words are removed."""
    kept = substring_dedup.remove_repeats(table(spark, tables_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shared_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document that are left when lines of five or more documents are dropped."""
    kept = line_dedup.drop_shared_lines(table(spark, tables_dir, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
