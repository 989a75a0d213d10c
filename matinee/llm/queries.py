"""Jobs that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import (
    decontamination,
    near_duplicates,
    packing,
    pii,
    quality,
    url_filter,
)
from matinee.llm.association_rules import MiningSettings
from matinee.llm.language import LanguageIdentifier
from matinee.llm.rows import read_corpus_table
from matinee.llm.secret_scan import PATTERN_KINDS, SecretScanner
from matinee.llm.spans import resolve_overlapping_spans, span_summary
from matinee.llm.token_counts import TokenCounter
from matinee.llm.url_filter import ALLOW, BLOCK, SiteRule
from matinee.runtime import materialize

# Manually maintained site allowlist and blocklist.
SITE_LIST = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
# Each spam category is a small fraction of a crawl, so the minimum support is only 0.1% of URLs.
URL_MINING = MiningSettings(min_support=0.001)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and the spans to mask."""
    sanitised = pii.sanitise(read_corpus_table(spark, data_dir, "documents"))
    return sanitised.select(
        "doc.doc_id", *span_summary(F.col("spans"), pii.ENTITY_KINDS)
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's secrets, found by regexes and by a CRF trained on their matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    detections = docs.select(
        "doc_id", SecretScanner.train(docs).spans(F.col("text")).alias("found")
    )
    return detections.select("doc_id", *span_summary(F.col("found"), PATTERN_KINDS))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per benchmark item found in a document, with its position and similarity."""
    docs, benchmark_items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.benchmark_matches(docs, benchmark_items)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% ``held_out`` from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    prediction = LanguageIdentifier.train(docs.filter(~is_held_out)).predict(
        F.col("text")
    )
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's sequence and offset, with a checksum in place of its token ids."""
    chunks = packing.tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_chunks(chunks.drop("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, returning one row per chunk."""
    return packing_layout(read_corpus_table(spark, data_dir, "documents"))


def count_tokens_through_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after PII masking.

    The corpus is indexed once. The second count only re-encodes the text around each masked span.
    """
    counter = TokenCounter(spark)
    text = F.col("text")
    edits = F.col("edits")
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_edits = docs.select(
        "doc_id", text, resolve_overlapping_spans(pii.entity_spans(text)).alias("edits")
    )
    columns = {"index": counter.index(text), "text": F.when(F.size(edits) > 0, text)}
    indexed = materialize(docs_with_edits.withColumns(columns), "token-index")
    return indexed.withColumn(
        "edited", counter.edit(text, F.col("index"), edits)
    ).select(
        "doc_id",
        "index.n_tokens",
        F.size(edits).alias("n_edits"),
        F.col("edited.index.n_tokens").alias("n_tokens_edited"),
        "edited.reencoded_chars",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site list, then rules mined from the whole crawl."""
    pages = read_corpus_table(spark, data_dir, "pages")
    mined_rules = url_filter.mine_url_rules(
        url_filter.weak_labels(pages, SITE_LIST), URL_MINING
    )
    return url_filter.classify_urls(pages, SITE_LIST, mined_rules)


def filter_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    statistics = materialize(quality.text_statistics(docs), "text-statistics")
    classified = quality.apply_quality_rules(
        statistics, quality.learn_quality_rules(statistics, labels)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "rule")
