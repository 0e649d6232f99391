"""Corpus jobs: each reads whole tables of one folder and returns one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.llm import (
    bpe, clustering, decontamination, language, lexical_search, line_dedup, near_duplicates, quality, sharding,
    substring_dedup, url_rules, warc,
)
from dispensa.llm.text import Scratch
from dispensa.sources.tables import table_path

# Sections of a crawl to leave out, and the language folders of them to keep.
URL_RULES = (
    url_rules.UrlRule("net", "/", "block"),
    url_rules.UrlRule("example.net", "/en/", "allow"),
    url_rules.UrlRule("example.com", "/de/", "block"),
    url_rules.UrlRule("org", "/fr/", "allow"),
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document, how many other documents made redundant, and a checksum of the rest."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for every crawled page's address."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).drop("url")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per document and whether it is kept."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.judge(docs).select(
        "doc_id", *[F.col(f"measures.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside passages of the benchmark, and whose."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, read(spark, tables_dir, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.select(
        "doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every crawled page, learned from the labelled documents."""
    return language.identify_languages(read(spark, tables_dir, "pages"), read(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and list what the archive holds."""
    manifest = warc.write_archive(read(spark, tables_dir, "pages"), Scratch(spark, "archive").path("pages"))
    return warc.read_archive(spark, manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count per document, with checksums of its ids and of the text they decode to."""
    tokenizer = bpe.Tokenizer(spark, ranks_path)
    docs = read(spark, tables_dir, "documents")
    ids = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and place, with shards of near equal bytes."""
    placed = sharding.assign_shards(read(spark, tables_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def vector_clusters(spark: SparkSession, tables_dir: str, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster of every embedding, with checksums of the centroids and the clusters' spread."""
    placed = clustering.cluster(read(spark, tables_dir, "embeddings"), k, rounds, seed)
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                         F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def benchmark_matches(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The documents that best match each benchmark item."""
    return lexical_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that repeat a long string met before, and a checksum of the rest."""
    cleaned = substring_dedup.drop_repeated_strings(read(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
