"""The corpus pipeline: documents in, token ids out, one stage after the other.

Each stage takes the documents that the stage before kept, written as Parquet in between, and
hands on all their columns. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.llm import bpe, decontamination, jobs, line_dedup, near_duplicates, quality
from dispensa.llm.text import Scratch


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, null, empty and very short texts among
    them. Repeated rows are judged alike."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each repeated line to the first document that holds it.

    Documents that lose all their lines go; ``n_chars`` follows the text. A null text is one empty
    line and comes out empty. Rows that share an id are one document, those without an id one after
    all others.
    """
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kept = line_dedup.drop_repeated_lines(rows).where("n_dropped < n_lines")
    changed = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType))
    return kept.select(changed.alias("row")).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, a null id
    last. Texts without words are near duplicates of one another; of equal rows one stays."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark. Null and empty texts hold none and
    stay; repeated rows fare alike."""
    return decontamination.clean_documents(docs, jobs.read(spark, sf_dir, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, in place of its text, with a checksum of
    the text they decode to. Null and empty texts have no tokens. Columns named like the
    results are replaced."""
    tokenizer = bpe.Tokenizer(spark)
    encoded = docs.drop("n_tokens", "decoded_sha256").withColumn("ids", tokenizer.encode(F.col("text"))).drop("text")
    return encoded.select("*", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_text),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_text),
    ("byte_bpe", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
    return docs
