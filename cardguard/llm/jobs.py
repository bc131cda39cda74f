"""Named jobs over the corpus tables; each takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.llm import (
    html_text, jaccard, language, licenses, mixing, neighbours, packing, quality, scoring, secrets, urls,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licenses.license_digest(licenses.scan_licenses(_table(spark, tables_dir, "documents")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether it is kept."""
    return quality.judge_quality(_table(spark, tables_dir, "documents")).drop("clean_text")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and positions of secrets in every document."""
    return secrets.secret_digest(secrets.scan_secrets(_table(spark, tables_dir, "documents")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return urls.filter_urls(_table(spark, tables_dir, "pages"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without menus, adverts and other templates."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    return mixing.draw_sizes(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1024."""
    return packing.packing_digest(packing.pack_documents(_table(spark, tables_dir, "documents")))


def _checksum(ids: str) -> Column:
    return F.crc32(F.col(ids).cast("string"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nearly all their four-word shingles."""
    return jaccard.link_documents(_table(spark, tables_dir, "documents"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every text, learned from four fifths of the labelled documents."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _checksum("doc_id") % 5 == 0
    return language.identify_languages(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every text under models learned from six sevenths of the documents."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _checksum("doc_id") % 7 == 2
    return scoring.score_texts(docs, ~held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
