"""The corpus operators applied to whole tables, one function ``(spark, folder)`` each.

``folder`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishflow.llm.chats import rotate_perspectives
from dishflow.llm.classifier import score_quality, train_quality_model
from dishflow.llm.jaccard import near_duplicate_components
from dishflow.llm.languages import identify_languages, train_language_model
from dishflow.llm.mixing import mix_sources
from dishflow.llm.ngrams import backoff_scores
from dishflow.llm.outliers import quality_outliers
from dishflow.llm.packing import pack_documents
from dishflow.llm.pages import extract_main_text
from dishflow.llm.tokens import count_tokens
from dishflow.llm.vectors import near_duplicate_vectors

WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A stable fold of an id, from the checksum of its decimal text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")), F.lit(0)) % folds


def source_weights(docs: DataFrame) -> dict[str | None, float]:
    """Weights 5, 2 and 1 in turn over the sources by code point, rows without one last."""
    names = {r[0] for r in docs.select("source").distinct().collect()}
    return dict(zip(sorted(names, key=lambda s: (s is None, s or "")), cycle(WEIGHTS)))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at set weights takes."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, source_weights(docs)).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_times")).alias("taken"), F.col("mix_times").alias("times"))


def rotated_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view, with loss spans."""
    return rotate_perspectives(table(spark, folder, "conversations"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by five-word shingle similarity of 0.75 or more."""
    return near_duplicate_components(table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, folder, "pages"), "html", "page_id", "url")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the documents."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model, "text", "doc_id", held_out.alias("held_out"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def document_backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Trigram language model scores of every document, from counts over all documents."""
    return backoff_scores(table(spark, folder, "documents"))


def document_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_outliers(table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).drop("lang", "source")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two of three folds of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold("doc_id", 3) == 1
    weights = train_quality_model(docs, labels.where(~held_out))
    return score_quality(docs, weights, "doc_id", "text", held_out.alias("held_out")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"), with_ids=False)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = table(spark, folder, "documents")
    return count_tokens(docs, "text", "doc_id").withColumn("over_limit", F.col("n_tokens") > 512)
