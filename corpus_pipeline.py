"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, reread from Parquet,
and returns those it keeps with the same columns; the last returns pieces of
token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishflow.llm.jaccard import near_duplicate_components
from dishflow.llm.languages import identify_languages, train_language_model
from dishflow.llm.mixing import mix_sources
from dishflow.llm.outliers import quality_outliers
from dishflow.llm.packing import pack_documents
from dishflow.llm.queries import source_weights, table
from dishflow.llm.written import written

# A document belongs to a language when most of its words do; below this share it is a jumble.
LEAST_SHARE = 0.4


MAIN = ("doc_id", "text", "lang", "source")


def _apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Give columns that no stage reads names that no stage uses; also returns how to undo it."""
    extra = {c: f"extra_{k}" for k, c in enumerate(docs.columns) if c not in MAIN}
    return docs.withColumnsRenamed(extra), {new: old for old, new in extra.items()}


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are mainly in one known language."""
    docs, names = _apart(docs)
    carried = [c for c in docs.columns if c != "text"]
    found = identify_languages(docs, train_language_model(docs), "text", *carried, keep_text=True)
    kept = found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SHARE))
    return kept.select(*docs.columns).withColumnsRenamed(names)


def of_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose statistics are not outliers in their language and source."""
    docs, names = _apart(docs)
    return quality_outliers(docs, keep_text=True).where("kept").select(*docs.columns).withColumnsRenamed(names)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates; rows without an id stay."""
    groups = near_duplicate_components(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns).union(docs.where("doc_id is null"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until every source has its share of the words."""
    docs, names = _apart(docs)
    uses = mix_sources(docs, source_weights(docs)).where("mix_times > 0")
    repeated = uses.withColumn("use", F.explode(F.sequence(F.lit(1), F.col("mix_times"))))
    return repeated.select(*docs.columns).withColumnsRenamed(names)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language identification", with_language),
    ("quality rules", of_quality),
    ("near duplicates", without_near_duplicates),
    ("source mixing", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus")
    return docs
