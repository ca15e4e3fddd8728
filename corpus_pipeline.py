"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source directory, whose
labelled documents are used to train the two classifiers. All but the last stage return document rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barcast.llm.jaccard_join import drop_near_duplicates
from barcast.llm.mixing import mix_sources
from barcast.llm.queries import (
    DECISION_SCORE,
    packing_plan,
    quality_model,
    read_table,
    toxicity_model,
)
from barcast.llm.tables import checkpoint_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents below the quality threshold. Null and empty texts are scored like any other."""
    scored_df = quality_model(spark, sf_dir).score(docs)
    return scored_df.filter(col("score") >= DECISION_SCORE).select(DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents at or above the toxicity threshold. Null and empty texts are scored like any other."""
    scored_df = toxicity_model(spark, sf_dir).score(docs)
    return scored_df.filter(col("score") < DECISION_SCORE).select(DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group. Texts without words are never duplicates."""
    return drop_near_duplicates(docs).select(DOCUMENT_COLUMNS)


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving document IDs. Null counts as a single source."""
    return mix_sources(docs).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences; ``copy`` distinguishes repeated documents. Null text is treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("source_mixing", even_out_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir), name)
    return docs
