"""Entry points that run each corpus operator on a folder of Parquet tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from barcast.errors import SourceError
from barcast.llm.chat import format_chats
from barcast.llm.embedding_dedup import embedding_groups
from barcast.llm.jaccard_join import near_duplicate_groups
from barcast.llm.labelled import Holdout
from barcast.llm.licenses import license_spans, summarize_licenses
from barcast.llm.mixing import mix_sources, word_count
from barcast.llm.model_store import load_quality_model, load_toxicity_model
from barcast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from barcast.llm.quality_classifier import QualityModel, fit_quality_model
from barcast.llm.quality_rules import apply_quality_rules
from barcast.llm.tables import checkpoint_table
from barcast.llm.token_counts import UnigramVocabulary, with_token_counts
from barcast.llm.toxicity import ConstantModel, ToxicityModel, fit_toxicity_model

# Labels of holdout documents are excluded from training so they can be used for evaluation.
QUALITY_HOLDOUT = Holdout(folds=3, remainder=1)
TOXICITY_HOLDOUT = Holdout(folds=5, remainder=0)
DECISION_SCORE = 0.5

# The executor and the Python worker each hold several off-heap copies of a batch.
ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules certified for its language."""
    return apply_quality_rules(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return summarize_licenses(license_spans(read_table(spark, folder, "documents")))


def quality_scores(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Score document quality with a saved model, or fit one on the folder's labels if none is given."""
    model = (
        load_quality_model(spark, model_folder)
        if model_folder
        else quality_model(spark, folder)
    )
    return _select_predictions(
        model.score(read_table(spark, folder, "documents")), QUALITY_HOLDOUT
    )


def toxicity_scores(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Score document toxicity with a saved model, or fit one on the folder's labels if none is given."""
    model = (
        load_toxicity_model(spark, model_folder)
        if model_folder
        else toxicity_model(spark, folder)
    )
    return _select_predictions(
        model.score(read_table(spark, folder, "documents")), TOXICITY_HOLDOUT
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label using a cosine similarity threshold of 0.98."""
    return embedding_groups(read_table(spark, folder, "embeddings"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build a source-balanced mixture the size of the corpus, with one row per document occurrence."""
    word_counts = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count().alias("n_tokens")
    )
    return mix_sources(
        checkpoint_table(word_counts, "word-counts"), tokens=col("n_tokens")
    )


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in 2,048-token sequences."""
    return packing_plan(read_table(spark, folder, "documents"), tokenizer_folder)


def training_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Build the packed training sequences with their token ids and source documents."""
    pieces = tokenize_and_split(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_folder),
    )
    return assemble_sequences(pack_pieces(pieces))


def chat_records(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with the spans included in the loss."""
    return format_chats(read_table(spark, folder, "conversations"))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_folder)
    )
    return with_token_counts(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id", "n_tokens"
    )


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table, setting an Arrow batch size limit suited to text if the session has none."""
    spark.conf.set(
        ARROW_BATCH_LIMIT, spark.conf.get(ARROW_BATCH_LIMIT, str(ARROW_BATCH_BYTES))
    )
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit the quality classifier on the folder's documents and labels, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~QUALITY_HOLDOUT.contains())
    return fit_quality_model(read_table(spark, folder, "documents"), labels)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel | ConstantModel:
    """Fit the toxicity classifier on the folder's documents and labels, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~TOXICITY_HOLDOUT.contains())
    return fit_toxicity_model(read_table(spark, folder, "documents"), labels)


def packing_plan(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Assign document pieces to sequences, replacing their token ids with a checksum."""
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_folder)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def resolve_tokenizer_path(filename: str, tokenizer_folder: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_folder``, falling back to ``$TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise SourceError(
            f"pass the folder that holds {filename}, or set {TOKENIZER_FOLDER_VARIABLE}"
        )
    return os.path.join(folder, filename)


def _select_predictions(scored_df: DataFrame, holdout: Holdout) -> DataFrame:
    predicted = (col("score") >= DECISION_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        holdout.contains().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
