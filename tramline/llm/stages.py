"""Stages that turn raw documents into training text.

Each takes the session, the documents left by the stage before and the folder
of the input tables.  All but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.bpe import tokenize
from tramline.llm.jaccard_join import similar_documents
from tramline.llm.line_dedup import dedup_lines
from tramline.llm.mixing import drifting_weights, mix_sources, training_order
from tramline.llm.quality_classifier import score_quality, train_quality_model
from tramline.llm.queries import SOURCE_DRIFTS, SOURCE_WEIGHTS, good_labels
from tramline.llm.text import words

GOOD_FROM = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = train_quality_model(docs, good_labels(spark, source_dir))
    return score_quality(docs, model).where(F.col("quality_score") >= GOOD_FROM).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lines that three or more documents share stay in one of them; ``n_chars`` follows the text."""
    return dedup_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near duplicates.

    Rows are told apart by a hash of id and text, so missing and repeated ids
    lose no text; of rows that repeat both, one stays.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    classes = similar_documents(rows, key="_row").where(F.col("_row") == F.col("class_id")).select("_row")
    return rows.join(classes, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix takes them.

    Training takes whole documents here: where the demand for a source ends
    inside a document, the document counts as taken from half of it on.
    """
    sized = docs.select(F.struct("*").alias("document"), "doc_id", "source",
                        F.size(words(F.col("text"))).cast("long").alias("size"))
    mixed = mix_sources(sized, drifting_weights(docs, SOURCE_WEIGHTS, SOURCE_DRIFTS))
    return training_order(mixed).where(2 * F.col("words") >= F.col("size")).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every text with its token ids in ``ids``."""
    return tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
