"""The text operators over a folder of Parquet tables, one function per job.

Every function takes the session and the folder.  Texts, spans and ids stay in
the operators; these jobs return a digest row per document that can be compared
between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.bpe import BpeColumns
from tramline.llm.collocations import collocations
from tramline.llm.jaccard_join import similar_documents
from tramline.llm.language_id import UNKNOWN, identify_languages, learn_languages
from tramline.llm.line_dedup import dedup_lines
from tramline.llm.mixing import drifting_weights, mix_sources
from tramline.llm.quality_classifier import score_quality, train_quality_model
from tramline.llm.quality_rules import apply_rules, toxic_terms
from tramline.llm.simhash import link_fingerprints
from tramline.llm.spelling import spelling_variants
from tramline.llm.substring_dedup import cut_repeats
from tramline.llm.text import words
from tramline.llm.topk_search import nearest

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SOURCE_DRIFTS = (-0.5, 0.25, 0.75)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes, in training order.

    The source that weighs most leads early on and gives way to the others.
    """
    docs = table(spark, source_dir, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    mixed = mix_sources(docs, drifting_weights(docs, SOURCE_WEIGHTS, SOURCE_DRIFTS))
    return (mixed.select("doc_id", "size", "source_size", "target", "taken",
                         F.get("uses", F.lit(0))["position"].alias("position"))
            .repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id"))


def encode_documents(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every text as byte-level BPE ids and decoded again, as counts and digests."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    bpe = BpeColumns(spark, path)
    coded = table(spark, source_dir, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))


def dedup_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once lines that three or more share stand in one only."""
    docs = table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("n_lines", F.size(F.split("text", "\n", -1)).cast("long"))
    return dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule measures of every document and whether the quality rules keep it."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    terms = toxic_terms(docs, table(spark, source_dir, "labels").select("doc_id", "toxic"))
    return apply_rules(docs, terms=terms).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rule")


def identify_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main language of every text, learned from three quarters of the documents."""
    docs = table(spark, source_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    model = learn_languages(docs.where(~F.coalesce("held_out", F.lit(False))))
    main = F.get("languages", F.lit(0))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages")


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def good_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents labelled good: of high quality and not toxic."""
    return table(spark, source_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good"))


def classify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that each document is good training text, and whether it is kept."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "source", "lang")
    model = train_quality_model(docs, good_labels(spark, source_dir))
    return score_quality(docs, model).select(
        "doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def join_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar texts of every document."""
    return similar_documents(table(spark, source_dir, "documents").select("doc_id", "text"))


def cut_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one holds."""
    return cut_repeats(table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def link_similar_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the documents that near fingerprints connect it to."""
    return link_fingerprints(table(spark, source_dir, "documents").select("doc_id", "text"))


def rank_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(table(spark, source_dir, "documents").select("lang", "text"))


def group_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent words of all documents, each with the word it is a variant of."""
    return spelling_variants(table(spark, source_dir, "documents").select("doc_id", "text"))
