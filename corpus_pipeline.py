"""From raw documents to encoded training text, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramline.llm import stages
from tramline.llm.text import written

STAGES = [
    ("quality classifier", stages.keep_good_documents),
    ("line dedup", stages.drop_shared_lines),
    ("near duplicates", stages.keep_one_of_each_class),
    ("source mix", stages.mix_to_weights),
    ("byte-level BPE", stages.encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``; each is written and read again by the next."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
