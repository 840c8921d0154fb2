"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next one's ``docs``, so a lost
executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.jobs import MIX_SHARE, MIX_WEIGHTS, pack_training_sequences
from encore.llm.line_rules import apply_line_rules
from encore.llm.mixing import mix_documents, repeating_weights
from encore.llm.passage_dedup import remove_repeated_passages
from encore.llm.simhash import drop_near_duplicates
from encore.session import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rejected documents, and boilerplate lines from the others."""
    return apply_line_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    return remove_repeated_passages(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target sizes."""
    return mix_documents(docs, repeating_weights(docs, MIX_WEIGHTS), MIX_SHARE)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of equal length."""
    return pack_training_sequences(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is written below the checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
