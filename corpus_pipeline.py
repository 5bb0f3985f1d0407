"""Clean a corpus for training: five stages from raw documents to piece ids.

Each stage takes the documents that the one before kept, and works on all of them. Stages
are written as Parquet in the shared work folder and read again, so a lost executor
repeats at most the tasks of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.llm import decontamination, line_runs, near_duplicates, pieces, quality
from dwellkit.llm.common import staged
from dwellkit.llm.jobs import GOOD_SCORE
from dwellkit.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents whose lines are mostly bad."""
    field = quality.fit_field(*quality.labelled_sample(docs, read_table(spark, base_dir, "labels")))
    return docs.where(quality.scorer(field)("text") >= GOOD_SCORE)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut lines that many documents repeat; all documents stay."""
    return line_runs.drop_repeated_lines(docs).withColumn(
        "n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and those without an id."""
    copies = near_duplicates.near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti")


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item; those without an id stay."""
    found = decontamination.contamination(docs, read_table(spark, base_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id").hint("merge"), "doc_id", "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The piece ids of each document, and the text that they decode to."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated_documents),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
