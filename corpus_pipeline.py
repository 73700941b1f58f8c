"""Filters a corpus in stages and segments what is left.

``documents`` go through quality rules, removal of repeated lines, removal of
near copies and benchmark decontamination; the rest is segmented.  Every stage
is written and read again before the next, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import broadcast_if_small, save, table
from scrubline.llm.decontaminate import find_contamination
from scrubline.llm.line_dedup import remove_repeated_lines
from scrubline.llm.near_duplicates import find_near_duplicates
from scrubline.llm.quality import apply_quality_rules
from scrubline.llm.segmentations import MODEL, sample_segmentations


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops what the quality rules reject."""
    return apply_quality_rules(docs, table(spark, sf_dir, "labels")).filter("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that an earlier document has, and documents that consist of such lines only."""
    found = remove_repeated_lines(docs).filter("n_removed = 0 OR clean_text RLIKE '[^ \\t-\\r]'")
    new = {"text": F.col("clean_text"), "n_chars": F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.char_length("clean_text").cast("long"))}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of near copies."""
    dropped = save(find_near_duplicates(docs).filter("NOT kept").select("doc_id"), "near-dropped")
    return docs.join(broadcast_if_small(dropped, 16), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that benchmark passages make up a twentieth of."""
    return find_contamination(docs, table(spark, sf_dir, "benchmark")).filter("NOT contaminated").select("row.*")


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document left."""
    return sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("segmentation", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
