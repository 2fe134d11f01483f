"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a table; all but the last return documents with
the columns that they got. ``run`` writes each stage's result and reads it again as the next one's input,
so a failure repeats one stage at most and no plan grows long.

Every stage takes any columns beside ``doc_id`` and ``text`` along, whatever their names. Null texts count as
empty and stay; rows without an id stay too, since nothing is known to repeat or leak under it. An empty
table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.llm.bin_completion import pack_documents
from velostat.llm.contamination import find_leaks
from velostat.llm.encoding import default_tokenizer
from velostat.llm.line_dedup import drop_repeated_lines
from velostat.llm.quality import fit_quality, score_quality
from velostat.llm.simhash import near_duplicates
from velostat.session import run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, holds for bad."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    score = "score" + "_" * max(map(len, docs.columns))  # longer than any column's name
    return score_quality(docs, fit_quality(docs, labels), score_col=score).where(F.col(score) >= 0.5).select(docs.columns)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier text has, exactly or within two edits; every document stays.

    ``n_chars``, if there is such a column, is counted anew."""
    kept = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once if its row is repeated."""
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    place = "place" + "_" * max(map(len, docs.columns))
    once = Window.partitionBy("doc_id").orderBy("doc_id")
    numbered = docs.join(others, "doc_id", "left_anti").withColumn(place, F.row_number().over(once))
    return numbered.where(F.col("doc_id").isNull() | (F.col(place) == 1)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place what is left in as few sequences of 2048 tokens as possible."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_lines_seen_before),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir`` and return the packed pieces."""
    base = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for k, (_, stage) in enumerate(STAGES):
        path = f"{base}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
