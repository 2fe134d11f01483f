"""The corpus jobs over a folder of tables, each a function (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm.bin_completion import pack_documents
from velostat.llm.contamination import find_leaks
from velostat.llm.encoding import default_tokenizer
from velostat.llm.id_matrices import packed_matrices
from velostat.llm.line_dedup import drop_repeated_lines
from velostat.llm.main_text import extract_main_text, fit_extractor
from velostat.llm.max_score import highest_products
from velostat.llm.part_codes import code_vectors, codebooks_digest, with_label_error
from velostat.llm.prefix_forest import nearest_neighbours
from velostat.llm.quality import fit_quality, score_quality
from velostat.llm.simhash import near_duplicates
from velostat.llm.source_divergence import source_divergence
from velostat.llm.substring_dedup import drop_repeated_passages
from velostat.llm.token_counts import count_tokens


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def id_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed matrices of 2048 token ids a row."""
    return packed_matrices(_table(spark, data_dir, "documents"), default_tokenizer())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 1024 tokens."""
    return count_tokens(_table(spark, data_dir, "documents"), default_tokenizer())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in the fewest sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), default_tokenizer())


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, at most four differing bits."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the document's id."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that equal an earlier one or, from 20 characters on, come within two edits of one."""
    return drop_repeated_lines(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document. A third of the ids, by checksum, is never used for training."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_quality(documents.select("doc_id", "text"), fit_quality(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, data_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"), fit_extractor(pages))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 or more words that occur earlier."""
    return drop_repeated_passages(_table(spark, data_dir, "documents")).drop("text")


def part_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 parts for every vector, with its error and that of all vectors with its label."""
    coded, codebooks = code_vectors(_table(spark, data_dir, "embeddings"))
    digest = F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    return with_label_error(spark, coded).select("vec_id", "code", "error", "label_error", digest)


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return highest_products(vectors, vectors.where("vec_id % 50 = 0"))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source are from those of the others, and the terms it stands out by."""
    return source_divergence(_table(spark, data_dir, "documents"))
