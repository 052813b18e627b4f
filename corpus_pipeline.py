"""From raw documents to packed training sequences.

The stages run in order, each on what the one before it kept: judge quality, keep one
of each class of similar documents, sanitise personal data, mix sources, and pack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import jaccard_join, mixing, packing, pii, quality
from meterline.llm.queries import CURRICULA, tokenizer
from meterline.workspace import join_path, new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality.keep(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar ones."""
    return jaccard_join.keep_one(docs, threshold=0.8, size=5)


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without personal data."""
    return pii.sanitise(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, sources mixed by the curriculum."""
    return mixing.mix_documents(docs, CURRICULA, budget=1.5, most_repeats=2.0)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their ids, packed into sequences that follow the training order.

    The mix is stored in that order: files by name, then rows.  Reading alone does not
    keep it, as Spark takes large files first.
    """
    stored = F.struct("_metadata.file_name", "_metadata.row_index")
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), capacity=2048, end_id=1, order=stored)


STAGES = [("quality rules", keep_good), ("similar documents", keep_distinct), ("personal data", sanitise), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing what each keeps to the shared work folder."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for _, stage in STAGES:
        path = new_work_dir(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
