"""Jobs over a folder of corpus tables: ``documents``, ``conversations`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import jaccard_join, language_model, mixing, packing, pii, quality, repeats, resharding, token_files, vector_codes, vectors
from meterline.workspace import join_path, new_work_dir

#: Three curricula that sources take in turn: fading out, fading in, and steady; their weights are 3, 1 and 2.
CURRICULA = (((0.0, 4.5), (1.0, 1.5)), ((0.0, 0.5), (1.0, 1.5)), ((0.0, 2.0), (1.0, 2.0)))


def documents_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(tables_dir, "documents.parquet"))


def tokenizer(name: str) -> str:
    """A file of the tokenizer folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, in training order."""
    plan = mixing.mix_plan(documents_of(spark, tables_dir), CURRICULA, budget=1.5, most_repeats=2.0)
    taken = F.aggregate(F.coalesce("turns", F.array()), F.lit(0).cast("long"), lambda total, turn: total + turn["words"])
    position = F.get("turns", F.lit(0))["position"]
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), position.alias("position")).orderBy("position", "doc_id")


def encode_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and read them back: place, length and checksum of each document's ids."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(documents_of(spark, tables_dir), path, tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: place and checksum of each piece."""
    pieces = packing.pack_documents(documents_of(spark, tables_dir), tokenizer("word_bpe_49k.json"), capacity=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(documents_of(spark, tables_dir))


def reshard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread documents that lie in shards by source evenly over 24 shards, rewrite the shards, and read them back."""
    documents = documents_of(spark, tables_dir).select("doc_id", "text", "source")
    by_source = F.pmod(F.xxhash64("source"), F.lit(24)).cast("int")
    path = new_work_dir(spark, "shards")
    resharding.write_shards(resharding.reshard(documents, by_source, shards=24), path)
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return resharding.read_shards(spark, path).select("doc_id", "size", checksum.alias("text_crc32"), law, "shard", "slot", grown, "old_shard")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every word that 13 words in a row share with an earlier document."""
    cut = repeats.remove_repeats(documents_of(spark, tables_dir), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document, for a similarity of 0.8 or more on five-word shingles."""
    return jaccard_join.join_similar(documents_of(spark, tables_dir), threshold=0.8, size=5)


def search_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    table = spark.read.parquet(join_path(tables_dir, "embeddings.parquet"))
    return vectors.nearest_neighbours(table, F.pmod("vec_id", F.lit(50)) == 0, k=5)


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as 16 bytes, each the number of one of 64 entries, with its error."""
    return vector_codes.code_digests(spark.read.parquet(join_path(tables_dir, "embeddings.parquet")))


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a language model that learns from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(documents_of(spark, tables_dir), held_out)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, checksum and list of the spans of personal data in every document."""
    found = pii.find_personal_data(documents_of(spark, tables_dir))
    count = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    every = F.concat("entities", "terms")
    ordered = F.when(F.size("terms") > 0, F.array_sort(every, lambda a, b: F.signum(a["start"] - b["start"]).cast("int"))).otherwise(F.col("entities"))
    return found.select("doc_id", *map(count, pii.PATTERNS), F.sha2(pii.describe(F.col("entities")), 256).alias("base_sha256"), pii.describe(ordered).alias("spans"))
