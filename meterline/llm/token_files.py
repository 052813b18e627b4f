"""Token files: the ids of a corpus in ascending order of doc_id, grammar-compressed per shard.

A file is Parquet with one row per shard of a few million ids.  A row holds

* ``part``, ``shard``: the shard's place in the corpus;
* ``doc_ids``: int64 per document (``null_docs`` of them, the first ones, are null);
* ``starts``: int64 per document and one more, where its symbols start;
* ``tokens``: int64 per document, its number of ids;
* ``first_rule``, ``rules``: two uint32 per rule, the pair that its symbol stands for;
* ``lengths``: uint32 per rule, the number of ids it expands to;
* ``symbols``: uint32 per symbol, documents end to end.

All numbers are little-endian.  A document is read from its own symbols and the
rules, without the rest of the shard.  A null or empty text has its end id alone;
rows that repeat a doc_id are kept side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.grammar import Decoder, compress
from meterline.llm.tokens import ENCODE_BYTES, encoder, frugal, with_end
from meterline.llm.words import steps

#: Ids in a shard, from which its last document may stick out.
SHARD_TOKENS = 3_000_000
FILE = "part int, shard int, n_tokens long, null_docs long, doc_ids binary, starts binary, tokens binary, first_rule long, rules binary, lengths binary, symbols binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def _row(part: int, shard: int, doc_ids: pa.ChunkedArray, ids: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    grammar = compress(ids, lengths)
    numbers = doc_ids.fill_null(0).to_numpy().astype("<i8")
    row = {
        "part": part, "shard": shard, "n_tokens": len(ids), "null_docs": doc_ids.null_count,
        "doc_ids": numbers.tobytes(), "starts": grammar.documents.astype("<i8").tobytes(), "tokens": lengths.astype("<i8").tobytes(),
        "first_rule": grammar.first_rule, "rules": grammar.rules.astype("<u4").tobytes(),
        "lengths": grammar.expansion_lengths().astype("<u4").tobytes(), "symbols": grammar.symbols.astype("<u4").tobytes(),
    }
    kinds = {"part": pa.int32(), "shard": pa.int32()}
    return pa.record_batch({k: pa.array([v], pa.binary() if isinstance(v, bytes) else kinds.get(k, pa.int64())) for k, v in row.items()})


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole text, append ``end_id``, and write the token files to a new folder."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        part, shard = TaskContext.get().partitionId(), 0
        ids, sizes, doc_ids, held = [], [], [], 0
        for batch in steps(batches, limit=ENCODE_BYTES):
            flat, lengths = with_end(*encode(batch.column("text")), end_id)
            ids.append(flat)
            sizes.append(lengths)
            doc_ids.append(batch.column("doc_id"))
            held += len(flat)
            if held >= SHARD_TOKENS:
                yield _row(part, shard, pa.chunked_array(doc_ids), np.concatenate(ids), np.concatenate(sizes))
                ids, sizes, doc_ids, held, shard = [], [], [], 0, shard + 1
        if sizes:
            yield _row(part, shard, pa.chunked_array(doc_ids), np.concatenate(ids), np.concatenate(sizes))

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(frugal(shards), FILE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, the ids of all documents before it, its number of ids, and its ids (little-endian, 32 bits each)."""
    files = spark.read.schema(FILE).parquet(path)
    sizes = files.select("part", "shard", "n_tokens")
    earlier = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select("part", earlier(Window.orderBy("part")).alias("part_start"))
    shards = sizes.select("part", "shard", earlier(Window.partitionBy("part").orderBy("shard")).alias("shard_start"))
    starts = shards.join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name, kind: np.frombuffer(row[name], kind)
                doc_ids, symbols, tokens, at = read("doc_ids", "<i8"), read("symbols", "<u4"), read("tokens", "<i8"), read("starts", "<i8")
                decoder = Decoder(row["first_rule"], read("rules", "<u4").reshape(-1, 2), read("lengths", "<u4").astype(np.int64))
                first = row["start"] + np.cumsum(tokens) - tokens
                step = max(1, len(doc_ids) // 8)
                for i in range(0, len(doc_ids), step):
                    own = slice(i, i + step)
                    ids, _ = decoder.decode(symbols[at[i] : at[min(i + step, len(doc_ids))]])
                    bounds = np.concatenate([[0], np.cumsum(tokens[own])]).astype(np.int32) * 4
                    blob = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)])
                    null = np.arange(i, i + len(bounds) - 1) < row["null_docs"]
                    yield pa.record_batch([pa.array(doc_ids[own], mask=null), pa.array(first[own]), pa.array(tokens[own]), blob], ["doc_id", "start", "n_tokens", "ids"])

    return files.drop("n_tokens").join(starts, ["part", "shard"]).mapInArrow(decode, DOCUMENTS)


def read_document(row: dict, number: int) -> np.ndarray:
    """The ids of one document of a shard, decoded from its own symbols."""
    at = np.frombuffer(row["starts"], "<i8")
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    decoder = Decoder(row["first_rule"], rules, np.frombuffer(row["lengths"], "<u4").astype(np.int64))
    return decoder.decode(np.frombuffer(row["symbols"], "<u4")[at[number] : at[number + 1]])[0]


__all__ = ["FILE", "SHARD_TOKENS", "read_document", "read_token_files", "write_token_files"]
