"""Token tables: a corpus as compressed, checksummed blocks of token ids, in document order.

A token table is a folder of Parquet files with one row per block of whole
documents. Spark's writer commits them, so lost or repeated tasks leave no
half-written file, and a reader can take any block alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import rangecoder
from tarmac.llm.tokens import default_vocabulary, shared_encoder
from tarmac.sources import storage

END_ID = 0  # follows every document
_BLOCK = (
    "part long, before long, doc_ids array<long>, lengths array<long>, n_ids long, id_limit long, crc32 long, ids binary"
)


def write_token_table(
    docs: DataFrame, path: str, vocabulary: str | None = None, id_limit: int = 50_257, block_ids: int = 1 << 22
) -> None:
    """Encode every whole text of ``docs`` and write the ids to ``path``, in ascending order of ``doc_id``.

    A null text is empty; each document ends with :data:`END_ID`. Blocks close
    after the document that fills ``block_ids`` ids. Rows without a doc_id come
    first, and rows that share one stay next to each other. Other columns are
    ignored.
    """
    vocabulary = vocabulary or default_vocabulary()

    def block(part: int, before: int, doc_ids: list, parts: list[bytes]) -> pd.DataFrame:
        data = b"".join(parts)
        ids = np.frombuffer(data, "<u4")
        return pd.DataFrame(
            {
                "part": [part],
                "before": [before],
                "doc_ids": [doc_ids],
                "lengths": [[len(p) // 4 for p in parts]],
                "n_ids": [len(ids)],
                "id_limit": [id_limit],
                "crc32": [zlib.crc32(data)],
                "ids": [rangecoder.encode(ids.astype(np.int64), id_limit)],
            }
        )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = shared_encoder(vocabulary), END_ID.to_bytes(4, "little")
        part, before, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        parts: list[bytes] = []
        for batch in batches:
            for doc_id, text in zip(batch.doc_id.astype(object), batch.text):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                parts.append(encoder(text) + end)
                size += len(parts[-1]) // 4
                if size >= block_ids:
                    yield block(part, before, doc_ids, parts)
                    before, size, doc_ids, parts = before + size, 0, [], []
        if parts:
            yield block(part, before, doc_ids, parts)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(encode, _BLOCK).write.parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids before it in the table) and ids (unsigned 32-bit, little-endian).

    A block whose ids don't match its checksum stops the job.
    """
    blocks = spark.read.schema(_BLOCK).parquet(path)
    by_first = Window.orderBy(F.col("first").asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (  # one row per file of the table
        blocks.groupBy("part")
        .agg(F.min_by(F.col("doc_ids")[0], "before").alias("first"), F.sum("n_ids").alias("size"))
        .select("part", F.coalesce(F.sum("size").over(by_first), F.lit(0)).alias("base"))
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                data = rangecoder.decode(b.ids, b.n_ids, b.id_limit).astype("<u4").tobytes()
                if zlib.crc32(data) != b.crc32:
                    raise ValueError(f"token block at id {b.base + b.before} is damaged")
                ends = np.cumsum(b.lengths)
                starts = ends - b.lengths
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(b.doc_ids, dtype="Int64"),
                        "start": b.base + b.before + starts,
                        "ids": [data[4 * i : 4 * j] for i, j in zip(starts, ends)],
                    }
                )

    return blocks.join(parts, "part").mapInPandas(decode, "doc_id long, start long, ids binary")


def token_table_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token table, read it back and return each document's place, length and checksum."""
    path = storage.fresh_folder(spark, "token-table")
    write_token_table(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_token_table(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
