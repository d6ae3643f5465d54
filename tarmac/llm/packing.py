"""Best-fit packing of documents into token sequences of fixed capacity, by hierarchical residual packing.

Pieces are dealt to groups at random, so that each group has long and short
ones even where a source has only one kind, and each group packs its own first.
Nearly full sequences are final; the underfull ones become items themselves and
are packed again, together with those of other groups, up a tree until one group
is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tokens import default_vocabulary, shared_encoder
from tarmac.sources import storage

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACE = "part long, bin long, offset long, used long, goes_on boolean"
_ITEM = "part long, used long, members array<struct<bin:long,shift:long>>, goes_on boolean"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put items into as few bins as best-fit decreasing finds: bin and offset of each item, and each bin's fill."""
    at, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    fill: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where a bin has r free places
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            b, room = len(fill), capacity
            fill.append(0)
        at[i], offset[i] = b, fill[b]
        fill[b] += size
        with_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return at, offset, np.array(fill, np.int64)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    vocabulary: str | None = None,
    full: float = 0.995,
    fan_in: int = 8,
    carry: int = 50_000,
    window: int = 100_000,
) -> DataFrame:
    """Cut every whole text's ids (and an end id of 0) into pieces of at most ``capacity``; give each piece its place.

    Only longer documents are cut: all their pieces are full but the first. A
    sequence filled to ``full`` is final. ``fan_in`` groups of underfull
    sequences are packed again as one, and a group hands on its ``carry``
    emptiest ones at most, which bounds a task. No sequence is lost by that: of
    a packed group only one can be half empty, and where it fits into any other
    it fits into the emptiest. So no two sequences of the result fit into one,
    if ``carry`` is above ``fan_in``. ``window`` is the number of pieces that a
    group has at most, on average; the partitions of ``docs`` don't matter.

    A null text is empty, so its document is one piece of length 1. Every row
    counts: repeated rows are packed as often as they occur. Other columns are
    ignored. Returns doc_id, piece, start, length, ids_crc32, sequence_id and
    offset.
    """
    vocabulary = vocabulary or default_vocabulary()

    least = int(full * capacity)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, row = shared_encoder(vocabulary), TaskContext.get().partitionId() << 40
        for batch in batches:
            rows: list = []
            for doc_id, text in zip(batch.doc_id.astype(object), batch.text):
                ids = encoder(text) + b"\0\0\0\0"
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((None if pd.isna(doc_id) else doc_id, k, i, j - i, zlib.crc32(ids[4 * i : 4 * j])))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            out["doc_id"], out["row"] = out.doc_id.astype("Int64"), np.arange(row, row + len(out))
            row += len(out)
            yield out

    def goes_on(fill: np.ndarray) -> np.ndarray:
        emptiest = np.zeros(len(fill), bool)
        emptiest[np.argsort(fill, kind="stable")[:carry]] = True
        return emptiest & (fill < least)

    def packed_pieces(group: pa.Table) -> pa.Table:
        at, offset, fill = best_fit(group["length"].to_numpy(), capacity)
        places = {"bin": (group["part"][0].as_py() << 40) + at, "offset": offset, "used": fill[at], "goes_on": goes_on(fill)[at]}
        for name, values in places.items():
            group = group.append_column(name, pa.array(values))
        return group

    def merged(items: pd.DataFrame) -> pd.DataFrame:
        at, offset, fill = best_fit(items.used.to_numpy(), capacity)
        members: list[list] = [[] for _ in fill]
        for b, o, own in zip(at, offset, items.members):
            members[b] += [(m["bin"], m["shift"] + int(o)) for m in own]
        return pd.DataFrame({"part": items.part.iloc[0], "used": fill, "members": members, "goes_on": goes_on(fill)})

    with storage.Scratch(docs.sparkSession) as scratch:
        rows = scratch.written(docs.select("doc_id", "text").mapInPandas(cut, f"{_PIECE}, row long"), "cut-pieces")
        groups = max(1, -(-rows.count() // window))
        dealt = rows.withColumn("part", F.expr(f"pmod(xxhash64(row), {groups})")).drop("row")
        pieces = storage.written(dealt.groupBy("part").applyInArrow(packed_pieces, f"{_PIECE}, {_PLACE}"), "pieces")
    items = pieces.where("offset = 0 and goes_on").select(
        "part", "used", F.array(F.struct("bin", F.lit(0).cast("long").alias("shift"))).alias("members")
    )
    moved: DataFrame | None = None
    while True:
        groups = -(-groups // fan_in)
        grouped = items.withColumn("part", F.expr(f"part div {fan_in}"))
        packed = storage.written(grouped.groupBy("part").applyInPandas(merged, _ITEM), "underfull")
        if groups == 1:
            return _placed(pieces, packed if moved is None else moved.unionByName(packed))
        final = packed.where("not goes_on")
        moved = final if moved is None else moved.unionByName(final)
        items = packed.where("goes_on").drop("goes_on")


def _placed(pieces: DataFrame, sequences: DataFrame) -> DataFrame:
    """``pieces`` with the sequences that their bins ended up in; each is named by its first bin."""
    moved = sequences.select(F.col("members")[0]["bin"].alias("sequence_id"), F.explode("members").alias("m")).select(
        F.col("m.bin").alias("bin"), "sequence_id", F.col("m.shift").alias("shift")
    )
    return pieces.join(moved, "bin", "left").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
