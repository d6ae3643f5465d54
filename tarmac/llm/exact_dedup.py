"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of fixed size. Equal blocks get one integer name, by
sorting the distinct blocks; then adjacent pairs of names are named the same
way, again and again, until each text has a single name. Texts have equal names
exactly when they are equal, whatever their hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources import storage

_SPACES = r"[\x20\x09-\x0D]+"


def normalised(text: str | Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACES, " ")


def _named(parts: DataFrame, value: str) -> DataFrame:
    """``parts`` (text_id, place, ``value``) with ``value`` replaced by an integer name, one for each distinct value.

    Names are ranks within the sorted distinct values of a hash partition,
    above the partition's own number, so they never collide. They are written
    out before use: a task that runs again can't deal them anew.
    """
    names = storage.written(
        parts.select(value).distinct().sortWithinPartitions(value).withColumn("name", F.monotonically_increasing_id()),
        "block-names",
    )
    return storage.written(parts.join(names, value).select("text_id", "place", "name"), "named-blocks")


def text_names(texts: DataFrame, block_chars: int = 16_384) -> DataFrame:
    """``texts`` (text_id, text) as text_id and name; equal texts, and only they, share a name."""
    # the added character gives an empty text its block
    blocks = F.regexp_extract_all(F.concat("text", F.lit("\x03")), F.lit(rf"(?s).{{1,{block_chars}}}"), F.lit(0))
    named = _named(texts.select("text_id", F.posexplode(blocks).alias("place", "block")), "block")
    while (named.agg(F.max("place")).first()[0] or 0) > 0:
        pairs = named.groupBy("text_id", F.expr("place div 2").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        named = _named(pairs.select("text_id", "place", F.struct("left", "right").alias("pair")), "pair")
    return named.select("text_id", "name")


def exact_groups(docs: DataFrame, block_chars: int = 16_384) -> DataFrame:
    """Group documents whose texts are equal after white-space normalisation; the smallest doc_id of each group stays.

    Block naming decides which texts are equal. It runs on the texts that share
    a 64-bit fingerprint with another one; any other text differs from all.

    A null text is empty. Rows that repeat a doc_id with the same text get the
    same verdict and count once each in group_size; a null doc_id stays only in
    a group without any other. Other columns are ignored. Returns doc_id,
    keep_id, group_size, kept and text_sha256, one row per input row.
    """
    texts = docs.select("doc_id", normalised("text").alias("text"))
    prints = texts.select(
        "doc_id", F.xxhash64("text").alias("print"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    )
    prints = storage.written(prints, "fingerprints")
    # tables that meet rows by a key are written first, so that the join can split a key with very many rows
    shared = storage.written(prints.groupBy("print").count().where("count > 1").select("print"), "shared-prints")
    suspects = texts.withColumn("print", F.xxhash64("text")).join(shared, "print", "left_semi")
    # rows with one doc_id and one text are one text
    text_id = F.struct("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
    names = text_names(suspects.select(text_id.alias("text_id"), "text"), block_chars)
    names = storage.written(names.distinct().select("text_id.*", "name"), "text-names")

    def looked_up(table: DataFrame, how: str) -> DataFrame:
        table = table.withColumnsRenamed({"doc_id": "d", "text_sha256": "s"})
        same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_sha256") == F.col("s"))
        return prints.join(table, same, how).drop("d")

    groups = looked_up(names, "inner").groupBy("name").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("size"))
    verdicts = names.join(storage.written(groups, "text-groups"), "name").drop("name")
    keep_id = F.when(F.col("s").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return looked_up(verdicts, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that stay: one for each text."""
    sha = F.sha2(normalised(docs["text"]).cast("binary"), 256)
    groups = storage.written(exact_groups(docs), "exact-groups")
    dropped = storage.written(groups.where("not kept").select("doc_id", "text_sha256").distinct(), "exact-copies")
    same = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (sha == dropped["text_sha256"])
    left = docs.join(dropped, same, "left_anti")
    if groups.groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        return left
    repeated = [f"_{len(docs.columns)}_{i}" for i in range(2)]  # names that docs can't hold by chance
    return left.withColumns(dict(zip(repeated, (F.col("doc_id"), sha)))).dropDuplicates(repeated).drop(*repeated)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one that stays."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
