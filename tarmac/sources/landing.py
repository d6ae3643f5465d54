"""The landing zone: landed flight lines of both export layouts, and their deliveries.

Every flight table here is read with a declared schema, so a layout change
fails loudly instead of shifting values between columns. The two layouts are
always matched by column name.

Scale notes. The flight tables are the large inputs; ``landed_files`` has one
row per delivered file. Picking each file's latest delivery is an aggregate
over ``landed_files`` (map-side combined, so a file delivered many times is no
hot group); the result has one row per file and is joined back with a left
semi join, which adaptive execution turns into a broadcast when its measured
size is under the broadcast threshold and a shuffle join otherwise. Lines are
then dealt out anew by ``(delivery_id, line_number)`` to remove repeated ones, so
a delivery that holds a third of all lines spreads over every task, and adaptive
execution may split it in the join. The number of tasks for that grows with the
landed bytes, so the memory of a task does not.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.parsing import parse_int
from tarmac.schema import (
    CARRIERS_SCHEMA, CURRENT_SCHEMA, FIELDS, INT_FIELDS, LANDING_COLUMNS,
    LEGACY_INT_FIELDS, LEGACY_SCHEMA, MISSING_TOKEN,
)
from tarmac.sources import storage

FLIGHT_RECORDS = "flight_records"
FLIGHT_RECORDS_LEGACY = "flight_records_legacy"
LANDED_FILES = "landed_files"
CARRIERS = "carriers"

LINE_KEY = ["delivery_id", "line_number"]

#: Landed bytes for each task that removes repeated lines, some 400,000 lines.
BYTES_PER_TASK = 8 << 20


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of current-layout files, every field as landed text."""
    return spark.read.schema(CURRENT_SCHEMA).parquet(table_path(data_dir, FLIGHT_RECORDS))


def read_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the older export, with its own field order and int-typed fields."""
    return spark.read.schema(LEGACY_SCHEMA).parquet(table_path(data_dir, FLIGHT_RECORDS_LEGACY))


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery of a file."""
    df = spark.read.parquet(table_path(data_dir, LANDED_FILES))
    return df.select(
        F.col("delivery_id").cast("bigint").alias("delivery_id"),
        F.col("source_file").cast("string").alias("source_file"),
        F.col("layout").cast("string").alias("layout"),
        F.col("data_year").cast("int").alias("data_year"),
        F.col("delivered_at").cast("timestamp_ntz").alias("delivered_at"),
        F.col("declared_lines").cast("bigint").alias("declared_lines"),
    )


def read_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier lookup, code to description."""
    return spark.read.schema(CARRIERS_SCHEMA).parquet(table_path(data_dir, CARRIERS))


def stack_as_text(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union all of both layouts as text, matched by name, in current field order.

    Legacy int fields are written as plain decimal digits; nulls stay null.
    """
    cols = list(LANDING_COLUMNS) + list(FIELDS)
    cur = current.select(*[F.col(c) for c in cols])
    leg = legacy.select(
        *LANDING_COLUMNS,
        *[F.col(f).cast("string").alias(f) if f in LEGACY_INT_FIELDS else F.col(f) for f in FIELDS],
    )
    return cur.unionByName(leg)


def type_fields(df: DataFrame, int_typed=(), keep=LANDING_COLUMNS) -> DataFrame:
    """Parse the 24 integer fields of landed text; text fields stay exactly as given.

    ``int_typed`` names fields already stored as int, which keep their values.
    A text field equal to the missing token becomes null. The columns in
    ``keep`` stay as they are.
    """
    out = []
    for f in FIELDS:
        if f in INT_FIELDS:
            out.append((F.col(f).cast("int") if f in int_typed else parse_int(f)).alias(f))
        else:
            out.append(F.when(F.col(f) != F.lit(MISSING_TOKEN), F.col(f)).alias(f))
    return df.select(*keep, *out)


def typed_lines(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both layouts parsed into the typed schema, matched by name; every line kept."""
    return type_fields(current).unionByName(type_fields(legacy, LEGACY_INT_FIELDS))


def latest_delivery_ids(landed_files: DataFrame) -> DataFrame:
    """The delivery_id of each source_file's latest delivery (delivered_at, then delivery_id)."""
    latest = landed_files.groupBy("source_file").agg(
        F.max(F.struct("delivered_at", "delivery_id")).alias("latest")
    )
    return latest.select(F.col("latest.delivery_id").alias("delivery_id"))


def deliveries_with_order(landed_files: DataFrame) -> DataFrame:
    """landed_files with ``superseded``: another delivery of the same file is later."""
    latest = landed_files.groupBy("source_file").agg(
        F.max(F.struct("delivered_at", "delivery_id")).alias("latest")
    )
    return landed_files.join(latest, "source_file").withColumn(
        "superseded", F.col("delivery_id") != F.col("latest.delivery_id")
    ).drop("latest")


def landed_bytes(spark: SparkSession, data_dir: str) -> int:
    """The stored size of both tables of flight lines."""
    return sum(storage.stored_bytes(spark, table_path(data_dir, t)) for t in (FLIGHT_RECORDS, FLIGHT_RECORDS_LEGACY))


def dealt_out(lines: DataFrame, by: list[str], size: int = 0) -> DataFrame:
    """The lines dealt out by the columns ``by``, to as many tasks as their ``size`` in landed bytes needs.

    The number is fixed, as adaptive execution would merge tasks by their
    compressed bytes, and few bytes can hold very many lines. It is at least
    three for each core, so that cores end at about the same time.
    """
    if not size:
        return lines.repartition(*by)
    return lines.repartition(max(size // BYTES_PER_TASK, 3 * lines.sparkSession.sparkContext.defaultParallelism), *by)


def without_repeats(lines: DataFrame, by: list[str]) -> DataFrame:
    """One line for each combination of the columns ``by``.

    Lines are numbered within their sort order, as ``dropDuplicates`` would carry
    every other column through an aggregate, which is slow for text.
    """
    return lines.withColumn("copy", F.row_number().over(Window.partitionBy(*by).orderBy(*by))).where("copy = 1").drop("copy")


def keep_latest_lines(lines: DataFrame, landed_files: DataFrame, size: int = 0) -> DataFrame:
    """Lines of each file's latest delivery, a repeated line (same delivery and line number) once.

    ``size`` is the number of bytes that hold the lines, where it is known.
    """
    kept = lines.join(latest_delivery_ids(landed_files), "delivery_id", "left_semi")
    return without_repeats(dealt_out(kept, LINE_KEY, size), LINE_KEY)


def ingest_flights(current: DataFrame, legacy: DataFrame, landed_files: DataFrame, size: int = 0) -> DataFrame:
    """The typed flights table: latest delivery of every file, one row per line."""
    return keep_latest_lines(typed_lines(current, legacy), landed_files, size)


def load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flights of every landed file in ``data_dir``, latest deliveries only."""
    return ingest_flights(
        read_current(spark, data_dir), read_legacy(spark, data_dir), read_landed_files(spark, data_dir),
        landed_bytes(spark, data_dir),
    )
