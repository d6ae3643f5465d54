"""Incremental and streaming loads end with exactly the batch ingest's rows, however the runs are cut."""

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.plans import deliveries as D
from tarmac.plans import profiling
from tarmac.sources import storage
from tarmac.streaming import flights_stream as S
from tests.support import spark_rows


def _same_rows(a, b):
    got, want = spark_rows(a), spark_rows(b)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_incremental_runs_end_with_batch_ingest(spark, request, which):
    data_dir = request.getfixturevalue(which)
    target = tempfile.mkdtemp(prefix="incremental-")
    want = D.ingest_yearly_files(spark, data_dir)
    n_deliveries = spark.read.parquet(f"{data_dir}/landed_files.parquet").count()
    runs = 0
    while runs <= n_deliveries:
        S.load_new_deliveries(spark, data_dir, target=target, max_deliveries=3)
        runs += 1
        if spark.read.parquet(f"{target}/_loaded").count() >= n_deliveries:
            break
    _same_rows(S.load_new_deliveries(spark, data_dir, target=target), want)
    # a run with nothing new leaves the table as it is
    _same_rows(S.load_new_deliveries(spark, data_dir, target=target), want)


def test_stream_restart_changes_nothing(spark, small_dir):
    target = tempfile.mkdtemp(prefix="stream-")
    want = D.ingest_yearly_files(spark, small_dir)
    _same_rows(S.stream_flight_files(spark, small_dir, target=target), want)
    _same_rows(S.stream_flight_files(spark, small_dir, target=target), want)


@pytest.mark.parametrize("load", [S.load_new_deliveries, S.stream_flight_files])
def test_files_on_disk_equal_the_ingest_after_an_empty_redelivery(spark, small_dir, load):
    data_dir, target = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="redelivered-")
    for table in ("flight_records", "flight_records_legacy"):
        shutil.copy(f"{small_dir}/{table}.parquet", data_dir)
    landed = spark.read.parquet(f"{small_dir}/landed_files.parquet")
    landed.write.parquet(f"{data_dir}/landed_files.parquet")
    load(spark, data_dir, target=target)
    before = D.ingest_yearly_files(spark, data_dir).count()
    # one file comes again without any lines
    again = landed.orderBy("delivery_id").limit(1).withColumns(
        {"delivery_id": F.lit(10**9).cast("long"), "delivered_at": F.expr("delivered_at + interval 9000 days"), "declared_lines": F.lit(0).cast("long")}
    )
    again.select(*[F.col(f.name).cast(f.dataType) for f in landed.schema]).write.mode("append").parquet(f"{data_dir}/landed_files.parquet")
    want = D.ingest_yearly_files(spark, data_dir)
    assert want.count() < before
    _same_rows(load(spark, data_dir, target=target), want)
    _same_rows(spark.read.parquet(f"{target}/flights").select(want.columns), want)


def test_few_tasks_write_the_lines_of_a_file(spark, mid_dir):
    target = tempfile.mkdtemp(prefix="few-files-")
    S.stream_daily_origin_delays(spark, mid_dir, target=target)
    for table in ("flights", "daily_origin"):
        stored = spark.read.parquet(f"{target}/{table}").select("source_file", F.col("_metadata.file_path").alias("file"))
        most = stored.groupBy("source_file").agg(F.count_distinct("file").alias("n")).agg(F.max("n")).first()[0]
        assert most == 1, table


def test_first_lines_are_written_only_where_they_stay(spark, odd_dir, monkeypatch):
    monkeypatch.delattr(storage.Scratch, "written")
    _same_rows(S.load_new_deliveries(spark, odd_dir), D.ingest_yearly_files(spark, odd_dir))
    want = profiling.carrier_delay_means(spark, odd_dir)
    _same_rows(S.stream_carrier_delay_means(spark, odd_dir).select(want.columns), want)


def test_partial_results_of_many_files_are_written_by_many_tasks(spark):
    lines = spark.range(400).selectExpr(
        "id AS delivery_id", "concat('file ', id) AS source_file", "2000 AS Year", "1 AS Month", "1 AS DayofMonth",
        "'AA' AS UniqueCarrier", "'JFK' AS Origin", "0 AS Cancelled", "5 AS ArrDelay",
    )
    table = S.FlightTable(spark, tempfile.mkdtemp(prefix="partials-"), lines, S.FlightTable.PARTIALS)
    *partials, _ = table._tables(lines)
    assert all(rows.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism for _, rows in partials)
