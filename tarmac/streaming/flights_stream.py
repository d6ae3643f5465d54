"""Incremental and streaming ingestion of landed deliveries.

The typed flights table is kept as parquet partitioned by ``source_file``.
Each batch of landed lines (a Structured Streaming micro-batch, or one run of
the incremental loader) is merged into it file by file:

1. the batch's lines are parsed exactly as the batch ingest parses them;
2. for every file the batch touches, its stored partition and the batch's
   lines are combined, and only the lines of the file's latest delivery in
   ``landed_files`` (``delivered_at``, then ``delivery_id``) are kept, a
   repeated line once; that delivery may have no lines at all;
3. those partitions are replaced with dynamic partition overwrite, and those
   left without lines are emptied.

The merge is idempotent: replaying a batch after a failure rewrites the same
partitions with the same rows, so a restart from the checkpoint neither loses
nor repeats lines. The per-file winner is an aggregate over ``landed_files``
(map-side combined). Lines are dealt out in blocks of a delivery's lines, so a
file holding a third of all lines is not one hot task, and yet few tasks write
to the partition of a file. The first batch has nothing to replace and is
written at once. Later ones are combined with the stored rows in the session's
shared folder before the overwrite, which also cuts their lineage from the
table being replaced.

Derived results (per-carrier delay means, daily origin delays) are kept as
per-file partial aggregates next to the flights table and replaced together
with the file's partition, so lines of a superseded delivery are retracted
when the later delivery lands. The final answer sums the partials, a table
whose size is files x groups, not lines.

Reads at the end filter the stored lines to each file's latest delivery in
``landed_files``; lines whose delivery has not yet been declared stay stored
but are not reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clock import calendar_date
from tarmac.operators import stats
from tarmac.plans import deliveries as D
from tarmac.schema import (
    CURRENT_SCHEMA, FIELDS, LANDED_FILES_SCHEMA, LANDING_COLUMNS, LEGACY_INT_FIELDS, LEGACY_SCHEMA, TYPED_SCHEMA,
)
from tarmac.sources import landing as L
from tarmac.sources import storage
from tarmac.sources.landing_sql import with_flights

TYPED_COLUMNS = list(LANDING_COLUMNS) + list(FIELDS)
LINE_KEY = L.LINE_KEY

#: Consecutive lines of a delivery that one task merges and writes.
LINES_PER_BLOCK = 1 << 18


def _has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds committed output: a visible file or partition folder.

    Dynamic partition overwrite stages files under a hidden folder and moves
    them in on commit, and writes no ``_SUCCESS`` marker at the table root, so
    the test is for visible entries rather than for the marker.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def _read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    if _has_data(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


class FlightTable:
    """The typed flights table under ``root``, with per-file partial aggregates beside it."""

    PARTIALS = ("carrier_means", "daily_origin")

    def __init__(self, spark: SparkSession, root: str, landed_files: DataFrame, partials=(), size: int = 0):
        """``size``: the landed bytes that a merge may have to deal with, where they are known."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.landed_files = landed_files
        self.partials = tuple(partials)
        self.size = size

    @property
    def flights_path(self) -> str:
        return f"{self.root}/flights"

    def partial_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stored(self) -> DataFrame:
        return _read_table(self.spark, self.flights_path, TYPED_SCHEMA)

    # -- merge --

    def merge(self, typed_batch: DataFrame, files: DataFrame | None = None) -> None:
        """Merge parsed lines into the table, replacing the partitions of ``files`` (source_file).

        ``files`` are those of the batch's lines when not given. A file whose
        latest delivery has no lines ends up without rows.
        """
        batch = typed_batch.select(*TYPED_COLUMNS)
        if not _has_data(self.spark, self.flights_path):
            self._create(batch)
            return
        with storage.Scratch(self.spark) as scratch:
            if files is None:  # a micro-batch is parsed anew each time it is read
                files = batch = scratch.written(batch, "batch")
            # File names of one batch, a list no longer than its deliveries: with it, other partitions aren't read.
            touched = [r.source_file for r in files.select("source_file").distinct().collect()]
            if not touched:
                return
            existing = self.stored().where(F.col("source_file").isin(touched)).select(*TYPED_COLUMNS)
            kept = scratch.written(self._unique_lines(existing.unionByName(batch)), "merged")
            for path, lines in self._tables(kept):
                emptied = self._emptied_partitions(path, touched, kept)
                self._overwrite(lines, path)
                for folder in emptied:  # dynamic overwrite leaves partitions without new rows as they are
                    lines.drop("source_file").limit(0).write.mode("overwrite").parquet(folder)

    def _create(self, batch: DataFrame) -> None:
        """Write the first lines of the table: with none to replace, they are parsed and written once.

        After a stop, the same batch is merged again, which makes the partial aggregates anew.
        """
        self._overwrite(self._unique_lines(batch), self.flights_path)
        for path, lines in self._tables(self.stored())[:-1]:
            self._overwrite(lines, path)

    def _unique_lines(self, lines: DataFrame) -> DataFrame:
        """The lines without those of superseded deliveries, a repeated one once, a delivery's lines in blocks.

        Lines of deliveries that are not declared yet stay; reads leave them out.
        """
        superseded = self.landed_files.select("delivery_id").join(
            L.latest_delivery_ids(self.landed_files), "delivery_id", "left_anti"
        )
        block = F.floor(F.col("line_number") / LINES_PER_BLOCK)
        kept = lines.join(superseded, "delivery_id", "left_anti").withColumn("block", block)
        dealt = L.dealt_out(kept, ["delivery_id", "block"], self.size)
        return L.without_repeats(dealt, [*LINE_KEY, "block"]).select(*TYPED_COLUMNS)

    def drop_superseded(self) -> None:
        """Remove stored lines whose file has a later delivery, which may have brought no lines to merge."""
        redelivered = self.landed_files.groupBy("source_file").count().where("count > 1")
        stored = self.stored().select("source_file", "delivery_id").join(redelivered, "source_file", "left_semi").distinct()
        declared = self.landed_files.select("delivery_id")
        latest = L.latest_delivery_ids(self.landed_files)
        stale = stored.join(declared, "delivery_id", "left_semi").join(latest, "delivery_id", "left_anti")
        self.merge(self.spark.createDataFrame([], TYPED_SCHEMA), stale)

    def _tables(self, lines: DataFrame) -> list[tuple[str, DataFrame]]:
        """Path and new rows of the flights table and of each partial aggregate; the flights come last.

        :meth:`drop_superseded` looks for stale lines in the flights, so after a
        stop it finds those whose partials were not replaced yet.
        """
        # A file's partial results are few; together, they make one file on disk. The number of tasks is given, as
        # adaptive execution would let one task write the results of all files, which are small but many.
        tasks = 3 * self.spark.sparkContext.defaultParallelism
        partials = [(self.partial_path(name), PARTIAL_BUILDERS[name](lines).repartition(tasks, "source_file")) for name in self.partials]
        return [*partials, (self.flights_path, lines)]

    def _emptied_partitions(self, path: str, files: list[str], kept: DataFrame) -> list[str]:
        """Folders of those ``files`` that have rows in the table at ``path`` but none in ``kept``."""
        if not _has_data(self.spark, path):
            return []
        stored = self.spark.read.schema("source_file string").parquet(path).where(F.col("source_file").isin(files))
        gone = stored.select("source_file", F.col("_metadata.file_path").alias("file")).join(
            kept.select("source_file").distinct(), "source_file", "left_anti"
        )
        jvm = self.spark.sparkContext._jvm
        as_path = lambda uri: jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI.create(uri))
        return sorted({as_path(r.file).getParent().toString() for r in gone.select("file").distinct().collect()})

    def _overwrite(self, df: DataFrame, path: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(path))

    def _latest_only(self, lines: DataFrame) -> DataFrame:
        return lines.join(L.latest_delivery_ids(self.landed_files), "delivery_id", "left_semi")

    # -- reads --

    def flights(self) -> DataFrame:
        """Stored lines of each file's latest declared delivery, in the typed column order."""
        return self._latest_only(self.stored()).select(*TYPED_COLUMNS)

    def partial(self, name: str, schema: str) -> DataFrame:
        """Stored partial aggregates of each file's latest declared delivery."""
        path = self.partial_path(name)
        if not _has_data(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self._latest_only(self.spark.read.parquet(path))


def _carrier_partials(lines: DataFrame) -> DataFrame:
    return stats.positive_delay_means(lines, ["source_file", "delivery_id", "UniqueCarrier"]).drop(
        "mean_positive_delay")


def _daily_origin_partials(lines: DataFrame) -> DataFrame:
    dated = lines.withColumn("flight_date", calendar_date()).where(F.col("flight_date").isNotNull())
    return dated.groupBy("source_file", "delivery_id", "flight_date", "Origin").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("Cancelled") == 1).alias("n_cancelled"),
        F.sum(F.col("ArrDelay").cast("bigint")).alias("sum_arr_delay"),
        F.count("ArrDelay").alias("n_arr_delay"),
    )


PARTIAL_BUILDERS = {"carrier_means": _carrier_partials, "daily_origin": _daily_origin_partials}


def typed_current(lines: DataFrame) -> DataFrame:
    return L.type_fields(lines)


def typed_legacy(lines: DataFrame) -> DataFrame:
    return L.type_fields(lines, LEGACY_INT_FIELDS)


# ---- incremental batch loader ----

def load_new_deliveries(spark: SparkSession, data_dir: str, target: str | None = None,
                        max_deliveries: int | None = None) -> DataFrame:
    """Load the deliveries of ``landed_files`` that ``target`` has not loaded yet; return the flights.

    Deliveries are taken in (delivered_at, delivery_id) order, at most
    ``max_deliveries`` per run when given. Their lines are merged into the
    typed flights table under ``target``, then their ids are appended to the
    load log ``target/_loaded``. A run stopped between the two steps merges
    the same deliveries again on the next run, which changes nothing.
    """
    target = target or storage.fresh_folder(spark, "flights")
    landed = L.read_landed_files(spark, data_dir)
    table = FlightTable(spark, target, landed, size=L.landed_bytes(spark, data_dir))
    log_path = f"{target}/_loaded"
    loaded = _read_table(spark, log_path, "delivery_id bigint")
    pending = landed.join(loaded, "delivery_id", "left_anti")
    if max_deliveries is not None:
        # The run's share of deliveries: an id list bounded by max_deliveries.
        ids = [r.delivery_id for r in pending.orderBy("delivered_at", "delivery_id")
               .select("delivery_id").limit(int(max_deliveries)).collect()]
        pending = pending.where(F.col("delivery_id").isin(ids))
    batch_ids = pending.select("delivery_id").checkpoint(eager=True)
    if batch_ids.isEmpty():
        return table.flights()
    lines = typed_current(L.read_current(spark, data_dir)).unionByName(typed_legacy(L.read_legacy(spark, data_dir)))
    files = landed.join(batch_ids, "delivery_id", "left_semi")
    table.merge(lines.join(batch_ids, "delivery_id", "left_semi"), files)
    batch_ids.write.mode("append").parquet(log_path)
    return table.flights()


# ---- streaming ----

def _stream_path(spark: SparkSession, path: str) -> str:
    """The path a file stream watches for a table stored either as a folder or as one file.

    A file source watches a folder, or the files matching a glob. A table
    stored as a single file is watched through a glob that matches exactly its
    name (its first character as a one-character class), so the other tables
    beside it are not picked up.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or fs.getFileStatus(hpath).isDirectory():
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/[{name[0]}]{name[1:]}"


def _line_streams(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    def reader(schema):
        r = spark.readStream.schema(schema)
        if max_files:
            r = r.option("maxFilesPerTrigger", max_files)
        return r
    cur = reader(CURRENT_SCHEMA).parquet(_stream_path(spark, L.table_path(data_dir, L.FLIGHT_RECORDS)))
    leg = reader(LEGACY_SCHEMA).parquet(_stream_path(spark, L.table_path(data_dir, L.FLIGHT_RECORDS_LEGACY)))
    return typed_current(cur).unionByName(typed_legacy(leg))


def run_flight_stream(spark: SparkSession, data_dir: str, target: str, partials=(),
                      landed_files_dir: str | None = None, max_files: int | None = None,
                      current_dir: str | None = None) -> FlightTable:
    """Stream the flight tables of ``data_dir`` into the table under ``target`` until no input is left.

    The stream's checkpoint is ``target/_checkpoint``; running again resumes
    from it. ``landed_files`` is read from ``landed_files_dir`` (default
    ``data_dir``) at every micro-batch, so deliveries declared later count.
    """
    landed_dir = landed_files_dir or data_dir
    size = L.landed_bytes(spark, current_dir or data_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table = FlightTable(spark, target, L.read_landed_files(spark, landed_dir), partials, size)
        table.merge(batch)

    q = (_line_streams(spark, current_dir or data_dir, max_files).writeStream
         .foreachBatch(merge_batch)
         .option("checkpointLocation", f"{target}/_checkpoint")
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    table = FlightTable(spark, target, L.read_landed_files(spark, landed_dir), partials, size)
    table.drop_superseded()
    return table


def stream_flight_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The typed flights table produced by streaming the landed lines; returns it once input is drained."""
    target = target or storage.fresh_folder(spark, "flight-stream")
    return run_flight_stream(spark, data_dir, target).flights()


def stream_carrier_delay_means(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Per-carrier mean positive arrival delay from streamed lines, kept as the table ``target/carrier_delay_means``."""
    target = target or storage.fresh_folder(spark, "carrier-stream")
    table = run_flight_stream(spark, data_dir, target, partials=("carrier_means",))
    return storage.replaced(carrier_means_from_partials(table), f"{target}/carrier_delay_means")


def carrier_means_from_partials(table: FlightTable) -> DataFrame:
    parts = table.partial("carrier_means", "delivery_id bigint, UniqueCarrier string, n_flights bigint, "
                                           "n_delayed bigint, total bigint, source_file string")
    out = parts.groupBy("UniqueCarrier").agg(
        F.sum("n_flights").cast("bigint").alias("n_flights"),
        F.sum("n_delayed").cast("bigint").alias("n_delayed"),
        F.sum("total").cast("bigint").alias("total"),
    )
    return out.withColumn(
        "mean_positive_delay", F.when(F.col("n_delayed") > 0, F.col("total") / F.col("n_delayed"))
    )


def stream_daily_origin_delays(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Flights, cancellations and mean arrival delay per flight date and origin, from streamed lines.

    No watermark is set: a flight reported years late still updates its day.
    """
    target = target or storage.fresh_folder(spark, "origin-stream")
    table = run_flight_stream(spark, data_dir, target, partials=("daily_origin",))
    return daily_origin_from_partials(table)


def daily_origin_from_partials(table: FlightTable) -> DataFrame:
    parts = table.partial("daily_origin", "delivery_id bigint, flight_date date, Origin string, n_flights bigint, "
                                          "n_cancelled bigint, sum_arr_delay bigint, n_arr_delay bigint, "
                                          "source_file string")
    out = parts.groupBy("flight_date", "Origin").agg(
        F.sum("n_flights").cast("bigint").alias("n_flights"),
        F.sum("n_cancelled").cast("bigint").alias("n_cancelled"),
        F.sum("sum_arr_delay").alias("__s"),
        F.sum("n_arr_delay").alias("__n"),
    )
    return out.select(
        "flight_date", "Origin", "n_flights", "n_cancelled",
        F.when(F.col("__n") > 0, F.col("__s") / F.col("__n")).alias("mean_arr_delay"),
    )


def daily_origin_delays(flights: DataFrame) -> DataFrame:
    """The batch form: per flight date and origin over a typed flights table."""
    dated = flights.withColumn("flight_date", calendar_date()).where(F.col("flight_date").isNotNull())
    return dated.groupBy("flight_date", "Origin").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("Cancelled") == 1).alias("n_cancelled"),
        F.avg("ArrDelay").alias("mean_arr_delay"),
    )


def run_line_check_stream(spark: SparkSession, data_dir: str, target: str) -> None:
    """Stream landed_files and the line keys of both flight tables into key tables under ``target``.

    Each micro-batch writes its rows into its own ``batch=<id>`` partition with
    dynamic overwrite, so a replayed batch replaces its earlier output.
    """
    def sink(name):
        def write(batch: DataFrame, batch_id: int) -> None:
            (batch.withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
             .parquet(f"{target}/{name}"))
        return write

    files = spark.readStream.schema(LANDED_FILES_SCHEMA).parquet(
        _stream_path(spark, L.table_path(data_dir, L.LANDED_FILES)))
    keys = spark.readStream.schema(CURRENT_SCHEMA).parquet(
        _stream_path(spark, L.table_path(data_dir, L.FLIGHT_RECORDS))) \
        .select(*LINE_KEY).unionByName(
            spark.readStream.schema(LEGACY_SCHEMA).parquet(
                _stream_path(spark, L.table_path(data_dir, L.FLIGHT_RECORDS_LEGACY)))
            .select(*LINE_KEY))
    for name, stream in (("deliveries", files), ("line_keys", keys)):
        q = (stream.writeStream.foreachBatch(sink(name))
             .option("checkpointLocation", f"{target}/_checkpoint_{name}")
             .trigger(availableNow=True).start())
        q.awaitTermination()


def line_checks_from_tables(spark: SparkSession, target: str) -> DataFrame:
    files = _read_table(spark, f"{target}/deliveries", LANDED_FILES_SCHEMA).select(
        *[f.name for f in LANDED_FILES_SCHEMA.fields]
    )
    keys = _read_table(spark, f"{target}/line_keys", "delivery_id bigint, line_number bigint")
    counts = keys.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("landed"), F.count_distinct("line_number").alias("distinct_lines")
    )
    return D.delivery_line_checks(files, counts)


def stream_delivery_line_checks(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Per-delivery line validation from streamed deliveries and line keys, kept as the table ``target/line_checks``.

    Superseded flags stay current.
    """
    target = target or storage.fresh_folder(spark, "line-check-stream")
    run_line_check_stream(spark, data_dir, target)
    return storage.replaced(line_checks_from_tables(spark, target), f"{target}/line_checks")


# DuckDB statement of the daily origin result over views named like the tables.
DAILY_ORIGIN_DELAYS_SQL = with_flights("""
, d AS (SELECT *, CASE WHEN Month BETWEEN 1 AND 12 AND DayofMonth BETWEEN 1 AND 31
                            AND DayofMonth <= day(last_day(make_date(Year, Month, 1)))
                       THEN make_date(Year, Month, DayofMonth) END AS flight_date FROM flights
        WHERE Year BETWEEN 1 AND 9999)
SELECT flight_date, Origin, count(*) AS n_flights, count(*) FILTER (WHERE Cancelled = 1) AS n_cancelled,
       avg(ArrDelay) AS mean_arr_delay
FROM d WHERE flight_date IS NOT NULL GROUP BY flight_date, Origin
""")
