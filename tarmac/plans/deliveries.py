"""Jobs over the landing zone: typed ingest, stacking, delivery checks and data quality.

Every function taking ``(spark, data_dir)`` reads the landed tables from
``data_dir`` and returns a DataFrame. Jobs whose result is a table for others
write it to ``out_dir``, or a fresh shared folder, and return it as read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.parsing import fraction_truncated, integer_text_ok, parse_int
from tarmac.schema import FIELDS, INT_FIELDS, LANDING_COLUMNS, LEGACY_INT_FIELDS
from tarmac.sources import landing as L
from tarmac.sources import storage
from tarmac.sources.landing_sql import parse_int_sql, with_flights

LINE_KEY = L.LINE_KEY


def ingest_yearly_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed flights table: both layouts by name, each file's latest delivery, lines once."""
    return storage.replaced(L.load_flights(spark, data_dir), out_dir or storage.fresh_folder(spark, "flights"))


def stack_layouts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both layouts as raw text, union all by column name; every row and delivery kept."""
    return L.stack_as_text(L.read_current(spark, data_dir), L.read_legacy(spark, data_dir))


def _bad_value(f: str):
    """A present value, not the missing token, that the integer rule rejects."""
    c = F.col(f)
    return c.isNotNull() & (c != "NA") & parse_int(c).isNull()


def unparseable_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per integer field over every landed line: nulls, ``NA`` tokens, unreadable and truncated values.

    One aggregate pass over the stacked text of both layouts, then an unpivot of
    the single result row.
    """
    text = stack_layouts_by_name(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in INT_FIELDS:
        c = F.col(f)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f}__null"),
            F.count_if(c == "NA").alias(f"{f}__na"),
            F.count_if(_bad_value(f)).alias(f"{f}__bad"),
            F.count_if(fraction_truncated(c) & parse_int(c).isNotNull()).alias(f"{f}__frac"),
            F.min(F.when(_bad_value(f), c)).alias(f"{f}__example"),
        ]
    one = text.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(f).alias("field"), F.col("n_rows"),
            F.col(f"{f}__null").alias("n_null"), F.col(f"{f}__na").alias("n_na"),
            F.col(f"{f}__bad").alias("n_bad"), F.col(f"{f}__frac").alias("n_fraction"),
            F.col(f"{f}__example").alias("example_bad"),
        ) for f in INT_FIELDS
    ]))
    return one.select(rows.alias("r")).select("r.*")


def latest_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines kept by the ingest: latest delivery of each file, repeated lines once."""
    text = stack_layouts_by_name(spark, data_dir)
    return L.keep_latest_lines(text, L.read_landed_files(spark, data_dir), L.landed_bytes(spark, data_dir))


def quarantine_rows(text_lines: DataFrame) -> DataFrame:
    """One row per (line, integer field) whose present value the integer rule rejects."""
    cells = F.filter(
        F.array(*[
            F.when(_bad_value(f), F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")))
            for f in INT_FIELDS
        ]),
        lambda x: x.isNotNull(),
    )
    return text_lines.select(*LANDING_COLUMNS, F.explode(cells).alias("cell")).select(
        *LANDING_COLUMNS, "cell.field", "cell.raw"
    )


def quarantine_unparseable_values(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unreadable integer values of the kept lines, with delivery, file and line, for the sender."""
    rows = quarantine_rows(latest_text_lines(spark, data_dir))
    return storage.replaced(rows, out_dir or storage.fresh_folder(spark, "quarantine"))


def write_typed_flights(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the typed flights table and, beside it, the quarantine of unreadable values.

    Both are parquet folders under ``out_dir`` (``flights`` and ``quarantine``),
    replaced when they exist. Returns their paths.
    """
    flights_path, quarantine_path = f"{out_dir}/flights", f"{out_dir}/quarantine"
    ingest_yearly_files(spark, data_dir, flights_path)
    quarantine_unparseable_values(spark, data_dir, quarantine_path)
    return {"flights": flights_path, "quarantine": quarantine_path}


def _line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = L.read_current(spark, data_dir).select(*LINE_KEY).unionByName(
        L.read_legacy(spark, data_dir).select(*LINE_KEY)
    )
    return keys.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("landed"), F.count_distinct("line_number").alias("distinct_lines")
    )


def delivery_line_checks(landed_files: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Per delivery: declared and landed lines, repeats, losses, supersession and a status."""
    d = L.deliveries_with_order(landed_files).join(line_counts, "delivery_id", "left")
    landed = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint")
    declared = F.col("declared_lines").cast("bigint")
    out = d.select(
        "delivery_id", "source_file", declared.alias("declared"), landed.alias("landed"),
        distinct.alias("distinct_lines"), (landed - distinct).alias("repeated"),
        F.greatest(declared - distinct, F.lit(0)).cast("bigint").alias("missing"),
        "superseded",
    )
    status = (
        F.when(F.col("distinct_lines") < F.col("declared"), "short")
        .when(F.col("distinct_lines") > F.col("declared"), "over")
        .when(F.col("repeated") > 0, "repeated")
        .otherwise("ok")
    )
    return out.withColumn("status", status)


def check_delivery_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the validation table: each delivery's landed lines against the count its sender declared."""
    checks = delivery_line_checks(L.read_landed_files(spark, data_dir), _line_counts(spark, data_dir))
    return storage.replaced(checks, out_dir or storage.fresh_folder(spark, "delivery-checks"))


def late_reported_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose Year differs from their file's year, counted per file year and Year."""
    flights = L.load_flights(spark, data_dir).select("delivery_id", "Year")
    files = L.read_landed_files(spark, data_dir).select("delivery_id", "data_year")
    joined = flights.join(files, "delivery_id")
    late = joined.where(~F.col("Year").eqNullSafe(F.col("data_year")))
    return late.groupBy("data_year", "Year").agg(F.count(F.lit(1)).alias("n_flights"))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-content comparison of each consecutive pair of deliveries of a re-delivered file.

    Lines become a SHA-256 digest of their 29 raw values (nulls distinguished
    from any text), counted per delivery; the multiset intersection is the sum
    of the smaller count per digest. Lines of files delivered once are left
    out before any are dealt out.
    """
    files = L.read_landed_files(spark, data_dir)
    w = Window.partitionBy("source_file").orderBy("delivered_at", "delivery_id")
    pairs = files.select(
        "source_file", F.col("delivery_id").alias("before_delivery_id"),
        F.lead("delivery_id").over(w).alias("after_delivery_id"),
    ).where(F.col("after_delivery_id").isNotNull())
    compared = pairs.select(F.explode(F.array("before_delivery_id", "after_delivery_id")).alias("delivery_id"))
    lines = L.read_current(spark, data_dir).join(compared, "delivery_id", "left_semi").dropDuplicates(LINE_KEY)
    content = F.sha2(F.to_json(F.struct(*[F.col(f) for f in FIELDS])), 256)
    counts = lines.groupBy("delivery_id", content.alias("content")).agg(F.count(F.lit(1)).alias("n"))
    before = pairs.join(counts.withColumnRenamed("delivery_id", "before_delivery_id"), "before_delivery_id") \
        .withColumnRenamed("n", "nb").drop("after_delivery_id")
    after = pairs.join(counts.withColumnRenamed("delivery_id", "after_delivery_id"), "after_delivery_id") \
        .withColumnRenamed("n", "na").drop("after_delivery_id")
    both = before.join(after, ["source_file", "before_delivery_id", "content"], "full_outer")
    nb, na = F.coalesce(F.col("nb"), F.lit(0)), F.coalesce(F.col("na"), F.lit(0))
    sums = both.groupBy("source_file", "before_delivery_id").agg(
        F.sum(F.least(nb, na)).alias("common"), F.sum(nb).alias("sb"), F.sum(na).alias("sa")
    )
    out = pairs.join(sums, ["source_file", "before_delivery_id"], "left")
    common = F.coalesce(F.col("common"), F.lit(0)).cast("bigint")
    return out.select(
        "source_file", "before_delivery_id", "after_delivery_id", common.alias("common"),
        (F.coalesce(F.col("sb"), F.lit(0)) - common).cast("bigint").alias("only_before"),
        (F.coalesce(F.col("sa"), F.lit(0)) - common).cast("bigint").alias("only_after"),
    )


# ---- DuckDB statements of the same results, over views named like the tables ----

INGEST_YEARLY_FILES_SQL = with_flights("SELECT * FROM flights")

_TEXT_COLS = ", ".join(
    ["delivery_id", "source_file", "line_number"]
    + [f"CAST({f} AS VARCHAR) AS {f}" for f in FIELDS]
)
STACK_LAYOUTS_BY_NAME_SQL = (
    f"SELECT {_TEXT_COLS} FROM flight_records UNION ALL SELECT {_TEXT_COLS} FROM flight_records_legacy"
)


def _unparseable_sql() -> str:
    parts = []
    for f in INT_FIELDS:
        bad = f"({f} IS NOT NULL AND {f} <> 'NA' AND ({parse_int_sql(f)}) IS NULL)"
        frac = (
            f"({parse_int_sql(f)}) IS NOT NULL AND regexp_matches(trim({f}, ' '), '\\.[0-9]+$')"
        )
        parts.append(
            f"SELECT '{f}' AS field, count(*) AS n_rows, count(*) FILTER (WHERE {f} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {f} = 'NA') AS n_na, count(*) FILTER (WHERE {bad}) AS n_bad, "
            f"count(*) FILTER (WHERE {frac}) AS n_fraction, min({f}) FILTER (WHERE {bad}) AS example_bad "
            f"FROM stacked"
        )
    return f"WITH stacked AS ({STACK_LAYOUTS_BY_NAME_SQL})\n" + "\nUNION ALL\n".join(parts)


UNPARSEABLE_FIELD_COUNTS_SQL = _unparseable_sql()


def _quarantine_sql() -> str:
    parts = [
        f"SELECT delivery_id, source_file, line_number, '{f}' AS field, {f} AS raw FROM kept "
        f"WHERE {f} IS NOT NULL AND {f} <> 'NA' AND ({parse_int_sql(f)}) IS NULL"
        for f in INT_FIELDS
    ]
    return (
        f"WITH stacked AS ({STACK_LAYOUTS_BY_NAME_SQL}),\n"
        "kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id, line_number) AS rn "
        "FROM stacked WHERE delivery_id IN (SELECT arg_max(delivery_id, (delivered_at, delivery_id)) "
        "FROM landed_files GROUP BY source_file)) WHERE rn = 1)\n" + "\nUNION ALL\n".join(parts)
    )


QUARANTINE_UNPARSEABLE_VALUES_SQL = _quarantine_sql()

CHECK_DELIVERY_LINES_SQL = """
WITH lines AS (
  SELECT delivery_id, line_number FROM flight_records
  UNION ALL SELECT delivery_id, line_number FROM flight_records_legacy),
c AS (SELECT delivery_id, count(*) AS landed, count(DISTINCT line_number) AS distinct_lines
      FROM lines GROUP BY delivery_id),
d AS (
  SELECT f.delivery_id, f.source_file, f.declared_lines AS declared,
         coalesce(c.landed, 0) AS landed, coalesce(c.distinct_lines, 0) AS distinct_lines,
         EXISTS (SELECT 1 FROM landed_files g WHERE g.source_file = f.source_file
                 AND (g.delivered_at > f.delivered_at
                      OR (g.delivered_at = f.delivered_at AND g.delivery_id > f.delivery_id))) AS superseded
  FROM landed_files f LEFT JOIN c USING (delivery_id))
SELECT delivery_id, source_file, declared, landed, distinct_lines, landed - distinct_lines AS repeated,
       greatest(declared - distinct_lines, 0) AS missing, superseded,
       CASE WHEN distinct_lines < declared THEN 'short' WHEN distinct_lines > declared THEN 'over'
            WHEN landed - distinct_lines > 0 THEN 'repeated' ELSE 'ok' END AS status
FROM d
"""

LATE_REPORTED_FLIGHTS_SQL = with_flights("""
SELECT l.data_year, f.Year, count(*) AS n_flights
FROM flights f JOIN landed_files l USING (delivery_id)
WHERE f.Year IS DISTINCT FROM l.data_year
GROUP BY l.data_year, f.Year
""")

REDELIVERY_CHANGES_SQL = f"""
WITH pairs AS (
  SELECT * FROM (SELECT source_file, delivery_id AS before_delivery_id,
    lead(delivery_id) OVER (PARTITION BY source_file ORDER BY delivered_at, delivery_id) AS after_delivery_id
    FROM landed_files) WHERE after_delivery_id IS NOT NULL),
lines AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id, line_number) AS rn
  FROM flight_records) WHERE rn = 1),
counts AS (SELECT delivery_id, ({', '.join(FIELDS)}) AS content, count(*) AS n FROM lines GROUP BY ALL),
b AS (SELECT p.source_file, p.before_delivery_id, c.content, c.n FROM pairs p JOIN counts c ON c.delivery_id = p.before_delivery_id),
a AS (SELECT p.source_file, p.before_delivery_id, c.content, c.n FROM pairs p JOIN counts c ON c.delivery_id = p.after_delivery_id),
j AS (SELECT coalesce(b.source_file, a.source_file) AS source_file,
             coalesce(b.before_delivery_id, a.before_delivery_id) AS before_delivery_id,
             coalesce(b.n, 0) AS nb, coalesce(a.n, 0) AS na
      FROM b FULL OUTER JOIN a ON b.source_file = a.source_file AND b.before_delivery_id = a.before_delivery_id
           AND b.content IS NOT DISTINCT FROM a.content),
s AS (SELECT source_file, before_delivery_id, sum(least(nb, na)) AS common, sum(nb) AS sb, sum(na) AS sa
      FROM j GROUP BY ALL)
SELECT p.source_file, p.before_delivery_id, p.after_delivery_id, coalesce(s.common, 0) AS common,
       coalesce(s.sb, 0) - coalesce(s.common, 0) AS only_before, coalesce(s.sa, 0) - coalesce(s.common, 0) AS only_after
FROM pairs p LEFT JOIN s USING (source_file, before_delivery_id)
"""
