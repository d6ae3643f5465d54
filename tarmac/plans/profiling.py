"""Profiling and descriptive jobs over the typed flights table.

Each job takes ``(spark, data_dir)``, reads the landed tables there and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import (
    calendar_date, clock_hour, clock_minutes, day_part, delay_class, planned_speed as speed_expr,
    weekday_matches,
)
from tarmac.operators import clean, encoding, stats
from tarmac.plans import presets
from tarmac.schema import FIELDS, LANDING_COLUMNS
from tarmac.sources import landing as L
from tarmac.sources.landing_sql import with_flights

KEY = ["delivery_id", "line_number"]

# The ten variables of the saved correlation matrix, in its order.
CORRELATION_VARIABLES = (
    "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSArrTime", "DepDelay",
    "CRSPlanSpeed", "Distance", "CRSElapsedTime", "ArrDelay",
)


def null_counts_per_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per field of the typed flights, with the row count, in one pass."""
    return stats.null_counts(L.load_flights(spark, data_dir), list(LANDING_COLUMNS) + list(FIELDS))


def empty_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields null in every flight of a year, or of all years, found in one rollup pass."""
    return stats.null_counts_by_scope(L.load_flights(spark, data_dir), FIELDS, "Year")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls, exact distinct values, range, mean and spread of every field."""
    return stats.profile(L.load_flights(spark, data_dir), FIELDS, exact=True)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column profile with HyperLogLog++ distinct counts, in a single pass."""
    return stats.profile(L.load_flights(spark, data_dir), FIELDS, exact=False)


def correlation_frame(flights: DataFrame) -> DataFrame:
    """The ten correlation variables of non-cancelled flights."""
    df = clean.exclude_cancelled(flights)
    return df.select(
        "Month", "DayofMonth", "DayOfWeek",
        clock_minutes("DepTime").alias("DepTime"), clock_minutes("CRSArrTime").alias("CRSArrTime"),
        "DepDelay", speed_expr().alias("CRSPlanSpeed"), "Distance", "CRSElapsedTime", "ArrDelay",
    )


def delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair among ten flight variables, in long form."""
    return stats.correlations(correlation_frame(L.load_flights(spark, data_dir)), list(CORRELATION_VARIABLES))


def carrier_delay_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: flights, delayed flights, their total delay and mean positive delay."""
    return stats.positive_delay_means(L.load_flights(spark, data_dir), ["UniqueCarrier"])


def carrier_delay_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-carrier delay table with the carrier's name from the lookup.

    The lookup is joined after aggregation, so the join sees one row per carrier.
    """
    means = carrier_delay_means(spark, data_dir)
    names = L.read_carriers(spark, data_dir).select(
        F.col("code"), F.trim(F.col("description")).alias("carrier_name")
    )
    joined = means.join(names, means["UniqueCarrier"] == names["code"], "left")
    return joined.select(
        "UniqueCarrier", "carrier_name", "n_flights", "n_delayed", "total", "mean_positive_delay"
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per carrier."""
    return stats.group_quantiles(L.load_flights(spark, data_dir), ["UniqueCarrier"], "ArrDelay")


def distinct_tails_per_carrier(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct aircraft (TailNum values) per carrier and year, with exact flight counts."""
    return L.load_flights(spark, data_dir).groupBy("UniqueCarrier", "Year").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.approx_count_distinct("TailNum", rsd).cast("bigint").alias("tails_approx"),
    )


def flight_number_route_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each flight number always stands for one (Origin, Dest) route."""
    return stats.dependency_check(L.load_flights(spark, data_dir), "FlightNum", ["Origin", "Dest"])


def delay_classes(spark: SparkSession, data_dir: str, edges=(15, 60, 120)) -> DataFrame:
    """Flights per carrier and delay class, with the class's share of the carrier's flights."""
    df = L.load_flights(spark, data_dir).where(F.col("ArrDelay").isNotNull())
    counts = df.groupBy("UniqueCarrier", delay_class("ArrDelay", edges).alias("delay_class")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # The window runs over the aggregated (carrier, class) rows only.
    w = Window.partitionBy("UniqueCarrier")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def _valid_departures(spark, data_dir):
    df = L.load_flights(spark, data_dir).where(F.col("ArrDelay").isNotNull())
    return df.withColumn("__m", clock_minutes("DepTime")).where(F.col("__m") != -1)


def carrier_delay_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight, how many flights its carrier had sent off before it that day, and their mean departure delay."""
    return stats.delay_so_far(L.load_flights(spark, data_dir))


def day_part_delays(spark: SparkSession, data_dir: str, cut: int = 720) -> DataFrame:
    """Delays of morning and afternoon departures, split at ``cut`` minutes (noon)."""
    df = _valid_departures(spark, data_dir).withColumn("day_part", day_part("__m", cut))
    base = stats.positive_delay_means(df, ["day_part"])
    means = df.groupBy("day_part").agg(F.avg("ArrDelay").alias("mean_arr_delay"))
    return base.join(means, "day_part").select(
        "day_part", "n_flights", "mean_arr_delay", "n_delayed", "total", "mean_positive_delay"
    )


def departure_hour_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay by hour of actual departure, time of day as a category."""
    df = _valid_departures(spark, data_dir).withColumn("hour", clock_hour("__m"))
    return df.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("ArrDelay").alias("mean_arr_delay"),
        F.count_if(F.col("ArrDelay") > 0).alias("n_delayed"),
    )


def planned_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's planned speed in miles per minute."""
    return L.load_flights(spark, data_dir).select(*KEY, speed_expr().alias("planned_speed"))


def flight_calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's calendar date (null when impossible) and whether DayOfWeek agrees with it."""
    df = L.load_flights(spark, data_dir).withColumn("flight_date", calendar_date())
    return df.select(*KEY, "flight_date", weekday_matches("flight_date").alias("weekday_ok"))


def clock_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure and scheduled arrival as minutes after midnight; -1 marks an invalid clock."""
    df = L.load_flights(spark, data_dir)
    dep, arr = clock_minutes("DepTime"), clock_minutes("CRSArrTime")
    return df.select(
        *KEY, dep.alias("dep_minutes"), arr.alias("crs_arr_minutes"),
        ((dep != -1) & (arr != -1)).alias("valid"),
    )


def fill_taxi_out_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """TaxiOut of non-cancelled flights with nulls replaced by the all-years mean."""
    df = clean.exclude_cancelled(L.load_flights(spark, data_dir)).select(
        *KEY, "TaxiOut", F.col("TaxiOut").isNull().alias("filled")
    )
    filled = clean.fill_mean(df, ["TaxiOut"])
    return filled.select(*KEY, F.col("TaxiOut").alias("taxi_out"), "filled")


def cleaning_funnel(spark: SparkSession, data_dir: str, spec=presets.FINAL) -> DataFrame:
    """Per flight year, the flights each cleaning step of a preset removes, in one aggregate."""
    df = L.load_flights(spark, data_dir)
    kept_flag = F.col("Cancelled") != 1
    cancelled = F.coalesce(~kept_flag, F.lit(True))
    filled = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in spec.fill.items()}
    complete = F.lit(True)
    for c in spec.required:
        complete = complete & (filled.get(c, F.col(c))).isNotNull()
    fill_cond = F.lit(False)
    for c in spec.fill:
        fill_cond = fill_cond | F.col(c).isNull()
    return df.groupBy("Year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(cancelled).alias("n_cancelled"),
        F.count_if(~cancelled & fill_cond).alias("n_taxi_filled"),
        F.count_if(~cancelled & ~complete).alias("n_incomplete"),
        F.count_if(~cancelled & complete).alias("n_kept"),
    )


def category_index(spark: SparkSession, data_dir: str, spec=presets.FINAL) -> DataFrame:
    """Number each category of a preset's categorical fields by falling frequency."""
    rows = presets.clean_rows(L.load_flights(spark, data_dir), spec).rows
    return encoding.category_counts(rows, spec.categorical).select("field", "category", "n", "index")


def pool_rare_airports(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Origin and Dest codes: the k most frequent keep their code, the rest become ``OTHER``."""
    return encoding.pooled_codes(L.load_flights(spark, data_dir), ["Origin", "Dest"], k)


def feature_mutual_information(spark: SparkSession, data_dir: str, spec=presets.FINAL) -> DataFrame:
    """Rank a preset's raw features by mutual information with the arrival delay."""
    prepared = presets.clean_rows(L.load_flights(spark, data_dir), spec)
    features = list(spec.categorical[:1]) + [c for c in spec.categorical[1:]] + list(prepared.numeric)
    return stats.mutual_information(prepared.rows, features, "label")


# ---- DuckDB statements of the same results ----

def _clock_sql(c: str) -> str:
    return f"CASE WHEN {c} BETWEEN 0 AND 2400 THEN ({c} // 100) * 60 + {c} % 100 ELSE -1 END"


def _unpivot_sql(select_per_field) -> str:
    return "\nUNION ALL\n".join(select_per_field(f) for f in ["delivery_id", "source_file", "line_number", *FIELDS])


NULL_COUNTS_PER_FIELD_SQL = with_flights(_unpivot_sql(
    lambda f: f"SELECT '{f}' AS field, count(*) FILTER (WHERE {f} IS NULL) AS n_null, count(*) AS n_rows FROM flights"
))

EMPTY_COLUMN_REPORT_SQL = with_flights("\nUNION ALL\n".join(
    f"SELECT 'all' AS scope, '{f}' AS field, count(*) AS n_rows, count(*) FILTER (WHERE {f} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {f} IS NULL) = count(*) AS all_null FROM flights\nUNION ALL\n"
    f"SELECT CAST(Year AS VARCHAR), '{f}', count(*), count(*) FILTER (WHERE {f} IS NULL), "
    f"count(*) FILTER (WHERE {f} IS NULL) = count(*) FROM flights WHERE Year IS NOT NULL GROUP BY Year"
    for f in FIELDS
))


def _profile_sql(approx: bool) -> str:
    from tarmac.schema import INT_FIELDS
    parts = []
    for f in FIELDS:
        is_int = f in INT_FIELDS
        mean = f"avg({f})" if is_int else "CAST(NULL AS DOUBLE)"
        sd = f"stddev_samp({f})" if is_int else "CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT '{f}' AS field, '{'int' if is_int else 'string'}' AS type, "
            f"count(*) FILTER (WHERE {f} IS NULL) AS n_null, count(DISTINCT {f}) AS "
            f"{'n_distinct_approx' if approx else 'n_distinct'}, "
            f"CAST(min({f}) AS VARCHAR) AS min, CAST(max({f}) AS VARCHAR) AS max, {mean} AS mean, {sd} AS stddev "
            f"FROM flights"
        )
    return with_flights("\nUNION ALL\n".join(parts))


COLUMN_PROFILE_SQL = _profile_sql(False)

_CORR_FRAME_SQL = f"""
SELECT Month, DayofMonth, DayOfWeek, {_clock_sql('DepTime')} AS DepTime, {_clock_sql('CRSArrTime')} AS CRSArrTime,
       DepDelay, CASE WHEN CRSElapsedTime <> 0 THEN CAST(Distance AS DOUBLE) / CRSElapsedTime END AS CRSPlanSpeed,
       Distance, CRSElapsedTime, ArrDelay
FROM flights WHERE Cancelled <> 1
"""


def _corr_sql() -> str:
    parts = []
    for a in CORRELATION_VARIABLES:
        for b in CORRELATION_VARIABLES:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            r = "1.0" if a == b else f"corr({a}, {b}) FILTER (WHERE {both})"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
                f"AND stddev_samp({a}) FILTER (WHERE {both}) > 0 AND stddev_samp({b}) FILTER (WHERE {both}) > 0 "
                f"THEN {r} END AS r FROM c"
            )
    return with_flights(f", c AS ({_CORR_FRAME_SQL})\n" + "\nUNION ALL\n".join(parts))


DELAY_CORRELATIONS_SQL = _corr_sql()

CARRIER_DELAY_MEANS_SQL = with_flights("""
SELECT UniqueCarrier, count(*) AS n_flights, count(*) FILTER (WHERE ArrDelay > 0) AS n_delayed,
       coalesce(sum(ArrDelay) FILTER (WHERE ArrDelay > 0), 0) AS total,
       sum(ArrDelay) FILTER (WHERE ArrDelay > 0) / nullif(count(*) FILTER (WHERE ArrDelay > 0), 0) AS mean_positive_delay
FROM flights GROUP BY UniqueCarrier
""")

CARRIER_DELAY_NAMED_SQL = with_flights("""
, m AS (
SELECT UniqueCarrier, count(*) AS n_flights, count(*) FILTER (WHERE ArrDelay > 0) AS n_delayed,
       coalesce(sum(ArrDelay) FILTER (WHERE ArrDelay > 0), 0) AS total,
       sum(ArrDelay) FILTER (WHERE ArrDelay > 0) / nullif(count(*) FILTER (WHERE ArrDelay > 0), 0) AS mean_positive_delay
FROM flights GROUP BY UniqueCarrier)
SELECT m.UniqueCarrier, trim(c.description, ' ') AS carrier_name, n_flights, n_delayed, total, mean_positive_delay
FROM m LEFT JOIN carriers c ON c.code = m.UniqueCarrier
""")

FLIGHT_NUMBER_ROUTE_CHECK_SQL = with_flights("""
, p AS (SELECT FlightNum, Origin, Dest, count(*) AS n FROM flights WHERE FlightNum IS NOT NULL GROUP BY ALL)
SELECT FlightNum, sum(n) AS n_flights,
       count(*) FILTER (WHERE Origin IS NOT NULL AND Dest IS NOT NULL) AS n_routes,
       count(*) FILTER (WHERE Origin IS NOT NULL AND Dest IS NOT NULL) <= 1 AS single_route,
       max(n) FILTER (WHERE Origin IS NOT NULL AND Dest IS NOT NULL)
         / sum(n) FILTER (WHERE Origin IS NOT NULL AND Dest IS NOT NULL) AS top_share
FROM p GROUP BY FlightNum
""")

DELAY_CLASSES_SQL = with_flights("""
, c AS (SELECT UniqueCarrier,
   CASE WHEN ArrDelay < 15 THEN 'low' WHEN ArrDelay < 60 THEN 'medium' WHEN ArrDelay < 120 THEN 'high'
        ELSE 'very_high' END AS delay_class, count(*) AS n
   FROM flights WHERE ArrDelay IS NOT NULL GROUP BY ALL)
SELECT UniqueCarrier, delay_class, n, n / sum(n) OVER (PARTITION BY UniqueCarrier) AS share FROM c
""")

DAY_PART_DELAYS_SQL = with_flights(f"""
, v AS (SELECT *, {_clock_sql('DepTime')} AS m FROM flights WHERE ArrDelay IS NOT NULL)
SELECT CASE WHEN m < 720 THEN 'morning' ELSE 'afternoon' END AS day_part, count(*) AS n_flights,
       avg(ArrDelay) AS mean_arr_delay, count(*) FILTER (WHERE ArrDelay > 0) AS n_delayed,
       coalesce(sum(ArrDelay) FILTER (WHERE ArrDelay > 0), 0) AS total,
       sum(ArrDelay) FILTER (WHERE ArrDelay > 0) / nullif(count(*) FILTER (WHERE ArrDelay > 0), 0) AS mean_positive_delay
FROM v WHERE m <> -1 GROUP BY 1
""")

DEPARTURE_HOUR_DELAYS_SQL = with_flights(f"""
, v AS (SELECT *, {_clock_sql('DepTime')} AS m FROM flights WHERE ArrDelay IS NOT NULL)
SELECT CAST((m % 1440) // 60 AS INTEGER) AS hour, count(*) AS n_flights, avg(ArrDelay) AS mean_arr_delay,
       count(*) FILTER (WHERE ArrDelay > 0) AS n_delayed
FROM v WHERE m <> -1 GROUP BY 1
""")

PLANNED_SPEED_SQL = with_flights("""
SELECT delivery_id, line_number, CASE WHEN CRSElapsedTime <> 0 THEN CAST(Distance AS DOUBLE) / CRSElapsedTime END AS planned_speed
FROM flights
""")

FLIGHT_CALENDAR_DATES_SQL = with_flights("""
, d AS (SELECT delivery_id, line_number, DayOfWeek,
   CASE WHEN Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12 AND DayofMonth BETWEEN 1 AND 31
        THEN TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) END AS flight_date
   FROM flights)
SELECT delivery_id, line_number, flight_date, isodow(flight_date) = DayOfWeek AS weekday_ok FROM d
""")

CLOCK_MINUTES_SQL = with_flights(f"""
SELECT delivery_id, line_number, {_clock_sql('DepTime')} AS dep_minutes, {_clock_sql('CRSArrTime')} AS crs_arr_minutes,
       {_clock_sql('DepTime')} <> -1 AND {_clock_sql('CRSArrTime')} <> -1 AS valid
FROM flights
""")

FILL_TAXI_OUT_MEAN_SQL = with_flights("""
, k AS (SELECT * FROM flights WHERE Cancelled <> 1)
SELECT delivery_id, line_number, coalesce(CAST(TaxiOut AS DOUBLE), (SELECT avg(TaxiOut) FROM k)) AS taxi_out,
       TaxiOut IS NULL AS filled
FROM k
""")

_FINAL_REQUIRED = " AND ".join(
    f"{c} IS NOT NULL" for c in presets.FINAL.required if c != "TaxiOut"
)

CLEANING_FUNNEL_SQL = with_flights(f"""
SELECT Year, count(*) AS n_rows, count(*) FILTER (WHERE Cancelled IS NULL OR Cancelled = 1) AS n_cancelled,
       count(*) FILTER (WHERE Cancelled <> 1 AND TaxiOut IS NULL) AS n_taxi_filled,
       count(*) FILTER (WHERE Cancelled <> 1 AND NOT ({_FINAL_REQUIRED})) AS n_incomplete,
       count(*) FILTER (WHERE Cancelled <> 1 AND {_FINAL_REQUIRED}) AS n_kept
FROM flights GROUP BY Year
""")

# Rows of the final preset before encoding: the label, numeric features and categorical fields.
FINAL_ROWS_SQL = f"""
SELECT delivery_id, line_number, ArrDelay AS label,
       CAST({_clock_sql('DepTime')} AS DOUBLE) AS DepTime, CAST({_clock_sql('CRSArrTime')} AS DOUBLE) AS CRSArrTime,
       CAST(DepDelay AS DOUBLE) AS DepDelay, CAST(Distance AS DOUBLE) AS Distance,
       CAST(coalesce(TaxiOut, 15) AS DOUBLE) AS TaxiOut, Year, UniqueCarrier, Month
FROM flights WHERE Cancelled <> 1 AND {_FINAL_REQUIRED}
"""

CATEGORY_INDEX_SQL = with_flights(f"""
, r AS ({FINAL_ROWS_SQL}),
c AS (SELECT 'Year' AS field, CAST(Year AS VARCHAR) AS category, count(*) AS n FROM r GROUP BY 2
      UNION ALL SELECT 'UniqueCarrier', UniqueCarrier, count(*) FROM r GROUP BY 2
      UNION ALL SELECT 'Month', CAST(Month AS VARCHAR), count(*) FROM r GROUP BY 2)
SELECT field, category, n, CAST(row_number() OVER (PARTITION BY field ORDER BY n DESC, category) - 1 AS INTEGER) AS index
FROM c
""")

POOL_RARE_AIRPORTS_SQL = with_flights("""
, c AS (SELECT 'Origin' AS field, Origin AS code, count(*) AS n FROM flights WHERE Origin IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'Dest', Dest, count(*) FROM flights WHERE Dest IS NOT NULL GROUP BY 2),
r AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY n DESC, code) AS rk FROM c)
SELECT field, code, n, rk <= 30 AS kept, CASE WHEN rk <= 30 THEN code ELSE 'OTHER' END AS pooled FROM r
""")


def _mi_sql() -> str:
    feats = ["Year", "UniqueCarrier", "Month", "DepTime", "CRSArrTime", "DepDelay", "Distance", "TaxiOut"]
    unpiv = "\nUNION ALL\n".join(f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS x, label AS y FROM r" for f in feats)
    return with_flights(f"""
, r AS ({FINAL_ROWS_SQL}),
s AS ({unpiv}),
j AS (SELECT feature, x, y, count(*) AS c FROM s GROUP BY ALL),
px AS (SELECT feature, x, sum(c) AS cx FROM j GROUP BY ALL),
py AS (SELECT feature, y, sum(c) AS cy FROM j GROUP BY ALL),
n AS (SELECT feature, sum(c) AS n FROM j GROUP BY ALL),
m AS (SELECT feature, sum((c / n) * ln(CAST(c AS DOUBLE) * n / (CAST(cx AS DOUBLE) * cy))) AS mi
      FROM j JOIN px USING (feature, x) JOIN py USING (feature, y) JOIN n USING (feature) GROUP BY feature)
SELECT feature, mi, CAST(rank() OVER (ORDER BY mi DESC) AS INTEGER) AS rank FROM m
""")


FEATURE_MUTUAL_INFORMATION_SQL = _mi_sql()
