from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from tarmac.operators import stats
from tarmac.plans import profiling as P
from tests.support import assert_same

CASES = [
    (P.null_counts_per_field, P.NULL_COUNTS_PER_FIELD_SQL),
    (P.empty_column_report, P.EMPTY_COLUMN_REPORT_SQL),
    (P.column_profile, P.COLUMN_PROFILE_SQL),
    (P.delay_correlations, P.DELAY_CORRELATIONS_SQL),
    (P.carrier_delay_means, P.CARRIER_DELAY_MEANS_SQL),
    (P.carrier_delay_named, P.CARRIER_DELAY_NAMED_SQL),
    (P.flight_number_route_check, P.FLIGHT_NUMBER_ROUTE_CHECK_SQL),
    (P.delay_classes, P.DELAY_CLASSES_SQL),
    (P.day_part_delays, P.DAY_PART_DELAYS_SQL),
    (P.departure_hour_delays, P.DEPARTURE_HOUR_DELAYS_SQL),
    (P.planned_speed, P.PLANNED_SPEED_SQL),
    (P.flight_calendar_dates, P.FLIGHT_CALENDAR_DATES_SQL),
    (P.clock_minutes_job, P.CLOCK_MINUTES_SQL),
    (P.fill_taxi_out_mean, P.FILL_TAXI_OUT_MEAN_SQL),
    (P.cleaning_funnel, P.CLEANING_FUNNEL_SQL),
    (P.category_index, P.CATEGORY_INDEX_SQL),
    (P.pool_rare_airports, P.POOL_RARE_AIRPORTS_SQL),
    (P.feature_mutual_information, P.FEATURE_MUTUAL_INFORMATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def final_plan(df):
    """The plan that ran, without the parts that it reused."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_mutual_information_counts_missing_values_in_the_totals_only(spark):
    rows = [(1, "a", 1, 7, 7), (1, "a", 2, 7, 7), (2, "b", None, 7, 7), (2, None, 2, 7, 7), (None, "a", 1, 7, 7),
            (1, "a", 1, 7, 7), (3, "b", 2, 7, 7), (3, "b", 2, 7, 7)]
    names = ["text", "number", "constant", "other_constant"]
    df = spark.createDataFrame(rows, "label int, text string, number int, constant int, other_constant int")

    def expected(i):
        both, x, y = Counter((r[i], r[0]) for r in rows), Counter(r[i] for r in rows), Counter(r[0] for r in rows)
        return sum(
            c / len(rows) * log(c * len(rows) / (x[a] * y[b])) for (a, b), c in both.items() if None not in (a, b)
        )

    got = {r.feature: r for r in stats.mutual_information(df, names).collect()}
    assert {f: r.mi for f, r in got.items()} == pytest.approx({f: expected(i) for i, f in enumerate(names, 1)})
    assert got["constant"].mi == got["other_constant"].mi == 0
    assert got["constant"].rank == got["other_constant"].rank


def test_mutual_information_counts_the_rows_once(spark):
    df = spark.range(1000).selectExpr("id % 7 as label", "id % 5 as a", "id % 3 as b")
    mi = stats.mutual_information(df, ["a", "b"])
    assert len(mi.collect()) == 2
    assert final_plan(mi).count("Generate explode") == 1


PROFILED = "a int, whole bigint, real double, price decimal(9,2), day date, text string, same int, none int"


@pytest.mark.parametrize("n", [0, 1, 6])
def test_profile_equals_the_aggregates_of_each_column(spark, n):
    rows = [
        (9, 5, 1.5, 9.5, "2024-01-31", "9", 2005, None), (10, -7, -0.25, 10.25, "2023-12-01", "10", 2005, None),
        (10, None, 1e12, None, None, "", 2005, None), (None, -7, None, 9.5, "2024-01-31", None, 2005, None),
        (-100, 12, 3.0, -1.0, "1999-05-05", "é", 2005, None), (9, 5, 1.5, 9.5, "2024-01-31", "9", 2005, None),
    ][:n]
    text = spark.createDataFrame(rows, "a int, b int, c double, d double, e string, f string, g int, h int")
    df = text.select(*[
        F.col(c).cast(t).alias(name)
        for c, (name, t) in zip(text.columns, (field.split() for field in PROFILED.split(", ")))
    ])
    got = {r.field: r for r in stats.profile(df, df.columns).collect()}
    assert set(got) == set(df.columns)
    for name, dtype in df.dtypes:
        c, number = F.col(name), dtype in ("int", "bigint", "double")
        want = df.agg(
            F.count_if(c.isNull()), F.count_distinct(c), F.min(c).cast("string"), F.max(c).cast("string"),
            F.avg(c) if number else F.lit(None), F.stddev_samp(c) if number else F.lit(None),
        ).first()
        r = got[name]
        assert (r.type, r.n_null, r.n_distinct, r.min, r.max) == ("int" if number else "string", *want[:4])
        assert [r["mean"], r["stddev"]] == [None if x is None else pytest.approx(x, rel=1e-12) for x in want[4:]]


def test_profile_reads_the_rows_once(spark):
    df = spark.range(1000).selectExpr("id % 7 as a", "cast(id % 5 as string) as b").repartition(3, "a")
    profile = stats.profile(df, df.columns)
    assert len(profile.collect()) == 2
    assert final_plan(profile).count("REPARTITION_BY_NUM") == 1
