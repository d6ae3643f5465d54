import pytest

from tarmac.functions.parsing import parse_int
from tarmac.plans import deliveries as D
from tarmac.sources import landing
from tests.support import assert_same

CASES = [
    (D.ingest_yearly_files, D.INGEST_YEARLY_FILES_SQL),
    (D.stack_layouts_by_name, D.STACK_LAYOUTS_BY_NAME_SQL),
    (D.unparseable_field_counts, D.UNPARSEABLE_FIELD_COUNTS_SQL),
    (D.quarantine_unparseable_values, D.QUARANTINE_UNPARSEABLE_VALUES_SQL),
    (D.check_delivery_lines, D.CHECK_DELIVERY_LINES_SQL),
    (D.late_reported_flights, D.LATE_REPORTED_FLIGHTS_SQL),
    (D.redelivery_changes, D.REDELIVERY_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_stack_keeps_every_row(spark, small_dir):
    df = D.stack_layouts_by_name(spark, small_dir)
    from tarmac.sources import landing as L
    assert df.count() == L.read_current(spark, small_dir).count() + L.read_legacy(spark, small_dir).count()
    assert all(t == "string" for c, t in df.dtypes if c not in ("delivery_id", "line_number", "source_file"))


def test_write_typed_flights_round_trip(spark, small_dir, tmp_path):
    paths = D.write_typed_flights(spark, small_dir, str(tmp_path / "out"))
    back = spark.read.parquet(paths["flights"])
    assert back.count() == D.ingest_yearly_files(spark, small_dir).count()
    assert spark.read.parquet(paths["quarantine"]).count() == D.quarantine_unparseable_values(spark, small_dir).count()


def test_integer_text_ends_with_its_digits(spark):
    values = {"12": 12, "12\n": None, " 7 ": 7, "+5": 5, ".5": 0, "1e2": None, "NA": None}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r.v: r.n for r in df.select("v", parse_int("v").alias("n")).collect()} == values


def test_every_spelling_of_an_integer_is_read_alike(spark):
    values = {
        "0630": 630, "-5": -5, "-0": 0, "999999999": 999999999, "2147483647": 2147483647, "2147483648": None,
        "-12.7": -12, "12.": 12, "+": None, "": None, "\t7": None, "7\t": None, "--5": None, "٣": None, None: None,
    }
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r.v: r.n for r in df.select("v", parse_int("v").alias("n")).collect()} == values


def test_code_that_parses_a_line_is_short_enough_to_be_compiled(spark, small_dir):
    plan = landing.type_fields(landing.read_current(spark, small_dir))._jdf.queryExecution().executedPlan()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    generated = debug.codegenStringSeq(plan)
    sizes = [generated.apply(i)._3().maxMethodCodeSize() for i in range(generated.size())]
    assert max(sizes, default=0) <= 8000  # the JVM interprets longer methods


def test_repeated_lines_are_removed_on_the_line_key(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = landing.load_flights(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchange = next(line for line in plan.splitlines() if "Exchange" in line)
    assert "delivery_id" in exchange and "line_number" in exchange


def test_tasks_grow_with_the_landed_bytes(spark):
    lines = spark.range(100).selectExpr("id as delivery_id", "id as line_number")
    assert landing.dealt_out(lines, landing.LINE_KEY, 40 * landing.BYTES_PER_TASK).rdd.getNumPartitions() == 40
    assert landing.dealt_out(lines, landing.LINE_KEY, 10).count() == 100


def test_tasks_are_not_merged_by_their_compressed_bytes(spark):
    lines = spark.range(100).selectExpr("id as delivery_id", "id as line_number")
    tasks = landing.dealt_out(lines, landing.LINE_KEY, 10).rdd.getNumPartitions()
    assert tasks == 3 * spark.sparkContext.defaultParallelism


def test_lines_of_files_delivered_once_are_not_compared(spark, small_dir):
    plan = D.redelivery_changes(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(plan) if "line_number" in line and "Relation" in line]
    assert scans
    for scan in scans:  # the join comes between the scan and the removal of repeated lines
        above = next(line for line in reversed(plan[:scan]) if "Aggregate" in line or "LeftSemi" in line)
        assert "LeftSemi" in above


def test_repeated_lines_are_removed_without_an_aggregate_over_their_text(spark):
    rows = [(i % 5, i % 7, f"text {i % 35}") for i in range(105)]
    lines = spark.createDataFrame(rows, "delivery_id long, line_number long, Origin string")
    kept = landing.without_repeats(landing.dealt_out(lines, landing.LINE_KEY, 10), landing.LINE_KEY)
    assert sorted(map(tuple, kept.collect())) == sorted(set(rows))
    assert "Aggregate" not in kept._jdf.queryExecution().executedPlan().toString()
