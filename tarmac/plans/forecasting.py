"""Delay models over time: trained on past flights, saved, and judged on later ones.

All linear models here are fitted from sums of products (``operators.moments``),
so one pass over the flights serves every year, carrier or fold of a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tarmac.functions.clock import clock_hour, delay_class
from tarmac.operators import moments, tuning
from tarmac.plans import presets
from tarmac.plans.presets import FINAL, KEY
from tarmac.sources import storage
from tarmac.sources.landing import load_flights

TIMELESS = ("UniqueCarrier", "Month")  # categories of the final preset that a later year shares
DIAGNOSTICS_SCHEMA = (
    "slot int, source string, category string, weight double, std_error double, "
    "iterations int, objective_history array<double>"
)


def _clean(flights: DataFrame) -> DataFrame:
    return presets.clean_rows(flights, FINAL).rows


def linear_fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and standard error of each slot of the unpenalised linear delay model, with the steps of its fit.

    The first category of each field is the baseline of the others. Slots that
    the others determine, and an intercept that they do, have neither value.
    """
    (every,) = moments.moments_by(_clean(load_flights(spark, data_dir)), FINAL.numeric, FINAL.categorical).values()
    found = moments.diagnose(every)
    names = [(i, *slot) for i, slot in enumerate(every.slots)] + [(-1, "intercept", None)]
    steps = (len(found.objective_history) - 1, found.objective_history)
    rows = [(*name, w, e, *steps) for name, w, e in zip(names, found.weights, found.std_errors)]
    return spark.createDataFrame(rows, DIAGNOSTICS_SCHEMA)


def score_newest_year_flights(
    spark: SparkSession, data_dir: str, year: int | None = None, model_dir: str | None = None
) -> DataFrame:
    """Predicted arrival delay of each flight of ``year`` (default: the newest), by a model of all earlier years.

    The ridge model is saved with its categories in ``model_dir``, by default a
    fresh shared folder, and read back to score. Flights whose delay isn't known
    yet are scored as well. A carrier or month that the model has not met adds
    nothing. Without earlier flights the result is empty.
    """
    flights = load_flights(spark, data_dir)
    if year is None:
        year = flights.agg(F.max("Year")).first()[0]
    known_at_take_off = presets.with_spec(FINAL, required=tuple(f for f in FINAL.required if f != FINAL.label))
    rows = presets.clean_rows(flights, known_at_take_off).rows
    past = rows.where((F.col("Year") < F.lit(year)) & F.col("label").isNotNull())
    fitted_on = moments.moments_by(past, FINAL.numeric, TIMELESS)
    if not fitted_on:
        return spark.createDataFrame([], "delivery_id long, line_number long, label int, prediction double")
    model_dir = model_dir or storage.fresh_folder(spark, "delay-model")
    moments.fit_linear(moments.total(fitted_on.values()), reg=0.1).save(spark, model_dir)
    model = moments.load_model(spark, model_dir)
    return rows.where(F.col("Year") == year).select(*KEY, "label", model.prediction().alias("prediction"))


def backtest_delay_model_by_year(spark: SparkSession, data_dir: str, reg: float = 0.1) -> DataFrame:
    """Error of the ridge delay model on each year, trained on all years before it, beside that of their mean delay."""
    by_year = moments.moments_by(_clean(load_flights(spark, data_dir)), FINAL.numeric, TIMELESS, ["Year"])
    rows, past = [], None
    for (year,), now in sorted(by_year.items()):
        if past:
            model = moments.fit_linear(past, reg)
            mean = moments.fit_linear(past.of_sources(()))
            rows.append((year, past.n, now.n, model.rmse(now), mean.rmse(now.of_sources(())), model.mean_error(now)))
        past = past + now if past else now
    columns = "Year int, n_train long, n_test long, rmse double, baseline_rmse double, mean_error double"
    return spark.createDataFrame(rows, columns)


def carrier_delay_models(spark: SparkSession, data_dir: str, reg: float = 0.1) -> DataFrame:
    """Error on the newest year of a ridge delay model per carrier, and of the model that all carriers share.

    Both are trained on the years before. A carrier without flights in them has
    no model of its own.
    """
    found = moments.moments_by(_clean(load_flights(spark, data_dir)), FINAL.numeric, TIMELESS, ["UniqueCarrier", "Year"])
    newest = max((year for _, year in found), default=None)
    past: dict = {}
    for (carrier, year), part in found.items():
        if year < newest:
            past[carrier] = past[carrier] + part if carrier in past else part
    shared = moments.fit_linear(moments.total(past.values()), reg) if past else None
    rows = []
    for (carrier, year), test in found.items():
        if year == newest:
            train = past.get(carrier)
            own_rmse = moments.fit_linear(train, reg).rmse(test) if train else None
            rows.append((carrier, train.n if train else 0, test.n, own_rmse, shared.rmse(test) if shared else None))
    columns = "UniqueCarrier string, n_train long, n_test long, own_rmse double, shared_rmse double"
    return spark.createDataFrame(rows, columns)


def clock_hour_onehot_model(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """Cross-validated error of the ridge delay model with times of day as minutes, or as one slot per hour.

    Variants: ``minutes``, ``dep_hour`` (departure by hour) and ``both_hours``
    (scheduled arrival too). An unreadable time is a category of its own.
    """
    def hour(c: str):
        return F.when(F.col(c) < 0, -1).otherwise(clock_hour(c))

    rows = tuning.assign_folds(_clean(load_flights(spark, data_dir)), KEY, folds, seed)
    rows = rows.withColumns({"dep_hour": hour("DepTime"), "arr_hour": hour("CRSArrTime")})
    by_fold = moments.moments_by(rows, FINAL.numeric, [*FINAL.categorical, "dep_hour", "arr_hour"], ["fold"])
    sources = {*FINAL.numeric, *FINAL.categorical}
    variants = {
        "minutes": sources,
        "dep_hour": sources - {"DepTime"} | {"dep_hour"},
        "both_hours": sources - {"DepTime", "CRSArrTime"} | {"dep_hour", "arr_hour"},
    }
    scored = []
    for name, used in variants.items() if by_fold else ():
        parts = {fold: m.of_sources(used) for fold, m in by_fold.items()}
        every = moments.total(parts.values())
        scored.append((name, every.n, len(every.slots), moments.cross_validated_rmse(parts, [(0.1, 0.0)])[0]))
    best = min(scored, key=lambda r: r[3], default=None)
    columns = "variant string, n_rows long, n_slots int, cv_rmse double, is_best boolean"
    return spark.createDataFrame([(*r, r is best) for r in scored], columns)


def delay_class_tree(
    spark: SparkSession, data_dir: str, max_depth: int = 5, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Actual and predicted delay class of each flight, by a classification tree grown on the training part.

    Test flights are counted per actual and predicted class in a table in
    ``out_dir``, by default a fresh shared folder.
    """
    from pyspark.ml.classification import DecisionTreeClassifier

    classes = ["low", "medium", "high", "very_high"]
    prepared = presets.clean_rows(load_flights(spark, data_dir), FINAL)
    rows = tuning.split_parts(prepared.rows, KEY, (0.8, 0.2), seed).withColumn("delay_class", delay_class("label"))
    rows = rows.withColumn("class_index", F.array_position(F.lit(classes), F.col("delay_class")).cast("double") - 1)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = rows.where("part = 'train'")
        if train.isEmpty():
            raise ValueError("there are no flights to grow a tree on")
        encoded = presets.encode(presets.Prepared(FINAL, rows, prepared.numeric), train, handle_invalid="keep").rows
        tree = DecisionTreeClassifier(labelCol="class_index", maxDepth=max_depth, leafCol="leaf", seed=seed)
        judged = tree.fit(encoded.where("part = 'train'")).transform(encoded).select(
            *KEY, "part", "delay_class", F.col("leaf").cast("int").alias("leaf"),
            F.element_at(F.lit(classes), F.col("prediction").cast("int") + 1).alias("predicted_class"),
        )
        judged = storage.written(judged, "delay-classes")
    finally:
        rows.unpersist()
    confusion = judged.where("part = 'test'").groupBy("delay_class", "predicted_class").count()
    confusion.write.mode("overwrite").parquet(out_dir or storage.fresh_folder(spark, "delay-class-counts"))
    return judged
