"""Models over time and in variants, against NumPy closed forms on the same rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import moments
from tarmac.plans import forecasting, modelling, presets
from tarmac.sources.landing import load_flights


def ridge(x, y, reg=0.1):
    """Weights and intercept of the standardised ridge objective; constant slots weigh nothing."""
    varies = x.std(0) > 1e-9
    z = (x[:, varies] - x[:, varies].mean(0)) / x[:, varies].std(0)
    v = np.linalg.solve(z.T @ z / len(y) + reg / y.var() * np.eye(z.shape[1]), z.T @ (y - y.mean()) / len(y))
    w = np.zeros(x.shape[1])
    w[varies] = v / x[:, varies].std(0)
    return w, y.mean() - x.mean(0) @ w


def rmse(x, y, model):
    return np.sqrt(np.mean((x @ model[0] + model[1] - y) ** 2))


@pytest.fixture(scope="module")
def flights(spark, small_dir):
    return presets.clean_rows(load_flights(spark, small_dir), presets.FINAL).rows.toPandas()


def design(rows, categorical):
    blocks = [rows[list(presets.FINAL.numeric)].to_numpy(float)]
    for c in categorical:
        text = rows[c].astype(str)
        blocks.append(np.column_stack([text == v for v in sorted(text.unique())]).astype(float))
    return np.column_stack(blocks), rows.label.to_numpy(float)


def test_backtest_and_carrier_models_equal_separate_fits(spark, small_dir, flights):
    x, y = design(flights, ["UniqueCarrier", "Month"])
    year, newest = flights.Year.to_numpy(), flights.Year.max()
    for r in forecasting.backtest_delay_model_by_year(spark, small_dir).collect():
        past, now = year < r.Year, year == r.Year
        model = ridge(x[past], y[past])
        assert (r.n_train, r.n_test) == (past.sum(), now.sum())
        assert r.rmse == pytest.approx(rmse(x[now], y[now], model), rel=1e-8)
        assert r.baseline_rmse == pytest.approx(np.sqrt(np.mean((y[now] - y[past].mean()) ** 2)), rel=1e-8)
        assert r.mean_error == pytest.approx(np.mean(x[now] @ model[0] + model[1] - y[now]), abs=1e-7)
    shared = ridge(x[year < newest], y[year < newest])
    found = forecasting.carrier_delay_models(spark, small_dir).collect()
    assert sum(r.n_test for r in found) == (year == newest).sum()
    for r in found:
        own = (flights.UniqueCarrier == r.UniqueCarrier).to_numpy()
        past, now = own & (year < newest), own & (year == newest)
        assert (r.n_train, r.n_test) == (past.sum(), now.sum())
        assert r.shared_rmse == pytest.approx(rmse(x[now], y[now], shared), rel=1e-8)
        if past.sum() > 1 and y[past].std() > 0:
            assert r.own_rmse == pytest.approx(rmse(x[now], y[now], ridge(x[past], y[past])), rel=1e-7)


def test_newest_flights_are_scored_by_the_saved_model_of_earlier_ones(spark, small_dir, flights, tmp_path):
    x, y = design(flights, ["UniqueCarrier", "Month"])
    year = flights.Year.to_numpy()
    w, b = ridge(x[year < 2001], y[year < 2001])
    keys = zip(flights.delivery_id, flights.line_number)
    expected = {k: p for k, p, now in zip(keys, x @ w + b, year == 2001) if now}
    found = forecasting.score_newest_year_flights(spark, small_dir, 2001, str(tmp_path / "model")).collect()
    got = {(r.delivery_id, r.line_number): r.prediction for r in found if r.label is not None}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k], abs=1e-7) for k in got)
    assert any(r.label is None for r in found) and all(r.prediction is not None for r in found)
    assert forecasting.score_newest_year_flights(spark, small_dir, 1900).count() == 0
    model = moments.load_model(spark, str(tmp_path / "model"))
    new = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, 0.0, "??", 13)], "DepTime double, CRSArrTime double, DepDelay double, "
                                "Distance double, TaxiOut double, UniqueCarrier string, Month int")
    assert new.select(model.prediction()).first()[0] == model.intercept


def test_fit_diagnostics(spark, small_dir, flights):
    found = {r.slot: r for r in forecasting.linear_fit_diagnostics(spark, small_dir).collect()}
    names = [(r.source, r.category) for _, r in sorted(found.items()) if r.slot >= 0]
    kept = [i for i, (source, c) in enumerate(names) if c is None or names[i - 1][0] == source]
    columns = [flights[s].astype(float) if c is None else (flights[s].astype(str) == c).astype(float) for s, c in names]
    x, y = np.column_stack([*[columns[i] for i in kept], np.ones(len(flights))]), flights.label.to_numpy(float)
    weights, (error,), rank, _ = np.linalg.lstsq(x, y, rcond=None)
    assert rank == x.shape[1]
    spread = np.sqrt(error / (len(y) - rank) * np.diag(np.linalg.inv(x.T @ x)))
    for i, w, s in zip([*kept, -1], weights, spread):
        assert found[i].weight == pytest.approx(w, rel=1e-6, abs=1e-7) and found[i].std_error == pytest.approx(s, rel=1e-6)
    assert all(found[i].weight == 0 and found[i].std_error is None for i in range(len(names)) if i not in kept)
    history = found[0].objective_history
    assert history[0] == pytest.approx((len(y) - 1) / (2 * len(y))) and history == sorted(history, reverse=True)
    assert history[-1] == pytest.approx(error / (2 * len(y) * y.var(ddof=1)), rel=1e-6)
    assert found[0].iterations == len(history) - 1


def test_slots_that_others_determine_have_no_weight(spark):
    rows = [(a, 2.0 * a + 3, float(a * a % 7), 5.0, float(a % 3)) for a in range(40)]
    table = spark.createDataFrame([tuple(map(float, r)) for r in rows], "a double, b double, c double, d double, label double")
    def weights(*fields):
        (every,) = moments.moments_by(table, fields, []).values()
        return [w is not None for w in moments.diagnose(every).weights]
    assert weights("a", "b", "c") == [False, False, True, False]  # a and b differ by a constant, too
    assert weights("a", "c", "d") == [True, True, False, False]


@pytest.mark.parametrize("reg, l1_ratio", [(0.1, 0.5), (0.6, 1.0), (3.0, 0.5)])
def test_elastic_net_is_optimal(spark, small_dir, flights, reg, l1_ratio):
    """No weight can move without raising the objective: the slopes of error and penalty cancel out."""
    every = moments.total(modelling_moments(spark, small_dir).values())
    model = moments.fit_linear(every, reg, l1_ratio)
    columns = [flights[s].astype(float) if c is None else (flights[s].astype(str) == c).astype(float) for s, c in every.slots]
    x, y = np.column_stack(columns), flights.label.to_numpy(float)
    v = model.weights * x.std(0) / y.std()
    slope = ((x - x.mean(0)) / x.std(0)).T @ (y - x @ model.weights - model.intercept) / len(y) * y.std()
    pull = slope - reg * (1 - l1_ratio) * v
    assert np.allclose(pull[v != 0], reg * l1_ratio * np.sign(v[v != 0]), atol=1e-7)
    assert (np.abs(pull[v == 0]) <= reg * l1_ratio + 1e-7).all()


def modelling_moments(spark, data_dir):
    rows = presets.clean_rows(load_flights(spark, data_dir), presets.FINAL).rows
    return moments.moments_by(rows, presets.FINAL.numeric, presets.FINAL.categorical)


def test_hours_in_place_of_minutes(spark, small_dir, flights):
    found = {r.variant: r for r in forecasting.clock_hour_onehot_model(spark, small_dir, folds=3).collect()}
    tuned = modelling.tune_linear_delay_model(spark, small_dir, folds=3).where("reg = 0.1 and l1_ratio = 0").first()
    assert found["minutes"].cv_rmse == pytest.approx(tuned.cv_rmse, rel=1e-9)
    hours = [np.where(flights[c] < 0, -1, flights[c] % 1440 // 60) for c in ("DepTime", "CRSArrTime")]
    folds = {(r.delivery_id, r.line_number): r.fold for r in modelling.cv_fold_assignment(spark, small_dir, folds=3).collect()}
    fold = np.array([folds[k] for k in zip(flights.delivery_id, flights.line_number)])
    x, y = design(flights.assign(dep=hours[0], arr=hours[1]), ["Year", "UniqueCarrier", "Month", "dep", "arr"])
    x = x[:, 2:]  # without the minutes
    errors = [rmse(x[fold == k], y[fold == k], ridge(x[fold != k], y[fold != k])) for k in range(3)]
    assert (found["both_hours"].n_slots, found["both_hours"].n_rows) == (x.shape[1], len(y))
    assert found["both_hours"].cv_rmse == pytest.approx(np.mean(errors), rel=1e-7)
    assert [r.variant for r in found.values() if r.is_best] == [min(found, key=lambda v: found[v].cv_rmse)]


def test_class_tree_predicts_each_leafs_most_frequent_class(spark, small_dir, flights, tmp_path):
    found = forecasting.delay_class_tree(spark, small_dir, out_dir=str(tmp_path / "counts")).toPandas()
    assert len(found) == len(flights)
    train = found[found.part == "train"]
    for leaf, rows in found.groupby("leaf"):
        counts = Counter(train[train.leaf == leaf].delay_class)
        assert rows.predicted_class.nunique() == 1 and counts[rows.predicted_class.iloc[0]] == max(counts.values())
    assert 1 < found.leaf.nunique() <= 32
    assert (train.predicted_class == train.delay_class).mean() > (train.delay_class == "low").mean()
    counted = spark.read.parquet(str(tmp_path / "counts")).agg(F.sum("count")).first()[0]
    assert counted == (found.part == "test").sum()


@pytest.mark.parametrize("l1_ratio", [0.3, 0.7, 1.0])
def test_elastic_net_is_optimal_for_slots_much_alike(l1_ratio):
    random = np.random.default_rng(3)
    x = random.normal(size=(500, 6))
    x[:, 1] = x[:, 0] + 1e-3 * x[:, 1]
    x[:, 3] = 1 - x[:, 2]
    y = x @ [3, -2, 1, 0, 0.5, 0] + random.normal(size=500)
    z, t = (x - x.mean(0)) / x.std(0), (y - y.mean()) / y.std()
    slots, target = z.T @ z / 500, z.T @ t / 500
    l1, l2 = 1e-4 * l1_ratio, 1e-4 * (1 - l1_ratio)
    v = moments._descend(slots, target, l1, l2)
    slope = target - slots @ v - l2 * v
    assert np.allclose(slope[v != 0], l1 * np.sign(v[v != 0]), atol=1e-9) and (np.abs(slope) <= l1 + 1e-9).all()
