"""Modelling jobs checked against DuckDB statements, NumPy closed forms and brute force."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from tarmac.operators import encoding, moments, selection, tuning
from tarmac.plans import modelling as M
from tarmac.plans import presets
from tests.support import assert_same, duck

SQL_CASES = [
    (M.prepare_final_training_set, M.PREPARE_FINAL_TRAINING_SET_SQL),
    (M.prepare_prototype_training_set, M.PREPARE_PROTOTYPE_TRAINING_SET_SQL),
    (M.prepare_airport_training_set, M.PREPARE_AIRPORT_TRAINING_SET_SQL),
    (M.feature_slot_names, M.FEATURE_SLOT_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_training_sets_match_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _design(spark, data_dir, job=M.prepare_final_training_set):
    rows = job(spark, data_dir).orderBy("delivery_id", "line_number").collect()
    x = np.array([r.features for r in rows], dtype=float)
    y = np.array([r.label for r in rows], dtype=float)
    return rows, x, y


def _ridge(x, y, reg):
    """Closed form of the standardised ridge objective with an unpenalised intercept."""
    n = len(y)
    sx = x.std(axis=0, ddof=1)
    sy = y.std(ddof=1)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    keep = sx > 0
    a = xc[:, keep].T @ xc[:, keep] / n + reg * np.diag((sx[keep] / sy) ** 2)
    w = np.zeros(x.shape[1])
    w[keep] = np.linalg.solve(a, xc[:, keep].T @ yc / n)
    return w, y.mean() - x.mean(axis=0) @ w


@pytest.fixture(scope="module")
def final_design(spark, small_dir):
    return _design(spark, small_dir)


def test_linear_coefficients_match_closed_form(spark, small_dir, final_design):
    _, x, y = final_design
    w, b = _ridge(x, y, 0.1)
    got = {r.slot: r.weight for r in M.linear_delay_coefficients(spark, small_dir).collect()}
    assert len(got) == x.shape[1] + 1
    pred_spark = x @ np.array([got[i] for i in range(x.shape[1])]) + got[-1]
    np.testing.assert_allclose(pred_spark, x @ w + b, atol=1e-4)
    np.testing.assert_allclose([got[i] for i in range(5)], w[:5], rtol=1e-4, atol=1e-6)


def test_least_squares_is_projection(spark, small_dir, final_design):
    rows, x, y = final_design
    a = np.hstack([np.ones((len(y), 1)), x])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    fitted = a @ coef
    res = {(r.delivery_id, r.line_number): r for r in M.linear_residuals(spark, small_dir).collect()}
    got = np.array([res[(r.delivery_id, r.line_number)].prediction for r in rows])
    np.testing.assert_allclose(got, fitted, atol=1e-6)
    s = M.linear_fit_summary(spark, small_dir).first()
    sse = float(((y - fitted) ** 2).sum())
    assert s.n == len(y) and s.n_slots == x.shape[1]
    assert s.rmse == pytest.approx(np.sqrt(sse / len(y)), rel=1e-9)
    assert s.r2 == pytest.approx(1 - sse / ((y - y.mean()) ** 2).sum(), rel=1e-9)
    assert abs(s.mean_residual) < 1e-8


def test_glm_matches_ridge_closed_form(spark, small_dir):
    rows, x, y = _design(spark, small_dir, M.prepare_prototype_training_set)
    w, b = _ridge(x, y, 0.1)
    out = M.glm_gaussian_delay_model(spark, small_dir).collect()
    got = {r.slot: r.weight for r in out}
    pred = x @ np.array([got[i] for i in range(x.shape[1])]) + got[-1]
    np.testing.assert_allclose(pred, x @ w + b, atol=1e-4)
    assert out[0].deviance == pytest.approx(float(((y - pred) ** 2).sum()), rel=1e-9)


def test_chi_square_matches_brute_force(spark, small_dir):
    rows, x, y = _design(spark, small_dir, M.prepare_prototype_training_set)
    got = {r.slot: r for r in M.chi_square_pvalues(spark, small_dir).collect()}
    labels, yi = np.unique(y, return_inverse=True)
    for j in range(x.shape[1]):
        vals, xi = np.unique(x[:, j], return_inverse=True)
        table = np.zeros((len(vals), len(labels)))
        np.add.at(table, (xi, yi), 1)
        e = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / len(y)
        stat = float(((table - e) ** 2 / e).sum())
        dof = (len(vals) - 1) * (len(labels) - 1)
        assert got[j].dof == dof
        assert got[j].statistic == pytest.approx(stat if dof else 0.0, rel=1e-7, abs=1e-7)
        assert got[j].selected == (got[j].p_value < 0.01)


@pytest.mark.parametrize("x,dof,want", [
    (3.841458820694124, 1, 0.05), (18.307038053275146, 10, 0.05), (0.0, 4, 1.0), (5.0, 0, 1.0),
    (1e-3, 2, float(np.exp(-5e-4))), (200.0, 150, 0.0039731860),
])
def test_chi2_upper_tail(x, dof, want):
    assert selection.chi2_upper_tail(x, dof) == pytest.approx(want, rel=1e-4, abs=1e-12)


def test_principal_components_match_numpy(spark, small_dir, final_design):
    _, x, _ = final_design
    cov = np.cov(x[:, :5], rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    out = M.principal_components(spark, small_dir).collect()
    for comp in range(5):
        v = vecs[:, order[comp]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        got = [r.loading for r in sorted((r for r in out if r.component == comp),
                                         key=lambda r: ["DepTime", "CRSArrTime", "DepDelay", "Distance",
                                                        "TaxiOut"].index(r.variable))]
        np.testing.assert_allclose(got, v, atol=1e-6)
        share = [r.explained for r in out if r.component == comp][0]
        assert share == pytest.approx(vals[order[comp]] / vals.sum(), rel=1e-6)


def test_min_max_scaling(spark, small_dir, final_design):
    rows, x, _ = final_design
    lo, hi = x.min(axis=0), x.max(axis=0)
    span = np.where(hi > lo, hi - lo, 1.0)
    want = np.where(hi > lo, (x - lo) / span, 0.5)
    got = {(r.delivery_id, r.line_number): r.features for r in M.min_max_scaled_features(spark, small_dir).collect()}
    np.testing.assert_allclose(np.array([got[(r.delivery_id, r.line_number)] for r in rows]), want, atol=1e-12)


def test_folds_balanced_and_repeatable(spark, mid_dir):
    a = M.cv_fold_assignment(spark, mid_dir)
    sizes = [r["count"] for r in a.groupBy("fold").count().collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = M.cv_fold_assignment(spark, mid_dir)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_holdout_split_disjoint_and_sized(spark, mid_dir):
    s = M.holdout_split(spark, mid_dir)
    n = s.count()
    assert s.select("delivery_id", "line_number").distinct().count() == n
    test_share = s.where(F.col("part") == "test").count() / n
    assert abs(test_share - 0.2) < 0.01


def test_kmeans_partition_is_a_fixed_point(spark, small_dir, final_design):
    _, x, y = final_design
    out = M.departure_time_clusters(spark, small_dir, k=3).orderBy("cluster").collect()
    centres = np.array([[r.centre_dep, r.centre_arr] for r in out])
    d = ((x[:, None, :2] - centres[None, :, :]) ** 2).sum(-1)
    nearest = d.argmin(1)
    assert sum(r.n for r in out) == len(y)
    for c, r in enumerate(out):
        members = x[nearest == c, :2]
        np.testing.assert_allclose(members.mean(0), centres[c], rtol=1e-9)
        assert r.mean_label == pytest.approx(y[nearest == c].mean(), rel=1e-9)
    assert list(centres[:, 0]) == sorted(centres[:, 0])


def test_tree_leaves_are_consistent(spark, small_dir, final_design):
    rows, x, y = final_design
    got = {(r.delivery_id, r.line_number): r for r in M.delay_regression_tree(spark, small_dir).collect()}
    leaves = np.array([got[(r.delivery_id, r.line_number)].leaf for r in rows])
    preds = np.array([got[(r.delivery_id, r.line_number)].prediction for r in rows])
    assert len(set(leaves)) <= 32
    for leaf in set(leaves):
        assert preds[leaves == leaf] == pytest.approx(np.full((leaves == leaf).sum(), y[leaves == leaf].mean()))
    assert ((y - preds) ** 2).sum() <= ((y - y.mean()) ** 2).sum()


def test_oracle_connection_has_tables(small_dir):
    assert duck(small_dir).execute("SELECT count(*) FROM landed_files").fetchone()[0] > 0


def test_cross_validated_ridge_matches_closed_form(spark, small_dir, final_design):
    rows, x, y = final_design
    folds = {(r.delivery_id, r.line_number): r.fold for r in M.cv_fold_assignment(spark, small_dir).collect()}
    f = np.array([folds[(r.delivery_id, r.line_number)] for r in rows])
    out = {(r.reg, r.l1_ratio): r for r in M.tune_linear_delay_model(spark, small_dir).collect()}
    assert len(out) == 12 and sum(r.is_best for r in out.values()) == 1
    for reg in (0.1, 0.3, 0.6, 1.0):
        errs = []
        for k in sorted(set(f)):
            tr, te = f != k, f == k
            w, b = _ridge(x[tr], y[tr], reg)
            errs.append(np.sqrt(((x[te] @ w + b - y[te]) ** 2).mean()))
        assert out[(reg, 0.0)].cv_rmse == pytest.approx(np.mean(errs), rel=1e-6)
    best = min(out.values(), key=lambda r: (r.cv_rmse, r.reg, r.l1_ratio))
    assert best.is_best


def test_best_weights_are_the_refit_of_the_best_setting(spark, small_dir):
    cv = M.tune_linear_delay_model(spark, small_dir).where("is_best").first()
    got = {r.slot: r.weight for r in M.tune_linear_best_weights(spark, small_dir).collect()}
    want = {r.slot: r.weight for r in M.linear_delay_coefficients(spark, small_dir, cv.reg, cv.l1_ratio).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-9)


def test_tree_tuning_marks_the_lowest_error(spark, small_dir):
    out = M.tune_tree_delay_model(spark, small_dir, folds=3).collect()
    assert sorted(r.max_bins for r in out) == [20, 25, 30]
    best = min(out, key=lambda r: (r.cv_rmse, r.max_bins))
    assert [r.max_bins for r in out if r.is_best] == [best.max_bins]
    assert all(r.cv_rmse > 0 for r in out)


def test_forest_importances_name_every_slot_and_rank_them(spark, small_dir):
    out = M.forest_feature_importances(spark, small_dir, folds=3).collect()
    slots = [
        (r.slot, r.source, r.category)
        for r in M.feature_slot_names(spark, small_dir).collect() if r.preset == presets.FINAL.name
    ]
    assert sorted((r.slot, r.source, r.category) for r in out) == sorted(slots)
    assert all(r.importance >= 0 for r in out)
    assert sum(r.importance for r in out) == pytest.approx(1.0, abs=1e-9)
    by_rank = sorted(out, key=lambda r: r.rank)
    assert [r.rank for r in by_rank] == list(range(1, len(out) + 1))
    assert by_rank == sorted(out, key=lambda r: (-r.importance, r.slot))


def test_empty_category_is_encoded(spark):
    rows = [("", 1.0, 2.0), ("AA", 2.0, 1.0), ("AA", 3.0, 5.0)]
    df = encoding.with_category_text(spark.createDataFrame(rows, "carrier string, x double, label double"), ["carrier"])
    model = encoding.feature_pipeline(["x"], ["carrier"]).fit(df)
    assert encoding.category_labels(model, ["carrier"]) == {"carrier": ["AA", ""]}
    assert model.transform(df).count() == 3


def test_holdout_search_saves_the_refitted_model(spark, small_dir, tmp_path):
    scores = M.tune_linear_holdout(spark, small_dir, model_dir=str(tmp_path / "model")).collect()
    best = min(scores, key=lambda r: (r.validation_rmse, r.reg, r.l1_ratio))
    assert len(scores) == 12 and [r for r in scores if r.is_best] == [best]
    assert LinearRegressionModel.load(str(tmp_path / "model")).numFeatures > 5


def test_feature_sets_of_equal_span_have_equal_errors(spark, small_dir):
    found = {r.variant: r for r in M.compare_feature_sets(spark, small_dir, folds=2).collect()}
    tuned = M.tune_linear_delay_model(spark, small_dir, folds=2).where("reg = 0.1 and l1_ratio = 0").first()
    assert found["final"].cv_rmse == pytest.approx(tuned.cv_rmse, rel=1e-6)
    assert found["scaled"].cv_rmse == pytest.approx(found["final"].cv_rmse, rel=1e-6)
    assert (found["no_onehot"].n_slots, found["pca"].n_slots) == (5, 5)
    assert found["with_speed"].n_slots == found["final"].n_slots + 1 and found["with_speed"].n_rows <= found["final"].n_rows


def test_chi_square_tests_read_the_rows_once(spark, tmp_path):
    rows = [(Vectors.dense(i % 2, i % 3), i % 4) for i in range(60)]
    spark.createDataFrame(rows, ["features", "label"]).write.parquet(str(tmp_path / "rows"))
    tests = selection.chi_square_tests(spark.read.parquet(str(tmp_path / "rows")), 2)
    assert tests.count() == 2
    assert not [f for f in tests.inputFiles() if str(tmp_path) in f]


def test_feature_sets_are_compared_without_a_fit_for_each_fold(spark, monkeypatch):
    flights = spark.range(200).selectExpr(
        "id AS delivery_id", "id AS line_number", "0 AS Cancelled", "2000 + id % 2 AS Year", "1 + id % 3 AS Month",
        "600 + id % 50 AS DepTime", "1200 + id % 40 AS CRSArrTime", "concat('C', id % 4) AS UniqueCarrier",
        "id % 17 AS ArrDelay", "id % 13 AS DepDelay", "100 + id % 19 AS Distance", "id % 11 AS TaxiOut",
        "if(id < 20, NULL, 60 + id % 23) AS CRSElapsedTime",
    )
    monkeypatch.setattr(M, "load_flights", lambda *_: flights)
    monkeypatch.delattr(tuning, "cross_validate")
    found = {r.variant: (r.n_rows, r.n_slots) for r in M.compare_feature_sets(spark, "", folds=2).collect()}
    assert found == {"final": (200, 14), "no_onehot": (200, 5), "with_speed": (180, 15), "scaled": (200, 14), "pca": (200, 5)}


def test_training_sets_with_chosen_slots_parse_the_landed_lines_once(spark, small_dir):
    for job in (M.airport_top25_training_set, M.chi_square_selected_training_set, M.prepare_airport_training_set):
        assert not [f for f in job(spark, small_dir).inputFiles() if "flight_records" in f]


def _small_flights(spark):
    columns = "fold int, x double, y double, origin string, dest string, label int"
    rows = [(i % 3, float(i * 7 % 11), float(i * i % 13), "AB"[i % 2], "ABC"[i * i % 5 % 3], i * 5 % 17) for i in range(60)]
    return spark.createDataFrame(rows, columns)


def test_moments_of_many_combinations_equal_those_of_few(spark):
    args = _small_flights(spark), ["x", "y"], ["origin", "dest"], ["fold"]
    few, many = moments.moments_by(*args), moments.moments_by(*args, combine=False)
    assert few.keys() == many.keys() and len(few) == 3
    for fold in few:
        assert few[fold].slots == many[fold].slots
        np.testing.assert_allclose(few[fold].sums, many[fold].sums)


def test_ridge_without_intercept_matches_the_closed_form(spark):
    df = _small_flights(spark)
    got = moments.fit_linear(moments.total(moments.moments_by(df, ["x", "y"], []).values()), 0.3, 0.0, False)
    data = np.array([[r.x, r.y, r.label] for r in df.collect()])
    scaled = data / data.std(0)
    x, y = scaled[:, :2], scaled[:, 2]
    want = np.linalg.solve(x.T @ x / len(x) + 0.3 / data[:, 2].var() * np.eye(2), x.T @ y / len(x))
    np.testing.assert_allclose(got.weights, want * data[:, 2].std() / data[:, :2].std(0))
    assert got.intercept == 0
    lasso = moments.fit_linear(moments.total(moments.moments_by(df, ["x", "y"], []).values()), 0.3, 1.0, False)
    v = lasso.weights * data[:, :2].std(0) / data[:, 2].std()
    pull = x.T @ (y - x @ v) / len(x)
    np.testing.assert_allclose(pull[v != 0], 0.3 / data[:, 2].var() * np.sign(v[v != 0]))
