"""Delay-model jobs: training sets, fits, selection, projection, clustering and tuning.

Every job takes ``(spark, data_dir)`` plus keyword parameters, reads the
landed tables, builds a preset's training rows (``presets``) and returns a
DataFrame. Fitting happens when the job is called; only model-sized values
(weights, centres, loadings, metrics) reach the driver, and the returned
frames are lazy where they carry rows.

Training rows used by several fits are persisted for the duration of the
search and released afterwards; folds and splits come from key hashes
(``operators.tuning``), so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from tarmac.functions.clock import planned_speed as speed_expr
from tarmac.operators import encoding, models, moments, selection, tuning
from tarmac.plans import presets
from tarmac.sources import storage
from tarmac.sources.landing import load_flights
from tarmac.sources.landing_sql import with_flights

KEY = presets.KEY
NUMERIC_SLOTS = 5

LINEAR_GRID = {"reg": (0.1, 0.3, 0.6, 1.0), "l1_ratio": (0.0, 0.5, 1.0)}
TREE_BINS = (20, 25, 30)
GLM_REGS = (0.1, 0.5, 1.0)


def _encoded(spark, data_dir, spec) -> presets.Encoded:
    return presets.prepare(spark, data_dir, spec)


def _stored(spark, data_dir, spec) -> presets.Encoded:
    return presets.prepare_stored(spark, data_dir, spec)


def _array_rows(enc: presets.Encoded) -> DataFrame:
    return presets.as_array_rows(enc)


# ---- training sets and slot names ----

def prepare_final_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final preset rows: clock minutes, DepDelay, Distance, TaxiOut (15 when missing), one-hot Year, carrier, Month."""
    return _array_rows(_encoded(spark, data_dir, presets.FINAL))


def prepare_prototype_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prototype rows: empty candidates dropped, invalid clocks removed, one-hot DayOfWeek."""
    return _array_rows(_stored(spark, data_dir, presets.PROTOTYPE))


def prepare_airport_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport experiment rows: Month, clock minutes, planned duration, DepDelay, one-hot Origin, Dest, carrier."""
    return _array_rows(_stored(spark, data_dir, presets.AIRPORTS))


SLOT_SCHEMA = T.StructType([
    T.StructField("preset", T.StringType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("category", T.StringType()),
])


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """(preset, slot, source, category) for every slot of the three presets."""
    rows = []
    for spec in (presets.FINAL, presets.PROTOTYPE, presets.AIRPORTS):
        enc = _encoded(spark, data_dir, spec)
        rows += [(spec.name, s, src, cat) for s, src, cat in enc.slot_names()]
    return spark.createDataFrame(rows, SLOT_SCHEMA)


# ---- linear, GLM and tree fits ----

def _final_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return presets.clean_rows(load_flights(spark, data_dir), presets.FINAL).rows


def _moments(rows: DataFrame) -> moments.Moments:
    return moments.total(moments.moments_by(rows, presets.FINAL.numeric, presets.FINAL.categorical).values())


def linear_delay_coefficients(spark: SparkSession, data_dir: str, reg: float = 0.1,
                              l1_ratio: float = 0.0) -> DataFrame:
    """Weights of the penalised linear delay model on the final preset, with the intercept as slot -1."""
    if reg < 0 or not 0 <= l1_ratio <= 1:
        raise ValueError("reg must be >= 0 and l1_ratio in [0, 1]")
    return moments.fit_linear(_moments(_final_rows(spark, data_dir)), reg, l1_ratio).frame(spark)


def linear_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE, R squared (null for a constant label) and mean residual of least squares on the final preset."""
    every = _moments(_final_rows(spark, data_dir))
    model, mean = moments.fit_linear(every), moments.fit_linear(every.of_sources(()))
    error, spread = model.squared_error(every), mean.squared_error(every.of_sources(()))
    r2 = 1 - error / spread if spread else None
    row = (every.n, len(every.slots), model.rmse(every), r2, -model.mean_error(every))
    return spark.createDataFrame([row], "n long, n_slots int, rmse double, r2 double, mean_residual double")


def linear_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training flight: label, least-squares prediction and residual."""
    rows = _final_rows(spark, data_dir)
    pred = rows.withColumn("prediction", moments.fit_linear(_moments(rows)).prediction())
    return pred.select(
        *KEY, "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual")
    )


def glm_gaussian_delay_model(spark: SparkSession, data_dir: str, reg: float = 0.1) -> DataFrame:
    """Gaussian identity-link GLM with a ridge penalty on the prototype preset: weights and deviance."""
    if reg < 0:
        raise ValueError("reg must be >= 0")
    enc = _stored(spark, data_dir, presets.PROTOTYPE)
    model = models.fit_glm(enc.rows, reg)
    deviance = float(model.summary.deviance)
    w = models.weights_frame(spark, model, enc.slot_names())
    return w.withColumn("deviance", F.lit(deviance))


def delay_regression_tree(spark: SparkSession, data_dir: str, max_depth: int = 5,
                          max_bins: int = 32) -> DataFrame:
    """Regression tree on the final preset; each flight's leaf id and prediction."""
    enc = _encoded(spark, data_dir, presets.FINAL)
    model = models.tree(max_depth, max_bins).setLeafCol("leaf").fit(enc.rows)
    return model.transform(enc.rows).select(*KEY, F.col("leaf").cast("int").alias("leaf"), "prediction")


# ---- clustering ----

CLOCK_SLOTS = {"dep": "DepTime", "arr": "CRSArrTime"}


def _clock_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct pairs of clock minutes, at most 1,442 squared however many flights there are."""
    return models.counted_points(_final_rows(spark, data_dir), CLOCK_SLOTS.values()).persist(StorageLevel.MEMORY_AND_DISK)


def cluster_departure_times(points: DataFrame, k: int, seed: int = 42) -> DataFrame:
    model = models.fit_to_fixed_point(models.kmeans(k, seed).setWeightCol("n"), points)
    return model.transform(points)


def departure_time_clusters(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 42) -> DataFrame:
    """k-means on (DepTime, CRSArrTime) minutes; per cluster size, centre and mean arrival delay."""
    points = _clock_points(spark, data_dir)
    try:
        table = models.cluster_table(cluster_departure_times(points, k, seed), CLOCK_SLOTS)
        return spark.createDataFrame(table.collect(), table.schema)
    finally:
        points.unpersist()


def kmeans_with_delay_clusters(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 42) -> DataFrame:
    """k-means on departure time, scheduled arrival time and arrival delay together, all in minutes."""
    rows = presets.clean_rows(load_flights(spark, data_dir), presets.FINAL).rows
    points = rows.select(F.col("DepTime").alias("dep"), F.col("CRSArrTime").alias("arr"), F.col("label").alias("delay"))
    return models.weighted_clusters(points, k, seed)


def cluster_count_silhouette(spark: SparkSession, data_dir: str, ks=(2, 3, 4, 5, 6), seed: int = 42) -> DataFrame:
    """Silhouette (squared Euclidean) of the departure-time clustering for each k; best marked."""
    points = _clock_points(spark, data_dir)
    try:
        scores = [(int(k), models.silhouette(cluster_departure_times(points, k, seed), CLOCK_SLOTS.values())) for k in ks]
    finally:
        points.unpersist()
    best = tuning.pick_best([-s for _, s in scores], [k for k, _ in scores])
    rows = [(k, s, i == best) for i, (k, s) in enumerate(scores)]
    return spark.createDataFrame(rows, "k int, silhouette double, is_best boolean")


# ---- scaling and projection ----

def _numeric_vector(enc: presets.Encoded) -> DataFrame:
    return selection.vector_slice(enc.rows, list(range(NUMERIC_SLOTS)), output="numeric")


def min_max_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot of the final preset rescaled to [0, 1]; a constant slot becomes 0.5."""
    enc = _encoded(spark, data_dir, presets.FINAL)
    _, scaled = selection.min_max_scale(enc.rows)
    return scaled.select(*KEY, vector_to_array("scaled").alias("features"), "label")


def _pca(enc: presets.Encoded, k: int):
    return selection.principal_components(_numeric_vector(enc), k, features="numeric")


def principal_components(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Loadings and explained variance of the final preset's five numeric slots."""
    enc = _encoded(spark, data_dir, presets.FINAL)
    loadings, explained = _pca(enc, k)
    names = enc.prepared.numeric
    rows = [
        (i, names[j], float(loadings[i][j]), explained[i])
        for i in range(len(loadings)) for j in range(len(names))
    ]
    return spark.createDataFrame(rows, "component int, variable string, loading double, explained double")


def _pca_scores(enc: presets.Encoded, k: int) -> DataFrame:
    loadings, _ = _pca(enc, k)
    return selection.project(_numeric_vector(enc), loadings, features="numeric")


def principal_component_scores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each training row's numeric slots projected on the components (values not centred)."""
    enc = _encoded(spark, data_dir, presets.FINAL)
    return _pca_scores(enc, k).select(*KEY, "label", "scores")


# ---- chi-square selection ----

def _chi_square(enc: presets.Encoded) -> DataFrame:
    return selection.chi_square_tests(enc.rows, len(enc.slot_names()))


def chi_square_pvalues(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    """Chi-square test of each prototype slot against arrival delay; slots with p below alpha selected."""
    enc = _stored(spark, data_dir, presets.PROTOTYPE)
    return selection.chi_square_tests(enc.rows, len(enc.slot_names()), alpha=alpha)


def _selected_slots(tests: DataFrame) -> list:
    return sorted(int(r.slot) for r in tests.where("selected").select("slot").collect())


def chi_square_selected_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prototype rows restricted to the slots that pass the chi-square test, in slot order."""
    enc = _stored(spark, data_dir, presets.PROTOTYPE)
    slots = _selected_slots(_chi_square(enc))
    return selection.slice_slots(enc.rows, slots).select(*KEY, "label", "features")


def _top_slots(enc: presets.Encoded, k: int) -> DataFrame:
    ranked = selection.rank_by_p_value(_chi_square(enc)).where(F.col("rank") <= k)
    names = enc.rows.sparkSession.createDataFrame(
        [(s, src, cat) for s, src, cat in enc.slot_names()], "slot int, source string, category string"
    )
    return ranked.join(names, "slot").select("rank", "slot", "source", "category", "statistic", "p_value")


def top_chi_square_features(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The k airport-preset slots with the smallest chi-square p-values against arrival delay."""
    return _top_slots(_stored(spark, data_dir, presets.AIRPORTS), k)


def _top_slot_list(enc: presets.Encoded, k: int) -> list:
    return [int(r.slot) for r in _top_slots(enc, k).orderBy("rank").select("slot").collect()]


def airport_top25_training_set(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Airport preset rows reduced to the k chi-square-ranked slots, in rank order."""
    enc = _stored(spark, data_dir, presets.AIRPORTS)
    slots = _top_slot_list(enc, k)
    return selection.slice_slots(enc.rows, slots).select(*KEY, "label", "features")


def pooled_airport_training_set(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Airport preset with Origin and Dest outside their k most frequent (among kept rows) pooled as OTHER."""
    prepared = presets.clean_rows(load_flights(spark, data_dir), presets.AIRPORTS)
    pooled_rows = encoding.pool_rare(prepared.rows, ["Origin", "Dest"], k)
    enc = presets.encode(presets.Prepared(prepared.spec, pooled_rows, prepared.numeric))
    return _array_rows(enc).select(*KEY, "label", "features")


# ---- splits, folds and tuning ----

def holdout_split(spark: SparkSession, data_dir: str, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Each prototype training row's part, ``train`` or ``test``, from a hash of its key."""
    rows = _stored(spark, data_dir, presets.PROTOTYPE).rows.select(*KEY)
    return tuning.split_parts(rows, KEY, weights, seed).select(*KEY, "part")


def cv_fold_assignment(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """Each final training row's cross-validation fold; fold sizes differ by at most one."""
    rows = _encoded(spark, data_dir, presets.FINAL).rows.select(*KEY)
    return tuning.assign_folds(rows, KEY, folds, seed).select(*KEY, "fold")


def _linear_grid(est):
    return tuning.grid_of(est, regParam=LINEAR_GRID["reg"], elasticNetParam=LINEAR_GRID["l1_ratio"])


def _grid_value(pm: dict, name: str):
    for p, v in pm.items():
        if p.name == name:
            return v
    return None


LINEAR_SETTINGS = [(reg, l1_ratio) for reg in LINEAR_GRID["reg"] for l1_ratio in LINEAR_GRID["l1_ratio"]]


def tune_linear(train: DataFrame, folds: int, spec: presets.FeatureSpec = presets.FINAL) -> tuple:
    """Cross-validated RMSE of each of ``LINEAR_SETTINGS``, the best one's index and its model of all rows.

    ``train`` has the preset's fields and a fold per row. One pass over it
    serves all fits.
    """
    by_fold = moments.moments_by(train.where(F.col("fold") < folds), spec.numeric, spec.categorical, ["fold"])
    scores = moments.cross_validated_rmse(by_fold, LINEAR_SETTINGS)
    best = tuning.pick_best(scores, LINEAR_SETTINGS)
    return scores, best, moments.fit_linear(moments.total(by_fold.values()), *LINEAR_SETTINGS[best])


def _final_folds(spark: SparkSession, data_dir: str, folds: int, seed: int) -> DataFrame:
    return tuning.assign_folds(_final_rows(spark, data_dir), KEY, folds, seed)


def _with_folds(enc: presets.Encoded, folds: int, seed: int) -> DataFrame:
    fields = dict.fromkeys([*enc.prepared.numeric, *enc.prepared.spec.categorical])
    return tuning.assign_folds(enc.rows.select(*KEY, "features", "label", *fields), KEY, folds, seed)


def tune_linear_delay_model(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42,
                            model_dir: str | None = None) -> DataFrame:
    """Cross-validated RMSE of the linear model over reg x l1_ratio (12 points); the best marked.

    The best setting is fitted again on all rows, and its weights are stored in
    ``model_dir``, by default a fresh shared folder.
    """
    scores, best, model = tune_linear(_final_folds(spark, data_dir, folds, seed), folds)
    model.save(spark, model_dir or storage.fresh_folder(spark, "linear-weights"))
    rows = [(*setting, s, i == best) for i, (setting, s) in enumerate(zip(LINEAR_SETTINGS, scores))]
    return spark.createDataFrame(rows, "reg double, l1_ratio double, cv_rmse double, is_best boolean")


def tune_linear_best_weights(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """Weights of the best cross-validated linear setting, refitted on all final preset rows."""
    return tune_linear(_final_folds(spark, data_dir, folds, seed), folds)[2].frame(spark)


def tune_glm(train: DataFrame, folds: int, fold_col: str = "fold") -> tuning.CvResult:
    est = models.glm_gaussian()
    grid = tuning.grid_of(est, regParam=GLM_REGS)
    keys = [_grid_value(g, "regParam") for g in grid]
    return tuning.cross_validate(train, est, grid, folds, fold_col, order_keys=keys, standardised_reg=True)


def _prototype_train(enc: presets.Encoded, seed: int) -> DataFrame:
    parts = tuning.split_parts(enc.rows.select(*KEY, "features", "label"), KEY, (0.8, 0.2), seed)
    return parts.where(F.col("part") == "train").drop("part")


def tune_glm_delay_model(spark: SparkSession, data_dir: str, folds: int = 2, seed: int = 42) -> DataFrame:
    """Cross-validated RMSE of the Gaussian GLM over reg 0.1, 0.5 and 1.0 on the prototype's train part."""
    enc = _stored(spark, data_dir, presets.PROTOTYPE)
    train = tuning.assign_folds(_prototype_train(enc, seed), KEY, folds, seed)
    res = tune_glm(train, folds)
    rows = [
        (float(_grid_value(g, "regParam")), s, i == res.best_index)
        for i, (g, s) in enumerate(zip(res.grid, res.cv_rmse))
    ]
    return spark.createDataFrame(rows, "reg double, cv_rmse double, is_best boolean")


def tune_linear_holdout(spark: SparkSession, data_dir: str, ratio: float = 0.75, seed: int = 42,
                        model_dir: str | None = None) -> DataFrame:
    """Validation RMSE of each linear grid point fitted on a repeatable ``ratio`` share of the rows.

    The best setting is fitted again on all rows and saved in ``model_dir``, by
    default a fresh shared folder.
    """
    enc = _encoded(spark, data_dir, presets.FINAL)
    parts = tuning.split_parts(enc.rows.select(*KEY, "features", "label"), KEY, (ratio, 1 - ratio), seed,
                               names=("fit", "validation"))
    parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        est = models.linear()
        grid = _linear_grid(est)
        keys = [(_grid_value(g, "regParam"), _grid_value(g, "elasticNetParam")) for g in grid]
        scores, best = tuning.holdout_select(
            parts.where(F.col("part") == "fit"), parts.where(F.col("part") == "validation"), est, grid, keys,
            standardised_reg=True,
        )
        final = models.fit_linear(parts, *keys[best])
        final.write().overwrite().save(model_dir or storage.fresh_folder(spark, "linear-model"))
    finally:
        parts.unpersist()
    rows = [
        (float(k[0]), float(k[1]), s, i == best) for i, (k, s) in enumerate(zip(keys, scores))
    ]
    return spark.createDataFrame(rows, "reg double, l1_ratio double, validation_rmse double, is_best boolean")


def compare_models(train: DataFrame, folds: int, families=("linear", "tree", "forest"),
                   seed: int = 42) -> list:
    """(model, params, cv_rmse) per family on the shared folds of ``train``."""
    out = []
    data = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for fam in families:
            if fam == "linear":
                scores, best, _ = tune_linear(data, folds)
                params = tuning.format_params(dict(zip(("reg", "l1_ratio"), LINEAR_SETTINGS[best])))
                out.append((fam, params, scores[best]))
            else:
                res = tune_tree_family(data, fam, folds, seed)
                params = tuning.format_params({"max_bins": int(_grid_value(res.grid[res.best_index], "maxBins"))})
                out.append((fam, params, res.cv_rmse[res.best_index]))
    finally:
        data.unpersist()
    return out


def tune_tree_family(train: DataFrame, family: str, folds: int, seed: int = 42) -> tuning.CvResult:
    """Cross-validate a tree (depth 5) or a 20-tree forest over maxBins 20, 25 and 30 on the shared folds."""
    est = models.tree(5, seed=seed) if family == "tree" else models.forest(20, 5, seed=seed)
    grid = tuning.grid_of(est, maxBins=TREE_BINS)
    keys = [_grid_value(g, "maxBins") for g in grid]
    return tuning.cross_validate(train, est, grid, folds, order_keys=keys)


def _bins_cv_frame(spark, res: tuning.CvResult) -> DataFrame:
    rows = [
        (int(_grid_value(g, "maxBins")), s, i == res.best_index)
        for i, (g, s) in enumerate(zip(res.grid, res.cv_rmse))
    ]
    return spark.createDataFrame(rows, "max_bins int, cv_rmse double, is_best boolean")


def tune_tree_delay_model(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """Cross-validated RMSE of the depth-5 regression tree per maxBins on the final preset; the best marked."""
    enc = _encoded(spark, data_dir, presets.FINAL)
    return _bins_cv_frame(spark, tune_tree_family(_with_folds(enc, folds, seed), "tree", folds, seed))


def tune_forest_delay_model(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """Cross-validated RMSE of the 20-tree forest per maxBins on the final preset; the best marked."""
    enc = _encoded(spark, data_dir, presets.FINAL)
    return _bins_cv_frame(spark, tune_tree_family(_with_folds(enc, folds, seed), "forest", folds, seed))


IMPORTANCE_SCHEMA = "slot int, source string, category string, importance double, rank int"


def forest_feature_importances(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """Per-slot importances of the tuned 20-tree forest, named by slot and ranked (1 = most important).

    The forest is tuned over maxBins on the shared folds and the best setting
    refitted on all final-preset rows, as ``tune_forest_delay_model`` does.
    Importances are the forest's impurity-reduction shares; they sum to 1
    over the slots unless no split was made. Ties rank by slot number.
    """
    enc = _encoded(spark, data_dir, presets.FINAL)
    res = tune_tree_family(_with_folds(enc, folds, seed), "forest", folds, seed)
    scores = res.best_model.featureImportances.toArray()
    named = sorted(enc.slot_names(), key=lambda n: (-float(scores[n[0]]), n[0]))
    rows = [(s, src, cat, float(scores[s]), r) for r, (s, src, cat) in enumerate(named, start=1)]
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA).orderBy("slot")


REPORT_SCHEMA = "model string, params string, cv_rmse double, rank int"


def rank_report(spark, results) -> DataFrame:
    """Rank (model, params, cv_rmse) rows by ascending cv_rmse, ties in the given order."""
    order = sorted(range(len(results)), key=lambda i: (results[i][2], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame([(*results[i], rank[i]) for i in range(len(results))], REPORT_SCHEMA)


def compare_delay_models(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """Linear, tree and forest models tuned on one fold assignment, ranked by cross-validated RMSE."""
    enc = _encoded(spark, data_dir, presets.FINAL)
    return rank_report(spark, compare_models(_with_folds(enc, folds, seed), folds, seed=seed))


def compare_feature_sets(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """Cross-validated RMSE of the ridge model (reg 0.1) on five feature sets over shared folds.

    Variants: final, no_onehot (slots 0-4), with_speed (plus planned speed,
    rows without it dropped), scaled (min-max) and pca (5 component scores).
    The fold of a row is fixed once on the final rows; with_speed keeps each
    remaining row's fold. One pass over a variant's rows serves the fits of all
    its folds.
    """
    numeric, categorical = presets.FINAL.numeric, presets.FINAL.categorical
    with_duration = presets.with_spec(presets.FINAL, numeric=(*numeric, "CRSElapsedTime"))
    rows = presets.clean_rows(load_flights(spark, data_dir), with_duration).rows.persist(StorageLevel.MEMORY_AND_DISK)

    def by_fold(df, names, categories=categorical):
        return moments.moments_by(df, names, categories, ["fold"])

    def of_vector(df, column):
        """The rows with the entries of an array column in place of the numeric fields."""
        return df.withColumns({name: F.col(column)[i] for i, name in enumerate(numeric)})

    try:
        base = tuning.assign_folds(rows, KEY, folds, seed)
        final = by_fold(base, numeric)
        variants = {"final": final, "no_onehot": {fold: m.of_sources(numeric) for fold, m in final.items()}}
        speed = base.withColumn("speed", speed_expr()).where(F.col("speed").isNotNull())
        variants["with_speed"] = by_fold(speed, (*numeric, "speed"))
        vectors = VectorAssembler(inputCols=list(numeric), outputCol="numeric").transform(base)
        _, scaled = selection.min_max_scale(vectors, features="numeric")  # one-hot slots are 0 to 1 already
        variants["scaled"] = by_fold(of_vector(scaled.withColumn("scaled", vector_to_array("scaled")), "scaled"), numeric)
        loadings, _ = selection.principal_components(vectors, NUMERIC_SLOTS, "numeric")
        variants["pca"] = by_fold(of_vector(selection.project(vectors, loadings, features="numeric"), "scores"), numeric, ())
    finally:
        rows.unpersist()
    n_slots = len(moments.total(final.values()).slots)
    widths = {"final": n_slots, "no_onehot": NUMERIC_SLOTS, "with_speed": n_slots + 1, "scaled": n_slots, "pca": NUMERIC_SLOTS}
    results = [
        (name, moments.total(parts.values()).n, widths[name], moments.cross_validated_rmse(parts, [(0.1, 0.0)])[0])
        for name, parts in variants.items()
    ]
    return spark.createDataFrame(results, "variant string, n_rows bigint, n_slots int, cv_rmse double")


def airport_top25_delay_model(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42,
                              k: int = 25) -> DataFrame:
    """Cross-validated ridge RMSE on all airport-preset slots versus the k chi-square-ranked ones."""
    spec = presets.AIRPORTS
    enc = _stored(spark, data_dir, spec)
    slots = _top_slot_list(enc, k)
    rows = tuning.assign_folds(enc.prepared.rows, KEY, folds, seed)
    by_fold = moments.moments_by(rows, spec.numeric, spec.categorical, ["fold"], combine=False)  # most routes are rare
    n_rows = moments.total(by_fold.values()).n
    all_rmse, = moments.cross_validated_rmse(by_fold, [(0.1, 0.0)])
    top = {fold: m.of_slots(slots) for fold, m in by_fold.items()}
    top_rmse = moments.cross_validated_rmse(top, [(0.1, 0.0)])[0] if slots else None
    rows = [("all_slots", int(n_rows), len(enc.slot_names()), all_rmse),
            ("top25", int(n_rows), len(slots), top_rmse)]
    return spark.createDataFrame(rows, "variant string, n_rows bigint, n_slots int, cv_rmse double")


def holdout_predictions(spark: SparkSession, data_dir: str, reg: float = 0.1, seed: int = 42) -> DataFrame:
    """Test-part flights of the final preset scored by a ridge model fitted on the train part only.

    The one-hot encoder is also fitted on train rows; a category seen only in
    test rows falls into one extra all-unseen slot per field, whose weight is 0.
    """
    prepared = presets.clean_rows(load_flights(spark, data_dir), presets.FINAL)
    parts = tuning.split_parts(prepared.rows, KEY, (0.8, 0.2), seed)
    train_rows = parts.where(F.col("part") == "train").drop("part")
    enc = presets.encode(presets.Prepared(prepared.spec, parts, prepared.numeric), fit_rows=train_rows,
                         handle_invalid="keep")
    rows = enc.rows
    model = models.fit_linear(rows.where(F.col("part") == "train"), reg, 0.0)
    pred = model.transform(rows.where(F.col("part") == "test"))
    return pred.select(*KEY, "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual"))


def holdout_study(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The prototype study on an 80/20 split: chi-square-selected linear, GLM and depth-10 tree, scored on test.

    Encoding, selection, tuning and fitting use train rows only.
    """
    prepared = presets.clean_rows(load_flights(spark, data_dir), presets.PROTOTYPE)
    parts = tuning.split_parts(prepared.rows, KEY, (0.8, 0.2), seed)
    train_rows = parts.where(F.col("part") == "train").drop("part")
    enc = presets.encode(presets.Prepared(prepared.spec, parts, prepared.numeric), fit_rows=train_rows,
                         handle_invalid="keep")
    fields = [*prepared.numeric, *prepared.spec.categorical]
    rows = enc.rows.select(*KEY, "features", "label", "part", *fields).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = rows.where(F.col("part") == "train").drop("part")
        test = rows.where(F.col("part") == "test").drop("part")
        width = len(enc.slot_names())
        slots = [int(r.slot) for r in selection.chi_square_tests(train, width).where("selected")
                 .select("slot").collect()]
        results = []
        # linear on the selected slots, 3-fold search over reg x intercept x l1_ratio
        if slots:
            by_fold = moments.moments_by(tuning.assign_folds(train, KEY, 3, seed), prepared.numeric,
                                         prepared.spec.categorical, ["fold"])
            by_fold = {fold: m.of_slots(sorted(slots)) for fold, m in by_fold.items()}
            grid = [(reg, l1_ratio, intercept) for reg in LINEAR_GRID["reg"] for intercept in (False, True)
                    for l1_ratio in LINEAR_GRID["l1_ratio"]]
            best = tuning.pick_best(moments.cross_validated_rmse(by_fold, grid), range(len(grid)))
            linear = moments.fit_linear(moments.total(by_fold.values()), *grid[best])
            results.append(("linear", test.withColumn("prediction", linear.prediction())))
        else:  # no slot passes: the model is its intercept
            mean = float(train.agg(F.avg("label")).first()[0] or 0.0)
            results.append(("linear", test.withColumn("prediction", F.lit(mean))))
        # GLM on all slots, tuned as the GLM search
        glm_train = tuning.assign_folds(train, KEY, 2, seed)
        glm = tune_glm(glm_train, 2)
        results.append(("glm", glm.best_model.transform(test)))
        # deep tree on all slots
        deep = models.tree(10, 32, seed).fit(train)
        results.append(("tree", deep.transform(test)))
        out = None
        for name, pred in results:
            s = models.test_scores(pred).select(F.lit(name).alias("model"), "n_test", "rmse", "r2")
            out = s if out is None else out.unionByName(s)
        return spark.createDataFrame(out.collect(), "model string, n_test bigint, rmse double, r2 double")
    finally:
        rows.unpersist()


# ---- report ----

def write_report(report: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write a report table to ``out_dir``, replacing what is there, and return it read back."""
    report.write.mode("overwrite").format(fmt).save(out_dir)
    return report.sparkSession.read.format(fmt).load(out_dir)


def write_delay_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 10,
                       seed: int = 42) -> DataFrame:
    """Compare the delay models and store the ranked report in ``out_dir``; returns it read back.

    Without ``out_dir`` the report goes to a fresh folder under the session's
    checkpoint directory.
    """
    out_dir = out_dir or storage.fresh_folder(spark, "delay-report")
    return write_report(compare_delay_models(spark, data_dir, folds, seed), out_dir)


def run_final_delay_study(spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 10,
                          seed: int = 42) -> DataFrame:
    """The whole final job: typed ingest, final preset, three tuned models, report written and read back."""
    out_dir = out_dir or storage.fresh_folder(spark, "final-study")
    flights = load_flights(spark, data_dir)
    enc = presets.build(flights, presets.FINAL)
    report = rank_report(spark, compare_models(_with_folds(enc, folds, seed), folds, seed=seed))
    return write_report(report, out_dir)


# ---- DuckDB statements of the training sets and slot names, over views named like the tables ----

def _clock_sql(c: str) -> str:
    return f"CASE WHEN {c} BETWEEN 0 AND 2400 THEN ({c} // 100) * 60 + {c} % 100 ELSE -1 END"


def _preset_ctes(spec: presets.FeatureSpec, tag: str) -> str:
    """CTEs ``{tag}_k`` (kept flights), ``{tag}_cand`` (numeric slots kept), ``{tag}_r`` (rows),
    ``{tag}_c`` (category numbering) and ``{tag}_n`` (block sizes) for a preset."""
    fills = {c: f"coalesce({c}, {v})" for c, v in spec.fill.items()}
    cols = ", ".join(f"{fills.get(f, f)} AS {f}" for f in
                     dict.fromkeys(list(spec.numeric) + list(spec.categorical) + list(spec.required) + [spec.label]))
    cand = "\nUNION ALL ".join(
        f"SELECT '{c}' AS name, {i} AS ord, count({c}) AS nn FROM {tag}_k" for i, c in enumerate(spec.numeric)
    )
    if spec.drop_empty_numeric:
        need_num = " AND ".join(
            f"({c} IS NOT NULL OR (SELECT nn FROM {tag}_cand WHERE name = '{c}') = 0)" for c in spec.numeric
        )
    else:
        need_num = "TRUE"
    need = " AND ".join([f"{c} IS NOT NULL" for c in spec.required] + [need_num])
    clock_ok = " AND ".join(f"{_clock_sql(c)} <> -1" for c in spec.clock) if spec.drop_invalid_clock else "TRUE"
    nums = ", ".join(
        f"CAST({_clock_sql(c) if c in spec.clock else c} AS DOUBLE) AS {c}" for c in spec.numeric
    )
    cats = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in spec.categorical)
    counts = "\nUNION ALL ".join(
        f"SELECT '{c}' AS field, {i} AS ford, {c} AS category, count(*) AS n FROM {tag}_r GROUP BY {c}"
        for i, c in enumerate(spec.categorical)
    )
    return f"""
{tag}_k AS (SELECT delivery_id, line_number, {cols} FROM flights WHERE Cancelled <> 1),
{tag}_cand AS ({cand}),
{tag}_r AS (SELECT delivery_id, line_number, CAST({spec.label} AS INTEGER) AS label, {nums}, {cats}
            FROM {tag}_k WHERE {need} AND {clock_ok}),
{tag}_c AS (SELECT field, ford, category, n,
                   row_number() OVER (PARTITION BY field ORDER BY n DESC, category) - 1 AS idx
            FROM ({counts})),
{tag}_n AS (SELECT field, count(*) AS k FROM {tag}_c GROUP BY field)"""


def _features_sql(spec: presets.FeatureSpec, tag: str) -> str:
    kept_nums = [
        f"CASE WHEN (SELECT nn FROM {tag}_cand WHERE name = '{c}') > 0 THEN [r.{c}] ELSE [] END"
        if spec.drop_empty_numeric else f"[r.{c}]"
        for c in spec.numeric
    ]
    blocks, joins = [], []
    for i, c in enumerate(spec.categorical):
        blocks.append(
            f"list_transform(range(n{i}.k), lambda j: CASE WHEN j = c{i}.idx THEN 1.0 ELSE 0.0 END)"
        )
        joins.append(
            f"JOIN {tag}_c c{i} ON c{i}.field = '{c}' AND c{i}.category = r.{c} "
            f"JOIN {tag}_n n{i} ON n{i}.field = '{c}'"
        )
    parts = kept_nums + blocks
    expr = parts[0]
    for p in parts[1:]:
        expr = f"list_concat({expr}, {p})"
    return (f"SELECT r.delivery_id, r.line_number, CAST({expr} AS DOUBLE[]) AS features, r.label "
            f"FROM {tag}_r r {' '.join(joins)}")


def _training_set_sql(spec: presets.FeatureSpec) -> str:
    return with_flights(f", {_preset_ctes(spec, 'p')}\n{_features_sql(spec, 'p')}")


def _slot_names_sql() -> str:
    ctes, selects = [], []
    for spec in (presets.FINAL, presets.PROTOTYPE, presets.AIRPORTS):
        tag = spec.name
        ctes.append(_preset_ctes(spec, tag))
        nums = (f"SELECT '{tag}' AS preset, ord AS pos, name AS source, CAST(NULL AS VARCHAR) AS category, "
                f"0 AS block, 0 AS idx FROM {tag}_cand"
                + (" WHERE nn > 0" if spec.drop_empty_numeric else ""))
        cats = (f"SELECT '{tag}', 0, field, category, ford + 1, idx FROM {tag}_c")
        selects.append(
            f"SELECT preset, CAST(row_number() OVER (ORDER BY block, pos, idx) - 1 AS INTEGER) AS slot, "
            f"source, category FROM ({nums} UNION ALL {cats})"
        )
    return with_flights(", " + ",".join(ctes) + "\n" + "\nUNION ALL\n".join(selects))


PREPARE_FINAL_TRAINING_SET_SQL = _training_set_sql(presets.FINAL)
PREPARE_PROTOTYPE_TRAINING_SET_SQL = _training_set_sql(presets.PROTOTYPE)
PREPARE_AIRPORT_TRAINING_SET_SQL = _training_set_sql(presets.AIRPORTS)
FEATURE_SLOT_NAMES_SQL = _slot_names_sql()
