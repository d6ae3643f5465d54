"""Repeatable splits, cross-validation folds and model selection.

Splits and folds come from a 64-bit hash of each row's key and a seed, never
from ``rand()``: the result does not depend on partitioning, row order or the
Python process. A holdout split tests each row's own hash, so a row's part is
independent of other rows. Folds are ranges of hashes, cut so that they hold
equally many rows. That takes two counts by ranges, of which only the cuts are
kept: giving rows their folds needs neither a shuffle nor a sort.

Cross-validation runs over an explicit fold column, so every grid point and
every model family sees the same folds, and reports the unweighted mean of the
held-out fold RMSEs. Penalised linear fits state their penalty on standardised
weights, which MLlib scales by the label deviation of the rows it is given, so
each fold's grid is rescaled by that fold's training-label deviation.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

# Resolution of the uniform value drawn from a row's hash.
_UNIT = 1 << 30


def row_hash(key, seed: int):
    """A 64-bit hash of the key columns and the seed."""
    return F.xxhash64(*[F.col(k) for k in key], F.lit(int(seed)))


def unit_value(key, seed: int):
    """A value in [0, 1) taken from the row's hash."""
    return F.pmod(row_hash(key, seed), F.lit(_UNIT)).cast("double") / float(_UNIT)


def split_parts(df: DataFrame, key, weights=(0.8, 0.2), seed: int = 42,
                names=("train", "test"), col: str = "part") -> DataFrame:
    """Add ``col`` naming each row's part; shares follow ``weights`` (normalised)."""
    total = float(sum(weights))
    u = unit_value(key, seed)
    expr, edge = None, 0.0
    for i, (w, name) in enumerate(zip(weights, names)):
        edge += w / total
        cond = u < F.lit(edge) if i < len(weights) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(col, expr)


def assign_folds(df: DataFrame, key, folds: int = 10, seed: int = 42, col: str = "fold") -> DataFrame:
    """Add ``col`` in 0..folds-1; fold sizes differ by one row, or by the few that share 32 bits of their hash.

    Finds the hashes at which folds end right away, in two counts: by the upper
    16 bits, then by the lower ones where a fold ends. So the driver gets at most
    65,536 counts for each fold, however many rows there are. Rows of equal keys
    share a fold.
    """
    place = F.pmod(row_hash(key, seed), F.lit(1 << 32))
    upper = F.shiftright(place, 16).cast("int")
    counts = np.zeros(1 << 16, np.int64)
    for r in df.groupBy(upper.alias("upper")).count().collect():
        counts[r.upper] = r["count"]
    up_to = np.cumsum(counts)
    ends = [int(up_to[-1]) * k // folds for k in range(1, folds)]  # rows in the first k folds
    buckets = [int(np.searchsorted(up_to, end)) for end in ends]
    finer = df.where(upper.isin(buckets)).groupBy(place.alias("place")).count().collect()
    finer = np.array(sorted((r.place, r["count"]) for r in finer), np.int64).reshape(-1, 2)
    cuts = []
    for end, bucket in zip(ends, buckets):
        inside = finer[finer[:, 0] >> 16 == bucket]
        reached = int(up_to[bucket] - counts[bucket]) + np.cumsum(inside[:, 1])
        cuts += inside[np.searchsorted(reached, end), :1].tolist() if len(inside) else [bucket << 16]
    return df.withColumn(col, sum(((place > cut).cast("int") for cut in cuts), F.lit(0)))


def rmse_evaluator(label: str = "label", prediction: str = "prediction") -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse")


@dataclass
class CvResult:
    """Mean held-out RMSE per grid point, the chosen index, and the refitted best model."""
    grid: list
    cv_rmse: list
    best_index: int
    best_model: object


def pick_best(scores, order_keys) -> int:
    """Index of the lowest score; ties go to the smallest ``order_keys`` entry."""
    return min(range(len(scores)), key=lambda i: (scores[i], order_keys[i]))


def fold_label_std(df: DataFrame, fold_col: str = "fold", label: str = "label") -> tuple:
    """Population deviation of the label on all rows and on each fold's training rows (all but the fold).

    One aggregate by fold gives each fold's count, mean and sum of squared
    deviations (folds rows); complements are pooled from those with the
    parallel variance formula, so no second pass is needed.
    """
    y = F.col(label).cast("double")
    parts = {
        int(r.f): (int(r.n), float(r.m or 0.0), float(r.m2 or 0.0))
        for r in df.groupBy(F.col(fold_col).alias("f")).agg(
            F.count(y).alias("n"), F.avg(y).alias("m"), (F.var_pop(y) * F.count(y)).alias("m2")
        ).collect()
    }

    def pooled(items):
        n, m, m2 = 0, 0.0, 0.0
        for nb, mb, m2b in items:
            if nb == 0:
                continue
            d = mb - m
            tot = n + nb
            m2 = m2 + m2b + d * d * n * nb / tot
            m = m + d * nb / tot
            n = tot
        return (m2 / n) ** 0.5 if n else 0.0

    every = pooled(parts.values())
    per_fold = {k: pooled(v for j, v in parts.items() if j != k) for k in parts}
    return every, per_fold


def _scaled_params(param_map: dict, sy: float) -> dict:
    """The map with ``regParam`` divided by ``sy`` (see ``models.solver_reg``); other params kept."""
    out = {}
    for p, v in param_map.items():
        out[p] = float(v) / sy if p.name == "regParam" and sy > 0 else v
    return out


def cross_validate(df: DataFrame, estimator, grid, folds: int, fold_col: str = "fold",
                   order_keys=None, parallelism: int = 4, label: str = "label",
                   standardised_reg: bool = False) -> CvResult:
    """Cross-validate ``estimator`` over ``grid`` on the folds in ``fold_col``, refit the best on all rows.

    For each fold, every grid point is fitted on the other folds (one
    ``fitMultiple`` call per fold; folds run ``parallelism`` at a time) and
    scored by RMSE on the held-out fold; a grid point's score is the
    unweighted mean over the folds that hold rows. With ``standardised_reg``
    a grid's ``regParam`` is the penalty on standardised weights and is
    rescaled by each fold's training label deviation before fitting.

    The input is persisted (memory, then disk) for the duration of the search,
    since every fit scans it, and released afterwards, unless the caller had
    persisted it already.
    """
    owned = not df.is_cached
    data = df.persist(StorageLevel.MEMORY_AND_DISK) if owned else df
    try:
        sy_all, sy_fold = fold_label_std(data, fold_col, label)
        if not standardised_reg:
            sy_all, sy_fold = 0.0, {k: 0.0 for k in sy_fold}
        held = [k for k in sorted(sy_fold) if 0 <= k < folds]
        ev = rmse_evaluator(label)

        def run(k):
            train = data.where(F.col(fold_col) != k)
            valid = data.where(F.col(fold_col) == k)
            maps = [_scaled_params(pm, sy_fold[k]) for pm in grid]
            out = [None] * len(grid)
            for i, model in estimator.fitMultiple(train, maps):
                out[i] = float(ev.evaluate(model.transform(valid)))
            return out

        with ThreadPool(max(1, min(parallelism, len(held)))) as pool:
            per_fold = pool.map(run, held)
        scores = [sum(f[i] for f in per_fold) / len(per_fold) for i in range(len(grid))]
        keys = order_keys if order_keys is not None else list(range(len(grid)))
        best = pick_best(scores, keys)
        best_model = estimator.copy(_scaled_params(grid[best], sy_all)).fit(data)
        return CvResult(grid, scores, best, best_model)
    finally:
        if owned:
            data.unpersist()


def holdout_select(fit_rows: DataFrame, valid_rows: DataFrame, estimator, grid, order_keys=None,
                   label: str = "label", standardised_reg: bool = False):
    """Fit every grid point on ``fit_rows`` in one ``fitMultiple`` pass and score on ``valid_rows``.

    Returns (scores, best index).
    """
    ev = rmse_evaluator(label)
    data = fit_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        grid_fit = grid
        if standardised_reg:
            sy = float(data.agg(F.stddev_pop(F.col(label).cast("double"))).first()[0] or 0.0)
            grid_fit = [_scaled_params(pm, sy) for pm in grid]
        scores = [None] * len(grid)
        for i, model in estimator.fitMultiple(data, grid_fit):
            scores[i] = float(ev.evaluate(model.transform(valid_rows)))
    finally:
        data.unpersist()
    keys = order_keys if order_keys is not None else list(range(len(grid)))
    return scores, pick_best(scores, keys)


def grid_of(estimator, **values):
    """A parameter grid over named estimator params, in the given nesting order."""
    b = ParamGridBuilder()
    for name, vals in values.items():
        b = b.addGrid(estimator.getParam(name), list(vals))
    return b.build()


def format_params(params: dict) -> str:
    """``name=value`` pairs joined by commas; numbers in shortest form (0, 0.5, 25)."""
    def fmt(v):
        if isinstance(v, bool):
            return str(v).lower()
        if isinstance(v, float):
            return f"{v:g}"
        return str(v)
    return ",".join(f"{k}={fmt(v)}" for k, v in params.items())
