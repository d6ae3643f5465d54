"""Linear models from sums of products, which one pass over the rows gives for any number of fits.

A least-squares or penalised linear model depends on its rows only through the
sums of products of each two slots (a constant and the label among them). Such
sums of disjoint rows add up. So the sums by cross-validation fold, year or
carrier give the model of any union of them, and its error on any other, without
another look at the rows.

The rows are aggregated by their categories first, with map-side combining; the
result has one row per combination that occurs. What reaches the driver grows
with the slots alone. One-hot encoding is never carried out.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_SCHEMA = "slot int, source string, category string, weight double"


@dataclass
class Moments:
    """Sums of products over some rows: of the slots (source, category), then a constant, then the label."""

    slots: list
    sums: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.slots, self.sums + other.sums)

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.slots, self.sums - other.sums)

    @property
    def n(self) -> int:
        return int(self.sums[-2, -2])

    @property
    def mean_label(self) -> float:
        return float(self.sums[-2, -1] / self.sums[-2, -2])

    def of_sources(self, sources) -> Moments:
        """The same rows with the slots of these sources only."""
        return self.of_slots([i for i, (source, _) in enumerate(self.slots) if source in sources])

    def of_slots(self, kept: list[int]) -> Moments:
        """The same rows with the slots of these numbers only."""
        at = [*kept, len(self.slots), len(self.slots) + 1]
        return Moments([self.slots[i] for i in kept], self.sums[np.ix_(at, at)])


@dataclass
class LinearModel:
    """Weights of the slots (source, category), and the intercept."""

    slots: list
    weights: np.ndarray
    intercept: float

    def squared_error(self, on: Moments) -> float:
        """Sum of squared differences between label and prediction over the rows of ``on``."""
        signs = np.append(-self.weights, (-self.intercept, 1.0))
        return max(0.0, float(signs @ on.sums @ signs))

    def rmse(self, on: Moments) -> float:
        return (self.squared_error(on) / on.n) ** 0.5

    def mean_error(self, on: Moments) -> float:
        """Mean of prediction - label over the rows of ``on``."""
        return float(np.append(self.weights, (self.intercept, -1.0)) @ on.sums[:, -2] / on.n)

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per slot, and the intercept as slot -1."""
        rows = [(i, *slot, float(w)) for i, (slot, w) in enumerate(zip(self.slots, self.weights))]
        return spark.createDataFrame([*rows, (-1, "intercept", None, self.intercept)], MODEL_SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Store the model with its categories in ``folder``."""
        self.frame(spark).coalesce(1).write.parquet(folder)

    def prediction(self) -> Column:
        """The prediction for a row with the sources as columns. A category that the model doesn't know adds nothing."""
        total = F.lit(self.intercept)
        blocks: dict[str, list] = {}
        for (source, category), weight in zip(self.slots, self.weights):
            if category is None:
                total += F.col(source) * F.lit(float(weight))
            else:
                blocks.setdefault(source, []).extend((F.lit(category), F.lit(float(weight))))
        for source, weights in blocks.items():
            known = F.create_map(*weights)
            total += F.coalesce(F.try_element_at(known, F.col(source).cast("string")), F.lit(0.0))
        return total


def load_model(spark: SparkSession, folder: str) -> LinearModel:
    """The model that :meth:`LinearModel.save` stored in ``folder``."""
    rows = sorted(spark.read.schema(MODEL_SCHEMA).parquet(folder).collect())
    return LinearModel([(r.source, r.category) for r in rows[1:]], np.array([r.weight for r in rows[1:]]), rows[0].weight)


def moments_by(
    rows: DataFrame, numeric, categorical, by=(), label: str = "label", combine: bool = True
) -> dict[tuple, Moments]:
    """Moments of the ``rows`` for each combination of the ``by`` columns.

    Slots are the numeric columns, then one per category of each categorical
    one, by falling frequency and then by text, as one-hot encoding has them.
    Numeric columns, label and categories must not be null.

    With ``combine``, rows are first aggregated by all their categories together.
    Turn it off where that leaves nearly as many combinations as rows; then two
    passes aggregate the rows by each category and count them by each pair.
    """
    by, numeric, categorical = list(by), list(numeric), list(categorical)
    values = [*numeric, label]
    products = [(a, b) for i, a in enumerate(values) for b in values[i:]]
    as_double = {v: F.col(v).cast("double") for v in values}
    groups = [F.col(b).alias(f"by{i}") for i, b in enumerate(by)]
    groups += [F.col(c).cast("string").alias(f"category{i}") for i, c in enumerate(categorical)]
    sums = [F.sum(as_double[v]).alias(f"sum{i}") for i, v in enumerate(values)]
    sums += [F.sum(as_double[a] * as_double[b]).alias(f"product{i}") for i, (a, b) in enumerate(products)]
    sums = [F.count("*").cast("double").alias("n"), *sums]

    names = [f"category{i}" for i in range(len(categorical))]
    keys = [f"by{i}" for i in range(len(by))]
    sets = [[*keys, *some] for k in range(3) for some in combinations(names, k)]
    left_out = F.grouping_id().alias("left_out")
    if combine:
        cells = rows.groupBy(*groups).agg(*sums)
        totals = [F.sum(c).alias(c) for c in cells.columns if c not in (*keys, *names)]
        found = cells.groupingSets(sets, *keys, *names).agg(*totals, left_out).collect()
    else:
        lines = rows.select(*groups, *values)
        pairs = [s for s in sets if len(s) == len(keys) + 2]
        found = lines.groupingSets([s for s in sets if s not in pairs], *keys, *names).agg(*sums, left_out).collect()
        if pairs:
            found += lines.groupingSets(pairs, *keys, *names).agg(sums[0], left_out).collect()

    width, singles = len(names), {}
    for r in found:
        held = [i for i in range(width) if not r.left_out >> (width - 1 - i) & 1]
        if len(held) == 1:
            at = (held[0], r[names[held[0]]])
            singles[at] = singles.get(at, 0) + r.n
    ordered = sorted(singles, key=lambda at: (at[0], -singles[at], at[1]))
    place = {at: len(numeric) + i for i, at in enumerate(ordered)}
    slots = [(c, None) for c in numeric] + [(categorical[i], category) for i, category in ordered]

    size = len(slots) + 2
    of_value = [*range(len(numeric)), size - 1]
    result: dict[tuple, Moments] = {}
    for r in found:
        if not r.n:
            continue  # no rows at all
        group = tuple(r[k] for k in keys)
        s = result.setdefault(group, Moments(slots, np.zeros((size, size)))).sums
        held = [place[i, r[names[i]]] for i in range(width) if not r.left_out >> (width - 1 - i) & 1]
        if len(held) == 2:
            s[held[0], held[1]] = s[held[1], held[0]] = r.n
            continue
        one = held[0] if held else size - 2  # the constant, for all rows of the group
        s[one, one] = s[one, -2] = s[-2, one] = r.n
        for i, at in enumerate(of_value):
            s[one, at] = s[at, one] = r[f"sum{i}"]
        if not held:
            for i, (a, b) in enumerate(products):
                j, k = of_value[values.index(a)], of_value[values.index(b)]
                s[j, k] = s[k, j] = r[f"product{i}"]
    return result


def total(parts) -> Moments:
    """The moments of all rows in ``parts`` together."""
    parts = list(parts)
    return Moments(parts[0].slots, sum(p.sums for p in parts))


def _standardised(m: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Means, deviations (0 where a slot is constant), and correlations of the slots, the label last."""
    at = [*range(len(m.slots)), -1]
    means = m.sums[at, -2] / m.n
    squares = m.sums[np.ix_(at, at)] / m.n
    covariance = squares - np.outer(means, means)
    variance = np.diag(covariance).copy()
    variance[variance <= 1e-12 * np.diag(squares)] = 0
    deviation = np.sqrt(variance)
    safe = np.where(deviation > 0, deviation, 1)
    varies = deviation > 0
    return means, deviation, safe, covariance / np.outer(safe, safe) * np.outer(varies, varies)


def fit_linear(m: Moments, reg: float = 0.0, l1_ratio: float = 0.0, intercept: bool = True) -> LinearModel:
    """The linear model that minimises ``SSE / 2n + reg * (l1_ratio * sum|v| + (1 - l1_ratio) / 2 * sum v**2)``.

    v are the weights of standardised slots for a standardised label. A constant
    slot has weight 0. Ridge is solved directly, the lasso part slot by slot until
    no weight moves. Without an intercept, slots and label are scaled but not centred.
    """
    means, deviation, safe, correlation = _standardised(m)
    if not intercept:
        varies = deviation > 0
        correlation += np.outer(means / safe, means / safe) * np.outer(varies, varies)
        means = np.zeros_like(means)
    slots = correlation[:-1, :-1] + np.diag((deviation[:-1] == 0).astype(float))
    target = correlation[:-1, -1]
    penalty = reg / deviation[-1] ** 2 if deviation[-1] else 0.0
    if not l1_ratio or not penalty:
        ridge = slots + penalty * np.eye(len(slots))
        v = np.linalg.solve(ridge, target) if penalty else np.linalg.lstsq(ridge, target, rcond=1e-10)[0]
    else:
        v = _descend(slots, target, penalty * l1_ratio, penalty * (1 - l1_ratio))
    weights = v * deviation[-1] / safe[:-1]
    return LinearModel(m.slots, weights, float(means[-1] - weights @ means[:-1]))


def _descend(slots: np.ndarray, target: np.ndarray, l1: float, l2: float, limit: int = 100_000) -> np.ndarray:
    """Elastic-net weights by coordinate descent, which finds their signs; slots much alike then need a direct solution."""
    v, own, left = np.zeros(len(target)), np.diag(slots), target.copy()  # left: correlation of each slot with what is not explained yet
    for i in range(1, limit + 1):
        moved = 0.0
        for j in range(len(v)):
            pull = left[j] + own[j] * v[j]
            new = np.sign(pull) * max(abs(pull) - l1, 0.0) / (own[j] + l2)
            if new != v[j]:
                left -= slots[j] * (new - v[j])
                moved = max(moved, abs(new - v[j]))
                v[j] = new
        if moved < 1e-12:
            return v
        if i % 50 == 0 and (solved := _with_signs_of(v, slots, target, l1, l2)) is not None:
            return solved
    raise ArithmeticError(f"the elastic net did not come to rest in {limit} rounds")


def _with_signs_of(v: np.ndarray, slots: np.ndarray, target: np.ndarray, l1: float, l2: float) -> np.ndarray | None:
    """The elastic-net weights if they have the signs of ``v``, else None."""
    signs, used = np.sign(v), v != 0
    solved = np.zeros(len(v))
    solved[used] = np.linalg.lstsq(slots[np.ix_(used, used)] + l2 * np.eye(used.sum()), (target - l1 * signs)[used], rcond=1e-12)[0]
    pull = target - slots @ solved - l2 * solved
    optimal = np.where(used, np.abs(pull - l1 * signs) < 1e-10, np.abs(pull) <= l1 + 1e-10)
    return solved if optimal.all() and (np.sign(solved) == signs).all() else None


def cross_validated_rmse(folds: dict[tuple, Moments], settings) -> list[float]:
    """For the :func:`fit_linear` arguments of each of ``settings``: the mean over folds of the RMSE on the fold of the model of the others."""
    every = total(folds.values())
    errors = [[fit_linear(every - held, *s).rmse(held) for s in settings] for held in folds.values() if held.n < every.n]
    return np.mean(errors, axis=0).tolist()


@dataclass
class Diagnostics:
    """Least-squares weights and standard errors per slot (None where undetermined), the intercept's last; SSE per step."""

    weights: list
    std_errors: list
    objective_history: list


def diagnose(m: Moments) -> Diagnostics:
    """Unpenalised least squares with the first slot of each one-hot block as its baseline.

    A slot that the others and the constant determine has no weight, nor has the
    intercept where the slots determine the constant. The objective, SSE / (2 n
    v) for the label's sample variance v, is that of conjugate gradient steps from
    weights 0 and the mean label.
    """
    first = {source: i for i, (source, category) in reversed(list(enumerate(m.slots))) if category is not None}
    kept = [i for i in range(len(m.slots)) if i not in first.values()] + [len(m.slots)]
    gram, target = m.sums[np.ix_(kept, kept)], m.sums[kept, -1]
    scale = np.sqrt(np.diag(gram))
    zero = scale == 0
    scale[zero] = 1
    roots, vectors = np.linalg.eigh(gram / np.outer(scale, scale) + np.diag(zero))
    null = roots < 1e-10 * roots.max()
    undetermined = zero | (np.abs(vectors[:, null]) > 1e-6).any(1)
    inverse = (vectors[:, ~null] / roots[~null]) @ vectors[:, ~null].T / np.outer(scale, scale)
    found = inverse @ target
    weights = np.zeros(len(m.slots))
    weights[kept[:-1]] = found[:-1]
    error = LinearModel(m.slots, weights, float(found[-1])).squared_error(m)
    free = m.n - int((~null).sum() - zero.sum())
    spread = np.sqrt(error / free * np.diag(inverse)) if free > 0 else np.full(len(kept), np.nan)

    result: list[list] = [[0.0] * len(m.slots) + [None], [None] * (len(m.slots) + 1)]
    for place, i in enumerate(kept):
        determined = not undetermined[place]
        result[0][i] = float(found[place]) if determined else None
        result[1][i] = float(spread[place]) if determined and free > 0 else None
    return Diagnostics(*result, _objective_steps(m, kept[:-1]))


def _objective_steps(m: Moments, kept: list[int]) -> list[float]:
    """The objective before and after each conjugate gradient step on the standardised slots."""
    correlation = _standardised(m)[3]
    slots, left = correlation[np.ix_(kept, kept)], correlation[kept, -1].copy()
    share = (m.n - 1) / (2 * m.n)  # of the label's variation, at the start
    explained, history, step = 0.0, [share], left.copy()
    while (size := float(left @ left)) > 1e-18:
        along = slots @ step
        length = size / float(step @ along)
        gain = length * size  # twice the fall of the quadratic form
        left -= length * along
        explained += gain
        history.append(min(history[-1], share * max(0.0, 1 - explained)))
        step = left + float(left @ left) / size * step
        if gain < 1e-13 and len(history) > len(kept):
            break
    return history
