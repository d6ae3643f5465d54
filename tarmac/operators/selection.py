"""Feature scoring, selection, rescaling and projection over a ``features`` vector.

The chi-square test reads only the non-zero entries of each row, so a row of
an airport preset with ~500 slots contributes its ~8 non-zero cells, not 500.
The zero cells of each slot's contingency table follow from the label totals:
for slot j, the zero-value count at label y is ``count(y) - s(j, y)`` with
``s(j, y)`` the non-zero cells of that column, and its share of the
statistic reduces to sums over the observed non-zero cells. All counts are
aggregates with map-side combining; no table of slots x labels is formed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import MinMaxScaler, PCA, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tarmac.sources import storage


def chi2_upper_tail(x: float, dof: float) -> float:
    """P(X >= x) for a chi-square variable with ``dof`` degrees of freedom.

    The regularised upper incomplete gamma Q(dof/2, x/2): a power series below
    a + 1, a continued fraction (modified Lentz) above.
    """
    if dof <= 0:
        return 1.0
    if x <= 0:
        return 1.0
    a, z = dof / 2.0, x / 2.0
    log_front = a * math.log(z) - z - math.lgamma(a)
    if z < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(100000):
            ap += 1.0
            term *= z / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        else:
            raise ArithmeticError(f"the chi-square tail of {x} with {dof} degrees did not converge")
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = z + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    else:
        raise ArithmeticError(f"the chi-square tail of {x} with {dof} degrees did not converge")
    return min(1.0, math.exp(log_front) * h)


@pandas_udf(T.DoubleType())
def chi2_p_value(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution, one value per row (one row per slot)."""
    return pd.Series([chi2_upper_tail(float(s), float(d)) for s, d in zip(statistic, dof)])


def nonzero_cells(df: DataFrame, features: str = "features", label: str = "label", every_row: int | None = None) -> DataFrame:
    """(slot, x, y): one row per non-zero entry of each row's features; sparse vectors are read as stored.

    With ``every_row``, each row has one more entry, 1 in a slot of that number.
    """
    vector = F.unwrap_udt(F.col(features))
    slots = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
    cells = F.filter(F.arrays_zip(slots.alias("slot"), vector["values"].alias("x")), lambda s: s["x"] != 0.0)
    if every_row is not None:
        cells = F.concat(cells, F.array(F.struct(F.lit(every_row).alias("slot"), F.lit(1.0).alias("x"))))
    return df.select(F.col(label).alias("y"), F.explode(cells).alias("c")).select(
        F.col("c.slot").cast("int").alias("slot"), "c.x", "y"
    )


def chi_square_tests(df: DataFrame, n_slots: int, features: str = "features", label: str = "label",
                     alpha: float = 0.01) -> DataFrame:
    """(slot, statistic, dof, p_value, selected) for every slot against the label.

    statistic = n * (sum over cells of o^2 / (row_total * col_total) - 1),
    Pearson's statistic; dof = (distinct slot values - 1) x (distinct labels - 1).
    """
    spark = df.sparkSession
    base = df.select(F.col(features).alias("features"), F.col(label).alias("label"))
    # The counts are read many times, the rows once: slot -1, which every row has, gives the label totals.
    counts = nonzero_cells(base, "features", "label", every_row=-1).groupBy("slot", "x", "y").agg(F.count(F.lit(1)).alias("o"))
    counts = storage.written(counts, "slot-counts")
    label_totals = counts.where("slot = -1").select("y", F.col("o").alias("cy"))
    totals = label_totals.agg(F.sum("cy").alias("n"), F.count(F.lit(1)).alias("ky"))
    joint = counts.where("slot >= 0")
    # Per (slot, x): row totals of non-zero values.
    rows_x = joint.groupBy("slot", "x").agg(F.sum("o").alias("rx"))
    # Label totals have one row per distinct label; adaptive execution picks the join strategy.
    jx = joint.join(rows_x, ["slot", "x"]).join(label_totals, "y")
    o, rx, cy = (F.col(c).cast("double") for c in ("o", "rx", "cy"))
    per_slot_nz = jx.groupBy("slot").agg(F.sum(o * o / (rx * cy)).alias("q_nz"))
    # s(j, y): non-zero cells per slot and label.
    s_jy = joint.groupBy("slot", "y").agg(F.sum("o").alias("s")).join(label_totals, "y")
    s, cy2 = F.col("s").cast("double"), F.col("cy").cast("double")
    per_slot_s = s_jy.groupBy("slot").agg(F.sum(s * s / cy2).alias("s2"), F.sum("s").alias("nz"))
    kx = rows_x.groupBy("slot").agg(F.count(F.lit(1)).alias("kx_nz"))
    slots = spark.range(n_slots).select(F.col("id").cast("int").alias("slot"))
    t = (slots.join(per_slot_nz, "slot", "left").join(per_slot_s, "slot", "left")
         .join(kx, "slot", "left").crossJoin(F.broadcast(totals)))
    n = F.col("n").cast("double")
    nz = F.coalesce(F.col("nz"), F.lit(0)).cast("double")
    r0 = n - nz
    zero_part = F.when(r0 > 0, (n - 2 * nz + F.coalesce(F.col("s2"), F.lit(0.0))) / r0).otherwise(0.0)
    q = F.coalesce(F.col("q_nz"), F.lit(0.0)) + zero_part
    kx_all = F.coalesce(F.col("kx_nz"), F.lit(0)) + F.when(r0 > 0, 1).otherwise(0)
    dof = ((kx_all - 1) * (F.col("ky") - 1)).cast("bigint")
    raw = F.when(dof > 0, F.greatest(n * (q - 1), F.lit(0.0))).otherwise(F.lit(0.0))
    out = t.select("slot", raw.alias("statistic"), dof.alias("dof"))
    out = out.withColumn("p_value", chi2_p_value(F.col("statistic"), F.col("dof").cast("double")))
    return out.withColumn("selected", F.col("p_value") < F.lit(alpha))


def rank_by_p_value(tests: DataFrame) -> DataFrame:
    """Add ``rank`` from 1: ascending p_value, then descending statistic, then ascending slot."""
    w = Window.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), F.col("slot").asc())
    return tests.withColumn("rank", F.row_number().over(w).cast("int"))


def slice_slots(df: DataFrame, slots, features: str = "features", output: str = "features") -> DataFrame:
    """Keep the given slots of ``features`` in the given order (possibly none)."""
    if not slots:
        return df.withColumn(output, F.array().cast("array<double>"))
    picked = vector_slice(df, slots, features, "__picked")
    return picked.withColumn(output, vector_to_array("__picked")).drop("__picked")


def vector_slice(df: DataFrame, slots, features: str = "features", output: str = "selected") -> DataFrame:
    """The given slots as an ML vector column, in the given order."""
    return VectorSlicer(inputCol=features, outputCol=output, indices=[int(s) for s in slots]).transform(df)


def min_max_scale(df: DataFrame, features: str = "features", output: str = "scaled"):
    """Fit and apply a [0, 1] rescaling per slot; a constant slot becomes 0.5."""
    model = MinMaxScaler(inputCol=features, outputCol=output, min=0.0, max=1.0).fit(df)
    return model, model.transform(df)


def principal_components(df: DataFrame, k: int, features: str = "features"):
    """Eigenvectors of the slots' sample covariance by falling eigenvalue, and explained shares.

    Returns (loadings as a k x d numpy array, explained shares). Each
    component's sign is fixed so that its largest-magnitude entry is positive.
    """
    model = PCA(k=k, inputCol=features, outputCol="__pca").fit(df)
    pc = model.pc.toArray().T.copy()
    for i in range(pc.shape[0]):
        j = int(np.argmax(np.abs(pc[i])))
        if pc[i, j] < 0:
            pc[i] = -pc[i]
    return pc, [float(x) for x in model.explainedVariance.toArray()]


def project(df: DataFrame, loadings, features: str = "features", output: str = "scores") -> DataFrame:
    """Dot products of each row's (uncentred) values with each component, as an array column.

    The loadings are a k x d matrix of literals in the plan, so the projection
    is a generated expression with no Python in the task.
    """
    arr = vector_to_array(F.col(features))
    scores = []
    for comp in loadings:
        terms = [arr[j] * F.lit(float(w)) for j, w in enumerate(comp)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        scores.append(total)
    return df.withColumn(output, F.array(*scores))
