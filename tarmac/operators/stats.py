"""Aggregate statistics over DataFrames.

Every operator is one or two aggregate passes with map-side combining, so a
group holding a third of all rows costs one partial aggregate per task, not a
hot task. Per-column results are produced as one wide row and unpivoted, which
keeps all columns in a single scan.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import calendar_date, clock_minutes


def _unpivot_structs(df: DataFrame, structs) -> DataFrame:
    return df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_counts(df: DataFrame, cols) -> DataFrame:
    """(field, n_null, n_rows) for each column, in one pass."""
    one = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in cols])
    return _unpivot_structs(one, [
        F.struct(F.lit(c).alias("field"), F.col(f"__null_{c}").cast("bigint").alias("n_null"), F.col("__n").alias("n_rows"))
        for c in cols
    ])


def null_counts_by_scope(df: DataFrame, cols, scope_col: str, all_label: str = "all") -> DataFrame:
    """(scope, field, n_rows, n_null, all_null) over every row and per value of ``scope_col``.

    One rollup pass gives the per-value groups and the grand total; rows with a
    null scope value count only in the total.
    """
    agg = df.rollup(scope_col).agg(
        F.grouping(scope_col).alias("__total"),
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in cols],
    )
    agg = agg.where((F.col("__total") == 1) | F.col(scope_col).isNotNull())
    agg = agg.withColumn(
        "__scope", F.when(F.col("__total") == 1, F.lit(all_label)).otherwise(F.col(scope_col).cast("string"))
    )
    out = agg.select(F.explode(F.array(*[
        F.struct(
            F.col("__scope").alias("scope"), F.lit(c).alias("field"), F.col("__n").alias("n_rows"),
            F.col(f"__null_{c}").cast("bigint").alias("n_null"),
        ) for c in cols
    ])).alias("r")).select("r.*")
    return out.withColumn("all_null", F.col("n_null") == F.col("n_rows"))


def value_counts(df: DataFrame, cols) -> DataFrame:
    """(field, value, n): each column's values as text, null included, and how many rows hold them.

    Columns are unpivoted to (field, value) and counted with a partial
    aggregate before the shuffle.
    """
    stacked = _unpivot_structs(df, [
        F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in cols
    ])
    return stacked.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(df: DataFrame, cols) -> DataFrame:
    """(field, n_distinct, n_null): exact distinct non-null values and null rows per column."""
    counts = value_counts(df, cols).groupBy("field").agg(
        F.count("value").alias("n_distinct"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "field string")
    return names.join(counts, "field", "left").select(
        "field", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_distinct", "n_null")]
    )


def value_ranges(df: DataFrame, cols) -> DataFrame:
    """(field, min, max, mean, stddev) of each column, from its value counts; no row for a table without rows.

    Numbers are compared as such, all else as text. Mean and sample stddev are
    of numbers; the mean comes first, as differences from it keep all digits.
    """
    value, n, number = F.col("value"), F.col("n"), F.col("number")
    not_text = [c for c, t in df.dtypes if c in cols and t != "string"]
    counts = value_counts(df, cols).withColumn("number", F.when(F.col("field").isin(not_text), value).try_cast("double"))
    n_numbers = F.sum(F.when(number.isNotNull(), n))
    means = counts.groupBy("field").agg((F.sum(n * number) / n_numbers).alias("mean"))
    variance = F.sum(n * (number - F.col("mean")) ** 2) / (n_numbers - 1)
    item = F.when(value.isNotNull(), F.struct(number, value))
    # The means are one row per column, so they are broadcast.
    return counts.join(F.broadcast(means), "field").groupBy("field", "mean").agg(
        F.min(item)["value"].alias("min"), F.max(item)["value"].alias("max"),
        F.when(n_numbers > 1, F.sqrt(variance)).alias("stddev"),
    )


def profile(df: DataFrame, cols, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per column: type, nulls, distinct values, min and max as text, mean and sample stddev.

    ``type`` is ``int`` or ``string``; mean and stddev are for numeric columns
    only. All of it comes from the columns' value counts, which take one pass.
    With ``exact=False`` the distinct count is a HyperLogLog++ estimate
    (``approx_count_distinct`` with relative standard deviation ``rsd``), named
    ``n_distinct_approx``, and the pass keeps no values.
    """
    types = dict(df.dtypes)
    numeric = {c for c in cols if types[c] in ("int", "bigint", "double", "smallint", "tinyint")}
    if exact:
        is_numeric = F.col("field").isin(numeric)
        ranges = F.broadcast(value_ranges(df, cols))  # one row per column
        return distinct_counts(df, cols).join(ranges, "field", "left").select(
            "field", F.when(is_numeric, "int").otherwise("string").alias("type"), "n_null", "n_distinct", "min", "max",
            F.when(is_numeric, F.col("mean")).alias("mean"), F.when(is_numeric, F.col("stddev")).alias("stddev"),
        )
    aggs = []
    for c in cols:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.min(col).cast("string").alias(f"{c}__min"),
            F.max(col).cast("string").alias(f"{c}__max"),
            (F.avg(col) if c in numeric else F.lit(None).cast("double")).alias(f"{c}__mean"),
            (F.stddev_samp(col) if c in numeric else F.lit(None).cast("double")).alias(f"{c}__sd"),
            F.approx_count_distinct(col, rsd).alias(f"{c}__nd"),
        ]
    one = df.agg(*aggs)
    return _unpivot_structs(one, [
        F.struct(
            F.lit(c).alias("field"),
            F.lit("int" if c in numeric else "string").alias("type"),
            F.col(f"{c}__null").cast("bigint").alias("n_null"),
            F.col(f"{c}__nd").cast("bigint").alias("n_distinct_approx"),
            F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
            F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
        )
        for c in cols
    ])


def correlations(df: DataFrame, cols) -> DataFrame:
    """(col_a, col_b, r): sample Pearson correlation of every ordered pair.

    Each pair uses the rows where both are non-null; r is null with fewer than
    two such rows or a zero variance there. ``try_divide`` keeps a constant
    column from raising under ANSI mode. One aggregate pass for all pairs.
    """
    aggs, pairs = [], list(combinations_with_replacement(range(len(cols)), 2))
    for i, j in pairs:
        a, b = F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")
        both = a.isNotNull() & b.isNotNull()
        aw, bw = F.when(both, a), F.when(both, b)
        aggs += [
            F.count_if(both).alias(f"n_{i}_{j}"),
            F.covar_samp(aw, bw).alias(f"c_{i}_{j}"),
            F.stddev_samp(aw).alias(f"sa_{i}_{j}"),
            F.stddev_samp(bw).alias(f"sb_{i}_{j}"),
        ]
    one = df.agg(*aggs)
    structs = []
    for i, j in pairs:
        n, c = F.col(f"n_{i}_{j}"), F.col(f"c_{i}_{j}")
        sa, sb = F.col(f"sa_{i}_{j}"), F.col(f"sb_{i}_{j}")
        defined = (n >= 2) & (sa > 0) & (sb > 0)
        r = F.when(defined, F.lit(1.0) if i == j else F.try_divide(c, sa * sb))
        structs.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), r.alias("r")))
        if i != j:
            structs.append(F.struct(F.lit(cols[j]).alias("col_a"), F.lit(cols[i]).alias("col_b"), r.alias("r")))
    return _unpivot_structs(one, structs)


def positive_delay_means(df: DataFrame, keys, value: str = "ArrDelay") -> DataFrame:
    """Per group: rows, delayed rows (value above 0), their total and mean positive value."""
    v = F.col(value)
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(v > 0).alias("n_delayed"),
        F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0)).cast("bigint").alias("total"),
    )
    return out.withColumn(
        "mean_positive_delay", F.when(F.col("n_delayed") > 0, F.col("total") / F.col("n_delayed"))
    )


def group_quantiles(df: DataFrame, keys, value: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Exact group size and approximate quantiles (Greenwald-Khanna sketches merged per group)."""
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select(*keys, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def dependency_check(df: DataFrame, key: str, determined) -> DataFrame:
    """Does ``key`` fix the combination of ``determined`` columns?

    (key, n_flights, n_routes, single_route, top_share): distinct complete
    combinations per key value, and the share of the most common one. Two
    aggregates: per (key, combination), then per key.
    """
    complete = F.lit(True)
    for c in determined:
        complete = complete & F.col(c).isNotNull()
    per_combo = df.where(F.col(key).isNotNull()).groupBy(key, *determined).agg(
        F.count(F.lit(1)).alias("n")
    ).withColumn("__complete", complete)
    per_key = per_combo.groupBy(key).agg(
        F.sum("n").alias("n_flights"),
        F.count_if(F.col("__complete")).alias("n_routes"),
        F.max(F.when(F.col("__complete"), F.col("n"))).alias("__top"),
        F.sum(F.when(F.col("__complete"), F.col("n"))).alias("__both"),
    )
    return per_key.select(
        key, F.col("n_flights").cast("bigint"), F.col("n_routes").cast("bigint"),
        (F.col("n_routes") <= 1).alias("single_route"),
        (F.col("__top") / F.col("__both")).alias("top_share"),
    )


def mutual_information(df: DataFrame, features, label: str = "label") -> DataFrame:
    """(feature, mi, rank): empirical mutual information of each discrete feature with the label, in nats.

    Features are unpivoted to (feature, value, label) and counted once; all else
    comes from these counts. A window holds one count for each label that occurs
    with a value, or each value that occurs with a label, however many rows there are.
    """
    stacked = df.select(
        F.col(label).alias("__y"),
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("x")) for f in features
        ])).alias("kv"),
    ).select("kv.feature", "kv.x", "__y")
    joint = stacked.groupBy("feature", "x", "__y").agg(F.count(F.lit(1)).alias("c"))
    marginals = joint.withColumn("cx", F.sum("c").over(Window.partitionBy("feature", "x"))).withColumn(
        "cy", F.sum("c").over(Window.partitionBy("feature", "__y"))
    )
    n = joint.groupBy("feature").agg(F.sum("c").alias("n"))  # one row per feature, so it is broadcast
    j = marginals.where(F.col("x").isNotNull() & F.col("__y").isNotNull()).join(F.broadcast(n), "feature")
    c, cx, cy, n = (F.col(x).cast("double") for x in ("c", "cx", "cy", "n"))
    term = (c / n) * F.log(c * n / (cx * cy))
    mi = j.groupBy("feature").agg(F.sum(term).alias("mi"))
    return mi.withColumn("rank", F.rank().over(Window.orderBy(F.col("mi").desc())).cast("int"))


def delay_so_far(flights: DataFrame) -> DataFrame:
    """(delivery_id, line_number, n_before, mean_delay_before) of the flights that left, as known at take-off.

    Counts the carrier's flights of the same date with a smaller departure
    moment, the planned minute plus the delay. Flights that left at the same
    moment do not count each other. Flights that were cancelled or lack a valid
    date, a carrier, a delay or a planned time are left out. The window holds a
    carrier's flights of one day, whatever the number of years.
    """
    planned = clock_minutes("CRSDepTime")
    left = flights.withColumn("flight_date", calendar_date()).where(
        (F.col("Cancelled") != 1) & F.col("flight_date").isNotNull() & F.col("UniqueCarrier").isNotNull()
        & F.col("DepDelay").isNotNull() & (planned != -1)
    )
    left = left.withColumn("moment", planned.cast("bigint") + F.col("DepDelay"))
    before = Window.partitionBy("UniqueCarrier", "flight_date").orderBy("moment").rangeBetween(
        Window.unboundedPreceding, -1
    )
    return left.select(
        "delivery_id", "line_number",
        F.count(F.lit(1)).over(before).alias("n_before"),
        F.avg("DepDelay").over(before).alias("mean_delay_before"),
    )
