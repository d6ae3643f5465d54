"""Row and column cleaning steps. Each is a projection or filter that Catalyst
merges into one stage with its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Remove columns by name; absent names are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def exclude_cancelled(df: DataFrame, col: str = "Cancelled") -> DataFrame:
    """Keep rows whose flag is neither 1 nor null."""
    return df.where(F.col(col) != 1)


def tokens_to_null(df: DataFrame, tokens=("NA",), cols=None) -> DataFrame:
    """Turn whole-cell tokens into null in string columns (case-sensitive; ``SNA`` survives)."""
    cols = cols or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    repl = {c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in cols}
    return df.withColumns(repl)


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls of the named columns with constants."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def column_means(df: DataFrame, cols) -> DataFrame:
    """One row with the mean of each column over its non-null values."""
    return df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols])


def fill_mean(df: DataFrame, cols) -> DataFrame:
    """Replace nulls with the column mean over all rows, as doubles.

    The means are a one-row aggregate cross-joined back (a broadcast of one row),
    so no value passes through the driver.
    """
    means = column_means(df, cols).select(*[F.col(c).alias(f"__mean_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(means))
    out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"__mean_{c}")) for c in cols})
    return out.drop(*[f"__mean_{c}" for c in cols])


def drop_incomplete(df: DataFrame, cols=None) -> DataFrame:
    """Remove rows with a null in any of ``cols`` (every column when None)."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def non_null_counts(df: DataFrame, cols) -> dict:
    """Non-null count of each column, in one pass (a model-sized result)."""
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def drop_empty_columns(df: DataFrame, cols=None) -> DataFrame:
    """Remove columns that are null in every row (on an empty table, every column)."""
    cols = list(cols or df.columns)
    counts = non_null_counts(df, cols)
    return df.drop(*[c for c in cols if counts[c] == 0])
