"""Category numbering, one-hot encoding, slot naming and pooling of rare categories.

Categories are numbered by falling frequency, ties by the value as text in
ascending string order (so ``10`` precedes ``2``). Encoding uses MLlib's
``StringIndexer`` and ``OneHotEncoder`` with one slot for every category; the
learned category lists are model state, one entry per distinct value.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


_MARK = "="


def text_column(field: str) -> str:
    return f"{field}__text"


def index_column(field: str) -> str:
    return f"{field}__index"


def onehot_column(field: str) -> str:
    return f"{field}__onehot"


def category_counts(df: DataFrame, fields) -> DataFrame:
    """(field, category, n, index) for each distinct non-null value of each field.

    One unpivot and one aggregate with map-side combining; the numbering window
    runs over the aggregated categories only.
    """
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("category"))
            for f in fields
        ])).alias("kv")
    ).select("kv.*").where(F.col("category").isNotNull())
    counts = stacked.groupBy("field", "category").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("field").orderBy(F.col("n").desc(), F.col("category").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def onehot_stages(fields, handle_invalid: str = "error"):
    """Indexer and encoder stages giving one full one-hot vector per field."""
    if not fields:
        return []
    indexer = StringIndexer(
        inputCols=[text_column(f) for f in fields],
        outputCols=[index_column(f) for f in fields],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )
    encoder = OneHotEncoder(
        inputCols=[index_column(f) for f in fields],
        outputCols=[onehot_column(f) for f in fields],
        dropLast=False,
        handleInvalid="error",
    )
    return [indexer, encoder]


def with_category_text(df: DataFrame, fields) -> DataFrame:
    """Add the text form of each categorical field, the form that is encoded.

    A mark before the text lets the encoder take an empty one, which it refuses otherwise.
    """
    return df.withColumns({text_column(f): F.concat(F.lit(_MARK), F.col(f).cast("string")) for f in fields})


def feature_pipeline(numeric, categorical, output: str = "features", handle_invalid: str = "error") -> Pipeline:
    """Numeric columns then one one-hot block per categorical field, assembled into one vector."""
    stages = onehot_stages(categorical, handle_invalid)
    assembler = VectorAssembler(
        inputCols=list(numeric) + [onehot_column(f) for f in categorical],
        outputCol=output,
        handleInvalid="error",
    )
    return Pipeline(stages=stages + [assembler])


def category_labels(pipeline_model, categorical) -> dict:
    """Category lists of a fitted feature pipeline, per field, in slot order."""
    if not categorical:
        return {}
    indexer = pipeline_model.stages[0]
    labels = list(indexer.labelsArray)
    keep_slot = indexer.getHandleInvalid() == "keep"
    out = {}
    for f, lab in zip(categorical, labels):
        out[f] = [text.removeprefix(_MARK) for text in lab] + ([None] if keep_slot else [])
    return out


def slot_names(numeric, categorical, labels: dict):
    """(slot, source, category) for every slot of an assembled feature vector."""
    rows = [(i, f, None) for i, f in enumerate(numeric)]
    for f in categorical:
        for lab in labels[f]:
            rows.append((len(rows), f, lab))
    return rows


def pooled_codes(df: DataFrame, fields, k: int = 30, other: str = "OTHER") -> DataFrame:
    """(field, code, n, kept, pooled): the k most frequent codes keep their code, the rest pool.

    Ties rank by ascending code. The ranking window runs over per-code counts.
    """
    counts = category_counts(df, fields).drop("index")
    w = Window.partitionBy("field").orderBy(F.col("n").desc(), F.col("category").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.select(
        "field",
        F.col("category").alias("code"),
        "n",
        (F.col("rank") <= k).alias("kept"),
        F.when(F.col("rank") <= k, F.col("category")).otherwise(F.lit(other)).alias("pooled"),
    )


def pool_rare(df: DataFrame, fields, k: int = 30, other: str = "OTHER") -> DataFrame:
    """Replace each field's codes outside its k most frequent by ``other``.

    The code table has one row per distinct code; it is joined back on the code,
    and adaptive execution broadcasts it when its measured size allows.
    """
    mapping = pooled_codes(df, fields, k, other)
    out = df
    for f in fields:
        m = mapping.where(F.col("field") == f).select(
            F.col("code").alias(f"__code_{f}"), F.col("pooled").alias(f"__pooled_{f}")
        )
        out = out.join(m, out[f] == m[f"__code_{f}"], "left").withColumn(
            f, F.col(f"__pooled_{f}")
        ).drop(f"__code_{f}", f"__pooled_{f}")
    return out
