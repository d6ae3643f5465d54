"""Feature presets for arrival-delay models, and building their training rows.

A preset names the numeric features (in slot order, clock fields turned into
minutes after midnight), the categorical fields that are one-hot encoded after
them, the label, the fields whose null removes a row, and constant fills.
Columns that leak the label are never among them. Cleaning is one projection
and filter over the typed flights; encoding is an MLlib ``Pipeline`` fitted on
the kept rows, so training and scoring share the same category lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clock import clock_minutes
from tarmac.operators import clean, encoding
from tarmac.schema import LEAKING_FIELDS
from tarmac.sources import storage
from tarmac.sources.landing import load_flights

KEY = ["delivery_id", "line_number"]


@dataclass(frozen=True)
class FeatureSpec:
    name: str
    numeric: tuple
    categorical: tuple
    label: str = "ArrDelay"
    clock: tuple = ("DepTime", "CRSArrTime")
    required: tuple = ()
    fill: dict = field(default_factory=dict)
    drop_empty_numeric: bool = False
    drop_invalid_clock: bool = False

    def __post_init__(self):
        used = set(self.numeric) | set(self.categorical)
        leaking = used & set(LEAKING_FIELDS)
        if leaking:
            raise ValueError(f"preset {self.name} uses label-leaking fields {sorted(leaking)}")


FINAL = FeatureSpec(
    name="final",
    numeric=("DepTime", "CRSArrTime", "DepDelay", "Distance", "TaxiOut"),
    categorical=("Year", "UniqueCarrier", "Month"),
    required=("Year", "Month", "DepTime", "CRSArrTime", "UniqueCarrier", "ArrDelay",
              "DepDelay", "Distance", "TaxiOut"),
    fill={"TaxiOut": 15},
)

PROTOTYPE = FeatureSpec(
    name="prototype",
    numeric=("DepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "Distance", "TaxiOut"),
    categorical=("DayOfWeek",),
    required=("DayOfWeek", "ArrDelay"),
    drop_empty_numeric=True,
    drop_invalid_clock=True,
)

AIRPORTS = FeatureSpec(
    name="airports",
    numeric=("Month", "DepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay"),
    categorical=("Origin", "Dest", "UniqueCarrier"),
    required=("Month", "DepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "ArrDelay",
              "Origin", "Dest", "UniqueCarrier"),
)

PRESETS = {p.name: p for p in (FINAL, PROTOTYPE, AIRPORTS)}


@dataclass
class Prepared:
    """Cleaned rows of a preset before encoding, with the numeric fields actually used."""
    spec: FeatureSpec
    rows: DataFrame
    numeric: tuple


def clean_rows(flights: DataFrame, spec: FeatureSpec) -> Prepared:
    """Exclude cancelled flights, fill, drop incomplete rows and compute numeric slots.

    Output columns: delivery_id, line_number, label (int), the numeric features
    as doubles under their field names, and the categorical fields as given.
    """
    df = clean.exclude_cancelled(flights)
    if spec.fill:
        df = clean.fill_constant(df, spec.fill)
    numeric = tuple(spec.numeric)
    if spec.drop_empty_numeric:
        counts = clean.non_null_counts(df, numeric)
        numeric = tuple(c for c in numeric if counts[c] > 0)
    required = list(dict.fromkeys(list(spec.required) + (list(numeric) if spec.drop_empty_numeric else [])))
    df = clean.drop_incomplete(df, required)
    if spec.drop_invalid_clock:
        for c in spec.clock:
            df = df.where(clock_minutes(c) != -1)
    cols = [F.col(k) for k in KEY] + [F.col(spec.label).cast("int").alias("label")]
    for c in numeric:
        v = clock_minutes(c) if c in spec.clock else F.col(c)
        cols.append(v.cast("double").alias(c))
    cats = [F.col(c).alias(c) for c in spec.categorical if c not in numeric]
    return Prepared(spec, df.select(*cols, *cats), numeric)


@dataclass
class Encoded:
    """A preset's training rows with an assembled ``features`` vector and its fitted encoder."""
    prepared: Prepared
    model: object
    rows: DataFrame

    @property
    def labels(self) -> dict:
        return encoding.category_labels(self.model, self.prepared.spec.categorical)

    def slot_names(self):
        return encoding.slot_names(self.prepared.numeric, self.prepared.spec.categorical, self.labels)

    def training_frame(self) -> DataFrame:
        return self.rows.select(*KEY, "features", "label")


def encode(prepared: Prepared, fit_rows: DataFrame | None = None, handle_invalid: str = "error") -> Encoded:
    """Fit the one-hot encoder on ``fit_rows`` (default: every prepared row) and assemble features."""
    spec = prepared.spec
    rows = encoding.with_category_text(prepared.rows, spec.categorical)
    fit_on = rows if fit_rows is None else encoding.with_category_text(fit_rows, spec.categorical)
    pipe = encoding.feature_pipeline(prepared.numeric, spec.categorical, handle_invalid=handle_invalid)
    model = pipe.fit(fit_on)
    return Encoded(prepared, model, model.transform(rows))


def build(flights: DataFrame, spec: FeatureSpec) -> Encoded:
    return encode(clean_rows(flights, spec))


def as_array_rows(encoded: Encoded) -> DataFrame:
    """delivery_id, line_number, features as array<double>, label."""
    return encoded.rows.select(*KEY, vector_to_array("features").alias("features"), "label")


def prepare(spark: SparkSession, data_dir: str, spec: FeatureSpec) -> Encoded:
    return build(load_flights(spark, data_dir), spec)


def stored_fields(spark: SparkSession, data_dir: str, spec: FeatureSpec) -> DataFrame:
    """The fields of the typed flights that a preset uses, stored in a fresh shared folder.

    For jobs that read the flights more than once, as learning categories or
    choosing slots does: the landed lines are parsed and freed of repeats once.
    """
    fields = dict.fromkeys([*KEY, "Cancelled", spec.label, *spec.numeric, *spec.categorical, *spec.required])
    return storage.written(load_flights(spark, data_dir).select(*fields), f"{spec.name}-fields")


def prepare_stored(spark: SparkSession, data_dir: str, spec: FeatureSpec) -> Encoded:
    """As :func:`prepare`, from :func:`stored_fields`."""
    return build(stored_fields(spark, data_dir, spec), spec)


def with_spec(spec: FeatureSpec, **changes) -> FeatureSpec:
    return replace(spec, **changes)
