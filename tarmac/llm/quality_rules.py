"""Quality rules with risk-controlled thresholds.

Each rule compares one measure of a text with a cutoff. Labelled documents set
the cutoffs: one is allowed only where an exact binomial bound shows that it
rejects no more than a small share of good documents, separately for each
stratum (such as a language) and with a correction for the number of tests.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources import storage

_SPACES = r"[\x20\x09-\x0D]+"

#: Shares of a text, from 0 to 1, that are high in junk. ``m`` holds the measures of :func:`text_measures`.
RULES = {
    "symbols": "m.n_symbols / nullif(m.word_chars, 0)",
    "capitals": "m.n_capitals / nullif(m.word_chars, 0)",
    "repeated_words": "m.n_repeat_words / nullif(m.n_words, 0)",
    "repeated_lines": "m.n_dup_lines / nullif(m.n_lines, 0)",
}


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more."""

    def positions(windows: Column) -> Column:
        text = lambda i: F.get(windows, i)["text"]
        repeated = F.filter(
            F.sequence(F.lit(0), F.size(windows) - 1), lambda i: (text(i) == text(i - 1)) | (text(i) == text(i + 1))
        )
        return F.transform(repeated, lambda i: F.get(windows, i)["at"])

    windows = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(
                F.concat_ws(" ", F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("text"), i.alias("at")
            ),
        )
    )
    covered = F.flatten(F.transform(_let(windows, positions), lambda i: F.array(i, i + 1, i + 2)))
    return F.when(F.size(words) > 2, F.size(F.array_distinct(covered))).otherwise(0)


def text_measures(text: Column) -> Column:
    """Counts of a whole text, as a struct of longs; a null text has none of anything.

    Words are runs of characters other than ASCII white space. A line counts if
    it has a word, and is a duplicate if an earlier line is equal.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))),
        "word_chars": F.length(F.regexp_replace(text, _SPACES, "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")),
        "lines": _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different"))),
    }
    return _let(
        F.struct(*(c.alias(k) for k, c in counts.items())),
        lambda c: F.struct(
            c["n_words"]["n"].cast("long").alias("n_words"),
            c["word_chars"].cast("long").alias("word_chars"),
            c["n_symbols"].cast("long").alias("n_symbols"),
            c["n_capitals"].cast("long").alias("n_capitals"),
            (c["lines"]["n"] - c["lines"]["different"]).cast("long").alias("n_dup_lines"),
            c["lines"]["n"].cast("long").alias("n_lines"),
            c["n_words"]["repeated"].cast("long").alias("n_repeat_words"),
        ),
    )


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x of 1 or more, by Stirling's series from x + 8 downwards."""
    z = x + 8
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    for i in range(8):
        series = series - F.log(x + i)
    return series


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The probability of k or fewer successes in n trials of probability p; 1 where k is not below the mean."""
    k, n = k.cast("double"), n.cast("double")
    log_term = (
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log(1 - p)
    )
    # terms fall from k downwards, and are nothing long before this many
    down = F.sequence(F.lit(0), F.least(k, 20 * F.sqrt(n) + 20).cast("int"))
    total = F.aggregate(
        down,
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, i: F.struct(
            (s["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term"), (s["sum"] + s["term"]).alias("sum")
        ),
        lambda s: s["sum"],
    )
    return F.when(k < n * p, F.exp(log_term) * total).otherwise(1.0)


def safe_cutoffs(
    labelled: DataFrame, most_rejected: float = 0.04, risk: float = 0.05, steps: int = 50, good_weight: float = 10.0
) -> DataFrame:
    """Each stratum's cutoffs by rule, from ``labelled`` (stratum, quality 0 or 1, measures m).

    The candidates of a rule are fixed: 1, then lower by 1/``steps`` each. With
    probability 1 - ``risk``, none of the returned cutoffs makes its rule reject
    more than ``most_rejected`` / number of rules of a stratum's good documents,
    so all rules together reject at most ``most_rejected``. ``risk`` is divided
    among strata and rules; within one rule the candidates are tested from the
    loosest on, as far as they pass, which needs no further correction.

    Of the cutoffs that pass, the one is taken that rejects most junk, each good
    document that it also rejects counting ``good_weight`` times; ties go to the
    loosest. A rule is left out where no cutoff passes or none rejects junk, as
    in strata with few labels. Returns stratum and cutoffs (map of rule to cutoff).
    """
    shares = F.array(*(F.struct(F.lit(r).alias("rule"), F.coalesce(F.expr(s), F.lit(0.0)).alias("share")) for r, s in RULES.items()))
    step = F.least(F.floor(F.col("r.share") * steps), F.lit(steps)).cast("int")
    found = (
        labelled.where("quality in (0, 1)")
        .select("stratum", "quality", F.explode(shares).alias("r"))
        .groupBy("stratum", F.col("r.rule").alias("rule"), step.alias("step"))
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("junk"))
    )
    found = storage.written(found, "label-counts")
    tests = max(1, found.select("stratum", "rule").distinct().count())
    at_or_above = "over (partition by stratum, rule order by step desc)"
    passing = (
        found.selectExpr(
            "stratum",
            "rule",
            "step",
            f"sum(good) {at_or_above} as good",
            f"sum(junk) {at_or_above} as junk",
            "sum(good) over (partition by stratum, rule) as all_good",
        )
        .where(F.col("step") > 0)
        .where(binomial_tail(F.col("good"), F.col("all_good"), most_rejected / len(RULES)) <= risk / tests)
        .withColumn("gain", F.col("junk") - good_weight * F.col("good"))
        .where("gain > 0")
    )
    best = passing.groupBy("stratum", "rule").agg(F.max(F.struct("gain", "step"))["step"].alias("step"))
    return best.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", (F.col("step") / steps).alias("cutoff")))).alias("cutoffs")
    )


def _row_key(docs: DataFrame, stratum: str) -> list[Column]:
    """What tells rows apart: rows equal in it get the same verdict."""
    return [
        docs["doc_id"],
        F.coalesce(docs[stratum].cast("string"), F.lit("")).alias("stratum"),
        F.xxhash64(docs["text"]).alias("print"),
    ]


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **risk_options) -> DataFrame:
    """Judge whole texts by the base rules and by the risk-controlled ones.

    ``docs`` has doc_id, text and ``stratum``; ``labels`` has doc_id and quality.
    Returns a row for each row of ``docs``: doc_id, stratum, print (a fingerprint
    of the text), m (measures), base_failed (fewer than 50 words, or over half of
    them in repeated windows), failed_rules and kept. A null text fails the base;
    a null stratum is one of its own; rows that repeat a doc_id are judged by
    their own texts. Other columns are ignored.
    """
    measured = storage.written(docs.select(*_row_key(docs, stratum), text_measures(F.col("text")).alias("m")), "text-measures")
    labelled = measured.select("doc_id", "stratum", "m").join(labels.select("doc_id", "quality"), "doc_id")
    cutoffs = storage.written(safe_cutoffs(labelled, **risk_options), "cutoffs")
    failed = F.array_compact(
        F.array(*(F.when(F.expr(share) >= F.try_element_at("cutoffs", F.lit(rule)), F.lit(rule)) for rule, share in RULES.items()))
    )
    base_failed = F.expr("m.n_words < 50 or 100 * m.n_repeat_words > 50 * m.n_words")
    return (
        measured.join(cutoffs, "stratum", "left")
        .select("doc_id", "stratum", "print", "m", base_failed.alias("base_failed"), failed.alias("failed_rules"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def without_junk(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **risk_options) -> DataFrame:
    """The rows of ``docs``, with all columns, that :func:`judge_quality` keeps."""
    rejected = judge_quality(docs, labels, stratum, **risk_options).where("not kept")
    rejected = storage.written(rejected.select("doc_id", "stratum", "print").distinct(), "junk")
    doc_id, own_stratum, text_print = _row_key(docs, stratum)
    same = doc_id.eqNullSafe(rejected["doc_id"]) & (own_stratum == rejected["stratum"]) & (text_print == rejected["print"])
    return docs.join(rejected, same, "left_anti")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    judged = judge_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select(
        "doc_id",
        "m.n_words",
        "m.word_chars",
        "m.n_symbols",
        "m.n_dup_lines",
        "m.n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )
