"""Predicted delay risks: whether they can be taken at their word, and what raises or lowers them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.features import hour_number
from contrail.plans.model import (BEST_METHOD, FACTORS, METHODS, OUTCOMES, TEST_YEAR, TRAIN_YEAR, Predictor, fit, fit_each, inputs_of, keep_rows,
                                  model_datasets, roc_auc, rows_of)
from contrail.schemas import BY
from contrail.session import reuse
from contrail.sources.sinks import write_stage

BANDS = 10
# The share of the training year, its latest part, on which methods are compared.
HELD_OUT = 0.2


def log_loss(scored: DataFrame) -> float | None:
    """Mean surprise at the outcomes, which is least where probabilities are honest; None without rows."""
    given = F.greatest(F.lit(1e-6), F.when(F.col("outcome") == 1, F.col("probability")).otherwise(1 - F.col("probability")))
    return scored.agg(-F.avg(F.ln(given))).head()[0]


def choose_method(train: DataFrame, model: str) -> str:
    """The method with the least log loss on the latest part of the training rows, learned from the rows before it."""
    hour = hour_number(F.col("DATE"))
    cut = train.agg(F.percentile_approx(hour, 1 - HELD_OUT)).head()[0]
    late = F.coalesce(hour > F.lit(cut), F.lit(False))
    earlier, latest = train.where(~late), train.where(late)
    predictors = fit_each(earlier, model, METHODS)
    encoded = reuse(predictors[BEST_METHOD[model]].encode(latest).select("outcome", "x"))
    losses = {method: log_loss(predictor.score(encoded)) for method, predictor in predictors.items()}
    return BEST_METHOD[model] if None in losses.values() else min(losses, key=losses.get)


def band(probability: Column) -> Column:
    """1 to 10: a tenth each, lower ends included; 1 belongs to the last."""
    return F.size(F.filter(F.array(*[F.lit(b / BANDS) for b in range(1, BANDS)]), lambda low: low <= probability)) + 1


def calibration(scored: DataFrame) -> DataFrame:
    """Mean predicted and observed delay rate per model and band of probability, empty bands included."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(m,) for m in OUTCOMES], "model string").select("model", F.explode(F.sequence(F.lit(1), F.lit(BANDS))).alias("band"))
    counts = scored.groupBy("model", band(F.col("probability")).alias("band")).agg(
        F.count("*").alias("flights"), F.count_if(F.col("outcome") == 1).alias("delayed"), F.avg("probability").alias("mean_probability"))
    zero = F.lit(0).cast("long")
    return grid.join(counts, ["model", "band"], "left").select(
        "model", "band", F.coalesce("flights", zero).alias("flights"), F.coalesce("delayed", zero).alias("delayed"), "mean_probability",
        F.try_divide("delayed", "flights").alias("observed_rate"))


def delay_risk_calibration(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Of the flights given a risk of 30 %, are about 30 % late? One row per prediction and tenth of probability.

    The test probabilities are written as ``risk_probabilities`` if ``out`` is given.
    """
    datasets = reuse(inputs_of(model_datasets(spark, root)))
    parts = []
    for model in OUTCOMES:
        train = rows_of(datasets, model, TRAIN_YEAR)
        predictor = fit(train, model, choose_method(train, model))
        parts.append(predictor.score(predictor.encode(rows_of(datasets, model, TEST_YEAR))).select("model", "source_seq", *BY, "outcome", "probability"))
    return calibration(keep_rows(parts[0].unionByName(parts[1]).unionByName(parts[2]), out, "risk_probabilities", ("model",)))


def explain(predictor: Predictor, train: DataFrame, rows: DataFrame) -> DataFrame:
    """The risk of every row as a sum on the log-odds scale: ``baseline`` and one part per factor.

    A part is what the factor's inputs add to their mean over the training rows, so it
    depends on nothing else. Missing numbers count as the median and unknown categories as
    the overall delay rate. If training knew one outcome only, every row has the baseline.
    """
    names = {factor.replace(" ", "_"): [predictor.columns.index(c) for c in columns] for factor, columns in FACTORS.items() if set(columns) <= set(predictor.columns)}
    places = range(len(predictor.columns))
    if predictor.model is None:
        weights, means = [0.0] * len(places), [0.0] * len(places)
        late, count = train.agg(F.coalesce(F.sum("outcome"), F.lit(0.0)), F.count("*")).head()
        baseline = math.log((late + 0.5) / (count - late + 0.5))
    else:
        weights = [float(w) for w in predictor.model.coefficients]
        means = list(predictor.encode(train).agg(*[F.avg(F.get("x", F.lit(i))) for i in places]).head())
        baseline = float(predictor.model.intercept) + sum(w * m for w, m in zip(weights, means))

    def part(columns: list[int]) -> Column:
        return sum((F.lit(weights[i]) * (F.get("x", F.lit(i)) - F.lit(means[i])) for i in columns), F.lit(0.0))

    parts = predictor.encode(rows).select("source_seq", *BY, "outcome", F.lit(baseline).alias("baseline"), *[part(columns).alias(n) for n, columns in names.items()])
    odds = sum((F.col(n) for n in names), F.col("baseline"))
    highest = F.greatest(*names)
    reason = F.coalesce(*[F.when((F.col(n) == highest) & (highest > 0), F.lit(n)) for n in sorted(names)])
    return parts.select("source_seq", *BY, "outcome", (1 / (1 + F.exp(-odds))).alias("probability"), "baseline", *names, reason.alias("main_reason"))


def delay_risk_reasons(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How likely each departure of the test year is to leave late, and which conditions raise or lower that risk.

    The area under the ROC curve over the test rows is written as ``risk_reasons_area`` if
    ``out`` is given.
    """
    datasets = reuse(inputs_of(model_datasets(spark, root).where("model = 'm1'")))
    train = rows_of(datasets, "m1", TRAIN_YEAR)
    explained = explain(fit(train, "m1", "logistic regression"), train, rows_of(datasets, "m1", TEST_YEAR))
    if out:
        explained = reuse(explained)
        write_stage(roc_auc(explained.withColumn("test_year", F.lit(TEST_YEAR)), ["test_year"]), f"{out.rstrip('/')}/risk_reasons_area", by=())
    return explained.drop("outcome")
