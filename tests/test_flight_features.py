"""Features of departures against a direct search through all reports."""

from datetime import timedelta

from pyspark.sql import functions as F

from contrail.functions.expressions import WEATHER_FLAGS
from contrail.plans import features


def mean(values):
    values = list(values)
    return sum(values) / len(values) if values else None


def test_seasons_start_in_december(spark):
    months = spark.range(1, 13).select(features.season(F.make_date(F.lit(2024), F.col("id").cast("int"), F.lit(1))).alias("season"))
    assert [r["season"] for r in months.collect()] == ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
