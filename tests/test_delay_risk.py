"""Predicted risks: bands against a direct count, and reasons that add up to the risk."""

import math

import pytest

from contrail.plans import risk


def test_bands_include_their_lower_end(spark):
    values = [0.0, 0.0999, 0.1, 0.3, 0.7, 0.8999999, 0.9, 1.0]
    rows = spark.createDataFrame([("m1", float(i % 2), p) for i, p in enumerate(values)], "model string, outcome double, probability double")
    found = {(r["model"], r["band"]): r for r in risk.calibration(rows).collect()}
    assert len(found) == 30
    assert [found["m1", b]["flights"] for b in range(1, 11)] == [2, 1, 0, 1, 0, 0, 0, 1, 1, 2]
    assert found["m1", 10]["observed_rate"] == 0.5 and found["m1", 10]["mean_probability"] == pytest.approx(0.95)
    assert found["m1", 3]["observed_rate"] is None and found["m2a", 1]["mean_probability"] is None
