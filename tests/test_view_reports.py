"""Per-airport-year comparison reports checked against a direct computation on the
collected analysis view (small tables built by Spark from the sf0.001 data)."""

import math
import re

import numpy as np

from contrail.plans import delays
from contrail.plans.merge import Sources


def view_frame(spark, root):
    view = Sources.read(spark, root).analysis()
    pdf = view.toPandas()
    return view, pdf


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_column_profile_counts_missing_and_distinct_values(spark, sf0001):
    view, pdf = view_frame(spark, sf0001)
    types = dict(view.dtypes)
    got = {(r["airport"], r["dataset_year"], r["column_name"]): r for r in delays.column_profile(spark, sf0001).collect()}
    for (airport, year), g in pdf.groupby(["airport", "dataset_year"]):
        for c in pdf.columns:
            if c in ("source_seq", "airport", "dataset_year"):
                continue
            r = got[(airport, year, c)]
            values = g[c]
            missing = int(values.isna().sum())
            assert (r["non_null"], r["missing"]) == (len(g) - missing, missing), c
            assert r["distinct_values"] == values.dropna().nunique(), c
            assert close(r["missing_percent"], 100.0 * missing / len(g))
            assert r["data_type"] == types[c]


def test_airport_year_summary_against_direct_computation(spark, sf0001):
    view, pdf = view_frame(spark, sf0001)
    got = {(r["airport"], r["dataset_year"]): r for r in delays.airport_year_summary(spark, sf0001).collect()}
    for (airport, year), g in pdf.groupby(["airport", "dataset_year"]):
        r = got[(airport, year)]
        assert r["flights"] == len(g)
        assert close(r["dep_delay_pct"], 100 * g["DepDel15"].mean())
        assert r["airlines"] == g["Reporting_Airline"].nunique() and r["destinations"] == g["Dest"].nunique()
        assert close(r["missing_cells_pct"], 100 * g.drop(columns=["source_seq", "airport", "dataset_year"]).isna().to_numpy().mean())
        rest = g.drop(columns=["source_seq"])
        assert r["duplicate_rows"] == len(rest) - len(rest.drop_duplicates())
        assert close(r["median_traffic"], float(np.median(g["ASPM_Total_Scheduled_Traffic"].dropna())))
        assert close(r["median_noaa_age"], float(np.median(g["NOAA_AGE_MINUTES"].dropna())))
        assert close(r["adverse_weather_pct"], 100 * g["AdverseWeather"].mean())


def test_trimmed_minutes_and_histogram_agree_with_numpy(spark, sf0001):
    _, pdf = view_frame(spark, sf0001)
    trimmed = delays.trimmed_delay_minutes(spark, sf0001).toPandas()
    hist = delays.delay_minutes_histogram(spark, sf0001).toPandas()
    for (airport, year), g in pdf.groupby(["airport", "dataset_year"]):
        x = g["DepDelayMinutes"].dropna().to_numpy()
        u = np.quantile(x, 0.99)
        kept = x[(x >= 0) & (x <= u)]
        t = trimmed[(trimmed.airport == airport) & (trimmed.dataset_year == year)]
        assert len(t) == len(kept) and close(float(t["upper_bound"].iloc[0]), float(u))
        h = hist[(hist.airport == airport) & (hist.dataset_year == year)].sort_values("bin")
        lo, hi = kept.min(), kept.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, _ = np.histogram(kept, bins=60, range=(lo, hi))
        assert list(h["flights"]) == list(counts)


def test_summary_medians_are_taken_over_counts_of_values(spark, sf0001):
    plan = delays.airport_year_summary_of(Sources(spark, sf0001).analysis())._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"percentile\((\w+)#", plan)) == {"__value"}
