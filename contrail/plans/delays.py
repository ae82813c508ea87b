"""Delay analysis over the analysis view: rates by calendar, schedule, distance, weather and
traffic; distributions, quantile bins, histograms, correlations and per-airport-year
comparisons.

Each query is a function of ``(spark, root)`` where ``root`` holds the source tables. The first
one of a session merges the departures and stores them; the others read what is stored, for
as long as the source files stay the same. All aggregate per ``(airport, dataset_year)``, so
one job covers every study airport-year.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import expressions as X
from contrail.operators import analytics as A
from contrail.operators.quality import surplus_copies
from contrail.operators.relational import reproducible_sample
from contrail.operators.timeseries import daily_counts, rolling_mean
from contrail.plans.merge import Sources
from contrail.plans.stored import report_sources
from contrail.schemas import AIRPORT_HOUR_MEASURES, BY, TARGETS
from contrail.session import reuse


def _view(spark: SparkSession, root: str | Sources) -> DataFrame:
    return report_sources(spark, root).analysis()


def _view_for_passes(spark: SparkSession, root: str | Sources, *columns: str) -> DataFrame:
    """The named columns of the analysis view (all if none is named) for a query that scans them several times."""
    view = _view(spark, root)
    view = view.select(*BY, *columns) if columns else view
    return reuse(view) if isinstance(root, Sources) else view


def _rates(df: DataFrame, *group: str) -> DataFrame:
    return df.groupBy(*BY, *group).agg(*A.delay_pcts())


def adverse_weather_delay_rate(spark: SparkSession, root: str) -> DataFrame:
    """Delay rates (fractions) with and without adverse weather at departure; departures
    without a weather match count as not adverse."""
    view = _view(spark, root)
    return view.groupBy(*BY, "AdverseWeather").agg(
        F.count("*").alias("flights"),
        F.avg(F.col("DepDel15").cast("double")).alias("dep_delay_rate"),
        F.avg(F.col("ArrDel15").cast("double")).alias("arr_delay_rate"),
    )


def delay_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Percent delayed by the flight's ``Month``; the month name is derived from the number."""
    view = _view(spark, root).where(F.col("Month").isNotNull())
    return _rates(view, "Month").select(*BY, "Month", X.month_name("Month").alias("MonthName"),
                                        "dep_delay_pct", "arr_delay_pct")


def delay_rate_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Percent delayed for each weekday Mon..Sun (all seven, NULL rates when empty)."""
    view = _view_for_passes(spark, root, "DayName", *TARGETS)
    rates = _rates(view, "DayName")
    out = A.complete_categories(rates, view, "DayName", X.DAY_NAMES, "day_order")
    return out.select(*BY, "DayName", "day_order", "dep_delay_pct", "arr_delay_pct")


def delay_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Percent delayed by scheduled departure hour."""
    view = _view(spark, root).where(F.col("ScheduledDepartureHour").isNotNull())
    return _rates(view, "ScheduledDepartureHour")


def delay_rate_by_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Percent delayed for the five time-of-day bands, always five rows per airport-year."""
    view = _view_for_passes(spark, root, "TimeOfDay", *TARGETS)
    rates = _rates(view.where(F.col("TimeOfDay").isNotNull()), "TimeOfDay")
    labels = [b[0] for b in X.TIME_OF_DAY_BANDS]
    out = A.complete_categories(rates, view, "TimeOfDay", labels, "band_order")
    return out.select(*BY, "TimeOfDay", "band_order", "dep_delay_pct", "arr_delay_pct")


def delay_rate_by_distance_group(spark: SparkSession, root: str) -> DataFrame:
    """Flights and percent delayed by distance group."""
    return A.delay_rate_by(_view(spark, root), ["DistanceGroup"], with_count=True)


def delay_rate_by_visibility(spark: SparkSession, root: str) -> DataFrame:
    """Flights and percent delayed for the four visibility bands, empty bands as 0 flights."""
    view = _view_for_passes(spark, root, "VisibilityCategory", *TARGETS)
    rates = A.delay_rate_by(view, ["VisibilityCategory"], with_count=True)
    labels = [b[0] for b in X.VISIBILITY_BANDS]
    out = A.complete_categories(rates, view, "VisibilityCategory", labels, "band_order")
    return out.select(*BY, "VisibilityCategory", "band_order",
                      F.coalesce(F.col("flights"), F.lit(0)).cast("long").alias("flights"),
                      "dep_delay_pct", "arr_delay_pct")


TRAFFIC = "ASPM_Total_Scheduled_Traffic"


def _traffic_binned(view: DataFrame) -> DataFrame:
    edges = reuse(A.quantile_edges(view, TRAFFIC, q=5))
    return A.assign_quantile_bins(view, TRAFFIC, edges)


def traffic_quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Five quantile bins of scheduled traffic at departure with their edges and sizes."""
    view = _view_for_passes(spark, root, TRAFFIC)
    edges = reuse(A.quantile_edges(view, TRAFFIC, q=5))
    counts = A.assign_quantile_bins(view, TRAFFIC, edges).groupBy(*BY, "bin").agg(F.count("*").alias("flights"))
    return A.quantile_bins(edges).join(counts, [*BY, "bin"], "left").select(
        *BY, "bin", "lower", "upper", F.coalesce("flights", F.lit(0)).cast("long").alias("flights"))


def delay_rate_by_traffic_group(spark: SparkSession, root: str) -> DataFrame:
    """Flights and percent delayed per scheduled-traffic quantile bin."""
    binned = _traffic_binned(_view_for_passes(spark, root, TRAFFIC, *TARGETS))
    return binned.groupBy(*BY, "bin", "lower", "upper").agg(F.count("*").alias("flights"), *A.delay_pcts())


def weather_traffic_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Departure delay percent by adverse weather and traffic bin (long form of the pivot);
    a cell without departures is null."""
    binned = _traffic_binned(_view_for_passes(spark, root, TRAFFIC, "AdverseWeather", "DepDel15"))
    weather = F.when(F.col("AdverseWeather") == 1, F.lit("Adverse weather")).when(
        F.col("AdverseWeather") == 0, F.lit("No adverse weather"))
    cells = reuse(binned.groupBy(*BY, weather.alias("weather"), "bin").agg((F.avg(F.col("DepDel15").cast("double")) * 100).alias("dep_delay_pct")))
    grid = (cells.where(F.col("weather").isNotNull()).select(*BY, "weather").distinct()
            .join(cells.select(*BY, "bin").distinct(), list(BY)))
    return grid.join(cells, [*BY, "weather", "bin"], "left").select(*BY, "weather", "bin", "dep_delay_pct")


def _busiest(spark: SparkSession, root: str, column: str, min_flights: int, k: int = 15) -> DataFrame:
    view = _view(spark, root).where(F.col(column).isNotNull())
    stats = view.groupBy(*BY, column).agg(F.count("*").alias("flights"), *A.delay_pcts())
    stats = stats.where(F.col("flights") >= min_flights)
    w = Window.partitionBy(*BY).orderBy(F.col("flights").desc(), F.col(column).asc())
    ranked = stats.withColumn("volume_rank", F.row_number().over(w)).where(F.col("volume_rank") <= k)
    return ranked.select(*BY, column, "volume_rank", "flights", "dep_delay_pct", "arr_delay_pct")


def busiest_airline_rates(spark: SparkSession, root: str, min_flights: int = 1) -> DataFrame:
    """Flights and percent delayed of the 15 busiest reporting airlines (codes as stored);
    airlines with fewer than ``min_flights`` say too little and are left out."""
    return _busiest(spark, root, "Reporting_Airline", min_flights)


def busiest_destination_rates(spark: SparkSession, root: str, min_flights: int = 1) -> DataFrame:
    """Flights and percent delayed of the 15 busiest destinations with ``min_flights`` or more."""
    return _busiest(spark, root, "Dest", min_flights)


def top_airline_departures(spark: SparkSession, root: str) -> DataFrame:
    """Departures of the 15 busiest reporting airlines of their airport-year (a semi-join)."""
    view = _view_for_passes(spark, root, "source_seq", "Reporting_Airline")
    top = A.top_k_by_count(view, "Reporting_Airline", 15).select(*BY, "Reporting_Airline")
    return view.join(top, [*BY, "Reporting_Airline"], "left_semi").select("source_seq", *BY, "Reporting_Airline")


def target_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of all rows per target and status (on time, delayed, missing)."""
    view = _view_for_passes(spark, root, *TARGETS)
    long = view.select(*BY, F.col("DepDel15").cast("double").alias("DepDel15"),
                       F.col("ArrDel15").cast("double").alias("ArrDel15")).unpivot(list(BY), list(TARGETS), "target", "v")
    status = (F.when(F.col("v").isNull(), F.lit("Missing")).when(F.col("v") == 0, F.lit("On time"))
              .when(F.col("v") == 1, F.lit("Delayed 15+ min")).otherwise(F.lit("Other")))
    counts = long.groupBy(*BY, "target", status.alias("status")).agg(F.count("*").alias("flights"))
    totals = view.groupBy(*BY).agg(F.count("*").alias("__rows"))
    return counts.join(totals, list(BY)).select(*BY, "target", "status", "flights",
                                                (100.0 * F.col("flights") / F.col("__rows")).alias("pct"))


def delay_group_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each departure delay group, NULL counted as a value of its own."""
    return _view(spark, root).groupBy(*BY, "DepartureDelayGroups").agg(F.count("*").alias("flights"))


def weather_condition_rates(spark: SparkSession, root: str) -> DataFrame:
    """Flights, share and delay percents for each of the eight overlapping weather flags.

    One aggregate pass computes all eight conditions; a flag that never fires still gets a
    row with 0 flights and NULL rates.
    """
    view = _view(spark, root)
    aggs = [F.count("*").alias("__rows")]
    for flag in X.WEATHER_FLAGS:
        on = F.col(flag) == 1
        aggs += [F.count_if(on).alias(f"{flag}__n"),
                 F.avg(F.when(on, F.col("DepDel15").cast("double"))).alias(f"{flag}__dep"),
                 F.avg(F.when(on, F.col("ArrDel15").cast("double"))).alias(f"{flag}__arr")]
    wide = view.groupBy(*BY).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("condition"), F.col(f"{f}__n").alias("flights"),
                              (100.0 * F.col(f"{f}__n") / F.col("__rows")).alias("share_pct"),
                              (F.col(f"{f}__dep") * 100).alias("dep_delay_pct"),
                              (F.col(f"{f}__arr") * 100).alias("arr_delay_pct")) for f in X.WEATHER_FLAGS])
    return wide.select(*BY, F.inline(rows))


def outcome_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Departure by arrival outcome as percent of rows with both labels, all four cells."""
    view = _view_for_passes(spark, root, "DepDel15_Label", "ArrDel15_Label")
    both = view.where(F.col("DepDel15_Label").isNotNull() & F.col("ArrDel15_Label").isNotNull())
    cells = both.groupBy(*BY, "DepDel15_Label", "ArrDel15_Label").agg(F.count("*").alias("__n"))
    totals = both.groupBy(*BY).agg(F.count("*").alias("__total"))
    labels = [X.DELAY_LABELS[0.0], X.DELAY_LABELS[1.0]]
    grid = F.array(*[F.struct(F.lit(d).alias("DepDel15_Label"), F.lit(a).alias("ArrDel15_Label"))
                     for d in labels for a in labels])
    spine = view.select(*BY).distinct().select(*BY, F.inline(grid))
    out = spine.join(cells, [*BY, "DepDel15_Label", "ArrDel15_Label"], "left").join(totals, list(BY), "left")
    pct = F.when(F.col("__total") > 0, 100.0 * F.coalesce(F.col("__n"), F.lit(0)) / F.col("__total"))
    return out.select(*BY, "DepDel15_Label", "ArrDel15_Label", pct.alias("pct"))


def airport_year_rate_curves(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and hourly delay percents of every airport-year in one long table.

    Both curves come from one scan with grouping sets.
    """
    view = _view(spark, root)
    month, hour = "Month", "ScheduledDepartureHour"
    sets = view.groupingSets([[*BY, month], [*BY, hour]], *BY, month, hour).agg(
        F.grouping(hour).alias("__by_month"), *A.delay_pcts())
    curve = F.when(F.col("__by_month") == 1, F.lit("month")).otherwise(F.lit("hour"))
    x = F.when(F.col("__by_month") == 1, F.col(month)).otherwise(F.col(hour)).cast("int")
    return sets.select(*BY, curve.alias("curve"), x.alias("x"), "dep_delay_pct", "arr_delay_pct").where(
        F.col("x").isNotNull())


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Size, time range and exact distinct airlines and destinations of merged departures."""
    merged = report_sources(spark, root).merged()
    return merged.groupBy(*BY).agg(
        F.count("*").alias("flights"), F.min("DATE").alias("first_departure"), F.max("DATE").alias("last_departure"),
        F.count_distinct("Reporting_Airline").alias("airlines"), F.count_distinct("Dest").alias("destinations"))


MEDIANS = {"ASPM_Total_Scheduled_Traffic": "median_traffic", "HourlyVisibility": "median_visibility",
           "ASPM_AGE_MINUTES": "median_aspm_age", "NOAA_AGE_MINUTES": "median_noaa_age"}


def airport_year_summary_of(view: DataFrame) -> DataFrame:
    """One comparison row per airport-year of an analysis view."""
    cells = [c for c in view.columns if c not in ("source_seq", *BY)]
    main = view.groupBy(*BY).agg(
        F.count("*").alias("flights"),
        F.min("DATE").alias("first_date"), F.max("DATE").alias("last_date"),
        (F.avg(F.col("DepDel15").cast("double")) * 100).alias("dep_delay_pct"),
        (F.avg(F.col("ArrDel15").cast("double")) * 100).alias("arr_delay_pct"),
        (sum((F.count_if(F.col(f"`{c}`").isNull()) for c in cells), F.lit(0)) * 100.0
         / (F.count("*") * F.lit(len(cells)))).alias("missing_cells_pct"),
        (F.avg(F.col("AdverseWeather").cast("double")) * 100).alias("adverse_weather_pct"))
    # Distinct names and medians come from small tables of what occurs, so the wide rows stay where they are.
    names = view.select(*BY, "Reporting_Airline", "Dest").distinct().groupBy(*BY).agg(
        F.count_distinct("Reporting_Airline").alias("airlines"), F.count_distinct("Dest").alias("destinations"))
    medians = A.percentiles(A.melt(view, BY, tuple(MEDIANS), "measure", "value"), "value", [0.5], [*BY, "measure"], "median").groupBy(*BY).agg(
        *[F.max(F.when(F.col("measure") == c, F.col("median")[0])).alias(name) for c, name in MEDIANS.items()])
    dup = surplus_copies(view, cells).withColumnRenamed("surplus_rows", "duplicate_rows").drop("rows")
    out = main.join(names, list(BY), "left").join(medians, list(BY), "left").join(dup, list(BY), "left")
    return out.select(*BY, "flights", "first_date", "last_date", "dep_delay_pct", "arr_delay_pct", "airlines",
                      "destinations", "missing_cells_pct",
                      F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
                      "adverse_weather_pct", "median_traffic", "median_visibility", "median_aspm_age",
                      "median_noaa_age")


def airport_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Volume, dates, delay and weather rates, missingness, duplicates and medians per airport-year."""
    return airport_year_summary_of(_view_for_passes(spark, root))


def airport_year_pivot(spark: SparkSession, root: str, years: tuple[int, ...] = (2023, 2024)) -> DataFrame:
    """Airport by year matrix of departure delay percent."""
    rates = _rates(_view(spark, root))
    pivot = rates.groupBy("airport").pivot("dataset_year", list(years)).agg(F.first("dep_delay_pct"))
    return pivot.select("airport", *[F.col(str(y)).cast("double").alias(f"year_{y}") for y in years])


AGE_COLUMNS = ("ASPM_AGE_MINUTES", "NOAA_AGE_MINUTES")


def source_age_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of airport-report and weather-report ages, with negative-age counts."""
    long = A.melt(_view_for_passes(spark, root, *AGE_COLUMNS), BY, AGE_COLUMNS, "age_column", "age")
    stats = A.describe_numeric(long, [*BY, "age_column"], "age", [0.01, 0.05, 0.5, 0.95, 0.99],
                               ["p1", "p5", "p50", "p95", "p99"])
    neg = long.groupBy(*BY, "age_column").agg(F.count_if(F.col("age") < 0).alias("negative_rows"))
    return stats.join(neg, [*BY, "age_column"])


def trimmed_delay_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Departures with 0 <= delay minutes <= the airport-year's 0.99 quantile (tail dropped)."""
    kept = A.trim_upper_tail(_view_for_passes(spark, root, "source_seq", "DepDelayMinutes"), "DepDelayMinutes", 0.99, lower=0.0)
    return kept.select("source_seq", *BY, "DepDelayMinutes", "upper_bound")


def delay_minutes_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sixty equal-width bins of delay minutes between 0 and the 0.99 quantile."""
    kept = A.trim_upper_tail(_view_for_passes(spark, root, "DepDelayMinutes"), "DepDelayMinutes", 0.99, lower=0.0).select(*BY, "DepDelayMinutes")
    hist = A.equal_width_histogram(kept, "DepDelayMinutes", 60, list(BY))
    return hist.withColumnRenamed("count", "flights")


def source_age_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Shared 60-bin histogram of both ages (pool trimmed at 0.995), density per source."""
    view = _view_for_passes(spark, root, *AGE_COLUMNS)
    pool = view.select(*BY, F.lit("ASPM").alias("source"), F.col("ASPM_AGE_MINUTES").alias("age")).unionByName(
        view.select(*BY, F.lit("NOAA").alias("source"), F.col("NOAA_AGE_MINUTES").alias("age"))).where(
        F.col("age").isNotNull())
    kept = A.trim_upper_tail(pool, "age", 0.995)
    hist = A.equal_width_histogram(kept, "age", 60, [*BY, "source"], range_by=list(BY))
    ranges = kept.groupBy(*BY).agg(F.min("age").alias("__a"), F.max("age").alias("__b"))
    sources = F.array(F.lit("ASPM"), F.lit("NOAA"))
    full = ranges.select(*BY, F.explode(sources).alias("source"), "__a", "__b").select(
        *BY, "source", F.explode(F.sequence(F.lit(1), F.lit(60))).alias("bin"), "__a", "__b")
    lo = F.when(F.col("__a") == F.col("__b"), F.col("__a") - 0.5).otherwise(F.col("__a"))
    hi = F.when(F.col("__a") == F.col("__b"), F.col("__b") + 0.5).otherwise(F.col("__b"))
    full = full.withColumns({"lower": lo + (F.col("bin") - 1) * (hi - lo) / 60,
                             "upper": F.when(F.col("bin") == 60, hi).otherwise(lo + F.col("bin") * (hi - lo) / 60),
                             "__width": (hi - lo) / 60})
    n_source = kept.groupBy(*BY, "source").agg(F.count("*").alias("__kept"))
    out = (full.join(hist.select(*BY, "source", "bin", "count"), [*BY, "source", "bin"], "left")
           .join(n_source, [*BY, "source"], "left"))
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    density = F.when(F.col("__kept") > 0, count / (F.col("__kept") * F.col("__width")))
    return out.select(*BY, "source", "bin", "lower", "upper", count.alias("count"), density.alias("density"))


WEATHER_HISTOGRAM_MEASURES = ("HourlyDryBulbTemperature", "HourlyDewPointTemperature", "HourlyRelativeHumidity",
                              "HourlyVisibility", "HourlyPrecipitation", "HourlyWindSpeed",
                              "ASPM_Total_Scheduled_Traffic")


def weather_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Fifty-bin histograms of six weather measures and traffic, each trimmed at its 0.995 quantile."""
    long = A.melt(_view_for_passes(spark, root, *WEATHER_HISTOGRAM_MEASURES), BY, WEATHER_HISTOGRAM_MEASURES, "measure", "value").where(F.col("value").isNotNull())
    kept = A.trim_upper_tail(long, "value", 0.995, by=[*BY, "measure"])
    return A.equal_width_histogram(kept, "value", 50, [*BY, "measure"])


BOX_MEASURES = ("ASPM_Average_Taxi_Out_Time", "ASPM_Average_Taxi_Out_Delay", "ASPM_Average_Airborne_Delay",
                "ASPM_Average_Taxi_In_Delay")


def airport_delay_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and whiskers of the four previous-hour airport delay measures by departure outcome."""
    long = A.melt(_view_for_passes(spark, root, "DepDel15_Label", *BOX_MEASURES), [*BY, "DepDel15_Label"], BOX_MEASURES, "measure", "value").where(
        F.col("value").isNotNull())
    kept = A.trim_upper_tail(long, "value", 0.99, by=[*BY, "measure"]).where(F.col("DepDel15_Label").isNotNull())
    stats = A.box_stats(kept, [*BY, "measure", "DepDel15_Label"], "value")
    return stats.select(*BY, "measure", "DepDel15_Label", "n", "q1", "median", "q3", "whisker_low", "whisker_high")


AIRPORT_YEAR_BOX_MEASURES = ("ASPM_Total_Scheduled_Traffic", "HourlyVisibility", *AGE_COLUMNS)


def airport_year_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and whiskers of traffic, visibility and report ages, to compare airport-years."""
    long = A.melt(_view_for_passes(spark, root, *AIRPORT_YEAR_BOX_MEASURES), BY, AIRPORT_YEAR_BOX_MEASURES, "measure", "value")
    return A.box_stats(long, [*BY, "measure"], "value").select(
        *BY, "measure", "n", "q1", "median", "q3", "whisker_low", "whisker_high")


def airport_hours_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of the reported airport measures, and of the scheduled traffic that departures met."""
    src = report_sources(spark, root)
    reported = A.melt(src.processed_hours(), BY, ("Hour", *AIRPORT_HOUR_MEASURES), "measure", "value")
    met = A.melt(src.analysis(), BY, (TRAFFIC,), "measure", "value")
    return A.describe_numeric(reported.unionByName(met), [*BY, "measure"], "value", [0.1, 0.25, 0.5, 0.75, 0.9, 0.99],
                              ["p10", "p25", "p50", "p75", "p90", "p99"])


CORRELATION_COLUMNS = ("DepDel15", "ArrDel15", "ASPM_Total_Scheduled_Traffic", "ASPM_Average_Taxi_Out_Time",
                       "ASPM_Average_Taxi_Out_Delay", "ASPM_Average_Airborne_Delay", "HourlyDryBulbTemperature",
                       "HourlyDewPointTemperature", "HourlyRelativeHumidity", "HourlyVisibility",
                       "HourlyPrecipitation", "HourlyWindSpeed", "WindX", "WindY", "ASPM_AGE_MINUTES",
                       "NOAA_AGE_MINUTES")


def weather_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlations among 16 columns, all 256 ordered pairs."""
    return A.pairwise_correlation(_view_for_passes(spark, root, *CORRELATION_COLUMNS), CORRELATION_COLUMNS)


def daily_flight_volume(spark: SparkSession, root: str) -> DataFrame:
    """Departures per day from the first to the last day, empty days as 0, with a trailing
    seven-day mean."""
    daily = daily_counts(_view_for_passes(spark, root, "DATE"), "DATE", BY)
    out = rolling_mean(daily, "flights", 7, ["day"], BY, "seven_day_average")
    return out.select(*BY, "day", "flights", "seven_day_average")


def departure_sample(spark: SparkSession, root: str, n: int = 5000, seed: int = 42, spread: int = 1024) -> DataFrame:
    """Exactly ``min(n, rows)`` departures per airport-year, reproducibly.

    Rows are ranked by a seeded hash of their key, which does not depend on partitioning,
    so every departure can be chosen and the same input gives the same rows. Selection
    runs in two rounds: first the ``n`` lowest hashes within each of ``spread`` hash slices
    of a group, then the ``n`` lowest of those survivors. Each round is a per-group limit
    that Spark applies before its shuffle, so even an airport-year holding a third of all
    rows sends at most ``n * spread`` rows to its final task.
    """
    view = _view(spark, root).select("source_seq", *BY, "DepDel15")
    return reproducible_sample(view, n, ["source_seq", *BY], seed=seed, spread=spread)


def approx_delay_quantiles(spark: SparkSession, root: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate delay-minute quantiles (a mergeable sketch per airport-year) with an exact count."""
    view = _view(spark, root).where(F.col("DepDelayMinutes").isNotNull())
    agg = view.groupBy(*BY).agg(F.count("*").alias("n"), F.percentile_approx(
        "DepDelayMinutes", [float(p) for p in probs], accuracy).alias("__q"))
    rows = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col("__q")[i].alias("value")) for i, p in enumerate(probs)])
    return agg.select(*BY, F.inline(rows), "n").select(*BY, "p", "n", "value")


DISTINCT_COLUMNS = ("Tail_Number", "Dest", "Reporting_Airline", "Flight_Number_Reporting_Airline")


def approx_distinct_counts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct tails, destinations, airlines and flight numbers."""
    merged = report_sources(spark, root).merged()
    agg = merged.groupBy(*BY).agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in DISTINCT_COLUMNS])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("approx_distinct"))
                     for c in DISTINCT_COLUMNS])
    return agg.select(*BY, F.inline(rows))


def weather_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, quartiles and extremes of the cleaned weather measures."""
    from contrail.schemas import WEATHER_MEASURES
    long = A.melt(Sources.read(spark, root).cleaned_weather(), BY, WEATHER_MEASURES, "measure", "value")
    return A.describe_numeric(long, [*BY, "measure"], "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def _distinct_values(keys: list[str], columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per batch, group and column, each distinct value as text with its number of rows."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for column in columns:
                counts = table.select([*keys, column]).group_by([*keys, column]).aggregate([([], "count_all")])
                values = counts[column]
                if pa.types.is_floating(values.type):
                    values = pc.add(values, 0.0)  # -0.0 and 0.0 are one value
                columns_out = {**{k: counts[k] for k in keys}, "column_name": pa.array([column] * len(counts)),
                               "value": values.cast(pa.string()), "rows": counts["count_all"]}
                yield from pa.table(columns_out).combine_chunks().to_batches()

    return found


def column_profile_of(view: DataFrame, skip=("source_seq", *BY)) -> DataFrame:
    """Type, non-NULL, missing and exact distinct counts per column and group.

    Tasks hand on the distinct values of each batch and column with their counts, so what is
    shuffled grows with distinct values, not rows; two grouped passes add them up.
    """
    columns = [c for c in view.columns if c not in skip]
    types = {f.name: f.dataType.simpleString() for f in view.schema.fields}
    schema = T.StructType([*(view.schema[k] for k in BY), T.StructField("column_name", T.StringType()), T.StructField("value", T.StringType()),
                           T.StructField("rows", T.LongType())])
    found = view.select(*BY, *columns).mapInArrow(_distinct_values(list(BY), columns), schema)
    values = found.groupBy(*BY, "column_name", "value").agg(F.sum("rows").alias("__n"))
    per_col = values.groupBy(*BY, "column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("__n")).otherwise(F.lit(0))).cast("long").alias("non_null"),
        F.sum(F.when(F.col("value").isNull(), F.col("__n")).otherwise(F.lit(0))).cast("long").alias("missing"),
        F.count("value").cast("long").alias("distinct_values"))
    type_map = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(types[c]))])
    return per_col.select(
        *BY, "column_name", F.element_at(type_map, F.col("column_name")).alias("data_type"), "non_null", "missing",
        (100.0 * F.col("missing") / (F.col("non_null") + F.col("missing"))).alias("missing_percent"), "distinct_values")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the analysis view: type, non-NULL, missing, percent and distinct values."""
    return column_profile_of(_view(spark, root))
