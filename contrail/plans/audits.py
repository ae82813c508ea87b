"""Data-quality audits of every stage: schemas, missing values, duplicates, calendars,
clocks, labels, ranges, codes, hour conventions, coverage, weather decoding, merge keys and
merge post-conditions, source order and reporting intervals.

Every audit is a function of ``(spark, root)`` returning a small report DataFrame per
``(airport, dataset_year)``; none changes the data. They are distributed aggregates, so
they run at the size of the stage they inspect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import expressions as X
from contrail.operators import quality as Q
from contrail.operators.relational import number_in_order, union_by_name
from contrail.operators.timeseries import consecutive_gaps, missing_hours, order_violations
from contrail.plans.merge import Sources
from contrail.plans.stored import report_sources
from contrail.plans.preparation import disruption_counts as count_disruptions
from contrail.plans.preparation import empty_observation_count as count_empty_observations
from contrail.schemas import (BY, CLEAN_WEATHER_COLUMNS, CLOCK_COLUMNS, FLIGHT_KEY, PROCESSED_FLIGHT_COLUMNS,
                              WEATHER_FLAGS, WEATHER_NUMERIC_FIELDS)
from contrail.sources.tables import study_airport_years


def _src(spark: SparkSession, root: str) -> Sources:
    return Sources.read(spark, root)


# ---------------------------------------------------------------- flights

def flight_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Processed flight columns of each airport-year against the 27 expected columns."""
    return Q.schema_check(_src(spark, root).processed_flights(), PROCESSED_FLIGHT_COLUMNS)


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing count and percent for each of the 27 processed flight columns."""
    return Q.missing_profile(_src(spark, root).processed_flights(), PROCESSED_FLIGHT_COLUMNS)


def flight_duplicate_check(spark: SparkSession, root: str) -> DataFrame:
    """Surplus whole-row copies and rows sharing a flight key, with percents."""
    counts = Q.duplicate_counts(_src(spark, root).processed_flights(), PROCESSED_FLIGHT_COLUMNS, FLIGHT_KEY)
    return counts.select(*BY, "rows", "surplus_rows", (100.0 * F.col("surplus_rows") / F.col("rows")).alias("surplus_percent"),
                         "key_shared_rows", (100.0 * F.col("key_shared_rows") / F.col("rows")).alias("key_shared_percent"))


def repeated_flight_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every processed flight row whose flight key occurs more than once in its airport-year."""
    rows = _src(spark, root).processed_flights().select("source_seq", *BY, *FLIGHT_KEY)
    return Q.repeated_key_rows(rows, FLIGHT_KEY)


def calendar_rules() -> dict[str, Column]:
    """What is wrong with a flight's stored calendar, as a condition per finding."""
    d = X.parse_date("FlightDate")

    def differs(stored: str, derived: Column) -> Column:
        return F.coalesce(F.col(stored) != derived, F.lit(True))

    return {
        "bad_date": d.isNull(),
        "year_mismatch": differs("Year", F.year(d)),
        "quarter_mismatch": differs("Quarter", F.quarter(d)),
        "month_mismatch": differs("Month", F.month(d)),
        "day_mismatch": differs("DayofMonth", F.dayofmonth(d)),
        "weekday_out_of_range": ~F.coalesce(F.col("DayOfWeek").between(1, 7), F.lit(False)),
    }


def clock_rules(column: str) -> dict[str, Column]:
    v = X.coerce_numeric(column)
    return {"missing": v.isNull(), "non_whole": v.isNotNull() & (v != F.floor(v)),
            "invalid": v.isNotNull() & (v == F.floor(v)) & X.hhmm_invalid(v)}


def delay_label_rules() -> dict[str, Column]:
    """Delay labels and groups that disagree with the delay minutes (both sides non-NULL)."""
    dep15, arr15 = F.col("DepDel15") == 1, F.col("ArrDel15") == 1

    def both(a: str, b: str) -> Column:
        return F.col(a).isNotNull() & F.col(b).isNotNull()

    return {
        "dep15_vs_minutes": both("DepDel15", "DepDelayMinutes") & (dep15 != (F.col("DepDelayMinutes") >= 15)),
        "dep15_vs_group": both("DepDel15", "DepartureDelayGroups") & (dep15 != (F.col("DepartureDelayGroups") > 0)),
        "arr15_vs_group": both("ArrDel15", "ArrivalDelayGroups") & (arr15 != (F.col("ArrivalDelayGroups") > 0)),
        "minutes_vs_delay": both("DepDelayMinutes", "DepDelay")
        & (F.abs(F.col("DepDelayMinutes") - F.greatest(F.col("DepDelay"), F.lit(0.0))) > 1e-9),
    }


def _counted(rules: dict[str, Column]) -> list[Column]:
    return [F.count_if(broken).alias(rule) for rule, broken in rules.items()]


def calendar_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored year, quarter, month and day against ``FlightDate``; weekday range only."""
    return _src(spark, root).processed_flights().groupBy(*BY).agg(*_counted(calendar_rules()))


def clock_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing, non-whole and invalid HHMM values for the four clock columns."""
    measures = {c: {name: F.count_if(broken) for name, broken in clock_rules(c).items()} for c in CLOCK_COLUMNS}
    return Q.long_counts(_src(spark, root).processed_flights(), measures, "clock_column")


def delay_label_check(spark: SparkSession, root: str) -> DataFrame:
    """Counts of delay labels and groups that disagree with the delay minutes."""
    return _src(spark, root).processed_flights().groupBy(*BY).agg(*_counted(delay_label_rules()))


def flight_date_check(spark: SparkSession, root: str) -> DataFrame:
    """Unparseable flight dates, dates outside the dataset year, first and last date."""
    f = _src(spark, root).processed_flights()
    d = X.parse_date("FlightDate")
    return f.groupBy(*BY).agg(
        F.count_if(d.isNull()).alias("bad"),
        F.count_if(d.isNotNull() & (F.year(d) != F.col("dataset_year"))).alias("outside_year"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def disruption_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled and diverted flights in each extract before they are removed."""
    return count_disruptions(_src(spark, root).extract())


# Range rules as (column, comparison, bound); NULL values pass these rules.
FLIGHT_RULES = {
    "DepDelayMinutes < 0": ("DepDelayMinutes", "<", 0),
    "TaxiOut < 0": ("TaxiOut", "<", 0),
    "CRSElapsedTime <= 0": ("CRSElapsedTime", "<=", 0),
    "Distance <= 0": ("Distance", "<=", 0),
}
# Label rules: the value must be 0 or 1, and NULL fails.
LABEL_RULES = {"DepDel15 not 0/1": "DepDel15", "ArrDel15 not 0/1": "ArrDel15"}
HOUR_RULES = {
    "Scheduled_Departures < 0": ("Scheduled_Departures", "<", 0),
    "Scheduled_Arrivals < 0": ("Scheduled_Arrivals", "<", 0),
    "Average_Taxi_Out_Time < 0": ("Average_Taxi_Out_Time", "<", 0),
}


def _outside(rules: dict[str, tuple[str, str, float]]) -> dict[str, Column]:
    return {name: F.coalesce(F.col(c) < bound if op == "<" else F.col(c) <= bound, F.lit(False)) for name, (c, op, bound) in rules.items()}


def flight_range_rules() -> dict[str, Column]:
    return _outside(FLIGHT_RULES) | {rule: ~F.coalesce(F.col(c).isin(0, 1), F.lit(False)) for rule, c in LABEL_RULES.items()}


def weather_range_rules() -> dict[str, Column]:
    """A missing humidity counts as outside, other missing values don't."""
    negative = {f"{c} < 0": F.coalesce(F.col(c) < 0, F.lit(False)) for c in ("HourlyPrecipitation", "HourlyVisibility", "HourlyWindSpeed")}
    return negative | {"HourlyRelativeHumidity not 0-100": ~F.coalesce(F.col("HourlyRelativeHumidity").between(0, 100), F.lit(False))}


def _violations(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    return Q.long_counts(rows, {rule: {"violations": F.count_if(broken)} for rule, broken in rules.items()}, "rule")


def range_check(spark: SparkSession, root: str) -> DataFrame:
    """Values outside their plausible range, one row per airport-year and rule."""
    src, of_flights, of_hours = _src(spark, root), flight_range_rules(), _outside(HOUR_RULES)
    flights, hours = _violations(src.processed_flights(), of_flights), _violations(src.processed_hours(), of_hours)
    study = study_airport_years(src.study_runs)
    spine = study.select(*BY, F.explode(F.array(*map(F.lit, [*of_flights, *of_hours]))).alias("rule"))
    both = flights.unionByName(hours)
    present = flights.select(*BY).distinct().unionByName(hours.select(*BY).distinct()).distinct()
    spine = spine.join(present, list(BY), "left_semi")
    return spine.join(both, [*BY, "rule"], "left").select(
        *BY, "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))


def weather_range_violations(weather: DataFrame) -> DataFrame:
    """Cleaned weather values outside their plausible range per airport-year and rule, zero counts included."""
    return _violations(weather, weather_range_rules())


def rule_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every source row that breaks a rule of the range, calendar, clock and label audits, for someone to correct.

    ``occurrence`` numbers the rows of an airport-year and rule in source order, so that
    ``occurrence <= 5`` shows the first examples.
    """
    src = _src(spark, root)
    clocks = {f"{c} {name}": broken for c in CLOCK_COLUMNS for name, broken in clock_rules(c).items()}
    checked = {
        "flight_records": (src.processed_flights(), flight_range_rules() | calendar_rules() | delay_label_rules() | clocks),
        "airport_hours": (src.processed_hours(), _outside(HOUR_RULES)),
        "weather_obs": (src.cleaned_weather(), weather_range_rules()),
    }
    parts = [rows.select(*BY, F.explode(F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))).alias("rule"),
                         F.lit(table).alias("source_table"), "source_seq") for table, (rows, rules) in checked.items()]
    return number_in_order(union_by_name(*parts), [*BY, "rule"], "source_seq", "occurrence").select(*BY, "rule", "source_table", "source_seq", "occurrence")


def weather_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-range values of the cleaned weather of every airport-year."""
    return weather_range_violations(_src(spark, root).cleaned_weather())


def code_check(spark: SparkSession, root: str) -> DataFrame:
    """Airport and airline codes of processed flights and the codes of processed airport hours."""
    src = _src(spark, root)
    f = src.processed_flights()
    airport_ok = F.coalesce(F.col("Origin").rlike(r"^[A-Z]{3}\z") & F.col("Dest").rlike(r"^[A-Z]{3}\z"), F.lit(False))
    flights = f.groupBy(*BY).agg(
        F.count_if(~airport_ok).alias("bad_airport_codes"),
        F.count_if(F.col("Reporting_Airline").isNotNull()
                   & (F.col("Reporting_Airline") != F.upper(F.trim("Reporting_Airline")))).alias("unnormalised_airlines"),
        F.count_if(~F.coalesce((F.col("Origin") == F.col("airport")) | (F.col("Dest") == F.col("airport")),
                               F.lit(False))).alias("not_touching"))
    h = src.processed_hours()
    normal = F.upper(F.trim("stored_airport"))
    hours = h.groupBy(*BY).agg(
        F.count_if(F.col("stored_airport").isNull()).alias("hour_codes_missing"),
        F.count_distinct("stored_airport").alias("hour_codes_distinct"),
        F.count_if(F.col("stored_airport") != normal).alias("hour_codes_unnormalised"),
        F.count_if(normal != F.col("airport")).alias("hour_codes_foreign"))
    out = flights.join(hours, list(BY), "full")
    zero = F.lit(0).cast("long")
    return out.select(*BY, *[F.coalesce(F.col(c), zero).cast("long").alias(c) for c in (
        "bad_airport_codes", "unnormalised_airlines", "not_touching", "hour_codes_missing", "hour_codes_distinct",
        "hour_codes_unnormalised", "hour_codes_foreign")])


# ---------------------------------------------------------------- raw files

def null_only_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the raw flight and weather files with no value at all."""
    src = _src(spark, root)

    def empty(df: DataFrame, name: str, blank_is_empty: bool) -> DataFrame:
        def has_value(c):
            col = F.col(f"`{c}`")
            if blank_is_empty and dict(df.dtypes)[c] == "string":
                return F.count_if(col.isNotNull() & (F.trim(col) != ""))
            return F.count(col)
        wide = df.agg(*[has_value(c).alias(Q._safe(c)) for c in df.columns])
        rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(Q._safe(c)).alias("__n")) for c in df.columns])
        return wide.select(F.inline(rows)).where(F.col("__n") == 0).drop("__n")

    return empty(src.flight_records, "flight_records", False).unionByName(empty(src.weather_obs, "weather_obs", True))


INTEGER_TEXT = r"^[+-]?[0-9]+$"
FLOAT_TEXT = r"^[+-]?([0-9]+\.[0-9]+|\.[0-9]+)$"


def mixed_type_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw weather text columns whose non-empty values mix integers, decimals and text."""
    weather = _src(spark, root).weather_obs
    columns = [c for c, t in weather.dtypes if t == "string" and c != "source_seq"]
    measures = {}
    for c in columns:
        v = F.trim(F.col(c))
        present = F.col(c).isNotNull() & (v != "")
        measures[c] = {
            "integer": F.count_if(present & v.rlike(INTEGER_TEXT)),
            "float": F.count_if(present & v.rlike(FLOAT_TEXT)),
            "text": F.count_if(present & ~v.rlike(INTEGER_TEXT) & ~v.rlike(FLOAT_TEXT)),
        }
    wide = Q.long_counts(weather, measures, "column_name", by=[])
    long = wide.select("column_name", F.inline(F.array(*[
        F.struct(F.lit(k).alias("value_class"), F.col(k).cast("long").alias("value_count")) for k in ("integer", "float", "text")])))
    classes = long.where(F.col("value_count") > 0)
    mixed = classes.groupBy("column_name").agg(F.count("*").alias("__k")).where(F.col("__k") >= 2)
    return classes.join(mixed, "column_name", "left_semi")


# ---------------------------------------------------------------- airport hours

def hour_convention_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether report hours run 0-23 or 1-24 (0-23 wins when both fit)."""
    h = _src(spark, root).processed_hours()
    hour = F.col("Hour")
    agg = h.groupBy(*BY).agg(
        F.count_if(hour.isNull()).alias("missing"), F.min(hour).alias("min_hour"), F.max(hour).alias("max_hour"),
        F.bool_and(F.coalesce(hour.between(0, 23), F.lit(False))).alias("__z"),
        F.bool_and(F.coalesce(hour.between(1, 24), F.lit(False))).alias("__o"))
    convention = F.when(F.col("__z"), F.lit("0-23")).when(F.col("__o"), F.lit("1-24")).otherwise(F.lit("invalid or mixed"))
    return agg.select(*BY, "missing", "min_hour", "max_hour", convention.alias("convention"))


def hourly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last report hour and the observed, expected and missing hours between them."""
    h = _src(spark, root).cleaned_hours()
    agg = h.groupBy(*BY).agg(F.min("DATE").alias("first_hour"), F.max("DATE").alias("last_hour"),
                             F.count_distinct("DATE").alias("observed"))
    expected = (X.age_minutes("last_hour", "first_hour") / 60).cast("long") + 1
    return agg.select(*BY, "first_hour", "last_hour", "observed", expected.alias("expected"),
                      (expected - F.col("observed")).alias("missing"))


def missing_airport_hours(spark: SparkSession, root: str) -> DataFrame:
    """Every whole hour between an airport-year's first and last report with no report row."""
    return missing_hours(_src(spark, root).cleaned_hours(), "DATE", BY)


def source_duplicate_check(spark: SparkSession, root: str) -> DataFrame:
    """Surplus copies and key-sharing rows of processed airport hours and weather."""
    src = _src(spark, root)
    hours = src.processed_hours()
    weather = src.processed_weather()
    hour_cols = [c for c in hours.columns if c not in ("source_seq", *BY)]
    weather_cols = [c for c in weather.columns if c not in ("source_seq", *BY)]
    a = Q.duplicate_counts(hours, hour_cols, ["stored_airport", "report_date", "Hour"]).withColumn("source", F.lit("airport_hours"))
    b = Q.duplicate_counts(weather, weather_cols, ["DATE"]).withColumn("source", F.lit("weather"))
    return a.unionByName(b).select(*BY, "source", "rows", "surplus_rows", "key_shared_rows")


def source_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing counts per column of cleaned airport hours and cleaned weather."""
    src = _src(spark, root)
    hours = src.cleaned_hours()
    weather = src.cleaned_weather()
    hour_cols = [c for c in hours.columns if c not in ("source_seq", *BY, "stored_airport")]
    weather_cols = [c for c in weather.columns if c not in ("source_seq", *BY)]
    a = Q.missing_profile(hours, hour_cols).withColumn("source", F.lit("airport_hours"))
    b = Q.missing_profile(weather, weather_cols).withColumn("source", F.lit("weather"))
    return a.unionByName(b).select(*BY, "source", "column_name", "missing_count", "missing_percent")


# ---------------------------------------------------------------- weather

def empty_observation_count(spark: SparkSession, root: str) -> DataFrame:
    """Weather rows and empty observations per airport-year and report type."""
    src = _src(spark, root)
    return count_empty_observations(src.weather_obs, src.stations, src.study_runs)


def numeric_text_check(spark: SparkSession, root: str) -> DataFrame:
    """Present raw readings that do not convert to numbers, and infinite readings."""
    w = _src(spark, root).processed_weather()
    measures = {}
    for c in WEATHER_NUMERIC_FIELDS:
        v = F.trim(F.col(c))
        present = F.col(c).isNotNull() & (F.col(c) != "")
        measures[c] = {
            "non_null": F.count_if(present),
            "failed": F.count_if(present & ~v.rlike(X.DECIMAL_PATTERN)),
            "infinite": F.count_if(present & v.rlike(X.INFINITY_PATTERN)),
        }
    return Q.long_counts(w, measures, "column_name")


def weather_date_check(spark: SparkSession, root: str) -> DataFrame:
    """Unparseable weather timestamps, timestamps outside the year, first and last."""
    w = _src(spark, root).processed_weather()
    t = X.parse_timestamp("DATE")
    return w.groupBy(*BY).agg(
        F.count_if(t.isNull()).alias("bad"),
        F.count_if(t.isNotNull() & (F.year(t) != F.col("dataset_year"))).alias("outside_year"),
        F.min(t).alias("first_date"), F.max(t).alias("last_date"))


def weather_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned weather columns against the 18 expected columns."""
    return Q.schema_check(_src(spark, root).cleaned_weather(), CLEAN_WEATHER_COLUMNS)


def weather_binary_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing and non-binary values of the nine cleaned weather flags."""
    w = _src(spark, root).cleaned_weather()
    measures = {f: {"missing": F.count_if(F.col(f).isNull()),
                    "not_binary": F.count_if(~F.coalesce(F.col(f).isin(0, 1), F.lit(False)))}
                for f in (*WEATHER_FLAGS, "PrecipOccurred")}
    return Q.long_counts(w, measures, "flag")


def engineered_weather_check(spark: SparkSession, root: str) -> DataFrame:
    """Precipitation-flag consistency and wind-vector length against speed."""
    w = _src(spark, root).cleaned_weather()
    expected = X.precip_occurred("HourlyPrecipitation", "Rain", "Snow", "Drizzle")
    length = F.sqrt(F.col("WindX") ** 2 + F.col("WindY") ** 2)
    known = F.col("WindX").isNotNull() & F.col("WindY").isNotNull() & F.col("HourlyWindSpeed").isNotNull()
    diff = F.when(known, F.abs(length - F.col("HourlyWindSpeed")))
    return w.groupBy(*BY).agg(
        F.count_if(~F.col("PrecipOccurred").eqNullSafe(expected)).alias("precip_mismatch"),
        F.count_if(diff > 0.001).alias("vector_mismatch"),
        F.max(diff).alias("max_vector_difference"))


def reporting_intervals(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` commonest gaps between consecutive distinct weather timestamps."""
    from pyspark.sql import Window
    gaps = consecutive_gaps(_src(spark, root).cleaned_weather(), "DATE", BY)
    counts = gaps.groupBy(*BY, "gap_minutes").agg(F.count("*").alias("occurrences"))
    w = Window.partitionBy(*BY).orderBy(F.col("occurrences").desc(), F.col("gap_minutes").asc())
    return counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n).drop("__r")


# ---------------------------------------------------------------- merge

def merge_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Merge-input validation: NULL times and repeated airport-hour keys fail the merge;
    repeated weather times are only reported."""
    src = _src(spark, root)
    return merge_key_report(src.cleaned_flights(), src.cleaned_hours(), src.cleaned_weather(), src.study_runs)


def merge_key_report(cleaned_flights: DataFrame, hours: DataFrame, weather: DataFrame, study_runs: DataFrame) -> DataFrame:
    """The merge-key validation over given cleaned stages (for example, stages read back from storage)."""
    study = study_airport_years(study_runs)
    flights = cleaned_flights.groupBy(*BY).agg(F.count_if(F.col("DATE").isNull()).alias("null_flight_dates"))
    hour_nulls = hours.groupBy(*BY).agg(F.count_if(F.col("DATE").isNull()).alias("null_hour_dates"))
    hour_keys = (hours.groupBy(*BY, "stored_airport", "DATE").agg(F.count("*").alias("__n"))
                 .groupBy(*BY).agg(F.sum(F.when(F.col("__n") > 1, F.col("__n")).otherwise(F.lit(0))).alias("repeated_hour_keys")))
    weather_nulls = weather.groupBy(*BY).agg(F.count_if(F.col("DATE").isNull()).alias("null_weather_dates"))
    weather_keys = (weather.groupBy(*BY, "DATE").agg(F.count("*").alias("__n"))
                    .groupBy(*BY).agg(F.sum(F.when(F.col("__n") > 1, F.col("__n")).otherwise(F.lit(0))).alias("repeated_weather_times")))
    out = study
    for part in (flights, hour_nulls, weather_nulls, hour_keys, weather_keys):
        out = out.join(part, list(BY), "left")
    names = ["null_flight_dates", "null_hour_dates", "null_weather_dates", "repeated_hour_keys", "repeated_weather_times"]
    out = out.select(*BY, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names])
    passes = (F.col("null_flight_dates") + F.col("null_hour_dates") + F.col("null_weather_dates")
              + F.col("repeated_hour_keys")) == 0
    return out.withColumn("passes", passes)


def merge_audit(spark: SparkSession, root: str, tolerance_minutes: float = 90.0) -> DataFrame:
    """Post-conditions of the departure merge per airport-year."""
    src = report_sources(spark, root)
    return merge_audit_report(src.cleaned_flights(), src.merged(), tolerance_minutes)


def merge_audit_report(cleaned_flights: DataFrame, merged: DataFrame, tolerance_minutes: float = 90.0) -> DataFrame:
    """The merge post-conditions over given cleaned flights and merged departures."""
    departures = cleaned_flights.where(F.col("Origin") == F.col("airport")).groupBy(*BY).agg(
        F.count("*").alias("departures_in"))
    # Counted per flight key first, so that the merge runs once for both the totals and the repeats.
    checks = {
        "merged_out": F.lit(True),
        "aspm_missing": F.col("ASPM_DATE").isNull(),
        "aspm_wrong_hour": F.col("ASPM_DATE").isNotNull() & (F.col("ASPM_DATE") != F.col("ASPM_LOOKUP_DATE")),
        "noaa_missing": F.col("NOAA_DATE").isNull(),
        "noaa_future": F.col("NOAA_DATE") > F.col("DATE"),
        "noaa_stale": F.col("NOAA_AGE_MINUTES") > tolerance_minutes,
    }
    keys = merged.groupBy(*BY, *FLIGHT_KEY).agg(*[F.count_if(check).alias(name) for name, check in checks.items()])
    repeated = F.when(F.col("merged_out") > 1, F.col("merged_out")).otherwise(F.lit(0))
    audit = keys.groupBy(*BY).agg(F.sum(repeated).alias("repeated_flight_keys"), *[F.sum(name).alias(name) for name in checks])
    out = departures.join(audit, list(BY), "full")
    zero = F.lit(0).cast("long")
    cols = {c: F.coalesce(F.col(c), zero).cast("long") for c in (
        "departures_in", "merged_out", "aspm_missing", "aspm_wrong_hour", "noaa_missing", "noaa_future", "noaa_stale",
        "repeated_flight_keys")}
    out = out.select(*BY, *[v.alias(k) for k, v in cols.items()])
    return out.select(*BY, "departures_in", "merged_out", (F.col("merged_out") - F.col("departures_in")).alias("row_difference"),
                      "aspm_missing", "aspm_wrong_hour", "noaa_missing", "noaa_future", "noaa_stale", "repeated_flight_keys")


def row_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each cleaned source arrives in time order, taken in source order."""
    src = _src(spark, root)
    flights = order_violations(src.cleaned_flights(), [F.col("DATE")], "source_seq", BY, null_fails=True)
    hours = order_violations(src.cleaned_hours(), [F.col("stored_airport"), F.col("DATE")], "source_seq", BY,
                             null_fails=False)
    weather = order_violations(src.cleaned_weather(), [F.col("DATE")], "source_seq", BY, null_fails=True)
    parts = [flights.withColumn("source", F.lit("flights")), hours.withColumn("source", F.lit("airport_hours")),
             weather.withColumn("source", F.lit("weather"))]
    return union_by_name(*parts).select("source", *BY, "in_order", "out_of_order_rows")


# What a refresh of the stages runs for each source.
FLIGHT_AUDITS = (flight_schema_check, missing_value_profile, flight_duplicate_check, repeated_flight_keys,
                 calendar_check, clock_check, delay_label_check, flight_date_check)
HOUR_AUDITS = (hour_convention_check, hourly_coverage, missing_airport_hours)
WEATHER_AUDITS = (numeric_text_check, weather_date_check, weather_schema_check, weather_binary_check,
                  engineered_weather_check, weather_range_check)
SHARED_AUDITS = (range_check, code_check, source_duplicate_check, source_missing_profile)
