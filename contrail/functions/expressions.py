"""Column expressions for typing, decoding and labelling flight, airport and weather fields.

Every function returns a Spark ``Column`` built from JVM-side SQL functions, so the
expressions stay inside whole-stage code generation. Raw feeds arrive as text; each
coercion here has an explicit rule for what becomes NULL instead of raising, because
Spark runs with ANSI mode on and a bad reading must never abort a job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits, or a leading point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A whole number short enough for an int.
SHORT_WHOLE_PATTERN = r"^[+-]?[0-9]{1,9}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Trace-precipitation tokens of the weather feed and the amount they stand for.
TRACE_TOKENS = ("T", "0.00T")
TRACE_AMOUNT = 0.001

# Present-weather codes matched as whole words, in output column order.
WEATHER_WORD_CODES = {
    "Rain": "RA",
    "Drizzle": "DZ",
    "Snow": "SN",
    "Fog": "FG",
    "Mist": "BR",
    "Thunderstorm": "TS",
}
# Freezing precipitation is matched anywhere in the text, not as a word.
FREEZING_CODE = "FZ"
WEATHER_FLAGS = ("Rain", "Drizzle", "Snow", "Fog", "Mist", "Thunderstorm", "FreezingPrecip", "Showers")

# Time-of-day bands by scheduled departure hour (upper hour included).
TIME_OF_DAY_BANDS = (("Overnight", 4), ("Morning", 11), ("Afternoon", 16), ("Evening", 20), ("Late night", 23))
# Visibility bands in miles (lower bound included).
VISIBILITY_BANDS = (("Very low (<2)", None), ("Low (2–5)", 2.0), ("Moderate (5–8)", 5.0), ("Good (8+)", 8.0))
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
# Delay-label text for the 0/1 targets.
DELAY_LABELS = {0.0: "On time", 1.0: "Delayed 15+ min"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: str | Column) -> Column:
    """Remove white space of any kind from both ends."""
    return F.btrim(_col(c), F.lit(" \t\n\r\x0b\x0c"))


def reads_as(text: Column, pattern: str) -> Column:
    """Whether text fits a ``^...$`` pattern, white space at its ends aside.

    Casts skip that space themselves, so a value needs no trimmed copy of its text.
    """
    edge = r"[ \t\n\r\x0b\x0c]*"
    return text.rlike(rf"^{edge}(?:{pattern[1:-1]}){edge}\z")


def normalize_code(c: str | Column) -> Column:
    """Airport or carrier code with edge white space removed and letters upper-cased."""
    return F.upper(strip_edges(c))


def coerce_numeric(c: str | Column) -> Column:
    """Text to double when it is a plain decimal number after trimming; anything else is NULL."""
    text = _col(c).cast("string")
    return F.when(reads_as(text, DECIMAL_PATTERN), text.try_cast("double"))


def coerce_whole(c: str | Column) -> Column:
    """Text to int when it reads as a whole number (``'0530'`` gives 530, ``'930.5'`` NULL)."""
    text, value = _col(c).cast("string"), coerce_numeric(c)
    return (F.when(reads_as(text, SHORT_WHOLE_PATTERN), text.try_cast("int"))
            .when(value == F.floor(value), value.try_cast("int")))


def parse_date(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text to a date; malformed or impossible dates become NULL."""
    text = _col(c).cast("string")
    return F.when(reads_as(text, DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(c: str | Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` text to a naive timestamp; anything else becomes NULL."""
    text = strip_edges(_col(c).cast("string"))
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.try_to_timestamp(F.regexp_replace(text, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"),
    )


def midnight(date_col: str | Column) -> Column:
    """A date as a naive timestamp at 00:00."""
    return _col(date_col).cast("timestamp_ntz")


def hhmm_to_timestamp(date_col: str | Column, hhmm_col: str | Column) -> Column:
    """Date plus an HHMM clock: ``(c div 100)`` hours and ``(c % 100)`` minutes.

    2400 is midnight of the next day and 1260 is 13:00 the same day. A NULL clock or
    date gives NULL.
    """
    clock = _col(hhmm_col)
    minutes = F.floor(clock / 100) * 60 + F.pmod(clock, F.lit(100))
    return F.timestamp_add("MINUTE", minutes, midnight(date_col))


def date_hour_to_timestamp(date_col: str | Column, hour_col: str | Column, convention: str = "0-23") -> Column:
    """Report date plus an hour of day; under the 1-24 convention the hour is shifted back by one."""
    hour = _col(hour_col) if convention == "0-23" else _col(hour_col) - 1
    return F.timestamp_add("HOUR", hour, midnight(date_col))


def previous_hour(ts_col: str | Column) -> Column:
    """Floor to the hour and step back one hour: 14:35 gives 13:00.

    Built from the date and the hour number rather than ``date_trunc``, which converts a
    naive timestamp through the session zone.
    """
    ts = _col(ts_col)
    return F.timestamp_add("HOUR", F.hour(ts) - 1, midnight(F.to_date(ts)))


def age_minutes(later_col: str | Column, earlier_col: str | Column) -> Column:
    """Fractional minutes from ``earlier`` to ``later``; NULL when either is NULL."""
    later, earlier = _col(later_col), _col(earlier_col)
    seconds = (later - earlier).cast("interval second").cast("decimal(20,6)")
    return (seconds / 60).cast("double")


def trace_precipitation(c: str | Column) -> Column:
    """Precipitation text to a number: the trace tokens become 0.001, the rest goes through coercion."""
    return F.when(_col(c).isin(*TRACE_TOKENS), F.lit(TRACE_AMOUNT)).otherwise(coerce_numeric(c))


def weather_flag_columns(text_col: str | Column) -> dict[str, Column]:
    """0/1 present-weather flags from upper-cased text, NULL text read as empty."""
    text = F.upper(F.coalesce(_col(text_col), F.lit("")))
    flags = {name: text.rlike(rf"\b{code}\b").cast("int") for name, code in WEATHER_WORD_CODES.items()}
    flags["FreezingPrecip"] = text.contains(FREEZING_CODE).cast("int")
    flags["Showers"] = text.rlike(r"\bSH\b").cast("int")
    return {name: flags[name] for name in WEATHER_FLAGS}


def precip_occurred(amount: str | Column, rain: str | Column, snow: str | Column, drizzle: str | Column) -> Column:
    """1 when the amount is positive (NULL as 0) or rain, snow or drizzle is reported."""
    wet = (F.coalesce(_col(amount), F.lit(0.0)) > 0) | (_col(rain) == 1) | (_col(snow) == 1) | (_col(drizzle) == 1)
    return F.coalesce(wet, F.lit(False)).cast("int")


def fill_dry_precipitation(amount: str | Column, occurred: str | Column) -> Column:
    """A missing amount becomes 0 only when no precipitation occurred; otherwise it stays NULL."""
    return F.when(_col(amount).isNull() & (_col(occurred) == 0), F.lit(0.0)).otherwise(_col(amount))


def month_name(month_col: str | Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(month_col))


def day_name(ts_col: str | Column) -> Column:
    """``Mon`` .. ``Sun`` of a timestamp or date."""
    return F.date_format(_col(ts_col), "EEE")


def time_of_day(hour_col: str | Column) -> Column:
    """Right-closed hour bands; NULL stays NULL."""
    hour = _col(hour_col)
    expr = None
    low = -1
    for label, top in TIME_OF_DAY_BANDS:
        cond = (hour > low) & (hour <= top)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        low = top
    return expr


def visibility_category(vis_col: str | Column) -> Column:
    """Left-closed visibility bands at 2, 5 and 8 miles; NULL stays NULL."""
    vis = _col(vis_col)
    return (
        F.when(vis < 2, F.lit(VISIBILITY_BANDS[0][0]))
        .when(vis < 5, F.lit(VISIBILITY_BANDS[1][0]))
        .when(vis < 8, F.lit(VISIBILITY_BANDS[2][0]))
        .when(vis >= 8, F.lit(VISIBILITY_BANDS[3][0]))
    )


def label_values(c: str | Column, mapping: Mapping[float, str] = DELAY_LABELS) -> Column:
    """Code to label through a literal map; unmapped codes and NULL give NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(float(key)), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c).cast("double"))


def weather_condition_count(flags: Sequence[str] = WEATHER_FLAGS) -> Column:
    """Number of weather flags set, NULL flags counted as 0."""
    total = F.lit(0)
    for flag in flags:
        total = total + F.coalesce(F.col(flag), F.lit(0))
    return total.cast("int")


def hhmm_invalid(value: Column) -> Column:
    """A whole HHMM value that is negative, or not 2400 and above 2359 or with minutes of 60+."""
    return (value < 0) | ((value != 2400) & ((value > 2359) | (F.pmod(value, F.lit(100)) >= 60)))
