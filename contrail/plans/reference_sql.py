"""Reference SQL (DuckDB dialect) for the preparation, merge and many reports.

Each statement reads the raw tables registered as views under their own names
(``flight_records``, ``airport_hours``, ``weather_obs``, ``stations``, ``study_runs``) and
restates a query's rules independently of the Spark plan: different join algorithms (an
``ASOF`` join for the weather lookup), different window formulations for interpolation and
plain grouped aggregates. Tests run both and compare the results.

``PIPELINE`` defines the stages as common table expressions; each query adds its final
``SELECT``.
"""

from __future__ import annotations

PROCESSED_FLIGHT_COLUMNS = (
    "Year, Quarter, Month, DayofMonth, DayOfWeek, FlightDate, Reporting_Airline, Tail_Number, "
    "Flight_Number_Reporting_Airline, Origin, OriginState, Dest, DestState, CRSDepTime, DepTime, DepDelay, "
    "DepDelayMinutes, DepDel15, DepartureDelayGroups, TaxiOut, WheelsOff, CRSArrTime, ArrDel15, ArrivalDelayGroups, "
    "CRSElapsedTime, Distance, DistanceGroup"
)

WEATHER_FIELDS = ("HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyPrecipitation",
                  "HourlyPresentWeatherType", "HourlyRelativeHumidity", "HourlyVisibility", "HourlyWindDirection",
                  "HourlyWindSpeed")
FILLED = ("HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyPrecipitation", "HourlyRelativeHumidity",
          "HourlyVisibility", "HourlyWindSpeed", "dir_x", "dir_y")
FLAGS = ("Rain", "Drizzle", "Snow", "Fog", "Mist", "Thunderstorm", "FreezingPrecip", "Showers")


def _num(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN CAST(trim({x}) AS DOUBLE) END)")


def _whole(x: str) -> str:
    n = _num(x)
    return f"(CASE WHEN {n} = floor({n}) THEN CAST({n} AS INTEGER) END)"


def _date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim({x}) AS DATE) END)"


def _ts(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_STRPTIME(trim({x}), '%Y-%m-%dT%H:%M:%S') END)")


def _minutes(later: str, earlier: str) -> str:
    return f"(date_diff('microsecond', {earlier}, {later}) / 60000000.0)"


def _interpolate(c: str) -> str:
    part = "PARTITION BY airport, dataset_year ORDER BY pos"
    prev_v = f"last_value({c} IGNORE NULLS) OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    next_v = f"first_value({c} IGNORE NULLS) OVER ({part} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    prev_p = f"max(CASE WHEN {c} IS NOT NULL THEN pos END) OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    next_p = f"min(CASE WHEN {c} IS NOT NULL THEN pos END) OVER ({part} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return (f"coalesce({c}, CASE WHEN {prev_v} IS NULL THEN {next_v} WHEN {next_v} IS NULL THEN {prev_v} "
            f"ELSE {prev_v} + ({next_v} - {prev_v}) * (pos - {prev_p}) / ({next_p} - {prev_p}) END) AS {c}")


_EMPTY = " AND ".join(f"({f} IS NULL OR trim({f}) = '')" for f in WEATHER_FIELDS)
_FLAG_SQL = ",\n        ".join(
    [f"CAST(regexp_matches(upper(coalesce(HourlyPresentWeatherType, '')), '\\b{code}\\b') AS INTEGER) AS {name}"
     for name, code in (("Rain", "RA"), ("Drizzle", "DZ"), ("Snow", "SN"), ("Fog", "FG"), ("Mist", "BR"),
                        ("Thunderstorm", "TS"))]
    + ["CAST(contains(upper(coalesce(HourlyPresentWeatherType, '')), 'FZ') AS INTEGER) AS FreezingPrecip",
       "CAST(regexp_matches(upper(coalesce(HourlyPresentWeatherType, '')), '\\bSH\\b') AS INTEGER) AS Showers"])
_CLEAN_WEATHER_COLS = ("DATE, HourlyDewPointTemperature, HourlyDryBulbTemperature, HourlyPrecipitation, "
                       "HourlyRelativeHumidity, HourlyVisibility, HourlyWindSpeed, " + ", ".join(FLAGS)
                       + ", PrecipOccurred, WindX, WindY")
_NOAA_COLS = ", ".join(f"w.{c}" for c in _CLEAN_WEATHER_COLS.split(", ")[1:])

PIPELINE = f"""
WITH study AS (
    SELECT DISTINCT upper(trim(airport)) AS airport, CAST(dataset_year AS INTEGER) AS dataset_year
    FROM study_runs WHERE airport IS NOT NULL AND dataset_year IS NOT NULL
),
extract AS (
    SELECT f.source_seq, s.airport, s.dataset_year, f.* EXCLUDE (source_seq)
    FROM flight_records f JOIN study s ON f.Year = s.dataset_year AND (f.Origin = s.airport OR f.Dest = s.airport)
),
processed_flights AS (
    SELECT source_seq, airport, dataset_year, {PROCESSED_FLIGHT_COLUMNS}
    FROM extract
    WHERE NOT (Cancelled IS NOT DISTINCT FROM 1) AND NOT (Diverted IS NOT DISTINCT FROM 1)
),
typed_flights AS (
    SELECT * REPLACE ({_date('FlightDate')} AS FlightDate, {_whole('CRSDepTime')} AS CRSDepTime,
                      {_whole('DepTime')} AS DepTime, {_whole('WheelsOff')} AS WheelsOff,
                      {_whole('CRSArrTime')} AS CRSArrTime)
    FROM processed_flights
),
clean_flights AS (
    SELECT *, CAST(FlightDate AS TIMESTAMP)
              + CAST(floor(CRSDepTime / 100) * 60 + (CRSDepTime % 100) AS INTEGER) * INTERVAL 1 MINUTE AS DATE
    FROM typed_flights WHERE FlightDate IS NOT NULL AND CRSDepTime IS NOT NULL
),
processed_hours AS (
    SELECT source_seq, upper(trim(airport)) AS airport, CAST(year(report_date) AS INTEGER) AS dataset_year,
           airport AS stored_airport, report_date, Hour, Scheduled_Departures, Scheduled_Arrivals,
           Average_Taxi_Out_Time, Average_Taxi_Out_Delay, Average_Airborne_Delay, Average_Taxi_In_Delay
    FROM airport_hours h
    WHERE EXISTS (SELECT 1 FROM study s WHERE s.airport = upper(trim(h.airport)) AND s.dataset_year = year(h.report_date))
),
clean_hours AS (
    SELECT source_seq, airport, dataset_year, stored_airport, report_date, Hour,
           CAST(report_date AS TIMESTAMP) + Hour * INTERVAL 1 HOUR AS DATE,
           Scheduled_Departures, Scheduled_Arrivals, Average_Taxi_Out_Time, Average_Taxi_Out_Delay,
           Average_Airborne_Delay, Average_Taxi_In_Delay
    FROM processed_hours WHERE Hour IS NOT NULL
),
attached_weather AS (
    SELECT w.*, upper(trim(st.airport)) AS airport, TRY_CAST(substr(w.DATE, 1, 4) AS INTEGER) AS dataset_year
    FROM weather_obs w JOIN stations st ON w.STATION = st.station_id
),
study_weather AS (
    SELECT a.* FROM attached_weather a
    WHERE EXISTS (SELECT 1 FROM study s WHERE s.airport = a.airport AND s.dataset_year = a.dataset_year)
),
processed_weather AS (
    SELECT source_seq, airport, dataset_year, DATE, {', '.join(WEATHER_FIELDS)}
    FROM study_weather WHERE NOT ({_EMPTY})
),
decoded_weather AS (
    SELECT source_seq, airport, dataset_year, DATE,
        {_num('HourlyDewPointTemperature')} AS HourlyDewPointTemperature,
        {_num('HourlyDryBulbTemperature')} AS HourlyDryBulbTemperature,
        CASE WHEN HourlyPrecipitation IN ('T', '0.00T') THEN 0.001 ELSE {_num('HourlyPrecipitation')} END AS raw_precip,
        {_num('HourlyRelativeHumidity')} AS HourlyRelativeHumidity,
        {_num('HourlyVisibility')} AS HourlyVisibility,
        {_num('HourlyWindSpeed')} AS HourlyWindSpeed,
        -sin(radians({_num('HourlyWindDirection')})) AS dir_x,
        -cos(radians({_num('HourlyWindDirection')})) AS dir_y,
        {_FLAG_SQL}
    FROM processed_weather
),
flagged_weather AS (
    SELECT *, CAST(coalesce(coalesce(raw_precip, 0) > 0 OR Rain = 1 OR Snow = 1 OR Drizzle = 1, false) AS INTEGER)
              AS PrecipOccurred,
           row_number() OVER (PARTITION BY airport, dataset_year ORDER BY source_seq) AS pos
    FROM decoded_weather
),
dried_weather AS (
    SELECT * EXCLUDE (raw_precip),
           CASE WHEN raw_precip IS NULL AND PrecipOccurred = 0 THEN 0.0 ELSE raw_precip END AS HourlyPrecipitation
    FROM flagged_weather
),
filled_weather AS (
    SELECT source_seq, airport, dataset_year, DATE, {', '.join(FLAGS)}, PrecipOccurred,
        {', '.join(_interpolate(c) for c in FILLED)}
    FROM dried_weather
),
clean_weather AS (
    SELECT source_seq, airport, dataset_year, {_ts('DATE')} AS DATE,
        HourlyDewPointTemperature, HourlyDryBulbTemperature, HourlyPrecipitation, HourlyRelativeHumidity,
        HourlyVisibility, HourlyWindSpeed, {', '.join(FLAGS)}, PrecipOccurred,
        CASE WHEN sqrt(dir_x * dir_x + dir_y * dir_y) >= 1e-12
             THEN HourlyWindSpeed * dir_x / sqrt(dir_x * dir_x + dir_y * dir_y) END AS WindX,
        CASE WHEN sqrt(dir_x * dir_x + dir_y * dir_y) >= 1e-12
             THEN HourlyWindSpeed * dir_y / sqrt(dir_x * dir_x + dir_y * dir_y) END AS WindY
    FROM filled_weather
),
departures AS (
    SELECT *, date_trunc('hour', DATE) - INTERVAL 1 HOUR AS ASPM_LOOKUP_DATE
    FROM clean_flights WHERE Origin = airport
),
with_hours AS (
    SELECT d.*, h.airport AS ASPM_Airport, h.report_date AS ASPM_ReportDate, h.Hour AS ASPM_Hour,
           h.Scheduled_Departures AS ASPM_Scheduled_Departures, h.Scheduled_Arrivals AS ASPM_Scheduled_Arrivals,
           h.Average_Taxi_Out_Time AS ASPM_Average_Taxi_Out_Time, h.Average_Taxi_Out_Delay AS ASPM_Average_Taxi_Out_Delay,
           h.Average_Airborne_Delay AS ASPM_Average_Airborne_Delay, h.Average_Taxi_In_Delay AS ASPM_Average_Taxi_In_Delay,
           h.DATE AS ASPM_DATE, {_minutes('d.DATE', 'h.DATE')} AS ASPM_AGE_MINUTES
    FROM departures d LEFT JOIN clean_hours h
      ON d.airport = h.airport AND d.dataset_year = h.dataset_year AND d.ASPM_LOOKUP_DATE = h.DATE
),
latest_weather AS (
    SELECT * FROM clean_weather WHERE DATE IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport, dataset_year, DATE ORDER BY source_seq DESC) = 1
),
asof_match AS (
    SELECT d.source_seq, d.airport, d.dataset_year, w.DATE AS match_date
    FROM with_hours d ASOF LEFT JOIN latest_weather w
      ON d.airport = w.airport AND d.dataset_year = w.dataset_year AND d.DATE >= w.DATE
),
merged AS (
    SELECT d.*, w.DATE AS NOAA_DATE, {_NOAA_COLS}, {_minutes('d.DATE', 'w.DATE')} AS NOAA_AGE_MINUTES
    FROM with_hours d
    JOIN asof_match m ON d.source_seq = m.source_seq AND d.airport = m.airport AND d.dataset_year = m.dataset_year
    LEFT JOIN latest_weather w
      ON w.airport = d.airport AND w.dataset_year = d.dataset_year
     AND w.DATE = CASE WHEN {_minutes('d.DATE', 'm.match_date')} <= 90 THEN m.match_date END
),
analysis_view AS (
    SELECT *,
        hour(DATE) AS ScheduledDepartureHour, month(DATE) AS ScheduledDepartureMonth,
        strftime(DATE, '%b') AS MonthName, strftime(DATE, '%a') AS DayName,
        CASE WHEN hour(DATE) <= 4 THEN 'Overnight' WHEN hour(DATE) <= 11 THEN 'Morning'
             WHEN hour(DATE) <= 16 THEN 'Afternoon' WHEN hour(DATE) <= 20 THEN 'Evening' ELSE 'Late night' END AS TimeOfDay,
        ASPM_Scheduled_Departures + ASPM_Scheduled_Arrivals AS ASPM_Total_Scheduled_Traffic,
        {' + '.join(f'coalesce({f}, 0)' for f in FLAGS)} AS WeatherConditionCount,
        CAST(({' + '.join(f'coalesce({f}, 0)' for f in FLAGS)}) > 0 AS INTEGER) AS AdverseWeather,
        CASE WHEN HourlyVisibility < 2 THEN 'Very low (<2)' WHEN HourlyVisibility < 5 THEN 'Low (2–5)'
             WHEN HourlyVisibility < 8 THEN 'Moderate (5–8)' WHEN HourlyVisibility >= 8 THEN 'Good (8+)' END
             AS VisibilityCategory,
        CASE DepDel15 WHEN 0 THEN 'On time' WHEN 1 THEN 'Delayed 15+ min' END AS DepDel15_Label,
        CASE ArrDel15 WHEN 0 THEN 'On time' WHEN 1 THEN 'Delayed 15+ min' END AS ArrDel15_Label
    FROM merged
)
"""

_PCTS = "100 * avg(DepDel15) AS dep_delay_pct, 100 * avg(ArrDel15) AS arr_delay_pct"

FINAL = {
    "extract_study_flights": "SELECT * FROM extract",
    "process_flights": "SELECT * FROM processed_flights",
    "clean_flights": "SELECT * FROM clean_flights",
    "process_airport_hours": "SELECT * FROM processed_hours",
    "clean_airport_hours": "SELECT * FROM clean_hours",
    "process_weather": "SELECT * FROM processed_weather",
    "clean_weather": f"SELECT source_seq, airport, dataset_year, {_CLEAN_WEATHER_COLS} FROM clean_weather",
    "adverse_weather_delay_rate": """
        SELECT airport, dataset_year, AdverseWeather, count(*) AS flights,
               avg(DepDel15) AS dep_delay_rate, avg(ArrDel15) AS arr_delay_rate
        FROM analysis_view GROUP BY ALL""",
    "delay_rate_by_month": f"""
        SELECT airport, dataset_year, Month,
               ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][Month] AS MonthName, {_PCTS}
        FROM analysis_view WHERE Month IS NOT NULL GROUP BY airport, dataset_year, Month""",
    "delay_rate_by_hour": f"""
        SELECT airport, dataset_year, CAST(ScheduledDepartureHour AS INTEGER) AS ScheduledDepartureHour, {_PCTS}
        FROM analysis_view GROUP BY ALL""",
    "delay_rate_by_distance_group": f"""
        SELECT airport, dataset_year, DistanceGroup, count(*) AS flights, {_PCTS}
        FROM analysis_view WHERE DistanceGroup IS NOT NULL GROUP BY ALL""",
    "delay_rate_by_weekday": f"""
        SELECT g.airport, g.dataset_year, d.DayName, CAST(d.day_order AS INTEGER) AS day_order,
               r.dep_delay_pct, r.arr_delay_pct
        FROM (SELECT DISTINCT airport, dataset_year FROM analysis_view) g
        CROSS JOIN (SELECT unnest(['Mon','Tue','Wed','Thu','Fri','Sat','Sun']) AS DayName,
                           unnest(range(1, 8)) AS day_order) d
        LEFT JOIN (SELECT airport, dataset_year, DayName, {_PCTS} FROM analysis_view GROUP BY ALL) r
          ON r.airport = g.airport AND r.dataset_year = g.dataset_year AND r.DayName = d.DayName""",
    "delay_rate_by_time_of_day": f"""
        SELECT g.airport, g.dataset_year, d.TimeOfDay, CAST(d.band_order AS INTEGER) AS band_order,
               r.dep_delay_pct, r.arr_delay_pct
        FROM (SELECT DISTINCT airport, dataset_year FROM analysis_view) g
        CROSS JOIN (SELECT unnest(['Overnight','Morning','Afternoon','Evening','Late night']) AS TimeOfDay,
                           unnest(range(1, 6)) AS band_order) d
        LEFT JOIN (SELECT airport, dataset_year, TimeOfDay, {_PCTS} FROM analysis_view GROUP BY ALL) r
          ON r.airport = g.airport AND r.dataset_year = g.dataset_year AND r.TimeOfDay = d.TimeOfDay""",
    "delay_rate_by_visibility": f"""
        SELECT g.airport, g.dataset_year, d.VisibilityCategory, CAST(d.band_order AS INTEGER) AS band_order,
               coalesce(r.flights, 0) AS flights, r.dep_delay_pct, r.arr_delay_pct
        FROM (SELECT DISTINCT airport, dataset_year FROM analysis_view) g
        CROSS JOIN (SELECT unnest(['Very low (<2)','Low (2–5)','Moderate (5–8)','Good (8+)']) AS VisibilityCategory,
                           unnest(range(1, 5)) AS band_order) d
        LEFT JOIN (SELECT airport, dataset_year, VisibilityCategory, count(*) AS flights, {_PCTS}
                   FROM analysis_view WHERE VisibilityCategory IS NOT NULL GROUP BY ALL) r
          ON r.airport = g.airport AND r.dataset_year = g.dataset_year AND r.VisibilityCategory = d.VisibilityCategory""",
    "busiest_airline_rates": f"""
        SELECT airport, dataset_year, Reporting_Airline, CAST(volume_rank AS INTEGER) AS volume_rank, flights,
               dep_delay_pct, arr_delay_pct
        FROM (SELECT airport, dataset_year, Reporting_Airline, count(*) AS flights, {_PCTS},
                     row_number() OVER (PARTITION BY airport, dataset_year ORDER BY count(*) DESC, Reporting_Airline)
                     AS volume_rank
              FROM analysis_view WHERE Reporting_Airline IS NOT NULL GROUP BY airport, dataset_year, Reporting_Airline)
        WHERE volume_rank <= 15""",
    "busiest_destination_rates": f"""
        SELECT airport, dataset_year, Dest, CAST(volume_rank AS INTEGER) AS volume_rank, flights,
               dep_delay_pct, arr_delay_pct
        FROM (SELECT airport, dataset_year, Dest, count(*) AS flights, {_PCTS},
                     row_number() OVER (PARTITION BY airport, dataset_year ORDER BY count(*) DESC, Dest) AS volume_rank
              FROM analysis_view WHERE Dest IS NOT NULL GROUP BY airport, dataset_year, Dest)
        WHERE volume_rank <= 15""",
    "top_airline_departures": """
        SELECT v.source_seq, v.airport, v.dataset_year, v.Reporting_Airline FROM analysis_view v
        JOIN (SELECT airport, dataset_year, Reporting_Airline FROM (
                SELECT airport, dataset_year, Reporting_Airline,
                       row_number() OVER (PARTITION BY airport, dataset_year ORDER BY count(*) DESC, Reporting_Airline) AS r
                FROM analysis_view WHERE Reporting_Airline IS NOT NULL GROUP BY airport, dataset_year, Reporting_Airline)
              WHERE r <= 15) t
          USING (airport, dataset_year, Reporting_Airline)""",
    "target_balance": """
        SELECT airport, dataset_year, target, status, count(*) AS flights,
               100.0 * count(*) / any_value(n) AS pct
        FROM (SELECT airport, dataset_year, t.target,
                     CASE WHEN t.v IS NULL THEN 'Missing' WHEN t.v = 0 THEN 'On time'
                          WHEN t.v = 1 THEN 'Delayed 15+ min' ELSE 'Other' END AS status,
                     count(*) OVER (PARTITION BY airport, dataset_year, t.target) AS n
              FROM analysis_view,
                   LATERAL (SELECT unnest(['DepDel15', 'ArrDel15']) AS target, unnest([DepDel15, ArrDel15]) AS v) t)
        GROUP BY airport, dataset_year, target, status""",
    "delay_group_counts": """
        SELECT airport, dataset_year, DepartureDelayGroups, count(*) AS flights FROM analysis_view GROUP BY ALL""",
    "outcome_crosstab": """
        SELECT g.airport, g.dataset_year, d.a AS DepDel15_Label, d.b AS ArrDel15_Label,
               CASE WHEN t.total > 0 THEN 100.0 * coalesce(c.n, 0) / t.total END AS pct
        FROM (SELECT DISTINCT airport, dataset_year FROM analysis_view) g
        CROSS JOIN (SELECT * FROM (VALUES ('On time', 'On time'), ('On time', 'Delayed 15+ min'),
                                          ('Delayed 15+ min', 'On time'), ('Delayed 15+ min', 'Delayed 15+ min')) v(a, b)) d
        LEFT JOIN (SELECT airport, dataset_year, DepDel15_Label, ArrDel15_Label, count(*) AS n FROM analysis_view
                   WHERE DepDel15_Label IS NOT NULL AND ArrDel15_Label IS NOT NULL GROUP BY ALL) c
          ON c.airport = g.airport AND c.dataset_year = g.dataset_year AND c.DepDel15_Label = d.a AND c.ArrDel15_Label = d.b
        LEFT JOIN (SELECT airport, dataset_year, count(*) AS total FROM analysis_view
                   WHERE DepDel15_Label IS NOT NULL AND ArrDel15_Label IS NOT NULL GROUP BY ALL) t
          ON t.airport = g.airport AND t.dataset_year = g.dataset_year""",
    "airport_year_rate_curves": f"""
        SELECT airport, dataset_year, 'month' AS curve, CAST(Month AS INTEGER) AS x, {_PCTS}
        FROM analysis_view WHERE Month IS NOT NULL GROUP BY airport, dataset_year, Month
        UNION ALL
        SELECT airport, dataset_year, 'hour' AS curve, CAST(ScheduledDepartureHour AS INTEGER) AS x, {_PCTS}
        FROM analysis_view GROUP BY airport, dataset_year, ScheduledDepartureHour""",
    "dataset_overview": """
        SELECT airport, dataset_year, count(*) AS flights, min(DATE) AS first_departure, max(DATE) AS last_departure,
               count(DISTINCT Reporting_Airline) AS airlines, count(DISTINCT Dest) AS destinations
        FROM merged GROUP BY ALL""",
    "source_age_summary": """
        SELECT airport, dataset_year, age_column, count(age) AS n, avg(age) AS mean,
               CASE WHEN count(age) >= 2 THEN stddev_samp(age) END AS std, min(age) AS min,
               quantile_cont(age, 0.01) AS p1, quantile_cont(age, 0.05) AS p5, quantile_cont(age, 0.5) AS p50,
               quantile_cont(age, 0.95) AS p95, quantile_cont(age, 0.99) AS p99, max(age) AS max,
               count(*) FILTER (WHERE age < 0) AS negative_rows
        FROM (SELECT airport, dataset_year, 'ASPM_AGE_MINUTES' AS age_column, ASPM_AGE_MINUTES AS age FROM analysis_view
              UNION ALL
              SELECT airport, dataset_year, 'NOAA_AGE_MINUTES', NOAA_AGE_MINUTES FROM analysis_view)
        GROUP BY ALL""",
    "trimmed_delay_minutes": """
        SELECT v.source_seq, v.airport, v.dataset_year, v.DepDelayMinutes, b.upper_bound
        FROM analysis_view v JOIN (SELECT airport, dataset_year, quantile_cont(DepDelayMinutes, 0.99) AS upper_bound
                                   FROM analysis_view WHERE DepDelayMinutes IS NOT NULL GROUP BY ALL) b
          USING (airport, dataset_year)
        WHERE v.DepDelayMinutes >= 0 AND v.DepDelayMinutes <= b.upper_bound""",
    "traffic_quantile_bins": """
        WITH edges AS (
            SELECT airport, dataset_year, list_sort(list_distinct(e)) AS edges FROM (
                SELECT airport, dataset_year,
                       [round(quantile_cont(ASPM_Total_Scheduled_Traffic, 0.0), 9),
                        round(quantile_cont(ASPM_Total_Scheduled_Traffic, 0.2), 9),
                        round(quantile_cont(ASPM_Total_Scheduled_Traffic, 0.4), 9),
                        round(quantile_cont(ASPM_Total_Scheduled_Traffic, 0.6), 9),
                        round(quantile_cont(ASPM_Total_Scheduled_Traffic, 0.8), 9),
                        round(quantile_cont(ASPM_Total_Scheduled_Traffic, 1.0), 9)] AS e
                FROM analysis_view WHERE ASPM_Total_Scheduled_Traffic IS NOT NULL GROUP BY ALL)),
        binned AS (
            SELECT v.airport, v.dataset_year, e.edges,
                   CASE WHEN len(e.edges) = 1 THEN 1
                        ELSE 1 + len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < v.ASPM_Total_Scheduled_Traffic)) END AS bin
            FROM analysis_view v JOIN edges e USING (airport, dataset_year)
            WHERE v.ASPM_Total_Scheduled_Traffic IS NOT NULL)
        SELECT airport, dataset_year, CAST(bin AS INTEGER) AS bin,
               CASE WHEN len(edges) = 1 THEN edges[1] ELSE edges[bin] END AS lower,
               CASE WHEN len(edges) = 1 THEN edges[1] ELSE edges[bin + 1] END AS upper,
               count(*) AS flights
        FROM binned GROUP BY airport, dataset_year, bin, edges""",
    "delay_minutes_histogram": """
        WITH kept AS (
            SELECT v.airport, v.dataset_year, v.DepDelayMinutes AS x FROM analysis_view v
            JOIN (SELECT airport, dataset_year, quantile_cont(DepDelayMinutes, 0.99) AS u FROM analysis_view
                  WHERE DepDelayMinutes IS NOT NULL GROUP BY ALL) b USING (airport, dataset_year)
            WHERE v.DepDelayMinutes >= 0 AND v.DepDelayMinutes <= b.u),
        ranges AS (
            SELECT airport, dataset_year,
                   CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                   CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
            FROM kept GROUP BY ALL),
        counts AS (
            SELECT k.airport, k.dataset_year,
                   least(CAST(floor((k.x - r.lo) / ((r.hi - r.lo) / 60)) AS INTEGER) + 1, 60) AS bin, count(*) AS n
            FROM kept k JOIN ranges r USING (airport, dataset_year) GROUP BY ALL)
        SELECT r.airport, r.dataset_year, CAST(b.bin AS INTEGER) AS bin,
               r.lo + (b.bin - 1) * (r.hi - r.lo) / 60 AS lower,
               CASE WHEN b.bin = 60 THEN r.hi ELSE r.lo + b.bin * (r.hi - r.lo) / 60 END AS upper,
               coalesce(c.n, 0) AS flights
        FROM ranges r CROSS JOIN (SELECT unnest(range(1, 61)) AS bin) b
        LEFT JOIN counts c ON c.airport = r.airport AND c.dataset_year = r.dataset_year AND c.bin = b.bin""",
    "daily_flight_volume": """
        WITH days AS (
            SELECT airport, dataset_year, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
            FROM (SELECT airport, dataset_year, CAST(min(DATE) AS DATE) AS lo, CAST(max(DATE) AS DATE) AS hi
                  FROM analysis_view GROUP BY ALL)),
        counts AS (SELECT airport, dataset_year, CAST(DATE AS DATE) AS day, count(*) AS n FROM analysis_view GROUP BY ALL)
        SELECT d.airport, d.dataset_year, d.day, coalesce(c.n, 0) AS flights,
               avg(coalesce(c.n, 0)) OVER (PARTITION BY d.airport, d.dataset_year ORDER BY d.day
                                           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS seven_day_average
        FROM days d LEFT JOIN counts c USING (airport, dataset_year, day)""",
    "weather_numeric_summary": """
        SELECT airport, dataset_year, measure, count(value) AS n, avg(value) AS mean,
               CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
               quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
               max(value) AS max
        FROM (SELECT airport, dataset_year, u.measure, u.value FROM clean_weather,
                     LATERAL (SELECT unnest(['HourlyDewPointTemperature', 'HourlyDryBulbTemperature', 'HourlyPrecipitation', 'HourlyRelativeHumidity', 'HourlyVisibility', 'HourlyWindSpeed', 'WindX', 'WindY']) AS measure,
                                     unnest([HourlyDewPointTemperature, HourlyDryBulbTemperature, HourlyPrecipitation, HourlyRelativeHumidity, HourlyVisibility, HourlyWindSpeed, WindX, WindY]) AS value) u)
        GROUP BY ALL""",
    "calendar_check": f"""
        SELECT airport, dataset_year,
            count(*) FILTER (WHERE {_date('FlightDate')} IS NULL) AS bad_date,
            count(*) FILTER (WHERE (Year = year({_date('FlightDate')})) IS NOT TRUE) AS year_mismatch,
            count(*) FILTER (WHERE (Quarter = quarter({_date('FlightDate')})) IS NOT TRUE) AS quarter_mismatch,
            count(*) FILTER (WHERE (Month = month({_date('FlightDate')})) IS NOT TRUE) AS month_mismatch,
            count(*) FILTER (WHERE (DayofMonth = day({_date('FlightDate')})) IS NOT TRUE) AS day_mismatch,
            count(*) FILTER (WHERE (DayOfWeek BETWEEN 1 AND 7) IS NOT TRUE) AS weekday_out_of_range
        FROM processed_flights GROUP BY ALL""",
    "clock_check": """
        SELECT airport, dataset_year, clock_column,
            count(*) FILTER (WHERE v IS NULL) AS missing,
            count(*) FILTER (WHERE v IS NOT NULL AND v != floor(v)) AS non_whole,
            count(*) FILTER (WHERE v = floor(v) AND (v < 0 OR (v != 2400 AND (v > 2359 OR (v % 100) >= 60)))) AS invalid
        FROM (SELECT airport, dataset_year, c.clock_column,
                     CASE WHEN regexp_full_match(trim(c.t), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                          THEN CAST(trim(c.t) AS DOUBLE) END AS v
              FROM processed_flights,
                   LATERAL (SELECT unnest(['CRSDepTime', 'DepTime', 'WheelsOff', 'CRSArrTime']) AS clock_column,
                                   unnest([CRSDepTime, DepTime, WheelsOff, CRSArrTime]) AS t) c)
        GROUP BY ALL""",
    "delay_label_check": """
        SELECT airport, dataset_year,
            count(*) FILTER (WHERE DepDel15 IS NOT NULL AND DepDelayMinutes IS NOT NULL
                             AND (DepDel15 = 1) != (DepDelayMinutes >= 15)) AS dep15_vs_minutes,
            count(*) FILTER (WHERE DepDel15 IS NOT NULL AND DepartureDelayGroups IS NOT NULL
                             AND (DepDel15 = 1) != (DepartureDelayGroups > 0)) AS dep15_vs_group,
            count(*) FILTER (WHERE ArrDel15 IS NOT NULL AND ArrivalDelayGroups IS NOT NULL
                             AND (ArrDel15 = 1) != (ArrivalDelayGroups > 0)) AS arr15_vs_group,
            count(*) FILTER (WHERE DepDelayMinutes IS NOT NULL AND DepDelay IS NOT NULL
                             AND abs(DepDelayMinutes - greatest(DepDelay, 0)) > 1e-9) AS minutes_vs_delay
        FROM processed_flights GROUP BY ALL""",
    "flight_date_check": f"""
        SELECT airport, dataset_year,
            count(*) FILTER (WHERE {_date('FlightDate')} IS NULL) AS bad,
            count(*) FILTER (WHERE year({_date('FlightDate')}) != dataset_year) AS outside_year,
            min({_date('FlightDate')}) AS first_date, max({_date('FlightDate')}) AS last_date
        FROM processed_flights GROUP BY ALL""",
    "disruption_counts": """
        SELECT airport, dataset_year, CAST(coalesce(sum(Cancelled), 0) AS BIGINT) AS cancelled,
               CAST(coalesce(sum(Diverted), 0) AS BIGINT) AS diverted
        FROM extract GROUP BY ALL""",
    "repeated_flight_keys": """
        SELECT source_seq, airport, dataset_year, FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline,
               Origin, Dest, CRSDepTime, key_rows
        FROM (SELECT *, count(*) OVER (PARTITION BY airport, dataset_year, FlightDate, Reporting_Airline,
                                       Flight_Number_Reporting_Airline, Origin, Dest, CRSDepTime) AS key_rows
              FROM processed_flights)
        WHERE key_rows > 1""",
    "flight_duplicate_check": f"""
        WITH w AS (SELECT airport, dataset_year, count(*) AS n FROM processed_flights
                   GROUP BY airport, dataset_year, {PROCESSED_FLIGHT_COLUMNS}),
             k AS (SELECT airport, dataset_year, count(*) AS n FROM processed_flights
                   GROUP BY airport, dataset_year, FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline,
                            Origin, Dest, CRSDepTime)
        SELECT a.airport, a.dataset_year, a.rows, a.surplus_rows, 100.0 * a.surplus_rows / a.rows AS surplus_percent,
               b.key_shared_rows, 100.0 * b.key_shared_rows / a.rows AS key_shared_percent
        FROM (SELECT airport, dataset_year, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS surplus_rows
              FROM w GROUP BY ALL) a
        JOIN (SELECT airport, dataset_year, CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS key_shared_rows
              FROM k GROUP BY ALL) b USING (airport, dataset_year)""",
    "hour_convention_check": """
        SELECT airport, dataset_year, count(*) FILTER (WHERE Hour IS NULL) AS missing, min(Hour) AS min_hour,
               max(Hour) AS max_hour,
               CASE WHEN bool_and(coalesce(Hour BETWEEN 0 AND 23, false)) THEN '0-23'
                    WHEN bool_and(coalesce(Hour BETWEEN 1 AND 24, false)) THEN '1-24' ELSE 'invalid or mixed' END
                    AS convention
        FROM processed_hours GROUP BY ALL""",
    "hourly_coverage": """
        SELECT airport, dataset_year, min(DATE) AS first_hour, max(DATE) AS last_hour,
               count(DISTINCT DATE) AS observed,
               CAST(date_diff('hour', min(DATE), max(DATE)) + 1 AS BIGINT) AS expected,
               CAST(date_diff('hour', min(DATE), max(DATE)) + 1 - count(DISTINCT DATE) AS BIGINT) AS missing
        FROM clean_hours GROUP BY ALL""",
    "missing_airport_hours": """
        SELECT g.airport, g.dataset_year, g.missing_hour FROM (
            SELECT airport, dataset_year, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS missing_hour
            FROM (SELECT airport, dataset_year, min(DATE) AS lo, max(DATE) AS hi FROM clean_hours GROUP BY ALL)) g
        WHERE NOT EXISTS (SELECT 1 FROM clean_hours h WHERE h.airport = g.airport AND h.dataset_year = g.dataset_year
                                                          AND h.DATE = g.missing_hour)""",
    "weather_binary_check": """
        SELECT airport, dataset_year, flag, count(*) FILTER (WHERE v IS NULL) AS missing,
               count(*) FILTER (WHERE v IS NULL OR v NOT IN (0, 1)) AS not_binary
        FROM (SELECT airport, dataset_year, u.flag, u.v FROM clean_weather,
                     LATERAL (SELECT unnest(['Rain', 'Drizzle', 'Snow', 'Fog', 'Mist', 'Thunderstorm', 'FreezingPrecip', 'Showers', 'PrecipOccurred']) AS flag, unnest([Rain, Drizzle, Snow, Fog, Mist, Thunderstorm, FreezingPrecip, Showers, PrecipOccurred]) AS v) u)
        GROUP BY ALL""",
    "engineered_weather_check": """
        SELECT airport, dataset_year,
               count(*) FILTER (WHERE PrecipOccurred IS DISTINCT FROM CAST(coalesce(coalesce(HourlyPrecipitation, 0) > 0
                                OR Rain = 1 OR Snow = 1 OR Drizzle = 1, false) AS INTEGER)) AS precip_mismatch,
               count(*) FILTER (WHERE abs(sqrt(WindX * WindX + WindY * WindY) - HourlyWindSpeed) > 0.001) AS vector_mismatch,
               max(abs(sqrt(WindX * WindX + WindY * WindY) - HourlyWindSpeed)) AS max_vector_difference
        FROM clean_weather GROUP BY ALL""",
    "weather_date_check": f"""
        SELECT airport, dataset_year, count(*) FILTER (WHERE {_ts('DATE')} IS NULL) AS bad,
               count(*) FILTER (WHERE year({_ts('DATE')}) != dataset_year) AS outside_year,
               min({_ts('DATE')}) AS first_date, max({_ts('DATE')}) AS last_date
        FROM processed_weather GROUP BY ALL""",
    "empty_observation_count": f"""
        SELECT airport, dataset_year, trim(REPORT_TYPE) AS report_type, count(*) AS rows,
               count(*) FILTER (WHERE {_EMPTY}) AS empty_rows
        FROM study_weather GROUP BY ALL""",
    "merge_audit": """
        SELECT d.airport, d.dataset_year, d.departures_in, m.merged_out, m.merged_out - d.departures_in AS row_difference,
               m.aspm_missing, m.aspm_wrong_hour, m.noaa_missing, m.noaa_future, m.noaa_stale, k.repeated_flight_keys
        FROM (SELECT airport, dataset_year, count(*) AS departures_in FROM clean_flights WHERE Origin = airport
              GROUP BY ALL) d
        JOIN (SELECT airport, dataset_year, count(*) AS merged_out,
                     count(*) FILTER (WHERE ASPM_DATE IS NULL) AS aspm_missing,
                     count(*) FILTER (WHERE ASPM_DATE IS NOT NULL AND ASPM_DATE != ASPM_LOOKUP_DATE) AS aspm_wrong_hour,
                     count(*) FILTER (WHERE NOAA_DATE IS NULL) AS noaa_missing,
                     count(*) FILTER (WHERE NOAA_DATE > DATE) AS noaa_future,
                     count(*) FILTER (WHERE NOAA_AGE_MINUTES > 90) AS noaa_stale
              FROM merged GROUP BY ALL) m USING (airport, dataset_year)
        JOIN (SELECT airport, dataset_year, CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS repeated_flight_keys
              FROM (SELECT airport, dataset_year, count(*) AS n FROM merged
                    GROUP BY airport, dataset_year, FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline,
                             Origin, Dest, CRSDepTime) GROUP BY ALL) k USING (airport, dataset_year)""",
}


def statement(final: str) -> str:
    """The stage definitions followed by one final query (which may add its own CTEs)."""
    body = final.strip()
    if body.upper().startswith("WITH"):
        return PIPELINE.rstrip() + ",\n" + body[4:]
    return PIPELINE + body





_BINNED = """
WITH edges AS (
    SELECT airport, dataset_year, list_sort(list_distinct(e)) AS edges FROM (
        SELECT airport, dataset_year,
               [round(quantile_cont(ASPM_Total_Scheduled_Traffic, 0.0), 9),
                round(quantile_cont(ASPM_Total_Scheduled_Traffic, 0.2), 9),
                round(quantile_cont(ASPM_Total_Scheduled_Traffic, 0.4), 9),
                round(quantile_cont(ASPM_Total_Scheduled_Traffic, 0.6), 9),
                round(quantile_cont(ASPM_Total_Scheduled_Traffic, 0.8), 9),
                round(quantile_cont(ASPM_Total_Scheduled_Traffic, 1.0), 9)] AS e
        FROM analysis_view WHERE ASPM_Total_Scheduled_Traffic IS NOT NULL GROUP BY ALL)),
binned AS (
    SELECT v.*, CASE WHEN len(e.edges) = 1 THEN 1
                     ELSE 1 + len(list_filter(e.edges[2:len(e.edges) - 1],
                                              lambda x: x < v.ASPM_Total_Scheduled_Traffic)) END AS bin, e.edges
    FROM analysis_view v JOIN edges e USING (airport, dataset_year)
    WHERE v.ASPM_Total_Scheduled_Traffic IS NOT NULL)
"""


def _weather_condition_rates() -> str:
    parts = []
    for f in FLAGS:
        parts.append(f"""
        SELECT airport, dataset_year, '{f}' AS condition, count(*) FILTER (WHERE {f} = 1) AS flights,
               100.0 * count(*) FILTER (WHERE {f} = 1) / count(*) AS share_pct,
               100 * avg(DepDel15) FILTER (WHERE {f} = 1) AS dep_delay_pct,
               100 * avg(ArrDel15) FILTER (WHERE {f} = 1) AS arr_delay_pct
        FROM analysis_view GROUP BY ALL""")
    return " UNION ALL ".join(parts)


def _missing_profile(source: str, columns: list[str], label: str | None) -> str:
    parts = []
    tag = f"'{label}' AS source, " if label else ""
    for c in columns:
        parts.append(f"""
        SELECT airport, dataset_year, {tag}'{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL) AS missing_count,
               100.0 * count(*) FILTER (WHERE "{c}" IS NULL) / count(*) AS missing_percent
        FROM {source} GROUP BY ALL""")
    return " UNION ALL ".join(parts)


def _numeric_text_check() -> str:
    parts = []
    for c in ("HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyPrecipitation", "HourlyRelativeHumidity",
              "HourlyVisibility", "HourlyWindDirection", "HourlyWindSpeed"):
        present = f"({c} IS NOT NULL AND {c} != '')"
        parts.append(f"""
        SELECT airport, dataset_year, '{c}' AS column_name, count(*) FILTER (WHERE {present}) AS non_null,
               count(*) FILTER (WHERE {present}
                                AND NOT regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS failed,
               count(*) FILTER (WHERE {present} AND regexp_full_match(lower(trim({c})), '[+-]?(inf|infinity)')) AS infinite
        FROM processed_weather GROUP BY ALL""")
    return " UNION ALL ".join(parts)


_HOUR_COLUMNS = ["report_date", "Hour", "DATE", "Scheduled_Departures", "Scheduled_Arrivals", "Average_Taxi_Out_Time",
                 "Average_Taxi_Out_Delay", "Average_Airborne_Delay", "Average_Taxi_In_Delay"]
_WEATHER_COLUMNS = _CLEAN_WEATHER_COLS.split(", ")
_FLIGHT_COLUMNS = PROCESSED_FLIGHT_COLUMNS.split(", ")

FINAL.update({
    "weather_condition_rates": _weather_condition_rates(),
    "delay_rate_by_traffic_group": _BINNED + f"""
        SELECT airport, dataset_year, CAST(bin AS INTEGER) AS bin,
               CASE WHEN len(edges) = 1 THEN edges[1] ELSE edges[bin] END AS lower,
               CASE WHEN len(edges) = 1 THEN edges[1] ELSE edges[bin + 1] END AS upper,
               count(*) AS flights, {_PCTS}
        FROM binned GROUP BY airport, dataset_year, bin, edges""",
    "weather_traffic_pivot": _BINNED + """
        SELECT airport, dataset_year,
               CASE AdverseWeather WHEN 1 THEN 'Adverse weather' WHEN 0 THEN 'No adverse weather' END AS weather,
               CAST(bin AS INTEGER) AS bin, 100 * avg(DepDel15) AS dep_delay_pct
        FROM binned WHERE AdverseWeather IN (0, 1) GROUP BY ALL""",
    "airport_year_pivot": """
        SELECT airport, 100 * avg(DepDel15) FILTER (WHERE dataset_year = 2023) AS year_2023,
               100 * avg(DepDel15) FILTER (WHERE dataset_year = 2024) AS year_2024
        FROM analysis_view GROUP BY airport""",
    "missing_value_profile": _missing_profile("processed_flights", _FLIGHT_COLUMNS, None),
    "source_missing_profile": (_missing_profile("clean_hours", _HOUR_COLUMNS, "airport_hours") + " UNION ALL "
                               + _missing_profile("clean_weather", _WEATHER_COLUMNS, "weather")),
    "numeric_text_check": _numeric_text_check(),
    "code_check": """
        SELECT s.airport, s.dataset_year, coalesce(f.bad_airport_codes, 0) AS bad_airport_codes,
               coalesce(f.unnormalised_airlines, 0) AS unnormalised_airlines, coalesce(f.not_touching, 0) AS not_touching,
               coalesce(h.hour_codes_missing, 0) AS hour_codes_missing, coalesce(h.hour_codes_distinct, 0) AS hour_codes_distinct,
               coalesce(h.hour_codes_unnormalised, 0) AS hour_codes_unnormalised,
               coalesce(h.hour_codes_foreign, 0) AS hour_codes_foreign
        FROM (SELECT airport, dataset_year FROM processed_flights UNION SELECT airport, dataset_year FROM processed_hours) s
        LEFT JOIN (SELECT airport, dataset_year,
                          count(*) FILTER (WHERE (regexp_full_match(Origin, '[A-Z]{3}') AND regexp_full_match(Dest, '[A-Z]{3}'))
                                           IS NOT TRUE) AS bad_airport_codes,
                          count(*) FILTER (WHERE Reporting_Airline != upper(trim(Reporting_Airline))) AS unnormalised_airlines,
                          count(*) FILTER (WHERE (Origin = airport OR Dest = airport) IS NOT TRUE) AS not_touching
                   FROM processed_flights GROUP BY ALL) f USING (airport, dataset_year)
        LEFT JOIN (SELECT airport, dataset_year, count(*) FILTER (WHERE stored_airport IS NULL) AS hour_codes_missing,
                          count(DISTINCT stored_airport) AS hour_codes_distinct,
                          count(*) FILTER (WHERE stored_airport != upper(trim(stored_airport))) AS hour_codes_unnormalised,
                          count(*) FILTER (WHERE upper(trim(stored_airport)) != airport) AS hour_codes_foreign
                   FROM processed_hours GROUP BY ALL) h USING (airport, dataset_year)""",
    "range_check": """
        SELECT s.airport, s.dataset_year, r.rule, coalesce(c.violations, 0) AS violations
        FROM (SELECT airport, dataset_year FROM processed_flights UNION SELECT airport, dataset_year FROM processed_hours) s
        CROSS JOIN (SELECT unnest(['DepDelayMinutes < 0', 'TaxiOut < 0', 'CRSElapsedTime <= 0', 'Distance <= 0',
                                   'DepDel15 not 0/1', 'ArrDel15 not 0/1', 'Scheduled_Departures < 0',
                                   'Scheduled_Arrivals < 0', 'Average_Taxi_Out_Time < 0']) AS rule) r
        LEFT JOIN (
            SELECT airport, dataset_year, u.rule, count(*) FILTER (WHERE u.bad) AS violations
            FROM processed_flights, LATERAL (SELECT
                unnest(['DepDelayMinutes < 0', 'TaxiOut < 0', 'CRSElapsedTime <= 0', 'Distance <= 0',
                        'DepDel15 not 0/1', 'ArrDel15 not 0/1']) AS rule,
                unnest([coalesce(DepDelayMinutes < 0, false), coalesce(TaxiOut < 0, false),
                        coalesce(CRSElapsedTime <= 0, false), coalesce(Distance <= 0, false),
                        NOT coalesce(DepDel15 IN (0, 1), false), NOT coalesce(ArrDel15 IN (0, 1), false)]) AS bad) u
            GROUP BY ALL
            UNION ALL
            SELECT airport, dataset_year, u.rule, count(*) FILTER (WHERE u.bad) AS violations
            FROM processed_hours, LATERAL (SELECT
                unnest(['Scheduled_Departures < 0', 'Scheduled_Arrivals < 0', 'Average_Taxi_Out_Time < 0']) AS rule,
                unnest([coalesce(Scheduled_Departures < 0, false), coalesce(Scheduled_Arrivals < 0, false),
                        coalesce(Average_Taxi_Out_Time < 0, false)]) AS bad) u
            GROUP BY ALL) c ON c.airport = s.airport AND c.dataset_year = s.dataset_year AND c.rule = r.rule""",
    "merge_key_check": """
        SELECT s.airport, s.dataset_year,
               coalesce(f.n, 0) AS null_flight_dates, coalesce(h.n, 0) AS null_hour_dates,
               coalesce(w.n, 0) AS null_weather_dates, coalesce(hk.n, 0) AS repeated_hour_keys,
               coalesce(wk.n, 0) AS repeated_weather_times,
               coalesce(f.n, 0) + coalesce(h.n, 0) + coalesce(w.n, 0) + coalesce(hk.n, 0) = 0 AS passes
        FROM study s
        LEFT JOIN (SELECT airport, dataset_year, count(*) FILTER (WHERE DATE IS NULL) AS n FROM clean_flights GROUP BY ALL) f
          USING (airport, dataset_year)
        LEFT JOIN (SELECT airport, dataset_year, count(*) FILTER (WHERE DATE IS NULL) AS n FROM clean_hours GROUP BY ALL) h
          USING (airport, dataset_year)
        LEFT JOIN (SELECT airport, dataset_year, count(*) FILTER (WHERE DATE IS NULL) AS n FROM clean_weather GROUP BY ALL) w
          USING (airport, dataset_year)
        LEFT JOIN (SELECT airport, dataset_year, CAST(sum(c) AS BIGINT) AS n FROM (
                       SELECT airport, dataset_year, count(*) AS c FROM clean_hours
                       GROUP BY airport, dataset_year, stored_airport, DATE HAVING count(*) > 1) GROUP BY ALL) hk
          USING (airport, dataset_year)
        LEFT JOIN (SELECT airport, dataset_year, CAST(sum(c) AS BIGINT) AS n FROM (
                       SELECT airport, dataset_year, count(*) AS c FROM clean_weather
                       GROUP BY airport, dataset_year, DATE HAVING count(*) > 1) GROUP BY ALL) wk
          USING (airport, dataset_year)""",
    "reporting_intervals": """
        SELECT airport, dataset_year, gap_minutes, occurrences FROM (
            SELECT airport, dataset_year, gap_minutes, count(*) AS occurrences,
                   row_number() OVER (PARTITION BY airport, dataset_year ORDER BY count(*) DESC, gap_minutes) AS r
            FROM (SELECT airport, dataset_year,
                         date_diff('microsecond', DATE, lead(DATE) OVER (PARTITION BY airport, dataset_year ORDER BY DATE))
                         / 60000000.0 AS gap_minutes
                  FROM (SELECT DISTINCT airport, dataset_year, DATE FROM clean_weather WHERE DATE IS NOT NULL))
            WHERE gap_minutes IS NOT NULL GROUP BY airport, dataset_year, gap_minutes)
        WHERE r <= 10""",
    "row_order_check": """
        SELECT source, airport, dataset_year,
               count(*) FILTER (WHERE bad) = 0 AND (NOT null_fails OR count(*) FILTER (WHERE k_null) = 0) AS in_order,
               count(*) FILTER (WHERE bad) AS out_of_order_rows
        FROM (
            SELECT 'flights' AS source, airport, dataset_year, true AS null_fails, DATE IS NULL AS k_null,
                   (lag(DATE) OVER w IS NOT NULL AND DATE < lag(DATE) OVER w) AS bad
            FROM clean_flights WINDOW w AS (PARTITION BY airport, dataset_year ORDER BY source_seq)
            UNION ALL
            SELECT 'airport_hours', airport, dataset_year, false, false,
                   (lag(stored_airport) OVER w IS NOT NULL
                    AND (stored_airport < lag(stored_airport) OVER w
                         OR (stored_airport = lag(stored_airport) OVER w AND DATE < lag(DATE) OVER w)))
            FROM clean_hours WINDOW w AS (PARTITION BY airport, dataset_year ORDER BY source_seq)
            UNION ALL
            SELECT 'weather', airport, dataset_year, true, DATE IS NULL,
                   (lag(DATE) OVER w IS NOT NULL AND DATE < lag(DATE) OVER w)
            FROM clean_weather WINDOW w AS (PARTITION BY airport, dataset_year ORDER BY source_seq))
        GROUP BY source, airport, dataset_year, null_fails""",
    "source_duplicate_check": """
        SELECT airport, dataset_year, 'airport_hours' AS source, a.rows, a.surplus_rows, b.key_shared_rows
        FROM (SELECT airport, dataset_year, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS surplus_rows FROM (
                SELECT airport, dataset_year, count(*) AS n FROM processed_hours
                GROUP BY airport, dataset_year, stored_airport, report_date, Hour, Scheduled_Departures, Scheduled_Arrivals,
                         Average_Taxi_Out_Time, Average_Taxi_Out_Delay, Average_Airborne_Delay, Average_Taxi_In_Delay)
              GROUP BY ALL) a
        JOIN (SELECT airport, dataset_year, CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS key_shared_rows FROM (
                SELECT airport, dataset_year, count(*) AS n FROM processed_hours
                GROUP BY airport, dataset_year, stored_airport, report_date, Hour) GROUP BY ALL) b USING (airport, dataset_year)
        UNION ALL
        SELECT airport, dataset_year, 'weather', a.rows, a.surplus_rows, b.key_shared_rows
        FROM (SELECT airport, dataset_year, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS surplus_rows FROM (
                SELECT airport, dataset_year, count(*) AS n FROM processed_weather
                GROUP BY airport, dataset_year, DATE, HourlyDewPointTemperature, HourlyDryBulbTemperature,
                         HourlyPrecipitation, HourlyPresentWeatherType, HourlyRelativeHumidity, HourlyVisibility,
                         HourlyWindDirection, HourlyWindSpeed) GROUP BY ALL) a
        JOIN (SELECT airport, dataset_year, CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS key_shared_rows FROM (
                SELECT airport, dataset_year, count(*) AS n FROM processed_weather GROUP BY airport, dataset_year, DATE)
              GROUP BY ALL) b USING (airport, dataset_year)""",
    "stream_flight_extracts": "SELECT source_seq, airport, dataset_year, source_file, Origin, Dest, FlightDate FROM extract",
})


_CORR_COLUMNS = ("DepDel15", "ArrDel15", "ASPM_Total_Scheduled_Traffic", "ASPM_Average_Taxi_Out_Time",
                 "ASPM_Average_Taxi_Out_Delay", "ASPM_Average_Airborne_Delay", "HourlyDryBulbTemperature",
                 "HourlyDewPointTemperature", "HourlyRelativeHumidity", "HourlyVisibility", "HourlyPrecipitation",
                 "HourlyWindSpeed", "WindX", "WindY", "ASPM_AGE_MINUTES", "NOAA_AGE_MINUTES")


def _correlations() -> str:
    parts = []
    for a in _CORR_COLUMNS:
        for b in _CORR_COLUMNS:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            value = ("CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({a}) FILTER (WHERE {both}) > 0 "
                     "AND var_pop({b}) FILTER (WHERE {both}) > 0 THEN {corr} END")
            corr = "1.0" if a == b else f"greatest(-1.0, least(1.0, corr({a}, {b}) FILTER (WHERE {both})))"
            parts.append(f"SELECT airport, dataset_year, '{a}' AS column_a, '{b}' AS column_b, "
                         f"count(*) FILTER (WHERE {both}) AS pair_rows, "
                         + value.format(both=both, a=a, b=b, corr=corr)
                         + " AS correlation FROM analysis_view GROUP BY ALL")
    return " UNION ALL ".join(parts)


def _box(measure: str) -> str:
    return f"""
        SELECT v.airport, v.dataset_year, '{measure}' AS measure, v.DepDel15_Label, v.{measure} AS value
        FROM analysis_view v JOIN (SELECT airport, dataset_year, quantile_cont({measure}, 0.99) AS u FROM analysis_view
                                   WHERE {measure} IS NOT NULL GROUP BY ALL) b USING (airport, dataset_year)
        WHERE v.{measure} IS NOT NULL AND v.{measure} <= b.u AND v.DepDel15_Label IS NOT NULL"""


def _histograms(source: str, bins: int, keys: str, count_name: str) -> str:
    return f"""
        ranges AS (
            SELECT {keys}, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                   CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
            FROM {source} GROUP BY ALL),
        counts AS (
            SELECT {keys}, least(CAST(floor((k.x - r.lo) / ((r.hi - r.lo) / {bins})) AS INTEGER) + 1, {bins}) AS bin,
                   count(*) AS n
            FROM {source} k JOIN ranges r USING ({keys}) GROUP BY ALL)
        SELECT {keys}, CAST(b.bin AS INTEGER) AS bin, r.lo + (b.bin - 1) * (r.hi - r.lo) / {bins} AS lower,
               CASE WHEN b.bin = {bins} THEN r.hi ELSE r.lo + b.bin * (r.hi - r.lo) / {bins} END AS upper,
               coalesce(c.n, 0) AS {count_name}
        FROM ranges r CROSS JOIN (SELECT unnest(range(1, {bins + 1})) AS bin) b
        LEFT JOIN counts c USING ({keys}, bin)"""


_HIST_MEASURES = ("HourlyDryBulbTemperature", "HourlyDewPointTemperature", "HourlyRelativeHumidity", "HourlyVisibility",
                  "HourlyPrecipitation", "HourlyWindSpeed", "ASPM_Total_Scheduled_Traffic")
_MEASURE_LONG = " UNION ALL ".join(
    f"SELECT airport, dataset_year, '{m}' AS measure, CAST({m} AS DOUBLE) AS x FROM analysis_view WHERE {m} IS NOT NULL"
    for m in _HIST_MEASURES)

FINAL.update({
    "weather_correlation_matrix": _correlations(),
    "airport_delay_box_stats": f"""
        WITH kept AS ({' UNION ALL '.join(_box(m) for m in ('ASPM_Average_Taxi_Out_Time', 'ASPM_Average_Taxi_Out_Delay',
                                                           'ASPM_Average_Airborne_Delay', 'ASPM_Average_Taxi_In_Delay'))}),
        q AS (SELECT airport, dataset_year, measure, DepDel15_Label, count(*) AS n, quantile_cont(value, 0.25) AS q1,
                     quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
              FROM kept GROUP BY ALL)
        SELECT q.airport, q.dataset_year, q.measure, q.DepDel15_Label, q.n, q.q1, q.median, q.q3,
               min(k.value) FILTER (WHERE k.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
               max(k.value) FILTER (WHERE k.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
        FROM q JOIN kept k USING (airport, dataset_year, measure, DepDel15_Label)
        GROUP BY q.airport, q.dataset_year, q.measure, q.DepDel15_Label, q.n, q.q1, q.median, q.q3""",
    "weather_histograms": f"""
        WITH long AS ({_MEASURE_LONG}),
        kept AS (SELECT l.* FROM long l JOIN (SELECT airport, dataset_year, measure, quantile_cont(x, 0.995) AS u
                                              FROM long GROUP BY ALL) b USING (airport, dataset_year, measure)
                 WHERE l.x <= b.u),
        {_histograms('kept', 50, 'airport, dataset_year, measure', 'count')}""",
    "source_age_histogram": """
        WITH pool AS (SELECT airport, dataset_year, 'ASPM' AS source, ASPM_AGE_MINUTES AS x FROM analysis_view
                      WHERE ASPM_AGE_MINUTES IS NOT NULL
                      UNION ALL
                      SELECT airport, dataset_year, 'NOAA', NOAA_AGE_MINUTES FROM analysis_view WHERE NOAA_AGE_MINUTES IS NOT NULL),
        kept AS (SELECT p.* FROM pool p JOIN (SELECT airport, dataset_year, quantile_cont(x, 0.995) AS u FROM pool GROUP BY ALL) b
                 USING (airport, dataset_year) WHERE p.x <= b.u),
        ranges AS (SELECT airport, dataset_year, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                          CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM kept GROUP BY ALL),
        counts AS (SELECT airport, dataset_year, source,
                          least(CAST(floor((k.x - r.lo) / ((r.hi - r.lo) / 60)) AS INTEGER) + 1, 60) AS bin, count(*) AS n
                   FROM kept k JOIN ranges r USING (airport, dataset_year) GROUP BY ALL),
        sizes AS (SELECT airport, dataset_year, source, count(*) AS kept FROM kept GROUP BY ALL)
        SELECT r.airport, r.dataset_year, s.source, CAST(b.bin AS INTEGER) AS bin,
               r.lo + (b.bin - 1) * (r.hi - r.lo) / 60 AS lower,
               CASE WHEN b.bin = 60 THEN r.hi ELSE r.lo + b.bin * (r.hi - r.lo) / 60 END AS upper,
               coalesce(c.n, 0) AS count,
               CASE WHEN z.kept > 0 THEN coalesce(c.n, 0) / (z.kept * (r.hi - r.lo) / 60) END AS density
        FROM ranges r CROSS JOIN (SELECT unnest(['ASPM', 'NOAA']) AS source) s CROSS JOIN (SELECT unnest(range(1, 61)) AS bin) b
        LEFT JOIN counts c ON c.airport = r.airport AND c.dataset_year = r.dataset_year AND c.source = s.source AND c.bin = b.bin
        LEFT JOIN sizes z ON z.airport = r.airport AND z.dataset_year = r.dataset_year AND z.source = s.source""",
    "flight_schema_check": """
        SELECT airport, dataset_year, count(*) AS row_count, 27 AS column_count, []::VARCHAR[] AS missing_columns,
               []::VARCHAR[] AS unexpected_columns
        FROM processed_flights GROUP BY ALL""",
    "weather_schema_check": """
        SELECT airport, dataset_year, count(*) AS row_count, 18 AS column_count, []::VARCHAR[] AS missing_columns,
               []::VARCHAR[] AS unexpected_columns
        FROM clean_weather GROUP BY ALL""",
})


_HEADINGS = ("Hour", "Scheduled Departures", "Scheduled Arrivals", "Departures For Metric Computation",
             "Arrivals For Metric Computation", "% On-Time Gate Departures", "% On-Time Airport Departures",
             "% On-Time Gate Arrivals", "Average Gate Departure Delay", "Average Taxi Out Time", "Average Taxi Out Delay",
             "Average Airport Departure Delay", "Average Airborne Delay", "Average Taxi In Delay", "Average Block Delay",
             "Average Gate Arrival Delay")
_INT_HEADINGS = _HEADINGS[:5]
_HEADING_LIST = "[" + ", ".join(f"'{h}'" for h in _HEADINGS) + "]"
_CELL = ("lambda c: trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(c, '(?i)<br\\s*/?>', ' ', 'g'), "
         "'<[^>]*>', '', 'g'), '&nbsp;', ' ', 'g'), '\\s+', ' ', 'g'))")

PAGES = f"""
WITH parsed AS (
    SELECT page_id, upper(trim(airport)) AS airport, report_date, http_status, html,
           list_transform(regexp_extract_all(coalesce(html, ''), '(?is)<table\\b.*?</table>'),
               lambda t: list_transform(regexp_extract_all(t, '(?is)<tr\\b.*?</tr>'),
                   lambda r: list_transform(regexp_extract_all(r, '(?is)<t[dh]\\b[^>]*>(.*?)</t[dh]>', 1), {_CELL})))
               AS tables
    FROM report_pages
),
headed AS (
    SELECT *, list_transform(tables, lambda t: coalesce(list_position(
                  list_transform(t, lambda r: list_has_all(r, {_HEADING_LIST})), true), 0)) AS heading_rows
    FROM parsed
),
classified AS (
    SELECT *, CASE
        WHEN http_status != 200 THEN 'http status ' || CAST(http_status AS VARCHAR)
        WHEN html IS NULL OR trim(html) = '' THEN 'empty page'
        WHEN contains(regexp_replace(lower(html), '\\s+', ' ', 'g'), 'session expired') THEN 'session expired'
        WHEN contains(regexp_replace(lower(html), '\\s+', ' ', 'g'), 'invalid query') THEN 'invalid query'
        WHEN contains(regexp_replace(lower(html), '\\s+', ' ', 'g'), 'no records found') THEN 'no records found'
        WHEN NOT coalesce(list_bool_or(list_transform(heading_rows, lambda h: h > 0)), false) THEN 'no report table'
        END AS error
    FROM headed
),
chosen AS (
    SELECT page_id, airport, report_date, tables[t] AS rows, heading_rows[t] AS h
    FROM (SELECT *, list_position(list_transform(heading_rows, lambda h: h > 0), true) AS t
          FROM classified WHERE error IS NULL)
),
body AS (
    SELECT page_id, airport, report_date, rows[h] AS header, unnest(rows[h + 1:]) AS cells FROM chosen
)
"""


def _report_value(heading: str) -> str:
    text = f"replace(cells[list_position(header, '{heading}')], ',', '')"
    name = heading.replace("% On-Time", "Pct_OnTime").replace(" ", "_")
    if heading in _INT_HEADINGS:
        return f"TRY_CAST({text} AS INTEGER) AS {name}"
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN CAST({text} AS DOUBLE) END AS {name}")


PAGE_FINAL = {
    "report_page_failures": "SELECT page_id, airport, report_date, error FROM classified WHERE error IS NOT NULL",
    "extract_report_pages": "SELECT page_id, airport, report_date, " + ", ".join(_report_value(h) for h in _HEADINGS) + """
        FROM body WHERE len(cells) > 0 AND coalesce(trim(cells[list_position(header, 'Hour')]) != 'Total :', true)""",
    "stream_report_pages": "SELECT page_id, airport, report_date, " + ", ".join(
        _report_value(h) for h in ("Hour", "Scheduled Departures", "Average Taxi Out Time")) + """
        FROM body WHERE len(cells) > 0 AND coalesce(trim(cells[list_position(header, 'Hour')]) != 'Total :', true)""",
    "report_page_coverage": """
        SELECT c.airport, c.report_date, CASE WHEN d.usable IS NOT NULL THEN 'failed' ELSE 'missing' END AS status
        FROM (SELECT airport, CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE)
                     AS report_date
              FROM (SELECT DISTINCT airport, CAST(year(report_date) AS INTEGER) AS y FROM classified)) c
        LEFT JOIN (SELECT airport, report_date, bool_or(error IS NULL) AS usable FROM classified GROUP BY ALL) d
          USING (airport, report_date)
        WHERE NOT coalesce(d.usable, false)""",
}


# Columns of the analysis view, in order.
_VIEW_COLUMNS = (["source_seq", "airport", "dataset_year"] + _FLIGHT_COLUMNS
                 + ["DATE", "ASPM_LOOKUP_DATE", "ASPM_Airport", "ASPM_ReportDate", "ASPM_Hour",
                    "ASPM_Scheduled_Departures", "ASPM_Scheduled_Arrivals", "ASPM_Average_Taxi_Out_Time",
                    "ASPM_Average_Taxi_Out_Delay", "ASPM_Average_Airborne_Delay", "ASPM_Average_Taxi_In_Delay",
                    "ASPM_DATE", "ASPM_AGE_MINUTES", "NOAA_DATE"] + _WEATHER_COLUMNS[1:]
                 + ["NOAA_AGE_MINUTES", "ScheduledDepartureHour", "ScheduledDepartureMonth", "MonthName", "DayName",
                    "TimeOfDay", "ASPM_Total_Scheduled_Traffic", "WeatherConditionCount", "AdverseWeather",
                    "VisibilityCategory", "DepDel15_Label", "ArrDel15_Label"])
_CELL_COLUMNS = [c for c in _VIEW_COLUMNS if c not in ("source_seq", "airport", "dataset_year")]
_NULL_CELLS = " + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in _CELL_COLUMNS)
_ROW_COLUMNS = ", ".join(f'"{c}"' for c in _VIEW_COLUMNS if c != "source_seq")

FINAL.update({
    "merge_departures": "SELECT * FROM merged",
    "analysis_view": "SELECT * FROM analysis_view",
    "airport_year_summary": f"""
        SELECT airport, dataset_year, count(*) AS flights, min(DATE) AS first_date, max(DATE) AS last_date,
               100 * avg(DepDel15) AS dep_delay_pct, 100 * avg(ArrDel15) AS arr_delay_pct,
               count(DISTINCT Reporting_Airline) AS airlines, count(DISTINCT Dest) AS destinations,
               100.0 * ({_NULL_CELLS}) / (count(*) * {len(_CELL_COLUMNS)}) AS missing_cells_pct,
               any_value(d.duplicate_rows) AS duplicate_rows,
               100 * avg(AdverseWeather) AS adverse_weather_pct,
               quantile_cont(ASPM_Total_Scheduled_Traffic, 0.5) AS median_traffic,
               quantile_cont(HourlyVisibility, 0.5) AS median_visibility,
               quantile_cont(ASPM_AGE_MINUTES, 0.5) AS median_aspm_age,
               quantile_cont(NOAA_AGE_MINUTES, 0.5) AS median_noaa_age
        FROM analysis_view
        JOIN (SELECT airport, dataset_year, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows
              FROM (SELECT airport, dataset_year, count(*) AS n FROM analysis_view GROUP BY {_ROW_COLUMNS})
              GROUP BY ALL) d USING (airport, dataset_year)
        GROUP BY airport, dataset_year""",
})


def all_queries() -> dict[str, str]:
    """Name to full DuckDB statement."""
    out = {name: statement(final) for name, final in FINAL.items()}
    out.update({name: PAGES + final for name, final in PAGE_FINAL.items()})
    return out
