"""Column lists of every stage: processed and cleaned flights, airport hours, weather, the merged
departures and the analysis view. Stage functions ``select`` these lists, so a stage's schema
never depends on which columns happen to hold values."""

from __future__ import annotations

# Grouping key that replaces one file per airport and year.
BY = ("airport", "dataset_year")

# The 27 processed flight columns, in order.
PROCESSED_FLIGHT_COLUMNS = (
    "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate",
    "Reporting_Airline", "Tail_Number", "Flight_Number_Reporting_Airline",
    "Origin", "OriginState", "Dest", "DestState",
    "CRSDepTime", "DepTime", "DepDelay", "DepDelayMinutes", "DepDel15", "DepartureDelayGroups",
    "TaxiOut", "WheelsOff", "CRSArrTime", "ArrDel15", "ArrivalDelayGroups",
    "CRSElapsedTime", "Distance", "DistanceGroup",
)
CLOCK_COLUMNS = ("CRSDepTime", "DepTime", "WheelsOff", "CRSArrTime")
# Columns a raw flight file must carry before it can be extracted.
REQUIRED_FLIGHT_COLUMNS = ("Year", "Origin", "Dest")
# Flight key used by duplicate audits and the merge audit.
FLIGHT_KEY = ("FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest", "CRSDepTime")

# The 16 report headings of the hourly airport report, as printed.
REPORT_HEADINGS = (
    "Hour", "Scheduled Departures", "Scheduled Arrivals",
    "Departures For Metric Computation", "Arrivals For Metric Computation",
    "% On-Time Gate Departures", "% On-Time Airport Departures", "% On-Time Gate Arrivals",
    "Average Gate Departure Delay", "Average Taxi Out Time", "Average Taxi Out Delay",
    "Average Airport Departure Delay", "Average Airborne Delay", "Average Taxi In Delay",
    "Average Block Delay", "Average Gate Arrival Delay",
)
# Report columns read as integer counts; the rest are doubles.
REPORT_INT_COLUMNS = (
    "Hour", "Scheduled_Departures", "Scheduled_Arrivals",
    "Departures_For_Metric_Computation", "Arrivals_For_Metric_Computation",
)

# Airport-hour measures kept by processing.
AIRPORT_HOUR_MEASURES = (
    "Scheduled_Departures", "Scheduled_Arrivals", "Average_Taxi_Out_Time", "Average_Taxi_Out_Delay",
    "Average_Airborne_Delay", "Average_Taxi_In_Delay",
)
PROCESSED_AIRPORT_HOUR_COLUMNS = ("source_seq", "airport", "dataset_year", "stored_airport", "report_date", "Hour") + AIRPORT_HOUR_MEASURES

# The eight hourly weather fields kept by processing (DATE is kept beside them).
WEATHER_FIELDS = (
    "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyPrecipitation", "HourlyPresentWeatherType",
    "HourlyRelativeHumidity", "HourlyVisibility", "HourlyWindDirection", "HourlyWindSpeed",
)
WEATHER_NUMERIC_FIELDS = (
    "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyPrecipitation", "HourlyRelativeHumidity",
    "HourlyVisibility", "HourlyWindDirection", "HourlyWindSpeed",
)
WEATHER_FLAGS = ("Rain", "Drizzle", "Snow", "Fog", "Mist", "Thunderstorm", "FreezingPrecip", "Showers")
# The 18 cleaned weather columns, in order.
CLEAN_WEATHER_COLUMNS = (
    "DATE", "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyPrecipitation",
    "HourlyRelativeHumidity", "HourlyVisibility", "HourlyWindSpeed",
) + WEATHER_FLAGS + ("PrecipOccurred", "WindX", "WindY")
WEATHER_MEASURES = (
    "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyPrecipitation", "HourlyRelativeHumidity",
    "HourlyVisibility", "HourlyWindSpeed", "WindX", "WindY",
)

# Airport-hour columns carried into the merged departures.
ASPM_COLUMNS = (
    "ASPM_Airport", "ASPM_ReportDate", "ASPM_Hour", "ASPM_Scheduled_Departures", "ASPM_Scheduled_Arrivals",
    "ASPM_Average_Taxi_Out_Time", "ASPM_Average_Taxi_Out_Delay", "ASPM_Average_Airborne_Delay",
    "ASPM_Average_Taxi_In_Delay", "ASPM_DATE",
)
NOAA_COLUMNS = ("NOAA_DATE",) + CLEAN_WEATHER_COLUMNS[1:]

TARGETS = ("DepDel15", "ArrDel15")
ANALYSIS_COLUMNS = (
    "ScheduledDepartureHour", "ScheduledDepartureMonth", "MonthName", "DayName", "TimeOfDay",
    "ASPM_Total_Scheduled_Traffic", "WeatherConditionCount", "AdverseWeather", "VisibilityCategory",
    "DepDel15_Label", "ArrDel15_Label",
)
