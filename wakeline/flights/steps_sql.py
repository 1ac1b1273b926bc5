"""Reference DuckDB SQL for the individual flight steps. The tests compare the Spark jobs against these queries."""

from wakeline.flights.plain_sql import FLOWN, LEGS

_FLIGHT = "op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id"
_RECORD = f"fl_year, fl_month, day_of_month, {_FLIGHT}"

_CLEANED = f"""
WITH {LEGS}
SELECT fl_date,
       * EXCLUDE (fl_year, fl_month, day_of_month, fl_date, completed, dep_late, arr_late, dep_minute, arr_minute,
                  due_out, due_in)
         REPLACE (dep_minute AS dep_time, arr_minute AS arr_time, false AS cancelled, false AS diverted),
       dep_late AS dep_del_15, arr_late AS arr_del_15
FROM legs
"""

EMPTY_TEXT_AS_NULL = """* REPLACE (
    nullif(op_unique_carrier, '') AS op_unique_carrier, nullif(tail_num, '') AS tail_num, nullif(origin, '') AS origin,
    nullif(dest, '') AS dest, nullif(cancellation_code, '') AS cancellation_code)"""

TIMETABLE = f"SELECT {_RECORD}, crs_dep_time, crs_arr_time FROM flights_raw"

DATED_TIMETABLE = (
    f"WITH {LEGS} SELECT fl_date, {_FLIGHT}, crs_dep_time, crs_arr_time FROM records"
)

MINUTES_OF_DAY = f"WITH {LEGS} SELECT {_RECORD}, dep_minute AS dep_time, arr_minute AS arr_time FROM records"

OUTCOME_FLAGS = f"""
SELECT {_RECORD}, coalesce(cancelled = 1, false) AS cancelled, coalesce(diverted = 1, false) AS diverted
       FROM flights_raw
"""

LATE_FLAGS = f"""
WITH {LEGS} SELECT {_RECORD}, dep_delay, arr_delay, dep_late AS dep_del_15, arr_late AS arr_del_15 FROM records
"""

COMPLETED_RECORDS = "SELECT * FROM flights_raw WHERE cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1"

LEGS_STORED_BY_YEAR = f"SELECT *, year(fl_date)::INTEGER AS fl_year FROM ({_CLEANED})"

LEGS_STORED_AS_CSV = f"SELECT {EMPTY_TEXT_AS_NULL} FROM ({_CLEANED})"

ORIGIN_DELAY_COUNTS = f"""
WITH {LEGS}
SELECT origin_airport_id AS airport_id, count(*) AS flights, count(*) FILTER (dep_late) AS delayed FROM legs GROUP BY 1
"""

ORIGIN_DELAY_RATES = f"SELECT *, delayed / flights AS rate FROM ({ORIGIN_DELAY_COUNTS})"

BUSIER_ORIGINS = (
    f"SELECT * FROM ({ORIGIN_DELAY_COUNTS}) QUALIFY flights > median(flights) OVER ()"
)

ORIGINS_BY_TRAFFIC = f"""
SELECT *, row_number() OVER (ORDER BY flights DESC, airport_id)::INTEGER AS position FROM ({ORIGIN_DELAY_COUNTS})
"""

AIRPORT_BALANCE = f"""
WITH {LEGS},
leaving AS (SELECT origin_airport_id AS airport_id, count(*) AS departures FROM legs GROUP BY 1),
landing AS (SELECT dest_airport_id AS airport_id, count(*) AS arrivals FROM legs GROUP BY 1)
SELECT * FROM leaving JOIN landing USING (airport_id)
"""

ROUTE_WEATHER_MINUTES = f"""
WITH {LEGS}
SELECT origin_airport_id, dest_airport_id, sum(coalesce(weather_delay, 0)) AS weather_minutes FROM legs GROUP BY ALL
"""

ROUTE_MEDIAN_AIR_TIMES = """
SELECT origin_airport_id, dest_airport_id, count(air_time) AS flights, median(air_time) AS median_air_time
FROM flights_raw GROUP BY ALL
"""

LATE_DEPARTURE_OUTCOME = f"""
WITH {LEGS}
SELECT count(*) AS left_late, count(*) FILTER (arr_late) AS also_arrived_late, avg(arr_late::INTEGER) AS rate
FROM legs WHERE dep_late
"""

PREVIOUS_ARRIVALS = f"""
WITH {FLOWN}
SELECT tail_num, fl_date, dep_minute AS dep_time, origin_airport_id, dep_late AS dep_del_15, arr_late AS arr_del_15,
       prev_arr_late
FROM flown
"""

TRACEABLE_LEGS = f"SELECT * FROM ({PREVIOUS_ARRIVALS}) WHERE COLUMNS(*) IS NOT NULL"

DEPARTURE_LOG = f"""
WITH {LEGS}
SELECT row_number() OVER (ORDER BY fl_date, dep_minute NULLS FIRST, op_unique_carrier, op_carrier_fl_num NULLS FIRST,
                                   origin_airport_id, dest_airport_id) AS position,
       fl_date, dep_minute AS dep_time, {_FLIGHT}
FROM legs
"""
