"""Reference implementations of the flight reports in DuckDB SQL.

Each query defines the expected output of the report of the same name, without handling skew or scale. The tests
compare the Spark results against these queries.
"""

from wakeline.sources.schemas import DOUBLE, FLIGHT_HEADERS, FLIGHTS_RAW, TEXT


def clock_minutes_sql(clock: str) -> str:
    """Return SQL that converts an ``hhmm`` time to minutes after midnight, or null if the time is invalid."""
    return f"CASE WHEN {clock} BETWEEN 0 AND 2400 AND {clock} % 100 < 60 THEN {clock} // 100 * 60 + {clock} % 100 END"


LEGS = f"""records AS (
    SELECT *, make_date(fl_year, fl_month, day_of_month) AS fl_date,
           cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1 AS completed,
           coalesce(dep_delay > 15, false) AS dep_late, coalesce(arr_delay > 15, false) AS arr_late,
           {clock_minutes_sql("dep_time")} AS dep_minute, {clock_minutes_sql("arr_time")} AS arr_minute,
           {clock_minutes_sql("crs_dep_time")} AS due_out, {clock_minutes_sql("crs_arr_time")} AS due_in
    FROM flights_raw),
legs AS (SELECT * FROM records WHERE completed)"""


def _leg_sequence_sql(*tiebreakers: str) -> str:
    order_by = ", ".join(
        [
            "fl_date",
            "dep_minute NULLS FIRST",
            "origin_airport_id",
            "dep_late",
            "arr_late",
            *tiebreakers,
        ]
    )
    return f"""{LEGS},
flown AS (
    SELECT *, row_number() OVER aircraft AS leg_no,
           lag(dep_late) OVER aircraft AS prev_dep_late, lag(arr_late) OVER aircraft AS prev_arr_late,
           lag(origin_airport_id) OVER aircraft AS prev_origin, lag(dest_airport_id) OVER aircraft AS prev_dest
    FROM legs WINDOW aircraft AS (PARTITION BY tail_num ORDER BY {order_by})),
followers AS (SELECT * FROM flown WHERE leg_no > 1)"""


FLOWN = _leg_sequence_sql()


def _busier_half_sql(airport_col: str, late: str, table: str) -> str:
    return f"""
WITH {FLOWN},
counts AS (SELECT {airport_col} AS airport_id, count(*) AS flights, count(*) FILTER ({late}) AS delayed
       FROM {table} GROUP BY 1)
SELECT *, delayed / flights AS rate, row_number() OVER (ORDER BY rate DESC, airport_id)::INTEGER AS position
FROM counts WHERE flights > (SELECT median(flights) FROM counts)
"""


DEPARTURE_DELAY_RATES = _busier_half_sql("origin_airport_id", "dep_late", "legs")
ARRIVAL_DELAY_RATES = _busier_half_sql("dest_airport_id", "arr_late", "legs")
SOURCE_DELAY_AIRPORTS = _busier_half_sql(
    "origin_airport_id", "dep_late AND NOT prev_arr_late", "followers"
)

DEP_VS_ARR_RATES = f"""
SELECT airport_id, d.flights AS departures, d.rate AS dep_rate, a.flights AS arrivals, a.rate AS arr_rate
FROM ({DEPARTURE_DELAY_RATES}) d JOIN ({ARRIVAL_DELAY_RATES}) a USING (airport_id)
"""

DELAY_RATE_CORRELATION = f"""
SELECT count(*) AS airports,
       CASE WHEN count(DISTINCT dep_rate) > 1 AND count(DISTINCT arr_rate) > 1 THEN corr(dep_rate, arr_rate) END
           AS correlation
FROM ({DEP_VS_ARR_RATES})
"""

HALF_HOUR_DELAY_RATES = f"""
WITH {LEGS},
counts AS (
    SELECT origin_airport_id AS airport_id, count(*) AS flights, count(*) FILTER (dep_delay >= 30) AS delayed
    FROM legs GROUP BY 1),
rates AS (
    SELECT *, delayed / flights AS rate,
           (SELECT sum(delayed) / sum(flights) FROM counts other WHERE other.airport_id <> own.airport_id) AS other_rate
    FROM counts own)
SELECT airport_id, airport_code, flights, delayed, rate, other_rate,
       (rate - other_rate) / nullif(sqrt(other_rate * (1 - other_rate) / flights), 0) AS z_score
FROM rates LEFT JOIN airports USING (airport_id)
"""

ROLLING_AIRPORT_DELAY_RATE = f"""
WITH {LEGS}
SELECT DISTINCT origin_airport_id AS airport_id, fl_date,
       count(*) OVER today AS flights, avg(dep_late::INTEGER) OVER today AS rate,
       count(*) OVER earlier AS prior_flights, avg(dep_late::INTEGER) OVER earlier AS prior_rate
FROM legs
WINDOW today AS (PARTITION BY origin_airport_id, fl_date),
       earlier AS (PARTITION BY origin_airport_id ORDER BY fl_date
                   RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

AIRCRAFT_LEG_SEQUENCE = f"""
WITH {_leg_sequence_sql("dest_airport_id")}
SELECT tail_num, leg_no, fl_date, origin_airport_id, dest_airport_id, dep_late, arr_late, prev_arr_late,
       prev_dest = origin_airport_id AS connected
FROM followers
"""

DELAY_PROPAGATION = f"""
WITH {FLOWN}
SELECT count(*) AS legs, count(*) FILTER (prev_arr_late) AS prev_late,
       count(*) FILTER (prev_arr_late AND dep_late) AS prev_and_dep_late,
              prev_and_dep_late / nullif(prev_late, 0) AS rate
FROM followers
"""

DELAY_SOURCE_CONCENTRATION = f"""
WITH {FLOWN},
counts AS (
    SELECT origin_airport_id AS airport_id, count(*) AS source_delays
    FROM followers WHERE dep_late AND NOT prev_arr_late GROUP BY 1)
SELECT *, row_number() OVER worst::INTEGER AS position,
       sum(source_delays) OVER worst / sum(source_delays) OVER () AS cumulative_share,
       sum(source_delays) OVER worst - source_delays <= sum(source_delays) OVER () / 2 AS in_majority
FROM counts WINDOW worst AS (ORDER BY source_delays DESC, airport_id)
"""

CARRIER_BOTTLENECKS = f"""
WITH {_leg_sequence_sql("op_unique_carrier")},
counts AS (
    SELECT op_unique_carrier, origin_airport_id AS airport_id, count(*) AS flights,
           count(*) FILTER (dep_late AND NOT prev_arr_late) AS source_delays
    FROM followers GROUP BY ALL)
SELECT op_unique_carrier, row_number() OVER (carrier ORDER BY source_delays DESC, airport_id)::INTEGER AS position,
       airport_id, flights, source_delays, source_delays / sum(source_delays) OVER carrier AS share
FROM counts WHERE source_delays > 0 WINDOW carrier AS (PARTITION BY op_unique_carrier) QUALIFY position <= 3
"""

HUB_SIZE_PROPAGATION = f"""
WITH {FLOWN},
hubs AS (
    SELECT origin_airport_id FROM legs GROUP BY origin_airport_id, op_unique_carrier
    QUALIFY count(*) * 10 >= sum(count(*)) OVER (PARTITION BY op_unique_carrier)),
classes AS (
    SELECT origin_airport_id,
           CASE WHEN origin_airport_id IN (FROM hubs) THEN 'hub'
                WHEN count(*) > median(count(*)) OVER () THEN 'large' ELSE 'small' END AS airport_class
    FROM legs GROUP BY 1)
SELECT airport_class, count(DISTINCT origin_airport_id) AS airports, count(*) FILTER (prev_arr_late) AS prev_late,
       count(*) FILTER (prev_arr_late AND dep_late) AS passed_on, passed_on / nullif(prev_late, 0) AS rate
FROM flown JOIN classes USING (origin_airport_id) GROUP BY 1
"""

PROPAGATION_BY_TURNAROUND = f"""
WITH {LEGS},
turns AS (
    SELECT dep_late, due_out - lag(due_in) OVER aircraft AS ground, lag(arr_late) OVER aircraft AS came_late
    FROM legs WHERE tail_num IS NOT NULL AND due_out IS NOT NULL AND due_in IS NOT NULL
    WINDOW aircraft AS (PARTITION BY tail_num, fl_date
                        ORDER BY due_out, due_in, origin_airport_id, dest_airport_id, dep_late, arr_late)
    QUALIFY ground >= 0 AND origin_airport_id = lag(dest_airport_id) OVER aircraft)
SELECT least(ground // 15 * 15, 180) AS ground_minutes, count(*) AS turns, count(*) FILTER (came_late) AS late_in,
       count(*) FILTER (came_late AND dep_late) AS passed_on, passed_on / nullif(late_in, 0) AS rate
FROM turns GROUP BY 1
"""

DELAY_CHAINS = f"""
WITH {_leg_sequence_sql("dep_delay")},
late AS (SELECT *, coalesce(prev_dep_late AND prev_arr_late, false) AS continues FROM flown WHERE dep_late),
numbered AS (SELECT *, count_if(NOT continues) OVER (PARTITION BY tail_num ORDER BY leg_no) AS chain FROM late),
chains AS (
    SELECT arg_min(origin_airport_id, leg_no) AS airport_id, count(*) AS length,
           coalesce(sum(dep_delay) FILTER (continues), 0) AS minutes
    FROM numbered GROUP BY tail_num, chain)
SELECT airport_id, count(*) AS chains, max(length) AS longest, sum(length - 1)::BIGINT AS knock_on_legs,
       sum(minutes) AS knock_on_minutes
FROM chains GROUP BY 1
"""

NAMED_AIRPORT_LEADERBOARD = f"""
WITH boards AS (
    SELECT 'departure' AS board, * FROM ({DEPARTURE_DELAY_RATES})
    UNION ALL SELECT 'arrival', * FROM ({ARRIVAL_DELAY_RATES})
    UNION ALL SELECT 'source', * FROM ({SOURCE_DELAY_AIRPORTS}))
SELECT board, position, airport_id, city_name, airport_name, (delayed * 100000 // flights + 5) // 10 / 100 AS percentage
FROM boards LEFT JOIN airports USING (airport_id) WHERE position <= 3
"""

AIRPORT_RANK_SHIFT = f"""
SELECT airport_id, d.position AS dep_position, s.position AS source_position, s.position - d.position AS shift
FROM ({DEPARTURE_DELAY_RATES}) d JOIN ({SOURCE_DELAY_AIRPORTS}) s USING (airport_id)
"""

DELAY_DISTRIBUTION = """
SELECT fl_year, (15 * floor(arr_delay / 15))::BIGINT AS bin_start, count(*) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY fl_year) AS share
FROM flights_raw WHERE arr_delay IS NOT NULL GROUP BY 1, 2
"""

DELAY_PERCENTILES = """
SELECT fl_year, count(*) AS flights, quantile_cont(arr_delay, 0.5) AS p50, quantile_cont(arr_delay, 0.75) AS p75,
       quantile_cont(arr_delay, 0.9) AS p90, quantile_cont(arr_delay, 0.95) AS p95
FROM flights_raw WHERE arr_delay IS NOT NULL GROUP BY 1
"""

LONG_FLIGHTS = f"""
WITH {LEGS}
SELECT fl_date, op_unique_carrier, op_carrier_fl_num, tail_num, origin_airport_id, dest_airport_id, air_time,
       coalesce(diverted = 1, false) AS was_diverted,
       median(air_time) OVER (PARTITION BY origin_airport_id, dest_airport_id) AS route_median
FROM records QUALIFY air_time >= 800
"""

_UTC_LEGS = f"""
WITH {LEGS},
zones AS (
    SELECT airport_id AS origin_airport_id, time_zone FROM airports
    WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE length(name) <> 3 OR name IN ('UTC', 'GMT'))),
clocks AS (
    SELECT *, fl_date + to_minutes(due_out) AS local_time,
           timezone('UTC', timezone(time_zone, local_time)) AS by_later_offset,
           timezone('UTC', timezone(time_zone, local_time - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_earlier_offset
    FROM legs LEFT JOIN zones USING (origin_airport_id))
SELECT *,
       CASE WHEN timezone(time_zone, timezone('UTC', by_earlier_offset)) = local_time
            THEN by_earlier_offset ELSE by_later_offset END AS sched_dep_utc,
       sched_dep_utc + to_minutes(dep_delay::BIGINT) AS dep_utc,
       dep_utc + to_minutes(actual_elapsed_time::BIGINT) AS arr_utc
FROM clocks
"""

UTC_FLIGHT_TIMES = f"""
SELECT fl_date, tail_num, origin_airport_id, dest_airport_id, crs_dep_time, sched_dep_utc, dep_utc, arr_utc
FROM ({_UTC_LEGS})
"""

SPARE_AIRCRAFT_EFFECT = f"""
WITH flights_raw AS (SELECT DISTINCT * FROM main.flights_raw),
sequenced AS (
    SELECT *, lag(arr_utc) OVER aircraft AS landed, lag(dest_airport_id) OVER aircraft AS airport_id,
           lag(arr_delay) OVER aircraft AS inbound_delay
    FROM ({_UTC_LEGS}) WHERE tail_num IS NOT NULL AND arr_utc IS NOT NULL
    WINDOW aircraft AS (PARTITION BY tail_num ORDER BY dep_utc, sched_dep_utc, arr_utc, origin_airport_id,
                        dest_airport_id, op_unique_carrier, arr_delay NULLS FIRST)),
stays AS MATERIALIZED (SELECT *, row_number() OVER () AS stay FROM sequenced WHERE airport_id = origin_airport_id),
counted AS (
    SELECT s.stay, s.airport_id, s.dep_late, count(DISTINCT o.tail_num) AS spares
    FROM stays s LEFT JOIN stays o
      ON o.airport_id = s.airport_id AND o.op_unique_carrier = s.op_unique_carrier AND o.tail_num <> s.tail_num
     AND o.landed <= s.sched_dep_utc AND s.sched_dep_utc < o.dep_utc
     AND o.sched_dep_utc >= s.sched_dep_utc + INTERVAL 120 MINUTE
    WHERE s.inbound_delay > 15 GROUP BY ALL)
SELECT airport_id, spares, count(*) AS late_in, count(*) FILTER (dep_late) AS passed_on, passed_on / late_in AS rate
FROM counted GROUP BY 1, 2
"""

SCHEDULE_BUFFER_SAVINGS = f"""
WITH RECURSIVE {LEGS},
delays AS (SELECT DISTINCT *, greatest(dep_delay, 0) AS d, greatest(arr_delay, 0) AS a FROM legs),
sequenced AS MATERIALIZED (
    SELECT tail_num, op_unique_carrier, origin_airport_id AS airport_id, d, row_number() OVER aircraft AS n,
           least(d, lag(d, 1, 0) OVER aircraft, lag(a, 1, 0) OVER aircraft) AS inherited
    FROM delays WHERE tail_num IS NOT NULL
    WINDOW aircraft AS (PARTITION BY tail_num
                        ORDER BY fl_date, crs_dep_time NULLS FIRST, origin_airport_id, op_unique_carrier, d, a)),
chained AS (SELECT *, max(n) FILTER (inherited = 0) OVER (PARTITION BY tail_num ORDER BY n) AS start FROM sequenced),
buffers AS (SELECT unnest([15, 30, 60]) AS buffer_minutes),
walk AS (
    SELECT DISTINCT op_unique_carrier, airport_id, buffer_minutes, tail_num, start AS n,
           0::DOUBLE AS d, false AS buffered, 0::DOUBLE AS saving
    FROM chained, buffers WHERE inherited > 0
    UNION ALL
    SELECT w.op_unique_carrier, w.airport_id, buffer_minutes, w.tail_num, s.n, s.d,
           s.op_unique_carrier = w.op_unique_carrier AND s.airport_id = w.airport_id AS gets_buffer,
           least(inherited, w.saving + buffer_minutes * gets_buffer::INTEGER)
    FROM walk w JOIN sequenced s ON s.tail_num = w.tail_num AND s.n = w.n + 1 AND inherited > 0),
saved AS (
    SELECT op_unique_carrier, airport_id, buffer_minutes, sum(saving) AS everywhere,
           sum(saving) FILTER (NOT buffered) AS downstream, count(*) FILTER (d > 15 AND d - saving <= 15) AS rescued
    FROM walk GROUP BY ALL),
plans AS (
    SELECT op_unique_carrier, origin_airport_id AS airport_id, buffer_minutes, count(*) AS buffered_legs
    FROM delays, buffers GROUP BY ALL)
SELECT plans.*, coalesce(everywhere, 0) AS saved_minutes, coalesce(downstream, 0) AS downstream_minutes,
       coalesce(rescued, 0) AS rescued_legs
FROM plans LEFT JOIN saved USING (op_unique_carrier, airport_id, buffer_minutes)
"""

DELAY_BY_TIME_OF_DAY = f"""
WITH {LEGS}
SELECT day_of_week, CASE due_out WHEN 1440 THEN 23 ELSE due_out // 60 END AS dep_hour, count(*) AS flights,
       avg(dep_late::INTEGER) AS late_rate, avg(dep_delay) AS mean_dep_delay,
       sum(coalesce(late_aircraft_delay, 0)) AS late_aircraft_minutes
FROM legs GROUP BY ALL
"""

CONGESTION_DELAY = f"""
WITH {LEGS},
loaded AS (
    SELECT *, count(*) OVER (PARTITION BY origin_airport_id ORDER BY fl_date + to_minutes(due_out)
                             RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING) AS nearby
    FROM records WHERE due_out IS NOT NULL)
SELECT origin_airport_id AS airport_id, (2 ** floor(log2(nearby)))::BIGINT AS load_band, count(*) AS flights,
       avg(dep_late::INTEGER) AS late_rate, avg(taxi_out) AS mean_taxi_out
FROM loaded WHERE completed GROUP BY ALL
"""

WEATHER_DELAY_SIDE = f"""
WITH {LEGS},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id, coalesce(weather_delay > 0, false) AS weather
       FROM legs),
visits AS (SELECT DISTINCT id, fl_date, weather, unnest([origin_airport_id, dest_airport_id]) AS airport FROM numbered),
rated AS (
    SELECT fl_date, tail_num, origin_airport_id, dest_airport_id, weather_delay,
           (SELECT coalesce(avg(v.weather::INTEGER), 0) FROM visits v
            WHERE v.fl_date = n.fl_date AND airport = origin_airport_id AND v.id <> n.id) AS origin_rate,
           (SELECT coalesce(avg(v.weather::INTEGER), 0) FROM visits v
            WHERE v.fl_date = n.fl_date AND airport = dest_airport_id AND v.id <> n.id) AS dest_rate
    FROM numbered n WHERE weather)
SELECT *, CASE sign(origin_rate - dest_rate) WHEN 1 THEN 'origin' WHEN -1 THEN 'destination' ELSE 'unclear' END AS side
FROM rated
"""

DELAY_CAUSE_ROLLUP = f"""
WITH {LEGS}
SELECT origin_airport_id, op_unique_carrier, count(*) AS flights, count(*) FILTER (arr_late) AS late_arrivals,
       sum(coalesce(carrier_delay, 0)) AS carrier_minutes, sum(coalesce(weather_delay, 0)) AS weather_minutes,
       sum(coalesce(nas_delay, 0)) AS nas_minutes, sum(coalesce(security_delay, 0)) AS security_minutes,
       sum(coalesce(late_aircraft_delay, 0)) AS late_aircraft_minutes
FROM legs GROUP BY CUBE (origin_airport_id, op_unique_carrier) HAVING flights > 0
"""

EXCLUDED_LEG_RATES = f"""
WITH {LEGS}
SELECT origin_airport_id AS airport_id, count(*) AS scheduled, count(*) FILTER (cancelled = 1) AS cancelled_legs,
       count(*) FILTER (cancelled = 1 AND cancellation_code = 'B') AS weather_cancelled,
       count(*) FILTER (diverted = 1 AND cancelled IS DISTINCT FROM 1) AS diverted_legs,
       (cancelled_legs + diverted_legs) / scheduled AS excluded_rate,
       avg((dep_late OR NOT completed)::INTEGER) AS disrupted_rate
FROM records GROUP BY 1
"""

FLIGHT_QUALITY_REPORT = f"""
WITH {LEGS}
SELECT fl_year, fl_month, count(*) AS legs, count(*) - count(DISTINCT records) AS repeated,
       count(*) FILTER (completed AND tail_num IS NULL) AS no_tail,
       count(*) FILTER (completed AND dep_minute + arr_minute IS NULL) AS bad_clock,
       count(*) FILTER (completed AND dep_delay + arr_delay IS NULL) AS no_delay,
       count(*) FILTER (completed AND taxi_out + air_time + taxi_in <> actual_elapsed_time) AS bad_elapsed,
       count(*) FILTER (completed AND arr_delay <> list_sum(
           [carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay])) AS bad_causes
FROM records GROUP BY 1, 2
"""

AIRPORT_BLAME_RANK = f"""
WITH RECURSIVE {FLOWN},
nodes AS MATERIALIZED (SELECT origin_airport_id AS airport_id, 1 / count(*) OVER () AS even FROM legs GROUP BY 1),
edges AS MATERIALIZED (
    SELECT origin_airport_id AS source, prev_origin AS target, count(*) AS weight,
           count(*) / sum(count(*)) OVER (PARTITION BY origin_airport_id) AS share
    FROM followers WHERE dep_late AND prev_arr_late GROUP BY 1, 2),
ranks(step, airport_id, blame) AS (
    SELECT 0, airport_id, even FROM nodes
    UNION ALL
    SELECT step + 1, airport_id, 0.85 * coalesce(flow, 0) + even * (1 - 0.85 * sum(coalesce(flow, 0)) OVER ())
    FROM ranks JOIN nodes USING (airport_id)
    LEFT JOIN (SELECT target, sum(share * blame) AS flow FROM edges JOIN ranks ON source = airport_id GROUP BY 1)
           ON target = airport_id
    WHERE step < 200)
SELECT airport_id, (SELECT coalesce(sum(weight), 0)::BIGINT FROM edges WHERE target = airport_id) AS passed_on, blame
FROM ranks WHERE step = 200
"""

DELAY_SPREAD_REACH = f"""
WITH RECURSIVE {LEGS},
busiest AS (SELECT origin_airport_id FROM legs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
carrying AS MATERIALIZED (SELECT * FROM legs WHERE dep_late AND arr_late AND arr_minute > dep_minute),
paths(fl_date, airport_id, hops, arrived) AS (
    SELECT fl_date, dest_airport_id, 1, arr_time FROM carrying JOIN busiest USING (origin_airport_id)
    UNION
    SELECT fl_date, dest_airport_id, hops + 1, arr_time FROM paths JOIN carrying USING (fl_date)
    WHERE origin_airport_id = airport_id AND dep_time >= arrived)
SELECT fl_date, airport_id, min(hops) AS min_legs, min(arrived) AS earliest_arr_time
FROM paths WHERE airport_id NOT IN (FROM busiest) GROUP BY ALL
"""

EXPORT_FLIGHT_YEAR_CSV = f"""
WITH {LEGS}
SELECT fl_date, nullif(op_unique_carrier, '') AS op_unique_carrier, nullif(tail_num, '') AS tail_num,
       nullif(o.airport_name, '') AS origin_name, nullif(d.airport_name, '') AS dest_name,
       dep_delay, arr_delay, air_time, weather_delay, cancelled, diverted
FROM records LEFT JOIN airports o ON o.airport_id = origin_airport_id
             LEFT JOIN airports d ON d.airport_id = dest_airport_id
WHERE fl_year = 2025
"""

SPLIT_LINES = """
SELECT *, string_split(header_line, ',') AS names,
       [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM flight_files JOIN flight_lines USING (file_id)
"""

INFER_FLIGHT_CSV_TYPES = rf"""
WITH cells AS (
    SELECT unnest(names) AS column_name, unnest(fields) AS value
    FROM ({SPLIT_LINES}) WHERE len(fields) = len(names) AND line_text <> header_line),
named AS (SELECT unnest(string_split(header_line, ',')) AS column_name FROM flight_files),
headers AS (SELECT column_name, count(*) AS files FROM named GROUP BY 1)
SELECT column_name, files, count(value) AS filled,
       count(*) FILTER (NOT regexp_full_match(value, '-?\d+(\.\d+)?')) AS non_numeric,
       CASE WHEN filled = 0 OR non_numeric > 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, '-?\d{{1,18}}')) THEN 'bigint' ELSE 'double' END AS inferred_type
FROM headers LEFT JOIN cells USING (column_name) GROUP BY 1, 2
"""

_TEXTS = ", ".join(
    f"fields[list_position(names, '{header}')] AS {name}"
    for name, header in FLIGHT_HEADERS.items()
)
_NUMBERS = {
    field.name: field.dataType for field in FLIGHTS_RAW if field.dataType != TEXT
}
_CASTS = ", ".join(
    f"try_cast({name} AS {dtype.simpleString()}) AS {name}"
    for name, dtype in _NUMBERS.items()
)


def _type_check_sql(name: str) -> str:
    pattern = r"-?\d+(\.\d+)?" if _NUMBERS[name] == DOUBLE else r"-?\d+"
    cast_expr = f"try_cast({name} AS {_NUMBERS[name].simpleString()})"
    return f"({name} IS NULL OR regexp_full_match({name}, '{pattern}') AND isfinite({cast_expr}))"


WELL_FORMED_LINES = f"""
WITH texts AS (
    SELECT file_id, file_name, data_month, downloaded_at, line_id, {_TEXTS} FROM ({SPLIT_LINES})
    WHERE len(fields) = len(names) AND list_has_all(names, {list(FLIGHT_HEADERS.values())})),
typed AS (SELECT * REPLACE ({_CASTS}) FROM texts WHERE {" AND ".join(map(_type_check_sql, _NUMBERS))})
SELECT * FROM typed
WHERE fl_year BETWEEN 1 AND 9999 AND try(make_date(fl_year, fl_month, day_of_month)) IS NOT NULL
  AND op_unique_carrier IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
"""

UPSERT_FLIGHT_LEGS = f"""
SELECT make_date(fl_year, fl_month, day_of_month) AS fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id,
       dest_airport_id, tail_num, dep_delay, arr_delay, coalesce(cancelled = 1, false) AS cancelled, file_name
FROM ({WELL_FORMED_LINES})
QUALIFY row_number() OVER (PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id,
       dest_airport_id
                           ORDER BY downloaded_at DESC, line_id DESC) = 1
"""
