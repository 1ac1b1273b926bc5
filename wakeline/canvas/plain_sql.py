"""Single-node reference implementations of the canvas reports in DuckDB SQL.

Each query defines the expected output of the report of the same name, without optimizing for skew or scale.
The tests validate the Spark jobs against these queries.
"""

RANGES = """ranges(range_start, range_end) AS (VALUES
    (TIMESTAMP '2022-04-02 12:00', TIMESTAMP '2022-04-02 13:00'),
    (TIMESTAMP '2022-04-03 13:00', TIMESTAMP '2022-04-03 16:00'),
    (TIMESTAMP '2022-04-03 15:00', TIMESTAMP '2022-04-03 21:00'))"""

_INSIDE = f"""{RANGES},
inside AS (SELECT * FROM placements JOIN ranges ON placed_at > range_start AND placed_at < range_end)"""

_ON_CANVAS = "x BETWEEN 0 AND 1999 AND y BETWEEN 0 AND 1999"

PAINTED = f"""painted AS (
    SELECT * REPLACE (upper(pixel_color) AS pixel_color) FROM placements
    WHERE {_ON_CANVAS} AND regexp_full_match(pixel_color, '#[0-9A-Fa-f]{{6}}')),
timed_painted AS (SELECT * FROM painted WHERE placed_at IS NOT NULL)"""

GAPS = """gaps AS (
    SELECT user_id, placed_at, row_number() OVER history AS seq,
           (epoch_us(placed_at) - epoch_us(lag(placed_at) OVER history)) // 1000000 AS gap
    FROM placements WHERE placed_at IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY placed_at))"""

USER_MEASURES = f"""
WITH {GAPS},
spots AS (SELECT user_id, count(*) AS events, count(DISTINCT [coordinate]) AS unique_coords
       FROM placements GROUP BY ALL),
paces AS (SELECT user_id, avg(gap) AS mean_gap FROM gaps GROUP BY ALL)
SELECT spots.user_id, events, mean_gap, unique_coords,
       events > 50 AND coalesce(mean_gap <= 305, false) AS by_cadence,
       events > 50 AND unique_coords * 20 < events AS by_same_spot
FROM spots LEFT JOIN paces ON spots.user_id IS NOT DISTINCT FROM paces.user_id
"""

PARSED_EXPORT = r"""
WITH texts AS (SELECT nullif(COLUMNS(*), '') AS '\0' FROM placements_raw),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(placed_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? UTC')
                 AND placed_at >= '0001' THEN try_cast(placed_at[:-5] AS TIMESTAMP) END AS time,
           try_cast(regexp_extract(coordinate, '^([+-]?\d+),([+-]?\d+)(,|$)', 1) AS INTEGER) AS first_number,
           try_cast(regexp_extract(coordinate, '^([+-]?\d+),([+-]?\d+)(,|$)', 2) AS INTEGER) AS second_number
    FROM texts)
SELECT * EXCLUDE (first_number, second_number),
       CASE WHEN second_number IS NOT NULL THEN first_number END AS x,
       CASE WHEN first_number IS NOT NULL THEN second_number END AS y
FROM parsed
"""

MOST_PLACED_PER_REQUEST = r"""
WITH parsed AS (
    SELECT request_id, coalesce(closed, 'neither') AS closed,
           CASE WHEN regexp_full_match(COLUMNS('_hour'), '\d{4}-\d\d-\d\d ([01]\d|2[0-3])')
                  AND COLUMNS('_hour') >= '0001'
                THEN try_cast(COLUMNS('_hour') || ':00:00' AS TIMESTAMP) END
    FROM range_requests),
checked AS (
    SELECT *, CASE WHEN start_hour IS NULL OR end_hour IS NULL THEN 'bad_time'
                   WHEN end_hour <= start_hour THEN 'bad_order'
                   WHEN closed NOT IN ('both', 'left', 'neither') THEN 'bad_rule' ELSE 'ok' END AS status
    FROM parsed),
inside AS (
    SELECT request_id AS id, pixel_color, coordinate
    FROM checked JOIN placements ON placed_at BETWEEN start_hour AND end_hour
    WHERE status = 'ok' AND (placed_at > start_hour OR closed <> 'neither')
           AND (placed_at < end_hour OR closed = 'both'))
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN (SELECT count(*) FROM inside WHERE id = request_id) END AS placements,
       (SELECT pixel_color FROM inside WHERE id = request_id AND pixel_color IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS pixel_color,
       (SELECT coordinate FROM inside WHERE id = request_id AND coordinate IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS coordinate
FROM checked
"""

COLOR_RANKING = f"""
WITH {_INSIDE},
reach AS (
    SELECT range_start, pixel_color, count(DISTINCT [user_id]) AS users
    FROM inside WHERE pixel_color IS NOT NULL GROUP BY ALL)
SELECT range_start, pixel_color, color_name, users,
       row_number() OVER (PARTITION BY range_start ORDER BY users DESC, pixel_color)::INTEGER AS position
FROM reach LEFT JOIN palette USING (pixel_color)
"""

AVG_SESSION_LENGTH = f"""
WITH {_INSIDE},
gaps AS (
    SELECT range_start, user_id, placed_at,
           (epoch_us(placed_at) - epoch_us(lag(placed_at) OVER (own ORDER BY placed_at))) // 1000000 AS gap
    FROM inside WINDOW own AS (PARTITION BY range_start, user_id) QUALIFY count(*) OVER own >= 2),
numbered AS (
    SELECT *, count_if(coalesce(gap > 900, true)) OVER (PARTITION BY range_start, user_id ORDER BY placed_at) AS session
    FROM gaps),
sessions AS (
    SELECT range_start, coalesce(sum(gap), 0) AS seconds, coalesce(sum(gap) FILTER (gap <= 900), 0) AS active
    FROM numbered GROUP BY range_start, user_id, session)
SELECT range_start, count(seconds) AS sessions, avg(seconds) AS avg_seconds, avg(active) AS avg_active_seconds
FROM ranges LEFT JOIN sessions USING (range_start) GROUP BY ALL
"""

ACTIVITY_PERCENTILES = f"""
WITH {_INSIDE},
per_user AS (SELECT range_start, count(*) AS pixels FROM inside GROUP BY range_start, user_id),
sorted AS (
    SELECT range_start, count(pixels) AS users, list(pixels ORDER BY pixels) AS counts
    FROM ranges LEFT JOIN per_user USING (range_start) GROUP BY ALL)
SELECT range_start, users,
       counts[floor((users - 1) * 0.50 + 0.5)::BIGINT + 1] AS p50,
       counts[floor((users - 1) * 0.75 + 0.5)::BIGINT + 1] AS p75,
       counts[floor((users - 1) * 0.90 + 0.5)::BIGINT + 1] AS p90,
       counts[floor((users - 1) * 0.99 + 0.5)::BIGINT + 1] AS p99
FROM sorted
"""

FIRST_TIME_USERS = f"""
WITH {RANGES}, firsts AS (SELECT min(placed_at) AS first_at FROM placements GROUP BY user_id)
SELECT range_start, count(first_at) AS users
FROM ranges LEFT JOIN firsts ON first_at > range_start AND first_at < range_end GROUP BY ALL
"""

ENGAGEMENT_REPORT = f"""
SELECT metric, label, value::DOUBLE AS value FROM (
    SELECT range_start, 'color_' || position AS metric, color_name AS label, users AS value
    FROM ({COLOR_RANKING}) WHERE position <= 3
    UNION ALL SELECT range_start, 'avg_session_seconds', NULL, avg_seconds FROM ({AVG_SESSION_LENGTH})
    UNION ALL SELECT range_start, unnest(['p50', 'p75', 'p90', 'p99']), NULL, unnest([p50, p75, p90, p99])
              FROM ({ACTIVITY_PERCENTILES})
    UNION ALL SELECT range_start, 'first_time_users', NULL, users FROM ({FIRST_TIME_USERS}))
WHERE range_start = TIMESTAMP '2022-04-03 15:00'
"""

HOURLY_ENGAGEMENT = """
WITH timed AS (
    SELECT user_id, date_trunc('hour', placed_at) AS hour_start,
           min(hour_start) OVER (PARTITION BY user_id) AS first_hour
    FROM placements WHERE placed_at IS NOT NULL),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM timed),
counts AS (
    SELECT hour_start, count(first_hour) AS placements,
           count(DISTINCT [user_id]) FILTER (first_hour IS NOT NULL) AS active_users,
           count(DISTINCT [user_id]) FILTER (first_hour = hour_start) AS new_users
    FROM hours LEFT JOIN timed USING (hour_start) GROUP BY ALL)
SELECT *, sum(new_users) OVER (ORDER BY hour_start)::BIGINT AS users_so_far FROM counts
"""

COHORT_RETENTION = """
WITH timed AS (
    SELECT user_id, date_trunc('hour', placed_at) AS hour_start,
           min(hour_start) OVER (PARTITION BY user_id) AS cohort_hour
    FROM placements WHERE placed_at IS NOT NULL),
counts AS (
    SELECT cohort_hour, date_diff('hour', cohort_hour, hour_start)::INTEGER AS hours_later,
           count(DISTINCT [user_id]) AS users
    FROM timed GROUP BY ALL)
SELECT *, users / first(users) OVER (PARTITION BY cohort_hour ORDER BY hours_later) AS retention FROM counts
"""

EVENT_GAPS = f"""
WITH {GAPS}
SELECT user_id, seq, placed_at, gap AS gap_seconds FROM gaps QUALIFY count(*) OVER (PARTITION BY user_id) >= 2
"""

USER_SESSIONS = f"""
WITH {GAPS},
numbered AS (
    SELECT *, count_if(coalesce(gap > 900, true)) OVER (PARTITION BY user_id ORDER BY seq)::BIGINT AS session_id
    FROM gaps)
SELECT user_id, session_id, min(placed_at) AS started_at, max(placed_at) AS ended_at, count(*) AS events,
       coalesce(sum(gap) FILTER (gap <= 900), 0)::BIGINT AS active_seconds, max(gap) FILTER (gap > 900) AS opening_gap
FROM numbered GROUP BY ALL
"""

CONCURRENT_SESSIONS = f"""
WITH minutes AS (
    SELECT date_trunc('minute', started_at) AS first_minute,
           unnest(generate_series(first_minute, ended_at, INTERVAL 1 MINUTE)) AS minute_start
    FROM ({USER_SESSIONS}))
SELECT minute_start, count(*) AS open_sessions, count(*) FILTER (minute_start = first_minute) AS started_sessions
FROM minutes GROUP BY ALL
"""

CADENCE_SUSPECTS = (
    f"SELECT user_id, events, mean_gap FROM ({USER_MEASURES}) WHERE by_cadence"
)

SAME_SPOT_SUSPECTS = f"""
SELECT user_id, events, unique_coords, unique_coords / events AS ratio FROM ({USER_MEASURES}) WHERE by_same_spot
"""

CADENCE_STREAKS = f"""
WITH {GAPS},
numbered AS (SELECT *, count_if(coalesce(gap > 305, true)) OVER (PARTITION BY user_id ORDER BY seq) AS streak FROM gaps)
SELECT user_id, min(placed_at) AS started_at, max(placed_at) AS ended_at, count(*) AS events,
       count(*) FILTER (gap < 300) AS too_fast
FROM numbered GROUP BY user_id, streak HAVING events > 50
"""

SUSPECT_COLOR_IMPACT = f"""
WITH judged AS (SELECT user_id AS account, by_cadence OR by_same_spot AS suspect FROM ({USER_MEASURES}))
SELECT pixel_color, count(*) AS placements, count(*) FILTER (suspect) AS suspect_placements,
       avg(suspect::INTEGER) AS suspect_share, count(DISTINCT [user_id]) FILTER (NOT suspect) AS other_users
FROM placements JOIN judged ON user_id IS NOT DISTINCT FROM account WHERE pixel_color IS NOT NULL GROUP BY ALL
"""

COORDINATED_USER_GROUPS = f"""
WITH RECURSIVE slots AS (
    SELECT DISTINCT user_id, date_trunc('second', placed_at) AS moment, x // 50 AS area_x, y // 50 AS area_y
    FROM placements
    WHERE {_ON_CANVAS} AND user_id IN (SELECT user_id FROM placements GROUP BY 1 HAVING count(*) > 50)),
links AS (
    SELECT a.user_id, b.user_id AS partner FROM slots a JOIN slots b USING (moment, area_x, area_y)
    WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(*) >= 5),
reached(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION SELECT reached.user_id, partner FROM reached JOIN links ON other = links.user_id)
SELECT user_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.user_id = reached.user_id) AS links
FROM reached GROUP BY user_id
"""

ALL_SIMILAR_PAINTERS = f"""
WITH cells AS (SELECT DISTINCT user_id, x, y FROM placements WHERE user_id IS NOT NULL AND {_ON_CANVAS}),
footprints AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM cells QUALIFY size >= 20)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_cells,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM footprints a JOIN footprints b USING (x, y) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING similarity >= 0.5
"""

FIRST_PIXEL_CANVAS = f"""
WITH {PAINTED}
SELECT x, y, placed_at, pixel_color, ('0x' || pixel_color[2:3])::INTEGER / 255 AS r,
       ('0x' || pixel_color[4:5])::INTEGER / 255 AS g, ('0x' || pixel_color[6:7])::INTEGER / 255 AS b
FROM painted QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY placed_at NULLS LAST, pixel_color) = 1
"""

EARLY = f"""{_ON_CANVAS} AND (
    placed_at <= TIMESTAMP '2022-04-01 13:10' OR x > 1000 AND placed_at <= TIMESTAMP '2022-04-02 16:35'
    OR y > 1000 AND placed_at <= TIMESTAMP '2022-04-03 19:10')"""

EARLY_ACTIVITY_MASK = (
    f"SELECT x, y, count(*) AS placements FROM placements WHERE {EARLY} GROUP BY ALL"
)

FINAL_CANVAS_RASTER = f"""
WITH {PAINTED},
latest AS (
    SELECT x, y, pixel_color FROM timed_painted
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY placed_at DESC, pixel_color DESC) = 1),
grid AS (SELECT (range % 2000)::INTEGER AS x, (range // 2000)::INTEGER AS y FROM range(4000000))
SELECT y, count(pixel_color)::INTEGER AS painted,
       string_agg(coalesce(pixel_color[2:], 'FFFFFF'), '' ORDER BY x) AS pixels
FROM grid LEFT JOIN latest USING (x, y) GROUP BY y
"""

CANVAS_TIMELAPSE = f"""
WITH {PAINTED},
states AS (
    SELECT date_trunc('hour', placed_at) + INTERVAL 1 HOUR AS frame_at, x, y, pixel_color FROM timed_painted
    QUALIFY row_number() OVER (PARTITION BY x, y, frame_at ORDER BY placed_at DESC, pixel_color DESC) = 1)
SELECT *, lag(pixel_color, 1, '#FFFFFF') OVER (PARTITION BY x, y ORDER BY frame_at) AS previous_color
FROM states QUALIFY pixel_color <> previous_color
"""

CANVAS_COLOR_REGIONS = f"""
WITH RECURSIVE {PAINTED},
cells AS (
    SELECT x, y, pixel_color, y * 2000 + x AS id FROM timed_painted
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY placed_at, pixel_color) = 1),
around AS (SELECT id, pixel_color, x + unnest([1, -1, 0, 0]) AS x, y + unnest([0, 0, 1, -1]) AS y FROM cells),
edges AS (SELECT around.id, cells.id AS next FROM around JOIN cells USING (x, y, pixel_color)),
reached(origin, id) AS (
    SELECT id, id FROM cells WHERE id NOT IN (SELECT id FROM edges WHERE next < id)
    UNION SELECT origin, next FROM reached JOIN edges USING (id)),
labelled AS (SELECT id, min(origin) AS anchor FROM reached GROUP BY id)
SELECT anchor % 2000 AS anchor_x, anchor // 2000 AS anchor_y, pixel_color, count(*) AS cells,
       max(x) - min(x) + 1 AS width, max(y) - min(y) + 1 AS height, count(*) / (width * height) AS fill
FROM cells JOIN labelled USING (id) GROUP BY anchor, pixel_color HAVING count(*) >= 10
"""

STAGE_OPENINGS = f"""
WITH staged AS (
    SELECT *, CASE WHEN y >= 1000 THEN 3 WHEN x >= 1000 THEN 2 ELSE 1 END AS stage,
           min(placed_at) OVER (PARTITION BY stage) AS opened_at
    FROM placements WHERE {_ON_CANVAS})
SELECT stage, opened_at, count(*) AS rush_placements, count(DISTINCT [user_id]) AS rush_users,
       count(DISTINCT (x, y)) AS rush_cells
FROM staged WHERE placed_at <= opened_at + INTERVAL 10 MINUTE GROUP BY ALL
"""

ACTIVITY_HEATMAP = f"""
WITH zoomed AS (SELECT *, unnest([10, 100, 1000]) AS tile_size FROM placements WHERE {_ON_CANVAS}),
tiled AS (
    SELECT *, x // tile_size AS tile_x, y // tile_size AS tile_y,
           count(pixel_color) OVER (PARTITION BY tile_size, tile_x, tile_y, pixel_color) AS uses
    FROM zoomed)
SELECT tile_size, tile_x, tile_y, count(*) AS placements, count(DISTINCT [user_id]) AS users,
       first(pixel_color ORDER BY uses DESC, pixel_color) AS top_color
FROM tiled GROUP BY ALL
"""

PIXEL_LIFETIMES = f"""
WITH {PAINTED},
kept AS (SELECT x, y, placed_at, max(pixel_color) AS pixel_color FROM timed_painted GROUP BY ALL),
lives AS (
    SELECT pixel_color,
           (epoch_us(lead(placed_at) OVER (PARTITION BY x, y ORDER BY placed_at)) - epoch_us(placed_at))
                  // 1000000 AS life
    FROM kept)
SELECT pixel_color, count(life) AS overwritten, count(*) - count(life) AS surviving,
       avg(life) AS mean_seconds, median(life) AS median_seconds
FROM lives GROUP BY ALL
"""

CONTESTED_CELLS = f"""
WITH {PAINTED},
steps AS (
    SELECT *, pixel_color <> lag(pixel_color) OVER (PARTITION BY x, y ORDER BY placed_at, pixel_color) AS flipped
    FROM timed_painted),
cells AS (
    SELECT x, y, count(*) FILTER (flipped) AS flips, count(*) AS placements, count(DISTINCT [user_id]) AS users
    FROM steps GROUP BY ALL)
SELECT row_number() OVER (ORDER BY flips DESC, x, y)::INTEGER AS position, *
FROM cells WHERE flips > 0 QUALIFY position <= 100
"""

RECTANGLE_OVERWRITES = r"""
WITH marked AS (
    SELECT *, coalesce(regexp_full_match(coordinate, '\d{1,4}(,\d{1,4}){3}'), false) AS is_rectangle
    FROM placements WHERE placed_at IS NOT NULL),
rectangles AS (
    SELECT DISTINCT placed_at, coordinate, try_cast(string_split(coordinate, ',') AS INTEGER[]) AS corners
    FROM marked WHERE is_rectangle)
SELECT r.placed_at, r.coordinate, count(p.x) AS placements,
       count(DISTINCT [p.user_id]) FILTER (p.x IS NOT NULL) AS users,
       count(DISTINCT [p.x, p.y]) FILTER (p.x IS NOT NULL) AS cells
FROM rectangles r LEFT JOIN (FROM marked WHERE NOT is_rectangle) p
  ON p.x BETWEEN corners[1] AND corners[3] AND p.y BETWEEN corners[2] AND corners[4]
 AND p.placed_at < r.placed_at AND p.placed_at >= r.placed_at - INTERVAL 1 HOUR
GROUP BY ALL
"""

PLACEMENT_QUALITY_REPORT = f"""
WITH checked AS (
    SELECT *, coalesce(regexp_full_match(pixel_color, '#[0-9A-Fa-f]{{6}}'), false) AS is_color FROM ({PARSED_EXPORT})),
counts AS (
    SELECT count(*) AS total,
           count(*) FILTER (time IS NULL) AS bad_time,
           count(*) FILTER (user_id IS NULL) AS no_user,
           count(*) FILTER (NOT is_color) AS bad_color,
           count(*) FILTER (is_color AND pixel_color NOT IN (SELECT pixel_color FROM palette)) AS unknown_color,
           count(*) FILTER (x IS NULL) AS bad_coordinate,
           count(*) FILTER (NOT ({_ON_CANVAS})) AS off_canvas,
           count(*) FILTER (x IS NOT NULL AND len(string_split(coordinate, ',')) > 2) AS extra_tokens,
           count(*) - count(DISTINCT [placed_at, user_id, pixel_color, coordinate]) AS repeated
    FROM checked)
SELECT check_name, failed, total FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total) INTO NAME check_name VALUE failed)
"""
