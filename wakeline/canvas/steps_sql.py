"""Reference DuckDB SQL for the individual canvas steps. Tests compare the Spark results against these queries."""

from wakeline.canvas.plain_sql import EARLY, GAPS, PAINTED, PARSED_EXPORT, USER_SESSIONS

PLACEMENTS = "SELECT * FROM placements"

PLACEMENT_COUNT = "SELECT count(*) AS placements FROM placements"

PARSED_TIMES = f"""
SELECT raw.placed_at AS time_text, time AS placed_at
FROM placements_raw raw LEFT JOIN (SELECT DISTINCT placed_at, time FROM ({PARSED_EXPORT})) USING (placed_at)
"""

PARSED_CELLS = f"""
SELECT coordinate, x, y
FROM placements_raw LEFT JOIN (SELECT DISTINCT coordinate, x, y FROM ({PARSED_EXPORT})) USING (coordinate)
"""

PLACEMENTS_IN_RANGE = """
SELECT * FROM placements WHERE placed_at > TIMESTAMP '2022-04-03 15:00' AND placed_at < TIMESTAMP '2022-04-03 21:00'
"""

EARLY_PLACEMENTS = f"SELECT * FROM placements WHERE {EARLY}"

RETURNING_USERS_PLACEMENTS = (
    "SELECT * FROM placements QUALIFY count(*) OVER (PARTITION BY user_id) >= 2"
)

PLACEMENTS_WITH_SESSION = f"""
SELECT p.*, session_id FROM placements p JOIN ({USER_SESSIONS}) s
  ON p.user_id IS NOT DISTINCT FROM s.user_id AND placed_at BETWEEN started_at AND ended_at
"""

PIXEL_CHANNELS = f"""
WITH {PAINTED}
SELECT placed_at, x, y, pixel_color, ('0x' || pixel_color[2:3])::INTEGER / 255 AS r,
       ('0x' || pixel_color[4:5])::INTEGER / 255 AS g, ('0x' || pixel_color[6:7])::INTEGER / 255 AS b
FROM painted
"""

PLACEMENTS_PER_USER = "SELECT user_id, count(*) AS events FROM placements GROUP BY 1"

HEAVY_USERS = f"{PLACEMENTS_PER_USER} HAVING events > 50"

OVERALL_ACTIVITY_PERCENTILES = f"""
WITH sorted AS (SELECT count(*) AS users, list(events ORDER BY events) AS counts FROM ({PLACEMENTS_PER_USER}))
SELECT users,
       counts[floor((users - 1) * 0.50 + 0.5)::BIGINT + 1] AS p50,
       counts[floor((users - 1) * 0.75 + 0.5)::BIGINT + 1] AS p75,
       counts[floor((users - 1) * 0.90 + 0.5)::BIGINT + 1] AS p90,
       counts[floor((users - 1) * 0.99 + 0.5)::BIGINT + 1] AS p99
FROM sorted
"""

USER_FIRST_TIMES = "SELECT user_id, min(placed_at) AS first_at FROM placements WHERE placed_at IS NOT NULL GROUP BY 1"

USER_FIRST_PIXELS = """
SELECT user_id, placed_at, pixel_color, coordinate FROM placements
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY placed_at, pixel_color, coordinate) = 1
"""

USER_MEAN_GAPS = (
    f"WITH {GAPS} SELECT user_id, avg(gap) AS mean_gap FROM gaps GROUP BY 1"
)

DAILY_ACTIVE_SESSION_LENGTH = f"""
SELECT started_at::DATE AS day, count(*) AS sessions, avg(active_seconds) AS avg_active_seconds
FROM ({USER_SESSIONS}) GROUP BY 1
"""

OVERALL_MOST_PLACED = """
SELECT count(*) AS placements,
       (SELECT pixel_color FROM placements GROUP BY 1 ORDER BY count(pixel_color) DESC, 1 LIMIT 1) AS pixel_color,
       (SELECT coordinate FROM placements GROUP BY 1 ORDER BY count(coordinate) DESC, 1 LIMIT 1) AS coordinate
FROM placements
"""

TOP_LOCATIONS = """
SELECT coordinate, count(*) AS placements, row_number() OVER (ORDER BY count(*) DESC, coordinate)::INTEGER AS position
FROM placements WHERE coordinate IS NOT NULL GROUP BY 1 QUALIFY position <= 3
"""

USERS_PER_COLOR = (
    "SELECT pixel_color, count(DISTINCT [user_id]) AS users FROM placements GROUP BY 1"
)

NAMED_COLOR_USE = """
SELECT pixel_color, count(*) AS placements, color_name FROM placements LEFT JOIN palette USING (pixel_color)
       GROUP BY ALL
"""

THUMBNAIL = f"""
WITH {PAINTED},
uses AS (SELECT x // 10 AS x, y // 10 AS y, pixel_color, count(*) AS n FROM painted GROUP BY ALL),
grid AS (SELECT (range % 200)::INTEGER AS x, (range // 200)::INTEGER AS y FROM range(40000)),
points AS (
    SELECT x, y, coalesce(first(pixel_color ORDER BY n DESC, pixel_color), '#FFFFFF') AS code
    FROM grid LEFT JOIN uses USING (x, y) GROUP BY ALL)
SELECT x, y, ('0x' || code[2:3])::INTEGER / 255 AS r, ('0x' || code[4:5])::INTEGER / 255 AS g,
       ('0x' || code[6:7])::INTEGER / 255 AS b
FROM points
"""
