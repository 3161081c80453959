"""DuckDB SQL reference queries for `skylag.plans.ingest`, run against the input tables."""

MOVEMENT_COLUMNS = "scheduled_time, actual_time, flight_num, origin, destination, airline, arrival, cargo"
BOARD_KEY = "feed_id, request_date, arrival, cargo"
FLIGHT_KEY = "arrival, cargo, scheduled_time, flight_num, origin, destination"
HAS_COMPLETE_KEY = """scheduled_time IS NOT NULL AND flight_num IS NOT NULL
    AND origin IS NOT NULL AND destination IS NOT NULL"""

HISTORY = """
history AS (
    SELECT scheduled_arrival AS scheduled_time, actual_arrival AS actual_time, flight_num, origin,
        destination, airline, arrival, cargo, destination AS hub
    FROM arrivals
    UNION ALL
    SELECT scheduled_departure, actual_departure, flight_num, origin,
        destination, airline, arrival, cargo, origin
    FROM departures
)"""

BOARD_MOVEMENTS = r"""
replies AS (
    SELECT DISTINCT *, coalesce(
        status_code = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false
    ) AS good
    FROM board_replies
),
decoded AS (
    SELECT * EXCLUDE (body), from_json(CASE WHEN good THEN body END, '[{
        "date": "VARCHAR", "arrival": "VARCHAR", "cargo": "VARCHAR",
        "list": [{"time": "VARCHAR", "status": "VARCHAR",
            "flight": [{"no": "VARCHAR", "airline": "VARCHAR"}],
            "origin": ["VARCHAR"], "destination": ["VARCHAR"]}]}]') AS blocks
    FROM replies
),
day_blocks AS (
    SELECT * EXCLUDE (blocks), unnest(blocks) AS block, generate_subscripts(blocks, 1) AS block_no
    FROM decoded
),
entries AS (
    SELECT * EXCLUDE (block), block.date AS board_date, block.arrival AS block_arrival,
        block.cargo AS block_cargo, unnest(block.list) AS entry,
        generate_subscripts(block.list, 1) AS entry_no
    FROM day_blocks
),
cleaned AS (
    SELECT *,
        regexp_replace(regexp_replace(entry.status, '[A-Za-z]', '', 'g'), '^\s+|\s+$', '', 'g')
            AS cleaned_status,
        string_split(cleaned_status, ' ') AS tokens,
        CASE WHEN regexp_full_match(board_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(board_date AS DATE) END AS block_day,
        CASE WHEN len(tokens) = 1 THEN block_day
            WHEN regexp_full_match(tokens[-1], '\(\d\d?/\d\d?/\d{4}\)')
            THEN try_strptime(tokens[-1], '(%d/%m/%Y)')::DATE END AS actual_day,
        entry.flight[CASE WHEN arrival THEN -1 ELSE 1 END] AS leg
    FROM entries
),
movements AS (
    SELECT *,
        CASE WHEN regexp_full_match(entry.time, '([01]?\d|2[0-3]):[0-5]\d')
            THEN block_day + try_cast(entry.time AS TIME) END AS scheduled_time,
        CASE WHEN regexp_full_match(tokens[1], '([01]?\d|2[0-3]):[0-5]\d')
            THEN actual_day + try_cast(tokens[1] AS TIME) END AS actual_time,
        leg.no AS flight_num,
        CASE WHEN arrival THEN entry.origin[-1] ELSE hub END AS origin,
        CASE WHEN arrival THEN hub ELSE entry.destination[1] END AS destination,
        leg.airline AS airline
    FROM cleaned
)"""

QUALIFY_LATEST_PER_BOARD = f"""
    QUALIFY row_number() OVER (PARTITION BY {BOARD_KEY} ORDER BY fetched_at DESC, reply_id DESC) = 1"""

BACKFILLED = f"""
backfilled AS (
    SELECT * FROM movements WHERE reply_id IN (
        SELECT reply_id FROM replies
        WHERE good AND DATE '2024-04-19' - request_date BETWEEN 1 AND 91 {QUALIFY_LATEST_PER_BOARD})
)"""

ALL_BOARDS = """
all_boards AS (
    SELECT feed_id, base_url, ahead, DATE '2024-04-22' + ahead::INT AS request_date, arrival, cargo
    FROM (SELECT *, unnest(range(-91, 15)) AS ahead
        FROM (SELECT *, unnest([true, false]) AS arrival
            FROM (SELECT *, unnest([true, false]) AS cargo FROM feeds)))
)"""

BOARD_REQUESTS = f"""
WITH {ALL_BOARDS}
SELECT feed_id, job, request_date, arrival, cargo,
    base_url || '?date=' || request_date || '&arrival=' || arrival || '&lang=en&cargo=' || cargo
        AS url
FROM (SELECT *, unnest(['backfill', 'daily', 'scoring']) AS job FROM all_boards)
WHERE CASE job WHEN 'backfill' THEN ahead < 0 WHEN 'daily' THEN ahead = -1
    ELSE ahead BETWEEN CASE WHEN arrival THEN -7 ELSE 1 END AND 7 END
"""

FLAT_ENTRIES = f"""
WITH {BOARD_MOVEMENTS}
SELECT reply_id, block_no::INT AS block_no, entry_no::INT AS entry_no, board_date,
    CASE block_arrival WHEN 'true' THEN true WHEN 'false' THEN false END AS arrival,
    CASE block_cargo WHEN 'true' THEN true WHEN 'false' THEN false END AS cargo,
    entry.time AS entry_time, entry.status AS status, entry.flight AS flight,
    entry.origin AS origin, entry.destination AS destination
FROM entries
"""

RESPONSE_VALIDATION_RESULTS = f"""
WITH {BOARD_MOVEMENTS},
faults AS (
    SELECT reply_id, count(*) AS entries,
        count(*) FILTER (scheduled_time IS NULL) AS no_schedule,
        count(*) FILTER (flight_num IS NULL) AS no_flight,
        count(*) FILTER (origin IS NULL OR destination IS NULL) AS no_airport,
        count(*) FILTER (regexp_matches(entry.status, '[0-9]') AND actual_time IS NULL) AS unread
    FROM movements GROUP BY reply_id
)
SELECT reply_id,
    CASE WHEN status_code IS NULL THEN 'no_response' WHEN status_code <> 200 THEN 'http_error'
        WHEN NOT good THEN 'malformed' WHEN entries IS NULL THEN 'empty' ELSE 'ok' END AS verdict,
    coalesce(entries, 0) AS entries, coalesce(no_schedule, 0) AS no_schedule,
    coalesce(no_flight, 0) AS no_flight, coalesce(no_airport, 0) AS no_airport,
    coalesce(unread, 0) AS unreadable_status
FROM replies LEFT JOIN faults USING (reply_id)
"""

MISSING_BOARDS = f"""
WITH {BOARD_MOVEMENTS}, {ALL_BOARDS}
SELECT {BOARD_KEY}, count(reply_id) AS attempts, max(fetched_at) AS last_fetched_at,
    first(status_code ORDER BY fetched_at DESC, reply_id DESC) AS last_status,
    request_date + 91 AS last_chance
FROM all_boards LEFT JOIN replies USING ({BOARD_KEY})
WHERE ahead < 0
GROUP BY {BOARD_KEY} HAVING count(*) FILTER (good) = 0
"""

STATUS_FORMS = f"""
WITH {BOARD_MOVEMENTS}
SELECT cleaned_status, count(*) AS entries FROM cleaned GROUP BY cleaned_status
"""

INGESTED_MOVEMENTS = f"WITH {BOARD_MOVEMENTS} SELECT {MOVEMENT_COLUMNS} FROM movements"

BACKFILLED_MOVEMENTS = f"""
WITH {BOARD_MOVEMENTS}, {BACKFILLED}
SELECT request_date, {MOVEMENT_COLUMNS} FROM backfilled
"""

HISTORY_AFTER_DAILY_LOADS = f"""
WITH {BOARD_MOVEMENTS}, {HISTORY}
SELECT {MOVEMENT_COLUMNS} FROM history
UNION ALL
SELECT {MOVEMENT_COLUMNS} FROM movements WHERE reply_id IN (
    SELECT reply_id FROM replies
    WHERE good AND request_date + 1 BETWEEN DATE '2024-04-20' AND DATE '2024-04-22'
        AND fetched_at::DATE <= request_date + 1 {QUALIFY_LATEST_PER_BOARD})
"""

HISTORY_WITH_REPLACED_SLICES = f"""
WITH {BOARD_MOVEMENTS}, {HISTORY},
fresh AS (
    SELECT * FROM (SELECT * FROM replies WHERE good {QUALIFY_LATEST_PER_BOARD}) AS newest
    QUALIFY count(*) OVER (PARTITION BY hub, request_date, arrival, cargo)
        = (SELECT count(*) FROM feeds WHERE feeds.hub = newest.hub)
)
SELECT {MOVEMENT_COLUMNS} FROM history AS h WHERE NOT EXISTS (
    SELECT 1 FROM fresh AS f WHERE f.hub = h.hub AND f.request_date = h.scheduled_time::DATE
        AND f.arrival = h.arrival AND f.cargo = h.cargo)
UNION ALL
SELECT {MOVEMENT_COLUMNS} FROM movements
WHERE reply_id IN (SELECT reply_id FROM fresh) AND scheduled_time::DATE = request_date
"""

MERGED_FLIGHTS = f"""
WITH {BOARD_MOVEMENTS}, {HISTORY},
held AS (
    SELECT {MOVEMENT_COLUMNS}, true AS present FROM history WHERE {HAS_COMPLETE_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY {FLIGHT_KEY} ORDER BY actual_time DESC NULLS LAST, airline DESC NULLS LAST) = 1
),
reported AS (
    SELECT {MOVEMENT_COLUMNS}, true AS present FROM movements WHERE {HAS_COMPLETE_KEY}
    QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY} ORDER BY fetched_at DESC, reply_id DESC,
        actual_time DESC NULLS LAST, airline DESC NULLS LAST) = 1
)
SELECT scheduled_time, if(r.present, r.actual_time, h.actual_time) AS actual_time, flight_num,
    origin, destination, if(r.present, r.airline, h.airline) AS airline, arrival, cargo,
    CASE WHEN h.present IS NULL THEN 'inserted'
        WHEN r.present AND (r.actual_time IS DISTINCT FROM h.actual_time
            OR r.airline IS DISTINCT FROM h.airline) THEN 'updated'
        ELSE 'unchanged' END AS change
FROM held AS h FULL JOIN reported AS r USING ({FLIGHT_KEY})
"""
