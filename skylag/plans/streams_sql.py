"""DuckDB SQL equivalents of the `skylag.plans.streams` queries, run on the input tables."""

from skylag.plans.evaluation_sql import LABELED_PREDICTIONS, CONFUSION_AGGREGATES
from skylag.plans.features_sql import NIGHTLY_SCENARIOS
from skylag.plans.ingest_sql import (
    BOARD_MOVEMENTS,
    FLIGHT_KEY,
    HAS_COMPLETE_KEY,
    MOVEMENT_COLUMNS,
    QUALIFY_LATEST_PER_BOARD,
)

CURRENT_BOARD_FLIGHTS = f"""
WITH {BOARD_MOVEMENTS}
SELECT feed_id, request_date, {MOVEMENT_COLUMNS} FROM movements
WHERE reply_id IN (SELECT reply_id FROM replies WHERE good {QUALIFY_LATEST_PER_BOARD})
"""

FLIGHT_REVISIONS = f"""
WITH {BOARD_MOVEMENTS}
SELECT {FLIGHT_KEY}, count(DISTINCT reply_id) AS replies, min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen, count(DISTINCT actual_time) AS reported_times,
    first(actual_time ORDER BY fetched_at DESC, reply_id DESC, actual_time DESC NULLS LAST)
        AS actual_time
FROM movements WHERE {HAS_COMPLETE_KEY} GROUP BY {FLIGHT_KEY}
"""

# The columns of the nightly summary that do not depend on the model.
NIGHTLY_COUNTS = f"""
WITH {BOARD_MOVEMENTS},
nights AS (SELECT DISTINCT fetched_at::DATE AS run_date FROM replies),
rounds AS ({NIGHTLY_SCENARIOS}),
merged AS (
    SELECT run_date, hub, {MOVEMENT_COLUMNS} FROM movements JOIN nights ON fetched_at::DATE <= run_date
    WHERE {HAS_COMPLETE_KEY}
    QUALIFY row_number() OVER (PARTITION BY run_date, {FLIGHT_KEY}
        ORDER BY fetched_at DESC, reply_id DESC, actual_time DESC NULLS LAST) = 1
),
outcomes AS (
    SELECT run_date, hub, CASE WHEN NOT arrival AND EXISTS (
        SELECT 1 FROM rounds AS r
        WHERE r.run_date <= m.run_date AND r.run_date < m.scheduled_time::DATE
            AND r.prediction_type = 'Actual' AND r.flight_num = m.flight_num
            AND r.scheduled_departure = m.scheduled_time AND r.origin = m.origin
            AND r.destination = m.destination AND r.cargo = m.cargo::INT
    ) THEN date_diff('minute', scheduled_time, actual_time) END AS delay
    FROM merged AS m
)
SELECT run_date, hub, replies, rejected, coalesce(flights, 0) AS flights,
    coalesce(scored, 0) AS scored, coalesce(judged, 0) AS judged, coalesce(late, 0) AS late
FROM (
    SELECT run_date, hub, count(*) FILTER (fetched_at::DATE = run_date) AS replies,
        count(*) FILTER (fetched_at::DATE = run_date AND NOT good) AS rejected
    FROM replies JOIN nights ON fetched_at::DATE <= run_date GROUP BY ALL
) LEFT JOIN (
    SELECT run_date, hub, count(*) AS flights, count(delay) AS judged,
        count(*) FILTER (delay >= 15) AS late
    FROM outcomes GROUP BY ALL
) USING (run_date, hub)
LEFT JOIN (SELECT run_date, origin AS hub, count(*) AS scored FROM rounds GROUP BY ALL)
    USING (run_date, hub)
"""

DAILY_PUNCTUALITY = """
SELECT origin, scheduled_departure::DATE AS flight_date, count(*) AS flights, count(delay) AS timed,
    count(*) FILTER (delay >= 15) AS late, avg(delay) AS mean_delay
FROM (SELECT DISTINCT *, date_diff('minute', scheduled_departure, actual_departure) AS delay
    FROM departures WHERE scheduled_departure IS NOT NULL)
GROUP BY ALL
"""

DAILY_CONFUSION = f"""
WITH {LABELED_PREDICTIONS}
SELECT scheduled_departure::DATE AS flight_date, prediction_type, {CONFUSION_AGGREGATES}
FROM cases GROUP BY ALL
"""
