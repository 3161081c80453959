"""DuckDB SQL reference queries for `skylag.plans.features`, run against the input tables.

The shared CTEs read movements from `known`. Each movement has a `run_date`, so a single query
can cover multiple scoring runs.
"""

from skylag.plans.ingest_sql import (
    BACKFILLED,
    BOARD_KEY,
    BOARD_MOVEMENTS,
    HISTORY,
    MOVEMENT_COLUMNS,
)

_DIRECTIONS = """
leaving AS MATERIALIZED (
    SELECT row_number() OVER () AS departure_no, run_date, scheduled_time AS scheduled_departure,
        actual_time AS actual_departure, flight_num, origin, destination, airline, cargo
    FROM known WHERE NOT arrival
),
landing AS (
    SELECT run_date, scheduled_time AS scheduled_arrival, actual_time AS actual_arrival,
        flight_num AS arrival_flight_num, destination AS origin, origin AS destination,
        airline, cargo
    FROM known WHERE arrival
)"""

_LINKS = """(
    SELECT d.*, a.scheduled_arrival, a.actual_arrival, a.arrival_flight_num,
        date_diff('minute', a.scheduled_arrival, a.actual_arrival)::DOUBLE AS arrival_delay,
        date_diff('minute', d.scheduled_departure, d.actual_departure) AS departure_delay
    FROM leaving AS d LEFT JOIN landing AS a
        ON a.run_date = d.run_date AND a.origin = d.origin AND a.destination = d.destination
        AND a.airline = d.airline AND a.cargo = d.cargo
        AND date_diff('minute', a.scheduled_arrival, d.scheduled_departure) {band}
        AND date_diff('minute', coalesce(a.actual_arrival, a.scheduled_arrival),
            d.scheduled_departure) {band}
    QUALIFY row_number() OVER (PARTITION BY d.departure_no ORDER BY a.scheduled_arrival DESC,
        a.arrival_flight_num DESC NULLS LAST, a.actual_arrival DESC NULLS LAST) = 1
)"""

_LINKED = f"{_DIRECTIONS}, linked AS {_LINKS.format(band='BETWEEN 15 AND 10800')}"

_FEATURE_CTES = f"""{_LINKED},
options AS (
    SELECT run_date, origin, destination, scheduled_departure::DATE AS departure_date,
        count(DISTINCT flight_num) AS route_flight_options,
        count(DISTINCT airline) AS route_airline_options
    FROM leaving GROUP BY ALL
),
featured AS (
    SELECT * REPLACE (cargo::INT AS cargo), aircrafts AS fleet_size,
        hour(scheduled_arrival)::INT AS prev_arr_hour,
        isodow(scheduled_arrival)::INT AS prev_arr_weekday,
        hour(scheduled_departure)::INT AS dep_hour,
        isodow(scheduled_departure)::INT AS dep_weekday,
        date_diff('minute', scheduled_arrival, scheduled_departure)::DOUBLE AS scheduled_turnaround
    FROM (SELECT *, left(flight_num, 2) AS iata, scheduled_departure::DATE AS departure_date
        FROM linked)
    LEFT JOIN options USING (run_date, origin, destination, departure_date)
    LEFT JOIN airlines USING (iata)
),
training AS (
    SELECT flight_num, scheduled_departure, origin, prev_arr_hour, prev_arr_weekday, dep_hour,
        dep_weekday, scheduled_turnaround, arrival_delay, destination, iata, fleet_size, cargo,
        route_flight_options, route_airline_options, (departure_delay >= 15)::INT AS delayed
    FROM featured
)"""

_HISTORICAL_MOVEMENTS = f"{HISTORY}, known AS (SELECT 0 AS run_date, * FROM history)"

HISTORICAL_TRAINING = f"{_HISTORICAL_MOVEMENTS}, {_FEATURE_CTES}"

_HORIZONS = f"""{BOARD_MOVEMENTS},
run_dates AS (
    SELECT unnest(['2024-04-20', '2024-04-21', '2024-04-22']::DATE[]) AS run_date
    UNION SELECT fetched_at::DATE FROM replies
),
known AS (
    SELECT * FROM movements JOIN (
        SELECT run_date, reply_id FROM replies JOIN run_dates ON fetched_at::DATE <= run_date
        WHERE good AND request_date - run_date BETWEEN CASE WHEN arrival THEN -7 ELSE 1 END AND 7
        QUALIFY row_number() OVER (
            PARTITION BY run_date, {BOARD_KEY} ORDER BY fetched_at DESC, reply_id DESC) = 1
    ) USING (reply_id)
)"""

NIGHTLY_SCENARIOS = f"""
WITH {_HORIZONS}, {_FEATURE_CTES}
SELECT run_date, flight_num, scheduled_departure, arrival_flight_num, scheduled_arrival,
    scheduled_arrival + to_minutes(assumed::BIGINT) AS actual_arrival, assumed AS arrival_delay,
    origin, destination, iata, cargo, if(pending, 'Tentative', 'Actual') AS prediction_type,
    prev_arr_hour, prev_arr_weekday, dep_hour, dep_weekday, scheduled_turnaround, fleet_size,
    route_flight_options, route_airline_options
FROM (
    SELECT *, unnest(if(pending, [0, 45, 90, 180], [arrival_delay])) AS assumed
    FROM (SELECT *, scheduled_arrival IS NOT NULL AND actual_arrival IS NULL AS pending
        FROM featured))
"""

LINKED_DEPARTURES = f"""
WITH {_HISTORICAL_MOVEMENTS}, {_LINKED}
SELECT * EXCLUDE (departure_no, run_date, arrival_delay, departure_delay) FROM linked
"""

CARRIER_INBOUND_SUMMARY = f"""
WITH {_HISTORICAL_MOVEMENTS}, {_LINKED}
SELECT left(flight_num, 2) AS iata, cargo, count(*) AS flights, count(scheduled_arrival) AS linked,
    avg(arrival_delay) AS mean_inbound_delay, avg((departure_delay >= 15)::INT) AS late_share
FROM linked GROUP BY ALL
"""

PUNCTUALITY_BY_INBOUND_STATE = f"""
WITH {_HISTORICAL_MOVEMENTS}, {_LINKED}
SELECT cargo,
    CASE WHEN scheduled_arrival IS NULL THEN 'none' WHEN actual_arrival IS NULL THEN 'pending'
        WHEN arrival_delay < 0 THEN 'early' WHEN arrival_delay < 45 THEN '0-44'
        WHEN arrival_delay < 90 THEN '45-89' WHEN arrival_delay < 180 THEN '90-179'
        ELSE '180+' END AS inbound_state,
    count(*) AS flights, count(departure_delay) AS timed,
    count(*) FILTER (departure_delay >= 15) AS late, avg(departure_delay) AS mean_departure_delay
FROM linked GROUP BY ALL
"""

BAND_DIFFERENCES = f"""
WITH {_HISTORICAL_MOVEMENTS}, {_LINKED}, narrow AS {_LINKS.format(band="BETWEEN 30 AND 10080")}
SELECT w.origin, count(*) AS flights, count(w.scheduled_arrival) AS linked_wide,
    count(n.scheduled_arrival) AS linked_narrow,
    count(*) FILTER (n.scheduled_arrival IS NOT NULL AND (
        w.scheduled_arrival <> n.scheduled_arrival
        OR w.arrival_flight_num IS DISTINCT FROM n.arrival_flight_num
        OR w.actual_arrival IS DISTINCT FROM n.actual_arrival)) AS relinked
FROM linked AS w JOIN narrow AS n USING (departure_no) GROUP BY ALL
"""

ROUTE_OPTIONS = """
SELECT origin, destination, scheduled_departure::DATE AS departure_date,
    count(DISTINCT flight_num) AS route_flight_options,
    count(DISTINCT airline) AS route_airline_options
FROM departures WHERE destination IS NOT NULL AND scheduled_departure IS NOT NULL GROUP BY ALL
"""

FLEET_SIZES = """
SELECT flight_num, scheduled_departure, origin, destination, d.iata, aircrafts AS fleet_size,
    (SELECT count(*) FROM airlines AS a WHERE a.iata = d.iata) AS listings
FROM (SELECT *, left(flight_num, 2) AS iata FROM departures) AS d LEFT JOIN airlines USING (iata)
"""

TRAINING_TABLE = f"WITH {HISTORICAL_TRAINING} SELECT * FROM training"

REFRESHED_TRAINING_TABLE = f"""
WITH {HISTORY}, {BOARD_MOVEMENTS}, {BACKFILLED},
known AS (
    SELECT 0 AS run_date, {MOVEMENT_COLUMNS} FROM history UNION ALL SELECT 0, {MOVEMENT_COLUMNS} FROM backfilled
), {_FEATURE_CTES}
SELECT * FROM training
"""

BACKFILLED_TRAINING_TABLE = f"""
WITH {BOARD_MOVEMENTS}, {BACKFILLED},
known AS (SELECT 0 AS run_date, {MOVEMENT_COLUMNS} FROM backfilled), {_FEATURE_CTES}
SELECT * FROM training
"""

HORIZON_MOVEMENTS = f"""
WITH {_HORIZONS}
SELECT request_date, {MOVEMENT_COLUMNS} FROM known WHERE run_date = DATE '2024-04-22'
"""

HUB_COVERAGE = f"""
WITH {_HORIZONS}
SELECT hub, arrival, count(*) AS flights, min(actual_time) AS earliest_actual,
    max(scheduled_time) AS latest_scheduled
FROM known WHERE run_date = DATE '2024-04-22' GROUP BY ALL
"""

SCENARIO_ROWS = f"""
SELECT * EXCLUDE (run_date) FROM ({NIGHTLY_SCENARIOS}) WHERE run_date = DATE '2024-04-22'
"""
