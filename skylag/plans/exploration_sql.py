"""DuckDB SQL reference queries for `skylag.plans.exploration`, run against the input tables."""

from skylag.plans.ingest_sql import HISTORY

FLIGHTS = f"""{HISTORY},
flights AS (
    SELECT hub, airline, scheduled_time AS scheduled_date, arrival, cargo,
        date_diff('minute', scheduled_time, actual_time)::DOUBLE AS delayed_minutes
    FROM history WHERE scheduled_time IS NOT NULL
)"""

_TRIMMED = """
typical AS (
    SELECT flights.* FROM flights JOIN (
        SELECT arrival, quantile_cont(delayed_minutes, 0.05) AS low,
            quantile_cont(delayed_minutes, 0.95) AS high
        FROM flights GROUP BY arrival
    ) USING (arrival)
    WHERE delayed_minutes > round(low, 9) AND delayed_minutes < round(high, 9)
)"""

_SUMMARY = """
SELECT arrival, stage, count(*) AS flights, min(delayed_minutes) AS min_delay,
    quantile_cont(delayed_minutes, 0.25) AS q25, quantile_cont(delayed_minutes, 0.5) AS median,
    avg(delayed_minutes) AS mean_delay, quantile_cont(delayed_minutes, 0.75) AS q75,
    max(delayed_minutes) AS max_delay
FROM (SELECT *, 'raw' AS stage FROM flights UNION ALL SELECT *, 'trimmed' FROM typical)
WHERE delayed_minutes IS NOT NULL GROUP BY ALL
"""

LATEST_FLIGHTS = f"""
WITH {FLIGHTS}
SELECT scheduled_date, arrival, cargo, delayed_minutes FROM flights
ORDER BY scheduled_date DESC, arrival, cargo, delayed_minutes NULLS LAST LIMIT 10000
"""

EXTRACT_FLIGHTS = r"""
SELECT line_id, try_strptime(fields[1], '%Y-%m-%dT%H:%M:%SZ') AS scheduled_date,
    fields[2] = 'true' AS arrival, fields[3] = 'true' AS cargo,
    try_cast(fields[4] AS DOUBLE) AS delayed_minutes
FROM (SELECT line_id, string_split(line, ',') AS fields FROM extract_lines)
WHERE len(fields) = 4 AND scheduled_date IS NOT NULL
    AND regexp_full_match(fields[1], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
    AND fields[2] IN ('true', 'false') AND fields[3] IN ('true', 'false')
    AND (fields[4] IN ('', 'NA') OR regexp_full_match(fields[4], '-?\d+(\.\d+)?'))
"""

EXTRACT_DELAY_SUMMARY = f"WITH flights AS ({EXTRACT_FLIGHTS}), {_TRIMMED} {_SUMMARY}"

DELAY_SUMMARY = f"WITH {FLIGHTS}, {_TRIMMED} {_SUMMARY}"

DAILY_COUNTS = f"""
WITH {FLIGHTS}
SELECT hub, scheduled_date::DATE AS flight_date, arrival, count(*) AS flights
FROM flights GROUP BY ALL
"""

WEEKDAY_COUNTS = f"""
WITH {FLIGHTS}
SELECT hub, arrival, weekday, dayname(DATE '2023-12-31' + weekday) AS weekday_name,
    count(*) FILTER (isodow(scheduled_date) = weekday AND NOT cargo) AS pax_flights,
    count(*) FILTER (isodow(scheduled_date) = weekday AND cargo) AS cargo_flights
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday FROM flights) GROUP BY ALL
"""

HOUR_COUNTS = f"""
WITH {FLIGHTS}
SELECT hub, arrival, hour(scheduled_date)::INT AS scheduled_hour,
    count(*) FILTER (NOT cargo) AS pax_flights, count(*) FILTER (cargo) AS cargo_flights
FROM flights GROUP BY ALL
"""

AIRLINE_PERFORMANCE = f"""
WITH {FLIGHTS}
SELECT hub, scheduled_date::DATE AS flight_date, arrival, cargo, airline, count(*) AS flights,
    count(delayed_minutes) AS timed, count(*) FILTER (delayed_minutes >= 15) AS late,
    avg(delayed_minutes) AS mean_delay
FROM flights GROUP BY ALL
"""

DELAY_QUANTILES = f"""
WITH {FLIGHTS}
SELECT hub, arrival, flights,
    q[1] AS q01, q[2] AS q05, q[3] AS q25, q[4] AS q50, q[5] AS q75, q[6] AS q95, q[7] AS q99
FROM (
    SELECT hub, arrival, count(*) AS flights,
        quantile_cont(delayed_minutes, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS q
    FROM flights WHERE delayed_minutes IS NOT NULL GROUP BY ALL)
"""

TRIMMED_FLIGHTS = f"""
WITH {FLIGHTS}, {_TRIMMED}
SELECT scheduled_date, arrival::INT AS arrival, cargo::INT AS cargo, delayed_minutes,
    (delayed_minutes > 0)::INT AS is_delayed,
    dayofweek(scheduled_date)::INT + 1 AS scheduled_weekday,
    hour(scheduled_date)::INT AS scheduled_hour
FROM typical
"""
