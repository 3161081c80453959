"""DuckDB SQL equivalents of the `skylag.plans.preparation` queries, run on the input tables."""

from skylag.plans.preparation import CATEGORICAL_COLUMNS, CONTINUOUS_COLUMNS
from skylag.schemas import FEATURES, NUMERIC_FEATURES

_DELAY_WITHIN_BOUNDS = """arrival_delay
    BETWEEN (SELECT round(quantile_cont(arrival_delay, 0.01), 9) FROM training_rows)
    AND (SELECT round(quantile_cont(arrival_delay, 0.99), 9) FROM training_rows)"""

_ENCODERS = """
carriers AS (
    SELECT iata, row_number() OVER (ORDER BY iata)::INT - 1 AS iata_index
    FROM training_rows WHERE iata IS NOT NULL GROUP BY iata
),
airports AS (
    SELECT destination, row_number() OVER (ORDER BY destination)::INT - 1 AS dest_index
    FROM training_rows WHERE destination IS NOT NULL GROUP BY destination
)"""
_ONE_HOT_WIDTHS = """(SELECT count(*) FROM carriers)::INT AS iata_width,
    (SELECT count(*) FROM airports)::INT AS dest_width"""

FEATURE_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
        min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
        quantile_cont(v, 0.75) AS q75, max(v) AS max_value
    FROM (SELECT {name}::DOUBLE AS v FROM training_rows)"""
    for name in (*NUMERIC_FEATURES, "delayed")
)

NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS missing,
        count({name}) AS present
    FROM training_rows""" for name in (*FEATURES.names, "delayed")
)

CATEGORY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS category, count(*) AS n
    FROM training_rows WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in CATEGORICAL_COLUMNS
)

_SERIES = " UNION ALL ".join(
    f"SELECT '{name}' AS series, 50 AS bins, {name}::DOUBLE AS v FROM training_rows"
    for name in CONTINUOUS_COLUMNS
)

HISTOGRAMS = f"""
WITH points AS (
    SELECT * FROM ({_SERIES} UNION ALL
        SELECT 'arrival_delay_trimmed', 100, arrival_delay FROM training_rows WHERE {_DELAY_WITHIN_BOUNDS})
    WHERE v IS NOT NULL
),
ranges AS (
    SELECT series, bins, min(v) - if(min(v) = max(v), 0.5, 0) AS low,
        if(min(v) = max(v), 1, max(v) - min(v)) AS width
    FROM points GROUP BY ALL
),
counted AS (
    SELECT series, least(floor((v - low) * bins / width), bins - 1) AS bin, count(*) AS n
    FROM points JOIN ranges USING (series, bins) GROUP BY ALL
)
SELECT series, bin::INT AS bin, low + width * bin / bins AS lo,
    low + width * (bin + 1) / bins AS hi, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) LEFT JOIN counted USING (series, bin)
"""

CLEAN_ROWS = f"""
SELECT * FROM training_rows WHERE delayed IS NOT NULL AND (arrival_delay IS NULL OR {_DELAY_WITHIN_BOUNDS})
"""

ENCODED_DEPARTURES = f"""
WITH {_ENCODERS}
SELECT flight_num, scheduled_departure, origin, destination, iata, iata_index, dest_index, {_ONE_HOT_WIDTHS}
FROM (SELECT *, left(flight_num, 2) AS iata FROM departures)
LEFT JOIN carriers USING (iata) LEFT JOIN airports USING (destination)
"""

SPARSE_INPUTS = f"""
WITH {_ENCODERS},
encoded AS (
    SELECT *, {_ONE_HOT_WIDTHS}
    FROM training_rows LEFT JOIN carriers USING (iata) LEFT JOIN airports USING (destination)
),
dense AS (
    SELECT *,
        list_concat(range(10), [10 + iata_index, 10 + iata_width + dest_index])::INT[] AS places,
        [{", ".join(NUMERIC_FEATURES)},
            (iata_index IS NOT NULL)::INT, (dest_index IS NOT NULL)::INT]::DOUBLE[] AS numbers
    FROM encoded
)
SELECT row_id, 10 + iata_width + dest_width AS width,
    [places[i] FOR i IN range(1, 13) IF numbers[i] <> 0] AS positions,
    [x FOR x IN numbers IF x <> 0] AS amounts,
    [places[i] FOR i IN range(1, 11) IF numbers[i] IS NULL] AS missing, delayed
FROM dense
"""

SPLIT_SIZES = f"""
WITH sizes AS (
    SELECT delayed, count(*) AS total, total * 7 // 10 AS train, (total - train) // 2 AS validation
    FROM ({CLEAN_ROWS}) GROUP BY delayed
),
shares AS (
    SELECT delayed, unnest(['train', 'validation', 'test', 'all']) AS split,
        unnest([train, validation, total - train - validation, total]) AS size
    FROM (SELECT * FROM sizes UNION ALL SELECT 0, 0, 0, 0)
)
SELECT split, sum(size)::BIGINT AS n, sum(size * delayed)::BIGINT AS positives,
    positives / nullif(n, 0) AS positive_rate
FROM shares GROUP BY split
"""
