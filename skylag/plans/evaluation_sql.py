"""DuckDB SQL reference queries for `skylag.plans.evaluation`, run against the input tables."""

from skylag.plans.features_sql import HISTORICAL_TRAINING
from skylag.schemas import NUMERIC_FEATURES

_FLIGHT_KEY = "flight_num, scheduled_departure, origin, destination, cargo"
_MODEL_KEY = "model_threshold, prediction_type"

LABELED_PREDICTIONS = f"""
outcomes AS (
    SELECT flight_num, scheduled_departure, origin, destination, cargo::INT AS cargo,
        max(actual_departure) AS actual_departure,
        (date_diff('minute', scheduled_departure, max(actual_departure)) >= 15)::INT AS delayed
    FROM departures WHERE actual_departure IS NOT NULL GROUP BY {_FLIGHT_KEY}
),
cases AS (
    SELECT * FROM predictions JOIN outcomes USING ({_FLIGHT_KEY})
    WHERE prediction_date::TIMESTAMP < scheduled_departure
)"""

CONFUSION_AGGREGATES = """count(*) FILTER (delayed = 0 AND prediction = 0) AS tn,
    count(*) FILTER (delayed = 0 AND prediction = 1) AS fp,
    count(*) FILTER (delayed = 1 AND prediction = 0) AS fn,
    count(*) FILTER (delayed = 1 AND prediction = 1) AS tp"""

_SWEEP = f"""{LABELED_PREDICTIONS},
sweep AS (
    SELECT DISTINCT {_MODEL_KEY}, prediction_prob AS threshold,
        (sum(delayed) OVER from_top)::BIGINT AS tp, (sum(1 - delayed) OVER from_top)::BIGINT AS fp,
        (sum(delayed) OVER model)::BIGINT AS positives,
        (sum(1 - delayed) OVER model)::BIGINT AS negatives
    FROM cases
    WINDOW model AS (PARTITION BY {_MODEL_KEY}),
        from_top AS (PARTITION BY {_MODEL_KEY} ORDER BY prediction_prob DESC)
)"""

# Compute AUC with the rank-sum formula so it is independent of the Spark threshold sweep.
_MID_RANK = """(rank() OVER (PARTITION BY {by} ORDER BY prediction_prob)
    + count(*) OVER (PARTITION BY {by} ORDER BY prediction_prob)) / 2 AS mid_rank"""
_AUC = """(sum(mid_rank * delayed) - sum(delayed) * (sum(delayed) + 1) / 2)
    / nullif(sum(delayed) * sum(1 - delayed), 0) AS auc"""

STORED_PREDICTIONS = (
    "SELECT *, prediction_date::TIMESTAMP::DATE AS run_date FROM predictions"
)

RUN_TOTALS = """
SELECT prediction_date, count(*) AS scored, sum(prediction)::BIGINT AS predicted_late
FROM predictions GROUP BY ALL
"""

CARRIER_RANKING = """
SELECT *, rank() OVER (PARTITION BY prediction_date ORDER BY total_late DESC)::INT AS place
FROM (
    SELECT prediction_date, carrier AS iata, sum(prediction * (1 - cargo))::BIGINT AS pax_late,
        sum(prediction * cargo)::BIGINT AS cargo_late, sum(prediction)::BIGINT AS total_late
    FROM (SELECT *, unnest([iata, 'All']) AS carrier FROM predictions WHERE iata IS NOT NULL)
    GROUP BY prediction_date, carrier)
"""

CURRENT_FORECASTS = f"""
WITH latest AS (
    SELECT {_FLIGHT_KEY}, count(DISTINCT prediction_date) AS runs,
        max(prediction_date) AS prediction_date
    FROM predictions GROUP BY {_FLIGHT_KEY}
)
SELECT {_FLIGHT_KEY}, runs, prediction_date, min(prediction_prob) AS low_prob,
    max(prediction_prob) AS high_prob, bool_or(prediction = 1) AS any_late,
    bool_or(prediction_type = 'Tentative') AS tentative
FROM predictions JOIN latest USING ({_FLIGHT_KEY}, prediction_date) GROUP BY ALL
"""

NEAREST_SCENARIOS = f"""
WITH landed AS (
    SELECT a.flight_num AS arrival_flight_num, scheduled_arrival, a.destination AS origin,
        a.origin AS destination, a.cargo::INT AS cargo,
        date_diff('minute', scheduled_arrival, max(actual_arrival))::DOUBLE AS real_delay
    FROM arrivals AS a GROUP BY 1, 2, 3, 4, 5
)
SELECT prediction_date, {_FLIGHT_KEY}, real_delay, arrival_delay, prediction_prob, prediction
FROM predictions
JOIN landed USING (arrival_flight_num, scheduled_arrival, origin, destination, cargo)
WHERE prediction_type = 'Tentative' AND flight_num IS NOT NULL AND scheduled_departure IS NOT NULL
    AND arrival_delay IS NOT NULL AND real_delay IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prediction_date, {_FLIGHT_KEY}
    ORDER BY abs(arrival_delay - real_delay), arrival_delay, prediction_prob DESC, prediction DESC,
        real_delay) = 1
"""

LABELED_FINAL_PREDICTIONS = f"""
WITH {LABELED_PREDICTIONS}
SELECT {_FLIGHT_KEY}, prediction_date, prediction_prob, prediction, actual_departure, delayed
FROM cases WHERE prediction_type = 'Actual'
QUALIFY row_number() OVER (PARTITION BY {_FLIGHT_KEY}
    ORDER BY prediction_date DESC, prediction_prob DESC, prediction DESC) = 1
"""

ROLLING_QUALITY = f"""
WITH kept AS (SELECT *, scheduled_departure::DATE AS day FROM ({LABELED_FINAL_PREDICTIONS})),
windows AS (
    SELECT *, {_MID_RANK.format(by="flight_date")}
    FROM (SELECT DISTINCT day AS flight_date FROM kept)
    JOIN kept ON day BETWEEN flight_date - 6 AND flight_date
),
measured AS (
    SELECT flight_date, count(*) AS flights, {CONFUSION_AGGREGATES}, {_AUC} FROM windows GROUP BY ALL
)
SELECT flight_date, flights, tp + fn AS positives, tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, auc,
    coalesce(auc < 0.81, false) AS retrain
FROM measured
"""

CONFUSION_COUNTS = f"WITH {LABELED_PREDICTIONS} SELECT {_MODEL_KEY}, {CONFUSION_AGGREGATES} FROM cases GROUP BY ALL"

ROC_POINTS = f"""
WITH {_SWEEP}
SELECT {_MODEL_KEY}, threshold, tp, fp, tp / nullif(positives, 0) AS tpr,
    fp / nullif(negatives, 0) AS fpr
FROM sweep
"""

AUC_BY_MODEL = f"""
WITH {LABELED_PREDICTIONS}
SELECT {_MODEL_KEY}, sum(delayed)::BIGINT AS positives, sum(1 - delayed)::BIGINT AS negatives, {_AUC}
FROM (SELECT *, {_MID_RANK.format(by=_MODEL_KEY)} FROM cases) GROUP BY ALL
"""

PRECISION_RECALL_POINTS = f"""
WITH {_SWEEP}
SELECT {_MODEL_KEY}, threshold, tp + fp AS flagged, tp / flagged AS "precision",
    tp / nullif(positives, 0) AS recall, 2 * tp / (flagged + positives) AS f1
FROM sweep
"""

BEST_THRESHOLDS = f"""
WITH {_SWEEP}
SELECT {_MODEL_KEY}, threshold AS best_threshold, 2 * tp / (tp + fp + positives) AS f1, tp, fp,
    positives - tp AS fn
FROM sweep QUALIFY row_number() OVER (PARTITION BY {_MODEL_KEY} ORDER BY f1 DESC, threshold) = 1
"""

LEAD_TIME_QUALITY = f"""
WITH {LABELED_PREDICTIONS},
grouped AS (
    SELECT *, (scheduled_departure::DATE - prediction_date::TIMESTAMP::DATE)::INT AS lead_days,
        CASE WHEN prediction_type = 'Tentative' THEN arrival_delay END AS scenario
    FROM cases
)
SELECT lead_days, prediction_type, scenario, count(*) AS cases, sum(delayed)::BIGINT AS positives,
    sum(prediction)::BIGINT AS flagged, sum(prediction * delayed)::BIGINT AS tp, {_AUC}
FROM (SELECT *, {_MID_RANK.format(by="lead_days, prediction_type, scenario")} FROM grouped)
GROUP BY ALL
"""

_FEATURE_VALUES = f"""unnest({list(NUMERIC_FEATURES)}) AS feature,
    unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]) AS v"""

WEEKLY_DRIFT = f"""
WITH {HISTORICAL_TRAINING},
recent AS (
    SELECT *, count(*) AS n FROM (
        SELECT date_trunc('week', scheduled_departure)::DATE AS week_start, {_FEATURE_VALUES}
        FROM training WHERE scheduled_departure IS NOT NULL)
    GROUP BY ALL
),
baseline AS (
    SELECT *, count(*) AS m FROM (SELECT {_FEATURE_VALUES} FROM training_rows) GROUP BY ALL
),
both_sides AS (
    SELECT week_start, feature, v, n, 0 AS m FROM recent
    UNION ALL
    SELECT week_start, feature, v, 0, m
    FROM baseline JOIN (SELECT DISTINCT week_start, feature FROM recent) USING (feature)
),
gaps AS (
    SELECT *, abs(sum(n) OVER up_to / nullif(sum(n) OVER whole, 0)
        - sum(m) OVER up_to / nullif(sum(m) OVER whole, 0)) AS gap
    FROM both_sides
    WINDOW whole AS (PARTITION BY week_start, feature, v IS NULL),
        up_to AS (PARTITION BY week_start, feature, v IS NULL ORDER BY v)
)
SELECT week_start, feature, sum(if(v IS NULL, 0, gaps.n))::BIGINT AS n,
    sum(if(v IS NULL, gaps.n, 0)) / sum(gaps.n) AS null_share,
    sum(if(v IS NULL, m, 0)) / nullif(sum(m), 0) AS baseline_null_share,
    max(gap) FILTER (v IS NOT NULL) AS distance
FROM gaps GROUP BY week_start, feature
"""
