"""Batch DuckDB reference queries that tests compare with each streaming job's output once all input is processed."""

from eigenmill.plans.cars.sql import build_least_squares_ctes
from eigenmill.plans.sql import TOKENS
from eigenmill.plans.wine.inputs import FEATURES
from eigenmill.plans.wine.sql import FINITE_VALUES, VALID_LAB_LINES, WINE_COMPONENTS

ALL_WINE_SCORES = f"""{WINE_COMPONENTS}
SELECT sample_id, scores, quality AS target FROM wine_samples LEFT JOIN scores ON id = sample_id"""

LATEST_LAB_SCORES = f"""{WINE_COMPONENTS},
latest AS (
    SELECT *, [{", ".join(FEATURES)}] AS measures FROM ({VALID_LAB_LINES}) WHERE list_count(measures) = 11
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY exported_at DESC, line_id DESC) = 1)
SELECT sample_id, line_id, sum((v - mean) / scale * x) AS pc1, sum((v - mean) / scale * y) AS pc2, quality AS target
FROM (SELECT *, generate_subscripts(measures, 1) AS i, unnest(measures) AS v FROM latest)
JOIN scaling USING (i) JOIN arrows USING (i) GROUP BY sample_id, line_id, quality"""

PRICE_RESIDUALS = f"""{build_least_squares_ctes("SELECT listing_id FROM priced")}
SELECT listing_id, price, predicted, residual FROM fitted"""

WINERY_MOMENTS = f"""{FINITE_VALUES}
SELECT winery_id, feature, count(*) AS n_values, avg(v) AS mean_value, stddev_pop(v) AS std_dev
FROM finite WHERE winery_id IS NOT NULL AND v IS NOT NULL GROUP BY ALL"""

VISITOR_HOURS = """
SELECT visitor_id, date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
    count(*) FILTER (status_code >= 400) AS errors, errors >= 10 AND 2 * errors > requests AS alert
FROM (SELECT DISTINCT * FROM access_log) WHERE visitor_id IS NOT NULL GROUP BY visitor_id, hour_start"""

SPAM_LOG_ODDS = f"""
WITH messages AS (SELECT DISTINCT * FROM inbox_messages),
words AS (SELECT message_id, is_spam, unnest({TOKENS}) AS token FROM messages),
counts AS (
    SELECT token, count(*) FILTER (is_spam) + 1 AS spam, count(*) FILTER (NOT is_spam) + 1 AS other
    FROM words WHERE is_spam IS NOT NULL GROUP BY token),
weights AS (SELECT token, ln(spam / sum(spam) OVER ()) - ln(other / sum(other) OVER ()) AS weight FROM counts),
evidence AS (SELECT message_id, sum(weight) AS weight FROM words JOIN weights USING (token) GROUP BY message_id)
SELECT *, log_odds > 0 AS predicted
FROM (
    SELECT message_id, coalesce(weight, 0)
        + (SELECT ln((count(*) FILTER (is_spam) + 1) / (count(*) FILTER (NOT is_spam) + 1)) FROM messages) AS log_odds
    FROM messages LEFT JOIN evidence USING (message_id))"""
