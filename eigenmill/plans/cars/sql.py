"""DuckDB reference queries for the car jobs, written independently of the Spark code to verify it in tests."""

from eigenmill.plans.cars.inputs import CONDITION_ORDER, NUMERIC_COLUMNS, PREDICTORS

_SKEWNESS = "if(min({0}) < max({0}), avg(({0} - {1}) ^ 3) / var_pop({0}) ^ 1.5, NULL)"
_BIN = "if({0}.high = {0}.low, 0, least(20 * ({1} - {0}.low) // ({0}.high - {0}.low), 19))::INT"
_CONDITION_CODE = f"(list_position({list(CONDITION_ORDER)}, lower(trim(condition_grade, ' '))) - 1)::INT"


def _build_long_form_ctes(table: str) -> str:
    """Build CTEs that unpivot the numeric columns into `cells` (null if missing), with statistics in `columns`."""
    return f"""
cells AS (
    SELECT listing_id, i, {list(NUMERIC_COLUMNS)}[i] AS column_name, if(v >= 0, v, NULL)::BIGINT AS v
    FROM (SELECT listing_id, unnest(range(1, 8)) AS i, unnest([{", ".join(NUMERIC_COLUMNS)}]) AS v FROM {table})),
columns AS (
    SELECT i, column_name, count(v) AS n_values, min(v) AS low, max(v) AS high,
        {_SKEWNESS.format("v", "mean")} AS skewness, {_SKEWNESS.format("ln(1 + v)", "log_mean")} AS log_skewness,
        coalesce(skewness > 1, false) AS needs_log
    FROM (SELECT *, avg(v) OVER w AS mean, avg(ln(1 + v)) OVER w AS log_mean FROM cells WINDOW w AS (PARTITION BY i))
    GROUP BY i, column_name),
transformed AS (SELECT *, if(needs_log, ln(1 + v), v) AS t FROM cells JOIN columns USING (i, column_name))"""


def _build_pivot_columns(value: str, names: tuple[str, ...]) -> str:
    return ", ".join(
        f"max({value}) FILTER (column_name = '{name}') AS {name}" for name in names
    )


CARS_CTES = f"""
WITH RECURSIVE cars AS MATERIALIZED (
    SELECT DISTINCT *, if(md5('52:' || listing_id) < 'b3333334', 'train', 'test') AS split,
        ln(1 + if(price >= 0, price::DOUBLE, NULL)) AS y
    FROM car_listings),
priced AS MATERIALIZED (SELECT * FROM cars WHERE {" AND ".join(f"{name} >= 0" for name in NUMERIC_COLUMNS)})"""


def build_least_squares_ctes(train_query: str, alphas: str = "[0]") -> str:
    """Build CTEs that solve ridge regression by Gauss-Jordan elimination.

    `weights` holds the coefficients of the standardized predictors, and `fitted` each car's prediction and residual.
    """
    return f"""{CARS_CTES},
design AS MATERIALIZED (
    SELECT listing_id, unnest(range(1, 8)) AS i, unnest([{", ".join(PREDICTORS)}, y]) AS v FROM cars),
training AS MATERIALIZED (SELECT * FROM design SEMI JOIN ({train_query}) USING (listing_id)),
scaling AS MATERIALIZED (SELECT i, avg(v) AS mean, if(i = 7, 1, stddev_pop(v)) AS scale FROM training GROUP BY i),
scaled AS MATERIALIZED (SELECT listing_id, i, (v - mean) / scale AS z FROM training JOIN scaling USING (i)),
elimination(alpha, step, m) AS (
    SELECT alpha, 1, list(line ORDER BY i)
    FROM (
        SELECT alpha, i, list(product + if(i = j, alpha, 0) ORDER BY j) AS line
        FROM (
            SELECT a.i, b.i AS j, sum(a.z * b.z) AS product, unnest({alphas}) AS alpha
            FROM scaled a JOIN scaled b USING (listing_id) WHERE a.i < 7 GROUP BY a.i, b.i)
        GROUP BY alpha, i)
    GROUP BY alpha
    UNION ALL
    SELECT alpha, step + 1,
        [[if(i = step, 0, m[i][j]) + if(i = step, 1, -m[i][step]) * m[step][j] / m[step][step]
            FOR j IN range(1, 8)] FOR i IN range(1, 7)]
    FROM elimination WHERE step < 7),
weights AS (
    SELECT alpha, unnest(range(1, 7)) AS i, unnest([line[7] FOR line IN m]) AS weight FROM elimination WHERE step = 7),
fitted AS (
    SELECT *, y - predicted AS residual
    FROM cars JOIN (
        SELECT listing_id,
            if(count_if(v >= 0) = 6, sum(weight * (v - mean) / scale), NULL)
                + (SELECT mean FROM scaling WHERE i = 7) AS predicted
        FROM design JOIN scaling USING (i) JOIN weights USING (i) GROUP BY listing_id) USING (listing_id))
"""


SKEWNESS = f"""{CARS_CTES}, {_build_long_form_ctes("cars")}
SELECT column_name, n_values, skewness, log_skewness, needs_log FROM columns"""

BOX_PLOTS = f"""{CARS_CTES}, {_build_long_form_ctes("cars")},
quartiles AS (
    SELECT i, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM cells WHERE v IS NOT NULL GROUP BY i)
SELECT column_name, count(v) AS n_values, q1, q2, q3,
    min(v::DOUBLE) FILTER (v >= low) AS whisker_low, max(v::DOUBLE) FILTER (v <= high) AS whisker_high,
    count(*) FILTER (v < low) AS outliers_low, count(*) FILTER (v > high) AS outliers_high
FROM cells JOIN quartiles USING (i) GROUP BY column_name, q1, q2, q3"""

HISTOGRAMS = f"""{CARS_CTES}, {_build_long_form_ctes("cars")},
counts AS (
    SELECT i, {_BIN.format("c", "v")} AS bin, count(v) AS n FROM cells JOIN columns c USING (i) GROUP BY ALL)
SELECT column_name, bin, low + bin * (high - low) / 20 AS bin_low, low + (bin + 1) * (high - low) / 20 AS bin_high,
    coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(20))::INT AS bin FROM columns WHERE n_values > 0) LEFT JOIN counts USING (i, bin)"""

PRICE_SCATTER_CELLS = f"""{CARS_CTES}, {_build_long_form_ctes("priced")},
binned AS (SELECT listing_id, i, c.column_name, v, {_BIN.format("c", "v")} AS bin FROM cells JOIN columns c USING (i))
SELECT x.column_name AS predictor, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n_rows, avg(x.v) AS mean_x,
    avg(y.v) AS mean_price
FROM binned x JOIN binned y USING (listing_id) WHERE x.i < 7 AND y.i = 7 GROUP BY ALL"""

COLUMN_PROFILE = """
WITH counts AS (
    SELECT column_name, count(*) AS n_rows, count(*) - count(v) AS n_null, count(DISTINCT v) AS n_distinct
    FROM (SELECT COLUMNS(*)::VARCHAR FROM car_listings) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name),
declared AS (SELECT *, (row_number() OVER () - 1)::INT AS column_index FROM (DESCRIBE car_listings))
SELECT column_name, column_index, n_rows, n_null, n_distinct,
    CASE WHEN suffix(column_name, '_id') THEN 'id' WHEN prefix(column_type, 'TIMESTAMP') THEN 'time'
        WHEN column_type != 'VARCHAR' AND n_distinct > 20 THEN 'continuous' ELSE 'categorical' END AS kind,
    CASE kind WHEN 'continuous' THEN 'regression' WHEN 'categorical' THEN 'classification' END AS task
FROM counts JOIN declared USING (column_name)"""

RATIOS_AND_PRODUCTS = f"""{CARS_CTES}, {_build_long_form_ctes("cars")}
SELECT listing_id, 12 * mileage_km / nullif(age_months, 0) AS km_per_year,
    1000 * power_kw / nullif(engine_cc, 0) AS kw_per_litre, age_months * mileage_km AS age_x_mileage,
    age_months * power_kw AS age_x_power, mileage_km * power_kw AS mileage_x_power
FROM (SELECT listing_id, {_build_pivot_columns("v", PREDICTORS)} FROM cells GROUP BY listing_id)"""

LOGGED_COLUMNS = f"""{CARS_CTES}, {_build_long_form_ctes("cars")}
SELECT listing_id, {_build_pivot_columns("t", NUMERIC_COLUMNS)}, coalesce(list(column_name ORDER BY i) FILTER (needs_log), []) AS logged
FROM transformed GROUP BY listing_id"""

BRAND_INDICATORS = f"""{CARS_CTES}
SELECT listing_id, brand, [(level IS NOT DISTINCT FROM brand)::INT FOR level IN levels[2:]] AS indicators
FROM (
    SELECT *,
        (SELECT list(DISTINCT brand ORDER BY brand) FROM cars WHERE split = 'train' AND brand IS NOT NULL) AS levels
    FROM cars)"""

CONDITION_CODES = f"{CARS_CTES} SELECT listing_id, condition_grade, {_CONDITION_CODE} AS condition_code FROM cars"

SPLIT_ASSIGNMENTS = f"{CARS_CTES} SELECT listing_id, split, price FROM cars"

OUT_OF_FOLD_MODEL_MEANS = f"""{CARS_CTES},
keyed AS (
    SELECT listing_id, y, coalesce(lower(trim(model_name, ' ')), '') AS model_key,
        ((listing_id % 5 + 5) % 5)::INT AS fold
    FROM cars WHERE price >= 0)
SELECT listing_id, model_key, fold, count(*) OVER by_key - count(*) OVER by_both AS support,
    (sum(y) OVER by_key - sum(y) OVER by_both
        + 10 * (sum(y) OVER () - sum(y) OVER by_fold) / nullif(count(*) OVER () - count(*) OVER by_fold, 0)
    ) / (support + 10) AS encoded
FROM keyed
WINDOW by_key AS (PARTITION BY model_key), by_fold AS (PARTITION BY fold), by_both AS (PARTITION BY model_key, fold)"""

PREPARED_TABLE = f"""{CARS_CTES}, {_build_long_form_ctes("priced")},
scaled AS (
    SELECT *, if(low = high, 0, (t - avg(t) OVER w) / stddev_pop(t) OVER w) AS z
    FROM transformed WINDOW w AS (PARTITION BY i)),
encoded AS (
    SELECT listing_id, [(level IS NOT DISTINCT FROM fuel)::INT FOR level IN levels[2:]] AS fuel_flags,
        {_CONDITION_CODE} AS condition_code
    FROM (
        SELECT *, (SELECT list(DISTINCT fuel ORDER BY fuel) FROM priced WHERE fuel IS NOT NULL) AS levels
        FROM priced))
SELECT listing_id, {_build_pivot_columns("z", PREDICTORS)}, fuel_flags, condition_code, max(t) FILTER (i = 7) AS target,
    bool_or(needs_log AND i = 7) AS target_logged
FROM scaled JOIN encoded USING (listing_id) GROUP BY listing_id, fuel_flags, condition_code"""

TRAIN_FITTED_RESIDUALS = f"""{build_least_squares_ctes("SELECT listing_id FROM priced WHERE split = 'train'")}
SELECT listing_id, split, y AS actual, predicted, residual FROM fitted WHERE residual IS NOT NULL"""

DURBIN_WATSON = f"""{build_least_squares_ctes("SELECT listing_id FROM priced")}
SELECT count(*) AS n_rows, sum(change ^ 2) / nullif(sum(residual ^ 2), 0) AS durbin_watson
FROM (
    SELECT residual, residual - lag(residual) OVER (ORDER BY listed_at, listing_id) AS change
    FROM fitted WHERE residual IS NOT NULL)"""

RIDGE_WEIGHTS = f"""{build_least_squares_ctes("SELECT listing_id FROM priced", "[1, 100, 10000]")}
SELECT alpha, {list(PREDICTORS)}[i] AS term, weight AS coefficient FROM weights
UNION ALL
SELECT DISTINCT alpha, 'const', (SELECT mean FROM scaling WHERE i = 7) FROM weights"""
