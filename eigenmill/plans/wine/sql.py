"""DuckDB reference queries for the wine jobs, written independently of the Spark code for comparison in tests."""

from eigenmill.plans.wine.inputs import FEATURES

_FEATURE_NAMES = str(list(FEATURES))
_FEATURE_VALUES = f"[{', '.join(FEATURES)}]"
_COMPLETE = " AND ".join(f"isfinite({name})" for name in FEATURES)

# CTEs to append to a WITH RECURSIVE clause that defines `observations(id, x)`, where x is a list of features.
# Uses power iteration with deflation: squaring the correlation matrix 39 times yields the projector onto its leading
# eigenvector, whose contribution is then subtracted to find the next one.
PRINCIPAL_COMPONENTS = """
cells AS MATERIALIZED (SELECT id, generate_subscripts(x, 1) AS i, unnest(x) AS v FROM observations),
scaling AS MATERIALIZED (
    SELECT i, count(*) AS n, avg(v) AS mean, if(min(v) = max(v), 1, stddev_pop(v)) AS scale FROM cells GROUP BY i),
scaled AS MATERIALIZED (SELECT id, i, (v - mean) / scale AS z FROM cells JOIN scaling USING (i)),
correlations AS MATERIALIZED (
    SELECT a.i, b.i AS j, avg(a.z * b.z) AS r FROM scaled a JOIN scaled b USING (id) GROUP BY ALL),
powers(step, matrix, power) AS (
    SELECT 0, list(line ORDER BY i), list(line ORDER BY i)
    FROM (SELECT i, list(r ORDER BY j) AS line FROM correlations GROUP BY i)
    UNION ALL
    SELECT step + 1, if(step % 40 = 39, deflated, matrix), if(step % 40 = 39, deflated, squared)
    FROM (
        SELECT step, matrix,
            [[list_dot_product(a, b) / norm FOR b IN power] FOR a IN power] AS squared,
            [[matrix[i][j] - along * power[i][j] FOR j IN span] FOR i IN span] AS deflated
        FROM (
            SELECT *, range(1, len(matrix) + 1) AS span,
                list_dot_product(flatten(power), flatten(power)) AS norm,
                list_dot_product(flatten(power), flatten(matrix)) AS along
            FROM powers WHERE step + 1 < 40 * len(matrix)))),
components AS MATERIALIZED (
    SELECT *, cumulative - ratio <= 0.8 AS kept
    FROM (
        SELECT component, eigenvalue, eigenvalue / sum(eigenvalue) OVER () AS ratio,
            sum(eigenvalue) OVER (ORDER BY component) / sum(eigenvalue) OVER () AS cumulative,
            [w / sqrt(list_max(diagonal)) FOR w IN power[list_position(diagonal, list_max(diagonal))]] AS axis
        FROM (
            SELECT (step // 40 + 1)::INT AS component, power,
                [power[i][i] FOR i IN range(1, len(power) + 1)] AS diagonal,
                list_dot_product(flatten(power), flatten(matrix)) AS eigenvalue
            FROM powers WHERE step % 40 = 39))),
weights AS MATERIALIZED (
    SELECT component, eigenvalue, kept, generate_subscripts(axis, 1) AS i, unnest(axis) AS loading FROM components),
scores AS (
    SELECT id, list(score ORDER BY component) AS pc, list(score ORDER BY component) FILTER (kept) AS scores
    FROM (SELECT id, component, kept, sum(z * loading) AS score FROM scaled JOIN weights USING (i) GROUP BY ALL)
    GROUP BY id)"""

WINE_COMPONENTS = f"""
WITH RECURSIVE observations AS (SELECT sample_id AS id, {_FEATURE_VALUES} AS x FROM wine_samples WHERE {_COMPLETE}),
{PRINCIPAL_COMPONENTS},
scored AS (SELECT sample_id, pc, scores, quality AS target FROM wine_samples JOIN scores ON id = sample_id),
loadings AS (SELECT component, {_FEATURE_NAMES}[i] AS feature, loading, eigenvalue FROM weights WHERE kept),
arrows AS (
    SELECT i, {_FEATURE_NAMES}[i] AS feature, a.loading AS x, b.loading AS y, sqrt(x * x + y * y) AS arrow_length
    FROM weights a JOIN weights b USING (i) WHERE a.component = 1 AND b.component = 2)
"""

RETAINED_SCORES = WINE_COMPONENTS + "SELECT sample_id, scores, target FROM scored"

TOP_SIX_SCORES = f"""{WINE_COMPONENTS}
SELECT sample_id, {", ".join(f"pc[{k}] AS pc{k}" for k in range(1, 7))}, target FROM scored"""

ALL_SCORES = f"""{WINE_COMPONENTS}
SELECT sample_id, {", ".join(f"pc[{k}] AS pc{k}" for k in range(1, 12))}, target FROM scored"""

RECONSTRUCTION = f"""{WINE_COMPONENTS}
SELECT id AS sample_id, list(projected * scale + mean ORDER BY i) AS rebuilt,
    sum((z - projected) ^ 2) AS squared_error
FROM (
    SELECT id, i, z, sum(pc[component] * loading) AS projected
    FROM scaled JOIN scores USING (id) JOIN weights USING (i) WHERE kept GROUP BY ALL)
JOIN scaling USING (i) GROUP BY id"""

EXPLAINED_VARIANCE = f"""{WINE_COMPONENTS}
SELECT component, 'PC' || component AS component_name, eigenvalue * n / (n - 1) AS variance, ratio, cumulative, kept
FROM components JOIN scaling ON i = component"""

LOADINGS = f"""{WINE_COMPONENTS}
SELECT component, feature, loading, loading * sqrt(eigenvalue) AS correlation FROM loadings"""

SIGNIFICANT_LOADINGS = f"""{WINE_COMPONENTS}
SELECT component, feature, loading, sign(loading)::INT AS direction FROM loadings WHERE abs(loading) > 0.3"""

TOP_LOADINGS = f"""{WINE_COMPONENTS}
SELECT component, row_number() OVER (PARTITION BY component ORDER BY -abs(loading), feature)::INT AS loading_rank,
    feature, loading
FROM loadings QUALIFY loading_rank <= 2"""

BIPLOT_POINTS = f"""{WINE_COMPONENTS}
SELECT sample_id, pc[1] / (max(pc[1]) OVER () - min(pc[1]) OVER ()) AS x,
    pc[2] / (max(pc[2]) OVER () - min(pc[2]) OVER ()) AS y, target
FROM scored"""

BIPLOT_ARROWS = f"""{WINE_COMPONENTS}
SELECT feature, (i - 1)::INT AS feature_index, x, y, 1.15 * x AS label_x, 1.15 * y AS label_y,
    printf('%s (%.2f)', feature, x) AS label
FROM arrows"""

ARROW_GEOMETRY = f"""{WINE_COMPONENTS}
SELECT feature, arrow_length, degrees(atan2(y, x)) AS angle_degrees,
    if(abs(x) >= abs(y), 'PC1', 'PC2') AS nearest_axis
FROM arrows"""

ARROW_SIMILARITY = f"""{WINE_COMPONENTS}
SELECT a.feature AS feature_a, b.feature AS feature_b,
    (a.x * b.x + a.y * b.y) / (a.arrow_length * b.arrow_length) AS cosine, r AS correlation
FROM correlations c JOIN arrows a ON a.i = c.i JOIN arrows b ON b.i = c.j WHERE a.feature < b.feature"""

SAMPLE_ALIGNMENT = f"""{WINE_COMPONENTS}
SELECT sample_id, list(along ORDER BY i) AS alignments, first(feature ORDER BY along DESC, i) AS top_feature,
    max(along) AS top_alignment
FROM (
    SELECT id AS sample_id, i, feature, pc[1] * x + pc[2] * y AS along
    FROM scaled JOIN scores USING (id) JOIN arrows USING (i))
GROUP BY sample_id"""

CORRELATIONS = f"""
WITH cells AS (
    SELECT sample_id, unnest({_FEATURE_NAMES}) AS feature, unnest({_FEATURE_VALUES}) AS v FROM wine_samples WHERE {_COMPLETE})
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows, nullif(corr(a.v, b.v), 'nan') AS correlation
FROM cells a JOIN cells b USING (sample_id) GROUP BY ALL"""

FINITE_VALUES = f"""
WITH finite AS (
    SELECT winery_id, feature, if(isfinite(v), v, NULL) AS v
    FROM (SELECT winery_id, unnest({_FEATURE_NAMES}) AS feature, unnest({_FEATURE_VALUES}) AS v FROM wine_samples))
"""

FEATURE_MOMENTS = f"""{FINITE_VALUES}
SELECT feature, count(v) AS n_values, count(*) - count(v) AS n_missing, avg(v) AS mean_value,
    stddev_pop(v) AS std_dev, min(v) AS min_value, max(v) AS max_value, max(v) - min(v) AS value_range
FROM finite GROUP BY feature"""

_STANDARDIZED = (
    "(if(isfinite({0}), {0}, NULL) - (SELECT avg({0}) FROM complete))"
    " / (SELECT if(min({0}) = max({0}), 1, stddev_pop({0})) FROM complete) AS {0}"
)

STANDARDIZED_FEATURES = f"""
WITH complete AS MATERIALIZED (SELECT * FROM wine_samples WHERE {_COMPLETE})
SELECT sample_id, {", ".join(map(_STANDARDIZED.format, FEATURES))}, quality FROM wine_samples"""

FEATURES_MOST_RELATED_TO_QUALITY = f"""
WITH cells AS (
    SELECT sample_id, quality, generate_subscripts({_FEATURE_VALUES}, 1) AS i, unnest({_FEATURE_VALUES}) AS v
    FROM wine_samples WHERE {_COMPLETE}),
chosen AS (SELECT i FROM cells GROUP BY i ORDER BY coalesce(abs(nullif(corr(v, quality), 'nan')), 0) DESC, i LIMIT 4)
SELECT sample_id, list({_FEATURE_NAMES}[i] ORDER BY i) AS feature_names, list(v ORDER BY i) AS feature_values,
    quality AS target
FROM cells JOIN chosen USING (i) GROUP BY sample_id, quality"""

QUALITY_PROFILE = f"""
WITH cells AS (
    SELECT quality, generate_subscripts({_FEATURE_VALUES}, 1) AS i, unnest({_FEATURE_VALUES}) AS v
    FROM wine_samples WHERE quality IS NOT NULL AND {_COMPLETE}),
overall AS (SELECT i, count(*) AS n, avg(v) AS mean, stddev_pop(v) AS std FROM cells GROUP BY i),
grades AS (SELECT quality, i, count(*) AS n_rows, avg(v) AS mean_value FROM cells GROUP BY ALL)
SELECT quality, {_FEATURE_NAMES}[i] AS feature, n_rows, n_rows / n AS share, mean_value,
    if(std = 0, 0, (mean_value - mean) / std) AS z_gap,
    row_number() OVER (PARTITION BY quality ORDER BY abs(z_gap) DESC, i)::INT AS gap_rank
FROM grades JOIN overall USING (i)"""

WINE_PREVIEW = "SELECT * FROM wine_samples ORDER BY sample_id LIMIT 5"

MOLECULAR_SO2 = """
SELECT sample_id,
    CASE WHEN isfinite(free_sulfur_dioxide) AND isfinite(ph) AND ph BETWEEN 0 AND 14
        THEN free_sulfur_dioxide / (1 + pow(10, ph - 1.81)) END AS molecular_so2
FROM wine_samples"""

VALID_LAB_LINES = f"""
SELECT line_id, exported_at, try_cast(f[1] AS BIGINT) AS sample_id,
    {", ".join(f"try_cast(f[{i}] AS DOUBLE) AS {name}" for i, name in enumerate(FEATURES, 2))},
    try_cast(f[13] AS INT) AS quality
FROM (SELECT *, [trim(field, ' ') FOR field IN string_split(raw_line, ',')] AS f FROM lab_feed)
WHERE len(f) = 13 AND regexp_full_match(f[1], '[0-9]{{1,18}}') AND regexp_full_match(f[13], '[0-9]{{0,9}}')
    AND list_bool_and([regexp_full_match(field, '(-?[0-9]{{1,9}}([.][0-9]+)?)?') FOR field IN f[2:12]])"""

LAB_SAMPLES = f"SELECT * EXCLUDE (line_id, exported_at) FROM ({VALID_LAB_LINES})"
