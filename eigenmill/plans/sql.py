"""DuckDB reference queries used in tests to verify the basket, blog and access log jobs."""

from eigenmill.plans.wine.sql import PRINCIPAL_COMPONENTS

TOKENS = r"regexp_extract_all(lower(body), '[\p{L}\p{N}]+')"

BASKET_SCORES = f"""
WITH RECURSIVE observations AS MATERIALIZED (
    SELECT l_orderkey AS id, sum(l_extendedprice * (1 - l_discount)) AS target,
        [count(*), sum(l_quantity), avg(l_quantity), max(l_quantity), sum(l_extendedprice), avg(l_extendedprice),
         max(l_extendedprice), avg(l_discount), max(l_discount), avg(l_tax),
         avg((l_returnflag IS NOT DISTINCT FROM 'R')::INT)] AS x
    FROM lineitem
    WHERE isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount) AND isfinite(l_tax)
    GROUP BY l_orderkey),
{PRINCIPAL_COMPONENTS}
SELECT id AS row_id, scores, target FROM scores JOIN observations USING (id)"""

BLOG_KEY_TERMS = f"""
WITH counts AS (
    SELECT post_id, term, count(*) AS term_count
    FROM (SELECT post_id, unnest({TOKENS}) AS term FROM (SELECT DISTINCT * FROM blog_posts)) GROUP BY ALL),
scored AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS post_count,
        term_count * ln((SELECT count(DISTINCT post_id) FROM counts) / post_count) AS score
    FROM counts)
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY round(score, 9) DESC, term)::INT AS term_rank,
    term, term_count, post_count, score
FROM scored QUALIFY term_rank <= 5"""

_VISITOR_DAYS = """
WITH days AS (
    SELECT visitor_id, requested_at::DATE AS visit_date, count(*) AS requests,
        count(*) FILTER (status_code >= 400) AS errors,
        coalesce(sum(bytes_sent) FILTER (bytes_sent > 0), 0)::BIGINT AS total_bytes, count(DISTINCT url_path) AS paths
    FROM (SELECT DISTINCT * FROM access_log) WHERE visitor_id IS NOT NULL GROUP BY ALL)"""

_LOG_Z_SCORE = "coalesce((ln(1 + {0}) - avg(ln(1 + {0})) OVER ()) / nullif(stddev_pop(ln(1 + {0})) OVER (), 0), 0)"

UNUSUAL_VISITOR_DAYS = f"""{_VISITOR_DAYS}
SELECT *, greatest({", ".join(map(_LOG_Z_SCORE.format, ["requests", "errors", "total_bytes", "paths"]))}) AS score,
    score > 3 AS unusual
FROM days"""
