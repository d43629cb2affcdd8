"""DuckDB reference queries for the preparation jobs."""

from palate.plans.inputs_sql import (
    FREQUENT_VARIETIES_CTE,
    to_int_expr,
    stem_lists_cte,
    strip_special_chars_expr,
)

_IS_COMPLETE = """country IS NOT NULL AND description IS NOT NULL AND points IS NOT NULL
    AND price IS NOT NULL AND variety IS NOT NULL"""

COMPLETE_CLASS_REVIEWS_CTE = f"""{FREQUENT_VARIETIES_CTE},
complete AS (
    SELECT review_id, variety, country, description,
           {to_int_expr("points")} AS points, {to_int_expr("price")} AS price
    FROM (SELECT * FROM tasting_reviews WHERE {_IS_COMPLETE}) JOIN frequent USING (variety)
)"""

REVIEW_CORPUS = f"""
WITH {COMPLETE_CLASS_REVIEWS_CTE}, {stem_lists_cte("complete", "review_id")}
SELECT review_id, variety, country, points, price, stems
FROM complete JOIN stem_lists USING (review_id)
"""

PREPARATION_COUNTS = f"""
WITH {COMPLETE_CLASS_REVIEWS_CTE}
SELECT 'raw' AS stage, count(*) AS row_count, count(DISTINCT variety) AS variety_count
FROM tasting_reviews
UNION ALL
SELECT 'frequent', count(*), count(DISTINCT variety)
FROM tasting_reviews JOIN frequent USING (variety)
UNION ALL
SELECT 'complete', count(*), count(DISTINCT variety) FROM complete
UNION ALL
SELECT 'numeric', count(*), count(DISTINCT variety) FROM complete WHERE points IS NOT NULL
"""

FREQUENT_VARIETY_LIST = f"""
WITH {FREQUENT_VARIETIES_CTE}
SELECT *, frequency / (SELECT count(*) FROM tasting_reviews) AS share FROM frequent
"""

THRESHOLD_SWEEP = """
SELECT threshold,
       count(DISTINCT variety) FILTER (frequency > least(threshold, bar)) AS variety_count,
       count(*) FILTER (frequency > least(threshold, bar)) AS row_count,
       row_count / count(*) AS share
FROM (SELECT variety, count(*) OVER (PARTITION BY variety) AS frequency,
             unnest([10, 100, 300, 1000, 2000, 3000]) AS threshold,
             0.02 * (SELECT count(*) FROM tasting_reviews) AS bar
      FROM tasting_reviews WHERE variety IS NOT NULL)
GROUP BY threshold
"""

REVIEWS_WITH_FREQUENCY = """
SELECT review_id, variety, description, count(variety) OVER (PARTITION BY variety) AS frequency
FROM tasting_reviews
"""

REVIEWS_BY_FREQUENCY = f"""
WITH {FREQUENT_VARIETIES_CTE}
SELECT review_id, variety, title, frequency,
       row_number() OVER (ORDER BY frequency DESC, variety, review_id) AS sort_position
FROM tasting_reviews JOIN frequent USING (variety)
"""

COMPLETE_REVIEWS = f"""
SELECT review_id, country, description, points, price, variety
FROM tasting_reviews
WHERE {_IS_COMPLETE}
"""

STRIPPED_REVIEWS = f"""
SELECT review_id, {strip_special_chars_expr("country")} AS country, {strip_special_chars_expr("description")} AS description,
       {strip_special_chars_expr("points")} AS points, {strip_special_chars_expr("price")} AS price,
       {strip_special_chars_expr("variety")} AS variety
FROM tasting_reviews
"""

TEXT_WITH_METADATA = """
SELECT review_id, description || ' ' || taster_name || ' ' || country AS full_text
FROM tasting_reviews
"""

POINTS_AND_PRICE = f"""
SELECT review_id, {to_int_expr("points")} AS points, {to_int_expr("price")} AS price FROM tasting_reviews
"""
