"""DuckDB reference query for the message validation job."""

from palate.plans.inputs_sql import FREQUENT_VARIETIES_CTE, to_int_expr


def _category_index_subquery(column: str) -> str:
    return f"""(
    SELECT {column}, CAST(row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS INT)
           AS {column}_index
    FROM fitting GROUP BY {column}
)"""


MESSAGE_STATUSES = f"""
WITH {FREQUENT_VARIETIES_CTE},
fitting AS (
    SELECT country, variety FROM tasting_reviews JOIN frequent USING (variety)
    WHERE country IS NOT NULL AND description IS NOT NULL AND price IS NOT NULL
      AND {to_int_expr("points")} IS NOT NULL
)
SELECT DISTINCT message_id, review_id, country_index, variety_index,
       CASE WHEN country IS NULL THEN 'missing_country'
            WHEN country_index IS NULL THEN 'unseen_country'
            WHEN variety IS NOT NULL AND variety_index IS NULL THEN 'unseen_variety'
            ELSE 'accepted' END AS status
FROM review_feed
LEFT JOIN {_category_index_subquery("country")} USING (country)
LEFT JOIN {_category_index_subquery("variety")} USING (variety)
"""
