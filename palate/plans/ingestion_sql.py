"""DuckDB SQL reference queries for the ingestion jobs."""

from palate.plans.inputs_sql import LATEST_MESSAGES_CTE
from palate.sources.schemas import REVIEW_TEXT_COLUMNS

_TEXT_COLUMNS = ", ".join(REVIEW_TEXT_COLUMNS)
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^,"]*)'
_LOADED_FIELDS = ", ".join(
    f"if(status = 'loaded', fields[{position}], NULL) AS {name}"
    for position, name in enumerate(REVIEW_TEXT_COLUMNS, start=2)
)

LOADED_LINES = f"""
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1),
        lambda field: nullif(replace(if(field LIKE '"%', field[2:-2], field), '""', '"'), '')
    ) AS fields
    FROM review_csv
)
SELECT line_id,
       CASE WHEN starts_with(line_text, ',country,description,') THEN 'header'
            WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{12}}')
                 AND regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'loaded'
            ELSE 'rejected' END AS status,
       if(status = 'loaded', fields[1], NULL)::BIGINT AS review_id,
       {_LOADED_FIELDS}
FROM split
"""

MERGED_REVIEWS = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT review_id, {_TEXT_COLUMNS}, message_id,
       if(review_id IN (SELECT review_id FROM tasting_reviews), 'updated', 'inserted')
           AS change_kind
FROM latest
UNION ALL
SELECT review_id, {_TEXT_COLUMNS}, NULL, 'kept'
FROM tasting_reviews ANTI JOIN latest USING (review_id)
"""

COLUMN_PROFILES = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
       count(*) FILTER ({name} = '') AS empty_rows, count(DISTINCT {name}) AS distinct_values,
       max(length({name}))::INTEGER AS max_length
FROM tasting_reviews
""" for name in REVIEW_TEXT_COLUMNS)
