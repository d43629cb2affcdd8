"""DuckDB reference query for the closed-form naive Bayes fit."""

from palate.plans.features_sql import SCALED_VALUES_CTE

NAIVE_BAYES_WEIGHTS = f"""
WITH {SCALED_VALUES_CTE}
SELECT variety, slot,
       (count(*) + 1) / sum(count(*) + 1) OVER (PARTITION BY slot) AS prior,
       (sum(share) + 1) / sum(sum(share) + 1) OVER (PARTITION BY variety) AS weight
FROM scaled_values
WHERE variety IS NOT NULL
GROUP BY variety, slot
"""
