"""DuckDB reference queries for the jobs in :mod:`fraudlens.plans.fairness`."""

from fraudlens.plans.inputs_sql import CAPTURES, WEEK_START, trim


def _group_membership_sql(source: str) -> str:
    gender = f"lower({trim('gender')})"
    return f"""(
SELECT *, 'gender' AS attribute, CASE WHEN {gender} IN ('male', 'female') THEN {gender} ELSE 'other' END AS group_name
FROM {source} WHERE gender IS NOT NULL
UNION ALL SELECT *, 'income_bracket', income_bracket FROM {source} WHERE income_bracket IN ('LOW', 'MED', 'HIGH'))"""


_GROUP_COUNTS = f"""(
SELECT *, CAST(sum(n_group) OVER w - n_group AS BIGINT) AS n_rest, sum(f_group) OVER w - f_group AS f_rest
FROM (SELECT {WEEK_START} AS week_start, attribute, group_name, count(*) AS n_group,
             count(*) FILTER (fraud_flag) AS f_group
      FROM {_group_membership_sql(CAPTURES)} WHERE fraud_flag IS NOT NULL GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY week_start, attribute))"""

WEEKLY_BIAS = f"""
SELECT week_start, attribute, group_name, n_group, n_rest, a - d AS dppl, d / nullif(a, 0) AS disparate_impact,
       (abs(a - d) + abs((1 - a) - (1 - d))) / 2 AS tvd,
       n_rest > 0 AND (10 * abs(f_rest * n_group - f_group * n_rest) >= n_group * n_rest
                       OR 5 * f_group * n_rest < 4 * f_rest * n_group) AS alarm
FROM (SELECT *, f_group / n_group AS d, f_rest / nullif(n_rest, 0) AS a FROM {_GROUP_COUNTS})
"""

WEEKLY_IMBALANCE = f"""
WITH base AS (SELECT attribute, group_name, count(*) AS size FROM {_group_membership_sql("training_export")} GROUP BY 1, 2)
SELECT week_start, attribute, group_name, n_group, n_rest, (n_rest - n_group) / n AS imbalance,
       surplus / total AS baseline_imbalance,
       coalesce(10 * abs((n_rest - n_group) * total - surplus * n) > n * total, false) AS alarm
FROM (SELECT *, n_group + n_rest AS n, total - 2 * coalesce(size, 0) AS surplus
      FROM {_GROUP_COUNTS} LEFT JOIN base USING (attribute, group_name)
      LEFT JOIN (SELECT attribute, sum(size) AS total FROM base GROUP BY 1) USING (attribute))
"""
