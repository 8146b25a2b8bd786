"""DuckDB reference queries for :mod:`fraudlens.plans.training`."""

from fraudlens.plans.inputs_sql import (
    CAPTURES,
    FEATURES,
    auc,
    encode_features_sql,
    integer,
    leaves,
)

_PASSTHROUGH_COLUMNS = (
    "example_id, label, subscription_type, income_bracket, channel_type"
)

TRAINING_TABLE = f"""
SELECT example_id, {FEATURES}, label FROM {encode_features_sql("training_export", _PASSTHROUGH_COLUMNS)}
WHERE label IN (0, 1) AND (subscription_type IS NULL) = (subscription_type_code IS NULL)
  AND (income_bracket IS NULL) = (income_bracket_code IS NULL) AND (channel_type IS NULL) = (channel_code IS NULL)
"""

CLASS_BALANCE = f"""
WITH classes AS (
  SELECT label, count(*) AS examples, examples - CAST(round(examples / 5) AS BIGINT) AS train_examples
  FROM ({TRAINING_TABLE}) GROUP BY 1)
SELECT label, examples, round_even(1000 * examples / sum(examples) OVER (), 0) / 1000 AS share, train_examples,
       CASE WHEN label = 0 THEN 1
            ELSE coalesce((SELECT train_examples FROM classes WHERE label = 0), 0) / train_examples END AS class_weight
FROM classes
"""

LOCATION_CODES = """
SELECT location, CAST(row_number() OVER (ORDER BY location) - 1 AS INT) AS code, count(*) AS examples
FROM training_export WHERE location IS NOT NULL GROUP BY location
"""

CODED_LOCATIONS = f"""
SELECT inference_id,
       CASE WHEN code IS NOT NULL THEN 'known' WHEN location IS NULL THEN 'missing' ELSE 'unseen' END AS state,
       code AS location_code, {integer("location")} AS parsed_code
FROM {CAPTURES} LEFT JOIN ({LOCATION_CODES}) USING (location)
"""

_STAGED_MARGINS = f"""(
SELECT tree_no, label, sum(leaf_value) OVER (PARTITION BY id ORDER BY tree_no) AS margin
FROM {leaves(f"(SELECT *, example_id AS id, 'v4' AS model_version FROM ({TRAINING_TABLE}))")}
JOIN training_export ON id = example_id)"""

AUC_AFTER_EACH_TREE = (
    f"SELECT tree_no AS round_no, auc FROM {auc(_STAGED_MARGINS, 'tree_no', 'margin')}"
)
