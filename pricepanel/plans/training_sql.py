"""DuckDB SQL equivalents of the jobs that inspect saved models."""

from pricepanel.plans.common_sql import (
    HISTORY,
    IN_LEAF,
    LEAVES,
    LATEST_MODELS,
    PREDICTION,
    rounded,
)

_MATCHED_LEAVES = f"""{HISTORY}, {LATEST_MODELS}, {LEAVES},
reached AS (SELECT * FROM history x JOIN models USING (stock) JOIN leaves USING (model_id) WHERE {IN_LEAF})"""

SCORE_FEATURE_ROWS = f"""WITH RECURSIVE {_MATCHED_LEAVES}
SELECT stock, model_type, trade_date, model_id, close_price, {PREDICTION} AS prediction FROM reached GROUP BY ALL"""

LEARNING_CURVES = f"""WITH RECURSIVE {_MATCHED_LEAVES},
staged AS (
    SELECT stock, model_id, tree_no + 1 AS rounds,
        base_score + tree_weight * sum(leaf_value) OVER (PARTITION BY stock, trade_date ORDER BY tree_no) - close_price
        AS miss
    FROM reached WHERE model_type = 'XGB'
)
SELECT stock, rounds, model_id, count(*) AS scored_rows, {rounded("sqrt(avg(miss * miss))", 6)} AS rmse FROM staged
GROUP BY ALL"""

FEATURE_IMPORTANCE = """
SELECT *, mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model_id), 0) AS importance
FROM (
    SELECT model_id, feature, stock, upper(model_type) AS model_type, count(*) AS splits, sum(gain) AS total_gain,
        avg(gain) AS mean_gain
    FROM (SELECT model_id, stock, model_type, unnest(nodes, recursive := true) FROM saved_models)
    WHERE feature IS NOT NULL
    GROUP BY ALL
)"""
