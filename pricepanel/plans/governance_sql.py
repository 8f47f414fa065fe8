"""DuckDB SQL equivalents of the governance jobs that do not train models."""

from pricepanel.plans.common_sql import (
    HISTORY,
    ABSOLUTE_PERCENTAGE_ERROR,
    POINTS,
    rounded,
)


def _deviation(column: str) -> str:
    return f"stddev_samp({column}) * (min({column}) < max({column}))::INT"


def _latest_version_cte(name: str, stage: str) -> str:
    """Build the CTE ``name``: the latest version in ``stage`` per registry and stock, with ``mape`` if finite."""
    return f"""{name} AS (
    SELECT *, [m.metric_value FOR m IN run_metrics IF m.metric_key = 'MAPE'][-1] AS logged,
        if(isfinite(logged), logged, NULL) AS mape
    FROM model_versions WHERE current_stage = '{stage}'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY registry, stock)
)"""


_GATED = f"""{HISTORY}, {POINTS},
backtests AS (
    SELECT stock, model_type, training_date, min(trade_date) AS first_date,
        {rounded(f"avg({ABSOLUTE_PERCENTAGE_ERROR})", 4)} AS mape,
        {_deviation("forecast")} AS forecast_std
    FROM points GROUP BY ALL
),
gated AS (
    SELECT b.stock, model_type, training_date, mape, forecast_std, {_deviation("close_price")} AS train_std,
        coalesce(mape < 0.03 AND forecast_std > 0 AND forecast_std < 1.5 * train_std, false) AS is_valid
    FROM backtests b LEFT JOIN history h ON h.stock = b.stock AND h.trade_date < first_date
    GROUP BY b.stock, model_type, training_date, mape, forecast_std
)"""

SANITY_GATE = f"WITH {_GATED} SELECT * FROM gated"

REPLAY_DEPLOYMENTS = f"""WITH RECURSIVE {_GATED},
queue AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY stock, model_type ORDER BY training_date) AS turn
    FROM gated),
replayed AS (
    SELECT DISTINCT 0::BIGINT AS turn, stock, model_type, NULL::DATE AS training_date, NULL::DOUBLE AS mape,
        '' AS outcome,
        NULL::DATE AS champion_date, NULL::DOUBLE AS champion_mape
    FROM queue
    UNION ALL
    SELECT q.turn, q.stock, q.model_type, q.training_date, q.mape,
        CASE WHEN NOT is_valid THEN 'discarded' WHEN champion_mape IS NULL OR q.mape <= champion_mape THEN 'promoted'
            ELSE 'outranked' END AS verdict,
        if(verdict = 'promoted', q.training_date, champion_date), if(verdict = 'promoted', q.mape, champion_mape)
    FROM replayed r JOIN queue q ON q.stock = r.stock AND q.model_type = r.model_type AND q.turn = r.turn + 1
)
SELECT * EXCLUDE (turn) FROM replayed WHERE turn > 0"""

PRODUCTION_MODEL_LOOKUP = f"""WITH {_latest_version_cte("champions", "Production")}
SELECT registry, stock, version_no IS NOT NULL AS found, version_no, run_id, model_id,
    [p.param_value FOR p IN run_params IF p.param_key = 'max_depth'][-1] AS max_depth,
    [p.param_value FOR p IN run_params IF p.param_key = 'learning_rate'][-1] AS learning_rate,
    [p.param_value FOR p IN run_params IF p.param_key = 'n_estimators'][-1] AS n_estimators
FROM (SELECT DISTINCT registry, stock FROM model_versions) LEFT JOIN champions USING (registry, stock)"""

INFERENCE_READINESS_AUDIT = f"""WITH {_latest_version_cte("champions", "Production")},
counted AS (
    SELECT w.stock, count(version_no) AS versions, count(*) FILTER (current_stage = 'Production') AS production_versions
    FROM (SELECT DISTINCT upper(trim(symbol, ' ')) AS stock FROM watchlist) w
    LEFT JOIN model_versions v ON v.stock = w.stock AND registry = 'inference'
    WHERE w.stock <> '' GROUP BY w.stock
)
SELECT *, CASE WHEN versions = 0 THEN 'unregistered' WHEN production_versions = 0 THEN 'no_production'
    WHEN stock NOT IN (SELECT c.stock FROM champions c JOIN saved_models USING (model_id) WHERE registry = 'inference')
        THEN 'model_missing'
    WHEN production_versions > 1 THEN 'several_production' ELSE 'ready' END AS status
FROM counted"""

CHAMPION_CHALLENGER = f"""WITH {_latest_version_cte("champions", "Production")}, {_latest_version_cte("challengers", "Staging")}
SELECT stock, s.version_no AS challenger_version, s.mape AS challenger_mape, p.version_no AS champion_version,
    p.mape AS champion_mape, p.version_no IS NULL OR coalesce(s.mape <= p.mape, false) AS promoted,
    if(promoted, 'Production', 'None') AS challenger_stage,
    if(p.version_no IS NULL, NULL, if(promoted, 'Archived', 'Production')) AS champion_stage
FROM challengers s LEFT JOIN champions p USING (registry, stock)
WHERE registry = 'validation'"""

DEPLOY_VALIDATED_MODELS = f"""WITH {_GATED}, {_latest_version_cte("champions", "Production")},
versions AS (SELECT * FROM model_versions WHERE registry = 'validation'),
candidates AS (
    SELECT * FROM gated WHERE model_type = 'XGB'
    QUALIFY training_date = max(training_date) OVER (PARTITION BY stock) AND is_valid
),
duels AS (
    SELECT c.stock, c.mape, p.version_no AS champion, champion IS NULL OR coalesce(p.mape >= c.mape, false) AS promoted
    FROM candidates c LEFT JOIN champions p ON p.stock = c.stock AND registry = 'validation'
)
SELECT stock, version_no, v.current_stage AS previous_stage,
    if(promoted AND version_no = champion, 'Archived', v.current_stage) AS current_stage, NULL::DOUBLE AS mape
FROM versions v LEFT JOIN duels USING (stock)
UNION ALL
SELECT stock, coalesce((SELECT max(version_no) FROM versions v WHERE v.stock = d.stock), 0) + 1, NULL,
    if(promoted, 'Production', 'None'), mape
FROM duels d"""
