"""Input table schemas. Timestamps are UTC, stored without a time zone; any double may be null or NaN."""

STOCK_DAY_KEY = ["stock", "trade_date"]
FORECAST_KEY = ["stock", "model_type", "trade_date"]

# Daily training overwrites the model in this slot; each registered model is retained in its own slot.
CURRENT_SLOT = "current"

NODES_TYPE = """array<struct<
    tree_no: int, node_no: int, feature: string, threshold: double, gain: double, leaf_value: double
>>"""
RUN_PARAMS_TYPE = "array<struct<param_key: string, param_value: string>>"
RUN_METRICS_TYPE = "array<struct<metric_key: string, metric_value: double>>"

INPUT_SCHEMAS = {
    # The quote feed. Rows with the same tick_id are duplicates.
    "price_ticks": """tick_id bigint, stock string, quoted_at timestamp_ntz, utc_offset_minutes int, price double,
        published_at timestamp_ntz""",
    "watchlist": "symbol string, added_on date",
    # Daily closes. Rows with the same stock and trade_date are duplicates.
    "raw_prices": "trade_date date, stock string, close_price double",
    # Close price revisions from later downloads. Rows with the same revision_id are duplicates.
    "price_revisions": """revision_id bigint, fetched_at timestamp_ntz, trade_date date, stock string,
        close_price double""",
    "csv_files": "file_id bigint, folder string, file_name string, file_text string",
    "backtest_files": "file_id bigint, file_name string, file_text string",
    "forecast_log": """forecast_id bigint, trade_date date, stock string, forecast double, model_type string,
        run_date date""",
    # Backtest results per test day. Rows that match on the first four columns are duplicates.
    "backtest_points": """trade_date date, stock string, model_type string, training_date date, actual double,
        forecast double""",
    # A model predicts base_score + tree_weight * the sum of the leaves reached. Each tree is rooted at
    # node 0; split i leads to node 2i + 1 if the feature is below the threshold, else to 2i + 2.
    "saved_models": f"""model_id bigint, stock string, model_type string, base_score double, tree_weight double,
        nodes {NODES_TYPE}""",
    "model_versions": f"""run_id string, registry string, stock string, version_no bigint, current_stage string,
        created_at timestamp_ntz, model_id bigint, run_params {RUN_PARAMS_TYPE}, run_metrics {RUN_METRICS_TYPE}""",
    "param_grid": "candidate_id bigint, model_type string, n_estimators int, max_depth int, learning_rate double",
    # Requests from the chart page. Rows with the same request_id are duplicates.
    "chart_requests": """request_id bigint, requested_at timestamp_ntz, symbol string, model_type string,
        start_date date, short_window string, long_window string""",
    "feedback_notes": "sent_at timestamp_ntz, feedback string",
}
