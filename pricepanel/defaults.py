"""Default job settings. Each can be overridden by an argument of the job that uses it."""

import datetime as dt

EXCHANGE_SUFFIX = ".SA"
INGEST_PERIOD_DAYS = 3600
CROSS_VALIDATION_PERIOD_DAYS = 800

# A horizon of h covers the h + 1 calendar days after the last close; a backtest holds out h - 2 rows.
FORECAST_HORIZON = 7

# Model input features, in feature table column order.
FEATURE_NAMES = (
    "day_of_month",
    "day_of_week",
    "week_of_month",
    "month",
    "quarter",
    "year",
    "close_lag_1",
    "close_lag_2",
    "close_ma_3",
)

# Moving-average window sizes for the trading strategy (in rows) and the chart lookback (in days).
SHORT_WINDOW = 3
LONG_WINDOW = 15
CHART_DAYS = 2 * FORECAST_HORIZON

# A model passes validation if its MAPE is below MAPE_LIMIT and its forecast spread is below
# SPREAD_LIMIT times the standard deviation of the training closes.
MAPE_LIMIT = 0.03
SPREAD_LIMIT = 1.5

# Distribution reports also compute their statistics separately for rows after this date.
RECENT_AFTER = dt.date(2020, 9, 1)
