"""Forecast error metrics over the ``actual`` and ``forecast`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricepanel.functions.numbers import round_half_even

# Lower bound on the denominator, so that a zero actual gives a very large but finite percentage error.
MAPE_EPSILON = 2.0**-52

# Decimal places for each metric in backtest reports.
REPORT_DIGITS = {"mape": 4, "mae": 2, "rmse": 2, "wape": 2}


def absolute_error(forecast_col: str = "forecast") -> Column:
    return F.abs(F.col("actual") - F.col(forecast_col))


def percentage_error(forecast_col: str = "forecast") -> Column:
    """Return the absolute error as a fraction of the actual value."""
    return absolute_error(forecast_col) / F.greatest(
        F.abs("actual"), F.lit(MAPE_EPSILON)
    )


def error_metrics() -> dict[str, Column]:
    """Return aggregate expressions for MAPE, MAE, RMSE and WAPE. WAPE is null when the actuals sum to zero."""
    error = absolute_error()
    return {
        "mape": F.avg(percentage_error()),
        "mae": F.avg(error),
        # When all errors are equal, floating-point rounding could otherwise put RMSE just below MAE.
        "rmse": F.greatest(F.sqrt(F.avg(error * error)), F.avg(error)),
        "wape": F.try_divide(F.sum(error), F.sum("actual")),
    }


def unrounded_metrics(*names: str) -> list[Column]:
    """Return the requested metric aggregates without rounding."""
    metrics = error_metrics()
    return [metrics[name].alias(name) for name in names]


def rounded_metrics(*names: str) -> list[Column]:
    """Return the requested metric aggregates, rounded to the precision used in backtest reports."""
    metrics = error_metrics()
    return [
        round_half_even(metrics[name], REPORT_DIGITS[name]).alias(name)
        for name in names
    ]
