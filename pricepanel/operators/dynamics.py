"""Time series analysis of each stock's closes: differencing, seasonality and autocorrelation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.numbers import zero_if_negligible
from pricepanel.operators.series import date_window, by_stock, unbounded_frame

# Standard normal critical value for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96


def compute_first_differences(closes: DataFrame) -> DataFrame:
    """Compute the change in close from the previous row, where both closes are non-null."""
    window = date_window()
    differences = closes.select(
        "stock",
        "trade_date",
        F.lag("trade_date").over(window).alias("previous_date"),
        (F.col("close_price") - F.lag("close_price").over(window)).alias("difference"),
    )
    return differences.filter(F.col("difference").isNotNull())


def decompose(closes: DataFrame, period: int) -> DataFrame:
    """Apply classical additive decomposition to each series with at least two full periods of rows.

    The trend is the centred moving average over one period; for an even period, both endpoints get half weight.
    """
    if period < 2:
        raise ValueError(f"The seasonal period must be at least 2 rows, got {period}")
    window = date_window()
    observed = F.col("observed")
    half_period = period // 2
    # Null near either end of the series, which makes the trend null there too.
    endpoint_sum = F.lag(observed, half_period).over(window) + F.lead(
        observed, half_period
    ).over(window)
    endpoint_correction = endpoint_sum * (0.0 if period % 2 else 0.5)
    trend_df = (
        by_stock(closes)
        .withColumnRenamed("close_price", "observed")
        .withColumns(
            {
                "trend": (
                    F.sum(observed).over(window.rowsBetween(-half_period, half_period))
                    - endpoint_correction
                )
                / period,
                "phase": (F.row_number().over(window) - 1) % period,
                "n": F.count("*").over(unbounded_frame(window)),
            }
        )
    )
    # Compute each phase's seasonal effect as a column over the same window so that rows are sorted only once.
    detrended = observed - F.col("trend")
    effects = {
        f"effect_{phase}": F.avg(F.when(F.col("phase") == phase, detrended)).over(
            unbounded_frame(window)
        )
        for phase in range(period)
    }
    seasonal = (
        F.get(F.array(*effects), "phase")
        - sum(F.col(name) for name in effects) / period
    )
    components = (
        trend_df.filter(F.col("n") >= 2 * period)
        .withColumns(effects)
        .withColumn("seasonal", seasonal)
    )
    return components.select(
        "stock",
        "trade_date",
        "observed",
        "trend",
        zero_if_negligible("seasonal").alias("seasonal"),
        zero_if_negligible(detrended - F.col("seasonal")).alias("residual"),
    )


def compute_correlograms(closes: DataFrame, max_lag: int) -> DataFrame:
    """Return the length ``n`` and autocorrelations ``acf`` at lags 1 to ``max_lag`` of each non-constant series."""
    if max_lag < 1:
        raise ValueError(f"At least one lag is needed, got {max_lag}")
    lags = range(1, max_lag + 1)
    close = F.col("close_price")
    centred_df = by_stock(closes).withColumn(
        "deviation", close - F.avg(close).over(unbounded_frame(date_window()))
    )
    lagged_df = centred_df.selectExpr(
        "*",
        *(
            f"lag(deviation, {lag}) OVER (PARTITION BY stock ORDER BY trade_date) AS lag_{lag}"
            for lag in lags
        ),
    )
    sums_df = lagged_df.groupBy("stock").agg(
        F.count("*").alias("n"),
        (F.min(close) < F.max(close)).alias("varies"),
        F.expr("sum(deviation * deviation)").alias("squares"),
        F.array(*(F.expr(f"sum(deviation * lag_{lag})") for lag in lags)).alias(
            "products"
        ),
    )
    acf = F.transform("products", lambda product: F.try_divide(product, "squares"))
    return sums_df.filter("varies").select("stock", "n", acf.alias("acf"))


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def explode_autocorrelations(correlogram: DataFrame) -> DataFrame:
    """Return one row per lag with its Bartlett confidence band, outside which the autocorrelation is significant."""
    exploded_df = correlogram.select(
        "stock",
        "n",
        F.col("acf").alias("all_lags"),
        F.posexplode_outer("acf").alias("index", "acf"),
    )
    lower_lag_acf = F.slice("all_lags", 1, F.col("index"))
    band = CONFIDENCE_Z * F.sqrt(
        (1 + 2 * _dot(lower_lag_acf, lower_lag_acf)) / F.col("n")
    )
    valid_lags = exploded_df.withColumn("lag_rows", F.col("index") + 1).filter(
        F.col("lag_rows") < F.col("n")
    )
    return valid_lags.select("stock", "lag_rows", "acf", band.alias("band"))


def compute_partial_autocorrelations(correlogram: DataFrame) -> DataFrame:
    """Compute one PACF row per lag by Durbin-Levinson recursion, for series with at least 2 * (lags + 1) rows."""

    def durbin_levinson_step(state, correlation):
        weights = state["weights"]
        lower_lag_acf = F.slice("acf", 1, F.size(weights))
        next_pacf = F.try_divide(
            correlation - _dot(weights, F.reverse(lower_lag_acf)),
            1 - _dot(weights, lower_lag_acf),
        )

        def update_state(pacf):
            new_weights = F.zip_with(
                weights,
                F.reverse(weights),
                lambda weight, rev_weight: weight - pacf * rev_weight,
            )
            return F.struct(
                F.array_append(new_weights, pacf).alias("weights"),
                F.array_append(state["partials"], pacf).alias("partials"),
            )

        # Passing the coefficient through a one-element array computes it once instead of once per weight.
        return F.transform(F.array(next_pacf), update_state)[0]

    empty_array = F.array().cast("array<double>")
    initial_state = F.struct(
        empty_array.alias("weights"), empty_array.alias("partials")
    )
    pacf_values = F.aggregate(
        "acf", initial_state, durbin_levinson_step, lambda state: state["partials"]
    )
    eligible_df = correlogram.filter(F.col("n") >= 2 * (F.size("acf") + 1))
    return eligible_df.select(
        "stock", "n", F.posexplode(pacf_values).alias("index", "pacf")
    ).select(
        "stock",
        (F.col("index") + 1).alias("lag_rows"),
        "pacf",
        (F.abs("pacf") > CONFIDENCE_Z / F.sqrt("n")).alias("significant"),
    )
