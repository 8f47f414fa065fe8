"""Derive buy, sell or hold advice from a run's forecasts and evaluate it against actual prices.

A run extends its stock's price history with a forecast *path*, whose first crossover signal is the run's advice.
The actual closes form a second path from the same starting point, which provides the ground-truth advice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.evaluation import RUN_KEY
from pricepanel.operators.series import date_window, cumulative_frame
from pricepanel.operators.trading import BUY, SELL, side_from_means, with_actions
from pricepanel.sources.schemas import STOCK_DAY_KEY

HOLD = "HOLD"


def _with_state_as_of_run(
    runs: DataFrame, prices: DataFrame, short: int, long: int
) -> DataFrame:
    """Add the last ``long`` prices (``tail``) and the latest side as of each run date."""
    window = date_window()
    daily_actions = with_actions(prices, short, long).withColumns(
        {
            "last_side": F.last("side", ignorenulls=True).over(
                cumulative_frame(window)
            ),
            "drops_out": F.lead("trade_date", long).over(window),
        }
    )
    min_run_date = runs.select(F.min("run_date")).scalar()
    states = daily_actions.filter(
        F.col("drops_out").isNull() | (F.col("drops_out") > min_run_date)
    ).select(
        "stock",
        F.col("trade_date").alias("run_date"),
        "last_side",
        F.collect_list(F.col("cents") / 100)
        .over(window.rowsBetween(1 - long, 0))
        .alias("tail"),
    )
    # As-of join: sort runs after the price rows of the same date, then forward-fill the state.
    as_of_window = cumulative_frame(
        Window.partitionBy("stock").orderBy("run_date", F.asc_nulls_first("model_type"))
    )
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(as_of_window)
        for name in ("last_side", "tail")
    }
    merged = states.unionByName(runs, allowMissingColumns=True).withColumns(
        forward_filled
    )
    return merged.filter(F.col("model_type").isNotNull())


def _path(**values: Column) -> Column:
    """Aggregate ``trade_date`` and the given columns into an array of structs sorted by date."""
    return F.sort_array(
        F.collect_list(
            F.struct(
                "trade_date", *(value.alias(name) for name, value in values.items())
            )
        )
    )


def _with_first_signal(
    runs: DataFrame, path_col: str, output_col: str, short: int, long: int
) -> DataFrame:
    """Add a path's first signal as the struct ``output_col`` (``side``, ``trade_date``, ``price``), or null if none."""
    history = F.coalesce("tail", F.array().cast("array<double>"))

    def with_side(day, index):
        def moving_average(size):
            start = F.size(history) + index + 2 - size
            total = F.aggregate(
                F.slice("sequence", start, size), F.lit(0.0), lambda acc, x: acc + x
            )
            return F.when(start >= 1, total / size)

        return day.withField(
            "side", side_from_means(moving_average(short), moving_average(long))
        )

    # The state remains last_side until a signal occurs, so the first day with a different side is the first signal.
    signals = F.filter(
        F.transform(path_col, with_side),
        lambda day: day["side"] != F.coalesce("last_side", F.lit(0)),
    )
    return runs.withColumn(
        "sequence", F.concat(history, F.col(path_col)["price"])
    ).withColumn(output_col, F.get(signals, 0))


def _signal_to_advice(signal_col: str) -> Column:
    return (
        F.when(F.col(signal_col)["side"] > 0, BUY)
        .when(F.col(signal_col)["side"] < 0, SELL)
        .otherwise(HOLD)
    )


def _build_runs_with_advice(
    forecasts: DataFrame, prices: DataFrame, short: int, long: int
) -> DataFrame:
    paths = forecasts.groupBy(*RUN_KEY).agg(
        _path(price=F.col("forecast")).alias("path")
    )
    states = _with_state_as_of_run(
        forecasts.select(*RUN_KEY).distinct(), prices, short, long
    )
    runs = _with_first_signal(
        paths.join(states.hint("merge"), list(RUN_KEY)), "path", "signal", short, long
    )
    return runs.withColumns(
        {
            "advice": _signal_to_advice("signal"),
            "advice_date": F.col("signal.trade_date"),
        }
    )


def compute_run_advice(
    forecasts: DataFrame, prices: DataFrame, short: int, long: int
) -> DataFrame:
    """Return each run's first signal after appending its forecasts to the price history through its run date."""
    runs = _build_runs_with_advice(forecasts, prices, short, long)
    return runs.select(
        *RUN_KEY, "advice", "advice_date", F.col("signal.price").alias("advice_price")
    )


def _collect_actual_paths(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Collect the actual prices in each run's forecast horizon (``real``) and flag elapsed horizons (``is_over``).

    Runs with no actual prices are omitted. Horizons are exploded into dates and equi-joined to the prices, to avoid
    comparing each run with its stock's entire history.
    """
    actuals = prices.filter(
        F.col("trade_date") > forecasts.select(F.min("run_date")).scalar()
    )
    date_bounds = actuals.groupBy("stock").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )
    horizons = (
        forecasts.groupBy(*RUN_KEY)
        .agg(F.max("trade_date").alias("last_day"))
        .join(date_bounds, "stock")
    )
    start = F.greatest(F.date_add("run_date", 1), "first_date")
    end = F.least("last_day", "last_date")
    is_over = (F.col("last_date") >= F.col("last_day")).alias("is_over")
    horizon_dates = horizons.filter(start <= end).select(
        *RUN_KEY, is_over, F.explode(F.sequence(start, end)).alias("trade_date")
    )
    actual_path = _path(price=F.col("cents") / 100, cents=F.col("cents")).alias("real")
    return (
        horizon_dates.join(actuals, STOCK_DAY_KEY)
        .groupBy(*RUN_KEY, "is_over")
        .agg(actual_path)
    )


def evaluate_advice(
    forecasts: DataFrame, prices: DataFrame, short: int, long: int
) -> DataFrame:
    """Compare each run's advice with the ``true_advice`` from actual closes and compute its ``gain`` per share.

    The trade enters at the first close on or after the advice date and exits at the horizon's last close.
    A run ``is_settled`` once its horizon has elapsed with at least one close; other runs have null outcomes.
    """
    runs = _build_runs_with_advice(forecasts, prices, short, long).join(
        _collect_actual_paths(forecasts, prices), list(RUN_KEY), "left"
    )
    is_settled = F.col("is_over").eqNullSafe(True)
    entry_cents = F.get(
        F.filter("real", lambda day: day["trade_date"] >= F.col("advice_date")), 0
    )["cents"]
    exit_cents = F.try_element_at("real", F.lit(-1))["cents"]
    outcome_columns = {
        "true_advice": _signal_to_advice("truth"),
        "true_date": F.col("truth.trade_date"),
        "is_hit": F.col("advice") == _signal_to_advice("truth"),
        "gain": F.when(F.col("advice") == BUY, exit_cents - entry_cents).otherwise(
            entry_cents - exit_cents
        )
        / 100,
    }
    return _with_first_signal(runs, "real", "truth", short, long).select(
        *RUN_KEY,
        "advice",
        "advice_date",
        F.zeroifnull(F.array_size("real")).cast("bigint").alias("real_days"),
        is_settled.alias("is_settled"),
        *(
            F.when(is_settled, value).alias(name)
            for name, value in outcome_columns.items()
        ),
    )
