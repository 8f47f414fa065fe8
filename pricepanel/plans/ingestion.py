"""Jobs that ingest quotes, files, revisions and feedback into warehouse tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricepanel.defaults import INGEST_PERIOD_DAYS
from pricepanel.operators.bars import (
    build_calendar_bars,
    build_venue_time_bars,
    build_watchlist_closes,
)
from pricepanel.operators.quality import price_count_metrics
from pricepanel.operators.series import get_valid_closes
from pricepanel.plans.stages import log_write_metrics, merge_revisions
from pricepanel.session import materialize, new_scratch_path
from pricepanel.sources.csv_files import (
    parse_backtest_files,
    parse_forecast_files,
    parse_price_files,
)
from pricepanel.sources.text_files import TextFiles, extract_files, read_files
from pricepanel.sources.warehouse import Warehouse, read_input


def ingest_daily_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period_days: int = INGEST_PERIOD_DAYS,
) -> DataFrame:
    """Aggregate the quote feed into daily closes for watchlist stocks over the last ``period_days``.

    Overwrites ``raw_prices`` and its CSV copy ``raw_prices_csv`` (header DATE,STOCK,CLOSE). Counts of rows, missing
    closes and zeros are observed during the write to avoid a second scan, then appended to ``write_log``.
    """
    store = Warehouse(spark, out_dir)
    ticks = read_input(spark, data_dir, "price_ticks")
    watchlist = read_input(spark, data_dir, "watchlist")
    observation = Observation()
    closes = build_watchlist_closes(ticks, watchlist, period_days).observe(
        observation, *price_count_metrics()
    )
    closes = store.raw_prices.replace(closes)
    log_write_metrics(store, "raw_prices", observation.get)
    return store.raw_prices_csv.replace(closes)


def intraday_bars(
    spark: SparkSession, data_dir: str, interval_minutes: Sequence[int] = (5, 60)
) -> DataFrame:
    """Build intraday bars with closing price and tick count, in each venue's local time."""
    return build_venue_time_bars(
        read_input(spark, data_dir, "price_ticks"), interval_minutes
    )


def calendar_period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily closes to weekly, monthly and quarterly bars."""
    return build_calendar_bars(
        get_valid_closes(read_input(spark, data_dir, "raw_prices"))
    )


def _resolve_input_files(
    spark: SparkSession,
    data_dir: str,
    files: str | None,
    table: str,
    folder: str | None = None,
) -> TextFiles:
    """Read from the path ``files`` if given, otherwise extract the files archived in the input ``table``."""
    if files:
        return read_files(spark, files)
    archive = read_input(spark, data_dir, table)
    return extract_files(
        archive.filter(F.col("folder") == folder) if folder else archive,
        new_scratch_path(spark),
    )


def _load(
    store: Warehouse,
    files: TextFiles,
    name: str,
    parse: Callable[[TextFiles], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Parse files, overwrite ``loaded_<name>`` and ``quarantined_<name>``, and return both."""
    # Rebalance so that many small input files do not produce as many small output files.
    lines = materialize(parse(files).hint("rebalance"))
    is_ok = F.col("status") == "ok"
    loaded = store.table(f"loaded_{name}").replace(
        lines.filter(is_ok).drop("status", "line")
    )
    rejected = lines.filter(~is_ok).select("file_id", "line_no", "status", "line")
    return loaded, store.table(f"quarantined_{name}").replace(rejected)


def _union_loaded_and_rejected(loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    return rejected.drop("line").unionByName(
        loaded.withColumn("status", F.lit("ok")), allowMissingColumns=True
    )


def load_price_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load archived price files with varying headers and return every line with its parse status.

    Valid lines overwrite ``loaded_prices``; invalid lines go to ``quarantined_prices`` with their raw text.
    Set ``files`` to read a file or directory of any size instead; each file's path is then its ``file_id``.
    """
    input_files = _resolve_input_files(spark, data_dir, files, "csv_files", "raw")
    return _union_loaded_and_rejected(
        *_load(Warehouse(spark, out_dir), input_files, "prices", parse_price_files)
    )


def load_forecast_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load archived forecast files in the legacy and current schemas into one typed table.

    Valid lines overwrite ``loaded_forecasts``; invalid lines go to ``quarantined_forecasts`` with their raw text.
    Set ``files`` to read a file or directory of any size instead.
    """
    input_files = _resolve_input_files(spark, data_dir, files, "csv_files", "output")
    loaded, _ = _load(
        Warehouse(spark, out_dir), input_files, "forecasts", parse_forecast_files
    )
    return loaded


def load_backtest_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load archived backtest reports with varying headers and return every line with its parse status.

    Valid lines overwrite ``loaded_backtests``; invalid lines go to ``quarantined_backtests`` with their raw text.
    Set ``files`` to read a file or directory of any size instead.
    """
    input_files = _resolve_input_files(spark, data_dir, files, "backtest_files")
    return _union_loaded_and_rejected(
        *_load(
            Warehouse(spark, out_dir), input_files, "backtests", parse_backtest_files
        )
    )


def merge_price_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert price revisions into ``raw_prices`` and return the full table with each row's merge outcome.

    The table is initialized from the input prices. Each row tracks its source download, so
    duplicate and out-of-order revisions are handled safely.
    """
    merged = merge_revisions(Warehouse(spark, out_dir), data_dir).fillna(
        {"outcome": "unchanged"}
    )
    return merged.select("stock", "trade_date", "close_price", "revision_id", "outcome")


def append_feedback_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, delivery: str = ""
) -> DataFrame:
    """Append non-empty user feedback verbatim to the CSV ``feedback_log`` and return the full log.

    If set, ``delivery`` acts as an idempotency key, so rerunning the same batch appends nothing.
    """
    log = Warehouse(spark, out_dir).feedback_log
    log.append(
        read_input(spark, data_dir, "feedback_notes").filter(F.col("feedback") != ""),
        delivery,
    )
    return log.read()
