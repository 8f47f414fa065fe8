"""Readers for price, forecast and backtest CSV files.

Archived files have varying headers and may be malformed. Spark's CSV source applies one column order
to all files and does not preserve line numbers, so the ``parse_*`` functions take numbered lines, resolve
columns from each file's own header and validate every line independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.numbers import parse_decimal
from pricepanel.sources.text_files import TextFiles

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

PRICE_FIELDS = ("date", "stock", "close")
FORECAST_NUMERIC_FIELDS = ("close_lag_1", "close_lag_2", "close_ma_3", "forecast")
BACKTEST_NUMERIC_FIELDS = ("actual", "price", "mape", "mae", "wape", "rmse")
# Maps each model type to its name in backtest reports.
REPORT_MODEL_NAMES = {"XGB": "XGBRegressor", "ET": "ExtraTreesRegressor"}


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed price files of any size that share a header with date, stock and close (case-insensitive).

    Unlike ``parse_price_files``, this reads them in one pass and fails on a malformed line.
    """
    df = spark.read.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return df.select(
        F.substring("date", 1, 10).cast("date").alias("trade_date"),
        F.col("stock").alias("stock"),
        F.col("close").cast("double").alias("close_price"),
    )


def _parse_lines(files: TextFiles, columns: Sequence[str]) -> DataFrame:
    """Parse the non-empty data lines, adding ``<name>_text`` for each requested column.

    The value is null if the column is missing from the header or the line has too few fields.
    """
    header = F.transform(F.split(F.lower("header"), ","), lambda name: F.trim(name))
    column_positions = F.struct(
        *(F.array_position(header, name).cast("int").alias(name) for name in columns)
    )
    lines = files.lines({"width": F.size(header), "place": column_positions})
    data_lines = lines.filter(
        (F.col("line_no") > 1) & (F.col("line") != "")
    ).withColumn("fields", F.split("line", ","))
    return data_lines.select(
        "file_id",
        "line_no",
        "line",
        "place",
        (F.size("fields") == F.col("width")).alias("fits_header"),
        *(
            F.trim(F.get("fields", F.col("place")[name] - 1)).alias(f"{name}_text")
            for name in columns
        ),
    )


def _parse_iso_date(text: Column) -> Column:
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def _structural_error(
    required_columns: Sequence[str], dates: Sequence[str] = ("trade_date",)
) -> Column:
    """Return a line's first structural error as a ``when`` chain that callers may extend."""
    return (
        F.when(
            F.least(*(F.col("place")[name] for name in required_columns)) == 0,
            "bad_header",
        )
        .when(~F.col("fits_header"), "bad_fields")
        .when(F.exists(F.array(*dates), F.isnull), "bad_date")
        .when(F.col("stock_text") == "", "bad_stock")
    )


def _with_validation_status(
    lines: DataFrame, error: Column, columns: Sequence[str]
) -> DataFrame:
    """Return each line with its ``status`` and the given columns, which are null unless the status is ``ok``."""
    values = (
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in columns
    )
    return lines.withColumn("status", error.otherwise("ok")).select(
        "file_id", "line_no", "status", *values, "line"
    )


def parse_price_files(files: TextFiles) -> DataFrame:
    """Return one row per line with its ``status``; ``ok`` rows include the parsed date, stock and close.

    Any time or time zone after the date is ignored. An empty or ``nan`` close is treated as null, not as an error.
    """
    close_text = F.col("close_text")
    parsed = _parse_lines(files, PRICE_FIELDS).withColumns(
        {
            "trade_date": _parse_iso_date(F.substring("date_text", 1, 10)),
            "stock": F.col("stock_text"),
            "close_price": parse_decimal(close_text),
        }
    )
    is_invalid_close = F.col("close_price").isNull() & ~F.lower(close_text).isin(
        "", "nan"
    )
    error = _structural_error(PRICE_FIELDS).when(is_invalid_close, "bad_close")
    return _with_validation_status(
        parsed, error, ("trade_date", "stock", "close_price")
    )


def parse_forecast_files(files: TextFiles) -> DataFrame:
    """Return one row per line with its ``status``. Only date and stock are required; other values may be null.

    Legacy files have lowercase model types and no run date; both formats are normalized to the same schema.
    """
    lines = _parse_lines(
        files, ("date", "stock", *FORECAST_NUMERIC_FIELDS, "model_type", "run_date")
    )
    return lines.withColumn("trade_date", _parse_iso_date(F.col("date_text"))).select(
        "file_id",
        "line_no",
        _structural_error(("date", "stock")).otherwise("ok").alias("status"),
        "trade_date",
        F.col("stock_text").alias("stock"),
        *(
            parse_decimal(F.col(f"{name}_text")).alias(name)
            for name in FORECAST_NUMERIC_FIELDS
        ),
        F.upper(F.nullif("model_type_text", F.lit(""))).alias("model_type"),
        _parse_iso_date(F.col("run_date_text")).alias("run_date"),
        "line",
    )


def parse_backtest_files(files: TextFiles) -> DataFrame:
    """Return one row per line with its ``status``; ``ok`` rows include the parsed test day, metrics and model type.

    Any time after a date is ignored. Absent, empty, ``nan`` or infinite numbers are treated as null, not as errors.
    """
    model_name = F.upper(F.nullif("model_text", F.lit("")))
    known_types = (
        F.when(model_name == report_name.upper(), model_type)
        for model_type, report_name in REPORT_MODEL_NAMES.items()
    )
    parsed_columns = {
        "trade_date": _parse_iso_date(F.substring("date_text", 1, 10)),
        "stock": F.col("stock_text"),
        "model_type": F.coalesce(*known_types, model_name),
        "training_date": _parse_iso_date(F.substring("training_date_text", 1, 10)),
        **{
            name: parse_decimal(F.col(f"{name}_text"))
            for name in BACKTEST_NUMERIC_FIELDS
        },
        "class": F.nullif("class_text", F.lit("")),
    }
    error = _structural_error(
        ("date", "stock", "training_date", "actual", "price"),
        dates=("trade_date", "training_date"),
    )
    for name in BACKTEST_NUMERIC_FIELDS:
        is_missing = F.lower(f"{name}_text").isin("", "nan", "inf", "-inf")
        error = error.when(F.col(name).isNull() & ~is_missing, "bad_number")
    lines = _parse_lines(
        files,
        ("date", "stock", "model", "training_date", *BACKTEST_NUMERIC_FIELDS, "class"),
    )
    return _with_validation_status(
        lines.withColumns(parsed_columns), error, list(parsed_columns)
    )
