"""State persisted between micro-batches, keyed so that each batch reads and writes only the relevant rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.sources.warehouse import Warehouse
from pricepanel.streaming.feeds import build_batch_date_filter

TICK_BITMAP_SCHEMA = (
    "word_no bigint, published_date date, seen bigint, seen_before bigint"
)
RECENT_DATES_SCHEMA = "stock string, dates array<date>, first_day date, read_from date"

# A stock's full history is scanned only when a date arrives more than this many daily rows late.
LATE_ROWS = 10


def deduplicate_ticks(
    store: Warehouse, job_name: str, ticks: DataFrame, label: str
) -> DataFrame:
    """Deduplicate ticks within the batch and against all earlier batches of ``job_name``, with no state expiry.

    Seen ticks are tracked in bitmaps of 64 consecutive IDs, keyed by word number and publication date, which is
    unchanged on redelivery. Duplicates and bits are combined map-side before any shuffle, and only the affected
    bitmaps are written.
    """
    bitmap_table = store.keyed(
        f"state/{job_name}_ticks", ("word_no", "published_date"), TICK_BITMAP_SCHEMA
    )
    bit_mask = F.expr("shiftleft(1L, int(tick_id & 63))")
    key_cols = {
        "word_no": F.shiftright("tick_id", 6),
        "published_date": F.col("published_at").cast("date"),
    }
    keyed_ticks = ticks.withColumns(key_cols)
    stored = bitmap_table.read().filter(
        build_batch_date_filter(keyed_ticks, "published_date")
    )
    seen_before = F.coalesce("seen", F.lit(0))
    batch_bitmaps = (
        keyed_ticks.groupBy(bitmap_table.keys)
        .agg(F.bit_or(bit_mask).alias("bits"))
        .join(stored, bitmap_table.keys, "left")
    )
    merged = batch_bitmaps.select(
        *bitmap_table.keys,
        seen_before.bitwiseOR(F.col("bits")).alias("seen"),
        seen_before.alias("seen_before"),
    )
    ticks_with_state = keyed_ticks.distinct().join(
        bitmap_table.upsert(merged, label), bitmap_table.keys
    )
    return ticks_with_state.filter(
        F.col("seen_before").bitwiseAND(bit_mask) == 0
    ).select(ticks.columns)


class LookbackContext:
    """The date range to read for each updated stock, starting ``lookback`` rows before its earliest update.

    Each stock's recent dates are stored in a state table, so the start date is found without scanning its history.
    ``full_refresh`` discards that state; use it when ``updates`` contains the complete history.
    """

    def __init__(
        self,
        store: Warehouse,
        job_name: str,
        updates: DataFrame,
        lookback: int,
        label: str,
        full_refresh: bool = False,
    ):
        self._table = table = store.keyed(
            f"state/{job_name}_dates", ("stock",), RECENT_DATES_SCHEMA
        )
        stored, write = (
            (table.read().limit(0), table.replace)
            if full_refresh
            else (table.read(), table.upsert)
        )
        max_dates = lookback + LATE_ROWS
        new_dates = updates.groupBy("stock").agg(
            F.collect_set("trade_date").alias("new")
        )
        stored_dates = F.coalesce("dates", F.array())
        first_day = F.array_min("new")
        prior_dates = F.filter(stored_dates, lambda date: date < first_day)
        covers_lookback = (F.size(prior_dates) >= lookback) | (
            F.size(stored_dates) < max_dates
        )
        stocks = new_dates.join(
            stored.join(new_dates, "stock", "left_semi"), "stock", "left"
        ).select(
            "stock",
            _latest_dates(F.array_union(stored_dates, "new"), max_dates).alias("dates"),
            first_day.alias("first_day"),
            F.when(
                covers_lookback,
                F.least(first_day, F.array_min(_latest_dates(prior_dates, lookback))),
            ).alias("read_from"),
        )
        self._stocks = write(stocks, label).drop("dates")
        start_date, needs_full_scan = self._stocks.agg(
            F.min("read_from"), F.bool_or(F.isnull("read_from"))
        ).first()
        self.scanned = (
            F.lit(True) if needs_full_scan else F.col("trade_date") >= F.lit(start_date)
        )

    def of(self, daily_df: DataFrame) -> DataFrame:
        """Filter ``daily_df`` to each stock's date range and add ``first_day``, the stock's earliest updated date."""
        candidates = daily_df.filter(self.scanned).join(self._stocks, "stock")
        return candidates.filter(
            F.col("trade_date") >= F.coalesce("read_from", "trade_date")
        ).drop("read_from")

    def last_dates(self) -> DataFrame:
        """Return every stock seen so far with its ``last_date``."""
        return self._table.read().select(
            "stock", F.array_max("dates").alias("last_date")
        )


def _latest_dates(dates: Column, count: int) -> Column:
    return F.slice(F.sort_array(dates, asc=False), 1, count)
