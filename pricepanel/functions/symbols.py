"""Conversion of user-entered symbols to the canonical tickers used as table keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricepanel.defaults import EXCHANGE_SUFFIX


def symbol_to_ticker(symbol: Column | str, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Uppercase a symbol and append the exchange suffix: ``abcd4`` becomes ``ABCD4.SA``."""
    return F.concat(F.upper(symbol), F.lit(suffix))


def normalize_ticker(symbol: Column | str) -> Column:
    """Trim and uppercase a manually maintained watchlist entry that already has its exchange suffix."""
    return F.upper(F.trim(symbol))
