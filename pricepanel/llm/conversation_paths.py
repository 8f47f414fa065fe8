"""Encoding of conversations as short byte strings that sort in trie path order.

Each turn is encoded as a *symbol*: a 128-bit digest of its role and text, followed by the text length. The text
itself is then dropped. To avoid collecting an entire long conversation, turns are split into fixed-size *bands*.
A band's *path* is its symbols preceded by a *prefix hash*: an extra symbol, with text length zero, that represents
all preceding bands.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.columns import utf8
from pricepanel.llm.scratch import ScratchStore

SYMBOL_BYTES = 20


def build_banded_paths(
    turns: DataFrame,
    conversations: DataFrame | None,
    band_size: int,
    scratch: ScratchStore,
) -> DataFrame:
    """Materialise one row per ``conv_id`` and zero-based ``band``, with ``path``, ``turns_left`` and ``is_last``.

    If the last band is full, it is followed by an extra band containing only the prefix hash.
    """
    role = utf8("role")
    text = utf8("text")
    conv_id = F.col("conv_id").cast("long")
    # The text length after the digest also disambiguates the boundary between role and text.
    symbol = F.concat(
        F.left(F.sha2(F.concat(role, text), 256), F.lit(32)), _hex(F.length(text), 8)
    )
    steps = turns.select(
        conv_id, F.struct("turn", symbol.alias("symbol")).alias("step")
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id).distinct(), allowMissingColumns=True
        )
    steps = scratch.store(
        steps.dropna(subset="conv_id").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    long = scratch.store(
        steps.groupBy("conv_id")
        .agg(F.count("step").alias("turns"))
        .filter(f"turns >= {band_size}")
    )

    short = (
        steps.join(long, "conv_id", "left_anti")
        .groupBy("conv_id")
        .agg(_concat_symbols())
    )
    bands = short.selectExpr(
        "*",
        "0L AS band",
        "0L AS turns_left",
        "true AS is_last",
        "0L AS high",
        "0L AS low",
    )
    if not long.isEmpty():
        bands = bands.unionByName(
            _build_long_conversation_bands(steps, long, band_size, scratch)
        )
    path = F.unhex(
        F.concat(_hex("high", 16), _hex("low", 16), _hex(F.lit(0), 8), "symbols")
    ).alias("path")
    paths = scratch.store(
        bands.select("conv_id", "band", "turns_left", "is_last", path)
    )
    scratch.release(steps, long)
    return paths


def _hex(number: Column | str, digits: int) -> Column:
    return F.lpad(F.hex(number), digits, "0")


def _concat_symbols() -> Column:
    return F.array_join(F.sort_array(F.collect_list("step"))["symbol"], "").alias(
        "symbols"
    )


def _build_long_conversation_bands(
    steps: DataFrame, long: DataFrame, band_size: int, scratch: ScratchStore
) -> DataFrame:
    """Split long conversations into bands, sorting and numbering each conversation's turns across many tasks.

    Only a conversation's per-partition counts and band hashes are shuffled to a single task.
    """
    turns = (
        steps.dropna(subset="step")
        .join(long, "conv_id")
        .orderBy("conv_id", "step", "row")
    )
    ordered = scratch.store(
        turns.withColumns(
            {"row": F.monotonically_increasing_id(), "part": F.spark_partition_id()}
        )
    )
    partition_stats = ordered.groupBy("conv_id", "part").agg(
        F.min("row").alias("first"), F.count("*").alias("count")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("part")
    ) - F.col("count")
    offsets = partition_stats.select(
        "conv_id", "part", (preceding_count - F.col("first")).alias("shift")
    )
    indexed = ordered.join(offsets, ["conv_id", "part"]).selectExpr(
        "conv_id", "turns", "step", "row + shift AS place"
    )
    padded = indexed.unionByName(
        long.selectExpr("*", "turns AS place"), allowMissingColumns=True
    )
    bands = padded.groupBy(
        "conv_id", "turns", F.expr(f"place div {band_size}").alias("band")
    ).agg(_concat_symbols())
    bands = scratch.store(bands)
    scratch.release(ordered)

    prefix_window = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hashes = {
        half: F.xxhash64(F.lit(half), "band", "symbols") for half in ("high", "low")
    }
    prefix_hashes = bands.withColumns(hashes).select(
        "conv_id",
        "band",
        *(
            F.zeroifnull(F.bit_xor(half).over(prefix_window)).alias(half)
            for half in hashes
        ),
    )
    remaining = F.col("turns") - F.col("band") * band_size
    band_cols = {
        "turns_left": F.greatest(remaining - band_size, F.lit(0)),
        "is_last": remaining.between(1, band_size),
    }
    return (
        bands.join(prefix_hashes, ["conv_id", "band"])
        .withColumns(band_cols)
        .drop("turns")
    )
