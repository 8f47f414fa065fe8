"""Tests for reading large text files across multiple input splits. The malformed files are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from pricepanel.plans import ingestion
from pricepanel.plans.ingestion_sql import LOAD_PRICE_FILES
from pricepanel.sources.tables import Table
from pricepanel.sources.text_files import read_files
from tests.comparing import assert_rows_equal, run_sql

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def split_every(spark, monkeypatch):
    """Set the split size in bytes for the next text file read, resetting it on save so later reads are unaffected."""
    original_save = Table._save

    def save_and_reset(table, df, path):
        original_save(table, df, path)
        spark.conf.unset(MAX_PARTITION_BYTES_CONF)

    monkeypatch.setattr(Table, "_save", save_and_reset)
    yield lambda size: spark.conf.set(MAX_PARTITION_BYTES_CONF, size)
    spark.conf.unset(MAX_PARTITION_BYTES_CONF)


@pytest.mark.parametrize("size", [7, 2**27])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, split_every, size):
    rng = random.Random(5)
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    texts = [
        "".join(rng.choices(["a", "é,", "\n", "\r", "\r\n", "long" * 5], k=18))
        for _ in range(5)
    ]
    texts += [
        "",
        "h",
        "h\r",
        "h\r\n",
        "\n\n",
        "h\na\r",
        f"{bom}h\r\na\r\n",
        f"{bom}h\na\r",
    ]
    expected = []
    for file_id, text in enumerate(texts):
        (tmp_path / str(file_id)).write_bytes(text.encode())
        header, *lines = re.split(r"\r?\n", text)
        expected += [
            (str(file_id), line_no, line, header)
            for line_no, line in enumerate(lines, start=2)
            if line
        ]
    split_every(size)
    files = read_files(spark, str(tmp_path), F.substring_index("path", "/", -1))
    assert_rows_equal(
        files.lines({"first": F.col("header")}).filter("line_no > 1 AND line <> ''"),
        expected,
    )


def test_large_malformed_file_matches_reference_sql_across_splits(
    spark, make_market, tmp_path, split_every
):
    bad_lines = [
        "",
        "Stock,Close,Date",
        "A,1,5,2021-03-17",
        "A,1.5,2021-02-30",
        " ,1.5,2021-03-17",
        "A,one,2021-03-17",
    ]
    rng = random.Random(6)
    lines = [
        rng.choice([f"S{i},{i / 7},2021-03-17", rng.choice(bad_lines)])
        for i in range(5_000)
    ]
    text = (
        "".join(
            line + rng.choice(["\n", "\r\n"]) for line in ["Stock,Close,Date", *lines]
        )
        + "A,1."
    )
    (tmp_path / "large.csv").write_bytes(text.encode())
    expected = run_sql(
        make_market(csv_files=[(1, "raw", "large.csv", text)]), LOAD_PRICE_FILES
    )

    split_every(4_000)
    assert (
        read_files(spark, str(tmp_path)).stored.select("split_start").distinct().count()
        > 25
    )
    split_every(4_000)
    loaded_df = ingestion.load_price_files(
        spark, "unused", files=str(tmp_path / "large.csv")
    )
    assert_rows_equal(
        loaded_df.drop("file_id"), expected.drop_columns("file_id"), tolerance=0
    )
