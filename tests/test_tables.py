"""Tests that table writes are atomic, labelled writes are idempotent, and superseded files are retained."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest

from pricepanel.session import get_checkpoint_dir
from pricepanel.sources.tables import KeyedTable, PartitionedTable, Table
from pricepanel.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA).coalesce(1)


def test_unwritten_table_reads_as_empty_only_with_explicit_schema(spark, out_dir):
    assert Table(spark, out_dir, KEY_VALUE_SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, out_dir).read()


def test_replace_preserves_snapshot_for_existing_readers(spark, pairs, out_dir):
    table = Table(spark, out_dir)
    table.append(pairs((1, "a")))
    table.append(pairs((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.replace(pairs((3, "c")))
    assert_rows_equal(Table(spark, out_dir).read(), [(3, "c")])
    assert_rows_equal(snapshot_df, [(1, "a"), (1, "a"), (2, "b")])
    assert table.superseded_folders() == [commit.path for commit in table.commits()[:2]]


def test_labelled_append_is_idempotent(spark, pairs, out_dir):
    table = Table(spark, out_dir)
    table.append(pairs((1, "a")), "run_1.a-b")
    assert_rows_equal(table.append(pairs((2, "b")), "run_1.a-b"), [(1, "a")])
    table.append(pairs((3, "c")), "run_2")
    assert_rows_equal(table.read(), [(1, "a"), (3, "c")])
    with pytest.raises(ValueError, match="label"):
        table.append(pairs((4, "d")), "../elsewhere")


def test_failed_write_is_not_visible_and_can_be_retried(
    spark, pairs, out_dir, crash_while_writing
):
    table = KeyedTable(spark, out_dir, ["key"])
    table.upsert(pairs((1, "a")))
    with crash_while_writing(os.path.basename(out_dir)):
        table.upsert(pairs((1, "b"), (2, "b")), "second")
    assert_rows_equal(table.read(), [(1, "a")])
    table.upsert(pairs((1, "b"), (2, "b")), "second")
    assert_rows_equal(table.read(), [(1, "b"), (2, "b")])


@pytest.mark.parametrize("schema", [KEY_VALUE_SCHEMA, None])
def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    spark, out_dir, monkeypatch, schema
):
    monkeypatch.setattr(KeyedTable, "MIN_WRITES_TO_FOLD", 3)
    table = KeyedTable(spark, out_dir, ["key"], schema)
    expected = {}
    for i in range(7):
        changes = [
            (key, None if key == i else f"v{i}", (key + i) % 4 == 0)
            for key in range(i % 3, 9, 2)
        ]
        table.upsert(
            spark.createDataFrame(
                changes, f"{KEY_VALUE_SCHEMA}, is_deleted boolean"
            ).coalesce(1)
        )
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        assert_rows_equal(
            KeyedTable(spark, out_dir, ["key"], schema).read(), expected.items()
        )
    assert table.superseded_folders()


def test_read_deduplicates_only_dates_in_multiple_commits(spark, out_dir, monkeypatch):
    days = [dt.date(2024, 1, day) for day in range(1, 6)]
    batches = [
        [("A", days[0], 1, False), ("A", days[1], 2, False), ("B", days[1], 3, False)],
        [
            ("A", days[1], 4, False),
            ("A", days[2], 5, False),
            ("A", days[3], 6, False),
            ("A", None, 7, False),
        ],
        [
            ("A", days[3], 8, True),
            ("A", days[4], 9, False),
            ("B", days[4], 10, True),
            ("A", None, 11, False),
        ],
    ]
    table = KeyedTable(spark, out_dir, ["stock", "day"])
    for rows in batches:
        table.upsert(
            spark.createDataFrame(
                rows, "stock string, day date, value int, is_deleted boolean"
            ).coalesce(2)
        )
    grouped_row_counts = {}
    original_group_by = type(spark.range(0)).groupBy

    def spy_group_by(df, keys):
        grouped_row_counts[str(keys)] = df.count()
        return original_group_by(df, keys)

    monkeypatch.setattr(type(spark.range(0)), "groupBy", spy_group_by)
    assert sorted(row.value for row in table.read().collect()) == [1, 3, 4, 5, 9, 11]
    assert grouped_row_counts[str(table.keys)] == 5


def test_replace_partitions_overwrites_only_partitions_in_input(spark, out_dir):
    table = PartitionedTable(spark, out_dir, "day")
    monday = dt.date(2024, 1, 1)
    tuesday = dt.date(2024, 1, 2)
    for rows in (
        [(monday, 1), (monday, 2), (tuesday, 3), (None, 4)],
        [(monday, 5)],
        [],
        [(None, 6)],
    ):
        assert_rows_equal(
            table.replace_partitions(
                spark.createDataFrame(rows, "day date, value int")
            ),
            rows,
        )
    assert_rows_equal(
        PartitionedTable(spark, out_dir, "day").read(),
        [(monday, 5), (tuesday, 3), (None, 6)],
    )


def test_warehouse_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_dir = Warehouse(spark).folder
    second_dir = Warehouse(spark).folder
    assert (
        first_dir != second_dir and spark.conf.get("spark.checkpoint.dir") in first_dir
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
