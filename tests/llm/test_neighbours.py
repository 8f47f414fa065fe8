"""Test nearest-neighbour graph construction and search against exact inner products."""

import math

import numpy as np
import pytest

from pricepanel.llm import neighbour_graph, neighbours
from pricepanel.llm.neighbour_graph import build_index
from pricepanel.llm.neighbours import search
from pricepanel.llm.scratch import ScratchStore
from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    ).checkpoint()


def test_nn_descent_and_search_reach_target_recall(spark, monkeypatch):
    """A third of the vectors are near-duplicates, and a low per-task request limit forces block replication."""
    monkeypatch.setattr(neighbours, "REQUESTS_PER_TASK", 100)
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(2_000, 16)) * rng.uniform(0.7, 1.3, (2_000, 1))
    vectors = np.vstack(
        [base_vectors, base_vectors[0] + rng.normal(size=(1_000, 16)) / 50]
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, degree=16)
    results = search(index, df.filter("vec_id % 20 = 0"), k=10, beam=64).collect()
    assert index.graph.count() == len(vectors) and len(results) == 150 * 10

    scores = vectors @ vectors.T - np.diag([math.inf] * len(vectors))
    assert [row.score for row in results] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in results], 1e-12
    )
    assert (
        np.mean(
            [
                (scores[row.query_id] > scores[row.query_id, row.vec_id]).sum() < 10
                for row in results
            ]
        )
        >= 0.9
    )

    nodes = index.graph.orderBy("node").collect()
    node_vectors = np.array([node.vector for node in nodes])
    nearest_ids = (
        node_vectors @ node_vectors.T - np.diag([math.inf] * len(node_vectors))
    ).argmax(axis=1)
    assert (
        np.mean(
            [
                nearest_id in node.neighbours
                for nearest_id, node in zip(nearest_ids, nodes)
            ]
        )
        >= 0.9
    )


def test_search_widens_beam_until_target_recall_is_reached(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(60, 24))
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    beam_widths = []
    original_walk = neighbours.walk
    monkeypatch.setattr(neighbours, "STEPS_PER_BEAM", 1)
    monkeypatch.setattr(
        neighbours,
        "walk",
        lambda *args: beam_widths.append(args[2]) or original_walk(*args),
    )
    queries_df = embeddings(spark, list(enumerate((-vectors).tolist(), start=100)))
    results = search(
        build_index(df, degree=4), queries_df, k=5, beam=6, least_recall=0.95
    ).collect()
    kth_scores = np.sort(-vectors @ vectors.T)[:, -5]
    assert (
        np.mean([row.score > kth_scores[row.query_id - 100] - 1e-9 for row in results])
        >= 0.95
    )
    assert beam_widths[:2] == [6, 12]


def test_graph_traversal_avoids_joins_and_is_independent_of_batch_size(
    spark, monkeypatch
):
    df = embeddings(
        spark, list(enumerate(np.random.default_rng(2).normal(size=(300, 4)).tolist()))
    )
    index = build_index(df)
    plans = []
    original_store = ScratchStore.store

    def capture_plan_and_store(scratch, stored_df, **options):
        if "next" in stored_df.columns:
            plans.append(stored_df._jdf.queryExecution().optimizedPlan().toString())
        return original_store(scratch, stored_df, **options)

    monkeypatch.setattr(ScratchStore, "store", capture_plan_and_store)
    baseline_df = search(index, df, k=3, beam=8, least_recall=0)
    monkeypatch.setattr(neighbours, "EXPANSIONS_PER_PARTY", 50)
    assert_rows_equal(
        search(index, df, k=3, beam=8, least_recall=0), baseline_df, tolerance=0
    )
    assert baseline_df.count() == 300 * 3
    assert len(plans) > 2 and not any("Join" in plan for plan in plans)


def test_candidate_grouping_preserves_row_count_and_splits_only_hubs(spark):
    candidates_df = spark.range(3_000).selectExpr(
        "if(id < 2560, 0, id % 4 + 1) AS host", "id AS node", "true AS fresh"
    )
    groups = (
        neighbour_graph._assign_candidate_groups(candidates_df)
        .groupBy("host", "meeting")
        .count()
        .collect()
    )
    assert sorted(host for host, _, _ in groups) == [0] * 10 + [1, 2, 3, 4]
    assert sum(group_size for _, _, group_size in groups) == 3_000


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors, start=90), (None, [9.0, 9.0])]
    rows += [(1, [3.0]), (1, [3.0]), (2, [-1.0, 5.0]), (3, [2.0, 7.0])]
    rows = embeddings(spark, rows + [(vec_id, [2.0, 0.0]) for vec_id in range(10, 60)])
    index = build_index(rows)
    assert_rows_equal(
        search(index, rows.filter("vec_id IN (1, 10) OR vec_id >= 90"), k=3),
        [
            (1, 1, 3, 6.0),
            (1, 2, 10, 6.0),
            (1, 3, 11, 6.0),
            (10, 1, 1, 6.0),
            (10, 2, 3, 4.0),
            (10, 3, 11, 4.0),
        ],
    )
    assert search(index, rows.filter("vec_id = 2"), k=100).count() == 52


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = embeddings(spark, rows)
    assert search(build_index(df), df, k=5).collect() == []
