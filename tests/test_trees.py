"""Test the tree learners against a recursive reference implementation and their defining invariants."""

import math
from dataclasses import asdict, replace

import numpy as np
import pyarrow as pa
import pytest

from pricepanel.models import trees
from pricepanel.models.ensemble import Ensemble, pack_nodes, read_ensembles
from pricepanel.models.settings import AVERAGED, SETTING_NAMES, TreeSettings


def sample(n_samples, seed):
    rng = np.random.default_rng(seed)
    x = np.vstack(
        [
            rng.integers(5, size=n_samples),
            rng.normal(size=(2, n_samples)),
            np.ones(n_samples),
        ]
    )
    return x, 10 + x[0] + 3 * np.sin(2 * x[1]) + rng.normal(size=n_samples) / 4


def fit_boosted_ensembles(datasets, settings):
    params = {
        name: np.array([getattr(config, name) for config in settings])
        for name in SETTING_NAMES
    }
    x, y = map(np.hstack, zip(*datasets))
    base_scores, nodes = trees.fit_boosted_trees(
        x, y, np.array([len(target) for _, target in datasets]), params
    )
    return [
        Ensemble(base_score, 1.0, nodes[nodes["fit"] == fit])
        for fit, base_score in enumerate(base_scores)
    ]


def averaged(x, y, **settings):
    config = TreeSettings(AVERAGED, **settings)
    return Ensemble(
        0.0,
        1 / config.n_estimators,
        trees.fit_extra_trees(x, y, asdict(config), days_per_pass=500),
    )


def fit_predict_greedy_tree(x, residual, settings, depth=0):
    """Fit one tree by exhaustive split search and return its prediction for each sample."""

    def soft_threshold_sum(values):
        return math.copysign(
            max(abs(values.sum()) - settings.reg_alpha, 0), values.sum()
        )

    def node_score(values):
        return soft_threshold_sum(values) ** 2 / (len(values) + settings.reg_lambda)

    splits = (
        [feature < value for feature in x for value in np.unique(feature)[1:]]
        if depth < settings.max_depth
        else []
    )
    valid_splits = [
        left
        for left in splits
        if min(left.sum(), (~left).sum()) >= settings.min_child_weight
    ]
    gains = [
        node_score(residual[left]) + node_score(residual[~left]) - node_score(residual)
        for left in valid_splits
    ]
    output = np.full(
        len(residual),
        settings.learning_rate
        * soft_threshold_sum(residual)
        / (len(residual) + settings.reg_lambda),
    )
    if gains and max(gains) > max(settings.gamma, 1e-6):
        for mask in (valid_splits[np.argmax(gains)], ~valid_splits[np.argmax(gains)]):
            output[mask] = fit_predict_greedy_tree(
                x[:, mask], residual[mask], settings, depth + 1
            )
    return output


def get_leaf_samples(ensemble, x):
    """Return the sample indices in each leaf by traversing the stored nodes one sample at a time."""
    nodes = {(node["tree_no"], node["node_no"]): node for node in ensemble.nodes}
    leaf_samples = {}
    for tree_no in set(ensemble.nodes["tree_no"]):
        for i in range(x.shape[1]):
            node = nodes[tree_no, 0]
            while node["feature"] != trees.LEAF:
                node = nodes[
                    tree_no,
                    2 * node["node_no"]
                    + (1 if x[node["feature"], i] < node["value"] else 2),
                ]
            leaf_samples.setdefault(
                (tree_no, node["node_no"], node["value"]), []
            ).append(i)
    return leaf_samples


@pytest.mark.parametrize(
    "settings",
    [
        TreeSettings(n_estimators=6, max_depth=3),
        TreeSettings(
            n_estimators=5,
            max_depth=11,
            learning_rate=0.01,
            reg_lambda=10.0,
            gamma=0.01,
        ),
        TreeSettings(
            n_estimators=4, max_depth=4, reg_alpha=1.0, min_child_weight=7.0, gamma=0.5
        ),
        TreeSettings(n_estimators=2, max_depth=2, learning_rate=1.0, reg_lambda=0.0),
        TreeSettings(n_estimators=2, max_depth=0),
    ],
)
@pytest.mark.parametrize("days", [1, 2, 9, 100, 300, 2700])
def test_boosting_equals_exhaustive_greedy_search(settings, days):
    x, y = sample(days, seed=days)
    expected = np.full(days, y.mean())
    for _ in range(settings.n_estimators):
        expected += fit_predict_greedy_tree(x, y - expected, settings)
    assert fit_boosted_ensembles([(x, y)], [settings])[0].predict(x) == pytest.approx(
        expected, abs=1e-7
    )


def test_batched_fits_match_individual_fits():
    datasets = [
        sample(300, 1),
        (sample(40, 2)[0], 1e6 * sample(40, 2)[1]),
        sample(1, 3),
        sample(90, 4),
    ]
    settings = [
        TreeSettings(n_estimators=12, max_depth=30, subsample=0.8),
        TreeSettings(n_estimators=9, max_depth=2, colsample_bytree=0.5, reg_alpha=0.5),
        TreeSettings(n_estimators=9, subsample=0.5),
        TreeSettings(
            n_estimators=3, min_child_weight=4.0, subsample=0.6, colsample_bytree=0.8
        ),
    ]
    for batched, dataset, config in zip(
        fit_boosted_ensembles(datasets, settings), datasets, settings
    ):
        [individual] = fit_boosted_ensembles([dataset], [config])
        assert batched.nodes["tree_no"].max() == config.n_estimators - 1
        assert np.array_equal(
            batched.error_curve(*dataset), individual.error_curve(*dataset)
        )


@pytest.mark.parametrize(
    "more",
    [{}, {"subsample": 0.8, "colsample_bytree": 0.6}, {"reg_alpha": 0.5, "gamma": 0.1}],
)
def test_binned_calendar_features_skip_sorting_and_produce_identical_trees(
    monkeypatch, more
):
    def make_calendar_dataset(n_days, seed):
        (x, y), month = sample(n_days, seed), np.arange(n_days) // 9 % 12 + 1
        return (
            np.vstack(
                [
                    x[1],
                    month,
                    (month + 2) // 3,
                    x[0],
                    2019 + np.arange(n_days) // 108,
                    x[2],
                ]
            ),
            y + month // 4,
        )

    datasets = [
        make_calendar_dataset(300, 1),
        make_calendar_dataset(1, 2),
        make_calendar_dataset(45, 3),
    ]
    settings = [
        TreeSettings(n_estimators=8, max_depth=depth, **more) for depth in (9, 4, 2)
    ]
    sorted_counts, presorted = [], trees._presorted
    monkeypatch.setattr(
        trees,
        "_presorted",
        lambda x, fit_ids: sorted_counts.append(len(x)) or presorted(x, fit_ids),
    )
    binned_models = fit_boosted_ensembles(datasets, settings)
    monkeypatch.setattr(trees, "MOST_BINS", 0)
    for binned, unbinned in zip(
        binned_models, fit_boosted_ensembles(datasets, settings)
    ):
        assert np.array_equal(binned.nodes, unbinned.nodes)
    assert sorted_counts == [2, 6]


def test_histograms_are_recomputed_only_for_smaller_child(monkeypatch):
    days = np.arange(2000)
    # Each best split isolates the single sample with the largest target.
    x = np.vstack([days % 5, days % 31, days / 7])
    y = np.where(days < 10, 10.0 ** (10 - days.clip(max=10)), 0)
    sizes, bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda values, *args: sizes.append(len(values)) or bincount(values, *args),
    )

    def count_binned_values(depth):
        sizes.clear()
        assert (
            len(
                fit_boosted_ensembles(
                    [(x, y)],
                    [TreeSettings(n_estimators=1, max_depth=depth, reg_lambda=0.0)],
                )[0].nodes
            )
            > depth
        )
        return sum(sizes)

    assert count_binned_values(6) < 1.1 * count_binned_values(1)


def test_cumulative_histogram_has_one_row_per_bin_and_one_column_per_node():
    rng = np.random.default_rng(3)
    x = np.vstack(
        [rng.integers(1, 8, 90), rng.integers(2019, 2023, 90), rng.normal(size=90)]
    )
    residuals = rng.integers(-(2**45), 2**45, 90)
    indices = rng.permutation(90)[:60]
    node_ids = np.arange(60) % 3 * 2
    bin_index = trees._build_bin_index(trees._bin_features(x), 90)
    histogram = trees._running_totals(bin_index, residuals, indices, node_ids, 6)
    assert histogram.shape == (7 + 4, 6) and histogram.flags.c_contiguous
    for (bin_id, node_id), total in np.ndenumerate(histogram):
        left = indices[
            (node_ids == node_id)
            & (x[bin_index.feature[bin_id], indices] <= bin_index.value[bin_id])
        ]
        assert total == complex(residuals[left].sum(), len(left))


@pytest.mark.parametrize("largest", [1, 255, 256, 2**16, 2**40])
def test_stable_order_matches_lexsort_for_any_key_width(largest):
    keys = np.random.default_rng(4).choice([0, 1, largest - 1, largest], (2, 200))
    assert np.array_equal(trees.stable_order(*keys), np.lexsort(keys))


def test_batch_exceeding_16_bit_indices_produces_identical_trees():
    datasets = [sample(2**16, 1), sample(300, 2)]
    settings = TreeSettings(n_estimators=2, colsample_bytree=0.8)
    batched, [individual] = fit_boosted_ensembles(datasets, [settings] * 2)[
        1
    ], fit_boosted_ensembles(datasets[1:], [settings])
    assert np.array_equal(batched.nodes["value"], individual.nodes["value"])


def test_subsampling_limits_features_per_tree_and_depends_on_seed():
    x, y = sample(200, 5)
    settings = TreeSettings(n_estimators=10, colsample_bytree=0.5, subsample=0.5)
    first, second = fit_boosted_ensembles(
        [(x, y)] * 2, [settings, replace(settings, seed=1)]
    )
    assert not np.array_equal(first.predict(x), second.predict(x))
    for tree_no in range(10):
        assert (
            len(
                set(first.nodes["feature"][first.nodes["tree_no"] == tree_no])
                - {trees.LEAF}
            )
            <= 2
        )


def test_both_learners_generalise_to_unseen_data():
    (x, y), (x_test, y_test) = sample(2000, 6), sample(500, 7)
    for model in (
        fit_boosted_ensembles([(x, y)], [TreeSettings()])[0],
        averaged(x, y, n_estimators=40, max_depth=11),
    ):
        assert (
            np.sqrt(np.square(model.predict(x_test) - y_test).mean())
            < 0.2 * y_test.std()
        )


@pytest.mark.parametrize(
    "limits",
    [{}, {"min_samples_leaf": 4}, {"min_samples_split": 30}, {"max_features": 0.34}],
)
def test_extra_trees_leaf_values_equal_mean_target(limits):
    x, y = sample(120, 8)
    model = averaged(x, y, n_estimators=7, max_depth=5, **limits)
    leaf_samples = get_leaf_samples(model, x)
    assert len(leaf_samples) == (model.nodes["feature"] == trees.LEAF).sum() > 7
    for (_, node_no, value), indices in leaf_samples.items():
        assert node_no < 2**6 - 1 and len(indices) >= limits.get("min_samples_leaf", 1)
        assert value == pytest.approx(y[indices].mean())


def test_deep_extra_trees_fit_training_data_exactly_unless_bootstrapped():
    x, y = sample(60, 9)
    assert averaged(x, y, n_estimators=5, max_depth=30).predict(x) == pytest.approx(y)
    assert averaged(x, y, n_estimators=5, max_depth=30, bootstrap=True).predict(
        x
    ) != pytest.approx(y)


def test_trees_support_and_respect_large_max_depth():
    # The best split of an alternating target isolates one sample, as do most random splits of such spread-out values.
    x = 4.0 ** np.arange(60)[None]
    increasing = np.arange(60.0)
    alternating = np.arange(60) % 2.0
    settings = TreeSettings(
        n_estimators=1, max_depth=100, learning_rate=1.0, reg_lambda=0.0
    )
    deep, limited = fit_boosted_ensembles(
        [(x, alternating)] * 2, [settings, replace(settings, max_depth=35)]
    )
    for model, y in (
        (deep, alternating),
        (averaged(x, increasing, n_estimators=3, max_depth=100), increasing),
    ):
        assert model.nodes["node_no"].max() > 2**32 and model.predict(
            x
        ) == pytest.approx(y, abs=1e-6)
    assert len(limited.nodes) == 2 * 35 + 1


def test_constant_target_produces_single_leaf_trees():
    x, y = sample(50, 10)[0], np.full(50, 0.1)
    for model in (
        fit_boosted_ensembles([(x, y)], [TreeSettings(n_estimators=3)])[0],
        averaged(x, y, n_estimators=3),
    ):
        assert len(model.nodes) == 3 and model.predict(x) == pytest.approx(y)


def test_serialised_model_preserves_predictions_when_features_are_reordered():
    x, y = sample(80, 11)
    [model] = fit_boosted_ensembles([(x, y)], [TreeSettings(n_estimators=5)])
    batch = pa.record_batch(
        {
            "base_score": [model.base_score],
            "tree_weight": [1.0],
            "nodes": [pack_nodes(model.nodes, list("abcd"))],
        }
    )
    [reloaded] = read_ensembles(batch, list("dcba"))
    assert np.array_equal(reloaded.predict(x[::-1].copy()), model.predict(x))
    with pytest.raises(ValueError, match="not supplied"):
        list(read_ensembles(batch, list("acd")))


@pytest.mark.parametrize(
    "wrong", [{"model_type": "lgb"}, {"n_estimators": 0}, {"max_depth": -1}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        TreeSettings(**wrong)


@pytest.mark.parametrize("step", [0, 1e3, 1e6])
@pytest.mark.parametrize(
    "more", [{}, {"learning_rate": 0.01, "reg_lambda": 10.0}, {"reg_lambda": 0.0}]
)
def test_split_screening_prunes_most_candidates_without_changing_trees(
    monkeypatch, more, step
):
    # Rounding and a negated feature create ties. With the largest step, smaller differences are lost in float32.
    datasets = [sample(n_samples, n_samples) for n_samples in (900, 2, 60, 300)]
    datasets = [
        (np.vstack([x.round(1), -x[1].round(1)]), y.round() + step * (x[2] > 1))
        for x, y in datasets
    ]
    settings = [TreeSettings(n_estimators=12, max_depth=5, **more)] * len(datasets)
    retained_fractions = []
    screen_splits = trees._promising

    def spy_screen_splits(sums, *args):
        candidates = screen_splits(sums, *args)
        retained_fractions.append(len(candidates) / sums.shape[1])
        return candidates

    monkeypatch.setattr(trees, "_promising", spy_screen_splits)
    screened_models = fit_boosted_ensembles(datasets, settings)
    monkeypatch.setattr(trees, "_promising", lambda sums, *_: np.arange(sums.shape[1]))
    for model, expected in zip(
        screened_models, fit_boosted_ensembles(datasets, settings)
    ):
        assert np.array_equal(model.nodes, expected.nodes)
    assert step == 1e6 or np.median(retained_fractions) < 0.2


def test_ensemble_defers_traversal_arrays_and_sorts_only_unsorted_nodes(monkeypatch):
    x, y = sample(80, 12)
    [model] = fit_boosted_ensembles([(x, y)], [TreeSettings(n_estimators=5)])
    assert [
        name
        for name, value in vars(model).items()
        if isinstance(value, np.ndarray | tuple)
    ] == ["nodes"]
    assert np.array_equal(
        Ensemble(model.base_score, 1.0, model.nodes[::-1]).predict(x), model.predict(x)
    )
    monkeypatch.setattr("pricepanel.models.ensemble.stable_order", None)
    assert np.array_equal(
        Ensemble(model.base_score, 1.0, model.nodes).predict(x), model.predict(x)
    )


@pytest.mark.parametrize("shift", [0.0, -50.0])
def test_node_feature_bounds_handle_positive_and_negative_values(shift):
    values = (np.random.default_rng(5).integers(400, size=(3, 40)) / 4 + shift).astype(
        np.float32
    )
    low, high = trees._compute_feature_bounds(values, starts := np.array([0, 2, 3, 25]))
    for node, segment in enumerate(np.split(values, starts[1:], axis=1)):
        assert np.array_equal(low[:, node], segment.min(axis=1)) and np.array_equal(
            high[:, node], segment.max(axis=1)
        )


def test_root_histograms_skip_index_lookup_unless_subsampled(monkeypatch):
    lookup_skipped = []
    running_totals = trees._running_totals

    def spy_running_totals(bin_index, residuals, indices, node_ids, n_nodes):
        lookup_skipped.append(indices is None)
        histogram = running_totals(bin_index, residuals, indices, node_ids, n_nodes)
        explicit_indices = np.arange(len(node_ids)) if indices is None else indices
        assert np.array_equal(
            histogram,
            running_totals(bin_index, residuals, explicit_indices, node_ids, n_nodes),
        )
        return histogram

    monkeypatch.setattr(trees, "_running_totals", spy_running_totals)
    datasets = [sample(50, 1), sample(30, 2)]
    fit_boosted_ensembles(
        datasets, [TreeSettings(n_estimators=rounds, max_depth=1) for rounds in (3, 1)]
    )
    fit_boosted_ensembles(
        datasets, [TreeSettings(n_estimators=2, max_depth=1, subsample=0.5)] * 2
    )
    assert lookup_skipped == [True] * 3 + [False] * 2


def test_single_sample_prediction_gathers_features_once(monkeypatch):
    x, y = sample(200, 13)
    [model] = fit_boosted_ensembles(
        [(x, y)], [TreeSettings(n_estimators=8, max_depth=9)]
    )
    samples = [x[:, [i]] for i in range(20)]
    calls = []
    monkeypatch.setattr(
        "pricepanel.models.ensemble.gather",
        lambda *args: calls.append(1) or trees.gather(*args),
    )
    fast_path_predictions = [model.predict(features)[0] for features in samples]
    assert len(calls) == len(samples)
    monkeypatch.setattr("pricepanel.models.ensemble.NODES_AT_ONCE", 0)
    assert fast_path_predictions == [model.predict(features)[0] for features in samples]
