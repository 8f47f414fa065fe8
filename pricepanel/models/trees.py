"""NumPy routines for per-stock training that grow regression trees level by level.

MLlib runs several cluster-wide jobs for each tree of a model, which does not scale to one model per stock,
candidate and fold. Instead, Spark distributes the fits as rows (see ``training``), and each task uses this
module to train its own rows. Feature matrices have one row per feature and one column per day.
"""

import itertools
from functools import partial, reduce
from typing import NamedTuple

import numpy as np

# A node's value is its split threshold, or its output if its feature is LEAF.
NODE = np.dtype(
    [
        ("fit", "i4"),
        ("tree_no", "i4"),
        ("node_no", "i8"),
        ("feature", "i4"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)
LEAF = -1
HEAP_DEPTH = 30
MOST_BINS = 32
# Several times the relative error of the few single-precision operations in ``_promising``.
SCREEN_MARGIN = 4e-6


class BinnedFeature(NamedTuple):
    """A small-range integer feature, such as a date part. A day's bin is its value minus the minimum, ``least``."""

    feature: int
    least: float
    width: int
    bins: np.ndarray


class BinIndex(NamedTuple):
    """Concatenated bins of every ``BinnedFeature``: each bin's feature and value, and each day's bin indices."""

    feature: np.ndarray
    value: np.ndarray
    of_day: np.ndarray


class TreeLevel(NamedTuple):
    """Nodes to split: day counts, residual sums, regularisation (``l1`` is None if all 0) and minimum child sizes."""

    sizes: np.ndarray
    totals: np.ndarray
    l1: np.ndarray | None
    l2: np.ndarray
    min_days: np.ndarray


def gather(values, indices, axis=None):
    """Call ``take`` in its fastest bounds-checking mode. The indices must already be valid."""
    return values.take(indices, axis, mode="wrap")


def stable_order(*keys):
    """Run ``lexsort`` on non-negative keys, downcast so that keys of up to 16 bits sort in linear time."""
    return np.lexsort([key.astype(np.min_scalar_type(key.max())) for key in keys])


def _concat_ranges(starts, lengths):
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return offsets + np.arange(len(offsets))


def _leaves(fit, tree_no, node_no, output):
    nodes = np.zeros(len(node_no), NODE)
    for name, values in zip(NODE.names, (fit, tree_no, node_no, LEAF, output)):
        nodes[name] = values
    return nodes


def _assign_child_numbers(node_no, branch, depth):
    """Number children by binary heap index while it fits in 32 bits, then by an order-preserving rank."""
    heap_idx = 2 * node_no + 1 + branch
    return (
        heap_idx if depth < HEAP_DEPTH else (depth << 32) + heap_idx.argsort().argsort()
    )


def _presorted(x, owner):
    """Sort day indices by fit and value for each feature, packing the value's rank into the upper half of the bits."""
    days = np.array([np.lexsort((values, owner)) for values in x])
    sorted_x = np.take_along_axis(x, days, axis=1)
    # Values that differ only by floating-point error, as equal averages can, share a rank.
    ranks = (
        np.diff(sorted_x, prepend=sorted_x[:, :1]) > 1e-12 * np.abs(sorted_x)
    ).cumsum(axis=1)
    return (
        (ranks << 16 | days).astype(np.uint32)
        if len(owner) <= 2**16
        else ranks << 32 | days
    )


def _day_index_mask(columns):
    return (1 << 4 * columns.itemsize) - 1


def _unpack_day_indices(columns):
    return (columns & _day_index_mask(columns)).astype(np.intp, copy=False)


def _bin_features(x):
    """Bin the features whose splits can all be scored from a histogram, leaving at least one feature to sort."""
    mins, maxs = x.min(axis=1), x.max(axis=1)
    is_binnable = (
        (x == np.rint(x)).all(axis=1) & (maxs < mins + MOST_BINS) & (np.abs(mins) < 1e9)
    )
    return [
        BinnedFeature(
            i, mins[i], int(maxs[i] - mins[i]) + 1, (x[i] - mins[i]).astype(np.intp)
        )
        for i in np.flatnonzero(is_binnable)[: len(x) - 1]
    ]


def _drop_redundant_features(binned):
    """Drop features whose splits are all covered by an earlier one, which wins ties (e.g. quarter after month)."""

    def covers(finer, coarser):
        pairs = np.flatnonzero(np.bincount(finer.bins * MOST_BINS + coarser.bins))
        return (
            np.diff(pairs // MOST_BINS).all()
            and (np.diff(pairs % MOST_BINS) >= 0).all()
        )

    return [
        feat
        for i, feat in enumerate(binned)
        if not any(covers(earlier, feat) for earlier in binned[:i])
    ]


def _build_bin_index(binned, days):
    widths = np.array([feat.width for feat in binned], int)
    day_bins = (
        np.array([feat.bins for feat in binned], np.intp).reshape(-1, days)
        + (widths.cumsum() - widths)[:, None]
    )
    values = _concat_ranges(np.array([feat.least for feat in binned]), widths)
    return BinIndex(
        np.array([feat.feature for feat in binned], int).repeat(widths),
        values,
        day_bins,
    )


def _select_by_masks(columns, *masks):
    """Concatenate the entries selected by each mask. A mask must select the same number of entries in every row."""
    selected = [
        gather(columns, mask.ravel().nonzero()[0]).reshape(len(columns), -1)
        for mask in masks
    ]
    return np.concatenate(selected, axis=1)


def _compute_loss_reduction(total, l1, weight):
    """Compute a leaf's reduction in squared error from its residual sum. Overwrites ``total``."""
    if l1 is not None:
        np.abs(total, out=total)
        np.maximum(total, l1, out=total)
        total -= l1
    total *= total
    total *= weight
    return total


def _score_splits(left, total, left_weight, right_weight, l1=None):
    """Compute each split's loss reduction over both children. Overwrites ``left``, the left residual sums."""
    scores = _compute_loss_reduction(total - left, l1, right_weight)
    scores += _compute_loss_reduction(left, l1, left_weight)
    return scores


def _compute_child_weights(left_counts, right_counts, level, expand):
    """Convert child day counts to weights in place. ``expand`` repeats a node's value for each of its splits."""
    allowed = 1.0
    if level.min_days.max() > 1:
        allowed = (
            np.minimum(left_counts, right_counts) >= expand(level.min_days)
        ).astype(float)
    penalty = expand(level.l2) if (level.l2 != level.l2[0]).any() else level.l2[0]
    for counts in (left_counts, right_counts):
        counts += penalty
        yield np.divide(allowed, counts, out=counts)


def _promising(sums, is_cut, starts, level):
    """Return candidate positions for each node's best split, with a margin for single-precision error.

    With only L2 regularisation, a split's score grows as its left sum deviates from a proportional share of the total.
    """

    def expand(values):
        return values.astype(np.float32).repeat(level.sizes)

    weight = level.sizes + 2 * level.l2
    left = np.arange(1, sums.shape[1] + 1, dtype=np.float32) - expand(starts)
    right = expand(level.sizes) - left
    penalty = (
        expand(level.l2) if (level.l2 != level.l2[0]).any() else np.float32(level.l2[0])
    )
    left += penalty
    right += penalty
    deviations = sums.astype(np.float32)
    deviations -= left * expand(level.totals / weight)
    deviations *= deviations
    deviations *= is_cut
    scores = deviations.max(axis=0) / (left * right)
    # Non-negative floats sort like their bit patterns, which are faster to compare.
    best = np.sqrt(np.maximum.reduceat(scores.view(np.int32), starts).view(np.float32))
    cutoff = best - SCREEN_MARGIN * (best + np.abs(level.totals) / np.sqrt(weight))
    # Prune only scores known to be below the cutoff, so a node keeps its candidates even if its sums overflow.
    return (~(scores < expand(np.square(np.maximum(cutoff, 0))))).nonzero()[0]


def _find_sorted_splits(columns, day_indices, residuals, level):
    """Search all splits of the sorted features. Return the score, row, position and left sum of each node's best."""
    ends = level.sizes.cumsum()
    starts = ends - level.sizes
    sums, is_cut = gather(residuals, day_indices), np.empty(day_indices.shape, bool)
    # Subtract the previous node's total to reset the cumulative sum at each node boundary.
    sums[:, starts[1:]] -= level.totals[:-1].astype(np.int64)
    sums.cumsum(axis=1, out=sums)
    np.greater(
        columns.ravel()[1:] ^ columns.ravel()[:-1],
        _day_index_mask(columns),
        out=is_cut.ravel()[:-1],
    )
    is_cut[:, ends - 1] = False
    positions, offsets, counts = np.arange(ends[-1]), starts, level.sizes
    if (
        level.l1 is None
        and level.min_days.max() <= 1
        and max(ends[-1], level.l2.max()) < 2**24
    ):
        positions = _promising(sums, is_cut, starts, level)
        sums, is_cut, offsets = (
            gather(sums, positions, axis=1),
            gather(is_cut, positions, axis=1),
            positions.searchsorted(starts),
        )
        counts = positions.searchsorted(ends) - offsets

    def expand(values):
        return values.astype(float, copy=False).repeat(counts)

    weights = _compute_child_weights(
        positions - expand(starts - 1), expand(ends - 1) - positions, level, expand
    )
    score_args = (
        expand(level.totals),
        *weights,
        None if level.l1 is None else expand(level.l1),
    )
    feature_scores = [
        _score_splits(left_sums.astype(float), *score_args) for left_sums in sums
    ]
    for scores, is_valid in zip(feature_scores, is_cut):
        scores *= is_valid
    position_scores = reduce(np.maximum, feature_scores)
    best_score = np.maximum.reduceat(position_scores, offsets)
    tied = (position_scores == expand(best_score)).nonzero()[0]
    best_idx = tied[tied.searchsorted(offsets)]
    row = np.array([scores[best_idx] for scores in feature_scores]).argmax(axis=0)
    return (
        best_score,
        row,
        positions[best_idx],
        gather(sums, row * len(positions) + best_idx).astype(float),
    )


def _running_totals(cells, residuals, days, node, nodes):
    """Build per-feature cumulative histograms of residual sum (real part) and count (imaginary part) by bin and node.

    Pass None for ``days`` to use all days in their original order.
    """

    def select_days(values):
        return values[: len(node)] if days is None else gather(values, days)

    hist = np.zeros((len(cells.feature), nodes), complex)
    increments = np.full(len(node), 1j)
    increments.real = select_days(residuals)
    for day_bins in cells.of_day:
        flat_idx = select_days(day_bins) * nodes
        flat_idx += node
        np.add.at(hist.ravel(), flat_idx, increments)
    # Adding whole rows is vectorised, unlike cumsum.
    for previous, current in itertools.compress(
        itertools.pairwise(hist), cells.feature[1:] == cells.feature[:-1]
    ):
        current += previous
    return hist


def _find_best_splits(
    x, sorted_features, cells, bin_mask, columns, day_indices, hist, residuals, level
):
    """Search all features for each node's best split. Return its feature, threshold, left count, left sum and gain.

    Ties are broken by the smallest left child, then by the lowest feature index.
    """
    sizes, totals, l1, l2, _ = level
    sorted_score, row, position, left_total = _find_sorted_splits(
        columns, day_indices, residuals, level
    )
    feature = sorted_features[row]
    left_size = position - sizes.cumsum() + sizes + 1
    flat_idx = row * day_indices.shape[1] + position
    threshold = (
        np.add(
            *(
                gather(x, feature * x.shape[1] + gather(day_indices, idx))
                for idx in (flat_idx, flat_idx + 1)
            )
        )
        / 2
    )

    counts = hist.imag.copy()
    weights = _compute_child_weights(
        counts, sizes.astype(float) - counts, level, lambda values: values
    )
    scores = _score_splits(hist.real.copy(), totals, *weights, l1)
    if bin_mask is not None:
        scores *= bin_mask
    best_score = np.maximum(scores.max(axis=0, initial=0), sorted_score)
    gain = best_score - _compute_loss_reduction(totals.copy(), l1, 1 / (sizes + l2))
    tied = (scores == np.where(gain > 0, best_score, -1)).ravel().nonzero()[0]
    node = tied - (bin_idx := tied // len(sizes)) * len(sizes)
    tie_key = gather(hist, tied).imag * len(x) + cells.feature[bin_idx]
    np.minimum.at(
        min_key := np.where(
            sorted_score < best_score, np.inf, left_size * len(x) + feature
        ),
        node,
        tie_key,
    )
    best_idx = (tie_key == min_key[node]).nonzero()[0]
    # Empty bins after a split tie with it, so place the threshold at the midpoint of the gap.
    gap, bin_idx_sum = np.bincount(node := node[best_idx]), np.bincount(
        node, bin_idx[best_idx]
    )
    gap = gap[node := gap.nonzero()[0]]
    bin_idx = (bin_idx_sum[node] / gap - (gap - 1) / 2).astype(np.intp)
    left = gather(hist, bin_idx * len(sizes) + node)
    feature[node], threshold[node] = (
        cells.feature[bin_idx],
        cells.value[bin_idx] + gap / 2,
    )
    left_size[node], left_total[node] = left.imag, left.real
    return feature, threshold, left_size, left_total, gain


def _get_smaller_child_days(
    x, row, day_indices, starts, sizes, feature, threshold, smaller_size, is_right
):
    """Return the smaller children's days and each day's split index. ``row`` is the feature's sorted row, or -1."""
    sorted_splits = (row >= 0).nonzero()[0]
    binned_splits = (row < 0).nonzero()[0]
    offsets = row * day_indices.shape[1] + starts + is_right * (sizes - smaller_size)
    sorted_days = gather(
        day_indices, _concat_ranges(offsets[sorted_splits], smaller_size[sorted_splits])
    )
    lengths = sizes[binned_splits]
    days = gather(day_indices, _concat_ranges(starts[binned_splits], lengths))
    goes_right = gather(
        x, (feature[binned_splits] * x.shape[1]).repeat(lengths) + days
    ) >= threshold[binned_splits].repeat(lengths)
    selected = (goes_right == is_right[binned_splits].repeat(lengths)).nonzero()[0]
    split_indices = sorted_splits.repeat(
        smaller_size[sorted_splits]
    ), binned_splits.repeat(smaller_size[binned_splits])
    return np.concatenate([sorted_days, gather(days, selected)]), np.concatenate(
        split_indices
    )


def _grow_boosted_trees(
    x,
    sorted_features,
    cells,
    bin_mask,
    columns,
    oob_days,
    owner,
    residuals,
    scale,
    tree_no,
    settings,
):
    """Grow one tree per fit on the days in ``columns``. Return the nodes and the output for every day.

    ``columns`` holds the days grouped by node, with a row for each of ``sorted_features``. Splits preserve the order
    within a node, so no re-sorting is needed. ``bin_mask`` marks the splittable bins per fit, or is None if all are.
    Most splits separate only a few days, so only those are aggregated and assigned a new ``slot``. The larger child
    reuses its parent's slot and gets its totals by histogram subtraction.
    """
    l1 = settings["reg_alpha"] / scale
    l2 = settings["reg_lambda"] + 1e-9
    min_days = settings["min_child_weight"]
    min_gain = np.maximum(settings["gamma"], 1e-6) / scale**2
    min_split_size = 2 * np.maximum(min_days, 1)
    feature_rows = np.full(len(x), -1)
    feature_rows[sorted_features] = np.arange(len(sorted_features))

    # Current level state: each node's fit, slot, number, count and sum, and the node of each out-of-bag (OOB) day.
    fit = slot = hist_idx = np.arange(len(scale))
    node_no = np.zeros(len(scale), np.int64)
    sampled_days = _unpack_day_indices(columns[0])
    # Fits are stored contiguously, so if all days are sampled, the roots can be aggregated without index lookups.
    root, root_residuals = (
        (gather(owner, sampled_days), gather(residuals, sampled_days))
        if len(oob_days)
        else (owner, residuals)
    )
    starts = root.searchsorted(fit)
    sizes = np.diff(starts, append=len(root))
    totals = np.add.reduceat(root_residuals, starts).astype(float)
    hist = _running_totals(
        cells, residuals, sampled_days if len(oob_days) else None, root, len(scale)
    )
    node = owner[oob_days]

    levels = []
    splits = []
    day_slots = owner.copy()
    num_slots = len(scale)
    node_offset = 0
    for depth in itertools.count():
        levels.append((fit, slot, node_no, sizes, totals))
        if not len(
            candidates := (
                (depth < settings["max_depth"][fit]) & (sizes >= min_split_size[fit])
            ).nonzero()[0]
        ):
            break
        if depth or len(candidates) < len(fit):
            slot_groups = np.zeros(num_slots, np.int8)
            slot_groups[slot[candidates]] = 1 + (candidates >= len(fit) // 2)
            day_groups = gather(
                gather(slot_groups, day_slots),
                day_indices if depth else _unpack_day_indices(columns),
            )
            columns = _select_by_masks(columns, day_groups == 1, day_groups == 2)
        day_indices = _unpack_day_indices(columns)
        hist = gather(hist, hist_idx[candidates], axis=1)
        fit_idx = fit[candidates]
        level = TreeLevel(
            sizes[candidates],
            totals[candidates],
            l1[fit_idx] if l1.any() else None,
            l2[fit_idx],
            min_days[fit_idx],
        )
        node_bin_mask = None if bin_mask is None else gather(bin_mask, fit_idx, axis=1)
        best_splits = _find_best_splits(
            x,
            sorted_features,
            cells,
            node_bin_mask,
            columns,
            day_indices,
            hist,
            residuals,
            level,
        )
        if not len(accepted := (best_splits[-1] > min_gain[fit_idx]).nonzero()[0]):
            break
        feature, threshold, left_size, left_total, gain = (
            values[accepted] for values in best_splits
        )
        parents = candidates[accepted]
        starts = (level.sizes.cumsum() - level.sizes)[accepted]
        splits.append((node_offset + parents, feature, threshold, gain))

        sizes, totals = sizes[parents], totals[parents]
        is_right = 2 * left_size > sizes
        smaller_size = np.minimum(left_size, sizes - left_size)
        smaller_total = np.where(is_right, totals - left_total, left_total)
        smaller_days, split_idx = _get_smaller_child_days(
            x,
            feature_rows[feature],
            day_indices,
            starts,
            sizes,
            feature,
            threshold,
            smaller_size,
            is_right,
        )
        day_slots[smaller_days] = num_slots + split_idx
        slot = np.concatenate(
            [slot[parents], np.arange(num_slots, num_slots + len(parents))]
        )
        if depth + 1 < settings["max_depth"][fit_idx].max():
            smaller_hist = _running_totals(
                cells, residuals, smaller_days, accepted[split_idx], len(candidates)
            )
            hist -= smaller_hist
            hist = np.hstack([hist, smaller_hist])
            hist_idx = np.concatenate([accepted, len(candidates) + accepted])
        if len(oob_days):
            node_splits = np.full(len(fit), -1)
            node_splits[parents] = np.arange(len(parents))
            active = ((split_idx := node_splits[node]) >= 0).nonzero()[0]
            oob_days = oob_days[active]
            split_idx = split_idx[active]
            goes_right = (
                gather(x, (feature * x.shape[1])[split_idx] + oob_days)
                >= threshold[split_idx]
            )
            node = split_idx + (goes_right == is_right[split_idx]) * len(parents)
            day_slots[oob_days] = slot[node]
        num_slots = num_slots + len(parents)
        node_offset = node_offset + len(fit)
        sizes = np.concatenate([sizes - smaller_size, smaller_size])
        totals = np.concatenate([totals - smaller_total, smaller_total])
        parent = np.concatenate([parents, parents])
        fit = fit[parent]
        node_no = _assign_child_numbers(
            node_no[parent], np.concatenate([~is_right, is_right]), depth
        )

    fit, slot, node_no, sizes, totals = map(np.concatenate, zip(*levels))
    output = (
        (totals - totals.clip(-l1[fit], l1[fit]))
        / (sizes + l2[fit])
        * (scale * settings["learning_rate"])[fit]
    )
    nodes = _leaves(fit, tree_no, node_no, output)
    for idx, feature, threshold, gain in splits:
        nodes["feature"][idx], nodes["value"][idx], nodes["gain"][idx] = (
            feature,
            threshold,
            gain * scale[fit[idx]] ** 2,
        )
    is_leaf = nodes["feature"] == LEAF
    outputs = np.empty(num_slots)
    outputs[slot[is_leaf]] = output[is_leaf]
    return nodes, gather(outputs, day_slots)


def _draw_subsample_mask(fractions, sizes, generators):
    """Return a mask that randomly samples the given fraction of each fit's items, selecting at least one."""
    return np.concatenate(
        [
            (
                rng.permutation(size) < max(1, int(fraction * size))
                if fraction < 1
                else np.ones(size, bool)
            )
            for fraction, size, rng in zip(fractions, sizes, generators)
        ]
    )


def fit_boosted_trees(x, y, sizes, settings):
    """Run exact greedy boosting with squared error loss (Chen and Guestrin, 2016) on a batch of concatenated fits.

    ``settings`` maps each setting to an array with one value per fit; fits must be ordered by descending tree count.
    Returns each fit's base score and the nodes of all trees.
    """
    owner = np.arange(len(sizes)).repeat(sizes)
    base_score = np.bincount(owner, y) / sizes
    residuals = y - base_score[owner]
    x = np.ascontiguousarray(x)
    binned = _bin_features(x)
    sorted_features = np.delete(np.arange(len(x)), [feat.feature for feat in binned])
    presorted = _presorted(x[sorted_features], owner)
    if settings["colsample_bytree"].min() >= 1:
        binned = _drop_redundant_features(binned)
    cells = _build_bin_index(binned, len(owner))
    generators = [np.random.default_rng(seed) for seed in settings["seed"]]

    trees = []
    for tree_no in range(settings["n_estimators"][0]):
        if tree_no == settings["n_estimators"][-1]:
            # Drop the trailing fits, which have reached their n_estimators.
            sizes = sizes[tree_no < settings["n_estimators"]]
            settings = {name: values[: len(sizes)] for name, values in settings.items()}
            owner, residuals, presorted = (
                array[..., : sizes.sum()].copy()
                for array in (owner, residuals, presorted)
            )
        # Quantise each fit's residuals to integers so its sums are exact regardless of the other fits in the batch.
        scale = np.ldexp(
            1.0, np.frexp(np.bincount(owner, np.abs(residuals)) + 1e-9)[1] - 52
        )
        quantised = np.rint(residuals / scale.repeat(sizes)).astype(np.int64)
        columns = presorted
        bin_mask, oob_days = None, owner[:0]
        if settings["colsample_bytree"].min() < 1:
            bin_mask = (
                _draw_subsample_mask(
                    settings["colsample_bytree"], [len(x)] * len(sizes), generators
                )
                .reshape(-1, len(x))
                .T
            )
            # Clearing a feature's rank bits makes it look constant, so it is never split on.
            bitmask = np.where(
                bin_mask[sorted_features], -1, _day_index_mask(columns)
            ).astype(columns.dtype)
            columns = columns & bitmask.repeat(sizes, axis=1)
            bin_mask = bin_mask[cells.feature].astype(float)
        if settings["subsample"].min() < 1:
            is_sampled = _draw_subsample_mask(settings["subsample"], sizes, generators)
            columns = _select_by_masks(
                columns, gather(is_sampled, _unpack_day_indices(columns))
            )
            oob_days = np.flatnonzero(~is_sampled)
        nodes, outputs = _grow_boosted_trees(
            x,
            sorted_features,
            cells,
            bin_mask,
            columns,
            oob_days,
            owner,
            quantised,
            scale,
            tree_no,
            settings,
        )
        residuals -= outputs
        trees.append(nodes)
    return base_score, np.concatenate(trees, dtype=NODE)


def _draw_uniform(generators, fit, tried, features, dtype):
    """Draw a uniform value per feature and node from each fit's generator, returning those of the ``tried`` nodes."""
    samples = np.hstack(
        [
            rng.random((features, num_nodes), dtype)
            for rng, num_nodes in zip(generators, np.bincount(fit))
        ]
    )
    positions = np.empty_like(fit)
    positions[stable_order(fit)] = np.arange(len(fit))
    return gather(samples, positions[tried], axis=1)


def _compute_feature_bounds(values, starts):
    """Return each node's min and max per feature, comparing bit patterns for speed when no value is negative."""
    bits = values.view(np.int32)
    low = np.minimum.reduceat(bits, starts, axis=1)
    if low.min(initial=0) < 0:
        return np.fmin.reduceat(values, starts, axis=1), np.fmax.reduceat(
            values, starts, axis=1
        )
    return low.view(np.float32), np.maximum.reduceat(bits, starts, axis=1).view(
        np.float32
    )


def _find_random_splits(values, deviations, sizes, settings, draw_uniform):
    """Draw one random split per feature and node, and select each node's best.

    Returns the feature, threshold, gain, left count and left-child day mask. Overwrites ``values``.
    """
    starts = sizes.cumsum() - sizes
    counts = sizes.astype(np.float32)
    low, high = _compute_feature_bounds(values, starts)
    thresholds = high - (high - low) * draw_uniform(np.float32)
    values[:] = left_masks = values < thresholds.repeat(sizes, axis=1)
    left_counts = np.add.reduceat(values, starts, axis=1)
    values *= deviations.astype(np.float32)
    left_sums = np.add.reduceat(values, starts, axis=1)

    gains = (
        np.square(left_sums)
        * counts
        / np.maximum(left_counts * (counts - left_counts), 1)
    )
    gains *= (
        np.minimum(left_counts, counts - left_counts) >= settings["min_samples_leaf"]
    )
    if settings["max_features"] < 1:
        # Rank features in random order, placing those that are constant within the node last.
        feature_rank = (
            (draw_uniform(np.float64) + (low == high)).argsort(axis=0).argsort(axis=0)
        )
        gains *= feature_rank < max(1, int(settings["max_features"] * len(values)))
    best_idx = (feature := gains.argmax(axis=0)) * len(sizes) + np.arange(len(sizes))
    goes_left = gather(
        left_masks, _concat_ranges(feature * len(deviations) + starts, sizes)
    )
    return (
        feature,
        gather(thresholds, best_idx),
        gather(gains, best_idx),
        gather(left_counts, best_idx).astype(int),
        goes_left,
    )


def _grow_extra_trees(x, y, fit, tree_no, sizes, days, settings, generators):
    """Grow a batch of extremely randomised trees and return their nodes by level. ``days`` is grouped by node."""
    levels, node_no = [], np.zeros_like(tree_no)
    for depth in itertools.count():
        targets = gather(y, days)
        means = np.add.reduceat(targets, sizes.cumsum() - sizes) / sizes
        levels.append(nodes := _leaves(fit, tree_no, node_no, means))
        if depth == settings["max_depth"]:
            return levels
        # Skip single-day nodes, which cannot be split and are common at deeper levels.
        candidates = (sizes > 1).nonzero()[0]
        day_mask = (sizes > 1).repeat(sizes)
        days = days[day_mask]
        sizes = sizes[candidates]
        draw_uniform = partial(_draw_uniform, generators, fit, candidates, len(x))
        feature, threshold, gain, left_sizes, goes_left = _find_random_splits(
            gather(x, days, axis=1),
            targets[day_mask] - means[candidates].repeat(sizes),
            sizes,
            settings,
            draw_uniform,
        )
        parents = candidates[
            is_split := (gain > 1e-12) & (sizes >= settings["min_samples_split"])
        ]
        nodes["gain"][candidates] = gain
        if not len(parents):
            return levels

        nodes["feature"][parents], nodes["value"][parents] = (
            feature[is_split],
            threshold[is_split],
        )
        is_active = is_split.repeat(sizes)
        [days] = _select_by_masks(
            days[None], is_active & goes_left, is_active & ~goes_left
        )
        sizes = np.concatenate([left_sizes[is_split], (sizes - left_sizes)[is_split]])
        parent = np.concatenate([parents, parents])
        branch = np.arange(len(sizes)) >= len(parents)
        fit = fit[parent]
        tree_no = tree_no[parent]
        node_no = _assign_child_numbers(node_no[parent], branch, depth)


def fit_extra_trees(x, y, settings, days_per_pass, sizes=None):
    """Fit extremely randomised trees (Geurts, Ernst and Wehenkel, 2006) and return their nodes.

    The input holds a single fit or, if ``sizes`` is given, several concatenated fits with the same settings.
    """
    sizes = np.array([len(y)] if sizes is None else sizes)
    generators = [np.random.default_rng(settings["seed"]) for _ in sizes]
    pass_by_tree = (
        np.arange(settings["n_estimators"])
        // np.maximum(1, days_per_pass // sizes)[:, None]
    )
    x = x.astype(np.float32)
    starts = sizes.cumsum() - sizes
    levels = []
    for pass_no in range(pass_by_tree.max() + 1):
        fit, tree_no = (pass_by_tree == pass_no).nonzero()
        days = _concat_ranges(starts[fit], sizes[fit])
        if settings["bootstrap"]:
            fit_specs = zip(generators, starts, sizes, np.bincount(fit))
            days = np.hstack(
                [
                    start + rng.integers(size, size=size * count)
                    for rng, start, size, count in fit_specs
                ]
            )
        levels += _grow_extra_trees(
            x, y, fit, tree_no, sizes[fit], days, settings, generators
        )
    return np.concatenate(levels, dtype=NODE)
