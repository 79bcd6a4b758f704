"""Shapley values for large trees, visiting only the leaves that contribute to each row.

Each explained (foreground) row traverses the tree together with the background rows. When a split
separates it from some of them, the path forks: from then on, one path takes that feature from the
foreground (fg) and the other from the background (bg). Background rows that took the same branches
share a path, and all paths at a level advance in one vectorized step. Leaf contributions are
computed as described in ``shapley`` and propagated back up to the forks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from dockcast.models.nodes import NUMBERS, Groups, Nodes, goes_left
from dockcast.models.shapley import shapley_weights

# (slot, code), where code is the tested category for a categorical slot and 0 for a numeric one.
Feature = tuple[int, int]

# Target number of traversal steps per batch, and maximum number of rows per batch.
RUN_STEPS, RUN_ROWS = 2**19, 2**11


class TraversalLevel(NamedTuple):
    """The active paths at one depth; ``members`` is a bitmask of each path's background rows.

    ``own`` and ``other`` are bitmasks of the features taken from the foreground and the background.
    ``parents`` maps next-level paths to this level, and ends with ``forks`` twice: first fg, then bg.
    """

    rows: np.ndarray
    at: np.ndarray
    members: np.ndarray
    own: np.ndarray
    other: np.ndarray
    parents: np.ndarray
    forks: np.ndarray


def descend(
    nodes: Nodes, x: np.ndarray, background: np.ndarray
) -> Iterator[tuple[slice, list[TraversalLevel]]]:
    """Traverse one tree with up to 64 background rows at a time, yielding row batches and levels."""
    # A foreground and a background row can only diverge on the one-hot features of their two codes,
    # and the foreground's branch identifies which. So two bits per slot suffice for any vocabulary.
    slot = np.append(nodes.slot, 0).clip(0)
    feature_bits = np.column_stack([4**slot, 4**slot << (slot >= NUMBERS)]).ravel()
    x = np.ascontiguousarray(x)
    feature_bits = feature_bits.astype(np.min_scalar_type(feature_bits.max()))
    for bg_start in range(0, len(background), 64):
        bg_batch = background[bg_start : bg_start + 64]
        full_mask = np.uint64(2 ** len(bg_batch) - 1)
        branch_masks = _background_branch_masks(nodes, bg_batch, full_mask)
        start = 0
        batch_size = 16
        while start < len(x):
            batch = slice(start, min(start + batch_size, len(x)))
            levels = list(
                _iter_levels(nodes, x[batch], full_mask, branch_masks, feature_bits)
            )
            yield batch, levels
            target_size = (
                batch_size * RUN_STEPS // sum(len(level.at) for level in levels)
            )
            start = batch.stop
            batch_size = max(1, min(target_size, 4 * batch_size, RUN_ROWS))


def _background_branch_masks(
    nodes: Nodes, bg_batch: np.ndarray, full_mask: np.uint64
) -> np.ndarray:
    """Return a bitmask of the background rows taking each branch (see ``turns``); 0 for leaves."""
    branch_masks = np.zeros((len(nodes.slot) + 1, 2), np.uint64)
    for slot, values in enumerate(bg_batch.T):
        split_nodes = np.flatnonzero(nodes.slot == slot)
        thresholds, threshold_ids = np.unique(
            nodes.edge[split_nodes], return_inverse=True
        )
        is_left = np.zeros((len(thresholds), 64), bool)
        is_left[:, : len(bg_batch)] = goes_left(values, slot, thresholds[:, None])
        left_mask = np.packbits(is_left, bitorder="little").view("<u8")[threshold_ids]
        branch_masks[split_nodes] = np.column_stack([left_mask ^ full_mask, left_mask])
    return branch_masks.ravel()


def _iter_levels(
    nodes: Nodes,
    x: np.ndarray,
    full_mask: np.uint64,
    branch_masks: np.ndarray,
    feature_bits: np.ndarray,
) -> Iterator[TraversalLevel]:
    row_ids = np.arange(len(x))
    node_ids = np.full(len(x), nodes.roots[0])
    members, (fg_mask, bg_mask) = np.full(len(x), full_mask), np.zeros(
        (2, len(x)), feature_bits.dtype
    )
    while len(row_ids):
        branch = nodes.turns(x, row_ids, node_ids)
        feature_bit = feature_bits.take(branch)
        # If the feature is already taken from the foreground, all members follow its branch.
        diverging = (members & branch_masks.take(branch ^ 1)) * (
            fg_mask & feature_bit == 0
        )
        agreeing = members ^ diverging
        fg_child = nodes.children.take(branch)
        shared = np.flatnonzero((agreeing != 0) & (fg_child >= 0))
        diverged = np.flatnonzero(diverging != 0)
        is_new_feature = bg_mask.take(diverged) & feature_bit.take(diverged) == 0
        bg_only, forks = diverged.compress(~is_new_feature), diverged.compress(
            is_new_feature
        )
        parents = np.concatenate([shared, bg_only, forks, forks])
        yield TraversalLevel(
            row_ids, node_ids, members, fg_mask, bg_mask, parents, forks
        )
        bg_child = [
            nodes.children.take(branch.take(paths) ^ 1) for paths in (bg_only, forks)
        ]
        node_ids = np.concatenate(
            [fg_child.take(shared), bg_child[0], fg_child.take(forks), bg_child[1]]
        )
        members = np.concatenate(
            [agreeing.take(shared), diverging.take(parents[len(shared) :])]
        )
        row_ids = row_ids.take(parents)
        fg_mask = fg_mask.take(parents)
        bg_mask = bg_mask.take(parents)
        fg_slice, bg_slice = _fork_children(parents, forks)
        fg_mask[fg_slice] |= feature_bit.take(forks)
        bg_mask[bg_slice] |= feature_bit.take(forks)


def _fork_children(parents: np.ndarray, forks: np.ndarray) -> tuple[slice, slice]:
    bg_start = len(parents) - len(forks)
    return slice(bg_start - len(forks), bg_start), slice(bg_start, None)


def find_reachable_leaves(
    x: np.ndarray, nodes: Nodes, background: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, leaf) pairs that ``descend`` reaches, sorted by leaf, then row."""
    is_leaf = np.append(nodes.slot < 0, False)
    pairs = []
    for batch, levels in descend(nodes, x, background):
        batch_pairs = [
            (level.at * len(x) + level.rows)[is_leaf.take(level.at)] for level in levels
        ]
        pairs.append(np.concatenate(batch_pairs) + batch.start)
    pairs = np.sort(np.concatenate(pairs))
    leaves, row_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(x))
    return row_ids, leaves


def rows_by_leaf(nodes: Nodes, x: np.ndarray, background: np.ndarray) -> Groups:
    """Group the row indices from ``find_reachable_leaves`` by leaf."""
    row_ids, leaves = find_reachable_leaves(x, nodes, background)
    starts = np.flatnonzero(np.diff(leaves, prepend=-1))
    return zip(leaves[starts], np.split(row_ids, starts[1:]))


def attributions(
    nodes: Nodes, x: np.ndarray, background: np.ndarray
) -> dict[Feature, np.ndarray]:
    """Compute, per feature, the contribution of the leaves in ``nodes`` to each row's Shapley value."""
    n_slots = x.shape[1]
    codes = np.where(nodes.slot < NUMBERS, 0, nodes.edge).astype(np.int64)
    features, feature_ids = np.unique(codes * n_slots + nodes.slot, return_inverse=True)
    leaf_values = np.append(
        np.where(nodes.slot < 0, nodes.value, 0) / len(background), 0
    )
    totals = defaultdict(lambda: np.zeros(len(x)))
    weights = shapley_weights(2 * n_slots)
    for batch, levels in descend(nodes, x, background):
        n_rows = batch.stop - batch.start
        indices = []
        contribs = []
        gain = loss = np.zeros(0)
        for row_ids, node_ids, members, fg_mask, bg_mask, parents, forks in reversed(
            levels
        ):
            fg_slice, bg_slice = _fork_children(parents, forks)
            indices.append(
                feature_ids.take(node_ids.take(forks)) * n_rows + row_ids.take(forks)
            )
            contribs.append(gain[fg_slice] - loss[bg_slice])
            gain, loss = (
                np.bincount(parents, v, len(node_ids)).astype(float)
                for v in (gain, loss)
            )
            values = leaf_values.take(node_ids)
            nonzero = np.flatnonzero(values != 0)
            count, n_fg, n_bg = (
                np.bitwise_count(m.take(nonzero)) for m in (members, fg_mask, bg_mask)
            )
            scaled = values.take(nonzero) * count
            gain[nonzero], loss[nonzero] = (
                scaled * weights[n_fg, n_bg],
                scaled * weights[n_bg, n_fg],
            )
        sums = np.bincount(
            np.concatenate(indices), np.concatenate(contribs), len(features) * n_rows
        )
        sums = sums.reshape(-1, n_rows)
        for feature_id in np.flatnonzero(sums.any(axis=1)):
            code, slot = divmod(int(features[feature_id]), n_slots)
            totals[slot, code][batch] += sums[feature_id]
    return dict(totals)
