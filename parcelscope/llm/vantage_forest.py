"""Vantage-point trees over 64-bit fingerprints, for joins within a bit distance.

A pair within ``radius`` bits is within ``radius // trees`` bits on at least one
of ``trees`` disjoint groups of bits (pigeonhole).  There is one tree for each
group, and it measures distance on that group alone: the smaller radius makes
its triangle bounds prune well.

An inner node holds a vantage point ``v`` and a threshold ``t``.  A fingerprint
at distance ``d`` from ``v`` is at home on the near side if ``d <= t``, else on
the far side.  Everything within ``r`` of it is at a distance in ``[d - r, d + r]``,
so it also visits the other side when that interval crosses the threshold.  Each
leaf compares its visitors with the fingerprints at home there, so every close
pair meets in some leaf.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """Nodes as arrays; ``near`` is -1 at a leaf."""

    mask: np.uint64
    radius: int
    vantage: np.ndarray
    threshold: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def visits(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every (row, leaf, at home) that the fingerprints visit."""
        row = np.arange(len(prints))
        node = np.zeros(len(prints), np.int64)
        home = np.ones(len(prints), bool)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(row):
            leaf = self.near[node] < 0
            done.append((row[leaf], node[leaf], home[leaf]))
            row, node, home = row[~leaf], node[~leaf], home[~leaf]
            distance = np.bitwise_count((prints[row] ^ self.vantage[node]) & self.mask).astype(np.int64)
            limit = self.threshold[node]
            near, far = distance <= limit + self.radius, distance > limit - self.radius
            row, home, node = (
                np.concatenate([row[near], row[far]]),
                np.concatenate([home[near] & (distance <= limit)[near], home[far] & (distance > limit)[far]]),
                np.concatenate([self.near[node[near]], self.far[node[far]]]),
            )
        return tuple(np.concatenate(parts) for parts in zip(*done))


def _split(members: np.ndarray, mask: np.uint64, radius: int, rng: np.random.Generator):
    """The vantage point and threshold that send the fewest members down both sides."""
    best = None
    for vantage in rng.choice(members, min(8, len(members)), replace=False):
        distance = np.bitwise_count((members ^ vantage) & mask).astype(np.int64)
        for limit in np.unique(np.quantile(distance, [0.4, 0.5, 0.6]).astype(np.int64)):
            near = (distance <= limit).mean()
            if 0 < near < 1:
                both = ((distance > limit - radius) & (distance <= limit + radius)).mean()
                cost = both + abs(near - 0.5)
                if best is None or cost < best[0]:
                    best = (cost, vantage, limit, distance <= limit)
    return best


def grow(sample: np.ndarray, leaf_sample: float, mask: int, radius: int, seed: int) -> Tree:
    """A tree whose leaves hold about ``leaf_sample`` of the sampled fingerprints each."""
    rng = np.random.default_rng(seed)
    vantage, threshold, near, far = [0], [0], [-1], [-1]
    todo = [(0, sample)]
    while todo:
        at, members = todo.pop()
        split = _split(members, np.uint64(mask), radius, rng) if len(members) > max(2.0, leaf_sample) else None
        if split is None:
            continue
        _, vantage[at], threshold[at], is_near = split
        near[at], far[at] = len(near), len(near) + 1
        for part in (members[is_near], members[~is_near]):
            todo.append((len(near), part))
            for column, start in ((vantage, 0), (threshold, 0), (near, -1), (far, -1)):
                column.append(start)
    return Tree(
        np.uint64(mask), radius, np.array(vantage, np.uint64), np.array(threshold, np.int64),
        np.array(near, np.int64), np.array(far, np.int64),
    )


def grow_forest(sample: np.ndarray, total: int, leaf_size: int, radius: int, trees: int = 3) -> list[Tree]:
    """Trees for ``total`` fingerprints, of which ``sample`` holds a share."""
    cuts = [64 * i // trees for i in range(trees + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    leaf_sample = leaf_size * len(sample) / max(total, 1)
    return [grow(sample, leaf_sample, mask, radius // trees, seed) for seed, mask in enumerate(masks)]


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` in place; a group's label is its smallest index."""
    while True:
        while (label[label] != label).any():
            label[:] = label[label]
        left, right = label[a], label[b]
        if (left == right).all():
            return
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))


def link_leaf(visitors: np.ndarray, at_home: np.ndarray, radius: int, block: int = 1024):
    """Links that connect what is close in one leaf: a star for each group, not all its pairs."""
    order = np.argsort(visitors, kind="stable")
    visitors, residents = visitors[order], np.flatnonzero(at_home[order])
    label = np.arange(len(visitors))
    homes = visitors[residents]
    for start in range(0, len(visitors), block):
        close = np.bitwise_count(visitors[start : start + block, None] ^ homes[None, :]) <= radius
        a, b = np.nonzero(close)
        merge_labels(label, a + start, residents[b])
    other = np.flatnonzero(label != np.arange(len(label)))
    return visitors[other], visitors[label[other]]
