"""Which sets of a block overlap enough: T-occurrence search over inverted lists (DivideSkip)."""

from __future__ import annotations

import math

import numpy as np

# Weight of a binary probe against a merge step when lists are divided into short and long ones.
PROBE_COST = 0.01


def needed_overlap(size_a: int, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Least intersection with which two sets reach ``percent`` of their union."""
    return -(-percent * (size_a + size_b) // (100 + percent))


class Groups:
    """Disjoint groups of places that are merged."""

    def __init__(self, labels: np.ndarray) -> None:
        self.label = np.unique(labels, return_inverse=True)[1]

    def merge(self, a: int, b: int) -> None:
        self.label[self.label == self.label[b]] = self.label[a]


def link_sets(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of places that connect sets similar by Jaccard similarity of ``percent`` or more.

    ``sets`` are sorted arrays of distinct numbers. Sets with equal ``labels`` count as connected
    already. All similar sets are connected by the pairs and labels together; pairs that would
    connect nothing new are left out, so a group of near copies gives one pair per copy.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    groups, links = Groups(labels), []
    if len(sets) < 2 or groups.label.max() == 0:
        return links
    tokens, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_token = np.argsort(place, kind="stable")
    held = owner[by_token]  # the inverted lists, one after the other
    ends = np.concatenate(([0], np.cumsum(np.bincount(place, minlength=len(tokens)))))
    starts_of = np.concatenate(([0], np.cumsum(sizes)))
    for a in range(len(sets)):
        own = place[starts_of[a] : starts_of[a + 1]]
        lengths = ends[own + 1] - ends[own]
        # Sets of which a shares none are out; lists that hold only a find nothing.
        least = -(-percent * len(own) // 100)
        shared = own[lengths > 1]
        if not len(own) or len(shared) < least:
            continue
        shared = shared[np.argsort(ends[shared + 1] - ends[shared], kind="stable")]
        longest = int(ends[shared[-1] + 1] - ends[shared[-1]])
        n_long = min(least - 1, int(least / (PROBE_COST * math.log2(longest) + 1)))
        short, long = shared[: len(shared) - n_long], np.sort(shared[len(shared) - n_long :])
        merged = np.concatenate([held[ends[t] : ends[t + 1]] for t in short])
        counts = np.bincount(merged, minlength=len(sets))
        near = counts >= least - n_long
        near &= (sizes * 100 >= sizes[a] * percent) & (sizes * percent <= sizes[a] * 100)
        near[: a + 1] = False
        for b in np.flatnonzero(near & (groups.label != groups.label[a])):
            if groups.label[b] == groups.label[a]:
                continue
            other = place[starts_of[b] : starts_of[b + 1]]
            at = np.minimum(np.searchsorted(other, long), len(other) - 1)
            overlap = counts[b] + int((other[at] == long).sum())
            if overlap >= needed_overlap(len(own), sizes[b], percent):
                links.append((a, int(b)))
                groups.merge(a, int(b))
    return links
