"""N-best lattice search: a forward Viterbi pass provides an exact heuristic for a backward A* search.

Scores are integers so that ties compare exactly. The method follows Soong and Huang (1991).
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple, TypeVar

import numpy as np

Label = TypeVar("Label")
# The incoming edges of each position from 1 onwards, as (start, score, label) tuples.
Lattice = Sequence[Sequence[tuple[int, int, Label]]]

NO_PATH = -(1 << 61)


class Edges(NamedTuple):
    """The edges of a batch of lattices, with positions numbered consecutively across the batch."""

    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray


def best_paths(lattice: Lattice) -> Iterator[tuple[int, list[Label]]]:
    """Yield the score and labels of every path from the first position to the last, best first.

    Each path suffix is ranked by its score plus the forward score at its start, which equals the score of its best
    completion. Ties go to the suffix closest to the first position, so no expansion is wasted.
    """
    forward = [0]
    for edges in lattice:
        forward.append(max([forward[start] + score for start, score, _ in edges]))

    tiebreaker = count()
    heap = [(-forward[-1], len(lattice), next(tiebreaker), 0, None)]
    while heap:
        _, position, _, suffix_score, suffix = heapq.heappop(heap)
        if position:
            for start, score, label in lattice[position - 1]:
                total = suffix_score + score
                heapq.heappush(
                    heap,
                    (
                        -forward[start] - total,
                        start,
                        next(tiebreaker),
                        total,
                        (label, suffix),
                    ),
                )
        else:
            labels = []
            while suffix:
                label, suffix = suffix
                labels.append(label)
            yield suffix_score, labels


def viterbi(
    edges: Edges, start_nodes: np.ndarray, end_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run a vectorised Viterbi pass over a batch of short lattices, each from its start node to its end node.

    Returns the edge indices of the best paths in order, and each lattice's best and second-best path scores.
    """
    depths = (
        edges.ends - np.repeat(start_nodes, end_nodes - start_nodes + 1)[edges.ends]
    )
    by_depth = np.argsort(depths.astype(np.uint16), kind="stable")
    best, second_best, backpointers = np.full(
        (3, end_nodes.max(initial=0) + 1), NO_PATH
    )
    best[start_nodes] = 0
    for low, high in pairwise(np.bincount(depths).cumsum()):
        edge_ids = by_depth[low:high]
        starts = edges.starts[edge_ids]
        ends = edges.ends[edge_ids]
        scores = edges.scores[edge_ids]
        totals = best[starts] + scores
        np.maximum.at(best, ends, totals)
        np.maximum.at(
            backpointers, ends, np.where(totals == best[ends], edge_ids, NO_PATH)
        )
        np.maximum.at(
            second_best,
            ends,
            np.where(
                backpointers[ends] == edge_ids, second_best[starts] + scores, totals
            ),
        )

    on_path = np.zeros(len(best), bool)
    positions = end_nodes
    while len(positions := positions[backpointers[positions] >= 0]):
        on_path[positions] = True
        positions = edges.starts[backpointers[positions]]
    return backpointers[on_path], best[end_nodes], second_best[end_nodes]
