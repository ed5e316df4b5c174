"""Determine which pieces can be adjacent in a BPE segmentation.

BPE starts from characters and repeatedly merges the adjacent pair that forms the highest-scoring piece, breaking ties
by leftmost position. The first merge across a boundary depends only on the two pieces on either side of it. A
segmentation therefore equals the BPE output if and only if every adjacent pair, encoded in isolation, yields the same
two pieces. A left-to-right search can check this piece by piece without running merges over the text.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping
from functools import cache, lru_cache
from itertools import pairwise

AdjacencyRule = Callable[[str, str], bool]

_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 1 << 16


def build_adjacency_rule(scores: Mapping[str, float]) -> AdjacencyRule:
    """Build a predicate that checks whether one piece can follow another, given the ``scores`` of all pieces.

    At the start of the text, the left piece is the empty string.
    """

    @cache
    def get_merge_history(piece: str) -> tuple[tuple[float, str, str], ...]:
        """Return ``(next merge score, first part, last part)`` for each step of encoding ``piece`` in isolation."""
        parts, states = list(piece), []
        while True:
            merge_scores = [
                scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(parts)
            ]
            best_score = max(merge_scores, default=_NO_MERGE_SCORE)
            states.append((best_score, parts[0], parts[-1]))
            if best_score == _NO_MERGE_SCORE:
                return tuple(states)
            index = merge_scores.index(best_score)
            parts[index : index + 2] = [sys.intern(parts[index] + parts[index + 1])]

    @lru_cache(_PAIR_CACHE_SIZE)
    def is_valid_pair(left: str, right: str) -> bool:
        is_reachable = get_merge_history(right)[-1][1] == right
        if not (left and is_reachable):
            return is_reachable
        left_states = iter(get_merge_history(left))
        right_states = iter(get_merge_history(right))
        (left_score, _, left_tail), (right_score, right_head, _) = next(
            left_states
        ), next(right_states)
        while True:
            boundary_score = scores.get(left_tail + right_head, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, right_head, _ = next(right_states)
            elif left_score > _NO_MERGE_SCORE:
                left_score, _, left_tail = next(left_states)
            else:
                return True

    return is_valid_pair
