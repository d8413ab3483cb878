"""Streaming Viterbi segmentation of text into subword pieces.

The search keeps the best path to each boundary where a partial match starts, so the lookback never
exceeds the longest piece. Once all those paths converge on one boundary, later input cannot change
the pieces before it, so they are emitted and released from memory.

For a unigram model, the best path has the highest sum of piece scores. BPE scores are merge
priorities, so their sum is meaningless. However, a sequence of pieces is the BPE encoding of its
text if and only if every adjacent pair is the encoding of its own text: the first merge across a
boundary would also apply to that pair in isolation. Restricting the same search to such transitions
leaves one path to each boundary, and that path matches the result of applying the merges.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

from filmsieve.llm.piece_model import PieceModel

# SentencePiece's penalty for an unknown character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10.0
_CACHED_TRANSITIONS = 1 << 19

# A path is a list: [end offset, score, last piece, backpointer to the preceding path].
_END, _SCORE, _PIECE, _BACK = range(4)


class Segmenter:
    """Segments text into a model's pieces. Out-of-vocabulary characters are emitted one by one."""

    def __init__(self, model: PieceModel) -> None:
        self._priorities = model.scores
        self._longest = max(map(len, model.scores), default=1)
        # A trie node is a list: [children by character, piece, score, transition cache]. The cache
        # records which pieces this piece may follow.
        self._trie: dict[str, list] = {}
        for piece, score in model.scores.items():
            node = [self._trie]
            for character in piece:
                node = node[0].setdefault(character, [{}, None, -math.inf, None])
            node[1:] = (piece, 0.0, {}) if model.is_bpe else (piece, score, None)
        self._verdicts_in_use: list[dict[str, bool]] = []
        min_score = min(model.scores.values(), default=0.0)
        self._unknown_score = 0.0 if model.is_bpe else min_score - _UNKNOWN_PENALTY

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces incrementally from a character stream of any length."""
        trie, vocab = self._trie, self._priorities
        best, active, next_check = [0, 0.0, "", None], [], self._longest
        for end, character in enumerate(characters, 1):
            active.append((best, trie))
            prev_best = best
            best_score = -math.inf
            next_active = []
            for path, children in active:
                if character in children:
                    next_children, piece, score, cache = children[character]
                    score += path[_SCORE]
                    if score > best_score:
                        may_follow = cache is None or cache.get(path[_PIECE])
                        if may_follow is None:
                            may_follow = self._judge(path[_PIECE], piece, cache)
                        if may_follow:
                            best = [end, score, piece, path]
                            best_score = score
                    if next_children:
                        next_active.append((path, next_children))
            if (
                character not in vocab
                and prev_best[_SCORE] + self._unknown_score > best_score
            ):
                best = [
                    end,
                    prev_best[_SCORE] + self._unknown_score,
                    character,
                    prev_best,
                ]
            active = next_active
            if end >= next_check:
                prefix = _common_path_prefix([best, *(path for path, _ in active)])
                yield from _commit(prefix)
                # Check again when the window is full, or has doubled if paths have not converged.
                next_check = prefix[_END] + max(self._longest, 2 * (end - prefix[_END]))
        yield from _commit(best)

    def _judge(self, before: str, piece: str, cache: dict[str, bool]) -> bool:
        """Validate a BPE transition and cache the result, clearing all caches at the size limit."""
        if len(self._verdicts_in_use) >= _CACHED_TRANSITIONS:
            while self._verdicts_in_use:
                self._verdicts_in_use.pop().clear()
        self._verdicts_in_use.append(cache)
        return cache.setdefault(
            before, _survives_merging(self._priorities, before, piece)
        )


def _survives_merging(priorities: dict[str, float], before: str, piece: str) -> bool:
    """Return whether BPE-encoding the concatenation of two pieces yields the same two pieces."""
    symbols = list(before + piece)
    get_priority = priorities.get
    no_merge = -math.inf
    pair_scores = [
        get_priority(left + right, no_merge) for left, right in pairwise(symbols)
    ]
    boundary = len(before) - 1
    while pair_scores and (best_score := max(pair_scores)) != no_merge:
        idx = pair_scores.index(best_score)
        if idx == boundary:
            return False
        boundary -= idx < boundary
        symbols[idx] += symbols.pop(idx + 1)
        del pair_scores[idx]
        if idx:
            pair_scores[idx - 1] = get_priority(
                symbols[idx - 1] + symbols[idx], no_merge
            )
        if idx < len(pair_scores):
            pair_scores[idx] = get_priority(symbols[idx] + symbols[idx + 1], no_merge)
    return symbols == ([before, piece] if before else [piece])


def _common_path_prefix(paths: list[list]) -> list:
    """Return the longest common prefix of ``paths``."""
    by_end = {path[_END]: path for path in paths}
    while len(by_end) > 1:
        parent = by_end.pop(max(by_end))[_BACK]
        by_end[parent[_END]] = parent
    return by_end.popitem()[1]


def _commit(path: list) -> list[str]:
    """Return the path's pieces since the last commit and release its history."""
    pieces, node = [], path
    while node[_BACK]:
        pieces.append(node[_PIECE])
        node = node[_BACK]
    path[_BACK] = None
    return pieces[::-1]
