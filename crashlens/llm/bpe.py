"""Byte-pair encoding as a finite automaton.

Merging pairs in order of rank gives each text exactly one segmentation, and that segmentation can be told locally: it
is the only one in which every piece is its own encoding and no merge would have joined two neighbours before they were
complete. So an acceptor whose states are the pieces, with a transition wherever two pieces may stand side by side,
lets exactly one path through a text's lattice of pieces. Reading left to right, the state after each prefix is the
last piece of that prefix. The lattice comes from a matching automaton over all pieces; transitions between pieces are
worked out when first needed and kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import ahocorasick

NEVER = float("inf")
MOST_TRANSITIONS = 250_000  # some 50 MB; beyond that they are worked out anew


class PieceAutomaton:
    """``rank`` gives the merge order of two adjacent pieces, or None where no merge joins them."""

    def __init__(self, pieces: Iterable[str], rank: Callable[[str, str], float | None]):
        self._rank = rank
        self._known = 0
        self._left: dict[str, list[tuple[str, float]]] = {}
        self._right: dict[str, list[tuple[str, float]]] = {}
        for piece in sorted(pieces, key=len):
            self._add(piece)
        # At the start, and after a character that no piece covers, any piece may stand.
        self._free = dict.fromkeys(self._left, True)
        self._states = {piece: _State(piece, self._worked_out) for piece in self._left}
        matcher = ahocorasick.Automaton()
        for piece in self._left:
            matcher.add_word(piece, piece)
        matcher.make_automaton()
        self._matches = matcher.iter

    def _add(self, piece: str) -> None:
        """Keeps the piece if merging its characters gives it back, with the parts that lay at its edges on the way."""
        parts = list(piece)
        last = None
        while len(parts) > 1:
            ranks = [NEVER if (r := self._rank(a, b)) is None else r for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == NEVER:
                return
            k = ranks.index(best)
            last = (parts[k], parts[k + 1], best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        if last is None:
            self._left[piece] = self._right[piece] = [(piece, NEVER)]
            return
        a, b, best = last
        self._left[piece] = [(piece, NEVER), (a, best), *self._left[a][1:]]
        self._right[piece] = [(piece, NEVER), (b, best), *self._right[b][1:]]

    def _may_follow(self, a: str, b: str) -> bool:
        """Whether no merge joins parts of ``a`` and ``b`` while both are still there; at equal rank the left one goes first."""
        for x, x_gone in self._right.get(a) or [(a, NEVER)]:
            for y, y_gone in self._left.get(b) or [(b, NEVER)]:
                r = self._rank(x, y)
                if r is not None and r < x_gone and r <= y_gone:
                    return False
        return True

    def _worked_out(self, a: str, b: str) -> bool:
        if self._known >= MOST_TRANSITIONS:
            self._known = 0
            for state in self._states.values():
                state.clear()
        self._known += 1
        return self._may_follow(a, b)

    def encode(self, text: str) -> list[str]:
        """The pieces of ``text``; characters outside the vocabulary are pieces of their own."""
        states, free = self._states, self._free
        after = [free] * (len(text) + 1)  # the state after each character; the start state comes last, at -1
        found = -1
        for end, piece in self._matches(text):
            if end != found and after[end - len(piece)][piece]:
                after[end], found = states[piece], end
        pieces, at = [], len(text) - 1
        while at >= 0:
            state = after[at]
            piece = text[at] if state is free else state.piece
            pieces.append(piece)
            at -= len(piece)
        pieces.reverse()
        return pieces


class _State(dict):
    """The transitions from one piece met so far: whether another may follow it."""

    __slots__ = ("piece", "_test")

    def __init__(self, piece: str, test: Callable[[str, str], bool]):
        super().__init__()
        self.piece, self._test = piece, test

    def __missing__(self, piece: str) -> bool:
        allowed = self._test(self.piece, piece)
        self[piece] = allowed
        return allowed
