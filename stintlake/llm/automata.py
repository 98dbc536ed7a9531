"""Probabilistic automata learned from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

# End-of-string marker.
END_SYMBOL = ""


@dataclass(eq=False)
class _State:
    """A prefix tree state, with the count and target state of each outgoing symbol."""

    counts: Counter[str] = field(default_factory=Counter)
    targets: dict[str, _State] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """A model of a string format. For each state, ``moves`` maps a symbol to its cost in bits and the next state.

    A symbol with no transition from the current state incurs that state's ``escape_bits``, and scoring backs off
    to the unigram costs in ``symbol_bits`` for the rest of the string.
    """

    moves: list[dict[str, tuple[float, int]]]
    escape_bits: list[float]
    symbol_bits: dict[str, float]
    shortest: int

    def bits(self, text: str) -> float:
        """Return the negative log2-likelihood of ``text``; infinite if it is too short or has an unknown character."""
        if len(text) < self.shortest or not self.symbol_bits.keys() >= set(text):
            return math.inf
        symbols = [*text, END_SYMBOL]
        total = 0.0
        state = 0
        for position, symbol in enumerate(symbols):
            if symbol not in self.moves[state]:
                return (
                    total
                    + self.escape_bits[state]
                    + sum(map(self.symbol_bits.get, symbols[position:]))
                )
            cost, state = self.moves[state][symbol]
            total += cost
        return total


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.targets:
                state.targets[symbol] = _State()
            state = state.targets[symbol]
        state.counts[END_SYMBOL] += 1
    return root


def _are_states_compatible(
    retained_state: _State, candidate: _State, significance: float
) -> bool:
    """Return whether two states and their successors have symbol frequencies that agree within the Hoeffding bound."""
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(retained_state, candidate)]
    while stack:
        left, right = stack.pop()
        left_visits, right_visits = left.counts.total(), right.counts.total()
        tolerance = bound_factor * (left_visits**-0.5 + right_visits**-0.5)
        symbols = left.counts.keys() | right.counts.keys()
        if any(
            abs(left.counts[sym] / left_visits - right.counts[sym] / right_visits)
            > tolerance
            for sym in symbols
        ):
            return False
        # Skip the successors of rarely visited states: they have too few samples for any difference to be significant.
        if right_visits > bound_factor**2:
            stack += [
                (left.targets[sym], target)
                for sym, target in right.targets.items()
                if sym in left.targets
            ]
    return True


def _fold(retained_state: _State, subtree: _State) -> None:
    stack = [(retained_state, subtree)]
    while stack:
        destination, source = stack.pop()
        destination.counts.update(source.counts)
        for symbol, target in source.targets.items():
            if destination.targets.setdefault(symbol, target) is not target:
                stack.append((destination.targets[symbol], target))


def infer_automaton(examples: Sequence[str], significance: float = 0.01) -> Automaton:
    """Build a prefix tree from the examples and merge statistically compatible states, most frequent first.

    Each candidate is compared with its parent and then with the most recently added states, so that low-frequency
    suffixes become loops instead of being merged into a fixed prefix.
    """
    state_ids = {_build_prefix_tree(sorted(examples)): 0}
    while frontier := [
        (state, symbol)
        for state in state_ids
        for symbol, target in state.targets.items()
        if target not in state_ids
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        candidate = parent.targets[symbol]
        merge_target = next(
            (
                state
                for state in (parent, *reversed(state_ids))
                if _are_states_compatible(state, candidate, significance)
            ),
            None,
        )
        if merge_target is None:
            state_ids[candidate] = len(state_ids)
        else:
            parent.targets[symbol] = merge_target
            _fold(merge_target, candidate)

    escape_bits = [math.log2(state.counts.total() + 1) for state in state_ids]
    transitions = [
        {
            sym: (bits - math.log2(count), state_ids.get(state.targets.get(sym), 0))
            for sym, count in state.counts.items()
        }
        for state, bits in zip(state_ids, escape_bits)
    ]
    symbol_counts = sum((state.counts for state in state_ids), Counter())
    symbol_bits = {
        sym: math.log2(symbol_counts.total() / count)
        for sym, count in symbol_counts.items()
    }
    return Automaton(transitions, escape_bits, symbol_bits, min(map(len, examples)))
