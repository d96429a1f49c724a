"""Probabilistic automata, inferred from example strings by merging the states of their prefix tree.

Based on Carrasco and Oncina (1994), "Learning stochastic regular grammars by means of a state
merging method". Two states merge unless a Hoeffding test distinguishes their suffix distributions.
A fixed prefix stays a chain of states, while a random suffix becomes a loop over its alphabet.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

END = ""


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Transition table that maps each state and symbol to (log probability, next state)."""

    states: Sequence[dict[str, tuple[float, int]]]

    @classmethod
    def infer(
        cls, examples: Iterable[str], alphabet: str, significance: float = 0.05
    ) -> Automaton:
        """Learn from strings over ``alphabet``. A lower ``significance`` merges more states.

        Every state is smoothed toward the global symbol frequencies, and unseen symbols transition
        to the most visited state, so no string has zero probability.
        """
        states = _merge_states(
            _build_prefix_tree(examples), math.sqrt(math.log(2 / significance) / 2)
        )
        symbols = [END, *alphabet]
        totals = sum((state.counts for state in states), Counter())
        prior = {
            s: (totals[s] + 1 / len(symbols)) / (totals.total() + 1) for s in symbols
        }
        most_visited = max(states, key=lambda state: state.counts.total())
        state_ids = {state: index for index, state in enumerate(states)}

        def build_transition(state: _State, symbol: str) -> tuple[float, int]:
            weight = max(len(state.counts), 1)
            count = state.counts[symbol] + weight * prior[symbol]
            target = state_ids[state.children.get(symbol, most_visited)]
            return math.log(count / (state.counts.total() + weight)), target

        return cls(
            [{s: build_transition(state, s) for s in symbols} for state in states]
        )

    def log_likelihood(self, string: str) -> float:
        """Return the log probability that the automaton generates exactly ``string``."""
        states, state, total = self.states, 0, 0.0
        for symbol in string:
            log_prob, state = states[state][symbol]
            total += log_prob
        return total + states[state][END][0]


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.counts[END] += 1
    return root


def _merge_states(root: _State, tolerance: float) -> list[_State]:
    """Merge each frontier state, most visited first, into its best compatible match, or keep it."""
    retained = {root: None}
    while frontier := [
        (parent, symbol, child)
        for parent in retained
        for symbol, child in parent.children.items()
        if child not in retained
    ]:
        parent, symbol, child = max(frontier, key=lambda edge: edge[2].counts.total())
        if compatible := [
            state for state in retained if _are_compatible(state, child, tolerance)
        ]:
            parent.children[symbol] = max(
                compatible, key=lambda state: _merge_score(state, child)
            )
            _merge_subtree(parent.children[symbol], child)
        else:
            retained[child] = None
    return list(retained)


def _are_compatible(state: _State, subtree: _State, tolerance: float) -> bool:
    pairs = [(state, subtree)]
    for left, right in pairs:
        m, n = left.counts.total(), right.counts.total()
        bound = tolerance * (m**-0.5 + n**-0.5)
        if bound < 1:
            symbols = left.counts.keys() | right.counts.keys()
            if any(
                abs(left.counts[s] / m - right.counts[s] / n) > bound for s in symbols
            ):
                return False
            pairs += [
                (left.children[s], c)
                for s, c in right.children.items()
                if s in left.children
            ]
    return True


def _merge_score(state: _State, subtree: _State) -> float:
    """Return the smoothed log-likelihood of the subtree root's outgoing symbols under ``state``."""
    visits = state.counts.total() + 1
    return sum(
        n * math.log((state.counts[s] + 0.01) / visits)
        for s, n in subtree.counts.items()
    )


def _merge_subtree(state: _State, subtree: _State) -> None:
    pairs = [(state, subtree)]
    for target, source in pairs:
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                pairs.append((target.children[symbol], child))
