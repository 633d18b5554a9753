"""Weighted finite-state transducers. Weights multiply along a path; the best path has the highest.

See Mohri, Pereira and Riley, "Weighted Finite-State Transducers in Speech Recognition" (2002).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

# (output symbol, weight, next state)
Arc = tuple[str, float, Hashable]
# The candidate (symbol, weight) pairs for one word.
Readings = tuple[tuple[str, float], ...]


@dataclass(frozen=True)
class Transducer:
    """Rewrites a sequence symbol by symbol. States are numbered, and paths start at 0."""

    alphabet: Sequence[str]
    arcs: list[dict[str, list[Arc]]]
    final_weights: list[float]

    @classmethod
    def from_rule(
        cls,
        alphabet: Sequence[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer of the states reachable from ``start`` via ``transition(state, symbol)``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({symbol: [] for symbol in alphabet})
            for symbol in alphabet:
                for output, weight, next_state in transition(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    arcs[-1][symbol].append((output, weight, state_ids[next_state]))
        return cls(alphabet, arcs, [final_weight(state) for state in states])

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that applies ``other`` to this transducer's output."""

        def transition(states: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for intermediate, weight, next_state in self.arcs[states[0]][symbol]:
                for output, other_weight, other_next_state in other.arcs[states[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (next_state, other_next_state)

        def final_weight(states: tuple[int, int]) -> float:
            return self.final_weights[states[0]] * other.final_weights[states[1]]

        return Transducer.from_rule(self.alphabet, (0, 0), transition, final_weight)

    def best_weight(self, words: Iterable[Readings]) -> float:
        """Return the Viterbi path weight over all readings of the words, or 0 if no path accepts."""
        state_weights = {0: 1.0}
        for readings in words:
            prev_weights, state_weights = state_weights, {}
            for state, path_weight in prev_weights.items():
                for symbol, likelihood in readings:
                    for _, weight, next_state in self.arcs[state][symbol]:
                        new_weight = path_weight * likelihood * weight
                        if new_weight > state_weights.get(next_state, 0):
                            state_weights[next_state] = new_weight
        total_weights = (
            weight * self.final_weights[state]
            for state, weight in state_weights.items()
        )
        return max(total_weights, default=0.0)
