"""Composable deterministic weighted transducers that emit one symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import NamedTuple


class Arc(NamedTuple):
    target: Hashable
    output: str
    weight: float = 1.0


class Transducer(NamedTuple):
    """A transition table with states numbered from 0 and one arc per state and input symbol."""

    arcs: list[dict[str, Arc]]

    @classmethod
    def of(
        cls,
        start: Hashable,
        transition: Callable[[Hashable, str], Arc],
        symbols: Iterable[str],
    ) -> "Transducer":
        """Build a transducer by evaluating `transition` on every state reachable from `start`."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({})
            for symbol in symbols:
                target, output, weight = transition(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                arcs[-1][symbol] = Arc(state_ids[target], output, weight)
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to `other`, multiplying the weights."""

        def transition(state: tuple[int, int], symbol: str) -> Arc:
            inner = self.arcs[state[0]][symbol]
            outer = other.arcs[state[1]][inner.output]
            return Arc(
                (inner.target, outer.target), outer.output, inner.weight * outer.weight
            )

        return Transducer.of((0, 0), transition, list(self.arcs[0]))

    def run(self, symbols: Iterable[str]) -> Iterator[Arc]:
        state = 0
        for symbol in symbols:
            yield (arc := self.arcs[state][symbol])
            state = arc.target
