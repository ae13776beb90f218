"""Probabilistic automata inferred from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994)."""

import math
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial

END = ""


@dataclass(eq=False)
class _State:
    counts: dict[str, int] = field(
        default_factory=dict
    )  # frequency of each next symbol, including END
    successors: dict[str, "_State"] = field(default_factory=dict)

    def log_chance(self, symbol: str | None, alphabet_size: int) -> float:
        """Return the log probability of `symbol` with Witten-Bell smoothing.

        The more distinct symbols a state has seen, the more probability it assigns to unseen ones.
        """
        num_distinct = len(self.counts)
        total = sum(self.counts.values())
        return math.log(
            (self.counts.get(symbol, 0) + num_distinct / (alphabet_size + 1))
            / (total + num_distinct)
        )


@dataclass(frozen=True)
class Automaton:
    """Transition tables of (log probability, next state) pairs, indexed by state. The initial state is 0.

    `seen` holds the transitions for observed symbols, and `unseen` the fallback for all other symbols.
    """

    seen: list[dict[str, tuple[float, int]]]
    unseen: list[tuple[float, int]]

    def log_likelihood(self, text: str) -> float:
        """Return the natural log of the probability that the automaton generates exactly `text`."""
        total, state = 0.0, 0
        for symbol in (*text, END):
            log_prob, state = self.seen[state].get(symbol) or self.unseen[state]
            total += log_prob
        return total


def infer_automaton(
    examples: Iterable[str], alphabet_size: int, significance: float = 0.01
) -> Automaton:
    """Build a prefix tree from the examples and merge each state into an earlier compatible state, if there is one.

    Two states are compatible unless the Hoeffding test at level `significance` distinguishes their next-symbol
    distributions, or those of any two states reached from them by the same string. A state with few observations is
    compatible with almost any other, so the candidate that gives its subtree the highest likelihood is chosen.
    """
    root = _build_prefix_tree(examples)
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {root: 0}
    frontier = deque((root, symbol) for symbol in root.successors)
    while frontier:
        parent, symbol = frontier.popleft()
        state = parent.successors[symbol]
        matches = (
            candidate
            for candidate in state_ids
            if _are_compatible(candidate, state, tolerance)
        )
        match = max(
            matches,
            key=partial(
                _subtree_log_likelihood, subtree=state, alphabet_size=alphabet_size
            ),
            default=None,
        )
        if match is None:
            state_ids[state] = len(state_ids)
            frontier += ((state, next_symbol) for next_symbol in state.successors)
        else:
            parent.successors[symbol] = match
            frontier += (
                edge for edge in _merge_subtree(match, state) if edge[0] in state_ids
            )
    return _estimate_probabilities(state_ids, alphabet_size)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in (*example, END):
            state.counts[symbol] = state.counts.get(symbol, 0) + 1
            if symbol != END:
                state = state.successors.setdefault(symbol, _State())
    return root


def _are_compatible(kept: _State, subtree: _State, tolerance: float) -> bool:
    stack = [(kept, subtree)]
    while stack:
        left, right = stack.pop()
        left_total = sum(left.counts.values())
        right_total = sum(right.counts.values())
        bound = tolerance * (left_total**-0.5 + right_total**-0.5)
        if bound >= 1:  # too few observations for any difference to be significant
            continue
        for symbol in left.counts.keys() | right.counts.keys():
            if (
                abs(
                    left.counts.get(symbol, 0) / left_total
                    - right.counts.get(symbol, 0) / right_total
                )
                > bound
            ):
                return False
        common_symbols = left.successors.keys() & right.successors.keys()
        stack += (
            (left.successors[symbol], right.successors[symbol])
            for symbol in common_symbols
        )
    return True


def _subtree_log_likelihood(
    kept: _State, subtree: _State, alphabet_size: int, depth: int = 3
) -> float:
    """Return the log likelihood of the first `depth` levels of `subtree` when generated from state `kept`."""
    log_likelihood = 0.0
    for symbol, count in subtree.counts.items():
        log_likelihood += count * kept.log_chance(symbol, alphabet_size)
        if depth > 1 and symbol != END:
            next_states = kept.successors.get(symbol, kept), subtree.successors[symbol]
            log_likelihood += _subtree_log_likelihood(
                *next_states, alphabet_size, depth - 1
            )
    return log_likelihood


def _merge_subtree(kept: _State, subtree: _State) -> list[tuple[_State, str]]:
    """Merge the counts of `subtree` into the corresponding states reachable from `kept` and return the new edges."""
    stack, new_edges = [(kept, subtree)], []
    while stack:
        target, source = stack.pop()
        for symbol, count in source.counts.items():
            target.counts[symbol] = target.counts.get(symbol, 0) + count
        for symbol, successor in source.successors.items():
            if symbol in target.successors:
                stack.append((target.successors[symbol], successor))
            else:
                target.successors[symbol] = successor
                new_edges.append((target, symbol))
    return new_edges


def _estimate_probabilities(
    state_ids: dict[_State, int], alphabet_size: int
) -> Automaton:
    """Convert counts to log probabilities. Unseen symbols lead to the same state as the most frequent symbol."""
    seen, unseen = [], []
    for state in state_ids:
        transitions = {
            symbol: (
                state.log_chance(symbol, alphabet_size),
                state_ids[state.successors.get(symbol, state)],
            )
            for symbol in state.counts
        }
        seen.append(transitions)
        unseen.append(
            (state.log_chance(None, alphabet_size), max(transitions.values())[1])
        )
    return Automaton(seen, unseen)
