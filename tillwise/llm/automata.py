"""Probabilistic automata for credential formats, inferred by state merging.

Based on Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State Merging
Method" (1994). Random characters would put every example on its own branch of the prefix tree,
leaving nothing to compare. All letters and digits therefore share one outgoing edge and each
separator has its own, while each state still tracks per-character counts.
"""

import math
import string
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np

from tillwise.llm.words import translate

_BASE64_CHARS = string.digits + string.ascii_letters + "+/"
_SEPARATORS = "_.=-"
ALPHABET = _BASE64_CHARS + _SEPARATORS

# Alphabet symbols start at 1. Any other character maps to 0, which marks the end of a string.
END_SYMBOL = 0
NUM_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = bytes(ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_SYMBOL_TO_EDGE = np.array(
    [END_SYMBOL, *[1] * len(_BASE64_CHARS), *range(2, 2 + len(_SEPARATORS))]
)
_SAME_EDGE_MASK = _SYMBOL_TO_EDGE[:, None] == _SYMBOL_TO_EDGE

# States are compared on the frequency of each symbol and each character class.
_CHAR_CLASSES = (
    string.digits,
    string.hexdigits,
    string.ascii_lowercase,
    string.ascii_uppercase,
)
_EVENTS = np.vstack(
    (
        np.eye(NUM_SYMBOLS),
        [[0, *(char in members for char in ALPHABET)] for members in _CHAR_CLASSES],
    )
)

# Below this many active strings, numpy's overhead outweighs the benefit of vectorization.
_SMALL_COUNT_THRESHOLD = 16


def to_symbols(data: np.ndarray) -> np.ndarray:
    """Map each byte to its symbol."""
    return translate(data, _BYTE_TO_SYMBOL)


@dataclass(frozen=True)
class Automaton:
    """Log-probability and transition tables, indexed by state and symbol. The start state is 0."""

    log_chances: np.ndarray
    moves: np.ndarray

    def log_likelihoods(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood of each range of ``symbols``, or ``-inf`` if it is rejected."""
        log_probs = np.zeros(len(starts))
        states = np.zeros(len(starts), np.int64)
        positions = starts.copy()
        active = np.flatnonzero(starts < ends)
        while len(active) >= _SMALL_COUNT_THRESHOLD:
            flat_indices = states[active] * NUM_SYMBOLS + symbols[positions[active]]
            log_probs[active] += self.log_chances.take(flat_indices)
            states[active] = self.moves.take(flat_indices)
            positions[active] += 1
            active = active[
                (positions[active] < ends[active]) & (log_probs[active] > -np.inf)
            ]
        for i in active:
            state, log_prob = int(states[i]), 0.0
            for symbol in symbols[positions[i] : ends[i]].tolist():
                log_prob += self.log_chances.item(state, symbol)
                state = self.moves.item(state, symbol)
            states[i] = state
            log_probs[i] += log_prob
        return log_probs + self.log_chances[states, END_SYMBOL]


@dataclass(eq=False)
class _State:
    visits: int = 0
    counts: np.ndarray = field(default_factory=lambda: np.zeros(NUM_SYMBOLS, np.int32))
    edges: dict[int, "_State"] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from strings over ``ALPHABET`` by merging prefix tree states.

    States are visited breadth first. Each is merged into the first compatible retained state,
    meaning a Hoeffding test at ``significance`` distinguishes neither them nor their descendants.
    """
    bound = math.sqrt(math.log(2 / significance) / 2)
    retained = {_build_prefix_tree(examples): 0}
    while frontier := [
        (parent, edge)
        for parent in retained
        for edge in sorted(parent.edges)
        if parent.edges[edge] not in retained
    ]:
        parent, edge = frontier[0]
        state = parent.edges[edge]
        target = next(
            (other for other in retained if _are_compatible(other, state, bound)), None
        )
        if target is None:
            retained[state] = len(retained)
        else:
            parent.edges[edge] = target
            _merge_states(target, state)

    transitions = [
        [retained.get(src.edges.get(edge), 0) for edge in _SYMBOL_TO_EDGE]
        for src in retained
    ]
    return Automaton(
        _smoothed_log_probs(np.array([state.counts for state in retained])),
        np.array(transitions),
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    symbol_to_edge = _SYMBOL_TO_EDGE.tolist()
    for example in examples:
        state = root
        for symbol in (*example.encode().translate(_BYTE_TO_SYMBOL), END_SYMBOL):
            state.visits += 1
            state.counts[symbol] += 1
            if symbol == END_SYMBOL:
                break
            if symbol_to_edge[symbol] not in state.edges:
                state.edges[symbol_to_edge[symbol]] = _State()
            state = state.edges[symbol_to_edge[symbol]]
    return root


def _iter_state_pairs(
    target: _State, candidate: _State
) -> Iterator[tuple[_State, _State]]:
    """Yield the state pairs reached by the same path. ``candidate`` must be the root of a tree."""
    queue = deque([(target, candidate)])
    while queue:
        left, right = queue.popleft()
        queue.extend(
            (left.edges[edge], child)
            for edge, child in right.edges.items()
            if edge in left.edges
        )
        yield left, right


def _are_compatible(target: _State, candidate: _State, bound: float) -> bool:
    def is_within_bound(diff_fn) -> bool:
        return all(
            diff_fn(left, right) <= bound * (left.visits**-0.5 + right.visits**-0.5)
            for left, right in _iter_state_pairs(target, candidate)
        )

    def end_prob_diff(left: _State, right: _State) -> float:
        return abs(
            left.counts.item(END_SYMBOL) / left.visits
            - right.counts.item(END_SYMBOL) / right.visits
        )

    def max_event_prob_diff(left: _State, right: _State) -> float:
        return np.abs(
            _EVENTS @ (left.counts / left.visits - right.counts / right.visits)
        ).max()

    # Compare end-of-string probabilities first: it is much cheaper and rejects most pairs.
    return is_within_bound(end_prob_diff) and is_within_bound(max_event_prob_diff)


def _merge_states(target: _State, candidate: _State) -> None:
    for dst, src in _iter_state_pairs(target, candidate):
        dst.visits += src.visits
        dst.counts += src.counts
        dst.edges = src.edges | dst.edges


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate log-probabilities from edge frequencies, with Witten-Bell smoothing per edge.

    Smoothing gives unseen characters on an observed edge a nonzero probability.
    """
    prior = counts.sum(axis=0) + 0.5
    edge_counts = counts @ _SAME_EDGE_MASK
    n_distinct = np.sign(counts) @ _SAME_EDGE_MASK
    symbol_probs = (counts + n_distinct * prior / (prior @ _SAME_EDGE_MASK)) / (
        edge_counts + n_distinct
    ).clip(1)
    with np.errstate(divide="ignore"):
        return np.log(
            symbol_probs * edge_counts / counts.sum(axis=1, keepdims=True).clip(1)
        )
