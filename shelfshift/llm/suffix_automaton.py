"""Suffix automaton construction (Blumer et al., 1985) and matching statistics."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

# Per state: transitions, suffix link, length of the longest string, and end position of its first occurrence.
Automaton = tuple[list[dict[Hashable, int]], list[int], list[int], list[int]]


def build_automaton(symbols: Iterable[Hashable]) -> Automaton:
    """Build the minimal automaton accepting the sequence's suffixes, in linear time. State 0 is the initial state."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    first_ends = [-1]
    current = 0
    for end, symbol in enumerate(symbols):
        state, current = current, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(end + 1)
        first_ends.append(end)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = current
            state = links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            links[current] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_ends.append(first_ends[target])
        links[current] = links[target] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
    return transitions, links, lengths, first_ends


def matching_statistics(
    automaton: Automaton, symbols: Iterable[Hashable], end_limits: Iterable[int]
) -> list[int]:
    """Return the length of the longest match ending at each symbol.

    A match counts only if it ends in the indexed sequence before that symbol's entry in ``end_limits``.
    Consecutive limits must be equal or increase by one.
    """
    transitions, links, lengths, first_ends = automaton
    state, match_len, statistics = 0, 0, []
    for symbol, end_limit in zip(symbols, end_limits):
        while True:
            target = transitions[state].get(symbol)
            if target and first_ends[target] < end_limit:
                state, match_len = target, match_len + 1
                break
            if not state:
                break
            state = links[state]
            match_len = lengths[state]
        statistics.append(match_len)
    return statistics
