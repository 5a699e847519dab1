"""Byte-pair encoding (BPE) of a single word by backtracking (van Antwerpen and Neubeck, 2024).

A token sequence is a word's BPE encoding if and only if every adjacent pair is compatible, meaning that encoding
the pair's text on its own yields the same two tokens. The encoder therefore never applies merges. It greedily takes
the longest token compatible with the previous one and backtracks at a dead end. Each position is ruled out at most
once, so the running time is linear in the word length.
"""

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import partial

import ahocorasick

_NO_TOKEN = -1
_PAIR_TABLE_SIZE = 500_000


class BoundedCache(dict):
    """A memoization cache that evicts all entries on a miss once it has reached ``capacity``."""

    def __init__(self, function: Callable, capacity: int) -> None:
        self.function, self.capacity = function, capacity

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self.capacity:
            self.clear()
        value = self[key] = self.function(key)
        return value


class BacktrackingEncoder:
    """A BPE encoder for words over an alphabet of single-character ``symbols``.

    Tokens are numbered by rank: first the symbols, then one token for each pair of earlier tokens in ``merges``.
    """

    def __init__(
        self, symbols: Sequence[str], merges: Sequence[tuple[int, int]]
    ) -> None:
        pair_to_token = {pair: token for token, pair in enumerate(merges, len(symbols))}
        is_compatible = partial(
            _is_compatible_pair, [None] * len(symbols) + list(merges), pair_to_token
        )
        self._pair_table = BoundedCache(is_compatible, _PAIR_TABLE_SIZE)

        # A token is unreachable if encoding its own string produces different tokens.
        token_strings = list(symbols)
        reachable = [True] * len(symbols)
        for token, (left, right) in enumerate(merges, len(symbols)):
            token_strings.append(token_strings[left] + token_strings[right])
            reachable.append(
                reachable[left]
                and reachable[right]
                and is_compatible((left, right), token)
            )
        string_to_token = {
            string: token
            for token, string in enumerate(token_strings)
            if reachable[token]
        }

        self._lengths = [len(string) for string in token_strings]
        self._next_shorter = [
            _find_longest_prefix(string[:-1], string_to_token)
            for string in token_strings
        ]
        self._automaton = ahocorasick.Automaton()
        for string, token in string_to_token.items():
            self._automaton.add_word(string[::-1], token)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode ``word`` into the same tokens as applying the merges in order, leftmost first."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self._pair_table
        # The automaton scans the word in reverse, so it reports the tokens starting at each position, longest first.
        # Positions are counted from the end of the word.
        longest_matches = dict(reversed(list(self._automaton.iter(word[::-1]))))
        tokens, dead_ends = [], set()
        pos = len(word) - 1
        token = longest_matches.get(pos)
        while pos >= 0:
            next_pos = pos - lengths[token]
            if next_pos not in dead_ends and (
                not tokens or compatible[tokens[-1], token]
            ):
                tokens.append(token)
                pos = next_pos
                token = longest_matches.get(next_pos)
                continue
            while next_shorter[token] == _NO_TOKEN:
                dead_ends.add(pos)
                token = tokens.pop()
                pos += lengths[token]
            token = next_shorter[token]
        return tokens


def _is_compatible_pair(
    parts: Sequence,
    pair_to_token: Mapping,
    pair: tuple[int, int],
    before: float = math.inf,
) -> bool:
    """Undo the merges at the token boundary, latest first, and check that no earlier merge would cross it."""
    left, right = pair
    while pair_to_token.get((left, right), math.inf) >= before:
        if left > right and parts[left]:
            before, left = left, parts[left][1]
        elif parts[right]:
            before, right = right + 1, parts[right][0]
        else:
            return True
    return False


def _find_longest_prefix(string: str, string_to_token: dict[str, int]) -> int:
    while string and string not in string_to_token:
        string = string[:-1]
    return string_to_token.get(string, _NO_TOKEN)
