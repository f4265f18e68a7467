"""Estimate the number of guesses an attacker needs for a value, following zxcvbn (Wheeler, 2016).

The value is split into words, dates, repeats, keyboard walks and brute-force spans, and dynamic
programming finds the minimum-cost segmentation. Costs are log10 of the guess count, so they are
additive. Patterns have a bounded length or period, which keeps the runtime linear in the value's
length. Matches are generated lazily, so memory use is only a few bytes per character.
"""

from __future__ import annotations

import heapq
import math
import re
import string
from array import array
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

MAX_WORD_LENGTH = 20
MIN_WORD_LENGTH = 3
SEGMENT_KINDS = ("word", "date", "repeat", "walk", "brute")
# Penalty for each additional segment, since the attacker must also guess its kind.
SEGMENT_COST = math.log10(len(SEGMENT_KINDS))

# Map upper case and common leetspeak substitutions to lower-case letters.
_LEET_TABLE = str.maketrans(
    string.ascii_uppercase + "4@31!0$57", string.ascii_lowercase + "aaeiiosst"
)
# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right.
_UNSHIFTED_KEYS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: complex(column, row)
    for rows in (_UNSHIFTED_KEYS, _SHIFTED_KEYS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_KEY_DIRECTIONS = (1, -1, 1j, -1j, 1 - 1j, -1 + 1j)
_MAX_WALK_LENGTH = 24

_NUM_YEARS = 200
_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DATE_ORDERS = ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR))
_DATE_GUESSES = {
    re.compile(f"(?=({_YEAR}))"): _NUM_YEARS,
    **{
        re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"): 365
        * _NUM_YEARS
        * len(_DATE_ORDERS)
        for first, second, third in _DATE_ORDERS
    },
}
_REPEAT_PATTERNS = (
    re.compile(r"(.{1,16}?)\1++", re.DOTALL),
    re.compile(r"(.{1,16})\1++", re.DOTALL),
)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


def min_cost_segments(value: str, word_ranks: Mapping[str, int]) -> list[Segment]:
    """Return the minimum-cost segmentation of ``value``.

    ``word_ranks`` maps each lower-case word to its 1-based rank in the attacker's dictionary.
    """
    # min_costs[i] is the minimum cost of value[:i]. The other arrays store its last segment.
    min_costs = array("d", [0]) + array("d", [math.inf]) * len(value)
    kinds, starts, costs = (array(typecode, [0]) * len(min_costs) for typecode in "BId")

    def cumulative_cost(segment: Segment) -> float:
        return min_costs[segment.start] + segment.cost + SEGMENT_COST

    def update_min_cost(segment: Segment) -> None:
        kind, start, end, cost = segment
        if (candidate_cost := cumulative_cost(segment)) < min_costs[end]:
            min_costs[end], starts[end], costs[end] = candidate_cost, start, cost
            kinds[end] = SEGMENT_KINDS.index(kind)

    matches = find_pattern_segments(value, word_ranks)
    match = next(matches, None)
    brute_force = Segment("brute", 0, 0, 0.0)
    for end, character in enumerate(value, 1):
        while match and match.start < end:
            update_min_cost(match)
            match = next(matches, None)
        cost = character_cost(character)
        extended = Segment("brute", brute_force.start, end, brute_force.cost + cost)
        brute_force = min(
            extended, Segment("brute", end - 1, end, cost), key=cumulative_cost
        )
        update_min_cost(brute_force)

    segments, end = [], len(value)
    while end:
        segments.append(
            Segment(SEGMENT_KINDS[kinds[end]], starts[end], end, costs[end])
        )
        end = starts[end]
    return segments[::-1]


def total_cost(segments: list[Segment]) -> float:
    return sum(segment.cost for segment in segments) + SEGMENT_COST * max(
        len(segments) - 1, 0
    )


def character_cost(character: str) -> float:
    """Return the brute-force cost of the character's class: digit, letter or other printable."""
    return math.log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def find_pattern_segments(
    value: str, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Yield every word, date, keyboard walk and repeat in ``value``, ordered by start offset."""
    dates = (
        _match_dates(value, pattern, guesses)
        for pattern, guesses in _DATE_GUESSES.items()
    )
    repeats = (
        _match_repeats(value, pattern, word_ranks) for pattern in _REPEAT_PATTERNS
    )
    match_streams = (
        _words(value, word_ranks),
        _match_keyboard_walks(value),
        *dates,
        *repeats,
    )
    return heapq.merge(*match_streams, key=attrgetter("start"))


def _match_dates(value: str, pattern: re.Pattern, guesses: int) -> Iterator[Segment]:
    return (
        Segment("date", *match.span(1), math.log10(guesses))
        for match in pattern.finditer(value)
    )


def _match_repeats(
    value: str, pattern: re.Pattern, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Yield repeats, scored by the cost of the repeated unit and the repeat count."""
    for match in pattern.finditer(value):
        (start, end), unit = match.span(), match[1]
        cost = total_cost(min_cost_segments(unit, word_ranks)) + math.log10(
            (end - start) / len(unit)
        )
        yield Segment("repeat", start, end, cost)


def _words(value: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield dictionary matches, scored by word rank.

    Each upper-case letter or leetspeak substitution doubles the guesses; writing the whole word in
    upper case counts as one change.
    """
    normalised = value.translate(_LEET_TABLE)
    for start in range(len(value)):
        for end in range(
            start + MIN_WORD_LENGTH, min(start + MAX_WORD_LENGTH, len(value)) + 1
        ):
            if rank := word_ranks.get(word := normalised[start:end]):
                token = value[start:end]
                is_upper = token.isupper()
                n_changes = (
                    sum(map(str.__ne__, token.lower() if is_upper else token, word))
                    + is_upper
                )
                yield Segment("word", start, end, math.log10(rank * 2**n_changes))


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks, scored by starting key, length and number of direction changes."""
    for start in range(len(value)):
        turns, direction = 0, None
        for end in range(start + 2, min(start + _MAX_WALK_LENGTH, len(value)) + 1):
            prev_pos = _KEY_POSITIONS.get(value[end - 2])
            curr_pos = _KEY_POSITIONS.get(value[end - 1])
            if (
                prev_pos is None
                or curr_pos is None
                or curr_pos - prev_pos not in _KEY_DIRECTIONS
            ):
                break
            turns += curr_pos - prev_pos != direction
            direction = curr_pos - prev_pos
            if end - start >= 3:
                guesses = (
                    len(_KEY_POSITIONS) * (end - start) * len(_KEY_DIRECTIONS) ** turns
                )
                yield Segment("walk", start, end, math.log10(guesses))
