r"""Vectorized pre-tokenization for byte-level BPE, using array operations instead of a regular expression.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.

Each character is assigned a class, and each class defines a transition function of a finite automaton.
Function composition is associative, so the states of a whole batch are computed with a Hillis-Steele
prefix scan. A character's class and the preceding state then determine whether it starts a piece.
"""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from surgecast.llm.ragged import Ragged

# Character classes. The last four need lookahead: whitespace before non-whitespace, or an apostrophe starting a contraction.
OTHER, LETTER, NUMBER, WHITE, LAST_WHITE, LAST_SPACE, QUOTE_AND_ONE, QUOTE_AND_TWO = (
    _CLASSES
) = range(8)
# Automaton states, which track the characters that can still extend the current piece.
CLOSED, IN_OTHERS, IN_LETTERS, IN_NUMBERS, IN_WHITE, AFTER_SPACE, OWES_ONE, OWES_TWO = (
    _STATES
) = range(8)

_SHORT_CONTRACTIONS = ("s", "t", "m", "d")
_LONG_CONTRACTIONS = ("re", "ve", "ll")
# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_SURROGATES = range(0xD800, 0xE000)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character of the given class, and whether that character starts a piece."""
    if char_class == LETTER and state in (OWES_ONE, OWES_TWO):
        return (CLOSED if state == OWES_ONE else OWES_ONE), False
    if char_class in (QUOTE_AND_ONE, QUOTE_AND_TWO) and state not in (
        IN_OTHERS,
        AFTER_SPACE,
    ):
        return (OWES_ONE if char_class == QUOTE_AND_ONE else OWES_TWO), True
    if char_class in (LAST_WHITE, LAST_SPACE):
        return (AFTER_SPACE if char_class == LAST_SPACE else CLOSED), True
    if char_class == WHITE:
        return IN_WHITE, state != IN_WHITE
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(char_class, IN_OTHERS)
    return next_state, state not in (next_state, AFTER_SPACE)


class _Automaton(NamedTuple):
    """Lookup tables for all compositions of the transition functions.

    Function ``n < len(_STATES)`` is the constant function that maps every state to state ``n``.
    """

    of_class: np.ndarray
    compose: np.ndarray
    starts_piece: np.ndarray


@cache
def _build_automaton() -> _Automaton:
    transitions = [
        tuple(_transition(state, char_class)[0] for state in _STATES)
        for char_class in _CLASSES
    ]
    functions = list(
        dict.fromkeys([*((state,) * len(_STATES) for state in _STATES), *transitions])
    )

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    while unseen := sorted(
        {
            compose(function, transition)
            for function in functions
            for transition in transitions
        }
        - set(functions)
    ):
        functions += unseen
    return _Automaton(
        np.array([functions.index(transition) for transition in transitions], np.uint8),
        np.array(
            [
                [functions.index(compose(first, second)) for second in functions]
                for first in functions
            ],
            np.uint8,
        ),
        np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CLASSES]
                for state in _STATES
            ]
        ),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    chars = pa.array(code_points.view("<U1"))
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    table[code_points[np.asarray(pc.utf8_is_alpha(chars))]] = LETTER
    table[code_points[np.asarray(pc.utf8_is_numeric(chars))]] = NUMBER
    table[_WHITE_SPACE] = WHITE
    return table


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``table[rows, columns]`` using flat indices, which is several times faster."""
    return table.take(rows.astype(np.uint16) * np.uint16(table.shape[1]) + columns)


def _classify_code_points(
    code_points: np.ndarray, in_same_text: np.ndarray
) -> np.ndarray:
    """Return the character class of each code point.

    ``in_same_text[i]`` is true if character ``i`` exists and belongs to the same text as the previous one.
    """
    classes = _build_char_class_table().take(code_points)
    is_whitespace = classes == WHITE
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & in_same_text[1 : len(code_points)]
    )
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), LAST_SPACE, LAST_WHITE
    )
    quotes = np.flatnonzero(code_points == ord("'"))
    first, second = (
        code_points.take(quotes + offset, mode="clip") * in_same_text[quotes + offset]
        for offset in (1, 2)
    )
    for suffix in _SHORT_CONTRACTIONS:
        classes[quotes[first == ord(suffix)]] = QUOTE_AND_ONE
    for suffix in _LONG_CONTRACTIONS:
        classes[quotes[(first == ord(suffix[0])) & (second == ord(suffix[1]))]] = (
            QUOTE_AND_TWO
        )
    return classes


def _prefix_scan_states(classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the state after each character, composing transitions at doubling strides until all are constant."""
    automaton = _build_automaton()
    functions = automaton.of_class.take(classes)
    functions[text_starts] = automaton.compose[CLOSED, functions[text_starts]]
    stride = 1
    while functions.max(initial=0) >= len(_STATES):
        functions[stride:] = _look_up(
            automaton.compose, functions[:-stride], functions[stride:]
        )
        stride *= 2
    return functions


def piece_starts(texts: Ragged) -> np.ndarray:
    """Return the starting byte offset of each piece in the UTF-8 texts. Pieces never cross text boundaries."""
    code_points = np.frombuffer(
        str(texts.values.data, "utf-8").encode("utf-32-le"), "<u4"
    )
    byte_offsets = np.flatnonzero((texts.values & 0xC0) != 0x80)
    text_starts = np.searchsorted(byte_offsets, texts.offsets[:-1][texts.lengths > 0])
    in_same_text = np.concatenate([np.ones(len(code_points), bool), [False, False]])
    in_same_text[text_starts] = False
    classes = _classify_code_points(code_points, in_same_text)
    prev_states = np.roll(_prefix_scan_states(classes, text_starts), 1)
    prev_states[text_starts] = CLOSED
    return byte_offsets[
        np.flatnonzero(_look_up(_build_automaton().starts_piece, prev_states, classes))
    ]
