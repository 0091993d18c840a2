r"""Pre-tokenisation for byte-level BPE, using array operations instead of a regular expression.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each code point is assigned a class, and each class is a transition function of a small finite automaton. Function
composition is associative, so a parallel prefix scan gives the state before every code point, and hence the splits.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

# The last four classes require lookahead: whitespace before a word, and apostrophes that start a contraction suffix.
LETTER, NUMBER, OTHER, BLANK, LEADING_SPACE, LONE_BLANK, SHORT_SUFFIX, LONG_SUFFIX = (
    CLASSES
) = range(8)
(
    FRESH,
    IN_LETTERS,
    IN_NUMBER,
    IN_OTHERS,
    IN_BLANKS,
    AFTER_SPACE,
    ONE_TO_GO,
    TWO_TO_GO,
) = STATES = range(8)

_RUN_STATE_BY_CLASS = {
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBER,
    OTHER: IN_OTHERS,
    BLANK: IN_BLANKS,
}
_START_STATE_BY_CLASS = _RUN_STATE_BY_CLASS | {
    LEADING_SPACE: AFTER_SPACE,
    LONE_BLANK: FRESH,
    SHORT_SUFFIX: ONE_TO_GO,
    LONG_SUFFIX: TWO_TO_GO,
}
_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
_RESTART = len(CLASSES)


def _transition(state: int, class_id: int) -> tuple[int, bool]:
    """Return the next state and whether the code point starts a new piece."""
    if state in (ONE_TO_GO, TWO_TO_GO):
        return (FRESH if state == ONE_TO_GO else ONE_TO_GO), False
    run_state = (
        IN_OTHERS
        if class_id in (SHORT_SUFFIX, LONG_SUFFIX)
        else _RUN_STATE_BY_CLASS.get(class_id)
    )
    if run_state is not None and state in (run_state, AFTER_SPACE):
        return run_state, False
    return _START_STATE_BY_CLASS[class_id], True


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate all compositions of transitions, starting with one per class and then the restart between texts.

    Return the composition table, the state each function reaches from the initial state, and the split table.
    """
    base = [
        tuple(_transition(state, class_id)[0] for state in STATES)
        for class_id in CLASSES
    ] + [(FRESH,) * len(STATES)]
    functions = list(base)
    for first in functions:
        functions += sorted(
            {tuple(second[state] for state in first) for second in base}
            - set(functions)
        )
    func_ids = {func: i for i, func in enumerate(functions)}
    compositions = [
        [func_ids[tuple(second[state] for state in first)] for second in functions]
        for first in functions
    ]
    is_split = np.array(
        [[_transition(state, class_id)[1] for class_id in CLASSES] for state in STATES]
    )
    return (
        np.array(compositions, np.int32),
        np.array([func[FRESH] for func in functions], np.uint8),
        is_split.ravel(),
    )


@cache
def _class_of_code_point() -> np.ndarray:
    """Build a lookup table from code point to class, using the running Python version's Unicode database."""
    by_category = {"L": LETTER, "N": NUMBER, "Z": BLANK}
    classes = (
        by_category.get(unicodedata.category(chr(point))[0], OTHER)
        for point in range(sys.maxunicode + 1)
    )
    table = np.fromiter(classes, np.uint8)
    table[[ord(control) for control in "\t\n\x0b\x0c\r\x85"]] = BLANK
    return table


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return the class of each code point. Lookahead never crosses a text boundary."""
    classes = _class_of_code_point().take(code_points)
    is_whitespace = classes == BLANK
    before_word = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    classes[before_word] = np.where(
        code_points[before_word] == ord(" "), LEADING_SPACE, LONE_BLANK
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = SHORT_SUFFIX if len(suffix) == 1 else LONG_SUFFIX
    return classes


def _compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    compositions = _build_automaton()[0]
    return compositions.take(first * len(compositions) + second)


def _prefix_scan(functions: np.ndarray) -> np.ndarray:
    """Compose every prefix in linear work: recursively scan adjacent pairs, then fill in the even positions."""
    if len(functions) < 2:
        return functions
    prefixes = functions.copy()
    prefixes[1::2] = _prefix_scan(_compose(functions[:-1:2], functions[1::2]))
    prefixes[2::2] = _compose(prefixes[1:-1:2], functions[2::2])
    return prefixes


def piece_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each piece in a ragged array of valid UTF-8 texts."""
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
    classes = _classify_code_points(code_points, is_text_start)
    _, end_states, is_split = _build_automaton()
    prev_states = np.full(len(code_points), FRESH, np.uint8)
    prev_states[1:] = end_states.take(
        _prefix_scan(np.where(is_text_start[1:], np.int32(_RESTART), classes))
    )[:-1]
    return char_offsets[is_split.take(prev_states * np.uint8(len(CLASSES)) + classes)]
