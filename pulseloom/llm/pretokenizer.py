r"""Vectorized, regex-free pre-tokenization for byte-level BPE.

Texts are split into the pieces matched by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to one symbol, which also encodes the pattern's lookahead. Each symbol defines
a transition function of a small finite-state machine. Function composition is associative, so a
prefix scan computes the state at every position in a logarithmic number of array operations.
"""

from collections.abc import Sequence
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa

from pulseloom.llm import arrays

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _Symbol(IntEnum):
    LETTER = 0
    DIGIT = 1
    OTHER = 2
    WHITE_SPACE = 3
    BLANK_BEFORE_TEXT = 4
    ALONE = (
        5  # other whitespace directly before text, or the boundary between two texts
    )
    SHORT_APOSTROPHE = 6
    LONG_APOSTROPHE = 7


class _State(IntEnum):
    BETWEEN_PIECES = 0
    IN_LETTERS = 1
    IN_DIGITS = 2
    IN_OTHERS = 3
    IN_WHITE_SPACE = 4
    AFTER_BLANK = 5
    ONE_LETTER_DUE = 6
    TWO_LETTERS_DUE = 7


def split_pieces(texts: Sequence[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the UTF-8 pieces of all texts and each text's offsets into those pieces.

    Each text is terminated by one extra piece, a newline that is not part of the text.
    """
    characters = arrays.code_points(texts)
    symbols = _classify_characters(characters)
    composition_table, state_after, starts_piece = _build_transition_tables()
    states = np.full(len(symbols), _State.BETWEEN_PIECES, np.uint8)
    states[1:] = state_after.take(_prefix_scan(symbols[:-1], composition_table))
    starts = np.flatnonzero(starts_piece.take(states * len(_Symbol) + symbols))
    sizes = np.add.reduceat(
        arrays.utf8_lengths(characters.values), starts, dtype=np.int64
    )
    pieces = arrays.byte_slices(
        "\n".join([*texts, ""]).encode(), arrays.lengths_to_offsets(sizes)
    )
    return pieces, np.searchsorted(starts, characters.bounds)


def _classify_characters(characters: arrays.RaggedArray) -> np.ndarray:
    code_points = characters.values
    symbols = _base_symbol_table().take(code_points)

    is_whitespace = symbols == _Symbol.WHITE_SPACE
    before_text = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    is_space = code_points[before_text] == ord(" ")
    symbols[before_text] = np.where(is_space, _Symbol.BLANK_BEFORE_TEXT, _Symbol.ALONE)
    symbols[characters.bounds[1:] - 1] = _Symbol.ALONE

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        symbols[matches] = (
            _Symbol.SHORT_APOSTROPHE if len(suffix) == 1 else _Symbol.LONG_APOSTROPHE
        )
    return symbols


@cache
def _base_symbol_table() -> np.ndarray:
    """Build the lookup table from code point to symbol, ignoring lookahead."""
    symbol_by_class = np.full(arrays.OTHER + 1, _Symbol.OTHER, np.uint8)
    symbol_by_class[[arrays.LOWER, arrays.UPPER]] = _Symbol.LETTER
    symbol_by_class[arrays.DIGIT] = _Symbol.DIGIT
    symbol_by_class[arrays.SPACE] = _Symbol.WHITE_SPACE
    return symbol_by_class[arrays.unicode_classes()]


def _transition(state: _State, symbol: _Symbol) -> tuple[_State, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    match state, symbol:
        case _State.TWO_LETTERS_DUE, _Symbol.LETTER:
            return _State.ONE_LETTER_DUE, False
        case _State.ONE_LETTER_DUE, _Symbol.LETTER:
            return _State.BETWEEN_PIECES, False
        case _, _Symbol.LETTER:
            return _State.IN_LETTERS, state not in (
                _State.IN_LETTERS,
                _State.AFTER_BLANK,
            )
        case _, _Symbol.DIGIT:
            return _State.IN_DIGITS, state not in (_State.IN_DIGITS, _State.AFTER_BLANK)
        case _, _Symbol.WHITE_SPACE:
            return _State.IN_WHITE_SPACE, state != _State.IN_WHITE_SPACE
        case _, _Symbol.BLANK_BEFORE_TEXT:
            return _State.AFTER_BLANK, True
        case _, _Symbol.ALONE:
            return _State.BETWEEN_PIECES, True
        case _State.IN_OTHERS | _State.AFTER_BLANK, _:
            return _State.IN_OTHERS, False
        case _, _Symbol.SHORT_APOSTROPHE:
            return _State.ONE_LETTER_DUE, True
        case _, _Symbol.LONG_APOSTROPHE:
            return _State.TWO_LETTERS_DUE, True
    return _State.IN_OTHERS, True


@cache
def _build_transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate all compositions of the transition functions, single-symbol functions first.

    Returns:
        The id of "f, then g" for each pair of functions; the state each function reaches from
        the initial state; and, for each state and symbol, whether a new piece starts.
    """
    transitions = np.array(
        [[_transition(state, symbol) for symbol in _Symbol] for state in _State]
    )
    symbol_functions = [tuple(column) for column in transitions[:, :, 0].T.tolist()]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(symbol_functions)
    for function in functions:
        functions += sorted(
            {compose(function, step) for step in symbol_functions}.difference(functions)
        )
    function_ids = {function: index for index, function in enumerate(functions)}
    composition_table = [
        [function_ids[compose(first, second)] for second in functions]
        for first in functions
    ]
    state_after = [function[_State.BETWEEN_PIECES] for function in functions]
    return (
        np.array(composition_table, np.uint8),
        np.array(state_after, np.uint8),
        transitions[:, :, 1] == 1,
    )


def _prefix_scan(functions: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compose every prefix by recursively scanning adjacent pairs, then filling in even indices."""
    if len(functions) < 2:
        return functions

    def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return composition_table.take(
            first[: len(second)] * np.intp(len(composition_table)) + second
        )

    prefixes = functions.copy()
    prefixes[1::2] = _prefix_scan(
        compose(functions[::2], functions[1::2]), composition_table
    )
    prefixes[2::2] = compose(prefixes[1::2], functions[2::2])
    return prefixes
