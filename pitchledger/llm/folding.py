"""Normalize text to a sequence of words that compares equal regardless of case or Unicode form."""

import sys
import unicodedata

import numpy as np

from pitchledger.llm.arrays import SPACE

# Unicode blocks for scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana,
# and the Han ideographs.
_UNSPACED_SCRIPT_RANGES = (
    range(0x0E00, 0x0F00),
    range(0x1000, 0x10A0),
    range(0x1780, 0x1800),
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0x20000, 0x40000),
)
_VARIATION_SELECTORS = (*range(0xFE00, 0xFE10), *range(0xE0100, 0xE01F0))
# Unicode has no combining marks or format characters outside these ranges.
_PLANES_WITH_MARKS = (range(0x20000), range(0xE0000, 0xE1000))

# Bit flags stored above the code point bits, for characters that need more than a table lookup.
_ALONE, _MARK, _INVISIBLE = (np.uint32(1 << bit) for bit in (24, 25, 26))


class TextNormalizer:
    """Normalizes text to words made of case-folded letters in any script and, optionally, digits.

    Accents and vowel signs stay attached to their base character, whether precomposed or combining.
    Invisible characters, such as soft hyphens, are removed. In scripts written without spaces, each
    character is treated as a word.
    """

    def __init__(self, keep_digits: bool) -> None:
        self._table = _character_table(keep_digits)

    def __call__(self, text: bytes) -> np.ndarray:
        """Return the normalized code points, with one space before, between and after the words."""
        normalized = unicodedata.normalize(
            "NFC", text.decode(errors="replace").casefold()
        )
        code_points = self._table.take(
            np.frombuffer(f" {normalized} ".encode("utf-32-le"), np.uint32)
        )
        if code_points.max() >= _ALONE:
            code_points = _decode_flagged_code_points(code_points)
        is_word_char = code_points != SPACE
        return code_points[is_word_char | np.concatenate([[True], is_word_char[:-1]])]


def _character_table(keep_digits: bool) -> np.ndarray:
    """Build a table mapping each code point to its flagged value, or to a space for separators."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_word_char = (np.strings.isalnum if keep_digits else np.strings.isalpha)(
        code_points.view("U1")
    )
    table = np.where(is_word_char, code_points, np.uint32(SPACE))
    for block in _UNSPACED_SCRIPT_RANGES:
        table[block.start : block.stop] |= (
            is_word_char[block.start : block.stop] * _ALONE
        )
    for plane in _PLANES_WITH_MARKS:
        for code_point, category in zip(
            plane, map(unicodedata.category, map(chr, plane))
        ):
            if category == "Cf":
                table[code_point] = _INVISIBLE
            elif category[0] == "M":
                table[code_point] = code_point | _MARK
    table.put(_VARIATION_SELECTORS, _INVISIBLE)
    return table


def _decode_flagged_code_points(code_points: np.ndarray) -> np.ndarray:
    code_points = code_points[code_points != _INVISIBLE]
    is_mark = code_points & _MARK > 0
    base_chars = code_points[
        np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(code_points))))
    ]
    is_unspaced = base_chars & _ALONE > 0
    needs_space = ~is_mark & (is_unspaced | np.roll(is_unspaced, 1))
    unflagged = np.where(base_chars == SPACE, base_chars, code_points % _ALONE)
    return np.insert(unflagged, np.flatnonzero(needs_space), SPACE)
