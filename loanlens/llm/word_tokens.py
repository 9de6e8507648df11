"""Tokenize batches of texts into lowercase words and single symbols for the n-gram models."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from loanlens.llm.arrays import to_binary_array, lengths_to_offsets

_MARK, _LETTER, _SPACE = range(3)
# As signed integers, all UTF-8 continuation bytes are below this value.
_MIN_UTF8_LEAD_BYTE = -64


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of UTF-8 tokens and the token count of each text.

    A token is a run of letters, combining marks and digits, or any other single character except ASCII whitespace.
    ``texts`` must be a binary array with no nulls. Invalid UTF-8 bytes become the replacement character.
    """
    lowered = [
        text.decode(errors="replace").lower() + " " for text in texts.to_pylist()
    ]
    joined = "".join(lowered)
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    char_classes = _character_kinds(
        int(code_points.max(initial=0xFF)).bit_length()
    ).take(code_points)
    is_letter = char_classes == _LETTER
    starts = np.flatnonzero(~(is_letter & np.roll(is_letter, 1)))

    utf8 = np.frombuffer(joined.encode(), np.int8)
    runs = to_binary_array(
        utf8, np.append(np.flatnonzero(utf8 >= _MIN_UTF8_LEAD_BYTE)[starts], len(utf8))
    )
    is_token = char_classes[starts] != _SPACE
    return runs.filter(is_token), np.diff(
        np.searchsorted(starts[is_token], lengths_to_offsets([*map(len, lowered)]))
    )


@cache
def _character_kinds(bits: int) -> np.ndarray:
    """Build a character class table for code points of up to ``bits`` bits; most texts use only a small range."""
    chars = map(chr, range(min(2**bits, sys.maxunicode + 1)))
    char_classes = np.fromiter(
        (_LETTER if unicodedata.category(ch)[0] in "LMN" else _MARK for ch in chars),
        np.int8,
    )
    char_classes[list(b" \t\n\v\f\r")] = _SPACE
    return char_classes
