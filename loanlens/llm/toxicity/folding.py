"""Normalize common text obfuscations: mixed case, styled and invisible characters, homoglyphs and leetspeak."""

import re
import unicodedata

# Lowercase Cyrillic and Greek letters whose lowercase or uppercase form resembles a Latin letter.
_HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}

# Uppercase Greek letters that resemble a different Latin letter than their lowercase forms do.
_CAPITAL_HOMOGLYPHS = {"Η": "h", "Ν": "n", "Υ": "y"}

# The soft hyphen, the zero-width characters, the direction marks and the byte order mark.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"

# Leetspeak characters and the letters they replace. The strokes "1" and "|" can mean either "i" or "l".
_STAND_INS = b"0345789@$!"
_LETTERS = b"oeastbgasi"
_STROKES = b"1|"

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_FOLDING_MAP = _HOMOGLYPH_TO_LATIN | {
    glyph.upper(): letter
    for glyph, letter in _HOMOGLYPH_TO_LATIN.items()
    if not glyph.upper().isascii()
}
_FOLDING_MAP |= _CAPITAL_HOMOGLYPHS | dict.fromkeys(_INVISIBLE, "")
_FOLDING_TABLE = str.maketrans(_FOLDING_MAP)
_OBFUSCATED_CHAR_PATTERN = re.compile(f"[{''.join(_FOLDING_MAP)}]")
_LEETSPEAK_TABLES = [
    bytes.maketrans(_STAND_INS + _STROKES, _LETTERS + letter * len(_STROKES))
    for letter in (b"i", b"l")
]

# A run of alphanumeric characters, as defined by ``str.isalnum``.
WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """Apply NFKC, map homoglyphs to Latin letters, remove invisible characters, casefold and collapse whitespace."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
        if _OBFUSCATED_CHAR_PATTERN.search(text):
            text = text.translate(_FOLDING_TABLE)
    return " ".join(text.casefold().split())


def decode_leetspeak(folded: str) -> list[str]:
    """Decode leetspeak, preserving character offsets. Return two variants if the text has "1" or "|", otherwise one."""
    encoded = folded.encode()
    tables = (
        _LEETSPEAK_TABLES
        if any(stroke in encoded for stroke in _STROKES)
        else _LEETSPEAK_TABLES[:1]
    )
    return [encoded.translate(table).decode() for table in tables]
