"""Synthetic documents for tests."""

import os
import random

SCHEMA = "doc_id bigint, text string"
FULL_SCHEMA = f"{SCHEMA}, lang string, source string, n_chars bigint"

_COMMON_WORDS = "the of and to in is".split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate one line of synthetic text in which about a third of the words are stop words."""
    rng = random.Random(seed)
    synthetic_words = ("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))
    return " ".join(
        rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else word
        for word in synthetic_words
    )


ODD_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (903, "One"),
    (904, "Two WORDS"),
    (905, "ÉCOLE école İß 漢字 😀 e\u0301 no\u00a0break\u2028here \\ \x00 it's 12.5%"),
    (906, generate_text(906, 70_000)),
    (907, generate_text(907)),
    (907, generate_text(907)),
    (908, generate_text(908)),
    (908, generate_text(909)),
    (None, generate_text(910)),
    (-5, "x" * 3000),
]


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_extra_columns(df, names: str):
    """Add columns whose names collide with those the operator under test uses."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names.split()))
