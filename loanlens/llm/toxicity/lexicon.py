"""Score texts against a weighted lexicon using a single Aho-Corasick automaton."""

import math
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.texts import text_or_empty
from loanlens.llm.toxicity.folding import fold, decode_leetspeak

# Every task builds the automaton, so the lexicon's size is checked before it is broadcast.
MAX_LEXICON_CHARACTERS = 8 * 2**20

# Length normalization has little effect on texts shorter than about this many words.
_SHORT_TEXT_WORDS = 100

_MATCH_STATS_TYPE = pa.struct(
    {"weight": pa.float64(), "n_matches": pa.int64(), "n_words": pa.int64()}
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted toxic terms, their exceptions and the score calibration.

    Attributes:
        weights: Positive weight of each word or phrase. Terms are folded in the same way as texts.
        exceptions: Benign phrases. Term matches contained in one of them are ignored.
        intercept: Log odds that a text with no matches is toxic.
        slope: Coefficient of ``log1p(density)`` in the log odds.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    intercept: float = -4.0
    slope: float = 3.0

    def __post_init__(self) -> None:
        if sum(map(len, [*self.weights, *self.exceptions])) > MAX_LEXICON_CHARACTERS:
            raise ValueError(
                f"A lexicon may have at most {MAX_LEXICON_CHARACTERS} characters"
            )
        if not all(0 < weight < math.inf for weight in self.weights.values()):
            raise ValueError("Weights must be positive and finite")


class Match(NamedTuple):
    """A matched term and its span in the folded text."""

    start: int
    end: int
    term: str


class Matcher:
    """Finds terms and exceptions in a single pass over each leetspeak-decoded variant of a text."""

    def __init__(
        self, terms: Collection[str], exceptions: Collection[str] = ()
    ) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase, term in [
            *((term, term) for term in sorted(terms)),
            *((phrase, None) for phrase in exceptions),
        ]:
            if pattern := decode_leetspeak(fold(phrase))[0]:
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def matches(self, folded: str) -> list[Match]:
        """Return whole-word matches that have at least one letter before decoding and are not inside an exception."""
        if not len(self._automaton):
            return []
        spans = {}
        for variant in decode_leetspeak(folded):
            for last_index, (length, term) in self._automaton.iter(variant):
                start = last_index + 1 - length
                end = last_index + 1
                is_whole_word = not (
                    folded[start - 1 : start].isalnum()
                    or folded[end : end + 1].isalnum()
                )
                if is_whole_word and any(map(str.isalpha, folded[start:end])):
                    spans.setdefault((start, -end), term)
        term_matches, exception_end = [], 0
        for (start, negated_end), term in sorted(spans.items()):
            if term is None:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                term_matches.append(Match(start, -negated_end, term))
        return term_matches


def fold_texts(texts: pa.Array) -> Iterator[str]:
    """Decode and fold each binary text. Invalid UTF-8 bytes become the replacement character."""
    return (fold(text.as_py().decode(errors="replace")) for text in texts)


def with_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add or replace ``n_matches``, ``density`` and ``score`` (0 to 1) for each row's ``text``, with no shuffle.

    Density is the total match weight divided by ``sqrt(1 + n_words / 100)``. This dampens incidental matches in long
    texts without diluting real abuse. Overlapping terms all count.

    Null or empty text has no matches and gets the lowest score. Scores depend only on the text, so duplicate rows
    score the same. Other columns pass through, and empty input returns no rows. Each text needs about 20 times its
    size in memory.
    """
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(
        (dict(lexicon.weights), list(lexicon.exceptions))
    )

    @F.arrow_udf("weight double, n_matches long, n_words long")
    def match_lexicon(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, exceptions = broadcast_lexicon.value
        matcher = Matcher(weights, exceptions)

        def compute_match_stats(text: str) -> tuple[float, int, int]:
            matches = matcher.matches(text)
            return (
                math.fsum(weights[match.term] for match in matches),
                len(matches),
                text.count(" ") + bool(text),
            )

        for texts in batches:
            yield pa.array(
                map(compute_match_stats, fold_texts(texts)), _MATCH_STATS_TYPE
            )

    stats = F.col("score")
    density = stats["weight"] / F.sqrt(1 + stats["n_words"] / _SHORT_TEXT_WORDS)
    score_columns = {
        "n_matches": stats["n_matches"],
        "density": density,
        "score": _probability(density, lexicon),
    }
    return documents.withColumn(
        "score", match_lexicon(text_or_empty().cast("binary"))
    ).withColumns(score_columns)


def _probability(density: Column, lexicon: Lexicon) -> Column:
    return 1 / (1 + F.exp(-lexicon.intercept - lexicon.slope * F.log1p(density)))
