"""Count the unigram tokens in each document without materializing them.

An Aho-Corasick automaton finds every vocabulary match in one pass. The Viterbi recursion over those matches tracks
only the best score and token count per position, so it needs no lattice or backtracking.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loanlens.llm.texts import text_or_empty

# Unigram tokenizers score an unknown character this far below their lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 64
# Normalized text represents a space as U+2581.
_SPACED_WORD = re.compile("▁*[^▁]+|▁+")
_WORD_END = re.compile("[^▁]▁")


@dataclass(frozen=True)
class UnigramVocabulary:
    """A unigram model's piece ``scores`` and the ``normalize`` function applied before tokenization.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Otherwise, consecutive unknown
    characters merge into one token.
    """

    scores: Mapping[str, float]
    normalize: Callable[[str], str] = str
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load a SentencePiece model file as a unigram vocabulary, regardless of its declared model type."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        skip_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in skip_checks)
        }
        return cls(scores, model.normalize, any(map(model.is_byte, ids)))


class PieceCounter:
    """Counts the tokens in the highest-scoring segmentation, summing scores in double precision.

    Tie-breaking matches the tokenizers: among pieces ending at the same position, the longest is tried first and an
    unknown character last. A later candidate wins only with a strictly higher score.
    """

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._vocabulary = vocabulary
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1, False))
        self._automaton.make_automaton()
        self._characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        # If no token can span a word boundary, every segmentation splits there and words can be counted independently.
        self._words_are_independent = "▁" in self._characters and not any(
            map(_WORD_END.search, vocabulary.scores)
        )
        self._remembered: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        normalized = self._vocabulary.normalize(text)
        if not self._words_are_independent:
            return self._viterbi(normalized)
        get_cached_count = self._remembered.get
        return sum(
            [
                get_cached_count(word) or self._count_new_word(word)
                for word in _SPACED_WORD.findall(normalized)
            ]
        )

    def _count_new_word(self, word: str) -> int:
        """Count the tokens in an uncached word. The cache never evicts, since frequent words tend to appear early."""
        count = self._viterbi(word)
        if (
            len(word) <= _MAX_CACHED_WORD_LENGTH
            and len(self._remembered) < _WORD_CACHE_SIZE
        ):
            self._remembered[word] = count
        return count

    def _viterbi(self, text: str) -> int:
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            matches = sorted(
                [*matches, *self._unknown_matches(text)], key=itemgetter(0)
            )
        best = [(0.0, 0, False)] + [(-math.inf, 0, False)] * len(text)
        for end, (length, score, n_tokens, merges) in matches:
            prev_score, count, prev_merges = best[end + 1 - length]
            if prev_score + score > best[end + 1][0]:
                best[end + 1] = (
                    prev_score + score,
                    count if merges and prev_merges else count + n_tokens,
                    merges,
                )
        return best[-1][1]

    def _unknown_matches(
        self, text: str
    ) -> Iterator[tuple[int, tuple[int, float, int, bool]]]:
        byte_fallback = self._vocabulary.byte_fallback
        for index, char in enumerate(text):
            if char not in self._characters:
                yield index, (
                    1,
                    self._unknown_score,
                    len(char.encode()) if byte_fallback else 1,
                    not byte_fallback,
                )


def with_token_counts(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each row's ``text`` (0 if null or empty).

    All rows and other columns are preserved, with no shuffle. Empty input returns no rows.
    Texts are never split or truncated, and each needs about 20 times its size in memory.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        vars(vocabulary)
    )

    @F.arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(UnigramVocabulary(**broadcast_vocabulary.value))
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return documents.withColumn("n_tokens", count_pieces(text_or_empty()))
