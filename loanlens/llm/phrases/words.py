"""Tokenize a batch of texts into one flat word sequence, and fingerprint and decode its phrases."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from loanlens.llm.arrays import to_binary_array, lengths_to_offsets, row_lengths

_SPACE, _BREAK = b" \n"
# Segment delimiters: phrases never span these characters.
_PIECE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + _PIECE_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + b"\n" * len(_PIECE_DELIMITERS),
)
# Fibonacci hashing constant (the odd integer nearest 2^64 / golden ratio), which distributes products evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Occurrences(NamedTuple):
    """Occurrences of phrases of one length. ``places`` holds their starting word positions in ascending order."""

    length: int
    places: np.ndarray
    fingerprints: np.ndarray

    def where(self, indexer: np.ndarray) -> "Occurrences":
        return Occurrences(
            self.length, self.places[indexer], self.fingerprints[indexer]
        )


class Words:
    """The tokens of rows with binary ``text`` and ``group`` columns. Phrase fingerprints are specific to each group."""

    def __init__(self, rows: pa.RecordBatch | pa.Table) -> None:
        data = np.frombuffer(
            b"\n".join([*rows["text"].to_pylist(), b""]).translate(
                _NORMALIZATION_TABLE
            ),
            np.uint8,
        )
        is_break = data == _BREAK
        in_word = ~is_break & (data != _SPACE)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        encoded = to_binary_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy()

        self._opens_piece = np.zeros(len(starts) + 1, bool)
        self._opens_piece[np.searchsorted(starts, np.flatnonzero(is_break))] = True
        row_group_codes, groups = pd.factorize(
            rows["group"].to_numpy(zero_copy_only=False)
        )
        n_words = np.diff(
            np.searchsorted(starts, lengths_to_offsets(row_lengths(rows["text"]) + 1))
        )
        self._groups = pa.array(groups, pa.binary())
        self._group_codes = np.repeat(row_group_codes, n_words)
        self._hashes = _hash_texts(self._vocabulary)[self._codes]

    def __len__(self) -> int:
        return len(self._codes)

    def singles(self) -> Occurrences:
        """Return all unigram occurrences."""
        fingerprints = _extend_fingerprints(
            _hash_texts(self._groups)[self._group_codes], self._hashes
        )
        return Occurrences(1, np.arange(len(self)), fingerprints)

    def joined(self, ngrams: Occurrences) -> tuple[Occurrences, np.ndarray]:
        """Return the (n+1)-grams whose prefix and suffix are both in ``ngrams``, and the index of each prefix."""
        positions, length = ngrams.places, ngrams.length
        prefix_indices = np.flatnonzero(
            (np.diff(positions) == 1) & ~self._opens_piece[positions[1:]]
        )
        fingerprints = _extend_fingerprints(
            ngrams.fingerprints[prefix_indices],
            self._hashes[positions[prefix_indices] + length],
        )
        return (
            Occurrences(length + 1, positions[prefix_indices], fingerprints),
            prefix_indices,
        )

    def spelled(self, levels: Sequence[Occurrences]) -> Iterator[pa.RecordBatch]:
        """Yield the exact ``count`` per ``group`` and decoded ``phrase``. The empty phrase holds the total word count.

        ``levels`` must have phrase lengths 1, 2 and so on, and each phrase's prefix must be in the previous level.
        """
        yield self._counted(
            self._groups, pa.repeat(b"", len(self._groups)), self._group_codes
        )
        prefix_codes = self._group_codes.copy()
        for length, positions, _ in levels:
            codes, uniques = pd.factorize(
                prefix_codes[positions] * len(self._vocabulary)
                + self._codes[positions + length - 1]
            )
            prefix_codes[positions] = codes
            sample_positions = np.empty(len(uniques), np.int64)
            sample_positions[codes] = positions
            words = (
                self._vocabulary.take(self._codes[sample_positions + offset])
                for offset in range(length)
            )
            phrases = pc.binary_join_element_wise(*words, b" ")
            yield self._counted(
                self._groups.take(self._group_codes[sample_positions]), phrases, codes
            )

    @staticmethod
    def _counted(
        groups: pa.Array, phrases: pa.Array, codes: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "group": groups,
                "phrase": phrases,
                "count": np.bincount(codes, minlength=len(groups)),
            }
        )


def _hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, texts.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(texts),
    )


def _extend_fingerprints(
    fingerprints: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    mixed = (fingerprints ^ (fingerprints >> np.uint64(29))) * _HASH_MULTIPLIER
    return mixed + word_hashes
