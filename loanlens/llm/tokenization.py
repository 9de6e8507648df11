"""Encode documents as token ids using a ``tokenizers`` vocabulary file."""

from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanlens.llm.arrays import lengths_to_offsets, row_lengths

_IDS = pa.list_(pa.uint32())
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 64
_WORDS_PER_CHUNK = 256 * _WORDS_PER_CALL


@dataclass(frozen=True)
class Tokenization:
    """Tokenizer settings. Each document is encoded without special tokens, then ``end_id`` is appended.

    Set ``by_word`` for a tokenizer that drops whitespace and encodes each word independently. The ids are the same,
    but repeated words are encoded only once.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "Tokenization":
        """Load a tokenizer's JSON file, which only needs to exist on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


class Encoder:
    """A per-task tokenizer with a bounded cache of token ids by word."""

    def __init__(self, tokenization: Tokenization) -> None:
        self._settings = tokenization
        self._tokenizer = Tokenizer.from_str(tokenization.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count of each document."""
        ids, offsets = (
            self._by_word(texts) if self._settings.by_word else self._by_text(texts)
        )
        return np.insert(ids, offsets[1:], self._settings.end_id), np.diff(offsets) + 1

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.array(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            _IDS,
        )
        return ids.flatten().to_numpy(), lengths_to_offsets(row_lengths(ids))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(row_lengths(ids))[
                lengths_to_offsets(row_lengths(words))
            ],
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up or encode each word's token ids. The cache never evicts, since frequent words appear early."""
        indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        uncached = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached))
        chunks = (
            uncached.slice(start, _WORDS_PER_CHUNK)
            for start in range(0, len(uncached), _WORDS_PER_CHUNK)
        )
        word_ids = pa.concat_arrays([self._word_ids, *map(self._encode_words, chunks)])
        self._words = pa.concat_arrays([self._words, uncached])[:_WORD_CACHE_SIZE]
        self._word_ids = word_ids[:_WORD_CACHE_SIZE]
        return word_ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches to reduce call overhead, then split the ids per word by character offset."""
        word_list = words.to_pylist()
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids, token_starts = [], []
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch_text = " ".join(word_list[start : start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(batch_text, add_special_tokens=False)
            ids += encoding.ids
            token_starts.append(
                np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
                + word_starts[start]
            )
        offsets = np.searchsorted(np.concatenate(token_starts), word_starts - 1)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(ids, pa.uint32())
        )
