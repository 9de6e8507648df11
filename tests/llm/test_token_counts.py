import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from loanlens.llm.jobs import document_token_counts
from loanlens.llm.token_counts import PieceCounter, UnigramVocabulary, with_token_counts
from loanlens.sources.inputs import read_table
from tests.llm.corpus import (
    ODD_DOCUMENTS,
    SCHEMA,
    generate_text,
    vocabulary_file,
    with_extra_columns,
)
from tests.support import assert_rows, sample_dir

MODEL_FILE = vocabulary_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(MODEL_FILE)


def make_reference_token_counter(vocabulary):
    """Return a function that counts tokens using the ``tokenizers`` library's Unigram model."""
    min_score = min(vocabulary.scores.values())
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    model = Unigram(
        [*((piece, min_score) for piece in reserved), *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )
    return lambda text: len(model.tokenize(vocabulary.normalize(text or "")))


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.booleans(),
    st.text("abé▁漢"),
)
def test_counts_match_tokenizers_for_ties_and_unknown_characters(
    scores, byte_fallback, text
):
    vocabulary = UnigramVocabulary(scores, byte_fallback=byte_fallback)
    assert PieceCounter(vocabulary).count(text) == make_reference_token_counter(
        vocabulary
    )(text)


def test_counts_match_sentencepiece_for_unigram_model_file(tmp_path):
    # Build a synthetic model. An appended protobuf field overrides the model type to unigram, and whitespace
    # scores are reduced in magnitude to limit rounding error in SentencePiece's single-precision sums.
    patched_bytes = (
        Path(MODEL_FILE)
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
    )
    (path := tmp_path / "unigram.model").write_bytes(
        patched_bytes + b"\x12\x02\x18\x01"
    )
    model = SentencePieceProcessor(model_file=str(path))
    counter = PieceCounter(UnigramVocabulary.from_sentencepiece(str(path)))
    texts = [f"{generate_text(seed, 40)}é😀  \n 𝔘" for seed in range(200)]
    assert [counter.count(text) for text in texts] == [
        len(model.encode(text)) for text in texts
    ]


def test_with_token_counts_handles_edge_cases_and_preserves_columns(table, vocabulary):
    count_tokens = make_reference_token_counter(vocabulary)
    result = with_token_counts(
        with_extra_columns(table(ODD_DOCUMENTS, SCHEMA), "other n_tokens"), vocabulary
    )
    assert_rows(
        result, [(*row, "extra", count_tokens(row[1])) for row in ODD_DOCUMENTS]
    )
    assert with_token_counts(table([], SCHEMA), vocabulary).collect() == []


def test_sample_corpus_counts_match_tokenizers(spark, vocabulary):
    count_tokens = make_reference_token_counter(vocabulary)
    data_dir = sample_dir("sf0.01")
    expected = [
        (row.doc_id, count_tokens(row.text))
        for row in read_table(spark, data_dir, "documents").collect()
    ]
    assert_rows(document_token_counts(spark, data_dir), expected)
