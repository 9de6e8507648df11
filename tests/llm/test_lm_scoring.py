import math
from collections import Counter

import pyarrow as pa
import pytest
import regex
from hypothesis import example, given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from loanlens.llm.count_exchange import MAX_FAN_OUT, choose_fan_out
from loanlens.llm.jobs import target_likeness
from loanlens.llm.lm_scoring import (
    NgramSettings,
    cross_entropy_difference,
    build_shared_vocabulary,
)
from loanlens.llm.word_tokens import split_tokens
from loanlens.sources.inputs import read_table
from tests.llm.corpus import ODD_DOCUMENTS, SCHEMA, generate_text, with_extra_columns
from tests.modeling.planted import pairwise_auc
from tests.support import assert_rows, sample_dir


def tokens(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+|[^ \t-\r]", (text or "").lower())


def brute_force_scores(documents, target, settings):
    """Compute leave-one-out scores by refitting the target and background models for each document."""
    token_counts = Counter(token for _, text in target for token in tokens(text))
    vocabulary = {
        token for token, count in token_counts.items() if count >= settings.min_count
    }

    def count_ngrams(text):
        padded = (
            ["END"] * (settings.order - 1)
            + [t if t in vocabulary else "UNKNOWN" for t in tokens(text)]
            + ["END"]
        )
        return Counter(zip(*(padded[start:] for start in range(settings.order))))

    ngrams_by_row = {row: count_ngrams(row[1]) for row in documents + target}

    def fit_model(corpus, held_out):
        counts, contexts = Counter(), Counter()
        for ngram, count in (
            item
            for row in corpus
            if row != held_out
            for item in ngrams_by_row[row].items()
        ):
            for length in range(1, settings.order + 1):
                counts[ngram[-length:]] += count
                contexts[ngram[-length:-1]] += count
        return counts, contexts

    def cross_entropy(row, counts, contexts, size):
        scale, bits = size / max(contexts[()], 1), 0
        for ngram, count in ngrams_by_row[row].items():
            p = 1 / (len(vocabulary) + 2)
            for length in range(1, settings.order + 1):
                prior = settings.prior_weight if length > 1 else len(vocabulary) + 2
                p = (scale * counts[ngram[-length:]] + prior * p) / (
                    scale * contexts[ngram[-length:-1]] + prior
                )
            bits -= count * math.log2(p)
        return bits / ngrams_by_row[row].total()

    for row in documents:
        models = [fit_model(target, row), fit_model(documents, row)]
        in_domain, background = (
            cross_entropy(row, *m, min(contexts[()] for _, contexts in models))
            for m in models
        )
        yield row[0], ngrams_by_row[
            row
        ].total(), in_domain, background, in_domain - background


@pytest.mark.parametrize(
    "settings",
    [NgramSettings(), NgramSettings(3, 1, 0.002, 2.0)],
    ids=["bigrams", "trigrams"],
)
def test_multi_block_scores_match_brute_force(table, settings):
    documents = [
        *ODD_DOCUMENTS,
        *((i, generate_text(i % 9, 30 + i)) for i in range(12)),
    ]
    target = [*documents[-6:], (77, generate_text(3)), (None, None)]
    input_df = with_extra_columns(table(documents, SCHEMA), "tokens owner block score")
    scores = cross_entropy_difference(
        input_df, table(target, SCHEMA), settings, block_bytes=50_000
    )
    assert_rows(scores, brute_force_scores(documents, target, settings))


def test_rare_word_in_large_target_scores_better_than_unseen_word(table):
    target = [*((i, "a " * 250_000) for i in range(10, 19)), (19, "rare"), (20, "rare")]
    documents = [(1, "rare"), (2, "junk"), (3, "a " * 250_000)]
    scores = cross_entropy_difference(table(documents, SCHEMA), table(target, SCHEMA))
    rare, unseen, _ = sorted(scores.collect())
    assert rare.score < unseen.score
    assert_rows(scores, brute_force_scores(documents, target, NgramSettings()))


@pytest.mark.parametrize("frequency", [1e-6, 0.01, 1.0], ids=["all", "some", "none"])
def test_scores_are_independent_of_broadcast_frequency(table, frequency):
    documents = [
        *((i, generate_text(i % 4, 30 + i)) for i in range(12)),
        (20, ""),
        (21, "junk"),
    ]
    settings = NgramSettings(broadcast_frequency=frequency)
    target = documents[:7]
    scores = cross_entropy_difference(
        table(documents, SCHEMA), table(target, SCHEMA), settings, block_bytes=50
    )
    assert_rows(scores, brute_force_scores(documents, target, settings))


@search_settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cn", "Cs"]) | st.sampled_from(" \nAb1.")
        ),
        min_size=1,
    )
)
@example([text or "" for _, text in ODD_DOCUMENTS])
def test_tokens_are_alphanumeric_runs_or_single_symbols(texts):
    actual, lengths = split_tokens(pa.array([text.encode() for text in texts]))
    assert actual.to_pylist() == [
        token.encode() for text in texts for token in tokens(text)
    ]
    assert lengths.tolist() == [len(tokens(text)) for text in texts]


def test_invalid_utf8_is_tokenized_as_replacement_character():
    # The input is intentionally invalid UTF-8.
    assert split_tokens(pa.array([b"A\xffb"]))[0].to_pylist() == [
        b"a",
        "\ufffd".encode(),
        b"b",
    ]


def test_long_tokens_get_distinct_bounded_length_vocabulary_entries(table):
    text = f"a a a {'x' * 9000} {'x' * 9001}"
    vocabulary = build_shared_vocabulary(
        table([(1, text), (2, f"{text} rare")], SCHEMA), NgramSettings()
    ).head.to_pylist()
    assert (
        vocabulary[0] == b"a"
        and len(set(vocabulary)) == 3
        and max(map(len, vocabulary)) < 100
    )


def test_empty_target_scores_zero_and_empty_input_returns_no_rows(table):
    documents_df = table([(1, "a b"), (2, "a b c")], SCHEMA)
    empty_df = table([], SCHEMA)
    assert_rows(
        cross_entropy_difference(documents_df, empty_df),
        [(1, 3, 1.0, 1.0, 0.0), (2, 4, 1.0, 1.0, 0.0)],
    )
    assert cross_entropy_difference(empty_df, documents_df).collect() == []


@pytest.mark.parametrize("order", [4, 8, 15])
def test_long_ngrams_do_not_overflow(table, order):
    documents = [
        (i, f"{generate_text(i, 5)} {generate_text(i % 5, 120)}") for i in range(12)
    ]
    settings = NgramSettings(order, 1, 0.002, 2.0)
    target = documents[:8]
    scores = cross_entropy_difference(
        table(documents, SCHEMA), table(target, SCHEMA), settings, block_bytes=3000
    )
    assert_rows(scores, brute_force_scores(documents, target, settings))


@pytest.mark.parametrize("order", [2, 8])
def test_multi_level_count_exchange_matches_brute_force(table, order):
    documents = [
        (i, f"{generate_text(i, 5)} {generate_text(i % 5, 120)}") for i in range(30)
    ]
    settings = NgramSettings(order, 1, 0.002, 2.0)
    target = documents[:8]
    scores = cross_entropy_difference(
        table(documents, SCHEMA), table(target, SCHEMA), settings, 600, max_fan_out=4
    )
    assert_rows(scores, brute_force_scores(documents, target, settings))


@pytest.mark.parametrize("n_blocks", [1, 265, 15_000, 50_000_000])
def test_fan_out_is_bounded_for_any_block_count(n_blocks):
    assert choose_fan_out(n_blocks, key_base=65_537) <= min(n_blocks, MAX_FAN_OUT)


def test_leave_one_out_scores_rank_low_quality_documents_last(spark):
    data_dir = sample_dir("sf0.1")
    labelled_df = target_likeness(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert pairwise_auc(labelled_df.selectExpr("quality", "-score").collect()) > 0.85
