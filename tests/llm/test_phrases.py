import random
import re
from collections import Counter
from contextlib import closing

import pytest

from loanlens.llm.jobs import collocations_by_language
from loanlens.llm.phrases.collocations import top_collocations
from loanlens.llm.phrases.counters import Counters
from loanlens.llm.phrases.counting import CyclicCount, PhraseSettings, frequent_phrases
from loanlens.llm.statements import COLLOCATIONS_SQL
from loanlens.operators.joins import BROADCAST_SETTING
from tests.llm.corpus import ODD_DOCUMENTS, with_extra_columns
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    sample_dir,
    settings,
)

SCHEMA = "text string, lang string"
PHRASE_SCHEMA = "group string, phrase string, count long"


def reference_phrase_counts(rows, min_count, max_words=4):
    """Count frequent phrases by (group, phrase). The empty phrase holds the group's total word count."""
    counts = Counter()
    for text, group in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[group, ""] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (group, " ".join(words[i : i + length]))
                    for i in range(len(words) - length + 1)
                )
    return {
        key: count for key, count in counts.items() if count >= min_count or not key[1]
    }


def reference_collocations(counts, k):
    subsumed, rows_by_group = set(), {}
    for (group, phrase), count in counts.items():
        words = phrase.split(" ")
        subphrases = {
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        } - {phrase}
        subsumed |= {
            (group, subphrase)
            for subphrase in subphrases
            if 100 * count >= 80 * counts[group, subphrase]
        }
    for (group, phrase), phrase_count in counts.items():
        words = phrase.split(" ")
        if len(words) > 1 and (group, phrase) not in subsumed:
            split_counts = [
                [counts[group, " ".join(w)] for w in (words[:i], words[i:])]
                for i in range(1, len(words))
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * phrase_count // sum(pair)
            )
            row = (
                phrase,
                phrase_count,
                left,
                right,
                counts[group, ""],
                2_000_000 * phrase_count // (left + right),
            )
            rows_by_group.setdefault(group, []).append(row)
    return [
        (group, rank, *row)
        for group, rows in rows_by_group.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))[:k], 1
        )
    ]


def generate_texts(count):
    rng = random.Random(3)
    words = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "c-d",
        "no break",
        "x y z w",
        *(f"rare{n}" for n in range(30)),
    ]
    separators = [" "] * 12 + ["\t ", ", ", ".", "\n", "\v", "?!"]
    weights = [20] * 8 + [1] * 30
    texts = (
        "".join(
            word + rng.choice(separators) for word in rng.choices(words, weights, k=25)
        )
        for _ in range(count)
    )
    return [(text, rng.choice(["en", "en", "", None])) for text in texts]


@pytest.mark.parametrize("limit", [2**20, 0], ids=["broadcast", "asked"])
def test_frequent_phrases_match_reference_with_and_without_broadcast(
    spark, table, limit
):
    rows = (
        generate_texts(80)
        + [(text, "odd") for doc_id, text in ODD_DOCUMENTS if doc_id != 906]
        + [(None, "mute")]
    )
    documents = with_extra_columns(
        table(rows, SCHEMA), "group serial shard_0 count"
    ).repartition(3)
    phrase_settings = PhraseSettings(
        min_count=4, max_words=3, n_shards=2, block_bytes=2000, bucket_bytes=3000
    )
    with settings(spark, {BROADCAST_SETTING: limit}):
        result_df = frequent_phrases(documents, "lang", phrase_settings)
    assert_rows(
        result_df,
        [(*key, count) for key, count in reference_phrase_counts(rows, 4, 3).items()],
    )


def test_lengths_are_interleaved_and_every_phrase_is_counted_for_exactly_one_cycle(
    table,
):
    rows = [(f"w x y z rare{i}", "en") for i in range(200)]
    with closing(
        CyclicCount(
            table(rows, SCHEMA), "lang", PhraseSettings(min_count=5, n_shards=3)
        )
    ) as cyclic_count:
        while not cyclic_count.is_complete:
            cyclic_count.advance()
            # Phrases with a rare word are never activated, so only unigrams are pending. Their cycle ends at step 3.
            pending = Counters.unpacked(
                cyclic_count.counters.where("NOT is_frequent").toArrow()
            )
            assert set(pending.steps.tolist()) == (
                {3} if cyclic_count.step < 3 else set()
            )
        frequent = Counters.unpacked(cyclic_count.frequent.toArrow())
    # Counting the four phrase lengths sequentially would take 12 steps.
    assert cyclic_count.step == 6 and Counter(frequent.steps.tolist()) == {
        1: 4,
        2: 3,
        3: 2,
        4: 1,
    }
    assert frequent.counts.tolist() == [200] * 10


def test_empty_input_returns_no_phrases_or_collocations(table):
    phrases = frequent_phrases(table([], SCHEMA), "lang", PhraseSettings(n_shards=1))
    assert phrases.count() == top_collocations(phrases, 5).count() == 0


def test_ranking_tie_breaking_and_subsumption_match_reference(table, either_route):
    counts = reference_phrase_counts(generate_texts(200), 3)
    result_df = top_collocations(
        table([(*key, count) for key, count in counts.items()], PHRASE_SCHEMA), 60
    )
    assert_rows(result_df, reference_collocations(counts, 60))


def test_scores_are_exact_when_products_exceed_64_bits(table):
    base = 2**62
    counts = {
        "": 2 * base - 1,
        "a": base + 1,
        "b": base + 2,
        "c": base,
        "a b": base,
        "b c": base - 1,
    }
    counts = {
        ("en", phrase): count
        for phrase, count in (counts | {"a b c": base * 4 // 5}).items()
    }
    expected = reference_collocations(counts, 9)
    assert_rows(
        top_collocations(
            table([(*key, count) for key, count in counts.items()], PHRASE_SCHEMA), 9
        ),
        expected,
    )
    assert [(row[2], row[-1]) for row in expected] == [
        ("a b", 999_999),
        ("a b c", 799_999),
    ]


def test_job_matches_reference_and_sql_on_sample_with_long_text(spark, table, tmp_path):
    rows = (
        connect_duckdb(sample_dir("sf0.01"))
        .sql("SELECT text, lang FROM documents")
        .fetchall()
    )
    rows += [(text, lang) for _, text in ODD_DOCUMENTS for lang in (None, "und")]
    table(rows, SCHEMA).toPandas().to_parquet(tmp_path / "documents.parquet")
    counts = reference_phrase_counts([(text, lang or "und") for text, lang in rows], 30)
    result_df = collocations_by_language(spark, str(tmp_path))
    assert_rows(result_df, reference_collocations(counts, 2000))
    assert_matches_sql(result_df, COLLOCATIONS_SQL, str(tmp_path))
