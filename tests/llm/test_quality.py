import random
from collections import Counter

from pyspark.sql import functions as F

from loanlens.llm.jobs import quality_report
from loanlens.llm.quality import Rule, evaluate_quality
from loanlens.llm.statements import TEXT_STATISTICS_SQL
from loanlens.sources.inputs import read_table
from tests.llm.corpus import ODD_DOCUMENTS, SCHEMA, generate_text, with_extra_columns
from tests.support import assert_matches_sql, assert_rows, get_physical_plan, sample_dir

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def failed_rules(table, texts, language="en", **options):
    quality = evaluate_quality(F.col("text"), F.lit(language).cast("string"), **options)
    return [
        row[0]
        for row in table(enumerate(texts), SCHEMA)
        .select(quality["failed_rules"])
        .collect()
    ]


def reference_statistics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated,
    )
    return *counts, len(words) < 20 or 100 * repeated > 30 * len(words)


def test_statistics_match_sql_and_reference_for_edge_case_and_repetitive_texts(
    spark, table, tmp_path
):
    rng = random.Random(0)
    repetitive = [
        "".join(rng.choices(["a ", "a ", "a ", "b#\n", "\n"], k=length))
        for length in range(120)
    ]
    texts = (
        [text for _, text in ODD_DOCUMENTS]
        + repetitive
        + ["w " * 8, "w " * 9, f"{generate_text(1, 30_000)} " * 2]
    )
    df = with_extra_columns(
        table(enumerate(texts), SCHEMA), "lang n_words kept verdict words"
    )
    df.toPandas().to_parquet(tmp_path / "documents.parquet")
    report = quality_report(spark, str(tmp_path))
    assert_matches_sql(report.select(*BASE_COLUMNS), TEXT_STATISTICS_SQL, str(tmp_path))
    assert_rows(
        report.select(*BASE_COLUMNS),
        [(n, *reference_statistics(text or "")) for n, text in enumerate(texts)],
    )
    assert report.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_each_low_quality_text_fails_only_the_matching_rule(table):
    # These texts are deliberately corrupted for the test.
    words = generate_text(1, 200).split()
    texts = {
        "too_short": generate_text(1, 19),
        "repeated_words": f"{generate_text(1)} {generate_text(2, 20)} {generate_text(2, 20)}",
        "word_length": " ".join(word * 6 if len(word) > 3 else word for word in words),
        "symbols": " | ".join(words),
        "capitals": generate_text(1).upper(),
        "stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": generate_text(1) + "\nread more" * 4,
        "bullet_lines": "\n".join(f"- {generate_text(seed, 9)}" for seed in range(9)),
        "cut_off_lines": f"{generate_text(1)}...\n{generate_text(2)}",
    }
    assert failed_rules(table, [generate_text(1), *texts.values()]) == [
        [],
        *([name] for name in texts),
    ]


def test_ratio_equal_to_threshold_passes(table):
    passage = " ".join(f"p{i}" for i in range(15))
    texts = [
        f"{passage} {generate_text(1, n_filler_words)} {passage}"
        for n_filler_words in (70, 69)
    ]
    assert failed_rules(table, texts) == [[], ["repeated_words"]]


def test_stop_word_rule_is_skipped_for_language_without_stop_word_list(table):
    text = " ".join(f"sana{i}" for i in range(30))
    assert [failed_rules(table, [text], language) for language in ("fi", None)] == [
        [[]],
        [["stop_words"]],
    ]


def test_custom_rules_replace_defaults(table):
    rules = [Rule("wordy", "n_words", most=2)]
    assert failed_rules(table, ["a b", "a b c", "a b c", None], rules=rules) == [
        [],
        ["wordy"],
        ["wordy"],
        [],
    ]
    assert failed_rules(table, [], rules=rules) == []


def test_report_matches_labels_and_uses_single_scan_without_python_udfs(spark):
    report = quality_report(spark, sample_dir("sf0.01"))
    assert not any(
        node in get_physical_plan(report) for node in ("Python", "Exchange", "Generate")
    )
    labeled_df = report.join(
        read_table(spark, sample_dir("sf0.01"), "labels"), "doc_id"
    ).where("n_words >= 20")
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02
