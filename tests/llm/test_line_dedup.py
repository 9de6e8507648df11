import random

import pytest

from loanlens.llm.jobs import deduplicated_lines
from loanlens.llm.line_dedup import RunLength, delete_repeated_runs
from loanlens.sources.inputs import read_table
from tests.llm.corpus import ODD_DOCUMENTS, SCHEMA, generate_text, with_extra_columns
from tests.support import assert_rows, sample_dir


def brute_force_dedup(documents, min_run):
    """Deduplicate by tracking every run of non-blank lines and deleting repeats that meet ``min_run``."""
    seen = set()
    for doc_id, text in sorted(documents):
        lines, deleted = text.split("\n"), set()
        non_blank_lines = [
            (n, line.strip(), len(line.split()))
            for n, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(non_blank_lines)):
            for end in range(start + 1, len(non_blank_lines) + 1):
                line_numbers, run, word_counts = zip(*non_blank_lines[start:end])
                if run in seen and (
                    len(run) >= min_run.lines or sum(word_counts) >= min_run.words
                ):
                    deleted.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(run)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in deleted
        ), sorted(deleted)


@pytest.mark.parametrize(
    "min_run", [RunLength(3, 50), RunLength(5, 30), RunLength(2, 1)], ids=str
)
def test_random_documents_match_brute_force(table, many_partitions, min_run):
    rng = random.Random(0)
    lines = [
        "",
        " \r",
        "a",
        " a\r",
        "b",
        "c",
        "d e",
        generate_text(1, 20),
        generate_text(2, 29),
        generate_text(3, 49),
        generate_text(4, 50),
    ]
    documents = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(150)
    ]
    assert_rows(
        delete_repeated_runs(table(documents, SCHEMA).repartition(3), min_run),
        brute_force_dedup(documents, min_run),
    )


def test_keeps_first_occurrence_of_passage_and_all_short_repeated_lines(table):
    passage = generate_text(0, 51)
    documents = [
        (doc_id, f"Welcome!\nown {doc_id}\n{passage}\nend {doc_id}")
        for doc_id in range(500)
    ]
    expected = [
        (*documents[0], []),
        *(
            (doc_id, text.replace(f"{passage}\n", ""), [2])
            for doc_id, text in documents[1:]
        ),
    ]
    assert_rows(delete_repeated_runs(table(documents, SCHEMA)), expected)


def test_handles_edge_case_documents(table):
    many_lines = "\n".join(map(str, range(20_000)))
    duplicate_cases = [
        (None, generate_text(907), "", [0]),
        (2, many_lines, "", list(range(20_000))),
        (3, "x\n" * 5, "x\n", [1, 2, 3, 4]),
    ]
    cases = [
        (doc_id, text, text, []) for doc_id, text in [*ODD_DOCUMENTS, (1, many_lines)]
    ] + duplicate_cases
    input_df = with_extra_columns(
        table([case[:2] for case in cases], SCHEMA), "deleted document deleted_lines"
    )
    expected = [
        (doc_id, deduped_text, "extra", "extra", deleted_lines)
        for doc_id, _, deduped_text, deleted_lines in cases
    ]
    assert_rows(delete_repeated_runs(input_df), expected)


def test_empty_input_returns_no_rows(table):
    assert delete_repeated_runs(table([], SCHEMA)).collect() == []


def test_sample_corpus_matches_brute_force(spark):
    documents = (
        read_table(spark, sample_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        deduplicated_lines(spark, sample_dir("sf0.01")),
        brute_force_dedup(documents, RunLength()),
    )
