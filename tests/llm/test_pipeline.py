from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.corpus import (
    FULL_SCHEMA,
    ODD_DOCUMENTS,
    generate_text,
    with_extra_columns,
)


def test_each_stage_removes_exactly_its_injected_defects(
    spark, table, tmp_path, outputs
):
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(100)} | {
        100: generate_text(100, 4000)
    }
    # Synthetic defects: spam, exact duplicate, repeated passage, near duplicate and duplicate with an extra line.
    injected = {
        200: "buy $$$ " * 50,
        201: clean[1],
        202: f"{generate_text(202)}\n{clean[2]}",
        203: f"{clean[100]} again",
    }
    injected[204] = f"{clean[3]}\nsent from the road"
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 3 == 0], len(text))
        for doc_id, text in (clean | injected).items()
    ]
    table(rows, FULL_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    segments = corpus_pipeline.run(spark, str(tmp_path), outputs.folder).collect()
    quality_filtered, line_deduped, near_deduped, mixed = (
        {row.doc_id: row for row in outputs.table(name).read().collect()}
        for name, _ in STAGES[:-1]
    )
    assert quality_filtered.keys() == {*clean, 201, 202, 203, 204}
    assert {key: row.text for key, row in line_deduped.items()} == clean | {
        202: generate_text(202),
        203: injected[203],
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert near_deduped.keys() == {*clean, 202}
    assert mixed.items() < near_deduped.items() and len(mixed) > 30
    assert {segment.doc_id for segment in segments} == mixed.keys()


EDGE_CASE_IDS = [doc_id for doc_id, _ in ODD_DOCUMENTS]
RETAINED_EDGE_CASE_IDS = {
    "quality_rules": [906, 907, 907, 908, 908, None],
    "line_dedup": EDGE_CASE_IDS,
    "near_dedup": [900, 903, 904, 905, 906, 907, 908, 908, None, -5],
    "packing": EDGE_CASE_IDS,
}


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, table, name, stage):
    input_df = table([(*row, None, None, None) for row in ODD_DOCUMENTS], FULL_SCHEMA)
    result_df = stage(
        spark,
        with_extra_columns(
            input_df, "kept deleted_lines fingerprint topic sampled n_tokens row"
        ),
        "",
    )
    # All rows fall in the same mixture cell, so a row is sampled if its unsigned hash is in the lower half of the range.
    sampled_ids = [
        row.doc_id for row in input_df.where("xxhash64(0, doc_id) >= 0").collect()
    ]
    docs_df = result_df.where("start = 0") if name == "packing" else result_df
    assert Counter(row.doc_id for row in docs_df.collect()) == Counter(
        RETAINED_EDGE_CASE_IDS.get(name, sampled_ids)
    )
    assert name == "packing" or (result_df.columns, result_df.dtypes) == (
        list(DOCUMENT_COLUMNS),
        input_df.dtypes,
    )
    assert stage(spark, table([], FULL_SCHEMA), "").collect() == []
