from pathlib import Path

import pytest

from loanlens.operators.narrowing import narrow
from loanlens.sources import outputs as outputs_module
from loanlens.sources.outputs import SavedTable
from tests.support import assert_rows, read_exported_rows

SCHEMA = "key bigint, value double"


def test_failed_write_preserves_previous_version(spark, table, outputs):
    saved_table = outputs.table("numbers")
    saved_table.replace(table([(1, 1.0)], SCHEMA))
    with pytest.raises(Exception, match="halfway"):
        saved_table.replace(
            spark.range(9).selectExpr(
                "id AS key", "IF(id < 8, 0D, raise_error('halfway')) AS value"
            )
        )
    assert_rows(saved_table.read(), [(1, 1.0)])
    saved_table.replace(table([(2, 2.0)], SCHEMA))
    assert_rows(saved_table.read(), [(2, 2.0)])


def test_version_without_success_marker_is_ignored(table, outputs):
    saved_table = outputs.table("numbers")
    saved_table.replace(table([(1, 1.0)], SCHEMA))
    Path(saved_table.versions()[0], "_SUCCESS").unlink()
    assert not saved_table.exists()
    with pytest.raises(FileNotFoundError):
        saved_table.read()


def test_upsert_keeps_latest_record_per_key_regardless_of_stored_type(table, outputs):
    saved_table = outputs.table("numbers", ["key"])
    saved_table.replace(narrow(table([(1, 1.0), (2, 2.0), (3, 3.0)], SCHEMA)))
    for changes in (
        [(2, 5.0), (3, 5.0)],
        [(2, None), (2**40, 0.1)],
        [(2, None), (2**40, 0.1)],
        [],
    ):
        saved_table.upsert(narrow(table(changes, SCHEMA)))
    assert_rows(saved_table.read(), [(1, 1.0), (2, None), (3, 5.0), (2**40, 0.1)])


def test_upserts_are_compacted_into_one_version(table, outputs, monkeypatch):
    monkeypatch.setattr(outputs_module, "MAX_CHANGE_SETS", 1)
    saved_table = outputs.table("numbers", ["key"])
    for step in range(3):
        saved_table.upsert(table([(step, 0.0), (99, float(step))], SCHEMA))
    assert len(saved_table.versions()) == 1
    assert_rows(saved_table.read(), [(0, 0.0), (1, 0.0), (2, 0.0), (99, 2.0)])


def test_export_csv_does_not_overwrite_previous_export(table, outputs):
    first_export_path = outputs.export_csv("report", table([(1, 1.0)], SCHEMA))
    outputs.export_csv("report", table([(2, None)], SCHEMA))
    assert read_exported_rows(outputs.path("report")) == [{"key": "2", "value": ""}]
    assert list(Path(first_export_path).glob("*.csv"))


@pytest.mark.parametrize(
    "rows", [[], [(1, 1.0), (2, 0.1), (None, None)]], ids=["no rows", "some rows"]
)
def test_bucketed_table_round_trips_with_special_characters_in_path(
    spark, table, tmp_path, rows
):
    input_df = table(rows, SCHEMA)
    saved_table = SavedTable(
        spark, f"{tmp_path}/it's 100% odd", input_df.columns[:1], n_buckets=3
    )
    saved_table.replace(narrow(input_df))
    assert (
        saved_table.read().dtypes == input_df.dtypes
        and saved_table.saved_buckets() == (3 if rows else None)
    )
    assert_rows(saved_table.read(), rows)
