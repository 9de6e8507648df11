"""Test CSV file ingestion. All input files are synthetic."""

import csv
import io
import random

import pytest

from loanlens.plans.bureau.deliveries import csv_scan
from loanlens.sources.csv_files import parse_files, read_csv_files
from loanlens.sources.csv_ranges import read_chunks
from loanlens.sources.inputs import read_table
from loanlens.sources.schemas import NULL_STRINGS, SCHEMAS
from tests.support import assert_rows, sample_dir, settings

DECLARED_SCHEMA = {"id": "bigint", "note": "string", "absent": "double"}
PARSERS = {"bigint": int, "double": float, "string": str}


def test_merges_schemas_of_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'ID,Note,Big,"A.b [c]",code\r\n1,"x,""y""\n\nz\\",9007199254740993,1,007\r\n\r\n'
    )
    (tmp_path / "b.csv").write_bytes(b'code,big,id,note\nA7,-2,2,"NA"\nA7,-2,2,"NA"')
    (tmp_path / "c.csv").write_bytes(b"id,unused\n")
    (tmp_path / "d.csv").write_bytes(b"")
    df = read_csv_files(spark, str(tmp_path), DECLARED_SCHEMA).drop("file_path")
    inferred_dtypes = [
        ("a.b [c]", "double"),
        ("big", "bigint"),
        ("code", "string"),
        ("unused", "double"),
    ]
    assert df.dtypes == [*DECLARED_SCHEMA.items(), *inferred_dtypes]
    duplicate_row = (2, None, None, None, -2, "A7", None)
    assert_rows(
        df,
        [
            (1, 'x,"y"\n\nz\\', None, 1.0, 2**53 + 1, "007", None),
            duplicate_row,
            duplicate_row,
        ],
    )


MALFORMED_RECORDS = ["id,note\n1", "id\n1,2", 'id,note\n1,"open', 'id,note\n1,a"b"']
MALFORMED_HEADERS = ["id,ID\n1,1", 'id,no"te\n1,a\n2,b', 'id,"note"s\n']
INVALID_VALUES = ["id\none", "id\n 1", "absent\n2.5d", "absent\nNAN"]


@pytest.mark.parametrize("text", MALFORMED_RECORDS + MALFORMED_HEADERS + INVALID_VALUES)
def test_malformed_file_raises(table, text):
    with pytest.raises(
        Exception, match="Malformed CSV|CAST_INVALID_INPUT|DUPLICATED_MAP_KEY"
    ):
        parse_files(table([(text,)], "file_text string"), DECLARED_SCHEMA).collect()


def test_csv_scan_matches_stdlib_csv_reader(spark):
    scanned_rows = csv_scan(spark, sample_dir("sf0.01")).collect()
    dtypes = SCHEMAS["bureau"] | {
        extra.name: extra.type for extra in scanned_rows[0].extras
    }
    expected = []
    for file_id, text in read_table(
        spark, sample_dir("sf0.01"), "bureau_csv_files"
    ).collect():
        for record in csv.DictReader(io.StringIO(text, newline="")):
            fields = {
                name.lower(): field
                for name, field in record.items()
                if field not in NULL_STRINGS
            }
            values = {
                name: PARSERS[dtypes[name]](field) for name, field in fields.items()
            }
            expected.append((file_id, *map(values.get, dtypes)))
    actual = [
        (*row[:-1], *(extra[f"{extra.type}_value"] for extra in row.extras))
        for row in scanned_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    ("range_bytes", "chunk_bytes"), [(700, 2**16), (3000, 1), (3000, 90)]
)
def test_reads_multiline_csv_across_multiple_partitions(
    spark, tmp_path, range_bytes, chunk_bytes
):
    rng = random.Random(range_bytes + chunk_bytes)
    buffer = io.StringIO(newline="")
    notes = [
        "x" + "".join(rng.choices('ab,é""\n\n\r\\', k=rng.choice([0, 3, 12])))
        for _ in range(300)
    ]
    # This field spans several byte ranges, and its lines look like CSV records.
    notes[150] = "7,fake,1\n" * 400
    csv.writer(buffer).writerows(
        [
            [],
            ["id", "note", "two\nlines"],
            *((n, note, n) for n, note in enumerate(notes)),
        ]
    )
    (tmp_path / "large.csv").write_bytes(buffer.getvalue().encode())
    (tmp_path / "small.csv").write_bytes(b'note,"two\nlines",id\n"last\n",5,-1')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": range_bytes}):
        assert read_chunks(spark, f"{tmp_path}/large.csv").rdd.getNumPartitions() > 2
        df = read_csv_files(spark, str(tmp_path), DECLARED_SCHEMA, chunk_bytes).drop(
            "file_path", "absent"
        )
    records = list(csv.reader(io.StringIO(buffer.getvalue(), newline="")))[2:]
    assert_rows(
        df,
        [
            *((int(first), note, int(last)) for first, note, last in records),
            (-1, "last\n", 5),
        ],
    )


@pytest.mark.parametrize("text", ['id,note\n1,a\n2,"open\n3,b\n', 'id,no"te\n1,a\n2,b'])
def test_unclosed_quote_across_chunks_raises(spark, tmp_path, text):
    (tmp_path / "broken.csv").write_text(text)
    with pytest.raises(Exception, match="Malformed CSV"):
        read_csv_files(spark, str(tmp_path), DECLARED_SCHEMA, chunk_bytes=1)


def test_column_colliding_with_source_metadata_is_stored_in_extras(
    spark, table, tmp_path
):
    files_df = table(
        [(8, "FILE_ID,id,fields\n77,1,x")], "file_id bigint, file_text string"
    )
    files_df.write.parquet(f"{tmp_path}/bureau_csv_files.parquet")
    [row] = csv_scan(spark, str(tmp_path), declared=DECLARED_SCHEMA).collect()
    expected_extras = [
        ("fields", "string", None, None, "x"),
        ("file_id", "bigint", 77, None, None),
    ]
    assert (row.file_id, row.id, row.extras) == (8, 1, expected_extras)


def test_csv_scan_reads_directory_without_extra_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n4\n")
    [row] = csv_scan(
        spark, str(tmp_path), declared=DECLARED_SCHEMA, as_files=True
    ).collect()
    assert row.file_path.endswith("a.csv") and row[1:] == (4, None, None, [])
