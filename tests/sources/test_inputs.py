import pytest

from loanlens.sources.inputs import CSV_OPTIONS, CsvDialect, Inputs, read_table
from tests.support import assert_rows, sample_dir


def test_matches_csv_columns_by_name_and_infers_extra_column_types(spark, tmp_path):
    lines = [
        "STATUS,Count,MONTHS_BALANCE,Score,SK_ID_BUREAU,Note",
        '" a,""b"" ",1,-12.0,1.5e+05,7,x',
        "NA,2,NaN,N/A,8,9",
    ]
    (tmp_path / "Bureau_BALANCE.csv").write_text("\n".join(lines))
    df = read_table(spark, str(tmp_path), "bureau_balance")
    assert dict(df.dtypes) == {
        "status": "string",
        "count": "bigint",
        "months_balance": "int",
        "score": "double",
        "sk_id_bureau": "bigint",
        "note": "string",
    }
    selected_df = df.select(
        "sk_id_bureau", "months_balance", "status", "count", "score", "note"
    )
    assert_rows(
        selected_df,
        [(7, -12, ' a,"b" ', 1, 150000.0, "x"), (8, None, None, 2, None, "9")],
    )


def test_read_raises_on_declared_type_mismatch(spark, tmp_path):
    # This synthetic record is deliberately invalid.
    (tmp_path / "bureau_balance.csv").write_text(
        "sk_id_bureau,months_balance,status\n1,soon,C\n"
    )
    with pytest.raises(Exception, match="(?s)'soon'.*INT.*months_balance"):
        read_table(spark, str(tmp_path), "bureau_balance").collect()


def test_multiline_values_and_null_like_strings_round_trip(spark, table, tmp_path):
    rows = [(1, -1, 'two\n"lines"'), (2, None, "NA"), (3, 0, None)]
    balance_df = table(rows, "sk_id_bureau bigint, months_balance int, status string")
    balance_df.write.options(**CSV_OPTIONS).csv(f"{tmp_path}/bureau_balance.csv")
    inputs = Inputs(
        spark, str(tmp_path), csv=CsvDialect(line_breaks=True, verbatim_text=True)
    )
    assert_rows(inputs.read("bureau_balance"), rows)
    [cached_path] = inputs.read("bureau_balance").inputFiles()
    assert cached_path.endswith(".parquet") and inputs.read(
        "bureau_balance"
    ).inputFiles() == [cached_path]


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bureau.csv"):
        read_table(spark, str(tmp_path), "bureau")
    applications_df = spark.read.parquet(
        f"{sample_dir('sf0.001')}/application_test.parquet"
    )
    applications_df.drop("flag_mobil").write.parquet(
        f"{tmp_path}/application_test.parquet"
    )
    with pytest.raises(ValueError, match="flag_mobil"):
        read_table(spark, str(tmp_path), "application_test")


def test_row_limit_applies_to_70_column_table(spark):
    data_dir = sample_dir("sf0.01")
    expected = sorted(read_table(spark, data_dir, "application_train").collect())[:40]
    assert (
        Inputs(spark, data_dir, row_limit=40).read("application_train").collect()
        == expected
    )
