import pytest
from pyspark.errors import StreamingQueryException
from loanlens.sources.outputs import SavedTable
from loanlens.sources.schemas import SCHEMAS, to_ddl
from loanlens.streaming.applications import (
    stream_application_enrichment,
    stream_application_scores,
)
from loanlens.streaming.histories import (
    stream_bureau_arrears,
    stream_latest_card_balance,
    stream_payment_features,
)
from loanlens.streaming.sinks import TriggerConfig
from tests.support import assert_rows, settings


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return str(tmp_path / "arrivals")


@pytest.fixture
def write(table):
    """Return a function that appends rows as Parquet using an input table's schema. Omitted columns are null."""

    def append_rows(path, table_name, columns, rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        table(records, to_ddl(SCHEMAS[table_name])).write.mode("append").parquet(path)

    return append_rows


@pytest.fixture
def crash_after_upsert(monkeypatch):
    """Return a function that runs a job and fails it after an upsert, before Spark commits the micro-batch."""
    original_upsert = SavedTable.upsert

    def upsert_and_fail(self, df):
        original_upsert(self, df)
        raise RuntimeError("crash made up for the test")

    def run_with_crash(job):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(SavedTable, "upsert", upsert_and_fail)
            job()

    return run_with_crash


def test_payments_are_counted_exactly_once_after_crash_recovery(
    spark, arrivals, outputs, write, crash_after_upsert
):
    def run_stream():
        features_df = stream_payment_features(
            spark, arrivals, outputs.folder, TriggerConfig(files_per_batch=1)
        )
        return features_df.select(
            "sk_id_curr", "ins_sk_id_prev_size", "ins_amt_payment_sum", "ins_dpd_var"
        )

    assert_rows(run_stream(), [])
    columns = "sk_id_curr days_instalment days_entry_payment amt_payment"
    write(
        arrivals,
        "installments_payments",
        columns,
        [(1, -9.0, -9.0, 5.0), (2, -9.0, None, float("nan"))],
    )
    crash_after_upsert(run_stream)
    write(arrivals, "installments_payments", columns, [(1, -900.0, -897.0, 1.0)] * 2)
    assert_rows(run_stream(), [(1, 3, 7.0, 3.0), (2, 1, 0.0, None)])
    assert (
        spark.read.parquet(outputs.table("payment_features").versions()[-1]).count()
        == 1
    )


def test_late_arriving_snapshot_does_not_overwrite_newer_balance(
    spark, arrivals, outputs, write
):
    columns = "sk_id_curr sk_id_prev months_balance amt_balance amt_credit_limit_actual"
    first_snapshots = [
        (1, 1, -2, 50.0, 100.0),
        (1, 2, -5, 9.0, 9.0),
        (1, 3, None, 1.0, 1.0),
    ]
    write(arrivals, "credit_card_balance", columns, first_snapshots)
    stream_latest_card_balance(spark, arrivals, outputs.folder)
    write(
        arrivals,
        "credit_card_balance",
        columns,
        [(1, 1, -3, 99.0, 100.0), (1, 2, -1, float("nan"), 0.0)],
    )
    expected = [(1, 1, -2, 50.0, 100.0, None, 0.5), (1, 2, -1, None, 0.0, None, None)]
    assert_rows(stream_latest_card_balance(spark, arrivals, outputs.folder), expected)


def test_bureau_update_preserves_other_loans_of_applicant(
    spark, arrivals, outputs, write, tmp_path, crash_after_upsert
):
    def run_stream():
        return stream_bureau_arrears(spark, arrivals, str(tmp_path), outputs.folder)

    write(
        f"{tmp_path}/bureau.parquet",
        "bureau",
        "sk_id_bureau sk_id_curr",
        [(10, 1), (11, 1), (12, 2)],
    )
    columns = "sk_id_bureau months_balance status"
    write(
        arrivals,
        "bureau_balance",
        columns,
        [(10, -3, "0"), (11, None, "C"), (99, 0, "5")],
    )
    run_stream()
    write(
        arrivals,
        "bureau_balance",
        columns,
        [(10, -2, "2"), (10, -2, "2"), (10, -9, None)],
    )
    crash_after_upsert(run_stream)
    assert_rows(run_stream(), [(1, 2, 5, -2, 0.125, 0.25, 0.5)])


def test_each_valid_application_is_enriched_once(
    spark, arrivals, outputs, write, tmp_path
):
    write(
        f"{tmp_path}/bureau.parquet",
        "bureau",
        "sk_id_curr amt_credit_sum amt_credit_sum_debt",
        [(1, 400.0, 100.0)],
    )
    payments = [(1, 5.0), (1, 5.0)]
    write(
        f"{tmp_path}/installments_payments.parquet",
        "installments_payments",
        "sk_id_curr amt_payment",
        payments,
    )
    columns = (
        "sk_id_curr code_gender amt_income_total amt_credit amt_annuity ext_source_2"
    )
    write(
        arrivals,
        "application_test",
        columns,
        [(1, "F", 200.0, 100.0, 10.0, 0.5), (2, "XNA", 1.0, 1.0, 1.0, 0.5)],
    )
    stream_application_enrichment(spark, arrivals, str(tmp_path), outputs.folder)
    write(
        arrivals,
        "application_test",
        columns,
        [(3, None, 1.0, 1.0, 0.0, None), (4, "M", None, 1.0, 1.0, 0.5)],
    )
    enriched_df = stream_application_enrichment(
        spark, arrivals, str(tmp_path / "no histories"), outputs.folder
    )
    assert_rows(enriched_df, [(1, 10.0, 0.5, 0.25, 2.0, 2, 0.5), (3, *[None] * 6)])
