"""Label encoding and target encoding (default rates) for categorical application columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.scalars import flag
from loanlens.modeling.folds import fold_by_modulo
from loanlens.operators.codes import UNKNOWN_CODE, encode, fit_code_book
from loanlens.operators.columns import project, string_columns
from loanlens.operators.target_encoding import with_target_encoding
from loanlens.plans.applications.cleaning import (
    TRAIN_FIRST,
    clean_applications,
    union_applications,
)
from loanlens.plans.applications.features import CATEGORY_COLUMNS
from loanlens.sources.inputs import Inputs, read_table
from loanlens.sources.outputs import Outputs
from loanlens.sources.schemas import APPLICANT_KEY, LABEL

# Columns with high cardinality or rare categories, where tree models are most prone to overfitting.
TARGET_ENCODED_COLUMNS = ("organization_type", "occupation_type", "name_income_type")


def label_code_book(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode application categories in order of first appearance, and save the code book and encoded table."""
    applications = union_applications(Inputs(spark, data_dir))
    categorical_columns = [
        name for name in string_columns(applications) if name != "origin"
    ]
    outputs = Outputs(spark, output_dir)
    code_book = outputs.save(
        "code_book",
        fit_code_book(
            applications, categorical_columns, APPLICANT_KEY, batch=TRAIN_FIRST
        ),
    )
    outputs.table("coded_applications").replace(
        encode(applications.drop("origin"), code_book, categorical_columns)
    )
    return code_book


def encode_with_fitted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode test applications with a code book fitted on the training set, and count unseen categories per row."""
    code_book = fit_code_book(
        read_table(spark, data_dir, "application_train"),
        CATEGORY_COLUMNS,
        APPLICANT_KEY,
    )
    columns = [APPLICANT_KEY, *CATEGORY_COLUMNS]
    n_non_null = " + ".join(flag(f"{name} IS NOT NULL") for name in CATEGORY_COLUMNS)
    n_known = " + ".join(flag(f"{name} != {UNKNOWN_CODE}") for name in CATEGORY_COLUMNS)
    test_df = project(
        read_table(spark, data_dir, "application_test"),
        columns,
        {"n_present": n_non_null},
    )
    return project(
        encode(test_df, code_book, CATEGORY_COLUMNS),
        columns,
        {"n_unseen": f"n_present - ({n_known})"},
    )


def category_default_rates(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = TARGET_ENCODED_COLUMNS,
    n_folds: int = 5,
    prior_rows: float = 20,
) -> DataFrame:
    """Compute smoothed out-of-fold default rates for each valid application's categories."""
    applications = clean_applications(union_applications(Inputs(spark, data_dir)))
    df = project(
        applications,
        [APPLICANT_KEY, LABEL, *columns],
        {"fold": fold_by_modulo(APPLICANT_KEY, LABEL, n_folds)},
    )
    return with_target_encoding(df, columns, LABEL, n_folds, prior_rows).drop(*columns)
