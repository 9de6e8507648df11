"""Union the application tables, filter out invalid rows and replace sentinel values with null."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.scalars import nullify_placeholders
from loanlens.operators.columns import derive_columns, project, union_by_name
from loanlens.sources.inputs import Inputs
from loanlens.sources.outputs import Outputs
from loanlens.sources.schemas import APPLICANT_KEY, LABEL, SENTINEL_DAY

VALID_GENDER = "code_gender IS DISTINCT FROM 'XNA'"
PLAUSIBLE_INCOME = "amt_income_total < 20000000"

# Sentinel values that mean "unknown", by column.
SENTINEL_VALUES = {"days_employed": SENTINEL_DAY, "days_last_phone_change": 0}

# Sort key that orders training rows before test rows.
TRAIN_FIRST = "origin != 'train'"


def union_applications(inputs: Inputs, where: str = "true") -> DataFrame:
    """Union the training and test applications, adding an ``origin`` column. Test rows have a null target."""
    tables = {
        origin: inputs.read(f"application_{origin}", where)
        for origin in ("train", "test")
    }
    return union_by_name(
        derive_columns(df, {"origin": f"'{origin}'"}) for origin, df in tables.items()
    )


def nullify_sentinels(applications: DataFrame) -> DataFrame:
    """Replace sentinel values that mean "unknown" with null."""
    return derive_columns(
        applications,
        {
            name: nullify_placeholders(name, value)
            for name, value in SENTINEL_VALUES.items()
        },
    )


def clean_applications(applications: DataFrame) -> DataFrame:
    """Filter to valid applications and nullify sentinel values. A null gender is valid; a null income is not."""
    return nullify_sentinels(
        applications.where(f"{VALID_GENDER} AND {PLAUSIBLE_INCOME}")
    )


def clean_and_split_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write labelled applications and those to be scored to separate tables, and return each row's assigned subset."""
    subset_expr = f"""CASE
        WHEN NOT ({VALID_GENDER}) THEN 'bad_gender'
        WHEN ({PLAUSIBLE_INCOME}) IS NOT TRUE THEN 'bad_income'
        WHEN {LABEL} IS NOT NULL THEN 'labelled'
        ELSE 'to_score' END"""
    df = derive_columns(
        nullify_sentinels(union_applications(Inputs(spark, data_dir))),
        {"subset": subset_expr},
    )
    outputs = Outputs(spark, output_dir)
    for subset in ("labelled", "to_score"):
        outputs.table(f"applications_{subset}").replace(
            df.where(f"subset = '{subset}'").drop("subset")
        )
    return project(df, [APPLICANT_KEY, "origin", "subset", LABEL, *SENTINEL_VALUES])
