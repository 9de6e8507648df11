"""Build the application feature table, the base table that all history features are joined to."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.scalars import (
    DAYS_PER_YEAR,
    band,
    product,
    safe_divide,
    weighted_sum,
)
from loanlens.operators.codes import encode, fit_code_book
from loanlens.operators.cohorts import fit_cohorts
from loanlens.operators.columns import derive_columns, drop_columns, string_columns
from loanlens.operators.recipes import Measure, build_measures
from loanlens.operators.rowwise import with_row_statistics
from loanlens.plans.applications.cleaning import (
    PLAUSIBLE_INCOME,
    TRAIN_FIRST,
    clean_applications,
    union_applications,
)
from loanlens.plans.stage import Stage
from loanlens.runtime import checkpoint, run_concurrently
from loanlens.sources.inputs import Inputs
from loanlens.sources.schemas import APPLICANT_KEY

EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
EXTERNAL_SCORE_WEIGHTS = (2, 1, 3)

# Inclusive upper bounds of the age bands (in years) and loan-term bands (in monthly payments).
AGE_EDGES = (27, 40, 50, 65, 99)
TERM_EDGES = (6, 12, 18, 24, 30, 36)

# String columns that are label-encoded and passed to the model as unordered categorical features.
CATEGORY_COLUMNS = """
    name_contract_type code_gender flag_own_car name_income_type name_education_type name_family_status
    name_housing_type occupation_type weekday_appr_process_start organization_type
""".split()

# Columns dropped for having no predictive value. The document flags still feed the document count and kurtosis.
NOISE_COLUMNS = """
    flag_own_realty name_type_suite flag_mobil flag_emp_phone flag_cont_mobile flag_phone flag_email
    live_region_not_work_region commonarea_mode floorsmax_mode floorsmin_mode livingapartments_mode
    livingarea_mode nonlivingapartments_mode nonlivingarea_mode elevators_medi fondkapremont_mode housetype_mode
    wallsmaterial_mode emergencystate_mode amt_req_credit_bureau_hour amt_req_credit_bureau_week
""".split() + [
    f"flag_document_{number}" for number in range(2, 22) if number not in (3, 8, 18)
]

RATIOS = {
    "credit_to_annuity_ratio": safe_divide("amt_credit", "amt_annuity"),
    "credit_to_goods_ratio": safe_divide("amt_credit", "amt_goods_price"),
    "annuity_to_income_ratio": safe_divide("amt_annuity", "amt_income_total"),
    "credit_to_income_ratio": safe_divide("amt_credit", "amt_income_total"),
    "income_to_employed_ratio": safe_divide("amt_income_total", "days_employed"),
    "income_to_birth_ratio": safe_divide("amt_income_total", "days_birth"),
    "employed_to_birth_ratio": safe_divide("days_employed", "days_birth"),
    "id_to_birth_ratio": safe_divide("days_id_publish", "days_birth"),
    "car_to_birth_ratio": safe_divide("own_car_age", "days_birth"),
    "car_to_employed_ratio": safe_divide("own_car_age", "days_employed"),
}

BANDS = {
    "age_range": band(f"-days_birth / {DAYS_PER_YEAR}", AGE_EDGES, above=0, missing=0),
    "credit_to_annuity_group": band(
        "credit_to_annuity_ratio", TERM_EDGES, above=7, missing=7
    ),
}

# Grouping keys of the two peer groups, by output column prefix, and the columns aggregated within each group.
PEER_GROUPS = {
    "group1_": ("name_education_type", "occupation_type", "age_range"),
    "group2_": ("credit_to_annuity_group", "name_income_type", "name_education_type"),
}
PEER_VALUES = {
    "ext_sources": "ext_sources_mean",
    "income": "amt_income_total",
    "credit_to_annuity": "credit_to_annuity_ratio",
    "credit": "amt_credit",
    "annuity": "amt_annuity",
}

PREVIEW_COLUMNS = """
    target name_contract_type code_gender flag_own_car amt_income_total name_income_type name_education_type
    name_family_status name_housing_type days_employed occupation_type weekday_appr_process_start
    organization_type ext_source_1 ext_source_2 ext_source_3 days_last_phone_change document_count new_doc_kurt
    age_range ext_sources_prod ext_sources_weighted ext_sources_min ext_sources_max ext_sources_mean
    ext_sources_nanmedian ext_sources_var credit_to_annuity_ratio credit_to_goods_ratio annuity_to_income_ratio
    credit_to_income_ratio income_to_employed_ratio income_to_birth_ratio employed_to_birth_ratio
    id_to_birth_ratio car_to_birth_ratio car_to_employed_ratio group1_ext_sources_median group1_ext_sources_std
    group1_income_median group1_income_std group1_credit_to_annuity_median group1_credit_to_annuity_std
    group1_credit_median group1_credit_std group1_annuity_median group1_annuity_std credit_to_annuity_group
    group2_ext_sources_median group2_ext_sources_std group2_income_median group2_income_std
    group2_credit_to_annuity_median group2_credit_to_annuity_std group2_credit_median group2_credit_std
    group2_annuity_median group2_annuity_std
"""


def peer_measures(
    prefix: str, aliases: Iterable[str], statistics: Sequence[str] = ("median", "std")
) -> list[Measure]:
    """Build measures for the given ``PEER_VALUES`` aliases, using the aliases in the output column names."""
    return build_measures(
        prefix, dict.fromkeys(aliases, statistics), inputs=PEER_VALUES
    )


def with_ratios_and_bands(applications: DataFrame) -> DataFrame:
    """Add amount and duration ratios, plus the age and loan-term bands used as peer group keys."""
    return derive_columns(applications, RATIOS, BANDS)


def with_score_summaries(applications: DataFrame) -> DataFrame:
    """Add row-wise summaries of the three external scores, which are the strongest predictors but are often null."""
    score_exprs = {
        "ext_sources_prod": product(EXTERNAL_SCORES),
        "ext_sources_weighted": weighted_sum(
            dict(zip(EXTERNAL_SCORES, EXTERNAL_SCORE_WEIGHTS))
        ),
    }
    score_stats = {
        "ext_sources_min": "min",
        "ext_sources_max": "max",
        "ext_sources_mean": "mean",
        "ext_sources_nanmedian": "median",
        "ext_sources_var": "variance",
    }
    return with_row_statistics(
        derive_columns(applications, score_exprs), EXTERNAL_SCORES, score_stats
    )


def build_row_features(applications: DataFrame) -> DataFrame:
    """Clean batch or streaming applications, add row-level features and drop ``NOISE_COLUMNS``."""
    document_columns = [
        name for name in applications.columns if name.startswith("flag_document_")
    ]
    df = with_row_statistics(
        clean_applications(applications),
        document_columns,
        {"document_count": "sum", "new_doc_kurt": "kurtosis"},
    )
    return with_ratios_and_bands(with_score_summaries(drop_columns(df, NOISE_COLUMNS)))


def build_application_features(inputs: Inputs) -> DataFrame:
    """Build row-level features, then add peer statistics and label encodings fitted on train and test combined."""
    df = checkpoint(build_row_features(union_applications(inputs, PLAUSIBLE_INCOME)))
    categorical_columns = [name for name in string_columns(df) if name != "origin"]
    fit_tasks = [
        partial(
            fit_code_book, df, categorical_columns, APPLICANT_KEY, batch=TRAIN_FIRST
        ),
        *(
            partial(fit_cohorts, df, keys, peer_measures(prefix, PEER_VALUES))
            for prefix, keys in PEER_GROUPS.items()
        ),
    ]
    code_book, *peer_statistics = run_concurrently(
        inputs.spark, lambda task: task(), fit_tasks
    )
    for statistics in peer_statistics:
        df = statistics.join_onto(df)
    # Encode last; otherwise null occupations would get a code and form their own peer group.
    return encode(df.drop("origin"), code_book, categorical_columns)


STAGE = Stage("application_features", build_application_features, PREVIEW_COLUMNS)


def application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all applications, add score summaries, ratios, peer statistics and label encodings, and save the result."""
    return STAGE.run(spark, data_dir, output_dir)
