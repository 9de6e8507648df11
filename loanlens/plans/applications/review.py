"""Views of the raw applications for manual review."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.columns import derive_columns, project
from loanlens.operators.ordering import ascending, descending, with_row_index
from loanlens.operators.rowwise import with_row_statistics
from loanlens.plans.applications.cleaning import union_applications
from loanlens.sources.inputs import Inputs
from loanlens.sources.outputs import Outputs
from loanlens.sources.schemas import APPLICANT_KEY

HOUSING_COLUMNS = """
    commonarea_mode floorsmax_mode floorsmin_mode livingapartments_mode livingarea_mode
    nonlivingapartments_mode nonlivingarea_mode elevators_medi
""".split()


def rank_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all applications for review by riskiest external score, then largest credit, and export them to CSV."""
    applications = project(
        union_applications(Inputs(spark, data_dir)),
        [APPLICANT_KEY, "ext_source_3", "amt_credit"],
    )
    sort_order = [
        *ascending("ext_source_3"),
        *descending("amt_credit"),
        *ascending(APPLICANT_KEY),
    ]
    ranked_df = derive_columns(
        with_row_index(applications, [], sort_order, "review_rank"),
        {"review_rank": "review_rank + 1"},
    )
    Outputs(spark, output_dir).export_csv("review_order", ranked_df)
    return ranked_df


def row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise statistics over the eight sparse housing columns of each application."""
    statistics = {
        "n_present": "count",
        "row_sum": "sum",
        "row_sum_strict": "strict_sum",
        **{
            f"row_{statistic}": statistic
            for statistic in ("min", "max", "mean", "median", "variance", "kurtosis")
        },
    }
    housing_df = project(
        union_applications(Inputs(spark, data_dir)), [APPLICANT_KEY, *HOUSING_COLUMNS]
    )
    return project(
        with_row_statistics(housing_df, HOUSING_COLUMNS, statistics),
        [APPLICANT_KEY, *statistics],
    )
