"""Reduce the cost of training on the saved stages by binning predictors or dropping redundant ones."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.modeling.design import FeatureSpec
from loanlens.modeling.predictors import (
    bin_report,
    bins_of,
    fit_predictors,
    load_predictors,
    save_predictors,
)
from loanlens.modeling.redundancy import (
    KEPT,
    SELECTION_RESULT_SCHEMA,
    RedundancyThresholds,
    evaluate_predictors,
)
from loanlens.operators.columns import keys_not_null, project
from loanlens.operators.joins import join_features
from loanlens.plans.combined.wide import assemble, load_stages
from loanlens.plans.scoring.schedules import DEFAULT_RISK_SPEC
from loanlens.runtime import local_table
from loanlens.sources.files import materialize_to_parquet
from loanlens.sources.outputs import Outputs
from loanlens.sources.schemas import APPLICANT_KEY


def bin_predictors(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None = None,
    n_bins: int = 255,
    refit: bool = True,
) -> DataFrame:
    """Quantile-bin every saved predictor, save the bins and the binned table, and return the bin report.

    If ``refit`` is false, reuse the bins that a previous run saved in the output folder.
    """
    application_df, *history_dfs = load_stages(Outputs(spark, stage_dir))
    return bin_table(
        join_features(application_df, history_dfs, APPLICANT_KEY),
        DEFAULT_RISK_SPEC,
        Outputs(spark, output_dir),
        n_bins,
        refit,
    )


def bin_table(
    features_df: DataFrame,
    spec: FeatureSpec,
    outputs: Outputs,
    n_bins: int,
    refit: bool = True,
) -> DataFrame:
    """Bin a feature table and return each predictor bin's range, row count and default count over the labelled rows.

    Bin 0 holds the missing values. The bins are fitted on the labelled rows and saved as ``predictor_bins``.
    All rows are saved as ``binned_predictors``, with their id, their label and the bin of each predictor.
    """
    names = spec.predictor_names(features_df)
    bins_table = outputs.table("predictor_bins")
    matrix = materialize_to_parquet(spec.matrix(features_df))
    labelled = matrix.where(keys_not_null([spec.label]))
    if refit:
        save_predictors(
            bins_table, fit_predictors(labelled, names, spec.categories, n_bins)
        )
    predictors = load_predictors(bins_table)
    if mismatched := set(names) ^ {predictor.name for predictor in predictors}:
        raise ValueError(
            f"The table and the saved bins differ in the predictors {sorted(mismatched)}"
        )
    keys = [spec.id_column, spec.label]
    binned = project(matrix, keys, {"_bins": bins_of(predictors, "predictors")})
    bin_exprs = {name: f"_bins[{index}]" for index, name in enumerate(names)}
    outputs.table("binned_predictors").replace(project(binned, keys, bin_exprs))
    return bin_report(labelled, predictors, spec.label)


def prune_redundant_predictors(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None = None,
    thresholds: RedundancyThresholds = RedundancyThresholds(),
) -> DataFrame:
    """Report which predictors of the wide table are constant or near-duplicates, and save the table without them.

    The saved ``pruned_features`` table has all rows, with their id, label and retained predictors unchanged.
    """
    features_df = materialize_to_parquet(assemble(Outputs(spark, stage_dir)))
    results = evaluate_predictors(features_df, DEFAULT_RISK_SPEC, thresholds)
    redundant_columns = [result.feature for result in results if result.verdict != KEPT]
    Outputs(spark, output_dir).table("pruned_features").replace(
        features_df.drop(*redundant_columns)
    )
    return local_table(spark, results, SELECTION_RESULT_SCHEMA)
