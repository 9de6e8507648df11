"""Target encoding for categorical columns, computed out of fold to prevent label leakage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanlens.functions.quoting import literal, quoted
from loanlens.operators.columns import aggregate, derive_columns, project
from loanlens.operators.joins import Lookup
from loanlens.runtime import checkpoint

# Sentinel fold ID for rows without a fold, which are encoded using all folds.
_NO_FOLD = 0


def with_target_encoding(
    df: DataFrame, columns: Sequence[str], label: str, n_folds: int, prior_rows: float
) -> DataFrame:
    """Add ``{column}_rate``, the out-of-fold positive label rate for each row's category.

    Labelled rows have a ``fold`` from 1 to ``n_folds``. Unlabelled rows have a null fold and use all folds. Rates are
    smoothed toward those folds' overall rate with a pseudocount of ``prior_rows``, so rare or unseen categories get
    roughly that prior. Null is treated as a category. The rate is null if the other folds have no labelled rows.
    """
    category_exprs = ", ".join(_category(name) for name in columns)
    exploded = df.where("fold IS NOT NULL").selectExpr(
        "fold", quoted(label), f"posexplode(array({category_exprs}))"
    )
    counts = aggregate(
        exploded,
        ["pos", "col", "fold"],
        {"_n": "count(*)", "_ones": f"sum({quoted(label)})"},
    )
    out_of_fold_counts = derive_columns(
        counts,
        {"_fold": f"explode(array_remove(sequence({_NO_FOLD}, {n_folds}), fold))"},
    )
    totals = checkpoint(
        aggregate(
            out_of_fold_counts,
            ["pos", "col", "_fold"],
            {"_n": "sum(_n)", "_ones": "sum(_ones)"},
        )
    )
    priors = aggregate(
        totals.where("pos = 0"), ["_fold"], {"_prior": "sum(_ones) / sum(_n)"}
    )

    prior_weight = literal(float(prior_rows))
    rate_expr = (
        f"coalesce((_ones + {prior_weight} * _prior) / (_n + {prior_weight}), _prior)"
    )
    encoded = Lookup(priors, ["_fold"]).join_onto(
        derive_columns(df, {"_fold": f"coalesce(fold, {_NO_FOLD})"})
    )
    for index, name in enumerate(columns):
        category_stats = project(
            totals.where(f"pos = {index}"),
            ["_fold", "_n", "_ones"],
            {"_category": "col"},
        )
        joined = Lookup(category_stats, ["_category", "_fold"]).join_onto(
            derive_columns(encoded, {"_category": _category(name)})
        )
        encoded = derive_columns(joined, {f"{name}_rate": rate_expr}).drop(
            "_category", "_n", "_ones"
        )
    return encoded.drop("_fold", "_prior")


def _category(name: str) -> str:
    """Build SQL that converts a column to a non-null string join key."""
    return f"coalesce(':' || STRING({quoted(name)}), '')"
