"""Latest balance and balance trends for each credit card."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.grouped import apply_to_groups
from loanlens.operators.sequences import latest_row_per_group
from loanlens.plans.cards.features import SNAPSHOTS
from loanlens.sources.inputs import read_table
from loanlens.sources.schemas import LOAN_KEYS

_BALANCE_ORDER = ["months_balance", "amt_balance"]
_BALANCE_SUMMARY_SCHEMA = "n_months bigint, balance_median double, balance_change double, balance_trend double"


def latest_card_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monthly snapshot of each credit card, with all its columns."""
    snapshots = read_table(spark, data_dir, SNAPSHOTS).withColumnRenamed(
        "amt_recivable", "amt_receivable"
    )
    return latest_row_per_group(snapshots, LOAN_KEYS, "months_balance")


def grouped_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each card's balance history with a pandas function, as a template for custom features."""
    snapshots = read_table(spark, data_dir, SNAPSHOTS)
    return apply_to_groups(
        snapshots,
        LOAN_KEYS,
        balance_course,
        _BALANCE_SUMMARY_SCHEMA,
        columns=_BALANCE_ORDER,
    )


def balance_course(card: pd.DataFrame) -> dict[str, float]:
    """Return the count, median, change (first minus last) and slope of a card's balances, skipping null months or amounts."""
    months, balances = (card[name].to_numpy(float) for name in _BALANCE_ORDER)
    valid_mask = ~np.isnan(months) & ~np.isnan(balances)
    series = balances[valid_mask][
        np.lexsort((balances[valid_mask], months[valid_mask]))
    ]
    if not len(series):
        return {"n_months": 0}
    offsets = np.arange(len(series)) - (len(series) - 1) / 2
    return {
        "n_months": len(series),
        "balance_median": np.median(series),
        "balance_change": series[0] - series[-1],
        "balance_trend": (
            offsets @ (series - series[0]) / (offsets @ offsets)
            if len(series) > 1
            else 0.0
        ),
    }
