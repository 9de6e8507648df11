"""Apply a custom pandas function to each group, for features that declarative aggregations cannot express."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from loanlens.functions.quoting import quoted
from loanlens.operators.columns import keys_not_null, project
from loanlens.operators.skew import route_by_group_size

_RESULTS_PER_BATCH = 10_000


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    feature_func: Callable[[pd.DataFrame], Mapping[str, Any]],
    schema: str | StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per group, containing its keys and the ``schema`` columns computed by ``feature_func``.

    ``feature_func`` receives an entire group, in no particular order, so a Python worker needs enough memory for
    two copies of the largest group. Fields it omits are null. Set ``columns`` to the non-key columns it reads
    to avoid sending the rest to Python. Hot keys are processed in separate tasks.

    Groups are sliced from large sorted batches. Serializing each one separately, as ``applyInPandas``
    does, costs far more than processing a group of a few dozen rows.
    """
    keys = list(keys)
    feature_fields = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).fields
    output_schema = StructType(
        [*(StructField(key, df.schema[key].dataType) for key in keys), *feature_fields]
    )

    def compute_features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = (
            {**feature_func(group), **dict(zip(keys, key))}
            for key, group in _groups(batches, keys)
        )
        while batch := list(islice(results, _RESULTS_PER_BATCH)):
            yield pd.DataFrame(batch, columns=output_schema.names, dtype=object)

    quoted_keys = [quoted(key) for key in keys]

    def apply_to_partitions(partitioned_df: DataFrame) -> DataFrame:
        return partitioned_df.sortWithinPartitions(*quoted_keys).mapInPandas(
            compute_features, output_schema
        )

    def apply_to_hot_groups(hot_df: DataFrame) -> DataFrame:
        # Hash partitioning could put two large groups in one task while others sit idle; range partitioning balances by size.
        n_partitions = int(hot_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return apply_to_partitions(
            hot_df.repartitionByRange(n_partitions, *quoted_keys)
        )

    input_df = (df if columns is None else project(df, [*keys, *columns])).where(
        keys_not_null(keys)
    )
    return route_by_group_size(
        input_df,
        keys,
        lambda small_df: apply_to_partitions(small_df.repartition(*quoted_keys)),
        apply_to_hot_groups,
    )


def _groups(
    batches: Iterable[pd.DataFrame], keys: list[str]
) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Yield each key in the sorted batches with a copy of its rows, which may span multiple batches."""
    slices = (
        group_slice
        for batch in batches
        for group_slice in _iter_group_slices(batch, keys)
    )
    for key, group_slices in groupby(slices, itemgetter(0)):
        chunks = [chunk for _, chunk in group_slices]
        yield key, (
            chunks[0].reset_index(drop=True)
            if len(chunks) == 1
            else pd.concat(chunks, ignore_index=True)
        )


def _iter_group_slices(
    batch: pd.DataFrame, keys: list[str]
) -> Iterator[tuple[tuple, pd.DataFrame]]:
    starts = np.flatnonzero(~batch.duplicated(keys))
    group_keys = batch[keys].iloc[starts].itertuples(index=False, name=None)
    for key, (start, end) in zip(group_keys, pairwise([*starts, len(batch)])):
        yield key, batch.iloc[start:end]
