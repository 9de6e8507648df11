import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlens.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    pack_varints,
    unpack_varints,
)
from loanlens.llm.salting import salted_left_join, with_group_total
from tests.support import MANY_PARTITIONS, settings


@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varints_round_trip(rows):
    values = [value for row in rows for value in row]
    offsets = lengths_to_offsets([len(row) for row in rows])
    decoded_values, decoded_offsets = unpack_varints(
        pack_varints(np.array(values, np.int64), offsets)
    )
    assert (decoded_values.tolist(), decoded_offsets.tolist()) == (
        values,
        offsets.tolist(),
    )


@given(st.lists(st.text("ab", max_size=30)), st.integers(1, 50))
def test_split_batches_bounds_size_and_preserves_rows_in_order(texts, limit):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [
        chunk["text"].to_pylist() for chunk in split_batches([batch], "text", limit)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(chunk and len("".join(chunk[:-1])) <= limit for chunk in chunks)


def test_salting_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(8000, numPartitions=2).selectExpr(
        "id", "IF(id % 2 = 0, -1, id) AS key"
    )
    lookup_df = spark.range(-1, 100).selectExpr("id AS key", "1 AS found")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, **MANY_PARTITIONS}
    ):
        joined_df = salted_left_join(skewed_df, lookup_df, ["key"], "id")
        group_totals_df = with_group_total(
            skewed_df, ["key"], "id", "found", F.sum, F.lit(1)
        )
        for result_df, expected_total in (
            (joined_df, 4050),
            (group_totals_df, 4000 * 4001),
        ):
            partition_stats = (
                result_df.groupBy(F.spark_partition_id())
                .agg(F.count("*"), F.sum("found"))
                .collect()
            )
            assert (
                sum(row[1] for row in partition_stats) == 8000
                and max(row[1] for row in partition_stats) < 2600
            )
            assert sum(row[2] for row in partition_stats) == expected_total
