from pathlib import Path
from types import SimpleNamespace

import pytest

from loanlens.runtime import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    new_scratch_path,
    shared_folder,
)
from loanlens.sources.files import scratch_folder


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get(SHARED_FOLDER_SETTING))


def test_cluster_session_requires_shared_folder_setting():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark) as scratch_dir:
        spark.range(3).write.parquet(f"{scratch_dir}/numbers")
        assert Path(scratch_dir).exists()
    assert not Path(scratch_dir).exists()


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
