"""Test that scratch storage uses the session's shared folder and never a node-local path on a cluster."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tablemill.scratch import (
    ScratchTable,
    scratch_path,
    scratch_scope,
    shared_folder,
    written,
)


def test_scratch_tables_use_unique_paths_in_shared_folder(spark):
    assert scratch_path(spark, "test") != scratch_path(spark, "test")
    (file_uri,) = written(spark.range(0, 3, 1, 1)).inputFiles()
    assert urlsplit(file_uri).path.startswith(urlsplit(shared_folder(spark)).path)


def test_scratch_scope_drops_only_tables_created_inside_it(spark):
    before_scope = ScratchTable(spark.range(1))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        in_scope = ScratchTable(spark.range(1))
        raise ZeroDivisionError
    with ScratchTable(spark.range(1)) as after_scope:
        assert [
            Path(urlsplit(table.path).path).exists()
            for table in (before_scope, in_scope, after_scope)
        ] == [True, False, True]
    assert not Path(urlsplit(after_scope.path).path).exists()


def test_logistic_regression_works_after_computing_scratch_totals(spark):
    training_df = spark.range(4).select(
        array_to_vector(F.array("id")).alias("features"),
        (F.col("id") % 2).alias("label"),
    )
    table = ScratchTable(training_df, ones=F.sum("label"))
    assert table.totals == {"ones": 2}
    assert (
        len(
            LogisticRegression(maxIter=2)
            .fit(table.rows)
            .transform(table.rows)
            .collect()
        )
        == 4
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
@pytest.mark.parametrize("needs_a_setting", [shared_folder])
def test_cluster_does_not_default_to_node_local_path(needs_a_setting, master):
    mock_spark = Mock()
    mock_spark.sparkContext.master = master
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="every executor can reach"):
        needs_a_setting(mock_spark)
