"""The folder that jobs share: named ones are taken, machine-local ones only where all tasks run."""

import pytest

from posrecon.session import choose_root, materialize


def test_named_folder_wins():
    assert choose_root("spark://host:7077", "hdfs://store/work/", "file:/home/x/spark-warehouse") == "hdfs://store/work"


def test_local_warehouse_only_without_a_cluster():
    assert choose_root("local[4]", None, "file:/home/x/spark-warehouse") == "file:/home/x/spark-warehouse"
    assert choose_root("yarn", None, "hdfs://store/warehouse") == "hdfs://store/warehouse"
    for warehouse in ("file:/home/x/spark-warehouse", "/home/x/spark-warehouse"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            choose_root("yarn", None, warehouse)


def test_materialized_rows_are_read_back(spark):
    assert materialize(spark.range(5), "test").count() == 5
