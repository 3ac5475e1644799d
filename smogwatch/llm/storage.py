"""Storing intermediate rows where lost executors can't take them along."""

from pyspark.sql import DataFrame

from smogwatch.session import materialize


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the cluster's shared checkpoint folder.

    Written as a table rather than by ``checkpoint()``, so that later joins know its true size.
    """
    return materialize(df, "corpus")
