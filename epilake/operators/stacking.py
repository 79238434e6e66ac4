"""Helpers for unioning DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, with each table's name in a leading column `label_col`. Missing columns are null."""
    labelled = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that a union or join with it is optimized away."""
    return spark.createDataFrame([], schema).filter(lit(False))
