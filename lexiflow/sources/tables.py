"""Access to the workload's Parquet tables by name below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet``; projections and filters push into the scan."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


# Scans of up to so many splits, a few GB at most, may be shuffled to use more cores.
MAX_SPREAD_SPLITS = 16


def spread(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Spread a scan of few splits over all cores.

    A small table stored as one or two Parquet row groups scans in one or two
    tasks, which leaves CPU-heavy segmentation on one core. Larger tables are
    returned untouched, with no shuffle, also where the cluster has more cores
    than they have splits.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, MAX_SPREAD_SPLITS):
        return df.repartition(cores * per_core)
    return df
