"""Ready-to-run feed profiles over a data folder holding the seven feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkeep.plans import profiling as P
from reelkeep.sources.feeds import Feeds


def duplicate_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return P.duplicate_keys(Feeds(spark, sf_dir))


def feed_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return P.quality_profile(Feeds(spark, sf_dir))


def approx_feed_key_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return P.approx_key_counts(Feeds(spark, sf_dir))


def approx_hot_keys(spark: SparkSession, sf_dir: str, min_share: float = 0.01) -> DataFrame:
    return P.hot_keys(Feeds(spark, sf_dir)["principal_feed"], min_share)
