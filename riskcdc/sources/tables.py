"""Reading the delivered rating tables (one Parquet dataset per table in a folder)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskcdc import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RatingFeeds:
    """The three rating feeds as delivered: full daily snapshots, long factors, wide flags."""

    snapshots: DataFrame
    factors: DataFrame
    flags: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RatingFeeds":
        """Read ``rating_snapshots``, ``rating_factors`` and ``rating_flags`` from ``folder``,
        with columns in the fixed feed order."""
        return cls(
            snapshots=read_table(spark, folder, "rating_snapshots").select(
                *schemas.RATINGS.fieldNames()
            ),
            factors=read_table(spark, folder, "rating_factors").select(*schemas.FACTORS.fieldNames()),
            flags=read_table(spark, folder, "rating_flags").select(*schemas.FLAGS.fieldNames()),
        )


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_snapshots").select(*schemas.RATINGS.fieldNames())


def factors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_factors").select(*schemas.FACTORS.fieldNames())


def flags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_flags").select(*schemas.FLAGS.fieldNames())


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_feed_lines").select(*schemas.FEED_LINES.fieldNames())
