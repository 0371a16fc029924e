"""Pickup rows to a clean point set, with a quarantine for bad coordinates.

A pickup is identified by ``pickup_id``; a row delivered twice is one pickup.
Points keep every pickup at its own id, even when several share a position,
because copies at one position all count towards a ball.  Far-away points
are kept: they are the outliers that later jobs look for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointstream.functions.numbers import is_finite

PICKUP_SCHEMA = ("pickup_id BIGINT, picked_at TIMESTAMP, loaded_at TIMESTAMP, "
                 "base_code STRING, lat DOUBLE, lon DOUBLE")


def read_pickups(spark, path: str) -> DataFrame:
    return spark.read.schema(PICKUP_SCHEMA).parquet(path)


def distinct_pickups(pickups: DataFrame) -> DataFrame:
    """One row per pickup_id.  Rows sharing a pickup_id are exact copies, so
    a distinct over the whole row (a hash aggregate) keeps one."""
    return pickups.distinct()


def _valid(df: DataFrame):
    return is_finite(F.col("lat")) & is_finite(F.col("lon"))


def pickup_points(pickups: DataFrame) -> DataFrame:
    """id, x = lat, y = lon, picked_at, base_code for every valid pickup."""
    rows = distinct_pickups(pickups.where(_valid(pickups)))
    return rows.select(
        F.col("pickup_id").alias("id"),
        F.col("lat").alias("x"),
        F.col("lon").alias("y"),
        "picked_at",
        "base_code",
    )


def loaded_points(pickups: DataFrame) -> DataFrame:
    """id, load_day, x = lat, y = lon for every valid pickup, load_day being
    the UTC date on which it was loaded."""
    return distinct_pickups(pickups.where(_valid(pickups))).select(
        F.col("pickup_id").alias("id"), utc_day("loaded_at").alias("load_day"),
        F.col("lat").alias("x"), F.col("lon").alias("y"))


def pickup_rejects(pickups: DataFrame) -> DataFrame:
    """pickup_id, lat, lon, reason for pickups whose coordinates are unusable.

    reason is 'missing' when lat or lon is null, otherwise 'not_finite'.
    """
    bad = distinct_pickups(pickups.where(~_valid(pickups)))
    reason = (F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("missing"))
              .otherwise(F.lit("not_finite")))
    return bad.select("pickup_id", "lat", "lon", reason.alias("reason"))


def utc_day(ts_col: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    day_us = 86_400_000_000
    return F.expr(
        f"date_from_unix_date(cast((unix_micros({ts_col}) - pmod(unix_micros({ts_col}), "
        f"{day_us})) div {day_us} as int))")
