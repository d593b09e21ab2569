"""Attaching to rows the version of their key that held at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def versions_by_day(days: DataFrame, versions: DataFrame, key: str, version: Column) -> DataFrame:
    """``(_key, _day, _versions)``: for each distinct row of ``days`` the versions that may hold on it.

    These are the ones that begin on the day and the last one before it. ``version`` is what is kept
    of each, a struct that starts with ``valid_from``. Versions are shuffled once, by key, and only
    the days asked for go on from there.
    """
    begun = versions.select(F.col(key).alias("_key"), F.to_date("valid_from").alias("_day"), version.alias("_v"))
    both = begun.unionByName(days.select("_key", "_day").distinct().withColumn("_v", F.lit(None).cast(begun.schema["_v"].dataType)))
    per_key = Window.partitionBy("_key").orderBy(F.unix_date("_day"))
    on_day = F.collect_list("_v").over(per_key.rangeBetween(Window.currentRow, Window.currentRow))
    before = F.max("_v").over(per_key.rangeBetween(Window.unboundedPreceding, -1))
    found = both.select("_key", "_day", "_v", F.array_append(on_day, before).alias("_versions"))
    return found.where("_v IS NULL").drop("_v")


def attach_versions(rows: DataFrame, versions: DataFrame, key: str, at: str, carried: dict[str, str]) -> DataFrame:
    """``rows`` with columns of the version that holds at time ``at``; NULL where none does.

    ``versions`` has half-open intervals ``valid_from`` to ``valid_to`` (NULL: still open), of which
    at most one of a ``key`` holds at any time. ``carried`` maps its columns to the names they get.

    Rows meet versions by key and day: those that begin on the day, and the last one before it.
    So a key with a large share of the rows is spread over its days, and only days and versions
    of a key, never its rows, are ordered in one task.
    """
    version = F.struct("valid_from", "valid_to", *[F.col(source).alias(name) for source, name in carried.items()])
    asked = rows.select(F.col(key).alias("_key"), F.to_date(at).alias("_day")).where("_key IS NOT NULL AND _day IS NOT NULL")
    days = versions_by_day(asked, versions, key, version)

    def holds(v: Column) -> Column:
        return (v["valid_from"] <= F.col(at)) & (v["valid_to"].isNull() | (v["valid_to"] > F.col(at)))

    met = rows.join(days, (F.col(key) == F.col("_key")) & (F.to_date(at) == F.col("_day")), "left")
    met = met.withColumn("_found", F.get(F.filter("_versions", holds), F.lit(0)))
    return met.select(*rows.columns, *[F.col(f"_found.{name}").alias(name) for name in carried.values()])
