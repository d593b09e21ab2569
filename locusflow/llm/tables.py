"""Reading the input tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.session import new_run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of the cluster's shared folder, and read back.

    Later steps read the files instead of computing ``df`` again, also after an executor
    is lost.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, id_col: str, text_col: str, other: str | None = None) -> DataFrame:
    """``(doc, text, other, rest)``: the named columns, and all but the text in one struct.

    Operators work on these names, so nothing an input table calls its columns can clash.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    cols = [F.col(f"`{id_col}`").alias("doc"), F.col(f"`{text_col}`").alias("text"), rest.alias("rest")]
    return docs.select(*cols, *([F.col(f"`{other}`").alias("other")] if other else []))


def restored(docs: DataFrame, text_col: str, computed: dict[str, Column] | None = None) -> list[Column]:
    """The input columns of ``docs`` out of a ``keyed`` frame, then the computed ones."""
    computed = computed or {}
    kept = [
        (F.col("text") if c == text_col else F.col("rest").getField(c)).alias(c) for c in docs.columns if c not in computed
    ]
    return kept + [e.alias(c) for c, e in computed.items()]


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, picked by the hash of ``key``; all of a table that is smaller.

    Tasks pass on only rows below a hash that about so many rows stay under, so what meets in
    the end is bounded, however large the table.
    """
    share = min(1.0, 1.1 * most / max(1, rows.count()))
    low = F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(share * (1 << 40))
    return rows.where(low).orderBy(F.xxhash64(key), key).limit(most)
