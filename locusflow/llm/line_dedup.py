"""Removing lines that many documents repeat.

What is known about every line lies in runs: tables of line hashes, bucketed and sorted,
that each say in how many documents a line was found and which of them has the largest id.
Documents arrive in batches. A batch's lines are merge-joined against the runs, which share
their buckets, and those whose fate is already settled are left out; the rest becomes a new
run. Runs of one level are compacted into one of the next, so a line costs few merges
however many batches follow.
"""

from __future__ import annotations

import uuid
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from locusflow.llm.tables import keyed, restored, stored, table

_BLANK = " \t\n\x0b\x0c\r"


class LineRuns:
    """The levelled runs: for each line's hash, its documents and the largest id among them."""

    def __init__(self, spark: SparkSession, min_docs: int, fan_in: int = 3):
        self.spark, self.min_docs, self.fan_in = spark, min_docs, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.written: list[str] = []

    def add(self, lines: DataFrame) -> None:
        """Add one batch: a row ``(h1, h2, doc)`` for every document and line of it."""
        batch = lines.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last"))
        for name in sum(self.levels, []):
            # Settled: frequent already, and a later document than any of this batch holds it.
            settled = self.spark.table(name).where(F.col("docs") >= self.min_docs)
            settled = settled.select("h1", "h2", F.col("last").alias("settled_last"))
            same = [F.col("b.h1") == F.col("s.h1"), F.col("b.h2") == F.col("s.h2")]
            batch = batch.alias("b").join(
                settled.alias("s"), [*same, F.col("b.last") <= F.col("s.settled_last")], "left_anti"
            )
        self._write(batch, 0)

    def _write(self, run: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        self.written.append(name)
        writer = run.select("h1", "h2", "docs", "last").write.bucketBy(self.buckets, "h1", "h2").sortBy("h1", "h2")
        writer.saveAsTable(name)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(name)
        if len(self.levels[level]) >= self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    def _merged(self, names: list[str]) -> DataFrame:
        """The runs as one. They share buckets and order, so two of them merge without a shuffle."""
        merged = self.spark.table(names[0])
        for name in names[1:]:
            other = self.spark.table(name).withColumnsRenamed({"docs": "more", "last": "other"})
            docs = F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))
            merged = merged.join(other, ["h1", "h2"], "full_outer")
            merged = merged.select("h1", "h2", docs.alias("docs"), F.greatest("last", "other").alias("last"))
        return merged

    def frequent(self) -> DataFrame:
        """``(h1, h2, last)`` of the lines found in at least ``min_docs`` documents."""
        return self._merged(sum(self.levels, [])).where(F.col("docs") >= self.min_docs).select("h1", "h2", "last")

    def drop(self) -> None:
        """Remove all runs, from the catalog as well as from storage."""
        for name in self.written:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _line_keys(text, min_chars: int):
    """The distinct keys of a text's lines: trimmed, A-Z in lower case, long enough."""
    key = lambda line: F.translate(F.trim(line, F.lit(_BLANK)), ascii_uppercase, ascii_lowercase)
    keys = F.transform(F.split(text, "\n", -1), key)
    return F.array_distinct(F.filter(keys, lambda k: F.char_length(k) >= min_chars))


@F.pandas_udf(StructType().add("text", StringType()).add("dropped", LongType()))
def _without(texts: pd.Series, hashes: pd.Series) -> pd.DataFrame:
    """Each text without the lines whose keys have one of the given hashes."""
    kept_texts, dropped = [], []
    for text, named in zip(texts, hashes):
        if text is None or named is None:
            kept_texts.append(None)
            dropped.append(0)
            continue
        gone, lines = set(named.tolist()), text.split("\n")
        kept = []
        for line in lines:
            digest = xxhash.xxh64_intdigest(line.encode().strip(_BLANK.encode()).lower(), 42)
            if digest - (digest >> 63 << 64) not in gone:
                kept.append(line)
        kept_texts.append("\n".join(kept))
        dropped.append(len(lines) - len(kept))
    return pd.DataFrame({"text": pd.Series(kept_texts, dtype=object), "dropped": dropped})


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    counts: bool = True,
) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``n_lines``, ``n_dropped``.

    Lines are compared by their key: white space stripped at both ends, A-Z lower-cased. A
    key of at least ``min_chars`` characters found in at least ``min_docs`` documents loses
    all its lines except in the document with the largest id. A null or empty text is one
    empty line and stays as it is; rows without an id are neither counted nor changed; rows
    that repeat an id count one by one. With ``counts`` off, only the input's columns return.
    """
    spark, rows = docs.sparkSession, keyed(docs, id_col, text_col)
    lines = rows.where(F.col("doc").isNotNull()).select("doc", F.explode(_line_keys(F.col("text"), min_chars)).alias("key"))
    lines = stored(
        lines.select(
            "doc",
            F.xxhash64("key").alias("h1"),
            F.xxhash64(F.lit(1), "key").alias("h2"),
            F.pmod(F.xxhash64("doc"), F.lit(batches)).cast("int").alias("batch"),
        ),
        "line-keys",
    )
    runs = LineRuns(spark, min_docs)
    try:
        for batch in range(batches):
            runs.add(lines.where(F.col("batch") == batch))
        # Stored, so that Spark knows its size: a small table is sent to the lines, and of two
        # large ones it splits the part that holds a very common line.
        frequent = stored(runs.frequent(), "frequent-lines")
    finally:
        runs.drop()
    surplus = (
        lines.join(frequent, ["h1", "h2"])
        .where(F.col("doc") != F.col("last"))
        .groupBy(F.col("doc").alias("surplus_doc"))
        .agg(F.collect_set("h1").alias("hashes"))
    )
    joined = rows.join(surplus, F.col("doc") == F.col("surplus_doc"), "left")
    # Only texts that lose lines go to Python.
    changed = joined.withColumn("out", _without(F.when(F.col("hashes").isNotNull(), F.col("text")), F.col("hashes")))
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("bigint")
    changed = changed.select(
        "rest", n_lines.alias("n_lines"), F.col("out.dropped").alias("n_dropped"), F.coalesce("out.text", "text").alias("text")
    )
    return changed.select(*restored(docs, text_col, {"n_lines": F.col("n_lines"), "n_dropped": F.col("n_dropped")} if counts else {}))


def run_drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines counted and dropped per document, and the digest of the text that stays."""
    cleaned = drop_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
