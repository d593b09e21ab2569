"""Mixing sources to target weights.

A mixture holds a set number of words, shared among the sources by weight. No source may be
repeated more than a few times, so targets are found by water-filling: sources over their
limit are clamped to it and what they leave is shared among the others by weight, until all
fit. Each source is then taken in whole repetitions, plus a seeded sample of its documents
for the fraction that remains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.llm.tables import keyed, restored, stored, table

WORD = r"[^\x20\x09-\x0D]+"


def water_fill(sizes: list[int], weights: list[float], total: float, max_epochs: float) -> list[float]:
    """How much to take of each source: ``total`` by weight, at most ``max_epochs`` times each."""
    targets: list[float | None] = [None] * len(sizes)
    while True:
        free = [i for i, t in enumerate(targets) if t is None]
        weight = sum(weights[i] for i in free)
        rest = total - sum(t for t in targets if t is not None)
        over = [i for i in free if rest * weights[i] / weight > max_epochs * sizes[i]]
        if not over:
            return [rest * weights[i] / weight if t is None else t for i, t in enumerate(targets)]
        for i in over:
            targets[i] = float(max_epochs * sizes[i])


def _repetitions(group: pa.Table) -> pa.Table:
    """How often each document of a group is taken.

    All get the whole repetitions. For the fraction, documents pass by from the large size
    classes to the small, in seeded order within a class, and one is taken whenever that
    brings the words taken nearer to the words due. The error that is left is that of a
    small document, however long some of them are.
    """
    size, rate, dice = (group[c].to_numpy() for c in ("size", "rate", "dice"))
    order = np.lexsort((dice, -np.frexp(size.astype(float))[1]))
    whole = np.floor(rate)
    extra, due = np.zeros(len(size), np.int64), 0.0
    for i in order:
        due += (rate[i] - whole[i]) * size[i]
        if size[i] and due >= size[i] / 2:
            extra[i] = 1
            due -= size[i]
    return group.select(["doc", "source", "size", "source_size", "target"]).append_column(
        "epochs", pa.array(whole.astype(np.int64) + extra)
    )


def source_epochs(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 11,
    group_rows: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``(doc, source, size, source_size, target, epochs)`` for every row of ``docs``.

    Sources in code-point order, null last, get the ``weights`` in turn. The mixture holds
    ``share`` times the words of all documents. A null text has no words. One row per
    source comes to the driver; documents are sampled in groups of about ``group_rows``
    rows within a source, so a source that holds most rows is dealt to many tasks. The same
    rows and seed give the same mixture.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = stored(keyed(docs, id_col, text_col, source_col).select("doc", F.col("other").alias("source"), words.alias("size")), "mixture")
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    given = [float(weights[i % len(weights)]) for i in range(len(found))]
    targets = water_fill(sizes, given, share * sum(sizes), max_epochs) if found else []
    plan = spark.createDataFrame(
        [
            (r["source"], r["size"], t, t / r["size"] if r["size"] else 0.0, -(-r["n"] // group_rows))
            for r, t in zip(found, targets)
        ],
        "planned string, source_size bigint, target double, rate double, groups bigint",
    )
    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("planned"))).withColumns({
        "dice": F.xxhash64(F.lit(seed), "doc"),
        "part": F.pmod(F.xxhash64("doc", F.lit(seed)), F.col("groups")),
    })
    schema = f"doc {dict(rows.dtypes)['doc']}, source string, size bigint, source_size bigint, target double, epochs bigint"
    return planned.groupBy("source", "part").applyInArrow(_repetitions, schema)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """``docs`` as the mixture holds them: a row for every repetition, none for those left out.

    Takes the settings of ``source_epochs``. Rows that share id and source are repeated alike.
    """
    epochs = source_epochs(docs, id_col=id_col, text_col=text_col, source_col=source_col, **settings)
    epochs = epochs.where(F.col("epochs") > 0).groupBy(F.col("doc").alias("d"), F.col("source").alias("s")).agg(F.max("epochs").alias("epochs"))
    rows = keyed(docs, id_col, text_col, source_col)
    taken = rows.join(epochs, F.col("doc").eqNullSafe(F.col("d")) & F.col("other").eqNullSafe(F.col("s")))
    return taken.withColumn("again", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("epochs")))).select(*restored(docs, text_col))


def run_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mixture takes of every document, with its source's size and target."""
    chosen = source_epochs(table(spark, data_dir, "documents"))
    return chosen.select(F.col("doc").alias("doc_id"), "size", "source_size", "target", (F.col("epochs") * F.col("size")).alias("taken"))
