"""Gene symbols kept current while nomenclature release files land.

The stream carries only the names of new files; each micro-batch reads its files by their
headers and adds the newest row of every gene in them to a keyed table. A gene's row comes
from the newest release that delivers it, so neither the order in which files arrive nor a
file that arrives twice changes the result.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from locusflow.functions.ordering import ascending_nulls_last_key
from locusflow.plans.genes import gene_symbols, stage_genes
from locusflow.plans.releases import RELEASE_COLUMNS
from locusflow.sources.releases import read_headed_tsv
from locusflow.streaming.batches import add_batch, read_newest

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_GENE_SCHEMA = StructType([StructField(c, StringType()) for c in RELEASE_COLUMNS] + [StructField("released", DateType())])


def newest_gene_rows(rows: DataFrame) -> DataFrame:
    """Each gene's row in its newest release; of several the smallest by column, NULL last."""
    # The order holds every value of the row, so its minimum is the row: no value is sorted or shuffled twice.
    order = F.struct(-F.unix_date("released"), *ascending_nulls_last_key(*[F.col(c) for c in RELEASE_COLUMNS]), "released")
    best = rows.where(F.col("hgnc_id").isNotNull()).groupBy("hgnc_id").agg(F.min(order).alias("r"))
    return best.select(*[F.col(f"r.{c}") for c in _GENE_SCHEMA.names])


def start_gene_symbols(
    spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int = 100,
) -> StreamingQuery:
    """Keep ``<out_root>/genes``, the newest row of every gene, up to date with landed releases.

    A release's date stands in its file names, like ``2024-01-31``; other files are passed
    over. A malformed file stops the stream before its batch counts.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        releases = defaultdict(list)
        for (path,) in batch.collect():
            if date := re.search(r"\d{4}-\d{2}-\d{2}", path.rsplit("/", 1)[1]):
                releases[date[0]].append(path)
        if releases:
            dated = [
                read_headed_tsv(spark, paths, RELEASE_COLUMNS).withColumn("released", F.to_date(F.lit(date)))
                for date, paths in releases.items()
            ]
            add_batch(newest_gene_rows(reduce(DataFrame.unionByName, dated)), f"{out_root}/genes", batch_id, newest_gene_rows)

    files = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    writer = files.load(landing_dir).select("path").writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_gene_symbols(spark: SparkSession, out_root: str) -> DataFrame:
    """The symbols of every gene that its newest release approves (none before the first batch)."""
    return gene_symbols(stage_genes(read_newest(spark, f"{out_root}/genes", _GENE_SCHEMA, newest_gene_rows)))
