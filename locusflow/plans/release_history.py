"""A type-2 history of raw gene rows over successive releases, and symbols as of a date.

A release is all landed files with the same date in their names. Each is one run of the
stored history (``locusflow.sources.history_store``): only the open versions meet it, so
earlier releases are never read again, and a malformed file fails the run before anything
counts as stored.

The history bears a ledger of the files it holds. A file that lands after later releases were
applied corrects the versions of the genes it delivers, as if it had come in time. For this, the
genes that each release delivered are stored too, also where their rows hadn't changed.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusflow.plans.genes import APPROVED
from locusflow.plans.releases import RELEASE_COLUMNS
from locusflow.sources.history_store import correct_versions, history_notes, latest_run_label, read_full_history, read_open, write_run
from locusflow.sources.releases import landed_paths, read_headed_tsv
from locusflow.sources.versions import complete_versions, write_version


def one_row_per_gene(release: DataFrame, *keys: str) -> DataFrame:
    """Each gene's smallest row (for each value of ``keys``), comparing the columns in order, NULL last."""
    order = F.struct(*[x for i, c in enumerate(RELEASE_COLUMNS) for x in (F.col(c).isNull().alias(f"n{i}"), F.col(c))])
    rows = release.where(F.col("hgnc_id").isNotNull()).groupBy("hgnc_id", *keys).agg(F.min(order).alias("r"))
    return rows.select(*[F.col(f"r.{c}").alias(c) for c in RELEASE_COLUMNS], *keys)


def release_changes(opened: DataFrame | None, release: DataFrame, date: str) -> DataFrame:
    """Open versions after the release of ``date``, and the versions it closed.

    A gene whose row differs in any column gets a new version; a gene that the release
    lacks keeps its own. A version opened on the same date is replaced, not closed.
    """
    day, no_end = F.to_date(F.lit(date)), F.lit(None).cast("date")
    fresh = one_row_per_gene(release).select(*RELEASE_COLUMNS, day.alias("valid_from"), no_end.alias("valid_to"))
    if opened is None:
        return fresh
    columns = fresh.columns
    old = opened.select(F.col("hgnc_id").alias("gene"), F.struct(*columns).alias("old"))
    new = fresh.select(F.col("hgnc_id").alias("gene"), F.struct(*columns).alias("new"))
    same = F.lit(True)
    for c in RELEASE_COLUMNS:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    changed = F.col("new").isNotNull() & (F.col("old").isNull() | ~same)
    kept = F.when(changed, F.when(F.col("old.valid_from") < day, F.col("old").withField("valid_to", day))).otherwise(F.col("old"))
    versions = F.filter(F.array(kept, F.when(changed, F.col("new"))), lambda v: v.isNotNull())
    return old.join(new, "gene", "full_outer").select(F.inline(versions))


def corrected_versions(history: DataFrame, delivered: DataFrame, late: DataFrame, date: str) -> DataFrame:
    """All versions of the genes in ``late``, as if it had been delivered on ``date``.

    ``delivered`` tells on which dates (``released``) each gene was delivered before; its row was
    then that of the version holding on the date.
    """
    genes = late.select("hgnc_id").distinct()
    held = history.join(genes, "hgnc_id", "left_semi")
    then = (F.col("valid_from") <= F.col("released")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("released")))
    known = held.join(delivered.distinct(), "hgnc_id").where(then).select(*RELEASE_COLUMNS, "released")
    rows = one_row_per_gene(known.unionByName(late.select(*RELEASE_COLUMNS, F.to_date(F.lit(date)).alias("released"))), "released")
    # A gene has at most one row a release.
    by_date, values = Window.partitionBy("hgnc_id").orderBy("released"), F.struct(*RELEASE_COLUMNS)
    changed = rows.withColumn("same", F.lag(values).over(by_date).eqNullSafe(values)).where("NOT same")
    return changed.select(*RELEASE_COLUMNS, F.col("released").alias("valid_from"), F.lead("released").over(by_date).alias("valid_to"))


def apply_releases(spark: SparkSession, landed_dir: str, root: str) -> DataFrame:
    """Apply the landed files that the stored history lacks, in date order; return it.

    Files without a date in their names, like ``2024-01-31``, are no release. A file name that the
    ledger holds for its date is passed over.
    """
    releases, ledger, delivered = defaultdict(list), history_notes(spark, root).get("files", {}), f"{root}/_delivered"
    for path in landed_paths(spark, landed_dir):
        name = path.rsplit("/", 1)[1]
        if (date := re.search(r"\d{4}-\d{2}-\d{2}", name)) and name not in ledger.get(date[0], []):
            releases[date[0]].append(path)
    for date, paths in sorted(releases.items()):
        rows = read_headed_tsv(spark, paths, RELEASE_COLUMNS)
        ledger = {**ledger, date: sorted([*ledger.get(date, []), *(p.rsplit("/", 1)[1] for p in paths)])}
        genes = rows.where(F.col("hgnc_id").isNotNull()).select("hgnc_id", F.to_date(F.lit(date)).alias("released")).distinct()
        # Stored first: a delivery whose rows never reach the history changes nothing in it.
        earlier = [v.path for v in complete_versions(spark, delivered)]
        write_version(genes, delivered, date)
        if date > (latest_run_label(spark, root) or ""):
            write_run(release_changes(read_open(spark, root), rows, date), root, date, about={"files": ledger})
            continue
        corrected = corrected_versions(read_full_history(spark, root), spark.read.parquet(*earlier), rows, date).persist()
        try:
            correct_versions(spark, root, "hgnc_id", corrected, {"files": ledger})
        finally:
            corrected.unpersist()
    return read_full_history(spark, root)


def version_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Versions that only one of two histories has, or that end on another date in the other."""
    pick = lambda history, side: history.select(
        "hgnc_id", "valid_from", F.struct("symbol", "status", "valid_to").alias(side)
    )
    both = pick(old, "old").join(pick(new, "new"), ["hgnc_id", "valid_from"], "full_outer")
    moved = ~F.col("old.valid_to").eqNullSafe(F.col("new.valid_to"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(moved, "end_moved")
    version = F.coalesce("new", "old")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "hgnc_id", "valid_from", "change", version["symbol"].alias("symbol"), version["status"].alias("status"),
        F.col("old.valid_to").alias("old_valid_to"), F.col("new.valid_to").alias("new_valid_to"),
    )


def resolve_dated_symbols(listed: DataFrame, history: DataFrame) -> DataFrame:
    """The gene that each listed symbol named on the day it was used, and its symbol now.

    Answers are found once per symbol and day, however often the list repeats them. They are complete
    before they meet the list, so neither a frequent symbol nor unknown ones gather in one task.
    """
    approved = history.where(F.col("status") == APPROVED).select("hgnc_id", "symbol", "valid_from", "valid_to")
    named = approved.where(F.col("symbol") != "")
    # A gene has one version at a time, so rows are genes.
    genes = lambda suffix: (F.count(F.lit(1)).alias(f"genes_{suffix}"), F.min("hgnc_id").alias(f"gene_{suffix}"))
    holds = (F.col("valid_from") <= F.col("used_on")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("used_on")))
    asked = listed.select("symbol", "used_on").distinct()
    then = asked.join(named, "symbol").where(holds).groupBy("symbol", "used_on").agg(*genes("then"))
    now = named.where(F.col("valid_to").isNull()).groupBy("symbol").agg(*genes("now"))
    one = lambda suffix: F.when(F.col(f"genes_{suffix}") == 1, F.col(f"gene_{suffix}"))
    current = approved.where(F.col("valid_to").isNull()).select(F.col("hgnc_id").alias("id"), F.col("symbol").alias("current_symbol"))
    answers = asked.join(then.join(current, F.col("gene_then") == F.col("id"), "left"), ["symbol", "used_on"], "left").join(now, "symbol", "left")
    answers = answers.select(
        F.col("symbol").alias("asked"), F.col("used_on").alias("day"), F.coalesce("genes_then", F.lit(0)).alias("genes_then"),
        one("then").alias("hgnc_id"), F.when(F.col("genes_then") == 1, F.col("current_symbol")).alias("current_symbol"),
        F.coalesce("genes_now", F.lit(0)).alias("genes_now"), one("now").alias("hgnc_id_now"),
    )
    same = F.col("symbol").eqNullSafe(F.col("asked")) & F.col("used_on").eqNullSafe(F.col("day"))
    return listed.join(answers, same, "left").select("query_id", "symbol", "used_on", *answers.columns[2:])
