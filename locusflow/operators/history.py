"""Type-2 history (slowly changing dimension) with a timestamp strategy.

A version row carries the tracked columns plus ``scd_id``, ``scd_updated_at``,
``valid_from`` and ``valid_to`` (NULL while open). Intervals are half-open.

``snapshot`` applies one run. ``replay_snapshots`` applies a whole sequence of runs in
one set-based pass: because the current row of a key at each run is the best row
among everything visible so far, its timestamp only grows, and a version opens
exactly at the runs where it strictly grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusflow.functions.ordering import wall_clock_text
from locusflow.operators.dedup import latest_per_key

VERSION_COLUMNS = ["scd_id", "scd_updated_at", "valid_from", "valid_to"]


def version_id(key: Column, ts: Column) -> Column:
    """MD5 of the key, a pipe and the timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return F.md5(F.concat(key, F.lit("|"), wall_clock_text(ts)))


def open_versions(current: DataFrame, key: str, ts: str) -> DataFrame:
    """One open version per current row."""
    return current.select(
        *current.columns,
        version_id(F.col(key), F.col(ts)).alias("scd_id"),
        F.col(ts).alias("scd_updated_at"),
        F.col(ts).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def run_changes(opened: DataFrame | None, current: DataFrame, key: str, ts: str, only_current: bool = False) -> DataFrame:
    """Versions touched by one snapshot run: every open version after the run, and the
    versions the run closed. Versions closed before the run are not part of it.

    ``opened`` holds the open versions before the run (None on the first run);
    ``current`` one row per key with a non-NULL key and ts. With ``only_current``, open versions
    of keys that ``current`` lacks are left out.
    """
    if opened is None:
        return open_versions(current, key, ts)
    cols = current.columns
    # The key travels and is sorted once, and an open version has no end yet.
    others = [c for c in cols if c != key]
    o = opened.select(F.col(key).alias("_k"), F.struct(*others, *VERSION_COLUMNS[:3]).alias("o"))
    c = current.select(F.col(key).alias("_k"), F.struct(*others).alias("c"))
    j = o.join(c, "_k", "right_outer" if only_current else "full_outer")
    of = lambda side, names: [(F.col("_k") if x == key else F.col(f"{side}.{x}")).alias(x) for x in names]

    newer = F.col("c").isNotNull() & (F.col("o").isNull() | (F.col(f"c.{ts}") > F.col("o.scd_updated_at")))
    kept = F.struct(
        *of("o", cols + VERSION_COLUMNS[:3]),
        F.when(F.col("o").isNotNull() & newer, F.col(f"c.{ts}")).alias("valid_to"),
    )
    fresh = F.struct(
        *of("c", cols),
        version_id(F.col("_k"), F.col(f"c.{ts}")).alias("scd_id"),
        F.col(f"c.{ts}").alias("scd_updated_at"),
        F.col(f"c.{ts}").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    rows = F.filter(
        F.array(F.when(F.col("o").isNotNull(), kept), F.when(newer, fresh)), lambda x: x.isNotNull()
    )
    return j.select(F.inline(rows))


def snapshot(history: DataFrame | None, current: DataFrame, key: str, ts: str) -> DataFrame:
    """Apply one snapshot run of ``current`` (one row per key, non-NULL key and ts).

    A key without an open version gets one. A strictly newer ``ts`` closes the open
    version at that ``ts`` and opens a new one. An equal or older ``ts`` changes
    nothing, nor does a key missing from ``current``. Closed versions pass through
    untouched; only open versions meet ``current`` in a join on the key.
    """
    if history is None:
        return open_versions(current, key, ts)
    cols = current.columns
    closed = history.where(F.col("valid_to").isNotNull()).select(*cols, *VERSION_COLUMNS)
    opened = history.where(F.col("valid_to").isNull())
    return closed.unionByName(run_changes(opened, current, key, ts))


def replay_snapshots(
    history: DataFrame | None,
    rows: DataFrame,
    key: str,
    ts: str,
    ties: Sequence[str],
    run: str,
    columns: Sequence[str],
    done_through=None,
    changes_only: bool = False,
) -> DataFrame:
    """History after one snapshot run per distinct value of ``run``, in order.

    ``rows`` are change rows (key not NULL) tagged with ``run``, the first run that
    sees them. The current row of a key at a run is its latest row (``ts`` NULL counting
    as latest, ``ties`` breaking ties) among rows seen so far; a key whose latest row
    has a NULL ``ts`` is left out of that run. Runs up to ``done_through`` are already
    in ``history``; their rows only seed the state.

    Per key the work is proportional to the number of runs, never to the number of
    rows: rows are first reduced to the best row per (key, run) on the map side. Those and
    the open versions then meet in one window per key.

    With ``changes_only`` only the versions the runs touched are returned (every open
    version after them and those they closed); ``history`` then needs only its open
    versions.
    """
    columns = list(columns)
    r = F.col(run)
    if done_through is not None:
        r = F.when(r <= F.lit(done_through), F.lit(done_through)).otherwise(r)
    others = [c for c in columns if c not in (key, ts, *ties)]
    best = latest_per_key(rows.withColumn("_run", r), [key, "_run"], ts, [*ties, *others])
    states = best.select(
        *columns, "_run", F.col(ts).alias("_ts"), F.lit(False).alias("_stored"),
        F.lit(None).cast("string").alias("_id"), F.lit(None).cast("timestamp_ntz").alias("_from"),
    )
    if history is not None:
        # Open versions come before all runs. Their id and start follow from their time, as a
        # rule, and are then not shuffled.
        moment = F.col("scd_updated_at")
        states = states.unionByName(history.where(F.col("valid_to").isNull()).select(
            *columns, F.lit(None).cast(states.schema["_run"].dataType).alias("_run"), moment.alias("_ts"), F.lit(True).alias("_stored"),
            F.when(F.col("scd_id") != version_id(F.col(key), moment), F.col("scd_id")).alias("_id"),
            F.when(F.col("valid_from") != moment, F.col("valid_from")).alias("_from"),
        ))

    # The current row changes at runs whose best row is later than all before it. A NULL
    # time stays the latest, so it ends a key's changes.
    per_key = Window.partitionBy(key).orderBy("_run")
    earlier = per_key.rowsBetween(Window.unboundedPreceding, -1)
    undated = F.max(F.col("_ts").isNull() & ~F.col("_stored")).over(earlier)
    opens = (
        ~F.col("_stored") & F.col("_ts").isNotNull() & ~F.coalesce(undated, F.lit(False))
        & F.coalesce(F.col("_ts") > F.max("_ts").over(earlier), F.lit(True))
    )
    if done_through is not None:
        opens = opens & (F.col("_run") > F.lit(done_through))
    touched = states.withColumn("_opens", opens).where("_opens OR _stored")
    touched = touched.withColumn("_opened_at", F.when(F.col("_opens"), F.col("_ts"))).select(
        *columns,
        F.coalesce("_id", version_id(F.col(key), F.col("_ts"))).alias("scd_id"),
        F.col("_ts").alias("scd_updated_at"),
        F.coalesce("_from", "_ts").alias("valid_from"),
        F.expr(f"lead(_opened_at) IGNORE NULLS OVER (PARTITION BY `{key}` ORDER BY _run)").alias("valid_to"),
    )
    if history is None or changes_only:
        return touched
    return history.where(F.col("valid_to").isNotNull()).select(*columns, *VERSION_COLUMNS).unionByName(touched)
