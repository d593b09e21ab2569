"""What was known about every sample at any past moment.

A sample's timeline has one state per event time, which holds until the next one. Entries that
are loaded late change it: a new state cuts short the one before it, and an entry for an event
time already known can replace the state picked there. The audit history keeps every such form
of a state with the period in which the timeline showed it, so old reports can be reproduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusflow.functions.ordering import ascending_nulls_last_key, epoch_micros, from_epoch_micros
from locusflow.operators.nearest import nearest_not_above
from locusflow.plans.samples import SAMPLE_COLUMNS, sample_root
from locusflow.sources.tables import read_table, replace_table

_HOUR_MICROS = 3_600_000_000
_STATE = [c for c in SAMPLE_COLUMNS if c not in ("sample_id", "updated_at")]

# The timeline of every sample at each of its load times, then runs of equal rows.
SAMPLE_AUDIT_HISTORY_SQL = """
WITH l AS (SELECT * FROM sample_log WHERE sample_id IS NOT NULL AND updated_at IS NOT NULL),
m AS (SELECT sample_id, loaded_at AS k, row_number() OVER w AS i, lead(loaded_at) OVER w AS next_k
      FROM (SELECT DISTINCT sample_id, loaded_at FROM l) d WINDOW w AS (PARTITION BY sample_id ORDER BY loaded_at)),
s AS (SELECT m.*, l.analysis_id, l.disease, l.sample_type, l.status, l.updated_at
      FROM m JOIN l ON l.sample_id = m.sample_id AND l.loaded_at <= m.k
      QUALIFY row_number() OVER (PARTITION BY m.sample_id, m.k, l.updated_at ORDER BY l.analysis_id NULLS LAST,
              l.disease NULLS LAST, l.sample_type NULLS LAST, l.status NULLS LAST) = 1),
t AS (SELECT *, lead(updated_at) OVER (PARTITION BY sample_id, k ORDER BY updated_at) AS valid_to FROM s),
r AS (SELECT *, i - row_number() OVER (PARTITION BY sample_id, updated_at, valid_to, analysis_id, disease, sample_type, status
              ORDER BY k) AS run FROM t)
SELECT sample_id, analysis_id, disease, sample_type, status, updated_at AS valid_from, valid_to, min(k) AS known_from,
       CASE WHEN bool_or(next_k IS NULL) THEN NULL ELSE max(next_k) END AS known_to
FROM r GROUP BY sample_id, analysis_id, disease, sample_type, status, updated_at, valid_to, run
"""


def _changes_of_small_samples(rows: DataFrame) -> DataFrame:
    """New ends and states (``at``, ``known``, ``end``, ``state``) of samples with few rows each.

    A sample's event times are at hand as one list, so the rows are shuffled once, by sample.
    """
    rows = rows.select("sample_id", epoch_micros(F.col("updated_at")).alias("at"), epoch_micros(F.col("loaded_at")).alias("loaded"), *_STATE)
    states = rows.repartition("sample_id").groupBy("sample_id", "at", *_STATE).agg(F.min("loaded").alias("known"))
    seen = _with_picks(states).select(
        "*", F.collect_list(F.struct("at", "known")).over(Window.partitionBy("sample_id")).alias("times"),
        (F.col("known") == F.min("known").over(Window.partitionBy("sample_id", "at"))).alias("first"),
    )
    at, by_then = F.col("at"), lambda t: t["known"] <= F.col("known")
    later = F.array_min(F.transform(F.filter("times", lambda t: (t["at"] > F.col("at")) & by_then(t)), lambda t: t["at"]))
    before = F.array_max(F.transform(F.filter("times", lambda t: (t["at"] < F.col("at")) & by_then(t)), lambda t: t["at"]))
    state = F.struct(*_STATE)
    own = F.struct(at.alias("at"), F.when(F.col("first"), F.struct(later.alias("at"))).alias("end"), F.when(F.col("picked"), state).alias("state"))
    cut = F.struct(before.alias("at"), F.struct(at.alias("at")).alias("end"), F.when(F.lit(False), state).alias("state"))
    changes = F.array(F.when(F.col("first") | F.col("picked"), own), F.when(F.col("first") & before.isNotNull(), cut))
    return seen.select("sample_id", "known", F.inline(F.filter(changes, lambda c: c.isNotNull())))


def _with_picks(states: DataFrame) -> DataFrame:
    """Add ``picked``: whether a state is the one that counts for its event time once it is known."""
    order = F.struct(*ascending_nulls_last_key(*[F.col(c) for c in _STATE]))
    so_far = Window.partitionBy("sample_id", "at").orderBy("known").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return states.withColumn("picked", order.eqNullSafe(F.min(order).over(so_far)))


def _changes_of_large_samples(rows: DataFrame) -> DataFrame:
    """The same changes where a sample may have more rows than one task should hold."""
    states = rows.groupBy("sample_id", epoch_micros(F.col("updated_at")).alias("at"), *_STATE)
    states = states.agg(F.min(epoch_micros(F.col("loaded_at"))).alias("known"))
    times = states.groupBy("sample_id", "at").agg(F.min("known").alias("known"))
    both = times.select("sample_id", "known", F.explode(F.array(F.lit(1), F.lit(-1))).alias("way"), "at")
    both = both.withColumn("at", F.col("at") * F.col("way"))
    near = nearest_not_above(both, ["sample_id", "way"], "at", "known", "near", _HOUR_MICROS)
    onward = F.col("way") == 1
    no_state = F.lit(None).cast(states.select(F.struct(*_STATE).alias("s")).schema["s"].dataType)
    ends = near.select(
        "sample_id", F.when(onward, F.col("near")).otherwise(-F.col("at")).alias("at"), "known",
        F.struct(F.when(onward, F.col("at")).otherwise(-F.col("near")).alias("at")).alias("end"), no_state.alias("state"),
    ).where("at IS NOT NULL")
    picked = _with_picks(states).where("picked")
    return ends.unionByName(picked.select("sample_id", "at", "known", F.lit(None).cast("struct<at: bigint>").alias("end"), F.struct(*_STATE).alias("state")))


def _periods(changes: DataFrame) -> DataFrame:
    """Every state with its end, from each of its changes to the next."""
    changes = changes.groupBy("sample_id", "at", "known").agg(F.max("end").alias("end"), F.max("state").alias("state"))
    by_known = Window.partitionBy("sample_id", "at").orderBy("known")
    shown = changes.select(
        "sample_id", "at", "known", F.last("end", True).over(by_known).alias("end"),
        F.last("state", True).over(by_known).alias("state"), F.lead("known").over(by_known).alias("until"),
    )
    moments = {"valid_from": "at", "valid_to": "end.at", "known_from": "known", "known_to": "until"}
    return shown.select("sample_id", "state.*", *[from_epoch_micros(F.col(c)).alias(name) for name, c in moments.items()])


def audit_history(log: DataFrame, small: int = 300) -> DataFrame:
    """Every state of every sample as the timeline showed it, from ``known_from`` until ``known_to``.

    Rows need a sample id, an event time and a load time. Of several entries for one event time
    the smallest analysis id, disease, sample type and status count, NULL last. Repeated log rows
    change nothing. The result has at most two rows per event time, plus one for each time a later
    entry replaced a state.

    Whenever an event time becomes known, it gets an end, the next time known by then, and it
    becomes the end of the last time before it that is known. Samples with at most ``small`` log
    rows are done whole, the few larger ones by hours.
    """
    rows = log.where("sample_id IS NOT NULL AND updated_at IS NOT NULL AND loaded_at IS NOT NULL")
    # One id for every ``small`` rows at most.
    large = F.broadcast(rows.groupBy("sample_id").count().where(F.col("count") > small).select("sample_id"))
    few = _periods(_changes_of_small_samples(rows.join(large, "sample_id", "left_anti")))
    return few.unionByName(_periods(_changes_of_large_samples(rows.join(large, "sample_id", "left_semi"))))


def run_sample_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit history of the sample log, stored as the table ``sample_audit_history``."""
    return replace_table(audit_history(read_table(spark, data_dir, "sample_log")), "sample_audit_history", sample_root(spark))
