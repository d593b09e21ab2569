"""Finding secrets in texts with rules and with character Markov models.

Rules find values assigned to telling names, access key ids and long hexadecimal strings.
Other long runs of identifier characters are judged by two first-order Markov models of
their characters, one of random strings and one of ordinary identifiers: a run whose
log-likelihood ratio is high enough is reported as well. The models learn from labelled
samples: the values that the rules find, and the runs that they don't.

Everything here is DataFrame expressions. A text's spans come from the pieces between
matches, so positions count characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusflow.llm.tables import stored, table

KINDS = ["assign", "access", "hex", "random"]
_VALUE = "A-Za-z0-9+/_.=-"
_ASSIGN = rf"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([{_VALUE}]+)"""
# A shorter key or hexadecimal run can't hide a longer one, so the lengths may stand here.
_ACCESS, _HEX = "AKIA[A-Z0-9]{16,}", "[0-9a-f]{24,}"
_RUN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_MIN_ASSIGNED = 6

_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"


def _matches(text: Column, pattern: str, value_group: int = 0) -> Column:
    """``[{gap, found, value}]``: each match with the number of characters before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    return F.when(text.rlike(pattern), F.arrays_zip(gaps.alias("gap"), found.alias("found"), value.alias("value")))


def _pairs(value: Column) -> Column:
    """Each two neighbouring characters of ``value`` as one number; others than ours count as ``-``."""
    code = lambda i: F.coalesce(F.nullif(F.instr(F.lit(_CHARS), F.substring(value, i, F.lit(1))), F.lit(0)), F.lit(len(_CHARS))) - 1
    return F.transform(F.sequence(F.lit(1), F.char_length(value) - 1), lambda i: code(i) * len(_CHARS) + code(i + 1))


def markov_ratios(samples: DataFrame) -> DataFrame:
    """``(pair, ratio)``: how much likelier a random string continues a character so.

    ``samples`` holds ``value`` (two or more characters) and ``is_random``. The ratio is
    the natural logarithm of the two models' transition probabilities. Rare transitions lean
    on how often the model's strings hold the second character at all.
    """
    n = len(_CHARS)
    seen = samples.where(F.char_length("value") > 1).select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = seen.groupBy("pair").agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("plain"))
    grid = samples.sparkSession.range(n * n).select(F.col("id").cast("int").alias("pair")).join(counts, "pair", "left").na.fill(0)
    of_first, of_second = Window.partitionBy(F.floor(F.col("pair") / n)), Window.partitionBy(F.col("pair") % n)
    grid = grid.withColumns({f"{c}_second": F.sum(c).over(of_second) for c in ("random", "plain")})
    all_pairs = grid.agg(F.sum("random").alias("random_all"), F.sum("plain").alias("plain_all")).first()
    overall = lambda c: (F.col(f"{c}_second") + 0.5) / ((all_pairs[f"{c}_all"] or 0) + 0.5 * n)
    chance = lambda c: (F.col(c) + 5 * overall(c)) / (F.sum(c).over(of_first) + 5)
    return grid.select("pair", F.log(chance("random") / chance("plain")).alias("ratio"))


def find_secrets(
    docs: DataFrame, samples: DataFrame | None = None, threshold: float = 12.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc, spans)`` for every row of ``docs``; spans are ``{start, kind, end, value}``, in order.

    ``kind`` indexes ``KINDS``. ``samples`` (``value``, ``is_random``) trains the models; by
    default they learn from what the rules find in ``docs`` and from its other long runs. A
    run is reported if its log-likelihood ratio reaches ``threshold``, or half as much again if it
    lacks letters or digits, and no rule's span overlaps it. Null and empty texts have no spans; rows that
    repeat an id are searched one by one.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    patterns = [(_ASSIGN, 2), (_ACCESS, 0), (_HEX, 0), (_RUN, 0)]
    found = docs.select(F.col(f"`{id_col}`").alias("doc"), text.alias("text")).select(
        "doc",
        F.monotonically_increasing_id().alias("row"),
        *[_matches(F.col("text"), p, group).alias(kind) for kind, (p, group) in zip(KINDS, patterns)],
    )
    found = stored(found, "secrets")

    each = None
    for number, kind in enumerate(KINDS):
        rows = found.select("row", F.lit(number).alias("kind"), F.posexplode(kind).alias("at", "match"))
        each = rows if each is None else each.unionByName(rows)
    size = F.char_length("match.found")
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("match.gap") + size).over(so_far)
    spans = each.where(F.col("match.found").isNotNull()).select(
        "row", "kind", (end - size).alias("start"), end.alias("end"), F.col("match.value").alias("value")
    )
    spans = stored(spans.where((F.col("kind") != 0) | (F.char_length("value") >= _MIN_ASSIGNED)), "secret-spans")

    by_rule = F.col("kind") < KINDS.index("random")
    if samples is None:
        caught = spans.where(by_rule).select("value")
        plain = spans.where(~by_rule).select("value").join(caught.distinct(), "value", "left_anti")
        samples = caught.withColumn("is_random", F.lit(True)).unionByName(plain.withColumn("is_random", F.lit(False)))
    table_row = markov_ratios(samples).agg(F.transform(F.array_sort(F.collect_list(F.struct("pair", "ratio"))), lambda r: r["ratio"]).alias("r"))
    # One number per pair of characters, as a constant of the plan.
    ratios = F.split(F.lit(",".join(f"{x:.5f}" for x in table_row.first()["r"])), ",").cast("array<double>")
    score = F.aggregate(_pairs(F.col("value")), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))
    mixed = F.col("value").rlike("[A-Za-z]") & F.col("value").rlike("[0-9]")
    chosen = spans.where(by_rule | (score >= F.when(mixed, threshold).otherwise(1.5 * threshold)))

    listed = chosen.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "value"))).alias("spans"))
    rules = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    apart = lambda s: ~F.exists("rules", lambda r: (r["start"] < s["end"]) & (s["start"] < r["end"]))
    listed = listed.withColumn("rules", rules).select(
        "row", F.filter("spans", lambda s: (s["kind"] < KINDS.index("random")) | apart(s)).alias("spans")
    )
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>")
    return found.select("doc", "row").join(listed, "row", "left").select("doc", F.coalesce("spans", empty).alias("spans"))


def run_find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per rule, all spans, and a digest of the rules' spans, for every document."""
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return find_secrets(table(spark, data_dir, "documents")).select(
        F.col("doc").alias("doc_id"),
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
