import datetime
import hashlib

import pytest
from pyspark.sql import functions as F

from locusflow.functions.ordering import epoch_micros, ntz_literal, wall_clock_text
from locusflow.operators.history import version_id
from locusflow.plans.samples import latest_samples

# Wall-clock times around the 2024 daylight-saving changes of New York, one inside the
# spring gap and two inside the autumn overlap, plus dates before 1970.
TIMES = [
    datetime.datetime(2024, 3, 10, 1, 59, 59, 999999), datetime.datetime(2024, 3, 10, 2, 30),
    datetime.datetime(2024, 3, 10, 3, 10), datetime.datetime(2024, 11, 3, 1, 10),
    datetime.datetime(2024, 11, 3, 1, 50, 0, 1), datetime.datetime(1969, 12, 31, 23, 59, 59, 5),
    datetime.datetime(1900, 1, 1),
]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_functions_ignore_the_session_zone(new_york):
    df = new_york.createDataFrame([(t,) for t in TIMES], "t timestamp_ntz")
    got = df.select("t", epoch_micros(F.col("t")), wall_clock_text(F.col("t"))).collect()
    epoch = datetime.datetime(1970, 1, 1)
    for t, micros, text in got:
        delta = t - epoch
        assert micros == (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
        assert text == t.strftime("%Y-%m-%d %H:%M:%S.%f")
    lit = new_york.range(1).select(ntz_literal(TIMES[1]).alias("x")).first()[0]
    assert lit == TIMES[1]


def test_latest_and_version_ids_in_a_gap(new_york):
    log = new_york.createDataFrame(
        [("S", "A", "d", "blood", "analysis", TIMES[1]), ("S", "A", "d", "blood", "ready", TIMES[2])],
        "sample_id string, analysis_id string, disease string, sample_type string, status string, "
        "updated_at timestamp_ntz",
    )
    assert latest_samples(log).first()["status"] == "ready"
    vid = log.select(version_id(F.col("sample_id"), F.col("updated_at"))).first()[0]
    assert vid == hashlib.md5(b"S|2024-03-10 02:30:00.000000").hexdigest()
