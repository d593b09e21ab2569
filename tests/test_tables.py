import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from locusflow.plans.sample_tables import append_with_ids
from locusflow.session import new_run_dir
from locusflow.sources.tables import append_frame, head_frame, reset_table


def test_reset_table_enforces_length_and_ids_continue(spark):
    ddl = "id bigint, name varchar(50), surname varchar(50), age bigint"
    table = reset_table(spark, "t_small", ddl, new_run_dir(spark, "t_small"))
    assert table.count() == 0
    # made-up people
    spark.sql("INSERT INTO t_small (name, surname, age) VALUES ('Ann', 'Lee', 30), ('Bo', 'Kim', 41)")
    assert spark.table("t_small").where(F.col("id").isNull()).count() == 2
    with pytest.raises(Exception):
        spark.sql(f"INSERT INTO t_small (name, surname, age) VALUES ('{'x' * 51}', 'y', 1)")
    table = reset_table(spark, "t_small", ddl, new_run_dir(spark, "t_small"))
    assert table.count() == 0


def test_append_frame_creates_then_appends(spark):
    # made-up pets
    pets = pd.DataFrame({"Name": ["Rex", "Tom"], "HasDog": ["Y", "N"]})
    assert append_frame(spark, pets, "t_pets").count() == 2
    assert append_frame(spark, pets[["HasDog", "Name"]], "t_pets").count() == 4
    assert sorted(head_frame(spark.table("t_pets"), 10)["Name"]) == ["Rex", "Rex", "Tom", "Tom"]
    assert len(head_frame(spark.table("t_pets"), 3)) == 3


def test_ids_continue_from_current_maximum(spark):
    table = "t_ids"
    ddl = ("id bigint, sample_id string, analysis_id string, disease string, sample_type string, status string, "
           "updated_at timestamp_ntz, loaded_at timestamp_ntz")
    reset_table(spark, table, ddl, new_run_dir(spark, "t_ids"))
    cols = ddl.split(", ", 1)[1]
    t = datetime.datetime(2024, 1, 1)
    rows = [(f"S{i}", None, None, None, None, t, t + datetime.timedelta(hours=i)) for i in range(5)]
    append_with_ids(spark, spark.createDataFrame(rows[:3], cols), table)
    append_with_ids(spark, spark.createDataFrame(rows[3:], cols), table)
    got = sorted((r.id, r.sample_id) for r in spark.table(table).collect())
    assert got == [(i + 1, f"S{i}") for i in range(5)]


def test_scale_settings_follow_input_size(spark, tiny):
    from locusflow.session import TARGET_PARTITION_BYTES, input_bytes, scale_settings

    cores = spark.sparkContext.defaultParallelism
    assert int(scale_settings(spark, 1)["spark.sql.shuffle.partitions"]) == cores
    big = scale_settings(spark, 1000 * TARGET_PARTITION_BYTES + 1)
    assert int(big["spark.sql.shuffle.partitions"]) == max(cores, 1001)
    assert input_bytes(spark, tiny) > 0


def test_replacing_a_partitioned_table_serves_only_new_contents(spark):
    from locusflow.sources.tables import replace_table

    root = new_run_dir(spark, "t_parts")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "it's/odd")], "n int, lane string")
    assert replace_table(first, "t_parts", root, partition_by=["lane"]).count() == 3
    second = spark.createDataFrame([(4, "a"), (5, "c"), (6, "it's/odd")], "n int, lane string")
    got = sorted(tuple(r) for r in replace_table(second, "t_parts", root, partition_by=["lane"]).collect())
    assert got == [(4, "a"), (5, "c"), (6, "it's/odd")]
    assert sorted(r[0] for r in spark.table("t_parts").where("lane = 'b'").collect()) == []
