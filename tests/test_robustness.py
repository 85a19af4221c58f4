"""Interrupted streams, strict JSON lines, the collectors' Avro folders, dominant keys and other edge cases."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from funnelkit.operators.text import fan_out_keys
from funnelkit.sources.text import read_small_files, write_by_key


GOOD = ['{"appStoreLogId":"a","logType":1}', '{"appStoreLogId":null,"other":{"x":[1]}}', " {} ", '{"appStoreLogId":"5"}']
BAD = ['{"appStoreLogId":5}', '{"appStoreLogId":true}', '{"appStoreLogId":{"a":1}}', '{"appStoreLogId":"a"} trailing', '{"logType":1}{"logType":2}',
       '{"logType":1}],"z":[0', '{"appStoreLogId":"a"}]}//', '{"logType":1}],"z":[{}', '{"logType":1}}', '{"logType":1}},"z":{"y":{}', '{"logType":1},"y":{}',
       '{"logType":1},{"logType":2}', "{'appStoreLogId':'a'}", '{"logType":"1"}', "[]", "null", "5", "", " ", '{"logType":1', "﻿{}", None]


def test_a_dominant_key_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(200_000).select(F.when(F.col("id") % 50 == 0, "b").otherwise("a").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_by_key(rows.repartition(8), "k", "v", f"{scratch}/dominant")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(list(Path(scratch, "dominant", "_key=a").glob("part-*"))) > 2


def test_salted_keys_stay_apart(spark):
    keys = fan_out_keys(spark.createDataFrame([("a",), ("a1",)], "k string"), "k", 12)
    assert keys.select("key").distinct().count() == 24


def test_reading_small_files_leaves_the_settings_alone(spark, scratch):
    os.makedirs(f"{scratch}/small")
    Path(scratch, "small", "x").write_text("a\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert read_small_files(spark, f"{scratch}/small", 1000).count() == 1
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
