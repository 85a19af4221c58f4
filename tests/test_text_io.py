import glob
import json
import os

import pytest

from funnelkit.oracle import reference_sql
from funnelkit.plans import text_jobs

from helpers import assert_same_rows, duck, rows_of_spark, rows_of_sql

TEXT = ["word_count", "token_total", "fan_out_vector_sums"]


@pytest.mark.parametrize("name", TEXT)
def test_text_matches_reference_sql(spark, sf, name):
    out = getattr(text_jobs, name)(spark, sf)
    assert_same_rows(rows_of_spark(out), rows_of_sql(duck(sf), reference_sql(name)))


def test_word_count_splits_like_java(spark):
    # Made-up lines covering empty, blank and padded input.
    lines = spark.createDataFrame([("a  b ",), ("",), ("   ",), (" a",), ("Apple apple",)], "value string")
    from funnelkit.operators.text import token_total, word_count
    got = {r["word"]: r["count"] for r in word_count(lines).collect()}
    assert got == {"a": 2, "": 3, "b": 1, "Apple": 1, "apple": 1}
    assert token_total(lines).first()["total"] == 4 + 1 + 4 + 2 + 2


@pytest.mark.parametrize("lines", [0, 1, 2, 9])
def test_few_lines_still_fill_exactly_n_files(spark, scratch, lines):
    from funnelkit.sources.text import compact_files
    target = os.path.join(scratch, f"compact-few-{lines}")
    compact_files(spark.range(lines).selectExpr("'x' AS line"), target, 4)
    assert len(glob.glob(os.path.join(target, "part-*"))) == 4
    assert spark.read.text(target).count() == lines


def test_write_by_key_files_rows_per_key_and_rejects_empty_keys(spark, scratch):
    from funnelkit.sources.text import write_by_key
    rows = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "3"), ("", "4"), (None, "5")], "k string, v string")
    target = os.path.join(scratch, "by-key")
    write_by_key(rows, "k", "v", target)
    back = {(r["_key"], r["value"]) for r in spark.read.text(target).collect()}
    assert back == {("a", "a\t1"), ("a", "a\t2"), ("b", "b\t3")}
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(target, "_key=*"))) == ["_key=a", "_key=b"]


def test_delimited_split_keeps_or_drops_trailing_fields(spark):
    from funnelkit.functions import split_drop_trailing, split_keep
    df = spark.createDataFrame([("a\tb\t\t",), ("",), ("\t\t",), ("\ta",)], "s string")
    got = df.select(split_keep("s", "\t").alias("k"), split_drop_trailing("s", "\t").alias("d")).collect()
    assert [r["k"] for r in got] == [["a", "b", "", ""], [""], ["", "", ""], ["", "a"]]
    assert [r["d"] for r in got] == [["a", "b"], [""], [], ["", "a"]]


def _java_split(text, sep):
    """String.split with a literal separator: trailing empty fields dropped; no separator gives the text itself."""
    if sep not in text:
        return [text]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_drop_trailing_matches_java_rule_on_random_text(spark):
    import random
    from funnelkit.functions import split_drop_trailing, split_keep
    rng = random.Random(7)
    alphabet = [" ", " ", "\t", "a", "b", "é", "中", ",", "|", "."]
    texts = ["", " ", "  ", "\t", "|", "||a||"] + [
        "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for sep in (" ", "\t", "|", "."):
        got = df.select("t", split_drop_trailing("t", sep).alias("d"), split_keep("t", sep).alias("k")).collect()
        for row in got:
            assert row["d"] == _java_split(row["t"], sep), (row["t"], sep)
            assert row["k"] == row["t"].split(sep), (row["t"], sep)


def test_vector_sum_cuts_to_the_shortest_and_fans_out(spark):
    from funnelkit.operators.text import fan_out_keys, vector_sum
    rows = spark.createDataFrame([("a", [1, 2, 3]), ("a", [1, 2, 3]), ("c", [3, 4, 5]), ("d", [1, 2]), ("d", [5]),
                                  ("e", [])], "k string, v array<bigint>")
    got = {r["k"]: r["sums"] for r in vector_sum(rows, "k", "v").collect()}
    assert got == {"a": [2, 4, 6], "c": [3, 4, 5], "d": [6], "e": []}
    salted = fan_out_keys(vector_sum(rows, "k", "v").where("k = 'a'"), "k", 3).collect()
    assert sorted((r["key"], r["sums"]) for r in salted) == [("a1", [2, 4, 6]), ("a2", [2, 4, 6]), ("a3", [2, 4, 6])]


def test_command_line_runs_the_daily_job(spark, sf, scratch):
    from funnelkit.__main__ import main
    out = os.path.join(scratch, "cli-daily")
    main(["daily-reports", "--tables", sf, "--output", out])
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "*"))) == sorted(
        ["_all", "campaign", "campaign_segment", "campaign_zone", "media", "media_segment", "media_zone",
         "independent", "independent_segment", "independent_zone"])
    assert spark.read.parquet(os.path.join(out, "independent")).columns[0] == "report_date"


def test_read_delimited_keeps_ragged_rows_visible(spark, scratch):
    from funnelkit.sources.text import read_delimited
    path = os.path.join(scratch, "positional")
    # Made-up positional log lines: full width, short, and with quotes that must stay as written.
    full = "\t".join(f"v{i}" for i in range(37))
    short = "id1\t1\t\"b\""
    spark.createDataFrame([(full,), (short,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    rows = {r["c0"]: r for r in read_delimited(spark, path, "\t", [f"c{i}" for i in range(37)]).collect()}
    assert rows["v0"]["c36"] == "v36" and rows["v0"]["n_fields"] == 37
    assert rows["id1"]["c2"] == '"b"' and rows["id1"]["c3"] is None
    assert rows["id1"]["n_fields"] == 3
