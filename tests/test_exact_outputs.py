"""Outputs that must keep values exactly, and results that must not depend on how equal rows are sorted."""

import glob

import pytest

from chronoframe.operators.joins import session_ids
from chronoframe.plans.sensor_routes import sensor_level_routing
from chronoframe.sinks.files import write_delimited, write_sequence_file


def test_delimited_text_keeps_blanks_and_quotes(spark, tmp_path):
    rows = [("wx", 'a"b', 1), (" wx", None, 2)]
    write_delimited(spark.createDataFrame(rows, "channel string, behavior string, n long"), str(tmp_path / "t"), "|")
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "t")).collect()) == [" wx||2", 'wx|a"b|1']


def test_rows_at_one_time_share_a_session(spark):
    rows = [("k", t, i) for i, t in enumerate([0, 0, 5, 100, 100, 100, 105, 300, 300])]
    found = session_ids(spark.createDataFrame(rows, "k string, t long, i int"), "k", "t", 10).collect()
    assert {(r["t"], r["session_no"]) for r in found} == {(0, 1), (5, 1), (100, 2), (105, 2), (300, 3)}


def test_each_route_is_written(spark, sf0001, tmp_path):
    routed = sensor_level_routing(spark, sf0001, str(tmp_path / "routes"))
    assert len(glob.glob(str(tmp_path / "routes" / "*"))) >= 2
    assert routed.count() > 0


@pytest.mark.parametrize("rows", [[(1, "a"), (2**40, "é"), (0, None), (-3, "")], []])
def test_sequence_file_keys_are_long(spark, tmp_path, rows):
    path = str(tmp_path / "pairs")
    write_sequence_file(spark.createDataFrame(rows, "k long, v string").coalesce(1), "k", "v", path)
    for part in glob.glob(f"{path}/part-*"):
        with open(part, "rb") as f:
            assert b"org.apache.hadoop.io.LongWritable" in f.read(60)
    found = spark.sparkContext.sequenceFile(path).collect() if rows else []
    assert sorted(found) == sorted((k, v or "") for k, v in rows)
    assert glob.glob(f"{path}/part-*")
