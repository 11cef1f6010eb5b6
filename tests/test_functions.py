from datetime import datetime

from pyspark.sql import functions as F

from playlog.functions import (
    first_present, id_from_object_name, parse_export_ts, parse_feed_ts, play_batch_key,
    uri_to_id, utc_day,
)


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_feed_ts(spark):
    df = one_col(spark, ["2024-03-01T10:00:00.250Z", "2024-03-01T10:00:00Z",
                         "2024-03-01T10:00:00.123456Z", "2024-03-01T10:00:00.1234567Z",
                         "2024-02-30T00:00:00Z", "2024-3-1T10:00:00Z", "junk", "", None,
                         "2024-03-01T10:00:00+00:00"])
    got = [r[0] for r in df.select(parse_feed_ts("s")).collect()]
    assert got[:3] == [datetime(2024, 3, 1, 10, 0, 0, 250000), datetime(2024, 3, 1, 10),
                       datetime(2024, 3, 1, 10, 0, 0, 123456)]
    assert got[3:] == [None] * 7


def test_parse_export_ts(spark):
    df = one_col(spark, ["2024-03-01T10:00:00Z", "2024-3-1T10:0:0Z", "1709287200250",
                         " 1709287200250 ", "2024-03-01T10:00:00.250Z", "2024-02-30T00:00:00Z",
                         "junk", None, "99999999999999999", "-62135596800001"])
    got = [r[0] for r in df.select(parse_export_ts("s")).collect()]
    assert got[:4] == [datetime(2024, 3, 1, 10), datetime(2024, 3, 1, 10),
                       datetime(2024, 3, 1, 10, 0, 0, 250000), datetime(2024, 3, 1, 10, 0, 0, 250000)]
    assert got[4:] == [None] * 6


def test_first_present_goes_by_key_presence(spark):
    df = spark.createDataFrame(
        [({"trackName": "A", "master_metadata_track_name": "B"},),
         ({"trackName": None, "master_metadata_track_name": "B"},),
         ({"master_metadata_track_name": "B"},), ({"other": "x"},), (None,)],
        "m map<string,string>")
    got = [r[0] for r in df.select(first_present(F.col("m"), "trackName",
                                                 "master_metadata_track_name")).collect()]
    assert got == ["A", None, "B", "", ""]


def test_uri_to_id(spark):
    df = one_col(spark, ["x:track:t1", "t1", "", None, "x:local:Lead:First:One:10", "x:t1", "a::"])
    got = [r[0] for r in df.select(uri_to_id(F.col("s"))).collect()]
    assert got == ["t1", "t1", "", None, "Lead", None, ""]


def test_id_from_object_name(spark):
    df = one_col(spark, ["track_a_b_20240101_000000.json", "track_abc_20240101_000000.txt",
                         "track_abc.json"])
    got = [r[0] for r in df.select(id_from_object_name(F.col("s"))).collect()]
    assert got == ["a", "abc", "abc.json"]


def test_play_batch_key_and_day(spark):
    df = spark.createDataFrame([(7, datetime(2024, 1, 1, 6), datetime(2025, 1, 17, 20))],
                               "l bigint, a timestamp, b timestamp")
    key = df.select(play_batch_key(F.col("l"), F.col("a"), F.col("b"))).first()[0]
    assert key == "plays/l7/plays_20240101_060000_20250117_200000.json"
    day = df.select(utc_day(F.col("b"))).first()[0]
    assert str(day) == "2025-01-17"
