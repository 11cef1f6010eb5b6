"""Property tests: invariants that hold for any input, checked on generated rows."""

from datetime import datetime, timedelta

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from playlog.operators import timeline
from playlog.operators.ranking import row_numbers
from playlog.schemas import HISTORICAL_PLAYS, RECENT_PLAYS

BASE = datetime(2024, 3, 1)
instants = st.integers(0, 6).map(lambda s: BASE + timedelta(seconds=s))
texts = st.sampled_from(["a", "B", "", " a", None])
history_rows = st.lists(st.tuples(st.integers(1, 2), instants, texts, texts, texts, texts,
                                  st.sampled_from([True, False, None])), max_size=25)
recent_rows = st.lists(st.tuples(st.integers(1, 2), instants, texts, texts, texts, texts,
                                 texts, texts, st.just(1)), max_size=25)


@settings(max_examples=8, deadline=None)
@given(history_rows, recent_rows)
def test_timeline_is_one_row_per_instant_and_order_free(spark, hist, rec):
    h = spark.createDataFrame(hist, HISTORICAL_PLAYS)
    r = spark.createDataFrame(rec, RECENT_PLAYS)
    out = timeline.build_timeline(h, r).collect()
    keys = [(x.listener_id, x.played_at) for x in out]
    assert len(keys) == len(set(keys))
    expected = {(l, t) for l, t, *_ in hist if _[1] is not None} | {(l, t) for l, t, *_ in rec}
    assert set(keys) == expected
    again = timeline.build_timeline(spark.createDataFrame(list(reversed(hist)), HISTORICAL_PLAYS).repartition(3),
                                    spark.createDataFrame(list(reversed(rec)), RECENT_PLAYS))
    assert sorted(out) == sorted(again.collect())
    dups = timeline.timeline_duplicates(h, r).count()
    stacked = timeline.union_sources(h, r).count()
    assert stacked - dups == len(out)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=60))
def test_row_numbers_are_a_permutation(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v int")
    got = row_numbers(df, "rn", [F.col("v"), F.col("i")], partitions=3).collect()
    assert [r.rn for r in sorted(got, key=lambda r: (r.v, r.i))] == list(range(1, len(values) + 1))
