import random
from collections import Counter

from playlog.operators.sketches import approx_distinct_tracks, approx_top_tracks


def test_top_tracks_bounds(spark):
    rnd = random.Random(3)
    ids = ["hot"] * 3000 + ["warm"] * 400 + [f"t{rnd.randint(0, 4000)}" for _ in range(16000)]
    ids += [None] * 100
    rows = [(1, i) for i in ids]
    df = spark.createDataFrame(rows, "listener_id bigint, track_id string").repartition(6)
    got = {r.track_id: r.est_plays for r in approx_top_tracks(df).collect()}
    true = Counter(i for i in ids if i is not None)
    n = sum(true.values())
    assert len(got) <= 100
    assert {k for k, c in true.items() if c > n / 100} <= set(got)
    for k, est in got.items():
        assert true[k] >= n / 1000
        assert abs(est - true[k]) <= n / 1000


def test_distinct_tracks_within_two_percent(spark):
    rows = [(1, f"t{i % 5000}") for i in range(20000)] + [(2, "x"), (2, ""), (2, None)]
    df = spark.createDataFrame(rows, "listener_id bigint, track_id string")
    got = {r.listener_id: r.approx_tracks for r in approx_distinct_tracks(df).collect()}
    assert abs(got[1] - 5000) <= 100
    assert got[2] == 2
