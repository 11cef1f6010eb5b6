import random

from pyspark.sql import functions as F

from playlog.operators.ranking import row_numbers


def test_row_numbers_match_brute_force_with_a_frequent_value(spark):
    rnd = random.Random(7)
    rows = [(0 if rnd.random() < 0.4 else rnd.randint(1, 30), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "v int, id int").repartition(5)
    got = row_numbers(df, "rn", [F.col("v").desc(), F.col("id")], partitions=6)
    expected = {row: n for n, row in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])), 1)}
    assert {(r.v, r.id): r.rn for r in got.collect()} == expected
