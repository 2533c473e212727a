import random

import pyarrow.parquet as pq

from floodlens.operators.ordering import numbered


def test_places_have_no_gaps_and_follow_code_points(spark):
    names = [random.Random(i).choice("aAzZé_ü🙂") * (i % 4) + str(i % 700) for i in range(5000)]
    rows = spark.createDataFrame([(name,) for name in names], "name string").repartition(7)
    found = numbered(rows, "name").orderBy("position").collect()
    assert [row.position for row in found] == list(range(1, 5001))
    assert [row.name for row in found] == sorted(names)
    assert numbered(rows.limit(0), "name").collect() == []
