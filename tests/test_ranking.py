"""Gap-free ranks within groups, including a NULL group and ties broken by value."""

from pyspark.sql import functions as F

from marketbars.operators.ranking import row_number_within


def test_ranks_within_groups(spark):
    rows = [("a", "x", 3), ("a", "y", 3), ("a", "z", 9), ("b", "x", 1), (None, "q", 2),
            (None, "r", 5)] + [("c", f"v{i:03d}", i % 4) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, value string, n long").repartition(7)
    ranked = row_number_within(df, ["g"], [F.col("n").desc(), F.col("value").asc()], "rank")
    got = {(r.g, r.value): r.rank for r in ranked.collect()}
    assert got[("a", "z")] == 1 and got[("a", "x")] == 2 and got[("a", "y")] == 3
    assert got[("b", "x")] == 1
    assert got[(None, "r")] == 1 and got[(None, "q")] == 2
    c = sorted((got[("c", f"v{i:03d}")], -(i % 4), f"v{i:03d}") for i in range(200))
    assert [r for r, _, _ in c] == list(range(1, 201))
    assert [(n, v) for _, n, v in c] == sorted((-(i % 4), f"v{i:03d}") for i in range(200))
