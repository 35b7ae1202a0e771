from ledgerwatch.operators.relational import rows_occurring_once


def test_rows_in_both_tables_or_repeated_are_dropped(spark):
    a = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "code string, v int")
    b = spark.createDataFrame([(None, "b"), (4, "d")], "v int, code string")
    assert sorted(map(tuple, rows_occurring_once(a, b).collect())) == [("c", 3), ("d", 4)]
