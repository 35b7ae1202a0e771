import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwatch.sources.sinks import read_report, replace_partitions, replace_since

SCHEMA = "dtdate date, k string, v int"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _content(spark, path):
    return sorted(tuple(r) for r in read_report(spark, path, _rows(spark, []).schema).collect())


D1, D2, D3 = dt.date(2020, 10, 1), dt.date(2020, 10, 2), dt.date(2020, 10, 3)


def test_replace_day_keeps_other_days_and_reruns_are_stable(spark, tmp_path):
    path = str(tmp_path / "report")
    replace_partitions(_rows(spark, [(D1, "a", 1), (D2, "b", 2)]), path, "dtdate", [D1, D2])
    replace_partitions(_rows(spark, [(D1, "c", 3)]), path, "dtdate", [D1])
    first = _content(spark, path)
    assert first == [(D1, "c", 3), (D2, "b", 2)]
    replace_partitions(_rows(spark, [(D1, "c", 3)]), path, "dtdate", [D1])
    assert _content(spark, path) == first


def test_an_empty_result_clears_its_day(spark, tmp_path):
    path = str(tmp_path / "report")
    replace_partitions(_rows(spark, [(D1, "a", 1), (D2, "b", 2)]), path, "dtdate", [D1, D2])
    replace_partitions(_rows(spark, []), path, "dtdate", [D2])
    assert _content(spark, path) == [(D1, "a", 1)]


def test_a_failing_computation_leaves_the_old_day(spark, tmp_path):
    path = str(tmp_path / "report")
    replace_partitions(_rows(spark, [(D1, "a", 1)]), path, "dtdate", [D1])
    broken = _rows(spark, [(D1, "x", 9)]).withColumn("v", F.raise_error(F.lit("computation failed")).cast("int"))
    with pytest.raises(Exception):
        replace_partitions(broken, path, "dtdate", [D1])
    assert _content(spark, path) == [(D1, "a", 1)]


def test_rows_outside_the_listed_days_are_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        replace_partitions(_rows(spark, [(D3, "a", 1)]), str(tmp_path / "r"), "dtdate", [D1])


def test_replace_since_removes_later_loads(spark, tmp_path):
    path = str(tmp_path / "loads")
    schema = spark.createDataFrame([], "k string, v int, load_date date").schema
    for day, k in [(D1, "a"), (D2, "b"), (D3, "c")]:
        replace_since(spark.createDataFrame([(k, 1)], "k string, v int"), path, "load_date", day, schema)
    replace_since(spark.createDataFrame([("z", 2)], "k string, v int"), path, "load_date", D2, schema)
    got = sorted(tuple(r) for r in read_report(spark, path, schema).collect())
    assert got == [("a", 1, D1), ("z", 2, D2)]
