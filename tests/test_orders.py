from conftest import assert_same_rows, duck_rows

from ledgerwatch.plans import orders, reference_sql


def test_fee_mismatch_matches_reference_sql(spark, sf001, scratch_dir):
    got = orders.run_fee_mismatch(spark, sf001, "2020-10-04", report_dir=scratch_dir)
    assert got.columns == orders.MISMATCH_COLUMNS
    assert_same_rows(got, duck_rows(sf001, reference_sql("fee_mismatch")))
