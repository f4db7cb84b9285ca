"""Tests for each type of data quality check against a generic table."""

import pytest

from dyadlake.operators.quality import define_checks, failing_rows, run_checks
from tests.support import column, records

CHECKS = define_checks("things", not_null=["name"], is_rate=["rate"], unique=["name"])


@pytest.fixture(scope="module")
def things(spark):
    return spark.sql("""
        FROM VALUES (1, 'a', 0D), (2, 'a', 1D), (3, 'a', -0.1D), (4, NULL, 1.1D), (5, NULL, NULL),
                    (6, 'b', double('NaN')) AS things(id, name, rate) SELECT *""")


def test_report_counts_failures(things):
    report = records(run_checks({"things": things}, CHECKS))
    counts = {
        r["check_name"]: (r["n_rows"], r["n_failures"], r["passed"]) for r in report
    }
    assert counts == {
        "not_null": (6, 2, False),
        "is_rate": (6, 3, False),
        "unique": (6, 1, False),
    }


def test_returns_failing_rows_for_each_check(things):
    failing_ids = [column(failing_rows(things, check), "id", "id") for check in CHECKS]
    assert failing_ids == [[4, 5], [3, 4, 6], [1, 2, 3]]


def test_empty_table_passes_all_checks(things):
    report = records(run_checks({"things": things.where("id < 0")}, CHECKS))
    assert [(row["n_rows"], row["passed"]) for row in report] == [(0, True)] * 3


def test_rejects_unknown_check_type(things):
    with pytest.raises(ValueError, match="positive"):
        run_checks({"things": things}, define_checks("things", positive=["id"]))
