"""Jobs that plain SQL can state, checked against that SQL run in DuckDB."""

import pytest

from feedlearn.plans import  records
from tests.compare import assert_same
from tests.conftest import tables


def test_label_distribution_comes_in_order(spark):
    folder = tables("sf0.01")
    assert_same(records.label_distribution(spark, folder), folder, records.LABEL_DISTRIBUTION_SQL, ordered=True)
