"""Running figures cut into many id ranges, and the application funnel."""

import pytest

from clickfold.operators import records
from clickfold.plans import reports, reports_sql

from helpers import assert_same, spark_rows, sql_rows


@pytest.mark.parametrize("tables_dir", ["sf0.001", "odd"])
def test_application_funnel(spark, data_dir, tables_dir):
    root = f"{data_dir}/{tables_dir}"
    assert_same(spark_rows(reports.application_funnel(spark, root)), sql_rows(root, reports_sql.APPLICATION_FUNNEL_SQL))
