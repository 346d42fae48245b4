"""Tests for SQL statements executed in the database, using an embedded instance."""

import pytest

from housebook.catalog import QUERIES
from tests.support import to_tuples


def test_database_sql_accepts_custom_statements(spark, database, empty_dir):
    statements = {"size": "SELECT COUNT(*) AS n FROM mine"}
    result_df = QUERIES["database_sql"](
        spark, empty_dir, None, database, "mine", statements
    )
    assert to_tuples(result_df) == [("size", 0)]
