"""Every query with a SQL statement of its rows returns exactly those rows,
on the smallest generated tables and on the tables with nulls, repeated rows
and repeated keys."""

import pytest

from tests.conftest import duck_for, duck_rows, spark_rows
from tests.query_sql import QUERIES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(data_dir):
    return duck_for(data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_dir, duck, name):
    job, sql = QUERIES[name]
    assert spark_rows(job(spark, data_dir)) == duck_rows(duck, sql)
