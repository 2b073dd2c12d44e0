import os

import pytest

from contrail.plans import codelists as q
from tests.sql_check import assert_same_rows

CASES = [
    (q.scan_airport_lines, q.SCAN_AIRPORT_LINES_SQL),
    (q.scan_airline_lines, q.SCAN_AIRLINE_LINES_SQL),
    (q.airports_snapshot, q.AIRPORTS_SNAPSHOT_SQL),
    (q.airlines_snapshot, q.AIRLINES_SNAPSHOT_SQL),
    (q.airport_code_conflicts, q.AIRPORT_CODE_CONFLICTS_SQL),
    (q.airline_code_conflicts, q.AIRLINE_CODE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, query, sql):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(query(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dimension_history_matches_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same_rows(q.airport_dimension_history(spark, root), root, q.AIRPORT_DIMENSION_HISTORY_SQL)
