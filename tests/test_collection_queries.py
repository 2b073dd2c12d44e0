import os

import pytest

from contrail.plans import collection as q
from tests.sql_check import assert_same_rows

CASES = [
    (q.airport_window_plan, q.AIRPORT_WINDOW_PLAN_SQL),
    (q.global_window_plan, q.GLOBAL_WINDOW_PLAN_SQL),
    (q.fan_out_windows, q.FAN_OUT_WINDOWS_SQL),
    (q.validate_airport_windows, q.VALIDATE_AIRPORT_WINDOWS_SQL),
    (q.validate_global_windows, q.VALIDATE_GLOBAL_WINDOWS_SQL),
    (q.local_to_epoch, q.LOCAL_TO_EPOCH_SQL),
    (q.validate_searches, q.VALIDATE_SEARCHES_SQL),
    (q.normalize_searches, q.NORMALIZE_SEARCHES_SQL),
    (q.zip_search_batches, q.ZIP_SEARCH_BATCHES_SQL),
    (q.search_plan, q.SEARCH_PLAN_SQL),
    (q.search_demand, q.SEARCH_DEMAND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, query, sql):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(query(spark, root), root, sql)
