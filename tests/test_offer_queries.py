import json
import os

import pytest
from contrail.plans import offers as q
from tests.sql_check import assert_same_rows

CASES = [
    (q.offers_to_segments, q.OFFERS_TO_SEGMENTS_SQL),
    (q.scan_offer_pages, q.SCAN_OFFER_PAGES_SQL),
    (q.offer_page_offsets, q.OFFER_PAGE_OFFSETS_SQL),
    (q.missing_offer_pages, q.MISSING_OFFER_PAGES_SQL),
    (q.route_offer_counts, q.ROUTE_OFFER_COUNTS_SQL),
    (q.cheapest_offer_per_route_day, q.CHEAPEST_OFFER_PER_ROUTE_DAY_SQL),
    (q.offer_price_history_by_route, q.OFFER_PRICE_HISTORY_BY_ROUTE_SQL),
    (q.offer_fare_by_airline, q.OFFER_FARE_BY_AIRLINE_SQL),
    (q.fare_changes, q.FARE_CHANGES_SQL),
    (q.offer_items, q.OFFER_ITEMS_SQL),
    (q.offer_page_quality, q.OFFER_PAGE_QUALITY_SQL),
    (q.offer_schema_drift, q.OFFER_SCHEMA_DRIFT_SQL),
    (q.offered_connections, q.OFFERED_CONNECTIONS_SQL),
    (q.offer_leg_observations, q.OFFER_LEG_OBSERVATIONS_SQL),
    (q.land_offer_pages, q.LAND_OFFER_PAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, query, sql):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(query(spark, root), root, sql)
