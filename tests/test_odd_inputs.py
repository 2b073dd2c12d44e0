"""Inputs that are valid but unusual; all rows are made up for the tests."""

import pytest

from contrail.operators.network import connected_components
from contrail.operators.upsert import merge_flights, read_flights
from contrail.sources.offers import parse_pages
from contrail.streaming.sources import table_stream


def test_a_value_of_another_type_costs_only_its_own_field(spark):
    bodies = {
        "decimal fare": '{"searchId": "a", "items": [{"item": {"id": "x", "priceDetail": {"adultTotal": 12.5}}}]}',
        "quoted count": '{"searchId": "b", "pagination": {"pageCount": "12"}, "items": [{"item": {"id": "y"}}]}',
        "other fields": '{"unknown": 1}',
        "no fields": "{}",
        "cut off": '{"searchId": "c", "items": [{"item"',
        "array": "[1]",
        "text": "oops",
        "empty": "",
        "blank": "  ",
        "null": None,
    }
    pages = parse_pages(spark.createDataFrame(list(bodies.items()), "name string, body string"))
    rows = {r["name"]: r for r in pages.select("name", "parsed", "page.items.item.id").collect()}
    assert {n for n, r in rows.items() if r["parsed"]} == {"decimal fare", "quoted count", "other fields", "no fields"}
    assert rows["decimal fare"]["id"] == ["x"] and rows["quoted count"]["id"] == ["y"]


def test_batches_of_one_landing_date_add_up(spark, tmp_path):
    schema = (
        "icao24 string, firstSeen long, lastSeen long, estDepartureAirport string, "
        "estArrivalAirport string, callsign string, source_file string"
    )
    first = spark.createDataFrame([("a1", 1, 5, None, None, "X1", "f1"), ("a2", 1, 5, None, None, "X2", "f1")], schema)
    second = spark.createDataFrame([("A1", 1, 9, None, None, "X1", "f2"), ("a3", 1, 5, None, None, "X3", "f2")], schema)
    for batch in (second, first, second):
        merge_flights(spark, str(tmp_path), batch, "2024-01-05")
    found = {(r["icao24"], r["lastSeen"]) for r in read_flights(spark, str(tmp_path)).collect()}
    assert found == {("a1", 9), ("a2", 5), ("a3", 5)}


@pytest.mark.parametrize("parts", [None, 3])
def test_streams_read_a_table_of_one_file_or_many(spark, tmp_path, parts):
    rows = spark.range(100)
    if parts:
        rows.repartition(parts).write.parquet(f"{tmp_path}/things.parquet")
    else:
        rows.toPandas().to_parquet(f"{tmp_path}/things.parquet")
    stream = table_stream(spark, str(tmp_path), "things")
    out = f"{tmp_path}/out"
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start(out)
    query.awaitTermination()
    assert spark.read.parquet(out).count() == 100


def test_unsettled_components_are_an_error(spark):
    edges = spark.createDataFrame([(f"A{i}", f"A{i + 1}") for i in range(6)], "src string, dst string")
    with pytest.raises(RuntimeError):
        connected_components(edges, max_rounds=2)
