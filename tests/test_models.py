"""Held-out quality of the learned models against their simple baselines."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from contrail.plans import models as q
from contrail.plans.flights import FLIGHTS_DEDUP_SQL


def _flights(root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW flight_sightings AS SELECT * FROM read_parquet('{os.path.join(root, 'flight_sightings.parquet')}')")
    return con.sql(FLIGHTS_DEDUP_SQL).df()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_model_beats_median_baseline(spark, data_dir, scale):
    sf001 = os.path.join(data_dir, scale)
    got = q.flight_duration_model(spark, sf001).toPandas()
    f = _flights(sf001)
    f = f[(f.callsign.notna()) & (f.callsign != "") & f.estDepartureAirport.notna() & f.estArrivalAirport.notna()]
    f = f.assign(d=f.lastSeen - f.firstSeen)
    f = f[(f.d > 0) & (f.d <= 86400)]
    split = (pd.Timestamp("2024-03-15") - pd.Timestamp("1970-01-01")).days * 86400
    train, held = f[f.firstSeen < split], f[f.firstSeen >= split]
    assert len(got) == len(held)
    assert got.predicted_seconds.notna().all() and (got.predicted_seconds >= 0).all()

    def lower_median(s):
        v = np.sort(s.to_numpy())
        return float(v[int(np.ceil(0.5 * len(v))) - 1])

    by_cs = train.groupby("callsign").d.apply(lower_median)
    by_pair = train.groupby(["estDepartureAirport", "estArrivalAirport"]).d.apply(lower_median)
    overall = lower_median(train.d)
    base = []
    for r in held.itertuples():
        if r.callsign in by_cs.index:
            base.append(by_cs[r.callsign])
        elif (r.estDepartureAirport, r.estArrivalAirport) in by_pair.index:
            base.append(by_pair[(r.estDepartureAirport, r.estArrivalAirport)])
        else:
            base.append(overall)
    base_mae = np.mean(np.abs(np.array(base) - held.d.to_numpy()))
    model_mae = np.mean(np.abs(got.predicted_seconds - got.actual_seconds))
    assert model_mae <= 1.1 * base_mae, (model_mae, base_mae)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_arrival_imputation_beats_callsign_mode(spark, data_dir, scale):
    sf001 = os.path.join(data_dir, scale)
    got = q.arrival_airport_imputation(spark, sf001).toPandas()
    f = _flights(sf001)
    f = f[f.callsign.notna() & (f.callsign != "")]
    known = f[f.estArrivalAirport.notna()]
    held = known[known.firstSeen % 10 == 0]
    train = known[known.firstSeen % 10 != 0]
    assert len(got) == len(held) + int(f.estArrivalAirport.isna().sum())
    counts = train.groupby(["callsign", "estArrivalAirport"]).size().reset_index(name="n")
    counts = counts.sort_values(["callsign", "n", "estArrivalAirport"], ascending=[True, False, True])
    mode = counts.drop_duplicates("callsign").set_index("callsign").estArrivalAirport
    base_hits = sum(mode.get(r.callsign) == r.estArrivalAirport for r in held.itertuples())
    h = got[got.is_holdout]
    model_hits = int((h.predicted_arrival == h.actual_arrival).sum())
    assert model_hits >= base_hits, (model_hits, base_hits)
    seen = set(train.estArrivalAirport)
    assert set(got.predicted_arrival.dropna()) <= seen
