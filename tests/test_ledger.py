"""Claim-ledger jobs against reference SQL and a brute-force reserve projection."""

from __future__ import annotations

import math

from tessera.operators import reserving
from tessera.plans import ledger
from tests.conftest import assert_matches_sql


def test_earned_premium(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(ledger.earned_premium_by_quarter(spark, d), ledger.EARNED_PREMIUM_SQL, d)


def test_ledger_quality(spark, sf001, odd, scratch):
    for i, d in enumerate((sf001, odd)):
        assert_matches_sql(ledger.claim_ledger_quality(spark, d, out_dir=f"{scratch}/{i}"), ledger.LEDGER_QUALITY_SQL, d)
    q = spark.read.parquet(f"{scratch}/0/quarantine")
    assert {r["reason"] for r in q.select("reason").distinct().collect()} <= {"null_amount", "booked_before_accident"}


def test_triangle_from_transactions(spark, sf001, odd, scratch):
    for i, d in enumerate((sf001, odd)):
        df = ledger.triangle_from_transactions(spark, d, out_dir=f"{scratch}/{i}")
        assert_matches_sql(df, ledger.TRIANGLE_FROM_TRANSACTIONS_SQL, d)


def test_reserve_projection_brute_force(spark, sf001, scratch):
    proj = {(r["program"], r["period_start"]): r for r in
            ledger.reserve_projection(spark, sf001, out_dir=f"{scratch}/p").collect()}
    cells = spark.read.parquet(f"{scratch}/p/triangle").collect()
    by_slice: dict = {}
    for c in cells:
        by_slice.setdefault((c["program"], c["risk_basis"]), []).append(c)
    for (program, basis), rows in by_slice.items():
        val = {(r["period_start"], r["dev_lag"]): r["paid_loss"] for r in rows}
        lags = sorted({r["dev_lag"] for r in rows})
        factors = {}
        for g in lags:
            pairs = [(v, val[(p, g + 3)]) for (p, lg), v in val.items() if lg == g and (p, g + 3) in val]
            den = sum(a for a, _ in pairs)
            factors[g] = (sum(b for _, b in pairs) / den) if pairs and den != 0 else None
        for p in {r["period_start"] for r in rows}:
            last = max((r for r in rows if r["period_start"] == p), key=lambda r: r["evaluation_date"])
            cum = math.prod(f for g, f in factors.items() if g >= last["dev_lag"] and f is not None)
            share = 1 / cum if cum != 0 else None
            got = proj[(program, p)]
            assert got["dev_lag"] == last["dev_lag"]
            if share is None:
                assert got["share"] is None
            else:
                assert math.isclose(got["share"], share, rel_tol=1e-9)
                assert math.isclose(got["ultimate_loss"], last["paid_loss"] / share, rel_tol=1e-9, abs_tol=1e-6)


def test_open_claims_follow_status_changes(spark):
    import datetime as dt
    d = dt.date
    # Made-up ledger: one claim opens, closes, reopens; a second is only ever closed.
    rows = [
        (1, 10, "P", "Accident", d(2024, 1, 5), d(2024, 1, 10), "case_reserve", 100.0, "open"),
        (2, 10, "P", "Accident", d(2024, 1, 5), d(2024, 5, 1), "payment", 40.0, "closed"),
        (3, 10, "P", "Accident", d(2024, 1, 5), d(2024, 9, 1), "case_reserve", 10.0, "reopened"),
        (4, 11, "P", "Accident", d(2024, 2, 1), d(2024, 2, 2), "payment", None, "closed"),
        (4, 11, "P", "Accident", d(2024, 2, 1), d(2024, 2, 2), "payment", None, "closed"),
        (5, 12, "P", "Accident", d(2024, 3, 1), d(2024, 2, 1), "payment", 5.0, "open"),
    ]
    ledger_df = spark.createDataFrame(rows, "txn_id long, claim_id long, program string, risk_basis string, "
                                            "accident_date date, booked_date date, txn_kind string, amount double, "
                                            "claim_status string")
    out = reserving.triangle_from_transactions(ledger_df, None, d(2024, 12, 31))
    got = {r["evaluation_date"]: r for r in out.collect()}
    assert sorted(got) == [d(2024, 3, 31), d(2024, 6, 30), d(2024, 9, 30), d(2024, 12, 31)]
    assert [got[k]["open_claims"] for k in sorted(got)] == [1.0, 0.0, 1.0, 1.0]
    assert [got[k]["reported_claims"] for k in sorted(got)] == [2.0, 2.0, 2.0, 2.0]
    assert [got[k]["paid_loss"] for k in sorted(got)] == [0.0, 40.0, 40.0, 40.0]
    assert [got[k]["reported_loss"] for k in sorted(got)] == [100.0, 140.0, 150.0, 150.0]
    assert [got[k]["dev_lag"] for k in sorted(got)] == [0, 3, 6, 9]


def test_movement_and_ratio_agree_with_projection(spark, sf001, scratch):
    import datetime as dt
    later = {(r["program"], r["period_start"]): r for r in
             ledger.reserve_projection(spark, sf001, out_dir=f"{scratch}/later").collect()}
    earlier = {(r["program"], r["period_start"]): r for r in
               ledger.reserve_projection(spark, sf001, out_dir=f"{scratch}/earlier", as_of=dt.date(2025, 12, 31)).collect()}
    for r in ledger.ledger_reserve_movement(spark, sf001).collect():
        key = (r["program"], r["period_start"])
        assert r["later_ultimate"] == later[key]["ultimate_loss"]
        assert r["earlier_ultimate"] == (earlier[key]["ultimate_loss"] if key in earlier else None)
        reserves = later[key]["reserve"], earlier[key]["reserve"] if key in earlier else None
        assert r["reserve_movement"] == (None if None in reserves else reserves[0] - reserves[1])
    ratios = {(r["program"], r["accident_year"]): r for r in ledger.ultimate_loss_ratio_by_program(spark, sf001).collect()}
    sums: dict = {}
    for (program, start), row in later.items():
        if row["ultimate_loss"] is not None and row["earned_premium"] is not None:
            u, p = sums.get((program, start.year), (0.0, 0.0))
            sums[(program, start.year)] = (u + row["ultimate_loss"], p + row["earned_premium"])
    for key, (u, p) in sums.items():
        assert math.isclose(ratios[key]["later_lr"], 100 * u / p, rel_tol=1e-9)
