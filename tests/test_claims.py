"""Claim frequency, settlement and the standard error of reserves."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tessera.operators import reserving
from tessera.plans import ledger
from tests.conftest import assert_matches_sql


def test_frequency_and_settlement(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(ledger.claim_frequency_by_program(spark, d), ledger.CLAIM_FREQUENCY_SQL, d)
        assert_matches_sql(ledger.claim_settlement_curve(spark, d), ledger.SETTLEMENT_CURVE_SQL, d)


def test_settlement_waits_for_the_last_reopening(spark):
    d = dt.date
    # Made-up ledger: claim 1 settles for good in May, claim 2 stays open, claim 3 closes in the month of its report.
    rows = [(1, 1, d(2024, 1, 9), "open"), (2, 1, d(2024, 2, 1), "closed"), (3, 1, d(2024, 3, 1), "reopened"),
            (4, 1, d(2024, 5, 1), "closed"), (5, 1, d(2024, 6, 1), "closed"), (6, 2, d(2024, 4, 1), "open"),
            (7, 3, d(2024, 2, 2), "closed"), (7, 3, d(2024, 2, 2), "closed"), (8, 2, d(2024, 8, 1), "closed")]
    df = spark.createDataFrame([("P", d(2024, 1, 1), *r) for r in rows], "program string, accident_date date, "
                               "txn_id long, claim_id long, booked_date date, claim_status string")
    got = [tuple(r)[1:] for r in reserving.settlement_curve(df, d(2024, 6, 30)).orderBy("age").collect()]
    assert [r[:3] for r in got] == [(0, 3, 1), (1, 2, 0), (2, 2, 0), (3, 1, 0), (4, 1, 1)]
    assert [r[3] for r in got] == pytest.approx([2 / 3, 2 / 3, 2 / 3, 2 / 3, 0])


def _standard_errors(cells: list, factors: dict) -> dict:
    """Mack's formula, period by period, for the cells of one slice."""
    value = {(c["period_start"], c["dev_lag"]): c["paid_loss"] for c in cells}
    last = max(lag for _, lag in value)
    volume, spread = {}, {}
    for k in range(0, last, 3):
        pairs = [(v, value[p, k + 3]) for (p, lag), v in value.items() if lag == k and (p, k + 3) in value]
        volume[k] = sum(a for a, _ in pairs)
        off = [(b - factors[k] * a) ** 2 / a for a, b in pairs if a > 0] if factors[k] is not None else []
        a, b = spread.get(k - 6), spread.get(k - 3)
        if len(off) > 1:
            spread[k] = sum(off) / (len(off) - 1)
        elif len(off) == 1 and a is not None and b is not None:
            spread[k] = min(a, b, b * b / a) if a else 0.0
    out = {}
    for period in {p for p, _ in value}:
        edge = max(lag for p, lag in value if p == period)
        amount, total = value[period, edge], 0.0
        for k in range(edge, last, 3):
            if k not in spread or min(factors[k] or 0, amount, volume[k]) <= 0:
                total = None
                break
            total += spread[k] / factors[k] ** 2 * (1 / amount + 1 / volume[k])
            amount *= factors[k]
        out[period] = total
    return out


def test_reserve_uncertainty_brute_force(spark, sf001, odd, scratch):
    errors = 0
    for i, d in enumerate((sf001, odd)):
        got = ledger.reserve_uncertainty(spark, d, out_dir=f"{scratch}/{i}").collect()
        cells = spark.read.parquet(f"{scratch}/{i}/triangle").collect()
        pattern = spark.read.parquet(f"{scratch}/{i}/pattern").collect()
        assert len(got) == len({(c["program"], c["risk_basis"], c["period_start"]) for c in cells})
        for key in {(r["program"], r["risk_basis"]) for r in got}:
            mine = [c for c in cells if (c["program"], c["risk_basis"]) == key]
            factors = {p["dev_lag"]: p["factor"] for p in pattern if (p["program"], p["risk_basis"]) == key}
            variance = _standard_errors(mine, factors)
            for r in (r for r in got if (r["program"], r["risk_basis"]) == key):
                expected = variance[r["period_start"]]
                if expected is None or r["ultimate_loss"] is None:
                    assert r["standard_error"] is None
                else:
                    assert math.isclose(r["standard_error"], r["ultimate_loss"] * math.sqrt(expected), rel_tol=1e-6, abs_tol=0.011)
                    errors += r["standard_error"] > 0
    assert errors
