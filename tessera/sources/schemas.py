"""Declared schemas of the input tables, so no job relies on inference."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_DATE, _TS = T.DateType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MEASURES = ["earned_premium", "paid_loss", "reported_loss", "reported_claims", "open_claims"]
"""The five base measures of a triangle cell, in storage order."""

CELL_VALUES = _struct(*[(m, _D) for m in MEASURES])

SITE_HITS = _struct(
    ("hit_id", _L), ("event_ts", _TS), ("received_ts", _TS), ("domain", _S), ("visitor_id", _L),
    ("visit_id", _L), ("hit_type", _S), ("path", _S), ("referrer", _S), ("user_agent", _S),
)

DOMAIN_SNAPSHOTS = _struct(
    ("snapshot", _S), ("snapshot_date", _DATE), ("source_file", _S), ("line_no", _I), ("domain", _S),
    ("visits", _L), ("pageviews", _L),
)

SNAPSHOT_CSV = _struct(("domain", _S), ("visits", _L), ("pageviews", _L))
"""One downloaded snapshot file: a header line, then domain, visits, pageviews."""

SNAPSHOT_LINES_CSV = _struct(("source_file", _S), ("line_no", _I), ("domain", _S), ("visits", _L), ("pageviews", _L))
"""A downloaded snapshot that also tells the file and line of each listing."""

CLAIM_TRANSACTIONS = _struct(
    ("txn_id", _L), ("claim_id", _L), ("program", _S), ("risk_basis", _S), ("accident_date", _DATE),
    ("booked_date", _DATE), ("txn_kind", _S), ("amount", _D), ("claim_status", _S), ("loaded_ts", _TS),
)

PREMIUM_MONTHS = _struct(("policy_id", _L), ("program", _S), ("earned_month", _DATE), ("earned_premium", _D))

TRIANGLE_CELLS = _struct(
    ("cell_row_id", _L), ("cedent", _S), ("risk_basis", _S), ("period_start", _DATE), ("period_end", _DATE),
    ("evaluation_date", _DATE), *[(m, _D) for m in MEASURES], ("received_ts", _TS),
)

TRIANGLE_DOC_CELL = _struct(
    ("period_start", _DATE), ("period_end", _DATE), ("evaluation_date", _DATE), ("values", CELL_VALUES),
)

TRIANGLE_DOCS = _struct(
    ("doc_id", _L), ("cedent", _S), ("received_ts", _TS),
    ("slices", T.ArrayType(_struct(("risk_basis", _S), ("cells", T.ArrayType(TRIANGLE_DOC_CELL))))),
)

TRIANGLE_JSON = _struct(("cedent", _S), ("risk_basis", _S), ("cells", T.ArrayType(TRIANGLE_DOC_CELL)))
"""One exported slice document: its key and its sorted cells."""

LONG_CELLS = _struct(
    ("cedent", _S), ("period_start", _DATE), ("period_end", _DATE), ("evaluation_date", _DATE),
    ("risk_basis", _S), ("field", _S), ("value", _D),
)

COMPLAINTS = _struct(
    ("complaint_id", _L), ("received", _DATE), ("company", _S), ("product", _S), ("sub_product", _S),
    ("issue", _S), ("state", _S), ("submitted_via", _S), ("responded", _B), ("narrative", _S),
)

AREA_FEATURES = [
    "n00200", "a00200", "n00600", "a00600", "n01000", "a01000",
    "n03230", "a03230", "n18425", "a18425", "schf", "n11070",
]

AREA_PROFILES = _struct(
    ("area_id", _L), ("area_code", _S), ("state", _S), ("returns", _L), ("population", _L),
    ("gross_income", _D), *[(f, _D) for f in AREA_FEATURES],
)

AREA_VOTES = _struct(("area_id", _L), ("votes_a", _L), ("votes_b", _L), ("votes_other", _L), ("votes_total", _L))

FUNDING_SOURCES = ["federal", "state_local", "business", "nonprofit", "institutional", "other_sources"]
FUNDING_FIELDS = FUNDING_SOURCES + ["life_sciences", "engineering", "physical_sciences"]

RESEARCH_FUNDING = _struct(
    ("institution_id", _L), ("institution", _S), ("state", _S), ("survey_rank", _I),
    *[(f, _D) for f in FUNDING_FIELDS],
)

REGISTRATIONS = _struct(
    ("reg_id", _L), ("name", _S), ("sex", _S), ("fixed", _B), ("breed", _S), ("age", _I), ("issued", _DATE),
)

GAME_FORECASTS = _struct(
    ("season_id", _L), ("season_year", _I), ("source", _S), ("team", _S), ("round", _I),
    ("probability", _D), ("won", _B), ("score", _I),
)

PAGES = _struct(("page_id", _L), ("url", _S), ("html", _S))

POSTS = _struct(
    ("post_id", _L), ("url", _S), ("title", _S), ("published", _TS), ("modified", _TS), ("draft", _B),
    ("external_url", _S), ("categories", T.ArrayType(_S)), ("tags", T.ArrayType(_S)),
)

BORDEREAUX = _struct(
    ("line_id", _L), ("source_file", _S), ("cedent", _S), ("basis", _S), ("quarter", _S), ("months", _S), ("premium", _S),
    ("paid", _S), ("incurred", _S), ("claims_reported", _S), ("claims_open", _S), ("received_ts", _TS),
)

TABLES: dict[str, T.StructType] = {
    "site_hits": SITE_HITS,
    "domain_snapshots": DOMAIN_SNAPSHOTS,
    "claim_transactions": CLAIM_TRANSACTIONS,
    "premium_months": PREMIUM_MONTHS,
    "triangle_cells": TRIANGLE_CELLS,
    "triangle_docs": TRIANGLE_DOCS,
    "complaints": COMPLAINTS,
    "area_profiles": AREA_PROFILES,
    "area_votes": AREA_VOTES,
    "research_funding": RESEARCH_FUNDING,
    "registrations": REGISTRATIONS,
    "game_forecasts": GAME_FORECASTS,
    "pages": PAGES,
    "posts": POSTS,
    "bordereaux": BORDEREAUX,
}
