"""Properties: rules against a plain-Python statement of them, and invariances of the loads."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings, strategies as st

from hujan.operators import loading, quality
from hujan.plans import loads
from hujan.schemas import ARCHIVE_RESPONSES, CITIES, RAW_READINGS

L = dt.datetime(2026, 7, 9, 1, 0)
FIELDS = ["temp_max_c", "temp_min_c", "temp_mean_c", "rainfall_mm"]


def text(x: float) -> str:
    """Shortest round-trip digits, positional, at least one digit after the point."""
    s = format(Decimal(repr(x)), "f")
    return s if "." in s else s + ".0"


def expected_reason(row) -> str | None:
    for f, v in zip(FIELDS, row):
        if v is None or math.isnan(v):
            return f"missing value for {f}"
    mx, mn, _, rn = row
    if mn > mx:
        return f"temp_min_c ({text(mn)}) > temp_max_c ({text(mx)})"
    if rn < 0:
        return f"negative rainfall_mm ({text(rn)})"
    return None


def expected_tenths(x: float, precision: int):
    d = Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** (precision - 1) else None


measure = st.one_of(
    st.none(), st.just(float("nan")),
    st.floats(min_value=-60, max_value=60, allow_nan=False).map(lambda v: round(v, 2)),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
    st.sampled_from([0.0, -0.0, -0.04, 40.04, 14.9, 27.25, -27.25, 999.95, 0.14999999999999997]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(measure, measure, measure, measure), min_size=1, max_size=40))
def test_validation_and_rounding_match_plain_python(spark, rows):
    df = spark.createDataFrame([(i, 1, L, "A", "2026-07-08", *r) for i, r in enumerate(rows)], RAW_READINGS)
    got = {r.ingest_seq: r.reason for r in quality.validate_readings(df).collect()}
    assert got == {i: expected_reason(r) for i, r in enumerate(rows)}
    conformed = {r.ingest_seq: r for r in loading.conform_readings(df).collect()}
    for i, r in enumerate(rows):
        if expected_reason(r) is None:
            c = conformed[i]
            assert c.temp_max_c == expected_tenths(r[0], 4)
            assert c.rainfall_mm == expected_tenths(r[3], 6)
        else:
            assert i not in conformed


def test_results_do_not_depend_on_partitioning(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    from hujan.sources import tables
    raw = tables.raw_readings(spark, base)
    cities = tables.cities(spark, base)
    for job in (loading.last_write_wins, quality.load_counts):
        assert sorted(job(raw).collect()) == sorted(job(raw.repartition(13, "city_name")).collect())
    assert sorted(loading.batch_outcomes(raw, cities).collect()) == \
        sorted(loading.batch_outcomes(raw.repartition(5), cities).collect())


def _cities(spark):
    return spark.createDataFrame([(1, "Seremban", Decimal("2.729700"), Decimal("101.938100"),
                                   dt.datetime(2026, 1, 1))], CITIES)


def _responses(spark, items):
    rows = [(i + 1, fid, "Seremban", 1.0, 2.0, start, end, "Asia/Singapore", L, 200, body)
            for i, (fid, start, end, body) in enumerate(items)]
    return spark.createDataFrame(rows, ARCHIVE_RESPONSES)


# Archive bodies made up for the test.
def _body(days, values):
    return json.dumps({"daily": {"time": days, "temperature_2m_max": [v + 5 for v in values],
                                 "temperature_2m_min": [v - 5 for v in values],
                                 "temperature_2m_mean": values, "precipitation_sum": [1.0] * len(days)}})


def _snapshot(store):
    return sorted((r.city_id, r.reading_date, r.temp_max_c, r.temp_min_c, r.temp_mean_c, r.rainfall_mm)
                  for r in store.read().collect())
