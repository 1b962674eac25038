"""Landed-line parsing: every line is loaded or quarantined exactly once, whatever its text."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hydrant import schemas
from hydrant.sources import feeds

# Field texts made up for the test: well-formed values mixed with the kinds of dirt landed files carry.
dates = st.sampled_from(["2025-03-05", "05/03/2025", "2025-02-30", "", " 2025-03-06 ", "31/03/2025", "x", None])
hours = st.sampled_from(["7", "07", "7.0", "23", "24", "-1", "", " 3 ", "7.5", None])
wards = st.sampled_from(["Ward_0000001", " ward_central ", "WARD 0000002", "Ｗard_0000003", "Ward 0000004",
                         "", "  ", None])
meters = st.sampled_from(["MTR_0000000001", "mtr_0000000002  ", "", None])
litres = st.one_of(st.sampled_from(["1.25", "0,50", "", "NaN", "n/a", "-0.10", "1e3", "inf", "12,3,4", None]),
                   st.text(max_size=40))

line = st.tuples(dates, hours, wards, meters, litres)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=30))
def test_each_line_loaded_or_quarantined_once(spark, lines):
    rows = [("f.csv", i, dt.datetime(2025, 3, 31, 1), d, h, w, m, "HH_1", v)
            for i, (d, h, w, m, v) in enumerate(lines)]
    rows += rows[:3]  # copies of lines already landed
    feed = spark.createDataFrame(rows, schemas.METER_FEED)
    checked = feeds.checked(feed, feeds.METER)
    valid = feeds.valid_readings(checked, feeds.METER, with_arrival=True).collect()
    bad = feeds.rejected_lines(checked).collect()
    loaded = {r.line_no for r in valid}
    rejected = {r.line_no for r in bad}
    assert loaded.isdisjoint(rejected)
    assert loaded | rejected == set(range(len(lines)))
    assert len(valid) == len(loaded) and len(bad) == len(rejected)
    for r in valid:
        assert r.date is not None and 0 <= r.hour <= 23
        assert r.village_ward and r.meter_id == r.meter_id.strip().upper()
        assert math.isfinite(r.liters_consumed) and r.liters_consumed >= 0
        assert not r.village_ward.lower().startswith(("ward_", "ward ")) or r.village_ward.startswith("Ward_")
    assert {r.reason for r in bad} <= {"bad_date", "bad_hour", "missing_ward", "missing_meter", "bad_liters"}
    assert all(r.raw_value is None for r in bad if r.reason != "bad_liters")
