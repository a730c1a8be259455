"""Dedup against a brute-force version of the rule, on random made-up events."""

from __future__ import annotations

import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopstream.operators.silver import dedup_events
from shopstream.schema import EVENT_FIELDS, EVENT_SCHEMA

_TEXT = st.sampled_from([None, "", "a", "b", "B", "b "])
_EVENT = st.tuples(
    st.sampled_from([None, "2025-03-01T00:00:00Z", "2025-03-01 00:00:00", "bad"]),
    st.sampled_from(["u_1", "u_2", ""]),
    st.sampled_from([None, "s_1"]),
    st.sampled_from(["page_view", "purchase", "search"]),
    st.sampled_from([None, "p_1", "p_2"]),
    st.sampled_from([None, 0, 1, 3]),
    st.sampled_from([None, Decimal("0.00"), Decimal("9.99"), Decimal("10.00")]),
    _TEXT,
    _TEXT,
)


def brute_force(rows):
    """One row per key; the survivor maximizes (price, quantity, category,
    search_query) field by field with NULL below every value."""
    best = {}
    for r in rows:
        key = (r[1], r[2], r[0], r[3], r[4])
        rank = tuple((v is not None, v if v is not None else 0 if i < 2 else "") for i, v in
                     enumerate((r[6], r[5], r[7], r[8])))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return sorted((r for _, r in best.values()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_EVENT, min_size=1, max_size=30))
def test_dedup_matches_brute_force_and_ignores_order(spark, rows):
    expected = brute_force(rows)
    got = sorted((tuple(r) for r in dedup_events(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()), key=repr)
    assert got == expected
    shuffled = rows * 2
    random.Random(len(rows)).shuffle(shuffled)
    again = dedup_events(dedup_events(spark.createDataFrame(shuffled, EVENT_SCHEMA)).select(*EVENT_FIELDS))
    assert sorted((tuple(r) for r in again.collect()), key=repr) == expected
