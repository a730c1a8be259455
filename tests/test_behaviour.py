"""Reports on behaviour: against reference SQL, and on small rows made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shopstream import jobs
from shopstream.operators import behaviour, experiments, visits
from shopstream.operators.silver import build_silver
from shopstream.schema import EVENT_SCHEMA
from tests.compare import assert_same, duck

CASES = {
    "abandoned_carts": (jobs.abandoned_carts, behaviour.ABANDONED_CARTS_SQL),
    "search_revenue": (jobs.search_revenue, behaviour.SEARCH_REVENUE_SQL),
    "user_retention": (jobs.user_retention, behaviour.USER_RETENTION_SQL),
    "bot_accounts": (jobs.bot_accounts, behaviour.BOT_ACCOUNTS_SQL),
    "user_visits": (jobs.user_visits, visits.USER_VISITS_SQL),
    "experiment_results": (jobs.experiment_results, experiments.EXPERIMENT_RESULTS_SQL),
    "bought_together": (jobs.bought_together, behaviour.BOUGHT_TOGETHER_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), duck(small_dir), sql)


def _event(time, user, kind, product=None, query=None):
    amount = (1, Decimal("5.00")) if product else (None, None)
    return (time, user, "s_1", kind, product, *amount, None, query)


def _silver(spark, events):
    return build_silver(spark.createDataFrame(events, EVENT_SCHEMA))


def test_purchase_is_credited_to_latest_earlier_search(spark):
    events = [
        _event("2025-03-01T10:00:00Z", "u_1", "search", query=" Red  SHOES"),
        _event("2025-03-01T10:00:00+00:00", "u_1", "search", query="blue"),  # same time: the lesser text counts
        _event("2025-03-03T09:00:00Z", "u_1", "purchase", "p_1"),  # carried over two days
        _event("2025-03-03T09:00:00Z", "u_1", "search", query="tent"),  # not strictly before
        _event("2025-03-03T09:00:01Z", "u_1", "purchase", "p_1"),
        _event("junk", "u_1", "purchase", "p_2"),
        _event("2025-03-03T09:00:00Z", "u_2", "purchase", "p_1"),
    ]
    found = {r.search_text: (r.searches, r.purchases, r.revenue) for r in behaviour.search_revenue(_silver(spark, events)).collect()}
    five = Decimal("5.00")
    assert found == {"blue": (1, 1, five), "red shoes": (1, 0, 0), "tent": (1, 1, five), None: (0, 2, 2 * five)}


def test_cart_is_open_after_the_last_purchase_or_removal(spark):
    events = [
        _event("2025-03-01T10:00:00Z", "u_1", "add_to_cart", "p_1"),
        _event("2025-03-01T11:00:00Z", "u_1", "purchase", "p_1"),
        _event("2025-03-01T12:00:00Z", "u_1", "add_to_cart", "p_1"),
        _event("2025-03-01T12:00:00Z", "u_2", "add_to_cart", "p_1"),
        _event("2025-03-01T12:00:00Z", "u_2", "remove_from_cart", "p_1"),  # at the same time: settled
    ]
    found = behaviour.abandoned_carts(_silver(spark, events)).collect()
    assert [(r.user_id, r.quantity, r.first_added) for r in found] == [("u_1", 1, found[0].last_added)]


def test_reports_take_an_empty_log(spark):
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    silver = build_silver(empty)
    for report in (behaviour.abandoned_carts, behaviour.search_revenue, behaviour.bot_accounts):
        assert report(silver).collect() == []
    assert behaviour.user_retention(empty).collect() == behaviour.bought_together(empty).collect() == []


def test_visits_go_on_over_hours_and_short_pauses(spark):
    times = ["10:00:00", "10:30:00", "10:59:59", "11:29:59", "12:00:00", "23:40:00", "23:40:00", "24"]
    events = [_event(f"2025-03-01T{time}Z" if time != "24" else "2025-03-02T00:10:00Z", "u_1", "page_view", f"p_{n % 2}") for n, time in enumerate(times)]
    found = visits.user_visits(_silver(spark, events + [_event("?", "u_1", "page_view")])).orderBy("started_at").collect()
    assert [(str(x.started_at.time()), str(x.ended_at.time()), x.events, x.products) for x in found] == [
        ("10:00:00", "11:29:59", 4, 2), ("12:00:00", "12:00:00", 1, 1), ("23:40:00", "00:10:00", 3, 2),
    ]


def test_experiment_without_enough_users_has_no_interval(spark):
    silver = _silver(spark, [_event("2025-03-01T10:00:00Z", user, "purchase", "p_1") for user in ("u_1", "u_2", "u_4")])
    users = experiments.user_metrics(silver)
    for row in experiments.experiment_results(users, experiments.odd_ids(users.user_id), ["revenue"]).collect():
        assert (row.control_users, row.treatment_users, row.difference) == (2, 1, 0)
        assert row.ci_low is None and row.ci_high is None and row.significant is None
