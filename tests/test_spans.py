"""Reports that read spans of equal days, against the days these stand for."""

from collections import Counter

import pytest

from ledgerlens.plans import activity, learning, marts, transitions
from ledgerlens.plans.models import ModelSet
from tests.cases import GOLDEN_OPTIONS, d, dirty_sources, golden_sources, rows


@pytest.mark.parametrize("sources", [golden_sources, dirty_sources])
def test_spans_hold_every_day_of_the_snapshot(spark, sources):
    models = ModelSet(sources(spark), GOLDEN_OPTIONS)
    assert rows(marts.each_day(models.snapshot_spans).select(marts.SNAPSHOT_COLUMNS)) == rows(models.snapshot)


def test_transitions_are_counted_without_generating_days(spark):
    models = ModelSet(golden_sources(spark), GOLDEN_OPTIONS)
    found = transitions.transition_rates(models.snapshot_spans)
    assert "sequence(" not in found._jdf.queryExecution().optimizedPlan().toString()
    states = {(r.account_id, r.date_day.toordinal()): "closed" if not r.is_account_open else
              "active" if r.is_account_active_last_7_days else "idle" for r in models.snapshot.where("date_day is not null").collect()}
    moves = Counter((states[a, day - 1], state) for (a, day), state in states.items() if (a, day - 1) in states)
    assert {(r.from_state, r.to_state): r.transitions for r in found.collect()} == moves


def test_accounts_whose_rows_disagree_have_no_transitions(spark):
    snapshot = ModelSet(golden_sources(spark), GOLDEN_OPTIONS).snapshot_spans
    other = snapshot.where("account_id = 'a1'").selectExpr("* except (user_id)", "'u9' as user_id")
    found, expected = (transitions.transition_rates(s) for s in (
        snapshot.unionByName(other).union(snapshot), snapshot.where("account_id != 'a1'")))
    assert rows(found) == rows(expected)


def test_closure_features_need_only_the_days_on_which_something_changes(spark):
    models = ModelSet(golden_sources(spark), GOLDEN_OPTIONS)
    day = d("01-09")
    few = marts.on_turning_days(models.snapshot_spans, day)
    assert few.count() < models.snapshot.count()
    features = learning._account_features(few, day, 2)
    assert rows(features) == rows(learning._account_features(models.snapshot, day, 2))
    assert {r.account_id: r.label for r in features.collect()} == {"a1": 0.0, "a3": 1.0}


@pytest.mark.parametrize("sources", [golden_sources, dirty_sources])
def test_spans_cut_into_months_hold_the_same_days(spark, sources):
    models = ModelSet(sources(spark), GOLDEN_OPTIONS.with_(as_of=d("03-05")))
    days = marts.each_day(marts.in_months(models.snapshot_spans))
    assert rows(days.select(marts.SNAPSHOT_COLUMNS)) == rows(models.snapshot)
    assert days.where("not month <=> trunc(date_day, 'month')").isEmpty()
    by_user = activity.user_daily_status(activity.days_by_user(models.snapshot_spans, 5), "month")
    assert rows(by_user) == rows(activity.user_daily_status(models.snapshot))
