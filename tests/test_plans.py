"""Plan shape: pruning, one shuffle for profiles, broadcast postcodes, Python only in the fold."""

from cardscreen.operators.profile import card_profile
from cardscreen.operators.rules import screening_frame, stateless_verdict
from cardscreen.operators.scoring import SORT_COLUMNS
from cardscreen.plans import jobs
from cardscreen.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_trims_before_its_single_shuffle(spark, sf001):
    plan = _plan(card_profile(read_table(spark, sf001, "txn_history")))
    assert "WindowGroupLimit" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    # Only the columns the profile needs are read.
    assert "member_id" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "pos_id" not in plan


def test_stateless_rules_stay_in_the_jvm_and_broadcast_postcodes(spark, sf001):
    screen = screening_frame(
        read_table(spark, sf001, "txn_messages"), jobs.assembled_lookup(spark, sf001), jobs.coordinates(spark, sf001)
    )
    df = stateless_verdict(screen)
    df.collect()
    plan = _plan(df)
    assert "Python" not in plan and "MapInArrow" not in plan
    assert "BroadcastHashJoin" in plan


def test_scoring_runs_python_only_in_the_fold(spark, sf001):
    df = jobs.scored(spark, sf001)
    plan = _plan(df)
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert SORT_COLUMNS[0] == "card_id"
