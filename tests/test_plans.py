"""Plan shape of the flagship cleaner: pruned, pushed-down scan and one shuffle."""

from __future__ import annotations

from postwash.plans import transforms


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_posts_has_one_shuffle_and_a_pruned_scan(spark, sf001):
    plan = _plan(transforms.clean_posts_job(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EqualTo(topic,redditData)" in plan
    assert "ReadSchema: struct<topic:string,value:binary>" in plan or \
        "struct<topic:string,value:binary>" in plan
    assert plan.count("ArrowEvalPython") == 1


def test_top_communities_reads_two_columns(spark, sf001):
    from postwash.plans import reports

    plan = _plan(reports.top_communities_job(spark, sf001))
    assert "struct<id:string,subreddit:string>" in plan
