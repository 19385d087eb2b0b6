"""Plan checks: filters reach the scan, no Cartesian products, no row-at-a-time Python."""

from __future__ import annotations

from compare import data_dir

from eventmarts import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_scan_pushes_date_filter(spark):
    text = plan(jobs.message_window_scan(spark, data_dir("sf0.001")))
    assert "PushedFilters" in text and "date" in text.split("PushedFilters")[1][:400]


def test_tag_candidates_read_only_needed_columns(spark):
    from eventmarts.plans import tags

    ev = jobs.events(spark, data_dir("sf0.001"))
    text = plan(tags.tag_candidates(ev, jobs.verified(spark, data_dir("sf0.001")), jobs.RUN_DATE, 7, 100))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "message_from" in schema and "tags" in schema and "reaction_type" not in schema


def test_marts_avoid_cartesian_products_and_python_rows(spark):
    folder = data_dir("sf0.001")
    for name in ("user_interests_d28", "contact_interests", "subscription_interests", "nearby_user_pairs", "friend_recommendations"):
        text = plan(getattr(jobs, name)(spark, folder))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name
        assert "BatchEvalPython" not in text, name


def test_top_k_is_pushed_below_the_shuffle(spark):
    text = plan(jobs.post_interests(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_interests_of_many_dates_are_shuffled_once_by_user(spark):
    from eventmarts.plans import interests

    ev = jobs.events(spark, data_dir("sf0.001"))
    text = plan(interests.user_interests_range(ev, jobs.BACKFILL_FIRST, jobs.BACKFILL_LAST, 28))
    assert "hashpartitioning(user_id" in text and "hashpartitioning(run_date" not in text


def _broadcasts(spark, monkeypatch, module, run) -> int:
    """How many of the stages that ``run`` stores are planned with a broadcast join."""
    plans = []
    store = module.materialize
    monkeypatch.setattr(module, "materialize", lambda df, *a: (plans.append(plan(df)), store(df, *a))[1])
    run()
    assert plans
    return sum("BroadcastHashJoin" in p for p in plans)


def test_rounds_over_graphs_broadcast_nothing(spark, monkeypatch):
    from eventmarts.plans import communities, graph

    edges = spark.createDataFrame([(1, 2, 3.0), (2, 3, 1.0), (1, 3, 2.0), (3, 4, 1.0), (4, 5, 4.0)], "a long, b long, weight double")
    assert _broadcasts(spark, monkeypatch, communities, lambda: communities.communities(edges)) == 0
    likes = edges.toDF("src", "dst", "w")
    assert _broadcasts(spark, monkeypatch, graph, lambda: graph.pagerank(likes)) == 0
