"""The physical plans have the shape the jobs are designed for."""

from tidepool.plans import access, app

from tests.conftest import data_dir


def final_plan(df) -> str:
    """The adaptive plan as it ran (its final part only)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Final Plan ==")[-1].split("== Initial Plan ==")[0]


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    plan = planned(access.group_sum(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan
    joined = planned(app.os_distinct_users(spark, data_dir("sf0.001")))
    assert "struct<id:bigint,os:string,event:string,uid:string,nu:int>" in joined
    assert "PushedFilters: [IsNotNull(event), EqualTo(event,startup)" in joined


def test_group_sum_aggregates_before_the_shuffle(spark):
    plan = planned(access.group_sum(spark, data_dir("sf0.001")))
    assert "partial_sum" in plan


def test_running_aggregate_scans_and_shuffles_the_rows_once(spark):
    plan = final_plan(access.running_reduce(spark, data_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_limit_is_a_top_k(spark):
    assert "TakeOrderedAndProject" in planned(app.limit_rows(spark, data_dir("sf0.001")))


def test_flagship_reduces_products_before_the_join(spark):
    from tidepool.operators import joins
    folder = data_dir("sf0.001")
    plan = planned(joins.joined_startup_counts(app.events(spark, folder), app.products(spark, folder)))
    assert "partial_count" in plan and "partial_sum" in plan


def test_only_events_that_may_have_copies_are_shuffled_whole(spark):
    plan = planned(app.app_events_without_retries(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning(device") == 1
    assert "getbit(_marks" in plan[plan.index("Exchange hashpartitioning(device"):]
