from queuestream.plans import reports


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_is_one_parse_without_python_or_shuffle(spark, small_tables):
    plan = physical(reports.envelope_flatten(spark, small_tables))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_queue_filter_and_columns_reach_the_scan(spark, small_tables):
    plan = physical(reports.queue_select(spark, small_tables))
    assert "PushedFilters: [IsNotNull(queue), EqualTo(queue,wagers)]" in plan
    assert "ReadSchema: struct<seq:bigint,queue:string,enqueued_at:timestamp,body:string>" in plan


def test_aggregates_combine_before_the_shuffle(spark, small_tables):
    plan = physical(reports.corrupt_rate_by_queue(spark, small_tables))
    assert "partial_count" in plan
    assert plan.count("from_json(") == 1


def test_ordered_scans_window_by_range_bucket(spark, small_tables):
    for job in (reports.out_of_order_arrivals, reports.type_transition_counts, reports.connector_batches):
        plan = physical(job(spark, small_tables))
        windows = [line for line in plan.split("\n") if "Window [" in line]
        assert windows or job is reports.connector_batches
        assert all("_range_bucket" in line for line in windows), job.__name__


def test_small_dimensions_are_broadcast_not_shuffled(spark, small_tables):
    plan = physical(reports.balance_effect_by_customer(spark, small_tables))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
