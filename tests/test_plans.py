"""Physical plan checks: no Python evaluation, no cross products, filters pushed down."""

import pytest

from rosterlink.jobs import deliveries, linking, profiles, registry

JOBS = [linking.link_backlog, linking.unmatched_report, linking.similar_name_candidates,
        deliveries.link_exact, deliveries.delivery_checks, deliveries.registry_gaps,
        deliveries.coverage_by_state, deliveries.delivery_diff, profiles.consolidate_profiles,
        profiles.flag_duplicates, profiles.keep_first, profiles.with_group_size,
        registry.registry_snapshot_changes, registry.prepare_registry]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_cross_product(spark, data_dir, job):
    plan = plan_text(job(spark, f"{data_dir}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in plan]
    assert "Window" not in plan


def test_snapshot_filter_reaches_the_scan(spark, data_dir):
    df = registry.prepare_registry(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "DT_SNAPSHOT" in plan.split("PushedFilters")[1].split("]")[0]


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = profiles.extract_state_codes(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert "figure_name" not in schema and "ocd_id" in schema
