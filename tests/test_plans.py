"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from heatledger.plans.catalog import named_queries
from heatledger.session import run_concurrently, shared_folder, stash, temporary_stashes
from heatledger.sources.folders import Folder

FORBIDDEN_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|SinglePartition|collect_list"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["alert_episodes", "time_out_of_range", "cycle_lethality", "sensor_health"]
)
def test_readings_are_shuffled_by_slice_and_not_by_cycle(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(named_queries()[name](spark, awkward_dir))
    first_shuffle = re.search(r"hashpartitioning\((.*?)\)", plan).group(1)
    assert "slice" in first_shuffle and not re.search(FORBIDDEN_PLAN_PATTERN, plan)


@pytest.mark.parametrize(
    "name", ["overlapping_cycles", "reassign_stray_readings", "repeated_keys"]
)
def test_all_joins_are_equi_joins(spark, awkward_dir, plan_of, name):
    assert not re.search(
        FORBIDDEN_PLAN_PATTERN, plan_of(named_queries()[name](spark, awkward_dir))
    )


@pytest.mark.parametrize("name", ["worst_lots_per_autoclave", "audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of, name):
    plan = plan_of(named_queries()[name](spark, awkward_dir))
    assert re.search(r"row_number\(\), \d+, Partial", plan)


def test_columns_of_unused_aggregates_are_pruned(spark, awkward_dir, plan_of):
    plan = plan_of(named_queries()["verdict_rollup"](spark, awkward_dir))
    assert "fecha_hora" not in plan and "lectura_id" not in plan


def test_release_holds_scans_readings_once(spark, awkward_dir, plan_of):
    plan = plan_of(named_queries()["release_holds"](spark, awkward_dir))
    assert plan.count("lectura.parquet") == 1


def test_only_temporary_stashes_are_removed(spark):
    scratch = Folder(spark, shared_folder(spark))
    retained_df = stash(spark.range(3))
    before = scratch.names()
    with temporary_stashes():
        run_concurrently(spark, lambda: stash(retained_df))
        (temp_name,) = set(scratch.names()) - set(before)
    assert not scratch.exists(temp_name) and retained_df.count() == 3
