"""Plan properties: filters reach the Parquet scan, and no unbounded input is
gathered into a single partition."""

import re

import pytest

from marquee.plans import films, integrity, lookups, profiling, workload


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query,pushed",
    [
        (lookups.media_by_type, "EqualTo(media_type,movie)"),
        (lookups.media_by_year_range, "GreaterThanOrEqual(release_year,1970)"),
        (lookups.person_name_prefix, "StringStartsWith(name,Sa)"),
        (lookups.people_missing_birthdate, "IsNull(birthdate)"),
        (lookups.check_release_year, "LessThan(release_year,1850)"),
    ],
)
def test_filters_are_pushed(spark, medium, query, pushed):
    assert pushed in query(spark, medium)._jdf.queryExecution().executedPlan().toString()


def test_projection_is_pruned(spark, medium):
    plan = films.cast_list(spark, medium)._jdf.queryExecution().executedPlan().toString()
    play_scan = [line for line in plan.splitlines() if "play.parquet" in line][0]
    assert "ReadSchema: struct<media_id:bigint,actor_id:bigint,ordering:int,character:string>" in play_scan
    person_scan = [line for line in plan.splitlines() if "person.parquet" in line][0]
    assert "birthdate" not in person_scan.split("ReadSchema")[1]


def _single_partition_inputs(plan: str) -> list[str]:
    """Plan lines directly under an Exchange SinglePartition."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line and i + 1 < len(lines)]


@pytest.mark.parametrize(
    "query",
    [
        films.career_summary_all,
        films.top_actors_by_credits,
        lookups.rank_duration_in_type,
        lookups.person_names_collated,
        integrity.validate_catalogue,
        workload.statement_stats,
        profiling.most_common_values,
    ],
)
def test_no_unbounded_single_partition(spark, medium, query):
    plan = _plan(query(spark, medium))
    for child in _single_partition_inputs(plan):
        # Only bounded inputs may be gathered: per-bucket totals, one-row aggregates, top-k heads.
        assert re.search(r"HashAggregate\(keys=\[(__bucket[#\d]*)?\]|TakeOrderedAndProject|GlobalLimit|LocalLimit", child), child


def test_hot_actor_is_aggregated_before_shuffle(spark, medium):
    plan = _plan(films.career_summary_all(spark, medium))
    exchange = [line for line in plan.splitlines() if "Exchange hashpartitioning(actor_id" in line]
    assert exchange
    idx = plan.splitlines().index(exchange[0])
    assert "partial_sum" in plan.splitlines()[idx + 1]
