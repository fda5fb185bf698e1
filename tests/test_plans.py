"""Plan shape: core jobs stay in the JVM, read each input once and push filters to the scan."""

from __future__ import annotations

import pytest

from portlens.plans import analysis, audits, checks, movements, places, profiles, reports, studies

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "AggregateInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        profiles.port_profile,
        profiles.race_diversity,
        profiles.city_profile,
        analysis.analysis_table,
        analysis.diversity_correlation,
        reports.near_miss_city_matches,
    ],
)
def test_no_python_in_core_plans(spark, data_root, job):
    plan = _plan(job(spark, str(data_root / "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_reads_the_fact_table_once_with_pushdown(spark, data_root):
    plan = _plan(analysis.diversity_correlation(spark, str(data_root / "sf0.001")))
    assert plan.count("arrivals.parquet") == 1
    assert plan.count("airport_codes.parquet") == 1
    scan = [line for line in plan.splitlines() if "arrivals.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(i94visa), EqualTo(i94visa,1.0)" in scan
    assert "ReadSchema: struct<i94cit:double,i94port:string,i94bir:double,i94visa:double>" in scan


READ_ONLY_JOBS = [
    profiles.origin_counts,
    profiles.origins_diversity,
    profiles.port_profile,
    profiles.port_year_profile,
    profiles.port_month_profile,
    profiles.approx_port_median_age,
    profiles.race_diversity,
    profiles.city_profile,
    analysis.analysis_table,
    analysis.diversity_correlation,
    analysis.diversity_correlation_per_city,
    analysis.analysis_features,
    analysis.unmatched_port_share,
    reports.busiest_ports,
    reports.top_origins_per_port,
    reports.port_age_counts,
    reports.top_port_age_groups,
    reports.gender_breakdown,
    reports.port_gender_counts,
    reports.month_token_counts,
    reports.distinct_travellers_by_cicid,
    reports.ports_without_airport,
    reports.cities_without_airport,
    reports.city_names_in_several_states,
    reports.repeated_iata_codes,
    reports.near_miss_city_matches,
    reports.origin_residence_mismatch,
    reports.airport_type_of_ports,
    reports.arrivals_by_mode,
    reports.visa_type_mix_per_port,
    audits.delivery_audit,
    audits.port_intake_funnel,
    audits.cleaning_rule_hit_rates,
    audits.exact_duplicate_arrivals,
    audits.distinct_arrival_records,
    audits.late_rows_by_delivery_lag,
    checks.completeness_report,
    checks.duplicate_report,
    checks.null_audit,
    checks.cardinality_difference,
    checks.cicid_violations,
    movements.daily_port_movements,
    movements.visitors_present_per_day,
    movements.stay_length_by_port,
    movements.approx_distinct_admissions_per_port,
    studies.difference_in_differences,
    studies.matched_city_comparison,
    places.misspelt_city_matches,
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_cross_products_and_aggregations_combine_before_shuffles(spark, data_root, job):
    plan = _plan(job(spark, str(data_root / "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    if "Exchange hashpartitioning" in plan and "Aggregate" in plan:
        assert "partial_" in plan or "functions=[]" in plan
