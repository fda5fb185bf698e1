"""Run one job from the command line.

    python -m portlens --list
    python -m portlens port_profile --input hdfs:///data/arrivals/2016 \\
        --output hdfs:///reports/port_profile

The session comes from the usual Spark settings (spark-defaults, or
``PYSPARK_SUBMIT_ARGS`` such as ``--master yarn --py-files portlens.zip
pyspark-shell``); jobs with Python steps (SAS decoding) need the package on
the executors too.

The job reads the delivered tables in ``--input``; its result is written to
``--output`` (Parquet by default, refusing an existing location unless
``--mode overwrite``) or shown on the console when no output is given.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from portlens.plans import analysis, audits, checks, lake_jobs, movements, places, profiles, reports, studies
from portlens.streaming import daily_counts, dashboard, monthly_load, port_profile, travellers

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f.__name__: f
    for f in (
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
        analysis.correlation_confidence,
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
        audits.monthly_ingest,
        audits.arrival_schema_check,
        audits.delivery_audit,
        audits.port_intake_funnel,
        audits.cleaning_rule_hit_rates,
        audits.rejected_origins,
        audits.arrivals_missing_age,
        audits.exact_duplicate_arrivals,
        audits.distinct_arrival_records,
        audits.repeated_city_rows,
        audits.airport_region_tokens,
        audits.incomplete_city_rows,
        audits.incomplete_airport_rows,
        audits.late_rows_by_delivery_lag,
        checks.completeness_report,
        checks.duplicate_report,
        checks.null_audit,
        checks.cardinality_difference,
        checks.cicid_violations,
        checks.assert_unique_cicid,
        movements.daily_port_movements,
        movements.visitors_present_per_day,
        movements.stay_length_by_port,
        movements.approx_distinct_admissions_per_port,
        lake_jobs.build_travellers,
        lake_jobs.build_cities,
        lake_jobs.build_airports,
        lake_jobs.build_and_check_lake,
        lake_jobs.rebuild_lake_rerunnable,
        lake_jobs.lake_append_rerun,
        lake_jobs.lake_create_once,
        lake_jobs.travellers_partition_roundtrip,
        lake_jobs.travellers_for_port_year,
        studies.difference_in_differences,
        studies.matched_city_comparison,
        studies.diversity_regression,
        places.nearest_port_of_entry,
        places.misspelt_city_matches,
        dashboard.daily_dashboard_refresh,
        daily_counts.stream_daily_port_counts,
        travellers.stream_travellers_to_lake,
        monthly_load.resume_monthly_load,
        port_profile.upsert_port_profile,
    )
}


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write or show its result; returns the exit status."""
    parser = argparse.ArgumentParser(prog="portlens", description="Run one portlens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--input", help="folder holding the delivered tables")
    parser.add_argument("--output", help="where to write the result (shown on the console if omitted)")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="output save mode (default errorifexists)")
    parser.add_argument("--rows", type=int, default=50, help="rows to show when no output is given")
    args = parser.parse_args(argv)

    if args.list:
        for name, job in sorted(JOBS.items()):
            print(f"{name:40s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.input:
        parser.error("name a job (see --list) and give --input")

    spark = SparkSession.builder.appName(f"portlens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.input)
    if args.output:
        result.write.format(args.format).mode(args.mode).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
