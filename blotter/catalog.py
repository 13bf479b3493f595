"""Registry of all jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.models import closure, forecast, missing_income, offence, themes
from blotter.plans.census import income, neighbourhoods
from blotter.plans.closures import (
    audit,
    comparisons,
    history,
    lifecycle,
    rankings,
    running_counts,
)
from blotter.plans.codes import combinations, dictionary, weapons
from blotter.plans.curation import clean, merges, quality, repairs, restate
from blotter.plans.ingest import load, publish, reconcile, validate
from blotter.plans.places import (
    addresses,
    distances,
    geocoding,
    hotspots,
    repeats,
    series,
    siting,
)
from blotter.plans.timing import nowcast, patterns
from blotter.plans.victims import age_groups, extract
from blotter.streaming import cases, episodes, incident_files, reports

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Loading": (
        load.ingest_sources,
        load.ingest_by_header,
        load.load_incident_files,
        publish.files_to_reports,
        validate.quarantine_bad_lines,
        validate.infer_csv_schemas,
        reconcile.reconcile_delivery,
    ),
    "Curation": (
        clean.curate_incidents,
        clean.latest_report_versions,
        clean.fill_missing_coordinates,
        merges.upsert_delivered_incidents,
        merges.merge_case_updates,
        restate.restate_reports,
        quality.incident_quality_report,
        quality.join_key_audit,
        quality.era_drift,
        repairs.suggest_text_repairs,
        repairs.suggest_position_repairs,
    ),
    "Victims": (
        age_groups.assaults_by_age_group,
        age_groups.assaults_by_custom_age_group,
        age_groups.age_groups_by_offence,
        extract.export_assault_extract,
    ),
    "Closures": (
        audit.audit_sample,
        comparisons.closure_cube,
        comparisons.closure_rate_change,
        comparisons.offence_adjusted_closure,
        history.case_status_history,
        history.status_transitions,
        lifecycle.closure_rates_as_of,
        lifecycle.time_to_close,
        lifecycle.open_case_backlog,
        rankings.top_precincts,
        rankings.top_precincts_sql,
        rankings.top_precincts_exact,
        rankings.precinct_league_table,
        rankings.precinct_rates_by_year,
        running_counts.refresh_precinct_counts,
    ),
    "Timing": (
        nowcast.nowcast_recent_months,
        patterns.reporting_delay_percentiles,
        patterns.weekday_hour_profile,
        patterns.daily_incident_spikes,
    ),
    "Census": (
        income.income_per_capita,
        income.income_per_capita_csv,
        income.income_per_capita_filled,
        income.richest_zip_codes,
        neighbourhoods.zip_crime_rates,
        neighbourhoods.crime_by_income_decile,
        neighbourhoods.community_income_inequality,
    ),
    "Codes": (
        combinations.mo_code_pairs,
        combinations.frequent_mo_sets,
        combinations.approx_similar_reports,
        dictionary.mo_code_dictionary,
        dictionary.incident_mo_codes,
        dictionary.top_mo_codes_by_offence,
        weapons.weapon_incident_distances,
        weapons.weapon_share_by_year,
        weapons.weapon_incidents_by_nearest_station,
    ),
    "Places": (
        addresses.approx_distinct_addresses,
        addresses.approx_frequent_addresses,
        distances.incident_station_distances,
        distances.closure_by_distance_band,
        distances.approx_distance_percentiles,
        hotspots.grid_hotspots,
        hotspots.hotspot_regions,
        repeats.near_repeat_incidents,
        series.linked_case_series,
        siting.relocate_stations,
        siting.precinct_median_sites,
        geocoding.reverse_geocode_incidents,
    ),
    "Models": (
        closure.predict_case_closure,
        forecast.forecast_monthly_incidents,
        missing_income.estimate_zip_income,
        offence.predict_offence_from_codes,
        themes.mo_themes,
    ),
    "Streams": (
        cases.stream_case_status,
        cases.stream_closure_windows,
        cases.stream_quick_closures,
        episodes.stream_address_episodes,
        incident_files.stream_incident_files,
        reports.stream_assaults_by_age_group,
        reports.stream_top_precincts,
        reports.stream_weapon_distances,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
