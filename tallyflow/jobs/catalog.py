"""Registry of reports by name, used by the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyflow.jobs.analysis import estimates, forecast, profiles, suspects, trends
from tallyflow.jobs.changes import diffs, history, names, sections
from tallyflow.jobs.intake import deliveries, series
from tallyflow.jobs.loading import flows, folders, tables
from tallyflow.jobs.quality import checks, repairs, reports, undated

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        flows.branching_filters,
        flows.chained_dataflows,
        flows.channel_feed_windows,
        flows.custom_dataflow_run,
        flows.derived_field_chain,
        flows.events_json_dataflow,
        flows.explode_postal_codes,
        flows.format_conversion,
        flows.load_date_reload,
        flows.orders_dataflow_upsert,
        flows.parameterised_extracts,
        flows.partitioned_table_output,
        flows.register_latest_entries,
        flows.register_nested_fields,
        flows.table_overwrite_in_place,
        flows.upsert_older_year_last,
        folders.file_save_modes,
        folders.partitioned_snapshot_overwrite,
        tables.corrections_upsert,
        tables.diff_sync_table,
        tables.gated_yearly_load,
        tables.live_table_upsert,
        tables.table_compaction,
        tables.table_version_diff,
        tables.upsert_preview,
        tables.withdrawn_figure_sections,
        deliveries.csv_delivery_scan,
        deliveries.csv_malformed_quarantine,
        deliveries.csv_type_inference,
        deliveries.current_delivery_versions,
        deliveries.delivery_control_counts,
        deliveries.delivery_ingest_to_table,
        deliveries.delivery_total_verdicts,
        deliveries.resent_delivery_diff,
        series.json_schema_discovery,
        series.json_series_flatten,
        checks.age_band_total_check,
        checks.findings_sample,
        checks.section_sum_check,
        repairs.age_sex_balancing,
        repairs.repair_missing_figure,
        reports.column_profile,
        reports.corrections_total_impact,
        reports.duplicate_key_report,
        reports.parse_grouped_totals,
        reports.register_coverage_check,
        reports.settlement_rollup_check,
        reports.sex_total_scorecard,
        undated.correction_issue_times,
        diffs.age_detail_diff,
        diffs.diff_summary_by_year,
        diffs.material_change_diff,
        diffs.register_boundary_changes,
        diffs.register_typed_diff,
        history.figure_validity_history,
        history.table_state_as_of,
        names.constant_boundary_totals,
        names.rename_candidates,
        names.stale_key_report,
        names.standardize_place_names,
        names.successor_names,
        sections.digest_change_check,
        estimates.approx_change_quantiles,
        estimates.approx_diff_size,
        estimates.approx_key_cardinality,
        forecast.population_forecast,
        profiles.age_profile_clusters,
        suspects.suspect_figure_scores,
        trends.largest_municipalities,
        trends.pivot_by_sex,
        trends.section_running_share,
        trends.size_deciles,
        trends.territorial_totals,
        trends.year_over_year_change,
    )
}
