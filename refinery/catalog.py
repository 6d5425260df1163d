"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from refinery.plans import (
    budget,
    catalogue,
    corrections,
    genres,
    gold,
    landing,
    language,
    movie_files,
    movie_incremental,
    movie_reports,
    movies,
    tracker,
    tracker_reports,
)
from refinery.streaming import jobs as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "movie_silver": movies.movie_silver,
    "movie_silver_language_clean": movies.movie_silver_language_clean,
    "movie_bronze_status": movies.movie_bronze_status,
    "movie_runtime_repair": movies.movie_runtime_repair,
    "movie_bronze_final_status": movies.movie_bronze_final_status,
    "movie_unrouted": movies.movie_unrouted,
    "movie_complete_rows": movies.movie_complete_rows,
    "runtime_quality_audit": movies.runtime_quality_audit,
    "movie_incremental_run": movie_incremental.movie_incremental_run,
    "movie_batch_replay": movie_incremental.movie_batch_replay,
    "movie_silver_rerun_check": movie_incremental.movie_silver_rerun_check,
    "movie_status_transitions": movies.movie_status_transitions,
    "budget_silver": budget.budget_silver,
    "budget_quarantine": budget.budget_quarantine,
    "budget_quality_audit": budget.budget_quality_audit,
    "genre_silver": genres.genre_silver,
    "movie_genre_bridge": genres.movie_genre_bridge,
    "genre_payload_join": genres.genre_payload_join,
    "genre_payload_pairs": genres.genre_payload_pairs,
    "genre_movie_counts": genres.genre_movie_counts,
    "genre_name_variants": genres.genre_name_variants,
    "genre_finance": genres.genre_finance,
    "language_genre_counts": genres.language_genre_counts,
    "movies_without_genres": genres.movies_without_genres,
    "movie_genre_dimension": genres.movie_genre_dimension,
    "language_silver": language.language_silver,
    "language_movie_counts": language.language_movie_counts,
    "language_code_variants": language.language_code_variants,
    "movie_language_dimension": language.movie_language_dimension,
    "movie_duplicate_payloads": movie_reports.movie_duplicate_payloads,
    "movie_id_conflicts": movie_reports.movie_id_conflicts,
    "movie_money_overflow": movie_reports.movie_money_overflow,
    "movie_rule_violations": movie_reports.movie_rule_violations,
    "movie_current_by_id": movie_reports.movie_current_by_id,
    "movie_version_history": movie_reports.movie_version_history,
    "movie_price_changes": movie_reports.movie_price_changes,
    "movie_status_counts": movie_reports.movie_status_counts,
    "movie_distinct_payloads_approx": movie_reports.movie_distinct_payloads_approx,
    "movie_runtime_quantiles_approx": movie_reports.movie_runtime_quantiles_approx,
    "top_revenue_movies": movie_reports.top_revenue_movies,
    "file_manifest": movie_files.file_manifest,
    "movie_file_audit": movie_files.movie_file_audit,
    "corrupt_movie_files": movie_files.corrupt_movie_files,
    "movie_field_profile": movie_files.movie_field_profile,
    "movie_feed_reconciliation": movie_files.movie_feed_reconciliation,
    "movie_landing_to_silver": landing.movie_landing_to_silver,
    "tracker_landing_to_silver": landing.tracker_landing_to_silver,
    "movie_gold": gold.movie_gold,
    "catalogue_full_run": catalogue.catalogue_full_run,
    "movie_load_rollback": corrections.movie_load_rollback,
    "tracker_steps_repair": corrections.tracker_steps_repair,
    "tracker_user_erasure": corrections.tracker_user_erasure,
    "movie_bronze_ingest": movie_files.movie_bronze_ingest,
    "movie_schema_evolution_ingest": movie_files.movie_schema_evolution_ingest,
    "tracker_bronze_ingest": tracker.tracker_bronze_ingest,
    "tracker_bronze_status": tracker.tracker_bronze_status,
    "tracker_silver": tracker.tracker_silver,
    "tracker_quarantine": tracker.tracker_quarantine,
    "tracker_repair": tracker.tracker_repair,
    "tracker_silver_complete": tracker.tracker_silver_complete,
    "tracker_incremental_run": tracker.tracker_incremental_run,
    "tracker_batch_replay": tracker.tracker_batch_replay,
    "tracker_daily_steps": tracker_reports.tracker_daily_steps,
    "tracker_hourly_steps": tracker_reports.tracker_hourly_steps,
    "tracker_device_stats": tracker_reports.tracker_device_stats,
    "tracker_step_changes": tracker_reports.tracker_step_changes,
    "tracker_device_gaps": tracker_reports.tracker_device_gaps,
    "tracker_device_sessions": tracker_reports.tracker_device_sessions,
    "tracker_user_daily_steps": tracker_reports.tracker_user_daily_steps,
    "tracker_user_summary": tracker_reports.tracker_user_summary,
    "tracker_top_devices": tracker_reports.tracker_top_devices,
    "tracker_daily_devices_approx": tracker_reports.tracker_daily_devices_approx,
    "tracker_steps_quantiles_approx": tracker_reports.tracker_steps_quantiles_approx,
    "tracker_status_counts": tracker_reports.tracker_status_counts,
    "tracker_ingest_lag": tracker_reports.tracker_ingest_lag,
    "tracker_late_events": tracker_reports.tracker_late_events,
    "tracker_duplicate_events": tracker_reports.tracker_duplicate_events,
    "tracker_parse_failures": tracker_reports.tracker_parse_failures,
    "tracker_unrepairable": tracker_reports.tracker_unrepairable,
    "tracker_user_conflicts": tracker_reports.tracker_user_conflicts,
    "tracker_device_id_kinds": tracker_reports.tracker_device_id_kinds,
    "movie_files_stream_ingest": streams.movie_files_stream_ingest,
    "movie_stream_silver": streams.movie_stream_silver,
    "tracker_stream_ingest": streams.tracker_stream_ingest,
    "tracker_stream_silver": streams.tracker_stream_silver,
    "tracker_stream_daily_steps": streams.tracker_stream_daily_steps,
}
