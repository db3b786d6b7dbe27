"""Registry of built-in queries by name. Each takes `(spark, data_dir)` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulseloom.learning.activity import infer_activity
from pulseloom.learning.anomalies import unusual_pattern_scores
from pulseloom.learning.clusters import cluster_patients
from pulseloom.learning.early_warning import critical_early_warning
from pulseloom.learning.forecast import forecast_next_minute
from pulseloom.learning.patient_labels import learn_patient_profile
from pulseloom.plans.alerts.latency import alert_display_latency
from pulseloom.plans.alerts.log import alert_log_digest, lost_alerts
from pulseloom.plans.alerts.response import (
    alert_notifications,
    critical_alert_context,
    daily_triage_ranking,
)
from pulseloom.plans.alerts.rules import rule_version_comparison, threshold_sweep
from pulseloom.plans.archive.cleaning import deduplicate_readings, relabel_archive
from pulseloom.plans.archive.clocks import repair_clock_faults
from pulseloom.plans.archive.daily_summary import incremental_daily_summary
from pulseloom.plans.archive.merge import archive_merge
from pulseloom.plans.archive.quality import (
    normalise_event_times,
    stored_schema_violations,
)
from pulseloom.plans.archive.reconciliation import archive_reconciliation
from pulseloom.plans.clinical.baselines import (
    activity_baselines,
    resting_rate_trend,
    robust_resting_baseline,
)
from pulseloom.plans.clinical.profiles import (
    current_patient_board,
    patient_clinical_profile,
    patient_summary,
    profile_activity_crosscheck,
)
from pulseloom.plans.clinical.timelines import (
    exertion_recovery,
    minute_series,
    sudden_rate_jumps,
    time_in_zones,
)
from pulseloom.plans.devices.assignment import (
    device_assignment_history,
    patient_device_groups,
    roster_coverage,
)
from pulseloom.plans.devices.health import (
    device_delivery_delays,
    stuck_sensor_runs,
    wear_sessions,
)
from pulseloom.plans.folder.audit import (
    batch_file_audit,
    read_batch_lines,
    small_file_savings,
)
from pulseloom.plans.folder.compaction import compact_batch_files
from pulseloom.plans.intake.batching import micro_batch_bins
from pulseloom.plans.intake.drift import payload_schema_drift
from pulseloom.plans.intake.posts import (
    alert_log_lines,
    enrich_post_bodies,
    extract_post_fields,
    quarantine_posts,
    routed_posts,
)
from pulseloom.plans.intake.reports import (
    node_peak_load,
    overridden_labels,
    quarantine_by_reason,
)
from pulseloom.plans.population.estimates import (
    approx_active_patients,
    approx_heavy_alerters,
    approx_rate_percentiles,
)
from pulseloom.plans.population.rollup import population_rollup
from pulseloom.plans.windows.backfill import (
    replay_folder_profiles,
    replay_window_metrics,
    sliding_clinical_profile,
)
from pulseloom.plans.windows.lateness import late_loss_by_delay, late_window_repair
from pulseloom.plans.windows.patterns import (
    profile_episodes,
    profile_rule_sweep,
    resting_volatility,
)
from pulseloom.streaming.episodes import stream_alert_episodes
from pulseloom.streaming.escalations import stream_low_to_critical
from pulseloom.streaming.flushes import publish_merged_flushes
from pulseloom.streaming.ingestion import (
    flow_counters,
    ingest_posts_to_folder,
    ingest_split_folders,
)
from pulseloom.streaming.measurements import (
    stream_baseline_deviations,
    stream_deduplicate_posts,
)
from pulseloom.streaming.monitor import monitor_posts_to_profiles
from pulseloom.streaming.profiles import (
    guarded_profile_upsert,
    live_console_feed,
    stream_clinical_profile,
    stream_closed_windows,
    stream_profile_upsert,
)
from pulseloom.streaming.recovery import recover_rejected_posts
from pulseloom.streaming.resumption import resume_from_archive
from pulseloom.streaming.silence import stream_silent_devices
from pulseloom.streaming.summaries import (
    stream_latest_vitals,
    stream_patient_summary,
    stream_summary_changelog,
)
from pulseloom.streaming.tracing import trace_posts_to_archive

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        # Streams
        stream_alert_episodes,
        stream_low_to_critical,
        ingest_posts_to_folder,
        ingest_split_folders,
        flow_counters,
        stream_deduplicate_posts,
        stream_baseline_deviations,
        monitor_posts_to_profiles,
        stream_clinical_profile,
        stream_profile_upsert,
        stream_closed_windows,
        live_console_feed,
        stream_silent_devices,
        stream_patient_summary,
        stream_summary_changelog,
        stream_latest_vitals,
        guarded_profile_upsert,
        resume_from_archive,
        publish_merged_flushes,
        trace_posts_to_archive,
        recover_rejected_posts,
        # Device posts
        micro_batch_bins,
        extract_post_fields,
        quarantine_posts,
        routed_posts,
        enrich_post_bodies,
        alert_log_lines,
        quarantine_by_reason,
        overridden_labels,
        node_peak_load,
        payload_schema_drift,
        # JSON-lines folder
        read_batch_lines,
        batch_file_audit,
        small_file_savings,
        compact_batch_files,
        # Archive
        relabel_archive,
        deduplicate_readings,
        incremental_daily_summary,
        archive_merge,
        archive_reconciliation,
        stored_schema_violations,
        normalise_event_times,
        repair_clock_faults,
        # Sliding windows
        sliding_clinical_profile,
        replay_folder_profiles,
        replay_window_metrics,
        late_window_repair,
        late_loss_by_delay,
        profile_episodes,
        resting_volatility,
        profile_rule_sweep,
        # Clinical views
        activity_baselines,
        resting_rate_trend,
        robust_resting_baseline,
        patient_summary,
        patient_clinical_profile,
        current_patient_board,
        profile_activity_crosscheck,
        time_in_zones,
        minute_series,
        sudden_rate_jumps,
        exertion_recovery,
        # Alerts
        alert_log_digest,
        lost_alerts,
        daily_triage_ranking,
        critical_alert_context,
        alert_notifications,
        alert_display_latency,
        rule_version_comparison,
        threshold_sweep,
        # Devices
        device_assignment_history,
        roster_coverage,
        patient_device_groups,
        wear_sessions,
        stuck_sensor_runs,
        device_delivery_delays,
        # Population
        approx_rate_percentiles,
        approx_active_patients,
        approx_heavy_alerters,
        population_rollup,
        # Models
        infer_activity,
        unusual_pattern_scores,
        cluster_patients,
        critical_early_warning,
        forecast_next_minute,
        learn_patient_profile,
    )
}
