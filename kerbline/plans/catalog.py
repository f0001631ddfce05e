"""Registry of all predefined jobs, keyed by name."""

from kerbline.plans import (
    batch,
    city_reports,
    dashboard,
    forecasting,
    hotspots,
    patrolling,
    quality,
    records,
    replays,
    roads,
    robustness,
    upkeep,
    vehicles,
)

_JOBS = (
    batch.full_batch_run,
    dashboard.dashboard_refresh,
    records.ingest_export_files,
    records.clean_violations,
    records.violation_labels,
    records.score_violations,
    quality.cleaning_funnel,
    quality.dropped_records,
    quality.station_data_quality,
    quality.score_distribution,
    quality.dataset_profile,
    quality.cell_concentration,
    quality.run_metadata,
    hotspots.zone_metrics,
    hotspots.zone_dominant_values,
    hotspots.zone_ranking,
    hotspots.top_priority_zones,
    hotspots.hotspot_zones_export,
    hotspots.priority_zone_map,
    hotspots.zone_leaderboard,
    hotspots.zone_search,
    hotspots.tier_summary,
    hotspots.zone_day_part_profile,
    hotspots.hotspot_corridors,
    city_reports.hour_dow_heatmap,
    city_reports.station_summary,
    city_reports.violation_breakdown,
    city_reports.vehicle_breakdown,
    city_reports.daily_trend,
    city_reports.hourly_profile,
    city_reports.vehicle_mix_with_rest,
    city_reports.top_labels_and_stations,
    vehicles.offender_profiles,
    vehicles.chronic_offender_report,
    vehicles.offender_concentration_curve,
    vehicles.top_chronic_offenders,
    vehicles.station_offender_concentration,
    vehicles.zone_chronic_share,
    vehicles.approx_zone_vehicles,
    vehicles.approx_station_vehicle_rollup,
    vehicles.approx_offender_quantiles,
    vehicles.approx_frequent_vehicles,
    roads.road_node_degrees,
    roads.scoped_road_nodes,
    roads.intersection_tags,
    roads.intersection_fallback_tags,
    roads.zone_nearest_node,
    roads.road_node_impact,
    roads.road_components,
    roads.depot_drive_distances,
    patrolling.patrol_routes,
    patrolling.road_patrol_routes,
    patrolling.station_patrol_stops,
    patrolling.stop_distance_matrix,
    patrolling.station_patrol_routes,
    patrolling.patrol_route_summary,
    patrolling.deterrence_scenarios,
    patrolling.patrol_coverage,
    patrolling.patrol_effect,
    forecasting.zone_hour_panel,
    forecasting.clock_lags,
    forecasting.zero_filled_zone_hours,
    forecasting.category_codes,
    forecasting.risk_features,
    forecasting.time_folds,
    forecasting.lag_baseline_errors,
    forecasting.risk_backtest,
    forecasting.forest_size_comparison,
    forecasting.risk_feature_ablation,
    forecasting.zone_risk_calibration,
    forecasting.risk_model_training,
    forecasting.risk_panel_scoring,
    forecasting.risk_request_scoring,
    forecasting.next_day_risk_forecast,
    forecasting.critical_zone_hourly_forecast,
    robustness.local_time_ranking,
    robustness.status_policy_ranking,
    robustness.grid_size_comparison,
    robustness.monthly_zone_ranking,
    robustness.ranking_holdout_check,
    robustness.density_chaining_check,
    upkeep.merge_violation_updates,
    upkeep.incremental_zone_refresh,
    upkeep.restate_daily_trend,
    replays.stream_export_files,
    replays.stream_score_violations,
    replays.stream_zone_hour_panel,
    replays.stream_daily_trend,
    replays.stream_zone_ranking,
    replays.stream_chronic_alerts,
    replays.stream_review_backlog,
)

JOBS = {job.__name__: job for job in _JOBS}
