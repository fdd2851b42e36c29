"""Registry of all jobs. Each takes a SparkSession and an input location, and returns a DataFrame."""

from voltatlas.plans.bronze.inventory import (
    bronze_landing_inventory,
    landing_duplicate_files,
    missing_state_years,
)
from voltatlas.plans.bronze.workbooks import workbook_cells_extract, workbook_quarantine
from voltatlas.plans.calibration.holdout import (
    approx_f1_cutoff,
    calibrated_adoption_flags,
    cutoff_confusion_by_state,
    cutoff_curve,
    f1_cutoff_calibration,
    model_run_errors,
)
from voltatlas.plans.charging.matching import (
    city_demand_allocation,
    district_best_match,
    station_match_audit,
    station_state_match_audit,
)
from voltatlas.plans.charging.sites import (
    approx_distinct_sites,
    nearest_site_distance,
    station_position_outliers,
    station_site_clusters,
    station_sites,
)
from voltatlas.plans.charging.spellings import (
    district_alias_groups,
    district_fuzzy_match,
)
from voltatlas.plans.charging.supply import (
    charger_capacity_mix,
    operator_state_shares,
    station_district_totals,
)
from voltatlas.plans.dashboard.cards import (
    charger_gap_ranking,
    dashboard_card_texts,
    dashboard_charger_advice,
    dashboard_district_cards,
    dashboard_district_page,
)
from voltatlas.plans.dashboard.selection import (
    district_lookup,
    district_options,
    state_indicators,
    state_options,
    system_baseline,
)
from voltatlas.plans.deliveries.registrations import (
    registration_cell_rejects,
    registration_rows_clean,
    registration_schema_merge,
)
from voltatlas.plans.deliveries.revisions import (
    registration_revision_history,
    registration_revision_upsert,
    registration_year_reload,
)
from voltatlas.plans.deliveries.sheets import sheet_header_audit, sheet_path_tags
from voltatlas.plans.deliveries.stations import (
    station_rows_clean,
    station_rows_validate,
    station_site_upsert,
)
from voltatlas.plans.forecast.evaluation import (
    share_model_backtest,
    share_model_selection,
)
from voltatlas.plans.forecast.offices import (
    adoption_curve_fit,
    district_segments,
    high_adoption_classifier,
)
from voltatlas.plans.forecast.stage import (
    score_deliveries,
    share_model_explanations,
    share_model_saved_scoring,
    share_model_train_and_predict,
)
from voltatlas.plans.gold.drift import snapshot_feature_drift
from voltatlas.plans.gold.incremental import gold_incremental_refresh
from voltatlas.plans.gold.stage import (
    gold_city_allocation,
    gold_market_inference,
    gold_market_training,
    gold_stage_run,
)
from voltatlas.plans.market.adoption import (
    approx_share_quantiles,
    high_adoption_flags,
    high_adoption_streaks,
)
from voltatlas.plans.market.audits import (
    district_name_keys,
    registration_panel_audit,
    registration_total_check,
)
from voltatlas.plans.market.growth import (
    calendar_yoy_growth,
    leak_free_encoding,
    top_growth_districts,
)
from voltatlas.plans.market.totals import fuel_mix, state_year_ev_totals
from voltatlas.plans.refresh.run import (
    full_refresh_resume,
    full_refresh_run,
    warehouse_tables_register,
)
from voltatlas.plans.silver.incremental import landing_incremental_load
from voltatlas.plans.silver.loads import (
    silver_registrations_load,
    silver_station_city_totals,
    silver_stations_load,
)
from voltatlas.plans.silver.revised import landing_revised_file_reload
from voltatlas.plans.silver.stage import silver_stage_run, silver_tables_publish
from voltatlas.streaming.registrations import (
    stream_landing_registrations,
    stream_registration_latest,
)
from voltatlas.streaming.stations import (
    stream_station_city_totals,
    stream_station_daily_exports,
    stream_station_intake,
)

JOBS = (
    bronze_landing_inventory,
    workbook_cells_extract,
    workbook_quarantine,
    missing_state_years,
    landing_duplicate_files,
    silver_registrations_load,
    silver_stations_load,
    silver_station_city_totals,
    silver_tables_publish,
    silver_stage_run,
    landing_incremental_load,
    landing_revised_file_reload,
    gold_market_training,
    gold_market_inference,
    gold_city_allocation,
    gold_stage_run,
    gold_incremental_refresh,
    snapshot_feature_drift,
    share_model_train_and_predict,
    adoption_curve_fit,
    share_model_backtest,
    share_model_selection,
    share_model_saved_scoring,
    high_adoption_classifier,
    district_segments,
    share_model_explanations,
    score_deliveries,
    full_refresh_run,
    full_refresh_resume,
    warehouse_tables_register,
    dashboard_district_cards,
    state_options,
    district_options,
    district_lookup,
    state_indicators,
    system_baseline,
    dashboard_card_texts,
    dashboard_district_page,
    charger_gap_ranking,
    dashboard_charger_advice,
    sheet_path_tags,
    sheet_header_audit,
    registration_rows_clean,
    registration_schema_merge,
    registration_cell_rejects,
    registration_year_reload,
    registration_revision_upsert,
    registration_revision_history,
    station_rows_clean,
    station_rows_validate,
    station_site_upsert,
    registration_total_check,
    registration_panel_audit,
    high_adoption_flags,
    high_adoption_streaks,
    calendar_yoy_growth,
    leak_free_encoding,
    district_name_keys,
    state_year_ev_totals,
    fuel_mix,
    top_growth_districts,
    approx_share_quantiles,
    station_district_totals,
    station_match_audit,
    district_best_match,
    district_fuzzy_match,
    city_demand_allocation,
    operator_state_shares,
    charger_capacity_mix,
    station_sites,
    nearest_site_distance,
    district_alias_groups,
    station_site_clusters,
    approx_distinct_sites,
    station_state_match_audit,
    station_position_outliers,
    f1_cutoff_calibration,
    cutoff_curve,
    calibrated_adoption_flags,
    cutoff_confusion_by_state,
    model_run_errors,
    approx_f1_cutoff,
    stream_landing_registrations,
    stream_registration_latest,
    stream_station_intake,
    stream_station_city_totals,
    stream_station_daily_exports,
)
