"""Query names used by the tests, mapped to the library jobs that compute them."""

from __future__ import annotations

from offerscope.plans import quality as quality_jobs
from offerscope.plans import planning, reports, runs

QUERIES = {
    name: getattr(reports, name)
    for name in [
        "tier_achievement", "region_achievement", "top_subcategories_by_achievement", "title_achievement_extremes",
        "daily_activity_trend", "redeemer_journey_mix", "top_offers", "bottom_offers", "offer_ratings",
        "rating_distribution", "offer_roi", "response_fields", "promo_economics", "redemption_share_by_subcategory",
        "visit_activation_by_offer_type", "best_segments_by_roi", "weekly_achievement_for_subcategory",
        "best_offer_duration", "uplift_waterfall_for_segment", "performance_by_offer_type", "performance_by_region",
        "performance_by_duration", "performance_by_journey", "segment_offer_matrix", "all_dimension_breakdowns",
        "subcategory_achievement", "frequency_reach", "offer_summary", "offer_date_bounds", "dimension_values",
        "offer_catalog", "reward_utilization", "value_decomposition", "monthly_vs_forecast", "offer_funnel",
        "weekly_rate_trend", "monthly_rate_trend", "weekly_visit_trend", "reward_band_performance",
        "weekday_performance", "sample_offer_rows", "approx_frequency_reach", "approx_cell_customers",
        "adhoc_query_spec", "visit_uplift", "redemption_rate_drivers", "offer_companions", "time_to_redemption",
    ]
}


for _name in ["cohort_redemption_retention", "offer_fatigue_curve", "offer_flags", "qc_daily", "qc_journey_scores", "qc_volume_trend", "qc_metric_status", "qc_scorecard_run",
              "customer_collision_summary", "customer_response_profile", "journey_transition_matrix",
              "journey_migration", "lifecycle_migration_run", "offer_history_quality"]:
    QUERIES[_name] = getattr(quality_jobs, _name)

QUERIES["effectiveness_dashboard"] = runs.effectiveness_dashboard
QUERIES["effectiveness_tab_by_slicer"] = runs.effectiveness_tab_by_slicer
QUERIES["roi_enrichment_run"] = runs.roi_enrichment_run
QUERIES["rolling_reach"] = planning.rolling_reach
