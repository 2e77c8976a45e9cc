"""Every job by name, for the command line and for schedulers that launch jobs by name.

Each value is a function of ``(spark, root)`` that reads the tables under
``root`` and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from reelflow.plans import (
    activity,
    building_blocks,
    catalog,
    costar,
    feed_api,
    feed_landing,
    finance,
    integrity,
    loans,
    models,
    rental_reports,
    revenue,
    star_schema,
    stock,
    table_jobs,
    trends,
)
from reelflow.streaming import feed_ingest, payment_revenue, rental_hourly

JOBS = {
    # classic rental reports
    "films_per_category": rental_reports.films_per_category_job,
    "top_actors_by_rentals": rental_reports.top_actors_by_rentals_job,
    "top_actor_names_by_rentals": rental_reports.top_actor_names_by_rentals_job,
    "top_category_by_revenue": rental_reports.top_category_by_revenue_job,
    "films_not_in_inventory": rental_reports.films_not_in_inventory_job,
    "films_not_in_inventory_count": rental_reports.films_not_in_inventory_count_job,
    "top_actors_in_category": rental_reports.top_actors_in_category_job,
    "top_actor_names_in_category": rental_reports.top_actor_names_in_category_job,
    "customer_activity_by_city": rental_reports.customer_activity_by_city_job,
    "customer_flag_totals_by_city": rental_reports.customer_flag_totals_by_city_job,
    "category_duration_by_segment": rental_reports.category_duration_by_segment_job,
    "top_category_by_city": rental_reports.top_category_by_city_job,
    "rental_reports_publish": table_jobs.rental_reports_publish_job,
    # revenue, activity, catalog
    "revenue_by_category_month": revenue.revenue_by_category_month_job,
    "revenue_by_store_day": revenue.revenue_by_store_day_job,
    "city_revenue_rank": revenue.city_revenue_rank_job,
    "category_rentals_by_city": revenue.category_rentals_by_city_job,
    "top_category_every_city": revenue.top_category_every_city_job,
    "approx_payment_quantiles": revenue.approx_payment_quantiles_job,
    "top_films_by_rentals": activity.top_films_by_rentals_job,
    "inventory_rental_counts": activity.inventory_rental_counts_job,
    "store_daily_rentals": activity.store_daily_rentals_job,
    "monthly_active_renters": activity.monthly_active_renters_job,
    "renter_cohort_retention": activity.renter_cohort_retention_job,
    "customer_lifetime_value": activity.customer_lifetime_value_job,
    "renter_visit_sessions": activity.renter_visit_sessions_job,
    "approx_distinct_renters_per_film": activity.approx_distinct_renters_per_film_job,
    "renter_rfm_segments": activity.renter_rfm_segments_job,
    "film_catalog_documents": catalog.film_catalog_documents_job,
    "top_actors_per_category": catalog.top_actors_per_category_job,
    "expected_vs_paid_by_film": finance.expected_vs_paid_by_film_job,
    "payment_lag_by_month": finance.payment_lag_by_month_job,
    "category_share_by_month": trends.category_share_by_month_job,
    "store_copy_utilization": trends.store_copy_utilization_job,
    "staff_weekly_workload": trends.staff_weekly_workload_job,
    # loans
    "rental_days_on_loan": loans.rental_days_on_loan_job,
    "daily_copies_out": loans.daily_copies_out_job,
    "rental_due_status": loans.rental_due_status_job,
    "overdue_unreturned": loans.overdue_unreturned_job,
    "late_returns_by_category": loans.late_returns_by_category_job,
    "film_availability_asof": loans.film_availability_asof_job,
    # data quality
    "payment_dedup": integrity.payment_dedup_job,
    "orphan_payments": integrity.orphan_payments_job,
    "unpaid_rentals": integrity.unpaid_rentals_job,
    "renters_without_rentals": integrity.renters_without_rentals_job,
    "referential_integrity_report": integrity.referential_integrity_report_job,
    "table_quality_report": integrity.table_quality_report_job,
    # stock feed
    "feed_request_date_check": stock.feed_request_date_check_job,
    "feed_response_validation": feed_landing.feed_response_validation_job,
    "feed_missing_days": stock.feed_missing_days_job,
    "feed_request_plan": stock.feed_request_plan_job,
    "daily_stockout_counts": stock.daily_stockout_counts_job,
    "product_stockout_streaks": stock.product_stockout_streaks_job,
    "top_stockout_products": stock.top_stockout_products_job,
    "feed_refetch_changes": stock.feed_refetch_changes_job,
    "feed_day_land": feed_landing.feed_day_land_job,
    "feed_range_backfill": feed_landing.feed_range_backfill_job,
    "feed_keyed_landing": feed_landing.feed_keyed_landing_job,
    "feed_items_extract": feed_landing.feed_items_extract_job,
    "rental_star_schema": star_schema.rental_star_schema_job,
    "loan_length_fit": loans.loan_length_fit_job,
    "feed_api_replay": feed_api.feed_api_replay_job,
    "feed_incremental_ingest": feed_ingest.feed_incremental_ingest_job,
    # tables
    "rental_tables_backup": table_jobs.rental_tables_backup_job,
    "shop_tables_backup": table_jobs.shop_tables_backup_job,
    "snapshot_changes": table_jobs.snapshot_changes_job,
    "store_film_shortages": loans.store_film_shortages_job,
    "csv_backup_restore": table_jobs.csv_backup_restore_job,
    "rental_table_snapshot": table_jobs.rental_table_snapshot_job,
    "rental_source_scan": table_jobs.rental_source_scan_job,
    "rental_incremental_merge": table_jobs.rental_incremental_merge_job,
    # streams
    "rental_stream_hourly_counts": rental_hourly.rental_stream_hourly_counts_job,
    "payment_stream_daily_revenue": payment_revenue.payment_stream_daily_revenue_job,
    # co-star network
    "actor_costar_pairs": costar.actor_costar_pairs_job,
    "actor_costar_components": costar.actor_costar_components_job,
    "actor_costar_distance": costar.actor_costar_distance_job,
    # learned
    "renter_activity_model": models.renter_activity_model_job,
    "film_demand_forecast": models.film_demand_forecast_job,
    "film_recommendations": models.film_recommendations_job,
    # basic operations
    **{name: job for name, (job, _) in building_blocks.BLOCKS.items()},
}
