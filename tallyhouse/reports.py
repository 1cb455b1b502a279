"""The reports that can be run by name. Each takes a session and the folder of a warehouse."""

from tallyhouse.analytics import (
    approximate,
    baskets,
    customers,
    dashboard,
    delivery,
    revenue,
    sellers,
)
from tallyhouse.learning import (
    categories,
    forecast,
    orders,
    recommend,
    segments,
    topics,
)
from tallyhouse.plans import clean, control
from tallyhouse.quality import (
    consistency,
    constraints,
    profile,
    quarantine,
    reconciliation,
)

REPORTS = {
    report.__name__: report
    for report in (
        revenue.monthly_revenue,
        revenue.top_categories_by_revenue,
        revenue.payment_mix_by_category,
        revenue.daily_revenue_trend,
        revenue.product_revenue_ranking,
        revenue.revenue_cube,
        delivery.delivery_by_state,
        delivery.review_score_by_lateness,
        delivery.review_delay_correlation,
        delivery.shipping_distance_bands,
        delivery.open_order_backlog,
        customers.cohort_retention,
        customers.person_cohort_retention,
        customers.customer_rfm,
        customers.customer_identity_groups,
        customers.fact_customer_as_of,
        customers.state_revenue_at_purchase,
        sellers.seller_scorecard,
        sellers.seller_handover_delays,
        baskets.products_bought_together,
        baskets.product_copurchase_rank,
        baskets.frequent_category_sets,
        approximate.approx_distinct_mart,
        approximate.approx_median_imputation,
        approximate.approx_delivery_percentiles,
        dashboard.dashboard_fact_view,
        dashboard.dashboard_filter_options,
        dashboard.dashboard_kpis,
        dashboard.dashboard_monthly_revenue,
        dashboard.dashboard_top_categories,
        dashboard.dashboard_slow_states,
        dashboard.dashboard_late_states,
        dashboard.dashboard_order_detail,
        control.load_log_status,
        clean.clean_rejected_rows,
        constraints.constraint_checks,
        constraints.star_schema_checks,
        profile.raw_column_profile,
        profile.approx_heavy_keys,
        profile.watermark_missed_rows,
        consistency.order_timeline_violations,
        consistency.customer_address_check,
        consistency.untranslated_categories,
        reconciliation.line_reconciliation,
        reconciliation.payment_reconciliation,
        reconciliation.revenue_restatements,
        quarantine.quarantine_fact_violations,
        orders.predict_late_delivery,
        orders.predict_delivery_days,
        orders.predict_low_review,
        categories.infer_missing_category,
        segments.customer_segments,
        recommend.recommend_products,
        forecast.forecast_state_orders,
        topics.review_complaint_topics,
    )
}
