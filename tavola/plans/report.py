"""The set of domain analyses a full report run writes, by result name."""

from __future__ import annotations

from tavola.plans import delivery, loyalty, operations, restaurant, retail, segment, subscription

ANALYSES = {
    "restaurant_total_revenue": restaurant.total_revenue_at,
    "restaurant_completed_orders": restaurant.completed_orders_at,
    "restaurant_avg_order_value": restaurant.avg_order_value_at,
    "restaurant_top_items_by_quantity": restaurant.top_items_by_quantity_at,
    "restaurant_top_items_by_revenue": restaurant.top_items_by_revenue_at,
    "restaurant_monthly_revenue": restaurant.monthly_revenue_at,
    "restaurant_revenue_restatements": restaurant.revenue_restatements_at,
    "restaurant_repeat_customers": restaurant.repeat_customers_at,
    "restaurant_top_customers": restaurant.top_customers_at,
    "restaurant_item_gross_profit": restaurant.item_gross_profit_at,
    "restaurant_peak_hour": restaurant.peak_hour_at,
    "restaurant_weekday_orders": restaurant.weekday_orders_at,
    "restaurant_lost_customers": restaurant.lost_customers_at,
    "restaurant_avg_items_per_order": restaurant.avg_items_per_order_at,
    "restaurant_payment_mix": restaurant.payment_mix_at,
    "loyalty_customer_spend": loyalty.customer_spend_at,
    "loyalty_visit_days": loyalty.visit_days_at,
    "loyalty_first_items": loyalty.first_items_at,
    "loyalty_most_purchased_item": loyalty.most_purchased_item_at,
    "loyalty_favourite_items": loyalty.favourite_items_at,
    "loyalty_first_items_after_joining": loyalty.first_items_after_joining_at,
    "loyalty_last_items_before_joining": loyalty.last_items_before_joining_at,
    "loyalty_spend_before_joining": loyalty.spend_before_joining_at,
    "loyalty_points": loyalty.points_at,
    "loyalty_first_week_points": loyalty.first_week_points_at,
    "delivery_units_ordered": delivery.units_ordered_at,
    "delivery_total_revenue": delivery.total_revenue_at,
    "delivery_avg_order_value": delivery.avg_order_value_at,
    "delivery_top_products": delivery.top_products_at,
    "delivery_monthly_orders": delivery.monthly_orders_at,
    "delivery_avg_minutes": delivery.avg_minutes_at,
    "delivery_time_buckets": delivery.time_buckets_at,
    "delivery_runner_throughput": delivery.runner_throughput_at,
    "delivery_late_rate": delivery.late_rate_at,
    "delivery_monthly_ingredient_usage": delivery.monthly_ingredient_usage_at,
    "delivery_product_cost": delivery.product_cost_at,
    "delivery_top_ingredient_costs": delivery.top_ingredient_costs_at,
    "delivery_top_rated_products": delivery.top_rated_products_at,
    "delivery_top_rated_products_distinct": delivery.top_rated_products_distinct_at,
    "delivery_price_change_ratings": delivery.price_change_ratings_at,
    "delivery_cancellation_reasons": delivery.cancellation_reasons_at,
    "delivery_new_vs_returning": delivery.new_vs_returning_at,
    "delivery_runner_utilisation": delivery.runner_utilisation_at,
    "delivery_peak_trips": delivery.peak_trips_at,
    "subscription_total_customers": subscription.total_customers_at,
    "subscription_plan_signups": subscription.plan_signups_at,
    "subscription_trial_conversions": subscription.trial_conversions_at,
    "subscription_downgrades": subscription.downgrades_at,
    "subscription_churned_customers": subscription.churned_customers_at,
    "subscription_churn_rate": subscription.churn_rate_at,
    "subscription_plan_mix_after_year": subscription.plan_mix_after_year_at,
    "subscription_annual_customers": subscription.annual_customers_at,
    "subscription_avg_days_to_annual": subscription.avg_days_to_annual_at,
    "subscription_days_to_annual_bins": subscription.days_to_annual_bins_at,
    "subscription_avg_days_basic_to_pro": subscription.avg_days_basic_to_pro_at,
    "subscription_monthly_recurring_revenue": subscription.monthly_recurring_revenue_at,
    "subscription_payment_schedule": subscription.payment_schedule_at,
    "subscription_survival": subscription.survival_at,
    "plan_transition_matrix": subscription.transition_matrix_at,
    "retail_total_revenue": retail.total_revenue_at,
    "retail_total_quantity": retail.total_quantity_at,
    "retail_total_transactions": retail.total_transactions_at,
    "retail_avg_transaction_value": retail.avg_transaction_value_at,
    "retail_product_quantity": retail.product_quantity_at,
    "retail_product_revenue": retail.product_revenue_at,
    "retail_category_revenue": retail.category_revenue_at,
    "retail_segment_quantity": retail.segment_quantity_at,
    "retail_category_discount": retail.category_discount_at,
    "retail_discount_impact": retail.discount_impact_at,
    "retail_member_revenue": retail.member_revenue_at,
    "retail_member_transaction_value": retail.member_transaction_value_at,
    "retail_member_products": retail.member_products_at,
    "retail_monthly_revenue": retail.monthly_revenue_at,
    "retail_weekday_revenue": retail.weekday_revenue_at,
    "retail_hourly_revenue": retail.hourly_revenue_at,
    "segment_months": segment.months_at,
    "segment_count": segment.segment_count_at,
    "segment_topic_count": segment.topic_count_at,
    "segment_multi_category": segment.multi_category_at,
    "segment_monthly_score": segment.monthly_score_at,
    "segment_top_per_month": segment.top_per_month_at,
    "segment_score_range": segment.score_range_at,
    "segment_category_composition": segment.category_composition_at,
    "segment_category_top_rankings": segment.category_top_rankings_at,
    "segment_top_category_per_month": segment.top_category_per_month_at,
    "segment_always_top_ranked": segment.always_top_ranked_at,
    "segment_category_ranking": segment.category_ranking_at,
    "segment_rank_range": segment.rank_range_at,
    "runner_scorecard": operations.runner_scorecard_at,
    "runner_monthly_scorecard": operations.runner_monthly_scorecard_at,
    "loyalty_member_retention": loyalty.member_retention_at,
    "segment_rank_trend": segment.rank_trend_at,
    "customer_order_summary": operations.customer_order_summary_at,
    "ingredient_monthly_cost": operations.ingredient_monthly_cost_at,
    "order_amount_reconciliation": operations.order_amount_reconciliation_at,
    "approx_monthly_active_customers": operations.approx_monthly_active_customers_at,
    "approx_delivery_minutes_percentiles": operations.approx_delivery_minutes_percentiles_at,
}
