"""Report queries over a folder of input tables. ``sql/`` has SQL equivalents of the non-approximate reports.

Reports that are persisted as tables are written to a new path in the session's shared scratch directory and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.changes import get_valid_changes
from tillhouse.operators.logs import PAGE_TOPIC, log_records, get_page_views
from tillhouse.operators.orders import LINE_TOPIC, ORDER_TOPIC, PAYMENT_TOPIC
from tillhouse.reports import audits, estimates, jobs, journeys, sales, traffic
from tillhouse.session import new_scratch_path
from tillhouse.sources.dataset import REPORT_DATE, Dataset
from tillhouse.sources.rules import collect_rules


def traffic_daily_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily traffic and exact device counts for every combination of version, channel, area and flag."""
    return traffic.build_daily_cube(_views(spark, folder))


def landing_page_bounces(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bounce rates by landing page and channel, at ten-second and thirty-minute thresholds."""
    return traffic.compute_bounce_rates(_views(spark, folder))


def new_visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each daily cohort of new devices, by channel."""
    return traffic.retention(_views(spark, folder))


def rolling_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily and trailing seven-day active devices per area."""
    return traffic.count_active_devices(_views(spark, folder))


def app_start_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return app load time and the number of app starts followed by a page view within ten seconds."""
    return traffic.compute_app_start_stats(
        log_records(Dataset(spark, folder)["ods_base_log"])
    )


def top_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty search terms per day."""
    return traffic.rank_search_terms(_views(spark, folder))


def burst_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the devices with sixty or more views in a single minute."""
    return traffic.detect_device_bursts(_views(spark, folder))


def traffic_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten-minute windows in which a channel's traffic is far above its baseline."""
    return traffic.detect_traffic_spikes(_views(spark, folder))


def device_user_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each device to a visitor identity based on sign-ins."""
    return traffic.resolve_visitor_identities(_views(spark, folder))


def device_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the views of a deterministic 10% sample of devices and summarize their activity."""
    return traffic.summarize_device_activity(
        jobs.store_device_sample(spark, folder, _create_output_dir(spark)).read()
    )


def visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the session table, partitioned by start date, and read it back."""
    return (
        jobs.store_sessions(spark, folder, _create_output_dir(spark))
        .read()
        .drop("start_day")
    )


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily page-to-page transitions and exits."""
    return journeys.transitions(_views(spark, folder))


def display_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Compute click-through rates of displayed products by page and position."""
    return journeys.compute_click_through_rates(_views(spark, folder))


def checkout_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions that reach the item, cart, checkout and pay pages in that order."""
    return journeys.compute_funnel(_views(spark, folder))


def top_session_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty most common full session paths per channel."""
    return journeys.find_top_paths(_views(spark, folder))


def item_navigation_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank over transitions between product pages."""
    return journeys.compute_item_pagerank(_views(spark, folder))


def page_payment_chance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability of reaching the pay page from each page and product page."""
    return journeys.compute_conversion_probabilities(_views(spark, folder))


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each order to the channel and landing page of its user's last session entry in the prior 24 hours."""
    return journeys.attribute_last_touch(
        Dataset(spark, folder)[ORDER_TOPIC], _views(spark, folder)
    )


def product_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write displays, views, orders and payments per SKU and day, partitioned by day, and read them back."""
    return jobs.store_product_days(spark, folder, _create_output_dir(spark)).read()


def brand_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute paid revenue by category and brand, with subtotals."""
    dataset = Dataset(spark, folder)
    return sales.compute_revenue_cube(
        dataset[ORDER_TOPIC],
        dataset[LINE_TOPIC],
        dataset[PAYMENT_TOPIC],
        dataset.dimensions(),
    )


def top_skus_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-selling SKUs per category and day."""
    dataset = Dataset(spark, folder)
    return sales.find_best_sellers(
        dataset[ORDER_TOPIC], dataset[LINE_TOPIC], dataset["dim_sku_info"]
    )


def buyer_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize orders, buyers and spend by province, gender and age band."""
    dataset = Dataset(spark, folder)
    return sales.summarize_demographics(
        dataset[ORDER_TOPIC], dataset[PAYMENT_TOPIC], dataset.dimensions(), REPORT_DATE
    )


def buyer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every paying buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    dataset = Dataset(spark, folder)
    return sales.compute_rfm_scores(
        dataset[ORDER_TOPIC], dataset[PAYMENT_TOPIC], REPORT_DATE
    )


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each SKU, return the five SKUs most often bought in the same order."""
    return sales.find_bought_together(Dataset(spark, folder)[LINE_TOPIC])


def frequent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all frequent itemsets of two to four SKUs that appear in at least five orders."""
    return sales.find_frequent_bundles(Dataset(spark, folder)[LINE_TOPIC])


def freight_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's freight across its sold lines, to the cent."""
    dataset = Dataset(spark, folder)
    return sales.allocate_freight(dataset[ORDER_TOPIC], dataset[LINE_TOPIC])


def sku_lookup_multi(spark: SparkSession, folder: str) -> DataFrame:
    """For each order line, look up the latest SKU with the same brand and category."""
    dataset = Dataset(spark, folder)
    return sales.find_latest_matching_skus(dataset[LINE_TOPIC], dataset["dim_sku_info"])


def order_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize order status transitions and their durations."""
    dataset = Dataset(spark, folder)
    return sales.summarize_status_transitions(
        dataset[ORDER_TOPIC], get_valid_changes(dataset["ods_base_db_m"])
    )


def order_wide_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return sold lines with null fields filled from the latest update to the order and the line."""
    dataset = Dataset(spark, folder)
    return sales.fill_sold_line_nulls(
        dataset[ORDER_TOPIC],
        dataset[LINE_TOPIC],
        get_valid_changes(dataset["ods_base_db_m"]),
    )


def late_view_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Count the late views that ten-second streaming windows would drop, for several watermark delays."""
    return audits.count_late_views(_views(spark, folder))


def late_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders, lines and payments that arrive too late for the streaming joins' watermarks."""
    return audits.find_late_facts(
        get_valid_changes(Dataset(spark, folder)["ods_base_db_m"])
    )


def order_lines_same_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compare matching lines to orders by calendar day with the five-second interval join."""
    dataset = Dataset(spark, folder)
    return audits.compare_match_rules(dataset[ORDER_TOPIC], dataset[LINE_TOPIC])


def unmatched_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order lines dropped by the five-second interval join, with the reason."""
    dataset = Dataset(spark, folder)
    return audits.find_unmatched_lines(dataset[ORDER_TOPIC], dataset[LINE_TOPIC])


def payment_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments that are orphaned, outside the time window, duplicated, unconfirmed or inconsistent with their order."""
    dataset = Dataset(spark, folder)
    return audits.find_payment_exceptions(dataset[PAYMENT_TOPIC], dataset[ORDER_TOPIC])


def order_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order totals and discounts that differ from the sums of their lines."""
    dataset = Dataset(spark, folder)
    return audits.reconcile_order_amounts(dataset[ORDER_TOPIC], dataset[LINE_TOPIC])


def dimension_miss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the foreign keys used by orders and lines that are missing from the dimension tables."""
    dataset = Dataset(spark, folder)
    return audits.find_dimension_misses(
        dataset[ORDER_TOPIC], dataset[LINE_TOPIC], dataset.dimensions()
    )


def change_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count all change feed messages by routing outcome."""
    dataset = Dataset(spark, folder)
    return audits.count_routing_outcomes(
        dataset["ods_base_db_m"], collect_rules(dataset["table_process"])
    )


def routing_column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each routing rule's configured columns with those observed in the change feed."""
    dataset = Dataset(spark, folder)
    return audits.detect_column_drift(
        dataset["ods_base_db_m"], collect_rules(dataset["table_process"])
    )


def approx_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct devices by day, week and channel using only the persisted daily sketches."""
    return estimates.estimate_active_devices(
        jobs.store_device_sketches(spark, folder, _create_output_dir(spark)).read()
    )


def dwell_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail dwell times per page and app version."""
    return estimates.estimate_dwell_quantiles(_views(spark, folder))


def log_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of log ingestion delay per arrival date and channel."""
    return estimates.estimate_delay_quantiles(
        log_records(Dataset(spark, folder)["ods_base_log"])
    )


def heavy_displayed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products that account for a large share of all displays."""
    return estimates.find_heavy_hitters(_views(spark, folder))


def category_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of devices shared by each pair of product categories."""
    return estimates.estimate_audience_overlap(
        _views(spark, folder), Dataset(spark, folder)["dim_sku_info"]
    )


def _views(spark: SparkSession, folder: str) -> DataFrame:
    return get_page_views(Dataset(spark, folder)[PAGE_TOPIC])


def _create_output_dir(spark: SparkSession) -> str:
    return new_scratch_path(spark, "report")
