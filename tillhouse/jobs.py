"""Job registry, keyed by name. A job takes a session and a table source and returns a DataFrame."""

from __future__ import annotations

from tillhouse.audits.accounts import (
    customer_households,
    repeated_staff,
    similar_customers,
)
from tillhouse.audits.domains import value_domain_audit
from tillhouse.audits.feeds import feed_fault_report, not_null_audit, varchar_audit
from tillhouse.audits.keys import (
    foreign_key_audit,
    identity_gaps,
    primary_key_audit,
    shop_contacts,
)
from tillhouse.audits.sales import (
    away_sales,
    late_sales,
    refund_audit,
    sales_reconciliation,
)
from tillhouse.loading.feeds import (
    load_customers,
    load_products,
    load_sales,
    load_shops,
    load_staff,
    typed_ingest,
)
from tillhouse.loading.resumable import load_new_sales
from tillhouse.maintenance.accounts import erase_customers, merge_duplicate_customers
from tillhouse.maintenance.archive import archive_old_sales, restore_archived_sales
from tillhouse.maintenance.compaction import compact_fact
from tillhouse.maintenance.corrections import (
    apply_product_edits,
    customer_upsert,
    update_description,
    update_sales_where,
)
from tillhouse.maintenance.enforcement import enforce_star_keys
from tillhouse.maintenance.marts import (
    monthly_sales_refresh,
    price_history,
    sales_mart_export,
)
from tillhouse.maintenance.repairs import (
    add_missing_products,
    identity_keys,
    remove_repeated_sales,
    repair_repeated_products,
    repair_sale_keys,
)
from tillhouse.maintenance.restock import (
    merge_preview,
    restock_backlog_merge,
    restock_cycle,
)
from tillhouse.maintenance.sampling import star_sample
from tillhouse.maintenance.scripts import run_change_script
from tillhouse.models.anomalies import unusual_sales
from tillhouse.models.categories import product_category_model
from tillhouse.models.customers import customer_lapse_model, customer_segments
from tillhouse.models.demand import shop_demand_forecast
from tillhouse.models.elasticity import price_elasticity_model
from tillhouse.models.pay import salary_model
from tillhouse.models.recommendations import product_recommendations
from tillhouse.plans.runs import star_load, warehouse_run
from tillhouse.reports.baskets import (
    frequent_product_sets,
    product_centrality,
    products_bought_together,
)
from tillhouse.reports.customers import (
    cohort_retention,
    customer_age,
    customer_rfm,
    spend_by_age_band,
)
from tillhouse.reports.monthly import (
    latest_month_growth,
    latest_month_in_year,
    monthly_growth,
    monthly_sales,
    shop_monthly_growth,
)
from tillhouse.reports.pricing import revenue_restatement, sales_at_historic_price
from tillhouse.reports.products import (
    category_year_on_year,
    product_abc_classes,
    top_products_per_category,
)
from tillhouse.reports.sales_view import publish_view, sales_detail, sales_preview
from tillhouse.reports.shops import (
    revenue_by_location,
    shop_daily_trend,
    shop_payroll,
    trading_hours,
)
from tillhouse.reports.staff import staff_per_shop, staff_sales_ranking
from tillhouse.reports.stock import (
    stock_ageing,
    stock_cover,
    stock_ledger,
    stock_valuation,
    stock_value_rollup,
)
from tillhouse.sketches.distinct import approx_active_customers, approx_key_profile
from tillhouse.sketches.distribution import approx_amount_quantiles, approx_best_sellers
from tillhouse.sketches.overlap import approx_shop_overlap
from tillhouse.streaming.dimensions import stream_orphan_monitor, stream_sales_detail
from tillhouse.streaming.loads import stream_restock, stream_sales_load
from tillhouse.streaming.stock import stream_sell_through, stream_stock_alerts
from tillhouse.streaming.trade import (
    stream_customer_visits,
    stream_monthly_growth,
    stream_shop_takings,
)

_ALL_JOBS = (
    star_load,
    warehouse_run,
    load_products,
    load_customers,
    load_shops,
    load_staff,
    load_sales,
    typed_ingest,
    load_new_sales,
    run_change_script,
    update_description,
    update_sales_where,
    apply_product_edits,
    customer_upsert,
    sales_mart_export,
    monthly_sales_refresh,
    price_history,
    repair_repeated_products,
    remove_repeated_sales,
    add_missing_products,
    repair_sale_keys,
    identity_keys,
    merge_preview,
    restock_cycle,
    restock_backlog_merge,
    merge_duplicate_customers,
    erase_customers,
    archive_old_sales,
    restore_archived_sales,
    compact_fact,
    enforce_star_keys,
    star_sample,
    products_bought_together,
    frequent_product_sets,
    product_centrality,
    customer_age,
    customer_rfm,
    spend_by_age_band,
    cohort_retention,
    monthly_sales,
    monthly_growth,
    latest_month_growth,
    latest_month_in_year,
    shop_monthly_growth,
    revenue_restatement,
    sales_at_historic_price,
    top_products_per_category,
    product_abc_classes,
    category_year_on_year,
    sales_detail,
    sales_preview,
    publish_view,
    revenue_by_location,
    shop_daily_trend,
    trading_hours,
    shop_payroll,
    staff_per_shop,
    staff_sales_ranking,
    stock_valuation,
    stock_value_rollup,
    stock_cover,
    stock_ledger,
    stock_ageing,
    similar_customers,
    repeated_staff,
    customer_households,
    not_null_audit,
    varchar_audit,
    value_domain_audit,
    feed_fault_report,
    primary_key_audit,
    foreign_key_audit,
    identity_gaps,
    shop_contacts,
    sales_reconciliation,
    away_sales,
    late_sales,
    refund_audit,
    approx_active_customers,
    approx_key_profile,
    approx_amount_quantiles,
    approx_best_sellers,
    approx_shop_overlap,
    unusual_sales,
    product_category_model,
    customer_segments,
    customer_lapse_model,
    shop_demand_forecast,
    price_elasticity_model,
    salary_model,
    product_recommendations,
    stream_sales_detail,
    stream_orphan_monitor,
    stream_sales_load,
    stream_restock,
    stream_stock_alerts,
    stream_sell_through,
    stream_monthly_growth,
    stream_shop_takings,
    stream_customer_visits,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
