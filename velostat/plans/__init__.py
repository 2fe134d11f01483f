"""The reports, each a function of ``(spark, data_dir)`` returning a DataFrame."""

from __future__ import annotations

from velostat.plans import (
    approx,
    baskets,
    export,
    history,
    ingest,
    lines,
    quality,
    sales,
    segments,
    wide,
)

REPORTS = {
    "wrangle_orderlines": wide.wrangle_orderlines,
    "table_structure": sales.table_structure,
    "numeric_columns": sales.numeric_columns,
    "total_revenue": sales.total_revenue,
    "mean_line_value": sales.mean_line_value,
    "line_value_transforms": sales.line_value_transforms,
    "revenue_by_category_1": sales.revenue_by_category_1,
    "revenue_by_category_frame": sales.revenue_by_category_frame,
    "revenue_by_subcategory": sales.revenue_by_subcategory,
    "sales_by_category_formatted": sales.sales_by_category_formatted,
    "distinct_category_pairs": sales.distinct_category_pairs,
    "distinct_category_values": sales.distinct_category_values,
    "lines_in_subcategories": sales.lines_in_subcategories,
    "sales_by_year": sales.sales_by_year,
    "sales_by_year_month": sales.sales_by_year_month,
    "sales_by_month": sales.sales_by_month,
    "monthly_sales_by_category": sales.monthly_sales_by_category,
    "yearly_change": sales.yearly_change,
    "monthly_change": sales.monthly_change,
    "category_monthly_change": sales.category_monthly_change,
    "customer_yearly_change": sales.customer_yearly_change,
    "yearly_sales_vs_first_year": sales.yearly_sales_vs_first_year,
    "yearly_cumulative_sales": sales.yearly_cumulative_sales,
    "yearly_sales_trend": sales.yearly_sales_trend,
    "revenue_by_year_labelled": sales.revenue_by_year_labelled,
    "order_value": sales.order_value,
    "revenue_by_state": sales.revenue_by_state,
    "shop_order_summary": sales.shop_order_summary,
    "shop_first_last_order": sales.shop_first_last_order,
    "customer_preference_split": sales.customer_preference_split,
    "line_value_quartiles": lines.line_value_quartiles,
    "line_value_bands": lines.line_value_bands,
    "line_value_tiles": lines.line_value_tiles,
    "order_size_bands": lines.order_size_bands,
    "approx_line_value_quartiles": approx.approx_line_value_quartiles,
    "approx_shops_per_month": approx.approx_shops_per_month,
    "approx_top_products": approx.approx_top_products,
    "customer_segments": segments.customer_segments,
    "products_bought_together": baskets.products_bought_together,
    "suggest_products": baskets.suggest_products,
    "shop_cohort_retention": history.shop_cohort_retention,
    "monthly_sales_restatement": history.monthly_sales_restatement,
    "category_sales_forecast": history.category_sales_forecast,
    "ingest_order_export": export.ingest_order_export,
    "parse_export_dates": export.parse_export_dates,
    "purchase_statements": export.purchase_statements,
    "export_reconciliation": export.export_reconciliation,
    "duplicate_orderlines": quality.duplicate_orderlines,
    "join_orderlines": quality.join_orderlines,
    "late_orderlines": quality.late_orderlines,
    "orderline_rejects": quality.orderline_rejects,
    "orderline_quality_report": quality.orderline_quality_report,
    "load_csv_exports": ingest.load_csv_exports,
    "load_workbooks": ingest.load_workbooks,
    "ingest_bikes": ingest.ingest_bikes,
    "ingest_bikeshops": ingest.ingest_bikeshops,
    "ingest_order_workbooks": ingest.ingest_order_workbooks,
}
