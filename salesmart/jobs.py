"""Ready-to-run jobs: each takes a session and a table directory and returns a DataFrame.

These bind the operators to the tables of a table directory (see
``salesmart.sources.tables``). Reports build lazy plans; jobs that write tables
or store intermediates do so when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart import session
from salesmart.operators import (
    approx,
    change_points,
    deliveries,
    dependencies,
    graph,
    history,
    models,
    parsing,
    profiling,
    quality,
    recognition,
    reports,
    reserve,
    sales,
    staging,
    survival,
)
from salesmart.plans import incremental, mart, star
from salesmart.sources import csv_lines, sinks, tables


def raw_records(spark: SparkSession, table_dir: str) -> DataFrame:
    return tables.sale_rows(spark, table_dir)


def staged_sales(spark: SparkSession, table_dir: str, on_error: str = staging.ON_ERROR_NULL) -> DataFrame:
    """Staged records of the split export records."""
    return staging.stage_sales(raw_records(spark, table_dir), on_error)


def stage_sales(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write staged records and the quarantine of malformed cells to ``out_dir`` (default: a new
    folder under ``spark.checkpoint.dir``); return the staged records."""
    return mart.stage_with_quarantine(raw_records(spark, table_dir), out_dir or session.run_folder(spark, "stage_sales"))


def collapsed_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """One merged row per sale."""
    return sales.collapse_sales(staged_sales(spark, table_dir))


def sales_fact(spark: SparkSession, table_dir: str, tz_mode: str = sales.TZ_CORRECT) -> DataFrame:
    """The sales fact table."""
    return sales.sales_fact(collapsed_sales(spark, table_dir), tz_mode)


def build_sales_fact(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sales fact table to ``out_dir``, replacing earlier contents, and read it back
    (default: a new folder under ``spark.checkpoint.dir``)."""
    out_dir = out_dir or session.run_folder(spark, "build_sales_fact")
    sinks.write_table(sales_fact(spark, table_dir), out_dir)
    return spark.read.parquet(out_dir)


def sales_fact_as_written(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sales fact with the reversed zone conversion, for comparison with tables built that way."""
    return sales_fact(spark, table_dir, sales.TZ_AS_WRITTEN)


def monthly_revenue_growth(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.monthly_revenue_growth(sales_fact(spark, table_dir))


def running_monthly_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.running_monthly_revenue(sales_fact(spark, table_dir))


def agent_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.agent_kpis(None, sales.sales_fact_with_agents(staged_sales(spark, table_dir)))


def high_discount_agents(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.high_discount_agents(None, sales.sales_fact_with_agents(staged_sales(spark, table_dir)))


def order_date_parse_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.order_date_parse_coverage(staged_sales(spark, table_dir))


def sample_order_date_values(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.sample_order_date_values(raw_records(spark, table_dir))


def fact_quality_suite(spark: SparkSession, table_dir: str, fail_on_check: bool = False) -> DataFrame:
    """Failures per check. The log says whether the run passed; with ``fail_on_check`` a failed run raises."""
    results = session.materialise(quality.fact_quality_suite(sales_fact(spark, table_dir)), "fact_checks")
    quality.report_run(results, fail_on_check)
    return results


def rules_quality_suite(spark: SparkSession, table_dir: str) -> DataFrame:
    return quality.rules_quality_suite(sales_fact(spark, table_dir), tables.check_rules(spark, table_dir))


def quality_violation_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return quality.quality_violation_rows(sales_fact(spark, table_dir), tables.check_rules(spark, table_dir))


def accepted_source_values(spark: SparkSession, table_dir: str) -> DataFrame:
    return quality.accepted_source_values(sales_fact(spark, table_dir), tables.check_rules(spark, table_dir))


def sale_agent_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.sale_agent_pairs(staged_sales(spark, table_dir))


def revenue_by_country_month(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.revenue_by_country_month(sales_fact(spark, table_dir))


def revenue_by_product_month(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.revenue_by_product_month(sales_fact(spark, table_dir))


def refund_rate_by_product(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.refund_rate_by_product(sales_fact(spark, table_dir))


def chargeback_rate_by_agent(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.chargeback_rate_by_agent(None, sales.sales_fact_with_agents(staged_sales(spark, table_dir)))


def days_to_refund_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.days_to_refund_histogram(sales_fact(spark, table_dir))


def refund_delay_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.refund_delay_quantiles(sales_fact(spark, table_dir))


def agent_kpis_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.agent_kpis_by_month(None, sales.sales_fact_with_agents(staged_sales(spark, table_dir)))


def campaign_performance(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.campaign_performance(sales_fact(spark, table_dir))


def cohort_retention(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.cohort_retention(sales_fact(spark, table_dir))


def rebill_summary_by_product(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.rebill_summary_by_product(sales_fact(spark, table_dir))


def orders_by_local_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.orders_by_local_hour(sales_fact(spark, table_dir))


def recognised_revenue_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    return recognition.recognised_revenue_by_month(sales_fact(spark, table_dir))


def revenue_cube(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.revenue_cube(sales_fact(spark, table_dir))


def subscription_survival(spark: SparkSession, table_dir: str) -> DataFrame:
    return survival.subscription_survival(sales_fact(spark, table_dir), tables.export_files(spark, table_dir))


def revenue_change_points(spark: SparkSession, table_dir: str) -> DataFrame:
    return change_points.revenue_change_points(sales_fact(spark, table_dir))


def refund_reserve(spark: SparkSession, table_dir: str) -> DataFrame:
    return reserve.refund_reserve(sales_fact(spark, table_dir))


def build_star_schema(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact, its dimensions and the agent bridge to ``out_dir`` (default: a new folder under
    ``spark.checkpoint.dir``), where members keep their keys from run to run; return all tables joined."""
    out_dir = out_dir or session.run_folder(spark, "build_star_schema")
    star.refresh_star(sales.sales_fact_with_agents(staged_sales(spark, table_dir)), out_dir)
    return star.joined_star(spark, out_dir)


# --- The past: states of sales and restated revenue, from all delivered records ------------


def all_staged(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staged records of split and text exports together."""
    return staging.stage_sales(mart.all_records(spark, table_dir)[0])


def sale_history(spark: SparkSession, table_dir: str) -> DataFrame:
    return history.sale_history(all_staged(spark, table_dir), tables.export_files(spark, table_dir))


def revenue_restatement(spark: SparkSession, table_dir: str) -> DataFrame:
    return history.revenue_restatement(all_staged(spark, table_dir), tables.export_files(spark, table_dir))


def agent_kpis_as_of(spark: SparkSession, table_dir: str) -> DataFrame:
    return history.agent_kpis_as_of(all_staged(spark, table_dir), tables.export_files(spark, table_dir))


# --- Column cleaners, one kind at a time --------------------------------------------------


def parse_money_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    return parsing.money_columns(raw_records(spark, table_dir))


def parse_money_any_space(spark: SparkSession, table_dir: str) -> DataFrame:
    return parsing.money_any_space(raw_records(spark, table_dir))


def parse_integer_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    return parsing.integer_columns(raw_records(spark, table_dir))


def parse_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    return parsing.flag_columns(raw_records(spark, table_dir))


def fill_text_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    return parsing.text_columns(raw_records(spark, table_dir))


def parse_russian_order_dates(spark: SparkSession, table_dir: str) -> DataFrame:
    return parsing.russian_order_dates(raw_records(spark, table_dir))


def parse_iso_dates(spark: SparkSession, table_dir: str) -> DataFrame:
    return parsing.iso_dates(raw_records(spark, table_dir))


def parse_us_dates(spark: SparkSession, table_dir: str) -> DataFrame:
    return parsing.us_dates(raw_records(spark, table_dir))


def parse_eu_dates(spark: SparkSession, table_dir: str) -> DataFrame:
    return parsing.eu_dates(raw_records(spark, table_dir))


def parse_plain_timestamps(spark: SparkSession, table_dir: str) -> DataFrame:
    return parsing.plain_timestamps(raw_records(spark, table_dir))


def detect_date_shapes(spark: SparkSession, table_dir: str) -> DataFrame:
    return parsing.date_shape_profile(raw_records(spark, table_dir))


def validate_raw_values(spark: SparkSession, table_dir: str, on_error: str = staging.ON_ERROR_NULL) -> DataFrame:
    return parsing.validate_raw_values(raw_records(spark, table_dir), on_error)


def quarantine_bad_values(spark: SparkSession, table_dir: str) -> DataFrame:
    return staging.malformed_cells(raw_records(spark, table_dir))


# --- Profiles of records and sales ------------------------------------------------------


def duplicate_record_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.duplicate_record_profile(staged_sales(spark, table_dir))


def column_dependencies(spark: SparkSession, table_dir: str) -> DataFrame:
    return dependencies.column_dependencies(staged_sales(spark, table_dir))


def exact_duplicate_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.exact_duplicate_rows(raw_records(spark, table_dir))


def sale_value_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.sale_value_conflicts(staged_sales(spark, table_dir))


def hot_key_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.hot_key_report(staged_sales(spark, table_dir))


def reference_id_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.reference_id_variants(raw_records(spark, table_dir))


def agent_name_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.agent_name_variants(staged_sales(spark, table_dir))


def amount_consistency_check(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.amount_consistency_check(sales_fact(spark, table_dir))


def sale_date_anomalies(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.sale_date_anomalies(sales_fact(spark, table_dir))


def unparsed_date_values_top(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.unparsed_date_values_top(raw_records(spark, table_dir))


def order_export_lag_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    return profiling.order_export_lag_histogram(
        staged_sales(spark, table_dir), tables.export_files(spark, table_dir)
    )


# --- Text exports, refresh and export ---------------------------------------------------


def load_sales_csv(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the records parsed from raw CSV text lines and the quarantine of rejected lines to
    ``out_dir`` (default: a new folder under ``spark.checkpoint.dir``); return the records."""
    return mart.load_with_quarantine(tables.export_lines(spark, table_dir), out_dir or session.run_folder(spark, "load_sales_csv"))


def rejected_export_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text lines the CSV loader quarantines, with the reason."""
    return csv_lines.rejected_lines(tables.export_lines(spark, table_dir))


def file_load_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    return mart.file_load_audit(spark, table_dir)


def delivery_completeness(spark: SparkSession, table_dir: str) -> DataFrame:
    return deliveries.delivery_completeness(
        tables.export_files(spark, table_dir),
        tables.export_manifests(spark, table_dir),
        raw_records(spark, table_dir),
        tables.export_lines(spark, table_dir),
    )


def daily_orders_by_lateness(spark: SparkSession, table_dir: str) -> DataFrame:
    return deliveries.daily_orders_by_lateness(staged_sales(spark, table_dir), tables.export_files(spark, table_dir))


def refresh_sales_mart(spark: SparkSession, table_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Full refresh into ``out_dir`` (default: a new folder under ``spark.checkpoint.dir``)."""
    out_dir = out_dir or session.run_folder(spark, "refresh_sales_mart")
    return mart.refresh_sales_mart(spark, table_dir, out_dir, **options)


def export_reports_csv(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three reports as CSV under ``out_dir`` (default: a new folder under ``spark.checkpoint.dir``)."""
    out_dir = out_dir or session.run_folder(spark, "export_reports_csv")
    return mart.export_reports(sales.sales_fact_with_agents(staged_sales(spark, table_dir)), out_dir)


def incremental_fact_refresh(
    spark: SparkSession, table_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Apply delivered files batch by batch to the fact kept in ``state_dir``
    (default: a new folder under ``spark.checkpoint.dir``) and return the fact."""
    state_dir = state_dir or session.run_folder(spark, "incremental_fact_refresh")
    return incremental.incremental_refresh(spark, table_dir, state_dir, files_per_batch)


def withdraw_export_file(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """The fact without the files that arrived truncated: all files are applied to the state in
    ``state_dir`` (default: a new folder under ``spark.checkpoint.dir``), then those are withdrawn."""
    state = incremental.IncrementalFact(spark, state_dir or session.run_folder(spark, "withdraw_export_file"))
    if state.last_batch() is None:
        state.apply(0, mart.all_records(spark, table_dir)[0])
    state.withdraw(delivery_completeness(spark, table_dir).filter("status = 'truncated'"))
    return state.fact()


# --- Approximate, sampled, graph and learned views ----------------------------------------


def approx_distinct_sales_per_agent(spark: SparkSession, table_dir: str) -> DataFrame:
    return approx.approx_distinct_sales_per_agent(staged_sales(spark, table_dir))


def approx_refund_delay_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return approx.approx_refund_delay_quantiles(sales_fact(spark, table_dir))


def approx_heavy_agents(spark: SparkSession, table_dir: str) -> DataFrame:
    return approx.approx_heavy_agents(staged_sales(spark, table_dir))


def sample_sales_by_month(spark: SparkSession, table_dir: str, seed: int | None = None) -> DataFrame:
    return approx.sample_sales_by_month(sales_fact(spark, table_dir), seed=seed)


def agent_collaboration_components(spark: SparkSession, table_dir: str) -> DataFrame:
    return graph.agent_components(staged_sales(spark, table_dir))


def refund_risk_model(spark: SparkSession, table_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every sale; the fitted model is kept at ``model_path`` (default: a new
    folder under ``spark.checkpoint.dir``)."""
    model_path = model_path or session.run_folder(spark, "refund_risk_model")
    return models.refund_risk(sales_fact(spark, table_dir), model_path)


def revenue_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    return models.revenue_forecast(sales_fact(spark, table_dir))


def agent_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    return models.agent_segments(None, sales.sales_fact_with_agents(staged_sales(spark, table_dir)))
