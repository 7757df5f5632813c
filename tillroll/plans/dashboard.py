"""Nightly pipeline from raw exports to the dashboard's summary tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillroll.concurrency import run_concurrently
from tillroll.operators.star import Star
from tillroll.plans.load import load_exports, replace_tables
from tillroll.plans.views import publish
from tillroll.reports import categories, cohorts, dashboard, revenue
from tillroll.sizing import bounded_tasks
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse


def refresh_dashboard(
    exports: Mapping[str, DataFrame], warehouse: Warehouse, load_id: str | None = None
) -> DataFrame:
    """Overwrite the five cleaned tables, publish the views, and overwrite the `dashboard_datasets`.

    Returns the KPI cards. Unparseable dates and amounts become null. Retrying an interrupted run with the
    same `load_id` skips the tables that were already overwritten.
    """
    load_exports(exports, warehouse, strict=False, load_id=load_id)
    publish(warehouse)
    replace_tables(dashboard_datasets(warehouse.star()), warehouse, load_id)
    return warehouse.read("dashboard_kpi_cards")


def dashboard_datasets(star: Star) -> dict[str, DataFrame]:
    """Return the six dashboard tables by name, derived from three small aggregates that each scan sales once."""
    with bounded_tasks(star.sales.sparkSession, star.sales.count()):
        summaries = run_concurrently(
            {
                "cards": lambda: materialize(dashboard.kpi_cards(star)),
                "revenue": lambda: materialize(
                    star.revenue_by("category", "month_start")
                ),
                "cohorts": lambda: materialize(cohorts.cohort_activity(star)),
            }
        )
    star_with_totals = star.with_revenue_totals(summaries["revenue"])
    return {
        "dashboard_kpi_cards": summaries["cards"],
        "dashboard_revenue_trend": revenue.month_on_month_revenue(star_with_totals),
        "dashboard_category_growth": categories.category_yoy_growth(star_with_totals),
        "dashboard_category_share": categories.category_contribution(star_with_totals),
        "dashboard_new_vs_repeat": cohorts.new_vs_repeat_share(summaries["cohorts"]),
        "dashboard_cohort_matrix": cohorts.cohort_matrix(summaries["cohorts"]),
    }
