"""The standard reports, computed from the warehouse and stored alongside it."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_format, lit

from tillhouse.ml.clustering import purchase_count_elbow
from tillhouse.operators import sales, spending
from tillhouse.operators.events import event_type_report, purchases, purchases_between
from tillhouse.operators.segments import (
    classify_customers,
    segment_report,
    status_counts,
)
from tillhouse.plans.loading import LoadResult
from tillhouse.plans.warehouse import WAREHOUSE, build_warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Snapshot, TableStore


def standard_reports(snapshot: Snapshot) -> dict[str, Callable[[], DataFrame]]:
    """Map each report's table name to a function that computes it from this warehouse snapshot."""
    events = snapshot.read(WAREHOUSE)
    purchase_events = purchases(events)
    period_purchases = purchases_between(snapshot.scan(WAREHOUSE))
    return {
        "event_type_report": lambda: event_type_report(events),
        "sales_trend_report": lambda: sales.sales_trend(period_purchases),
        "price_distribution_report": lambda: spending.price_distribution_report(
            purchase_events
        ),
        "frequency_spend_report": lambda: spending.frequency_spend_report(
            spending.user_frequency_monetary(purchase_events)
        ),
        "purchase_count_elbow": lambda: purchase_count_elbow(purchase_events),
        "customer_segment_report": lambda: segment_report(
            status_counts(classify_customers(events))
        ),
    }


def publish_reports(store: TableStore) -> None:
    """Compute the `standard_reports` concurrently and replace their tables atomically."""
    with store.transaction() as tx:

        def write_report(name: str, build_report: Callable[[], DataFrame]) -> None:
            tx.replace(name, build_report())

        run_concurrently(
            store.spark,
            *(partial(write_report, *report) for report in standard_reports(tx).items())
        )


def files_to_reports(
    store: TableStore, event_folder: str, item_file: str
) -> list[LoadResult]:
    """Build the warehouse, publish all reports from it, and return the load result for each file."""
    results = build_warehouse(store, event_folder, item_file)
    publish_reports(store)
    return results


def key_metrics(snapshot: Snapshot) -> DataFrame:
    """Return the key metrics of the stored reports as rows of `report`, `label` and `value`, for a dashboard."""

    def select_metrics(
        df: DataFrame, report: Column, label: Column | str, value: str
    ) -> DataFrame:
        selected = df.select(report, label, value).toDF("report", "label", "value")
        return selected.select(
            "report", col("label").cast("string"), col("value").cast("double")
        )

    trend = snapshot.read("sales_trend_report")
    daily_trend, monthly_trend = (
        trend.where(col("grain") == grain) for grain in ("day", "month")
    )
    statistics = ["n", "mean", "std", "q1", "median", "q3"]
    price_stats = snapshot.read("price_distribution_report").unpivot(
        "subject", statistics, "statistic", "number"
    )
    metric_dfs = [
        select_metrics(
            snapshot.read("event_type_report"),
            lit("event_type"),
            "event_type",
            "event_count",
        ),
        select_metrics(daily_trend, lit("daily_purchases"), "period", "purchase_rows"),
        select_metrics(daily_trend, lit("daily_spend"), "period", "spend_per_buyer"),
        select_metrics(
            monthly_trend,
            lit("monthly_revenue"),
            date_format("period", "yyyy-MM"),
            "revenue",
        ),
        select_metrics(price_stats, col("subject"), "statistic", "number"),
        select_metrics(
            snapshot.read("frequency_spend_report"), col("measure"), "bin", "users"
        ),
        select_metrics(
            snapshot.read("customer_segment_report"), lit("status"), "status", "users"
        ),
    ]
    return reduce(DataFrame.unionByName, metric_dfs)
