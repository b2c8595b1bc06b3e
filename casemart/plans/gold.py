"""Gold layer: three outcome reports, rebuilt from the full fact table without reading its text columns."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.model import REPORTS
from casemart.operators.reports import (
    ReportTotals,
    report_totals,
    stack_reports,
    star_reports,
)
from casemart.plans.warehouse import AUDIT_SCHEMA, Warehouse
from casemart.runtime import (
    checkpoint,
    create_local_df,
    run_concurrently,
    scratch_scope,
    show,
)


class ReportMismatchError(RuntimeError):
    """A report's total differs from the fact count, so a fact references a missing or duplicate dimension member."""


def build(warehouse: Warehouse) -> None:
    """Create or replace the reports from the star schema, and log each one's row count and a ten-row preview."""
    row_counts = refresh(
        warehouse, max(warehouse.fact.parts(), default=0), replace=True
    )
    previews = [
        partial(show, f"{name}: {row_counts[name]} rows", df)
        for name, df in warehouse.report_tables().items()
    ]
    run_concurrently(warehouse.spark, *previews)


def refresh(
    warehouse: Warehouse, load_no: int, replace: bool = False
) -> dict[str, int]:
    """Rebuild the reports as of ``load_no``, audit their totals before and after, and return their row counts.

    The reports are written only if every total reconciles with the fact count. The audit is written last and marks
    the load as complete.
    """
    facts = warehouse.fact.read(through=load_no)

    def aggregate_reports() -> tuple[DataFrame, dict[str, ReportTotals]]:
        reports_df = checkpoint(
            star_reports(facts, warehouse.members(through=load_no), REPORTS)
        )
        return reports_df, report_totals(reports_df, REPORTS)

    def get_previous_totals() -> dict[str, ReportTotals]:
        # An interrupted run may have already written some reports for this load.
        previous_reports = {
            report.name: table.read_before(load_no)
            for report, table in warehouse.reports.items()
        }
        return report_totals(
            stack_reports(warehouse.report_tables() if replace else previous_reports),
            REPORTS,
        )

    with scratch_scope(warehouse.spark):
        (reports_df, after), before, fact_count = run_concurrently(
            warehouse.spark, aggregate_reports, get_previous_totals, facts.count
        )
        for name, totals in after.items():
            if (review_count := totals.reviews or 0) != fact_count:
                raise ReportMismatchError(
                    f"As of load {load_no}, {name} counts {review_count} of {fact_count} facts."
                )
        writes = [
            partial(
                table.replace,
                reports_df.filter(F.col("report") == report.name),
                load_no,
            )
            for report, table in warehouse.reports.items()
        ]
        run_concurrently(warehouse.spark, *writes)

    audit_rows = [(name, *before[name], *after[name], fact_count) for name in after]
    warehouse.audits.put(
        create_local_df(warehouse.spark, audit_rows, AUDIT_SCHEMA).coalesce(1),
        load_no,
        replace,
    )
    return {name: totals.rows for name, totals in after.items()}
