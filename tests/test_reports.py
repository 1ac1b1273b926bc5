"""Test the built-in reports against their reference SQL queries."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from functools import cache

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.settings import unfriendly
from wakeline.canvas import plain_sql as canvas_sql
from wakeline.canvas import queries as canvas_queries
from wakeline.canvas import steps as canvas_steps
from wakeline.canvas import steps_sql as canvas_steps_sql
from wakeline.catalog import discover_reports
from wakeline.flights import plain_sql as flight_sql
from wakeline.flights import queries as flight_queries
from wakeline.flights import steps as flight_steps
from wakeline.flights import steps_sql as flight_steps_sql

SQL_BY_REPORT = {
    report: getattr(statements, name.upper(), None)
    for module, statements in [
        (canvas_queries, canvas_sql),
        (canvas_steps, canvas_steps_sql),
        (flight_queries, flight_sql),
        (flight_steps, flight_steps_sql),
    ]
    for name, report in discover_reports(module).items()
}
REPORTS_WITH_SQL = [report for report, sql in SQL_BY_REPORT.items() if sql]
REPORTS_WITHOUT_SQL = [report for report, sql in SQL_BY_REPORT.items() if not sql]


@pytest.fixture(scope="module")
def outcome(request, spark):
    """Provide a function that returns a report's physical plan and rows for a dataset.

    Query planning dominates small jobs, so all selected reports for a dataset run concurrently on first use.
    """
    selected_reports = {
        item.callspec.params["report"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_report(report, data_dir):
        result = report(spark, data_dir)
        return result._jdf.queryExecution().executedPlan().toString(), result.toArrow()

    @cache
    def run_all(data_dir, edge_case_config, has_sql):
        with (
            unfriendly(spark) if edge_case_config else nullcontext()
        ), ThreadPoolExecutor(4) as pool:
            return {
                report: pool.submit(run_report, report, data_dir)
                for report in selected_reports
                if (report in REPORTS_WITH_SQL) == has_sql
            }

    return lambda report, data_dir, edge_case_config=False: run_all(
        data_dir, edge_case_config, report in REPORTS_WITH_SQL
    )[report].result()


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_report_matches_sql_without_cross_joins_or_row_wise_python_udfs(
    outcome, sample_dir, report
):
    plan, rows = outcome(report, sample_dir)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )
    assert rows.num_rows > 0
    assert_same_rows(rows, run_sql(sample_dir, SQL_BY_REPORT[report]))


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_report_matches_sql_on_edge_cases(outcome, awkward_dir, report):
    _, rows = outcome(report, awkward_dir, edge_case_config=True)
    assert_same_rows(rows, run_sql(awkward_dir, SQL_BY_REPORT[report]))


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_report_matches_sql_on_empty_tables(outcome, empty_dir, report):
    _, rows = outcome(report, empty_dir)
    assert_same_rows(rows, run_sql(empty_dir, SQL_BY_REPORT[report]))


@pytest.mark.parametrize("report", REPORTS_WITHOUT_SQL)
def test_estimate_or_model_handles_edge_cases_and_empty_tables(
    outcome, awkward_dir, empty_dir, report
):
    (_, edge_case_result), (_, empty_result) = outcome(
        report, awkward_dir, edge_case_config=True
    ), outcome(report, empty_dir)
    assert (edge_case_result.schema.names, edge_case_result.schema.types) == (
        empty_result.schema.names,
        empty_result.schema.types,
    )
    assert edge_case_result.num_rows > 0
    assert empty_result.num_rows == 0
