"""Check reports against their reference DuckDB queries on regular, edge-case and empty tables."""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

import tallyard
from tallyard import catalog
from tallyard.sources.tables import SCHEMAS
from tests.support import (
    assert_matches_sql,
    get_query_plan,
    read_stored_rows,
    write_table,
)

REPORTS = catalog.discover_reports()
SQL_STATEMENT_NAMES = {
    path.stem for path in Path(tallyard.__file__).parent.rglob("*.sql")
}

# Synthetic invalid and boundary values.
EDGE_CASE_VALUES = {
    str: [
        None,
        "",
        " ",
        "2019\n",
        "１２",
        "001",
        "12 ",
        'A"b,c',
        "\\",
        "\t",
        "😀",
        "\uffff",
        "Y",
    ],
    int: [None, 0, -1, 200, 2**31 - 1],
    float: [None, 0.0, -1.5, 1e9, 1e-7],
    Decimal: [None, Decimal("10000"), Decimal("9999.99"), Decimal("-0.01")],
    datetime: [None, datetime(2019, 7, 31, 23, 59, 59, 999_999), datetime(2019, 8, 1)],
}
CLEAN_TABLES = {"card_transactions", "segment_model"}
PROTECTED_COLUMNS = {
    "audience_map": {"audience_id", "update_ts"},
    "audience_requests": {"request_id", "list_name"},
    "audiences": {"audience_id", "client_id", "audience_name"},
    "behavior_hits": {"hit_id", "received_ts"},
    "company_master": {"idm_comp"},
    "documents": {"doc_id"},
    "firmographics": {"duns"},
    "landed_payloads": {"payload_id", "feed", "fetched_ts", "body"},
    "market_names": {"line_no"},
    "revenue_lines": set(),
    "traders": {"trader_id", "churn_risk"},
}


def inject_edge_case_values(table: str, row: dict) -> dict:
    """Replace random values with edge cases, seeding by row so duplicates stay identical."""
    rng = random.Random(repr(row))
    return row | {
        column: rng.choice(EDGE_CASE_VALUES.get(type(value), [None]))
        for column, value in row.items()
        if column not in PROTECTED_COLUMNS[table] and rng.random() < 0.08
    }


@pytest.fixture(scope="module")
def odd_dir(spark, data_dir, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    for table in SCHEMAS:
        rows = read_stored_rows(data_dir, table)
        write_table(
            tables_dir,
            table,
            (
                rows
                if table in CLEAN_TABLES
                else [inject_edge_case_values(table, r) for r in rows]
            ),
        )
    return str(tables_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(tables_dir, table, [])
    return str(tables_dir)


@pytest.mark.parametrize("name", sorted(SQL_STATEMENT_NAMES & set(REPORTS)))
@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_report_matches_reference_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(REPORTS[name](spark, tables_dir), name, tables_dir)


@pytest.mark.parametrize("either_join", ["salted"], indirect=True)
@pytest.mark.parametrize(
    "name",
    [
        "audience_monthly_uniques",
        "audience_overlap",
        "audience_reach",
        "audience_request_outcomes",
        "audience_taxonomy_reach",
        "fraud_feature_auc",
        "segment_rfm_matrix",
        "trader_box_summary",
        "trader_rows_by_position",
    ],
)
def test_report_matches_reference_sql_with_salted_joins_and_many_partitions(
    spark, odd_dir, either_join, many_partitions, name
):
    assert_matches_sql(REPORTS[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("customer_extract", "EqualTo(gb_gc_cn,AC0000000)", "Exchange"),
        (
            "behavior_monthly_uniques",
            "GreaterThanOrEqual(hit_ts,2019-02-01",
            "received_ts",
        ),
        ("mailbox_verdicts", "EqualTo(feed,mailbox)", "body"),
        ("monthly_uniques_report", "In(request_arg", "behavior_ids"),
        ("segment_scores", "Scan parquet", "Exchange"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, data_dir, name, pushed, unread
):
    plan = get_query_plan(REPORTS[name](spark, data_dir))
    assert pushed in plan and unread not in plan
