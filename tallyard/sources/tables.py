"""Schemas and readers for the standard tables. Timestamps are stored as UTC without a time zone."""

from pyspark.sql import DataFrame, SparkSession

_COMPONENT_COLUMNS_DDL = ", ".join(f"v{i} double" for i in range(1, 29))

SCHEMAS = {
    "audience_map": """
        audience_id bigint, audience_name string, cpm double, uniques_30d double,
        testing_personalization string, company string, cont_int_area_dscr string,
        product_install string, proj_cd string, plan_name string, prog_name string,
        gbt_lvl_10_cd string, gbt_lvl_17_cd string, ind_dscr string, job_role_dscr string,
        vend_dscr string, audience_type string, update_ts timestamp_ntz""",
    "audience_requests": """
        request_id bigint, list_name string, audience_id bigint, old_name string,
        new_name string, client_id bigint, behavior_ids array<bigint>""",
    "audiences": """
        audience_id bigint, client_id bigint, audience_name string, expiration_date string,
        rule_json string""",
    "behavior_hits": """
        hit_id bigint, profile_id bigint, behavior_id bigint, hit_ts timestamp_ntz,
        received_ts timestamp_ntz""",
    "card_transactions": f"""
        txn_id bigint, time_s double, {_COMPONENT_COLUMNS_DDL}, amount double, is_fraud int""",
    "company_master": """
        idm_comp bigint, company_name string, domain_name string, industry string,
        geo_level_1 string, geo_level_2 string, geo_level_3_code string, geo_level_3_name string,
        duns bigint, gb_gc_cn string, attended string, qtr3_revenue double, qtr4_revenue double""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "firmographics": """
        duns bigint, domestic_ultimate_employee_size bigint, domestic_ultimate_revenue bigint,
        employees_here bigint, employee_count_total bigint, minority_owned_indicator string,
        population_code int, revenue_us_dollars bigint, year_started int,
        manufacturing_indicator int, major_industry_category int""",
    "landed_payloads": """
        payload_id bigint, feed string, fetched_ts timestamp_ntz, status_code int, pull_id bigint,
        audience_id bigint, request_arg string, body string""",
    "market_names": "line_no bigint, company_name string, industry string",
    "revenue_lines": """
        gb_gc_cn string, geo_level_2 string, business_unit string, ut_10 string, rev_year string,
        rev_month string, revenue decimal(18,2)""",
    "segment_model": """
        feature string, band int, seg1 double, seg2 double, seg3 double, seg4 double,
        seg5 double, seg6 double""",
    "traders": """
        trader_id bigint, churn_risk string, gender string, marital_status string,
        homeowner string, home_area string, age int, children int, est_income double,
        days_since_last_trade double, total_value_traded double""",
}


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files at ``path`` with the schema of a standard table."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table in ``data_dir``; it may be a file or a folder."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table from ``data_dir``."""
    return read_table(spark, get_table_path(data_dir, table), table)
