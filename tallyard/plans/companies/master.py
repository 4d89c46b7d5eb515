"""Load the company master from CSV, where company names may contain commas, quotes and newlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from tallyard.sources.csv_records import loaded
from tallyard.sources.files import CsvRecords, read_csv
from tallyard.sources.releases import publish

MASTER_SCHEMA = "idm_comp bigint, company_name string, industry string"


def read_master(spark: SparkSession, path: str, multiline: bool = False) -> CsvRecords:
    """Read the company master from UTF-8 CSV files."""
    return read_csv(spark, path, MASTER_SCHEMA, multiline=multiline)


def validate_companies(csv_records: CsvRecords) -> DataFrame:
    """Return each record's ``status`` with its parsed fields or raw text; empty fields are null."""
    string_cols = [
        nullif(name, lit("")).alias(name) for name in ("company_name", "industry")
    ]
    return csv_records.records.select("status", "idm_comp", *string_cols, "raw_record")


def run_company_file_load(
    spark: SparkSession, *, companies: str, output: str, multiline: bool = False
) -> None:
    """Load company CSV files, quarantining records whose fields cannot be mapped to columns.

    Publishes the table ``companies`` and the reports ``quarantined_records`` and ``unfit_cells``.
    With ``multiline``, quoted fields may contain newlines.
    """
    csv_records = read_master(spark, companies, multiline)
    with publish(spark, output) as release:
        release.table("companies", loaded(validate_companies(csv_records)))
        release.rejects(csv_records)
