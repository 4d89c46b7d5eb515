"""Reporting attributes parsed from audience names such as ``3p|Profile|Industry|Retail - All|``."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring, translate, when

from tallyard.functions.text import extract_first_match
from tallyard.sources.tables import load

DEFAULT_SITE = "site.example"


def _attribute_patterns(site: str) -> dict[str, list[str]]:
    """Return the naming convention's regex patterns for each attribute, in priority order."""
    use_case = "(?:Profile|Audience Identification)"
    first_party_prefix = rf"1p\|{re.escape(site)}\|GBT"
    return {
        "company": [r"3p\|Account\|Company\|(.*)\|"],
        "cont_int_area_dscr": [rf"[13]p\|{use_case}\|Interest Topic\|(.*) - "],
        "product_install": [r"3p\|Competitive\|Install\|(.*)\|"],
        "proj_cd": [r"\|Project Code - (.*)_"],
        "plan_name": [r"\|Plan - (.*?)_"],
        "prog_name": [r"\|Program - (.*?)_"],
        "gbt_lvl_10_cd": [first_party_prefix + r"\|.* - (B[A-Za-z0-9][0-9]{3})\|"],
        "gbt_lvl_17_cd": [first_party_prefix + r"\|.* - (17[a-zA-Z]{3})\|"],
        "ind_dscr": [rf"[13]p\|{use_case}\|Industry\|(.*) -"],
        "job_role_dscr": [
            rf"3p\|{use_case}\|Job Role\|([^-]+ - [^-]+) - [^-]+\|",
            rf"3p\|{use_case}\|Job Role\|([^-]+) - [^-]+\|",
            rf"3p\|{use_case}\|Job Role\|([^-]+)\|",
        ],
        "vend_dscr": [r"\|([a-zA-Z0-9]{3})_"],
    }


def parse_name_attributes(name: Column, site: str = DEFAULT_SITE) -> dict[str, Column]:
    """Return expressions for a name's 13 attributes; unmatched patterns yield an empty string."""
    is_testing = name.contains("|Audience Identification|")
    party_code = translate(substring(name, 1, 2), "p", "P")
    return {
        "testing_personalization": (
            when(is_testing, "Testing and Personalization").otherwise("Paid Media")
        ),
        **{
            column: extract_first_match(name, *patterns)
            for column, patterns in _attribute_patterns(site).items()
        },
        "audience_type": when(party_code.isin("1P", "3P"), party_code).otherwise("NA"),
    }


def classify_audiences(audiences: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Return each audience's ID with the attributes parsed from its name."""
    attributes = parse_name_attributes(col("audience_name"), site)
    return audiences.withColumns(attributes).select("audience_id", *attributes)


def audience_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 reporting attributes parsed from each audience name."""
    return classify_audiences(load(spark, data_dir, "audiences"))
