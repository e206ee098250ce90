"""Jobs over delivered extract lines: parsing, quarantine and the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.storage import TableStore
from strata.sources.extracts import delivery_manifest, parse_extract, rejected_lines
from strata.sources.schemas import EXTRACTS
from strata.sources.tables import read_table

LINES_TABLE = "extract_lines"


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered lines table of a folder."""
    return read_table(spark, tables_dir, LINES_TABLE)


def parsed_extract(spark: SparkSession, tables_dir: str, extract: str, delivery_date=None) -> DataFrame:
    """Accepted typed rows of the chosen delivery of one extract; its rejected lines are kept in a quarantine table.

    The lines are parsed once, into a table that both parts are read from.
    """
    store = TableStore(spark)
    parsed = store.stored("raw", f"{extract}_lines", parse_extract(read_lines(spark, tables_dir), extract, delivery_date))
    rejected = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    store.replace("quality", f"{extract}_rejects", rejected)
    return parsed.filter(F.col("reason").isNull()).select(*EXTRACTS[extract].columns)


def parse_customer_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customer rows of the latest customer delivery."""
    return parsed_extract(spark, tables_dir, "crm_cust_info")


def parse_product_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed product version rows of the latest product delivery."""
    return parsed_extract(spark, tables_dir, "crm_prd_info")


def parse_sales_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines of the latest sales delivery, dates still yyyymmdd."""
    return parsed_extract(spark, tables_dir, "crm_sales_details")


def parse_demographic_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed demographic rows of the latest demographic delivery."""
    return parsed_extract(spark, tables_dir, "erp_cust_az12")


def parse_location_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed location rows of the latest location delivery."""
    return parsed_extract(spark, tables_dir, "erp_loc_a101")


def parse_category_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed category rows of the latest category delivery."""
    return parsed_extract(spark, tables_dir, "erp_px_cat_g1v2")


def quarantine_extract_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected data line of the latest delivery of each extract, with its reason."""
    return TableStore(spark).stored("quality", "extract_rejects", rejected_lines(read_lines(spark, tables_dir)))


def delivery_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of every delivered file copy."""
    return delivery_manifest(read_lines(spark, tables_dir))
