"""The data-quality checks over the raw, cleansed and star layers.

Each check returns its offending rows (violation checks: empty means pass)
or a value listing for inspection. :func:`run_quality_suite` runs the
nineteen standard checks and summarizes them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators import quality as q
from strata.plans.layers import Layers
from strata.plans.storage import TableStore

# Plausible raw due dates, as integers yyyymmdd.
EARLIEST_INT_DATE = 19000101
LATEST_INT_DATE = 20500101
# Birth dates before this day are implausible.
EARLIEST_BIRTH_DATE = dt.date(1924, 1, 1)


def _as_of(as_of: dt.datetime | None):
    return F.localtimestamp() if as_of is None else F.lit(as_of).cast("timestamp_ntz")


def _keep(df: DataFrame) -> Callable[[str, DataFrame], DataFrame]:
    """Stores what a check finds out first in a scratch warehouse."""
    return partial(TableStore(df.sparkSession).stored, "state")


# ---- cleansed customers ------------------------------------------------------

def check_customer_id_duplicates(customers: DataFrame) -> DataFrame:
    return q.duplicate_keys(customers.select("cst_id"), ["cst_id"])


def check_customer_key_untrimmed(customers: DataFrame, mode: str = "repaired") -> DataFrame:
    return q.untrimmed(customers.select("cst_key"), ["cst_key"], mode)


def list_marital_status_values(customers: DataFrame) -> DataFrame:
    return q.value_domain(customers, "cst_material_status")


def check_raw_customer_id_duplicates(raw_customers: DataFrame) -> DataFrame:
    return q.duplicate_keys(raw_customers.select("cst_id"), ["cst_id"])


# ---- cleansed products -------------------------------------------------------

def check_product_id_duplicates(products: DataFrame) -> DataFrame:
    return q.duplicate_keys(products.select("prd_id"), ["prd_id"])


def check_product_name_untrimmed(products: DataFrame, mode: str = "repaired") -> DataFrame:
    return q.untrimmed(products.select("prd_name"), ["prd_name"], mode)


def check_product_cost_invalid(products: DataFrame) -> DataFrame:
    return q.out_of_range(products.select("prd_cost"), "prd_cost", low=0, flag_null=True)


def list_product_line_values(products: DataFrame) -> DataFrame:
    return q.value_domain(products, "prd_line")


def check_product_dates_out_of_order(products: DataFrame) -> DataFrame:
    return q.out_of_order(products.drop("dwh_create_date"), "prd_start_dt", ["prd_end_dt"])


# ---- sales ---------------------------------------------------------------------

def check_raw_due_dates_invalid(raw_sales: DataFrame) -> DataFrame:
    return q.invalid_int_dates(raw_sales, "sls_due_dt", EARLIEST_INT_DATE, LATEST_INT_DATE)


def check_sales_dates_out_of_order(sales: DataFrame) -> DataFrame:
    return q.out_of_order(sales.drop("dwh_create_date"), "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def check_sales_amounts_inconsistent(sales: DataFrame) -> DataFrame:
    return q.inconsistent_amounts(sales, "sls_sales", "sls_quantity", "sls_price")


def check_repeated_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Raw order lines occurring more than once, identical in every column.

    Rows are first counted per 64-bit hash of the whole row, so the wide
    shuffle carries a hash and a count instead of every row; only rows whose
    hash repeats are then grouped by their full values, which keeps the
    result exact when different rows share a hash.
    """
    return q.repeated_rows(raw_sales, keep=_keep(raw_sales))


# ---- ERP tables ----------------------------------------------------------------

def check_birthdates_out_of_range(demographics: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    b = F.col("bdate")
    bad = (b < F.lit(EARLIEST_BIRTH_DATE)) | (b.cast("timestamp_ntz") > _as_of(as_of))
    return demographics.filter(bad).select("bdate").distinct()


def list_erp_gender_values(demographics: DataFrame) -> DataFrame:
    return q.value_domain(demographics, "gen")


def list_country_values(locations: DataFrame) -> DataFrame:
    return q.value_domain(locations, "cntry").orderBy(F.col("cntry").asc_nulls_first())


def check_category_untrimmed(categories: DataFrame, mode: str = "repaired") -> DataFrame:
    return q.untrimmed(categories.select("id", "cat", "subcat", "maintance"), ["cat", "subcat", "maintance"], mode)


def list_maintenance_values(categories: DataFrame) -> DataFrame:
    return q.value_domain(categories, "maintance")


def check_erp_rows_without_customer(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """ERP rows whose customer number matches no CRM customer number.

    Anti-joins against the distinct customer keys; a NULL id never matches.
    """
    keys = customers.select(match_key("cst_key").alias("_key")).filter(F.col("_key").isNotNull()).distinct()

    def orphaned(df: DataFrame, source: str) -> DataFrame:
        side = df.select(F.lit(source).alias("source"), "cid", match_key("cid").alias("_cid"))
        return side.join(keys, side["_cid"] == keys["_key"], "left_anti").select("source", "cid")

    return orphaned(demographics, "demographics").unionByName(orphaned(locations, "locations"))


# ---- star ------------------------------------------------------------------------

def check_customer_surrogate_duplicates(dim_customers: DataFrame) -> DataFrame:
    return q.duplicate_keys(
        dim_customers.select("customer_key"), ["customer_key"], "duplicate_count", flag_null=False
    )


def check_product_surrogate_duplicates(dim_products: DataFrame) -> DataFrame:
    return q.duplicate_keys(
        dim_products.select("product_key"), ["product_key"], "duplicate_count", flag_null=False
    )


def check_dimension_natural_key_duplicates(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Natural ids repeated in a dimension: rows multiplied by repeated ERP or category ids."""
    def repeated(df: DataFrame, id_col: str, name: str) -> DataFrame:
        return (
            q.duplicate_keys(df.select(id_col), [id_col], "row_count", flag_null=False)
            .select(F.lit(name).alias("dimension"), F.col(id_col).alias("natural_id"), "row_count")
        )

    return repeated(dim_customers, "customer_id", "customer").unionByName(
        repeated(dim_products, "product_id", "product")
    )


def check_fact_orphans(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact rows whose surrogate customer or product key finds no dimension row; ``fact`` is read three times."""
    keys = [(F.col(k), d, F.col(k)) for k, d in (("customer_key", dim_customers), ("product_key", dim_products))]
    return q.orphans(
        q.with_missing_key(fact, keys, _keep(fact)),
        [
            ("customer_key", dim_customers, "customer_key", ["customer_id"]),
            ("product_key", dim_products, "product_key", ["product_number"]),
        ],
    )


def check_fact_orphans_as_written(
    fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Orphan check of the as-written fact, whose keys are natural keys.

    Natural keys repeat in the dimensions, so a fact row pairs with every
    matching dimension row and is kept when either side is unmatched.
    ``fact`` is read three times.
    """
    product = match_key("product_key")
    keys = [(F.col("customer_key"), dim_customers, F.col("customer_id")), (product, dim_products, match_key("product_number"))]
    fact = q.with_missing_key(fact, keys, _keep(fact))
    k = dim_customers.select(F.col("customer_id").alias("_cid"), F.col("customer_key").alias("dim_customer_key"))
    p = dim_products.select(
        match_key("product_number").alias("_pkey"), F.col("product_key").alias("dim_product_key")
    )
    joined = fact.join(k, fact["customer_key"] == k["_cid"], "left").join(
        p, match_key(fact["product_key"]) == p["_pkey"], "left"
    )
    return joined.filter(F.col("dim_customer_key").isNull() | F.col("dim_product_key").isNull()).select(
        *fact.columns, "dim_customer_key", "dim_product_key"
    )


# ---- the suite -------------------------------------------------------------------

def standard_checks(
    layers: Layers, mode: str = "repaired", as_of: dt.datetime | None = None
) -> dict[str, tuple[str, Callable[[], DataFrame]]]:
    """The nineteen standard checks as ``name -> (kind, build)``.

    In ``as_written`` mode a check with an as-written twin runs the twin
    under the plain name.
    """
    c, s = layers.cleansed, layers.star_for(mode)
    orphan_check = check_fact_orphans if mode == "repaired" else check_fact_orphans_as_written
    v, lst = "violation", "listing"
    return {
        "check_customer_id_duplicates": (v, lambda: check_customer_id_duplicates(c["crm_cust_info"])),
        "check_customer_key_untrimmed": (v, lambda: check_customer_key_untrimmed(c["crm_cust_info"], mode)),
        "list_marital_status_values": (lst, lambda: list_marital_status_values(c["crm_cust_info"])),
        "check_product_id_duplicates": (v, lambda: check_product_id_duplicates(c["crm_prd_info"])),
        "check_product_name_untrimmed": (v, lambda: check_product_name_untrimmed(c["crm_prd_info"], mode)),
        "check_product_cost_invalid": (v, lambda: check_product_cost_invalid(c["crm_prd_info"])),
        "list_product_line_values": (lst, lambda: list_product_line_values(c["crm_prd_info"])),
        "check_product_dates_out_of_order": (v, lambda: check_product_dates_out_of_order(c["crm_prd_info"])),
        "check_raw_due_dates_invalid": (v, lambda: check_raw_due_dates_invalid(layers.raw["crm_sales_details"])),
        "check_sales_dates_out_of_order": (v, lambda: check_sales_dates_out_of_order(c["crm_sales_details"])),
        "check_sales_amounts_inconsistent": (
            v,
            lambda: check_sales_amounts_inconsistent(c["crm_sales_details"]),
        ),
        "check_birthdates_out_of_range": (v, lambda: check_birthdates_out_of_range(c["erp_cust_az12"], as_of)),
        "list_erp_gender_values": (lst, lambda: list_erp_gender_values(c["erp_cust_az12"])),
        "list_country_values": (lst, lambda: list_country_values(c["erp_loc_a101"])),
        "check_category_untrimmed": (v, lambda: check_category_untrimmed(c["erp_px_cat_g1v2"], mode)),
        "list_maintenance_values": (lst, lambda: list_maintenance_values(c["erp_px_cat_g1v2"])),
        "check_customer_surrogate_duplicates": (
            v,
            lambda: check_customer_surrogate_duplicates(s["dim_customers"]),
        ),
        "check_product_surrogate_duplicates": (
            v,
            lambda: check_product_surrogate_duplicates(s["dim_products"]),
        ),
        "check_fact_orphans": (v, lambda: orphan_check(s["fact_sales"], s["dim_customers"], s["dim_products"])),
    }


SUMMARY_SCHEMA = "check_name string, kind string, rows bigint, status string"


def run_quality_suite(
    layers: Layers, write: Callable[[str, DataFrame], int], mode: str = "repaired", as_of: dt.datetime | None = None
) -> DataFrame:
    """One summary row per standard check: check_name, kind, rows, status.

    ``write(name, rows)`` stores what a check returns and gives its number of
    rows, so each check runs once. Checks that pass store an empty table.
    """
    summary = []
    for name, (kind, build) in standard_checks(layers, mode, as_of).items():
        rows = write(name, build())
        summary.append((name, kind, rows, "info" if kind == "listing" else "fail" if rows else "pass"))
    return layers.spark.createDataFrame(summary, SUMMARY_SCHEMA)


# ---- jobs over a folder of raw tables -------------------------------------------

def check_customer_id_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed customer ids that repeat or are NULL."""
    return check_customer_id_duplicates(Layers(spark, tables_dir).cleansed["crm_cust_info"])


def check_customer_key_untrimmed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed customer numbers with spaces at either end."""
    return check_customer_key_untrimmed(Layers(spark, tables_dir).cleansed["crm_cust_info"])


def check_customer_key_untrimmed_as_written_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed customer numbers with a leading space."""
    return check_customer_key_untrimmed(Layers(spark, tables_dir).cleansed["crm_cust_info"], "as_written")


def list_marital_status_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct marital status values of cleansed customers."""
    return list_marital_status_values(Layers(spark, tables_dir).cleansed["crm_cust_info"])


def check_raw_customer_id_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customer ids that repeat or are NULL, before deduplication."""
    return check_raw_customer_id_duplicates(Layers(spark, tables_dir).raw["crm_cust_info"])


def check_product_id_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed product version ids that repeat or are NULL."""
    return check_product_id_duplicates(Layers(spark, tables_dir).cleansed["crm_prd_info"])


def check_product_name_untrimmed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed product names with spaces at either end."""
    return check_product_name_untrimmed(Layers(spark, tables_dir).cleansed["crm_prd_info"])


def check_product_name_untrimmed_as_written_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed product names with a leading space."""
    return check_product_name_untrimmed(Layers(spark, tables_dir).cleansed["crm_prd_info"], "as_written")


def check_product_cost_invalid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed product costs that are negative or missing."""
    return check_product_cost_invalid(Layers(spark, tables_dir).cleansed["crm_prd_info"])


def list_product_line_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product lines of cleansed products."""
    return list_product_line_values(Layers(spark, tables_dir).cleansed["crm_prd_info"])


def check_product_dates_out_of_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed product versions that end before they start."""
    return check_product_dates_out_of_order(Layers(spark, tables_dir).cleansed["crm_prd_info"])


def check_raw_due_dates_invalid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw integer due dates that are not plausible yyyymmdd values."""
    return check_raw_due_dates_invalid(Layers(spark, tables_dir).raw["crm_sales_details"])


def check_sales_dates_out_of_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed order lines ordered after they were shipped or due."""
    return check_sales_dates_out_of_order(Layers(spark, tables_dir).cleansed["crm_sales_details"])


def check_sales_amounts_inconsistent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bad amount, quantity and price combinations of cleansed lines."""
    return check_sales_amounts_inconsistent(Layers(spark, tables_dir).cleansed["crm_sales_details"])


def check_repeated_sales_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines that occur more than once."""
    return check_repeated_sales_lines(Layers(spark, tables_dir).raw["crm_sales_details"])


def check_birthdates_out_of_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleansed birth dates before 1924 or in the future."""
    return check_birthdates_out_of_range(Layers(spark, tables_dir).cleansed["erp_cust_az12"])


def list_erp_gender_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct gender values of cleansed demographics."""
    return list_erp_gender_values(Layers(spark, tables_dir).cleansed["erp_cust_az12"])


def list_country_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct country values of cleansed locations, sorted."""
    return list_country_values(Layers(spark, tables_dir).cleansed["erp_loc_a101"])


def check_category_untrimmed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category rows with spaces at either end of a text column."""
    return check_category_untrimmed(Layers(spark, tables_dir).cleansed["erp_px_cat_g1v2"])


def check_category_untrimmed_as_written_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category rows with a leading space in a text column."""
    return check_category_untrimmed(Layers(spark, tables_dir).cleansed["erp_px_cat_g1v2"], "as_written")


def list_maintenance_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct maintenance flags of cleansed categories."""
    return list_maintenance_values(Layers(spark, tables_dir).cleansed["erp_px_cat_g1v2"])


def check_erp_rows_without_customer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP demographic and location rows that reach no CRM customer."""
    c = Layers(spark, tables_dir).cleansed
    return check_erp_rows_without_customer(c["crm_cust_info"], c["erp_cust_az12"], c["erp_loc_a101"])


def check_customer_surrogate_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer surrogate keys held by more than one row."""
    return check_customer_surrogate_duplicates(Layers(spark, tables_dir).star["dim_customers"])


def check_product_surrogate_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product surrogate keys held by more than one row."""
    return check_product_surrogate_duplicates(Layers(spark, tables_dir).star["dim_products"])


def check_dimension_natural_key_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural ids repeated in the customer or product dimension."""
    s = Layers(spark, tables_dir).star
    return check_dimension_natural_key_duplicates(s["dim_customers"], s["dim_products"])


def check_fact_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose customer or product key finds no dimension row."""
    s = Layers(spark, tables_dir).star
    return check_fact_orphans(TableStore(spark).stored("star", "fact_sales", s["fact_sales"]), s["dim_customers"], s["dim_products"])


def check_fact_orphans_as_written_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan check of the as-written fact against natural dimension keys."""
    s = Layers(spark, tables_dir).star_as_written
    return check_fact_orphans_as_written(TableStore(spark).stored("star", "fact_sales", s["fact_sales"]), s["dim_customers"], s["dim_products"])
