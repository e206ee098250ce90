"""Customers that may be one person under several ids.

Two names are alike if at most one character was inserted, deleted or replaced.
Such names share a pattern: one of them with a gap at some place, which holds one
character or none. Conversely, all names that fit a pattern are alike. So names are
filed under their patterns and linked to the first name there; no names are
compared pair by pair, and a common name costs no more than its birth dates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.components import connected_components
from strata.plans.cleansed import clean_demographics
from strata.plans.storage import TableStore
from strata.sources.tables import read_raw_table


def _one_spaced(c: str) -> Column:
    """Lower case, no white space at the ends and single spaces within; NULL if nothing is left."""
    text = F.trim(F.regexp_replace(F.lower(c), r"\p{IsWhite_Space}+", " "))
    return F.when(text != "", text)


def _patterns(name: str) -> Column:
    """All patterns that a name fits: the place of the gap and the text around it."""
    text, length = F.col(name), F.length(name)
    filled = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.struct(i.alias("gap"), F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length)).alias("rest")),
    )
    empty = F.transform(F.sequence(F.lit(1), length + 1), lambda i: F.struct(i.alias("gap"), text.alias("rest")))
    return F.concat(filled, empty)


def named_customers(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """``cst_id, name, bdate``: every name of a customer with every birth date, NULL if none is known."""
    known = customers.where("cst_id IS NOT NULL")
    names = known.select("cst_id", F.concat_ws(" ", _one_spaced("cst_firstname"), _one_spaced("cst_lastname")).alias("name"),
                         (_one_spaced("cst_firstname").isNotNull() & _one_spaced("cst_lastname").isNotNull()).alias("whole"))
    names = names.where("whole").select("cst_id", "name").distinct()
    keys = known.select("cst_id", match_key("cst_key").alias("key")).where("key IS NOT NULL").distinct()
    births = demographics.select(match_key("cid").alias("key"), "bdate").where("key IS NOT NULL AND bdate IS NOT NULL").distinct()
    return names.join(keys.join(births, "key").select("cst_id", "bdate").distinct(), "cst_id", "left")


def pattern_links(first: DataFrame) -> DataFrame:
    """``a, b``: each customer of ``first`` with the smallest ids that share a pattern of its name, of its birth date and of no known one.

    Patterns are by far the most rows, so they are shuffled and sorted once for both links.
    """
    filed = first.select("first", "bdate", F.explode(_patterns("name")).alias("pattern")).select("first", "bdate", "pattern.*")
    pattern = Window.partitionBy("gap", "rest").orderBy("bdate").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filed = filed.withColumn("no_birth", F.min(F.when(F.col("bdate").isNull(), F.col("first"))).over(pattern))
    filed = filed.withColumn("same_birth", F.min("first").over(Window.partitionBy("gap", "rest", "bdate")))
    return filed.select(F.col("first").alias("a"), F.explode(F.array("same_birth", "no_birth")).alias("b"))


def find_duplicate_customers(store: TableStore, customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers linked by alike names, directly or through others, with their group's smallest id and size.

    ``customers`` are raw rows, ``demographics`` cleansed ones. Customers whose
    known birth dates all differ aren't linked. Customers in no group are left out.
    """
    members = store.stored("state", "customer_names", named_customers(customers, demographics))
    # All customers of one name and birth date belong together; their smallest id stands for them from here on.
    first = store.stored("state", "first_customers", members.groupBy("name", "bdate").agg(F.min("cst_id").alias("first")))
    same = members.alias("m").join(first.alias("f"), F.expr("m.name = f.name AND m.bdate <=> f.bdate"))
    links = same.select(F.col("cst_id").alias("a"), F.col("first").alias("b")).unionByName(pattern_links(first))
    groups = connected_components(links, partial(store.stored, "state", "customer_links"))
    sizes = groups.groupBy(F.col("component").alias("person_id")).agg(F.count(F.lit(1)).alias("group_size"))
    return groups.select(F.col("id").alias("cst_id"), F.col("component").alias("person_id")).join(sizes, "person_id").select(
        "cst_id", "person_id", "group_size"
    )


def find_duplicate_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of customers in a folder's raw tables that may be one person."""
    demographics = clean_demographics(read_raw_table(spark, tables_dir, "erp_cust_az12"))
    return find_duplicate_customers(TableStore(spark), read_raw_table(spark, tables_dir, "crm_cust_info"), demographics)
