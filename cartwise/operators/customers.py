"""Customer attributes attached to label pairs.

Customers missing from the customer table are flagged as new and get neutral
fills: gender 0, the training customers' median birth year, country
'Unknown' and no premium membership. Gender is encoded +1 / -1 / 0 so that an
unknown value sits between the two known ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cleaning import UNKNOWN_COUNTRY

# Countries that keep their own indicator column; all others become 'Other'.
# Values are compared exactly as stored.
DEFAULT_KEPT_COUNTRIES = ("United Kingdom", "France", "United States", "Germany", "Unknown")
OTHER = "Other"


def country_group(country: Column, kept: Iterable[str] = DEFAULT_KEPT_COUNTRIES) -> Column:
    """The country if it is in the kept set, else 'Other'."""
    kept = list(kept)
    return F.when(country.isin(kept), country).otherwise(F.lit(OTHER))


def country_indicators(df: DataFrame, kept: Iterable[str] = DEFAULT_KEPT_COUNTRIES,
                       col: str = "country") -> DataFrame:
    """One boolean `country__<value>` column per kept value and `country__Other`.

    The vocabulary is fixed by the kept set, so every split gets the same
    columns whatever values it happens to contain.
    """
    kept = list(kept)
    grp = country_group(F.col(col), kept)
    return df.select("*", *[(grp == F.lit(v)).alias(f"country__{v}") for v in [*kept, OTHER]])


def median_birth_year(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Median yearOfBirth of the distinct labelled customers found in customers.

    One row: customers (those with a year) and median_year (floored). Years
    take few distinct values, so the exact median aggregate stays small.
    """
    ids = labels.select("customerId").distinct()
    years = (customers.join(ids, "customerId", "left_semi")
             .filter(F.col("yearOfBirth").isNotNull()))
    return years.agg(F.count(F.lit(1)).alias("customers"),
                     F.floor(F.median("yearOfBirth")).cast("int").alias("median_year"))


def enrich_customers(pairs: DataFrame, customers: DataFrame, training_labels: DataFrame) -> DataFrame:
    """Attach filled customer attributes and newCustomer to every row of pairs."""
    median = median_birth_year(customers, training_labels).first()["median_year"]
    people = customers.select("customerId", F.lit(True).alias("_known"), "isFemale", "country",
                              "yearOfBirth", "isPremier")
    joined = pairs.join(people, "customerId", "left")
    gender = (F.when(F.col("isFemale") == F.lit(True), F.lit(1))
              .when(F.col("isFemale") == F.lit(False), F.lit(-1)).otherwise(F.lit(0)))
    return joined.select(
        *pairs.columns,
        F.col("_known").isNull().alias("newCustomer"),
        gender.cast("int").alias("isFemale"),
        F.coalesce(F.col("yearOfBirth"), F.lit(median).cast("int")).alias("yearOfBirth"),
        F.coalesce(F.col("country"), F.lit(UNKNOWN_COUNTRY)).alias("country"),
        F.coalesce(F.col("isPremier"), F.lit(False)).alias("isPremier"))
