"""Leakage-aware features for (customer, product) label pairs.

Purchase features only ever see history (purchases before the cutoff). Fitted
state is a handful of scalars (the median birth year, the customer count N)
plus five tables keyed by customer, product or both; label pairs are joined to
them, so `transform` is one lazy plan and the output has exactly one row per
label row.

`level` ranges over productId, productType and brand.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.spread import sample_spread
from ..session import materialize
from .cleaning import UNKNOWN_COUNTRY
from .customers import DEFAULT_KEPT_COUNTRIES, country_indicators, median_birth_year
from .labels import DEFAULT_AS_OF, DEFAULT_CUTOFF, PAIR, history
from .products import brand_embedding, days_on_site, relative_price

LEVELS = ("productId", "productType", "brand")


def enrich_history(history_rows: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """History rows with the bought product's attributes and the buyer's gender.

    Every purchase lookup derives from this one table, so a fit joins history
    to the catalogue and the customers once. `_in_catalogue` marks rows whose
    product is known; `_female` is the buyer's isFemale as 0/1 (null if unknown).
    """
    attrs = products.select("productId", "productType", "brand", "onSale", F.lit(True).alias("_in_catalogue"))
    people = customers.select("customerId", F.col("isFemale").cast("double").alias("_female"))
    return history_rows.join(attrs, "productId", "left").join(people, "customerId", "left")


def _with_product_attrs(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join type, brand and onSale of the bought product (null if unknown)."""
    if "_in_catalogue" in purchases.columns:
        return purchases
    attrs = products.select("productId", "productType", "brand", "onSale")
    return purchases.join(attrs, "productId", "left")


def _catalogued(rows: DataFrame, products: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose product is in the catalogue, with the given product columns."""
    if "_in_catalogue" in rows.columns:
        return rows.filter(F.col("_in_catalogue").isNotNull())
    return rows.join(products.select("productId", *cols), "productId", "inner")


def _with_gender(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `_female` (0/1, null for unknown customers or genders)."""
    if "_female" in rows.columns:
        return rows
    return rows.join(customers.select("customerId", F.col("isFemale").cast("double").alias("_female")),
                     "customerId", "left")


def _levels_long(df: DataFrame, *keep: str) -> DataFrame:
    """One row per input row and level with a non-null value (as text)."""
    arr = F.array(*[F.struct(F.lit(lv).alias("level"), F.col(lv).cast("string").alias("value"))
                    for lv in LEVELS])
    return (df.select(*keep, F.explode(arr).alias("_l"))
            .select(*keep, "_l.level", "_l.value").filter(F.col("value").isNotNull()))


def item_popularity(history_rows: DataFrame, products: DataFrame, customers: DataFrame,
                    training_labels: DataFrame, n_customers: int | None = None) -> DataFrame:
    """log10((distinct training buyers in history + 1) / N) per (level, value).

    N is the number of rows of customers (all of them).
    """
    if n_customers is None:
        n_customers = customers.count()
    cohort = training_labels.select("customerId").distinct()
    bought = _with_product_attrs(history_rows.join(cohort, "customerId", "left_semi"), products)
    long = _levels_long(bought, "customerId")
    return (long.groupBy("level", "value").agg(F.count_distinct("customerId").alias("buyers"))
            .withColumn("log_rate", F.log10((F.col("buyers") + 1) / F.lit(float(max(n_customers, 1))))))


def customer_totals(history_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer: history rows with a price, and mean onSale of bought products."""
    rows = _with_product_attrs(history_rows, products)
    return rows.groupBy("customerId").agg(
        F.count("purchasePrice").alias("total_customerPurchases"),
        F.avg(F.col("onSale").cast("double")).alias("onSale_customerPurchases"))


def customer_affinity(history_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Share of a customer's priced history purchases on each product, type and brand."""
    rows = _with_product_attrs(history_rows, products)
    long = _levels_long(rows, "customerId", "purchasePrice")
    per = long.groupBy("customerId", "level", "value").agg(F.count("purchasePrice").alias("purchases"))
    totals = rows.groupBy("customerId").agg(F.count("purchasePrice").alias("_total"))
    return (per.join(totals, "customerId", "inner")
            .select("customerId", "level", "value", "purchases",
                    F.try_divide(F.col("purchases").cast("double"), F.col("_total").cast("double")).alias("rate")))


def view_count_lookups(views: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Views (rows with non-null viewOnly) per (customer, product / type / brand).

    Views are reduced to pair grain once; type and brand totals roll up from
    the pair table, never from raw views.
    """
    pairs = (views.filter(F.col("viewOnly").isNotNull()).groupBy(*PAIR)
             .agg(F.count(F.lit(1)).alias("productId_viewCount")))
    attrs = products.select("productId", "productType", "brand")
    rolled = pairs.join(attrs, "productId", "inner")
    by_type = (rolled.filter(F.col("productType").isNotNull()).groupBy("customerId", "productType")
               .agg(F.sum("productId_viewCount").alias("productType_viewCount")))
    by_brand = (rolled.filter(F.col("brand").isNotNull()).groupBy("customerId", "brand")
                .agg(F.sum("productId_viewCount").alias("brand_viewCount")))
    return {"pair": pairs, "type": by_type, "brand": by_brand}


def attach_view_counts(pairs: DataFrame, views: DataFrame, products: DataFrame) -> DataFrame:
    """Add the three view counts to label pairs; missing counts are 0."""
    look = view_count_lookups(views, products)
    attrs = products.select("productId", F.col("productType").alias("_type"), F.col("brand").alias("_brand"))
    out = (pairs.join(look["pair"], PAIR, "left")
           .join(attrs, "productId", "left")
           .join(look["type"].withColumnRenamed("productType", "_type"), ["customerId", "_type"], "left")
           .join(look["brand"].withColumnRenamed("brand", "_brand"), ["customerId", "_brand"], "left"))
    counts = ["productId_viewCount", "productType_viewCount", "brand_viewCount"]
    return out.select(*pairs.columns,
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def brand_female_share(history_rows: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per brand: mean isFemale over its history purchase rows (0 if none known)."""
    rows = _with_gender(_catalogued(history_rows, products, ["brand"]), customers)
    return (rows.groupBy("brand")
            .agg(F.coalesce(F.avg("_female"), F.lit(0.0)).alias("brand_purchasedByFemale")))


def _z_across(df: DataFrame, value: str) -> DataFrame:
    """z of a per-group value across groups; the group table is small."""
    stats = df.agg(F.avg(value).alias("m"), sample_spread(F.col(value)).alias("s")).first()
    if stats["m"] is None or stats["s"] is None:
        return df.withColumn(value, F.lit(None).cast("double"))
    return df.withColumn(value, F.try_divide(F.col(value) - F.lit(stats["m"]), F.lit(stats["s"])))


def type_profile(history_rows: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per productType: z across types of mean price and of female purchase share.

    There are a few dozen product types, so the across-type statistics are two
    scalars each.
    """
    types = products.filter(F.col("productType").isNotNull()).groupBy("productType").agg(
        F.avg(F.col("price").cast("double")).alias("productTypePrice"))
    types = _z_across(types, "productTypePrice")
    rows = _with_gender(_catalogued(history_rows, products, ["productType"]), customers)
    fem = (rows.filter(F.col("_female").isNotNull()).groupBy("productType")
           .agg(F.avg("_female").alias("productType_purchasedByFemale")))
    fem = _z_across(fem, "productType_purchasedByFemale")
    return (types.join(fem, "productType", "left")
            .select("productType", "productTypePrice",
                    F.coalesce(F.col("productType_purchasedByFemale"), F.lit(0.0))
                    .alias("productType_purchasedByFemale")))


def customer_type_spend(history_rows: DataFrame, products: DataFrame, types: DataFrame) -> DataFrame:
    """Per (customer, type bought in history): the type's relative price level.

    Every history row of the pair carries the same value, so the mean equals
    it; it is attached once per distinct pair (0 where undefined).
    """
    rows = _catalogued(history_rows, products, ["productType"])
    pairs = rows.select("customerId", "productType").distinct()
    return (pairs.join(types.select("productType", "productTypePrice"), "productType", "left")
            .select("customerId", "productType",
                    F.coalesce(F.col("productTypePrice"), F.lit(0.0)).alias("customer_productTypeSpend")))


BASE_FEATURES = [
    "isFemale", "yearOfBirth", "isPremier", "newCustomer",
    "price", "onSale", "daysOnSite",
    "productId_viewCount", "productType_viewCount", "brand_viewCount",
    "productId_logOverallCustomerPurchaseRate", "productType_logOverallCustomerPurchaseRate",
    "brand_logOverallCustomerPurchaseRate",
    "productId_customerPurchaseRate", "productType_customerPurchaseRate", "brand_customerPurchaseRate",
    "total_customerPurchases", "onSale_customerPurchases",
]

SIMILARITY_FEATURES = [
    "customer_productTypeSpend", "productTypePrice", "productType_purchasedByFemale",
    "productId_priceToType", "productId_priceToBrand", "brand_purchasedByFemale",
    "brand_pca_0", "brand_pca_1", "brand_pca_2", "brand_pca_3", "brand_pca_4",
]


VIEW_FEATURES = ["productId_viewCount", "productType_viewCount", "brand_viewCount"]

#: The popularity column of each level.
POPULARITY = {level: f"{level}_logOverallCustomerPurchaseRate" for level in LEVELS}

# What a pair gets where a table has no row for it.
FILLS = {"newCustomer": True, "isFemale": 0, "country": UNKNOWN_COUNTRY, "isPremier": False, "total_customerPurchases": 0,
         **dict.fromkeys(VIEW_FEATURES, 0), "onSale_customerPurchases": 0.0,
         **{f"{level}_customerPurchaseRate": 0.0 for level in LEVELS}, **dict.fromkeys(SIMILARITY_FEATURES, 0.0)}


@dataclass
class FeatureModel:
    """Fitted feature tables; `transform` joins any label pairs to them.

    All that depends on the product alone is in one table, `items`, so label
    rows never meet on a brand or product type, of which one may hold a large
    share of them. The others are `people` (by customer) and `pairs`, `types`
    and `brands` (by customer and product, product type or brand).
    """

    tables: dict[str, DataFrame]
    median_year: int | None
    n_customers: int
    kept_countries: tuple[str, ...]
    similarity: bool

    def feature_columns(self) -> list[str]:
        similar = SIMILARITY_FEATURES if self.similarity else []
        return [*BASE_FEATURES, *similar, *(f"country__{c}" for c in [*self.kept_countries, "Other"])]

    def transform(self, pairs: DataFrame, label_col: str | None = "purchased", views: bool = True,
                  keep: Sequence[str] = (), deal: bool = False) -> DataFrame:
        """One feature row per row of pairs (customerId, productId[, label]).

        Without `views`, pairs brings the three view counts itself. `keep` names
        attributes to return beside the features. With `deal`, rows are dealt by
        customer once for all joins, if they are written with `keep_dealt`.
        """
        own = [*PAIR] + ([label_col] if label_col and label_col in pairs.columns else [])
        return self._filled(self._joined(pairs.select(*own, *([] if views else VIEW_FEATURES)), views, deal), [*own, *keep])

    def _joined(self, pairs: DataFrame, views: bool = True, deal: bool = False) -> DataFrame:
        """pairs with the columns of all tables, null where a table has no row.

        With similarity features, what the product alone decides is more than half
        of the columns. It comes last then, so the rows are narrow when they are
        sorted by customer. Else rows dealt by customer bring it along, which saves
        a shuffle.
        """
        t = self.tables if views else {k: v.drop(*VIEW_FEATURES) for k, v in self.tables.items()}
        along = deal and not self.similarity
        pairs = pairs.join(t["items"] if along else t["items"].select("productId", "productType", "brand"), "productId", "left")
        rows = ((pairs.repartition("customerId") if deal else pairs)
                .join(t["pairs"], PAIR, "left").join(t["types"], ["customerId", "productType"], "left")
                .join(t["brands"], ["customerId", "brand"], "left").join(t["people"], "customerId", "left")
                .drop("productType", "brand"))
        return rows if along else rows.join(t["items"], "productId", "left")

    def _filled(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The feature columns of joined rows, after those to keep."""
        floor = math.log10(1.0 / max(self.n_customers, 1))
        fills = {**FILLS, "yearOfBirth": self.median_year, **dict.fromkeys(POPULARITY.values(), floor)}
        rows = rows.fillna({c: v for c, v in fills.items() if c in rows.columns and v is not None})
        return country_indicators(rows, self.kept_countries).select(*keep, *self.feature_columns())

    def transform_folds(self, labels: DataFrame, folds: Sequence[int], history_rows: DataFrame, products: DataFrame,
                        customers: DataFrame, keep: Sequence[str] = ()) -> dict[int, DataFrame]:
        """Feature rows of all labels for each of some folds, with lookups fitted on the labels outside that fold.

        labels has the column `fold`, which is returned too. Only item popularity and
        the median birth year depend on the training labels. So the rows are joined to
        the tables once, and bring a popularity for every fold. history_rows is what
        fit_features wrote as `history`.
        """
        others = {k: labels.where(F.col("fold") != k) for k in folds}
        rates = reduce(DataFrame.unionByName, [
            item_popularity(history_rows, products, customers, part, self.n_customers).withColumn("outside", F.lit(k))
            for k, part in others.items()])
        rates = materialize(rates.groupBy("level", "value").agg(F.struct(*[
            F.max(F.when(F.col("outside") == k, F.col("log_rate"))).alias(f"fold{k}") for k in folds]).alias("log_rate")),
            "popularity")
        items = _with_popularity(self.tables["items"].drop(*POPULARITY.values()), rates)
        whole = replace(self, tables={**self.tables, "items": materialize(items, "items")})
        rows = materialize(whole._joined(labels, deal=True), "label-rows", keep_dealt=True)
        return {k: replace(self, median_year=median_birth_year(customers, part).first()["median_year"])._filled(
            rows.withColumns({c: F.col(c)[f"fold{k}"] for c in POPULARITY.values()}), [*labels.columns, *keep])
            for k, part in others.items()}

    def save(self, path: str) -> None:
        """Writes the tables and settings into a new folder."""
        for name, table in self.tables.items():
            table.write.parquet(f"{path}/{name}")
        about = {"median_year": self.median_year, "n_customers": self.n_customers,
                 "kept_countries": self.kept_countries, "similarity": self.similarity}
        table.sparkSession.createDataFrame([(json.dumps(about),)], "about string").write.parquet(f"{path}/about")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        about = json.loads(spark.read.parquet(f"{path}/about").first()["about"])
        tables = {name: spark.read.parquet(f"{path}/{name}") for name in ("items", "people", "pairs", "types", "brands")}
        return cls(tables, **{**about, "kept_countries": tuple(about["kept_countries"])})


def _level(table: DataFrame, level: str, keys: list[str], value: str, name: str) -> DataFrame:
    """One level of a table with the columns level and value, keyed by the level's own column."""
    kind = "long" if level == "productId" else "string"
    return table.where(F.col("level") == level).select(*keys, F.col("value").cast(kind).alias(level), F.col(value).alias(name))


def _with_popularity(items: DataFrame, popularity: DataFrame) -> DataFrame:
    """Adds the popularity of each product, its type and its brand; products known from purchases alone included."""
    for level in LEVELS:
        table = _level(popularity, level, [], "log_rate", POPULARITY[level])
        items = items.join(table, level, "full_outer" if level == "productId" else "left")
    return items


def fit_features(customers: DataFrame, products: DataFrame, purchases: DataFrame, views: DataFrame,
                 training_labels: DataFrame, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF,
                 similarity: bool = True, kept_countries=DEFAULT_KEPT_COUNTRIES) -> tuple[FeatureModel, DataFrame]:
    """Fits the feature tables on training label pairs and history purchases only.

    `products` and `purchases` are the cleaned tables (prices in pence). Every
    table is written once, so all later transforms read it. Also returns the
    history rows, which `transform_folds` needs.
    """
    products = materialize(products, "products")
    hist = materialize(enrich_history(history(purchases, cutoff), products, customers), "history")
    n_customers = customers.count()
    popularity = materialize(item_popularity(hist, products, customers, training_labels, n_customers), "popularity")
    affinity = materialize(customer_affinity(hist, products), "affinity")

    items = products.select("productId", "productType", "brand", "price", "onSale").join(
        days_on_site(products, as_of), "productId")
    if similarity:
        types = materialize(type_profile(hist, products, customers), "type-profile")
        items = (items.join(relative_price(products), "productId").join(types, "productType", "left")
                 .join(brand_female_share(hist, products, customers), "brand", "left")
                 .join(brand_embedding(products), "brand", "left"))

    gender = F.when(F.col("isFemale"), 1).when(~F.col("isFemale"), -1).otherwise(0)
    people = customers.select("customerId", F.lit(False).alias("newCustomer"), gender.alias("isFemale"), "yearOfBirth",
                              "country", "isPremier").join(customer_totals(hist, products), "customerId", "full_outer")

    pairs = materialize(view_count_lookups(views, products)["pair"], "views")
    viewed = pairs.join(products.select("productId", "productType", "brand"), "productId")
    tables = {"items": _with_popularity(items, popularity), "people": people}
    for name, level in (("pairs", "productId"), ("types", "productType"), ("brands", "brand")):
        keys = ["customerId", level]
        seen = pairs if level == "productId" else viewed.where(F.col(level).isNotNull()).groupBy(*keys).agg(
            F.sum("productId_viewCount").alias(f"{level}_viewCount"))
        tables[name] = seen.join(_level(affinity, level, ["customerId"], "rate", f"{level}_customerPurchaseRate"), keys,
                                 "full_outer")
    if similarity:
        tables["types"] = tables["types"].join(customer_type_spend(hist, products, types), ["customerId", "productType"],
                                               "full_outer")
    tables = {name: materialize(table, name) for name, table in tables.items()}
    median = median_birth_year(customers, training_labels).first()["median_year"]
    return FeatureModel(tables, median, n_customers, tuple(kept_countries), similarity), hist
