"""Catalogue attributes: listing age, relative price and brand profiles.

The catalogue is a dimension table, but one brand holds about a quarter of all
products, so per-group statistics are computed as small aggregates and joined
back instead of row-level windows partitioned by brand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.spread import sample_spread
from ..session import materialize
from .cleaning import epoch_micros

MICROS_PER_DAY = 86_400_000_000


def zscore_within(df: DataFrame, value: str, group: str, name: str) -> DataFrame:
    """Add z(value) within each group: (x - mean) / sample stddev.

    Null for a group of one row or with zero spread.
    """
    v = F.col(value).cast("double")
    stats = (df.filter(v.isNotNull()).groupBy(group)
             .agg(F.avg(v).alias("_zm"), sample_spread(v).alias("_zs")))
    return (df.join(stats, group, "left")
            .withColumn(name, F.try_divide(v - F.col("_zm"), F.col("_zs")))
            .drop("_zm", "_zs"))


def relative_price(products: DataFrame) -> DataFrame:
    """productId, z(price) within productType and within brand."""
    by_type = zscore_within(products.select("productId", "brand", "productType", "price"),
                            "price", "productType", "productId_priceToType")
    by_brand = zscore_within(by_type, "price", "brand", "productId_priceToBrand")
    return by_brand.select("productId", "productId_priceToType", "productId_priceToBrand")


def days_on_site(products: DataFrame, as_of=None) -> DataFrame:
    """floor((dateOnSite - as_of) / 1 day), measured exactly in microseconds."""
    if as_of is None:
        as_of = dt.datetime(2026, 2, 1)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    ref = epoch_micros(F.lit(as_of).cast("timestamp_ntz"))
    days = F.floor((epoch_micros(F.col("dateOnSite")) - ref) / F.lit(MICROS_PER_DAY))
    return products.select("productId", days.cast("int").alias("daysOnSite"))


def product_types(products: DataFrame) -> list[str]:
    """Distinct product types in a fixed (ascending) order.

    The type vocabulary is part of the catalogue, a few dozen codes, so it is
    brought to the driver to lay out fixed feature columns.
    """
    return [r[0] for r in products.select("productType").distinct()
            .filter(F.col("productType").isNotNull()).orderBy("productType").collect()]


def brand_catalogue_profile(products: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Per (brand, productType): the brand's share of products in the type and
    the median within-type price z-score; absent combinations get 0."""
    types = product_types(products) if types is None else types
    z = zscore_within(products, "price", "productType", "z").filter(F.col("z").isNotNull())
    cells = z.groupBy("brand", "productType").agg(F.count(F.lit(1)).alias("_n"),
                                                  F.median("z").alias("_med"))
    brand_n = cells.groupBy("brand").agg(F.sum("_n").alias("_bn"))
    grid = brand_n.select("brand", "_bn", F.explode(F.array(*[F.lit(t) for t in types])).alias("productType"))
    return (grid.join(cells, ["brand", "productType"], "left")
            .select("brand", "productType",
                    (F.coalesce(F.col("_n"), F.lit(0)) / F.col("_bn")).cast("double").alias("share"),
                    F.coalesce(F.col("_med"), F.lit(0.0)).cast("double").alias("median_z")))


def _oriented_components(pc, n_components: int, explained) -> list[list[float] | None]:
    """Columns of the loading matrix, each flipped so its largest |loading| is positive.

    Axes without positive variance come back as None (their coordinates are 0).
    """
    comps = []
    arr = pc.toArray()
    rows = arr.shape[0]
    for k in range(n_components):
        if k >= arr.shape[1] or k >= len(explained) or not explained[k] > 1e-12:
            comps.append(None)
            continue
        col = [float(arr[j, k]) for j in range(rows)]
        big = max(range(rows), key=lambda j: abs(col[j]))
        sign = 1.0 if col[big] >= 0 else -1.0
        comps.append([sign * c for c in col])
    return comps


def brand_vectors(products: DataFrame) -> tuple[DataFrame, int]:
    """Each brand's profile as one array: shares of the T types, then median_z.

    Built with a per-brand map lookup rather than a wide pivot, so the plan
    stays narrow whatever the number of types.
    """
    types = product_types(products)
    profile = brand_catalogue_profile(products, types)
    index = F.array(*[F.lit(t) for t in types])
    cells = profile.groupBy("brand").agg(F.map_from_entries(F.collect_list(
        F.struct("productType", F.struct("share", "median_z")))).alias("_m"))
    shares = F.transform(index, lambda t: F.coalesce(F.element_at("_m", t)["share"], F.lit(0.0)))
    meds = F.transform(index, lambda t: F.coalesce(F.element_at("_m", t)["median_z"], F.lit(0.0)))
    return cells.select("brand", F.concat(shares, meds).alias("x")), 2 * len(types)


def brand_embedding(products: DataFrame, n_components: int = 5) -> DataFrame:
    """First principal components of each brand's catalogue profile.

    Columns are centred over brands, not scaled. MLlib's PCA computes the
    covariance as a distributed aggregate; only the 2T x 2T covariance and its
    loadings reach the driver. One row per brand, bounded by the catalogue.
    """
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    vectors, dims = brand_vectors(products)
    vectors = materialize(vectors, "brand-vectors")
    if dims == 0:
        return vectors.select("brand", *[F.lit(0.0).alias(f"brand_pca_{i}") for i in range(n_components)])
    stats = vectors.select(Summarizer.metrics("mean", "count").summary(array_to_vector("x")).alias("s")).first()["s"]
    mean_arr = F.array(*[F.lit(float(m)) for m in stats["mean"].toArray()])
    centred = vectors.select("brand", F.zip_with("x", mean_arr, lambda a, b: a - b).alias("c"))
    k = min(n_components, dims)
    comps: list = [None] * n_components
    if stats["count"] >= 2:
        model = PCA(k=k, inputCol="v", outputCol="p").fit(centred.select(array_to_vector("c").alias("v")))
        comps = _oriented_components(model.pc, k, list(model.explainedVariance)) + [None] * (n_components - k)
    out = []
    for i, comp in enumerate(comps):
        if comp is None:
            expr = F.lit(0.0)
        else:
            w = F.array(*[F.lit(v) for v in comp])
            expr = F.aggregate(F.zip_with("c", w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        out.append(expr.cast("double").alias(f"brand_pca_{i}"))
    return centred.select("brand", *out)
