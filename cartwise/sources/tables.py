"""The six retail tables: declared schemas and readers.

Inputs are read with a declared schema rather than an inferred one, so a
column's type never depends on its data. Parquet is the default format; the
raw comma-separated exports are read through the same schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("customerId", T.LongType()),
        T.StructField("isFemale", T.BooleanType()),
        T.StructField("country", T.StringType()),
        T.StructField("yearOfBirth", T.IntegerType()),
        T.StructField("isPremier", T.BooleanType()),
    ]),
    "products": T.StructType([
        T.StructField("productId", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("productType", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("onSale", T.BooleanType()),
        T.StructField("dateOnSite", T.TimestampNTZType()),
    ]),
    "purchases": T.StructType([
        T.StructField("customerId", T.LongType()),
        T.StructField("productId", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("purchasePrice", MONEY),
        T.StructField("discountType", T.StringType()),
    ]),
    "product_views": T.StructType([
        T.StructField("customerId", T.LongType()),
        T.StructField("productId", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("viewOnly", T.IntegerType()),
        T.StructField("imageZoom", T.IntegerType()),
        T.StructField("changeThumbnail", T.IntegerType()),
        T.StructField("viewCatwalk", T.IntegerType()),
        T.StructField("view360", T.IntegerType()),
        T.StructField("sizeGuide", T.IntegerType()),
    ]),
    "labels_training": T.StructType([
        T.StructField("customerId", T.LongType()),
        T.StructField("productId", T.LongType()),
        T.StructField("purchased", T.BooleanType()),
    ]),
    "labels_predict": T.StructType([
        T.StructField("customerId", T.LongType()),
        T.StructField("productId", T.LongType()),
        T.StructField("purchase_probability", T.DoubleType()),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)

# Integer counters of a product view, in the order they are profiled.
VIEW_COUNTERS = ("viewOnly", "imageZoom", "changeThumbnail", "viewCatwalk",
                 "view360", "sizeGuide")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast to the declared types.

    Columns beyond the declaration pass through at the end (for example further
    integer view counters), so a wider export still reads.
    """
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*declared, *extra)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table and conform it to its declared schema."""
    return _conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])


#: How raw text files are written: quotes are doubled, and quoted text may hold line breaks.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}
#: Stands for "nothing between commas" while reading, which quoted empty text is not.
_NOTHING = "\u0000nothing"


def _strict(text: Column, kind: T.DataType, name: str) -> Column:
    """Text converted to the declared type; a value that does not fit ends the job."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.BooleanType):
        low = F.lower(text)
        value = F.when(low.isin("1", "true"), F.lit(True)).when(low.isin("0", "false"), F.lit(False))
    elif isinstance(kind, T.DecimalType):  # a cast would round further decimals away
        value = F.when(text.try_cast("decimal(38, 18)") == text.try_cast(kind), text.try_cast(kind))
    else:
        value = text.try_cast(kind)
    missing = text.isNull() | ((text == r"\N") if isinstance(kind, T.TimestampNTZType) else F.lit(False))
    problem = F.raise_error(F.concat(F.lit(f"{name} is not {kind.simpleString()}: "), text)).cast(kind)
    return F.when(missing, F.lit(None)).when(value.isNull(), problem).otherwise(value)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    r"""Reads raw comma-separated files with a header row as a table of the declared types.

    Columns are matched by header name; all files of a folder have the same
    header. Nothing between commas is null and quoted empty text is empty text;
    in times, `\N` is null as well. Flags are 0/1 or true/false. A value that does
    not fit its declared type, or a row with too few or too many fields, ends the
    job. Columns that aren't declared must be whole numbers. As text may hold line
    breaks, a file is read by one task: export large tables as many files.
    """
    options = {**CSV_FORMAT, "multiLine": True, "nullValue": _NOTHING, "emptyValue": ""}
    header = spark.read.options(**options).csv(path).columns
    raw = spark.read.options(**options, mode="FAILFAST", enforceSchema=False).schema(
        T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(path)
    declared = {f.name: f.dataType for f in SCHEMAS[name]}
    extra = {c: T.IntegerType() for c in header if c not in declared}
    return raw.select(*[_strict(F.col(f"`{c}`"), kind, f"{name}.{c}").alias(c) for c, kind in {**declared, **extra}.items()])


@dataclass
class Tables:
    """Lazy handles on the six tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, data_dir)
