"""Readers that load the raw marketplace tables with their declared schemas.

Parquet inputs are read with the declared schema, so Spark prunes columns and
pushes filters into the scan, and a file whose types do not fit the schema
fails the read.  CSV inputs are read in ``FAILFAST`` mode for the same reason:
a value that does not parse as its declared type stops the load instead of
silently becoming null.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from martlens.sources.lake import first_file_columns
from martlens.sources.schemas import RAW_SCHEMAS, TABLE_SCHEMAS

# Text survives a round trip: outer spaces stay, and quotes are doubled as CSV parsers expect.
CSV_TEXT = {"encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_TIME = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


@dataclass(frozen=True)
class RawTables:
    """The five raw marketplace tables, as lazy DataFrames."""

    orders: DataFrame
    items: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Tables keyed by their input names."""
        return {name: getattr(self, field) for field, name in TABLE_OF.items()}


TABLE_OF = {
    "orders": "market_orders",
    "items": "order_items",
    "customers": "customers",
    "products": "products",
    "sellers": "sellers",
}


class StoredTables(RawTables):
    """The five tables of a source folder; each is opened when it is first asked for."""

    def __init__(self, spark: SparkSession, source_dir: str):
        object.__setattr__(self, "_open", lru_cache(partial(read_parquet_table, spark, source_dir)))

    def __getattribute__(self, name: str):
        return self._open(TABLE_OF[name]) if name in TABLE_OF else object.__getattribute__(self, name)


def raw_tables(frames: dict[str, DataFrame]) -> RawTables:
    """Raw tables from frames keyed by their input names."""
    return RawTables(**{field: frames[name] for field, name in TABLE_OF.items()})


def table_path(source_dir: str, name: str, extension: str = "parquet") -> str:
    """Location of one input table inside a source folder."""
    return os.path.join(source_dir, f"{name}.{extension}")


def read_parquet_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table from ``<source_dir>/<name>.parquet`` with its declared schema.

    A declared column that the files lack stops the read; it would otherwise be null throughout.
    """
    path, schema = table_path(source_dir, name), TABLE_SCHEMAS[name]
    missing = set(schema.names) - set(first_file_columns(spark, path))
    if missing:  # folders may name further columns
        missing -= set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table from CSV files with a header, failing on values that do not fit.

    Columns are matched by their names, in any order, and further ones are ignored.  A missing
    column stops the read, and so does an amount with more than two decimals.  Empty fields
    become null; timestamps are read without a time zone.  Quoted text may hold line breaks,
    so a file is read by one task: large tables should come as many files.
    """
    reader = spark.read.options(header=True, multiLine=True, **CSV_TEXT)
    header, schema = reader.csv(path).columns, RAW_SCHEMAS[name]
    missing = set(schema.names) - set(header)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    as_text = [column not in schema.names or isinstance(schema[column].dataType, DecimalType) for column in header]
    landed = StructType([StructField(c, StringType()) if text else schema[c] for c, text in zip(header, as_text)])
    rows = reader.schema(landed).options(enforceSchema=False, mode="FAILFAST", timestampNTZFormat=CSV_TIME).csv(path)
    return rows.select(*[_typed(field).alias(field.name) for field in schema])


def _typed(field: StructField) -> Column:
    """A column as read from CSV in its declared type."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return F.nullif(value, F.lit(""))
    if not isinstance(field.dataType, DecimalType):
        return value
    misfit = F.raise_error(F.concat(F.lit(f"{field.name} is no amount with up to two decimals: "), value))
    fits = value.isNull() | value.rlike(r"^[+-]?[0-9]+(\.[0-9]{1,2})?$")
    return F.when(fits, value.cast(field.dataType)).otherwise(misfit.cast(field.dataType))


def load_raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    """All five raw tables from Parquet files in ``source_dir``, opened as they are used."""
    return StoredTables(spark, source_dir)
