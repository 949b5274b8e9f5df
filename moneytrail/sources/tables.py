"""Readers for the four raw inputs, always with a declared schema.

* the transfer feed (``wire_transfer``): one row per delivered CSV data line,
  fields kept as text by position;
* the laundering-attempts text (``pattern_file_line``): one row per line;
* bank reference data (``bank_master``) and account reference data
  (``account_master``).

Nothing is inferred: a file whose columns do not match the declared schema
fails at read time instead of silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven feed fields, in their CSV position order.
FEED_FIELDS = [
    "timestamp",
    "source_bank",
    "source_account",
    "dest_bank",
    "dest_account",
    "amount_received",
    "currency_received",
    "amount_sent",
    "currency_sent",
    "form_of_payment",
    "is_laundering",
]

FEED_SCHEMA = T.StructType(
    [T.StructField("feed_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in FEED_FIELDS]
    + [T.StructField("extra_field", T.StringType())]
)

PATTERN_LINE_SCHEMA = T.StructType([
    T.StructField("pattern_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

BANK_MASTER_SCHEMA = T.StructType([
    T.StructField("bank_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

ACCOUNT_MASTER_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("bank_id", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "wire_transfer": FEED_SCHEMA,
    "pattern_file_line": PATTERN_LINE_SCHEMA,
    "bank_master": BANK_MASTER_SCHEMA,
    "account_master": ACCOUNT_MASTER_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw input table from ``folder/<name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed lines stored as Parquet (a file or a folder of files)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


@dataclass(frozen=True)
class RawInputs:
    """The raw inputs of one load."""

    feed: DataFrame
    pattern_lines: DataFrame
    bank_master: DataFrame
    account_master: DataFrame


def read_inputs(spark: SparkSession, folder: str) -> RawInputs:
    """Read all four raw inputs from one folder."""
    return RawInputs(
        feed=read_table(spark, folder, "wire_transfer"),
        pattern_lines=read_table(spark, folder, "pattern_file_line"),
        bank_master=read_table(spark, folder, "bank_master"),
        account_master=read_table(spark, folder, "account_master"),
    )


def input_paths(folder: str) -> list[str]:
    return [table_path(folder, name) for name in TABLE_SCHEMAS]
