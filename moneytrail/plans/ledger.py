"""The typed ledger: build it from raw inputs, store it, read it back.

Tables (all Parquet, each a folder under the ledger path):

* ``bank`` -- bank_id, name, country
* ``bank_account`` -- account_id, type, bank_id, bank_count
* ``laundering_pattern`` -- pattern_id, pattern_name
* ``financial_transaction`` -- one row per accepted feed line
* ``transaction_pattern`` -- transaction_id, pattern_id links
* ``transaction_source`` -- transaction_id, feed_file, line_no
* ``rejected_line`` -- feed_file, line_no, reject_reason
* ``load_batch`` -- load_batch, feed_file: which files each load committed;
  rows with a ``table_name`` say where corrected rows of a batch are stored

Every table carries a ``load_batch`` partition column. A load writes its
rows into its own partition and commits by appending to ``load_batch``
last; readers keep only committed batches. A load that stops half-way
leaves nothing visible, and rerunning it overwrites its own partition.
A full load writes all of this into a new folder and moves the pointer file
``current`` to it at the end.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moneytrail.plans import ingest as I
from moneytrail.plans import patterns as PT
from moneytrail.sources.tables import RawInputs
from moneytrail.session import path_exists, read_marker, write_marker

MONEY = T.DecimalType(20, 2)

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("form_of_payment", T.StringType()),
    T.StructField("source_account", T.StringType()),
    T.StructField("source_bank", T.StringType()),
    T.StructField("dest_account", T.StringType()),
    T.StructField("dest_bank", T.StringType()),
    T.StructField("amount_sent", MONEY),
    T.StructField("currency_sent", T.StringType()),
    T.StructField("amount_received", MONEY),
    T.StructField("currency_received", T.StringType()),
    T.StructField("pattern_id", T.LongType()),
    T.StructField("is_laundering", T.BooleanType()),
])
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

TABLE_SCHEMAS = {
    "bank": T.StructType([T.StructField("bank_id", T.StringType()),
                          T.StructField("name", T.StringType()),
                          T.StructField("country", T.StringType())]),
    "bank_account": T.StructType([T.StructField("account_id", T.StringType()),
                                  T.StructField("type", T.StringType()),
                                  T.StructField("bank_id", T.StringType()),
                                  T.StructField("bank_count", T.LongType())]),
    "laundering_pattern": T.StructType([T.StructField("pattern_id", T.LongType()),
                                        T.StructField("pattern_name", T.StringType())]),
    "financial_transaction": TRANSACTION_SCHEMA,
    "transaction_pattern": T.StructType([T.StructField("transaction_id", T.LongType()),
                                         T.StructField("pattern_id", T.LongType())]),
    "transaction_source": T.StructType([T.StructField("transaction_id", T.LongType()),
                                        T.StructField("feed_file", T.StringType()),
                                        T.StructField("line_no", T.LongType())]),
    "rejected_line": T.StructType([T.StructField("feed_file", T.StringType()),
                                   T.StructField("line_no", T.LongType()),
                                   T.StructField("reject_reason", T.StringType())]),
}
BATCH_SCHEMA = T.StructType([T.StructField("load_batch", T.StringType()),
                             T.StructField("feed_file", T.StringType()),
                             T.StructField("table_name", T.StringType()),
                             T.StructField("stored_as", T.StringType()),
                             T.StructField("revised_at", T.LongType())])


@dataclass
class Ledger:
    """The ledger tables as DataFrames."""

    bank: DataFrame
    bank_account: DataFrame
    laundering_pattern: DataFrame
    financial_transaction: DataFrame
    transaction_pattern: DataFrame
    transaction_source: DataFrame
    rejected_line: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_SCHEMAS}

    def register(self, prefix: str = "") -> None:
        """Register every table as a temporary view for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


@dataclass
class Staged:
    """Intermediate results of one build, shared by the ledger and reports."""

    classified: DataFrame
    long: DataFrame
    accepted: DataFrame
    parsed: DataFrame


def stage(raw: RawInputs) -> Staged:
    """Distinct, validated feed lines and parsed attempt rows."""
    classified = I.placed_lines(raw.feed)
    return Staged(classified=classified, long=I.long_lines(classified),
                  accepted=I.normalize(classified),
                  parsed=PT.parse_pattern_files(raw.pattern_lines))


def build_transactions(accepted: DataFrame, parsed: DataFrame | None, start: int | F.Column = 1,
                       keep: list[DataFrame] | None = None
                       ) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Numbered transactions with linked pattern ids, links and line sources.

    Without parsed attempts nothing is linked, and there are no links.
    When a ``keep`` list is given, the links are persisted (memory, spilling
    to disk), since two results read them, and appended to ``keep`` for the
    caller to unpersist. Linked transactions are few beside all others, so
    their pattern ids go to the transactions, which are not shuffled.
    """
    numbered = I.assign_ids(accepted, start=start)
    source = numbered.select("transaction_id", "feed_file", "line_no")
    if parsed is None:
        unlinked = numbered.withColumn("pattern_id", F.lit(None).cast("long"))
        return unlinked.select(*TRANSACTION_COLUMNS), None, source
    links = PT.link_patterns(numbered, parsed)
    if keep is not None:
        links = links.persist(StorageLevel.MEMORY_AND_DISK)
        keep.append(links)
    smallest = PT.smallest_links(links).select(
        "transaction_id", F.col("linked_pattern_id").alias("pattern_id"))
    tx = (numbered.join(F.broadcast(smallest), "transaction_id", "left")
          .select(*TRANSACTION_COLUMNS))
    return tx, links, source


def build_ledger(spark: SparkSession, raw: RawInputs, staged: Staged | None = None,
                 keep: list[DataFrame] | None = None) -> Ledger:
    """The whole ledger from raw inputs, as lazy DataFrames.

    Callers that write every table should persist ``staged.classified``
    first, so the feed is deduplicated and validated once.
    """
    st = staged or stage(raw)
    tx, links, source = build_transactions(st.accepted, st.parsed, keep=keep)
    accounts = I.dim_accounts(st.long, raw.account_master)
    if keep is not None:
        accounts = accounts.persist(StorageLevel.MEMORY_AND_DISK)
        keep.append(accounts)
    return Ledger(
        bank=I.dim_enrich(I.dim_banks(st.long), raw.bank_master),
        bank_account=accounts,
        laundering_pattern=I.pattern_catalog(spark),
        financial_transaction=tx,
        transaction_pattern=links,
        transaction_source=source,
        rejected_line=I.rejects(st.classified),
    )


def _table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}"


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder of the ledger's tables: that of the last full load, or ``path`` before any.

    A full load writes a folder of its own and then switches the pointer file
    ``current`` to it in one step, so a stopped load leaves the old ledger whole.
    """
    version = read_marker(spark, _table_path(path, "current"))
    if version == "":
        raise ValueError(f"the ledger's pointer file at {path} is empty")
    return _table_path(path, version) if version else path


def write_tables(tables: dict[str, DataFrame], path: str, batch: str) -> None:
    """Write each table into the batch's own partition, so rerunning a batch is safe."""
    for name, df in tables.items():
        folder = current_folder(df.sparkSession, path)
        (df.select(*[f.name for f in TABLE_SCHEMAS[name].fields])
         .withColumn("load_batch", F.lit(batch))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_batch")
         .parquet(_table_path(folder, name)))


def commit_batch(spark: SparkSession, path: str, batch: str, files: DataFrame) -> None:
    """Record the batch and its feed files in one file; the batch becomes visible."""
    (files.select(F.lit(batch).alias("load_batch"), "feed_file").distinct()
     .repartition(1).write.mode("append")
     .parquet(_table_path(current_folder(spark, path), "load_batch")))


def revise(spark: SparkSession, path: str, tables: dict[str, DataFrame], batches: DataFrame,
           new_batch: str | None = None, files: DataFrame | None = None) -> None:
    """Put new rows in place of those that some batches have in the given tables.

    Each table has the ``load_batch`` of its rows; ``batches`` names all
    batches that are replaced, also those left without rows. The new rows are
    written beside the old ones. One commit file shows them to readers and,
    if given, a ``new_batch`` that was written before, with its ``files``.
    """
    folder, mark = current_folder(spark, path), uuid.uuid4().hex[:12]
    latest = _commits(spark, path).agg(F.max("revised_at")).first()[0] or 0
    stored_as = F.concat("load_batch", F.lit(f".{mark}"))
    commit = None
    for name, df in tables.items():
        (df.select(*[f.name for f in TABLE_SCHEMAS[name].fields], stored_as.alias("load_batch"))
         .write.mode("append").partitionBy("load_batch").parquet(_table_path(folder, name)))
        rows = batches.select("load_batch", F.lit(None).cast("string").alias("feed_file"),
                              F.lit(name).alias("table_name"), stored_as.alias("stored_as"),
                              F.lit(latest + 1).cast("long").alias("revised_at"))
        commit = rows if commit is None else commit.unionByName(rows)
    if new_batch:
        commit = commit.unionByName(files.distinct().withColumn("load_batch", F.lit(new_batch)),
                                    allowMissingColumns=True)
    commit.repartition(1).write.mode("append").parquet(_table_path(folder, "load_batch"))


def _commits(spark: SparkSession, path: str) -> DataFrame:
    bp = _table_path(current_folder(spark, path), "load_batch")
    if not path_exists(spark, bp):
        return spark.createDataFrame([], BATCH_SCHEMA)
    return spark.read.schema(BATCH_SCHEMA).parquet(bp)


def committed_batches(spark: SparkSession, path: str) -> DataFrame:
    return _commits(spark, path).where("table_name IS NULL").select("load_batch", "feed_file")


def read_batches(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One stored table, committed and latest rows only, with the ``load_batch`` of each row."""
    schema = T.StructType(TABLE_SCHEMAS[name].fields
                          + [T.StructField("load_batch", T.StringType())])
    tp = _table_path(current_folder(spark, path), name)
    if not path_exists(spark, tp):
        return spark.createDataFrame([], schema)
    own = F.col("table_name").isNull() | (F.col("table_name") == name)
    where = (_commits(spark, path).where(own).groupBy("load_batch")
             .agg(F.coalesce(F.max_by("stored_as", "revised_at"), "load_batch").alias("_stored_as")))
    df = spark.read.schema(schema).parquet(tp).withColumnRenamed("load_batch", "_stored_as")
    return df.join(where, "_stored_as").drop("_stored_as")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One stored table, committed and latest rows only, with its declared schema."""
    return read_batches(spark, path, name).drop("load_batch")


def read_ledger(spark: SparkSession, path: str) -> Ledger:
    """Read a stored ledger back."""
    return Ledger(**{name: read_table(spark, path, name) for name in TABLE_SCHEMAS})


def ledger_exists(spark: SparkSession, path: str) -> bool:
    """True when a load into ``path`` was finished."""
    return current_folder(spark, path) != path or not committed_batches(spark, path).isEmpty()


def write_ledger(spark: SparkSession, ledger: Ledger, path: str, files: DataFrame,
                 summary: DataFrame) -> str:
    """Replace the ledger at ``path`` by a freshly built one and its load summary.

    Everything is written beside the old ledger before the pointer moves. The
    old folder stays, since running queries may still read it.
    """
    name = f"full-{uuid.uuid4().hex[:12]}"
    folder = _table_path(path, name)
    write_tables(ledger.tables(), folder, name)
    summary.write.parquet(_table_path(folder, "load_summary"))
    commit_batch(spark, folder, name, files)
    write_marker(spark, _table_path(path, "current"), name)
    return name


def ledger_sql() -> str:
    """DuckDB definitions of the ledger tables over the raw inputs (see ledger.sql)."""
    return (Path(__file__).with_name("ledger.sql")).read_text()


def over_ledger(select_sql: str) -> str:
    """A DuckDB query over the ledger: the ledger definitions, then ``select_sql``."""
    body = "\n".join(line for line in ledger_sql().splitlines() if not line.startswith("--"))
    return f"WITH {body}\n{select_sql}"
