"""One function per job, each taking ``(spark, folder)``.

``folder`` holds the raw inputs as Parquet: ``wire_transfer``,
``pattern_file_line``, ``bank_master`` and ``account_master``. Jobs over the
ledger first make sure the ledger of that folder is stored (building and
writing it once under the session's storage root), then read the stored
tables, the way a reporting job reads a loaded warehouse.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.plans import activity as A
from moneytrail.plans import bursts as B
from moneytrail.plans import coordination as G
from moneytrail.plans import corrections as C
from moneytrail.plans import detectors as D
from moneytrail.plans import evidence as E
from moneytrail.plans import ingest as I
from moneytrail.plans import learning as ML
from moneytrail.plans import layers as Y
from moneytrail.plans import ledger as L
from moneytrail.plans import maintenance as M
from moneytrail.plans import network as N
from moneytrail.plans import patterns as PT
from moneytrail.plans import profiles as O
from moneytrail.plans import reports as R
from moneytrail.plans import screening as S
from moneytrail.plans import sketches as K
from moneytrail.plans import views as V
from moneytrail.session import input_fingerprint, storage_path
from moneytrail.sources.csv_feed import read_feed_csv, write_feed_csv
from moneytrail.sources.tables import RawInputs, input_paths, read_feed, read_inputs

# Default arguments of the customer-facing queries.
DEPOSIT_ACCOUNTS = ["100000000", "10E3779B1", "740000000"]
RECENT_ACCOUNTS = ["100000000", "10E3779B1"]
# Default account and inclusive time range of the layout lookup.
LOOKUP_ACCOUNT = "740000000"
LOOKUP_RANGE = ("2022-09-01 00:00:00", "2022-09-07 23:59:00")
# Feed files whose names sort before this form the first incremental batch.
SECOND_BATCH_FROM = "trans_20220916"


# Part of every stored ledger's key; raise it when the stored tables change.
LEDGER_FORMAT = "2"


def ledger_path(spark: SparkSession, folder: str) -> str:
    """Where the ledger of ``folder`` is stored in the session's storage root.

    The key covers the inputs' sizes and modification times and the ledger
    format, so a stored ledger is reused only for the same inputs.
    """
    text = LEDGER_FORMAT + "|" + input_fingerprint(spark, input_paths(folder))
    key = hashlib.sha1(text.encode()).hexdigest()[:16]
    return storage_path(spark, "ledger", key)


def load(spark: SparkSession, folder: str, path: str) -> None:
    """Build the ledger of ``folder`` and store it at ``path`` (overwrite)."""
    load_inputs(spark, read_inputs(spark, folder), path)


def load_inputs(spark: SparkSession, raw: RawInputs, path: str) -> None:
    """Build the ledger of raw inputs, however they were read, and store it at ``path``.

    The validated lines, the parsed attempts, the links and the accounts are
    each computed once and kept on the executors while the tables are written,
    then released.
    """
    I.require_rows(raw.feed, "the transfer feed")
    staged = L.stage(raw)
    classified = staged.classified.persist(StorageLevel.MEMORY_AND_DISK)
    parsed = staged.parsed.persist(StorageLevel.MEMORY_AND_DISK)
    staged = L.Staged(classified=classified, long=I.long_lines(classified),
                      accepted=I.normalize(classified), parsed=parsed)
    kept = [classified, parsed]
    ledger = L.build_ledger(spark, raw, staged, keep=kept)
    L.write_ledger(spark, ledger, path, classified.select("feed_file"),
                   summary_of(raw.feed, classified, ledger.bank_account))
    for df in kept:
        df.unpersist()


def summary_of(feed: DataFrame, classified: DataFrame, accounts: DataFrame) -> DataFrame:
    """The one-row load summary of a feed, its validated lines and its account dimension."""
    long = I.long_lines(classified)
    return I.load_summary(feed, classified, I.dim_banks(long), accounts, I.dim_payment_forms(long))


def stored_ledger(spark: SparkSession, folder: str) -> L.Ledger:
    """The stored ledger of ``folder``; loads it first when it is not stored."""
    path = ledger_path(spark, folder)
    if not L.ledger_exists(spark, path):
        load(spark, folder, path)
    return L.read_ledger(spark, path)


def _tx(spark: SparkSession, folder: str) -> DataFrame:
    return stored_ledger(spark, folder).financial_transaction


# ---- ingestion -------------------------------------------------------------

def ingest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines as delivered text, one row per distinct line, with field count."""
    raw = read_inputs(spark, folder)
    I.require_rows(raw.feed, "the transfer feed")
    return I.ingest_csv(raw.feed)


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return I.classify(I.distinct_lines(read_inputs(spark, folder).feed))


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed lines with the first rule each breaks (as stored by the load)."""
    return stored_ledger(spark, folder).rejected_line


def ingest_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted feed lines as typed transfer rows."""
    return I.normalize(_classified(spark, folder))


def assign_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense transaction ids of accepted lines in (feed_file, line_no) order."""
    return I.assign_ids(I.normalize(I.placed_lines(read_inputs(spark, folder).feed))).select(
        "feed_file", "line_no", "transaction_id")


def dim_banks(spark: SparkSession, folder: str) -> DataFrame:
    return I.dim_banks(I.long_lines(_classified(spark, folder)))


def dim_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The account dimension, as stored in ``bank_account``."""
    return stored_ledger(spark, folder).bank_account


def dim_payment_forms(spark: SparkSession, folder: str) -> DataFrame:
    return I.dim_payment_forms(I.long_lines(_classified(spark, folder)))


def dim_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """The bank dimension with names and countries, as stored in ``bank``."""
    return stored_ledger(spark, folder).bank


def dim_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """The laundering-pattern catalogue, as stored in ``laundering_pattern``."""
    return stored_ledger(spark, folder).laundering_pattern


def reject_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Repair rejected lines and append them to a ledger of their own, so the shared one stays as delivered."""
    raw = read_inputs(spark, folder)
    path = storage_path(spark, "ledger-recovered", uuid.uuid4().hex[:12])
    load_inputs(spark, raw, path)
    return C.recover_rejects(spark, path, raw)


def account_bank_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return I.account_bank_conflicts(I.long_lines(_classified(spark, folder)))


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_inputs(spark, folder)
    return I.feed_quality_report(I.classify(I.distinct_lines(raw.feed)), raw.feed)


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ledger, replacing a stored one, and return its transactions."""
    load(spark, folder, ledger_path(spark, folder))
    return _tx(spark, folder)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The load counts, as the load stored them beside the ledger."""
    stored_ledger(spark, folder)
    return spark.read.parquet(L.current_folder(spark, ledger_path(spark, folder)) + "/load_summary")


def ledger_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ledger tables and read the transactions back with the declared schema."""
    load(spark, folder, ledger_path(spark, folder))
    return _tx(spark, folder)


def csv_feed_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The feed as CSV files, read back and loaded: every record with its reject reason or transaction id.

    Shows that delivery as CSV loses nothing: fields come back byte for byte,
    and the ledger loaded from the files has the ids of one loaded directly.
    """
    raw = read_inputs(spark, folder)
    I.require_rows(raw.feed, "the transfer feed")
    base = storage_path(spark, "csv-feed", uuid.uuid4().hex[:12])
    write_feed_csv(I.distinct_lines(raw.feed), base + "/files")
    read_feed_csv(spark, base + "/files").write.parquet(base + "/lines")
    feed = read_feed(spark, base + "/lines")
    load_inputs(spark, replace(raw, feed=feed), base + "/ledger")
    ledger = L.read_ledger(spark, base + "/ledger")
    outcome = ledger.transaction_source.unionByName(ledger.rejected_line, allowMissingColumns=True)
    return (feed.join(outcome, ["feed_file", "line_no"], "left")
            .select(*feed.columns, "reject_reason", "transaction_id"))


# ---- attempts file ---------------------------------------------------------

def parse_pattern_files(spark: SparkSession, folder: str) -> DataFrame:
    return PT.parse_pattern_files(read_inputs(spark, folder).pattern_lines)


def link_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return stored_ledger(spark, folder).transaction_pattern


def link_pattern_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored ledger's links and pattern ids in line with the attempts file; links per transaction."""
    stored_ledger(spark, folder)
    C.relink(spark, ledger_path(spark, folder), read_inputs(spark, folder).pattern_lines)
    ledger = stored_ledger(spark, folder)
    per = PT.smallest_links(ledger.transaction_pattern)
    return (ledger.financial_transaction.select("transaction_id", "is_laundering")
            .join(per, "transaction_id", "left")
            .select("transaction_id", "is_laundering",
                    F.col("linked_pattern_id").alias("pattern_id"),
                    F.coalesce(F.col("link_count"), F.lit(0)).cast("long").alias("link_count")))


def layered_stack_depth(spark: SparkSession, folder: str) -> DataFrame:
    return Y.layered_stack_depth(_tx(spark, folder), PT.parse_pattern_files(read_inputs(spark, folder).pattern_lines))


def pattern_attempt_summary(spark: SparkSession, folder: str) -> DataFrame:
    parsed = PT.parse_pattern_files(read_inputs(spark, folder).pattern_lines)
    return PT.pattern_attempt_summary(_tx(spark, folder), parsed)


def label_link_agreement(spark: SparkSession, folder: str) -> DataFrame:
    ledger = stored_ledger(spark, folder)
    return PT.label_link_agreement(ledger.financial_transaction, ledger.transaction_pattern)


# ---- reports ---------------------------------------------------------------

def deposit_history(spark: SparkSession, folder: str) -> DataFrame:
    return R.deposit_history(stored_ledger(spark, folder), DEPOSIT_ACCOUNTS)


def top_illicit_banks(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_illicit_banks(stored_ledger(spark, folder))


def account_type_implication(spark: SparkSession, folder: str) -> DataFrame:
    return R.account_type_implication(stored_ledger(spark, folder))


def top_laundering_countries(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_laundering_countries(stored_ledger(spark, folder))


def peak_laundering_times(spark: SparkSession, folder: str) -> DataFrame:
    return R.peak_laundering_times(stored_ledger(spark, folder))


def pattern_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return R.pattern_frequency(stored_ledger(spark, folder))


def illicit_payment_forms(spark: SparkSession, folder: str) -> DataFrame:
    return R.illicit_payment_forms(stored_ledger(spark, folder))


def currency_volume(spark: SparkSession, folder: str) -> DataFrame:
    return R.currency_volume(stored_ledger(spark, folder))


def illicit_currencies(spark: SparkSession, folder: str) -> DataFrame:
    return R.illicit_currencies(stored_ledger(spark, folder))


def risky_account_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return R.risky_account_pairs(stored_ledger(spark, folder))


def country_corridor_flows(spark: SparkSession, folder: str) -> DataFrame:
    return R.country_corridor_flows(stored_ledger(spark, folder))


def daily_illicit_trend(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_illicit_trend(stored_ledger(spark, folder))


def duplicate_transfer_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_transfer_report(stored_ledger(spark, folder))


# ---- views -----------------------------------------------------------------

def source_customer_view(spark: SparkSession, folder: str) -> DataFrame:
    view = V.source_customer_view(stored_ledger(spark, folder))
    view.createOrReplaceTempView("source_customer")
    return view


def teller_view(spark: SparkSession, folder: str) -> DataFrame:
    view = V.teller_view(stored_ledger(spark, folder))
    view.createOrReplaceTempView("teller")
    return view


def auditor_view(spark: SparkSession, folder: str) -> DataFrame:
    view = V.auditor_view(stored_ledger(spark, folder))
    view.createOrReplaceTempView("auditor")
    return view


def customer_recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    return V.customer_recent_activity(stored_ledger(spark, folder), RECENT_ACCOUNTS)


def teller_fx_fees(spark: SparkSession, folder: str) -> DataFrame:
    return V.teller_fx_fees(stored_ledger(spark, folder))


def auditor_illicit_fx(spark: SparkSession, folder: str) -> DataFrame:
    return V.auditor_illicit_fx(stored_ledger(spark, folder))


def risk_analyst_view(spark: SparkSession, folder: str) -> DataFrame:
    return V.risk_analyst_view(stored_ledger(spark, folder))


def compliance_officer_view(spark: SparkSession, folder: str) -> DataFrame:
    return V.compliance_officer_view(stored_ledger(spark, folder))


def fiu_exchange_view(spark: SparkSession, folder: str) -> DataFrame:
    return V.fiu_exchange_view(stored_ledger(spark, folder))


# ---- detectors -------------------------------------------------------------

def fan_out(spark: SparkSession, folder: str) -> DataFrame:
    return D.fan_out(_tx(spark, folder))


def fan_in(spark: SparkSession, folder: str) -> DataFrame:
    return D.fan_in(_tx(spark, folder))


def gather_scatter_hubs(spark: SparkSession, folder: str) -> DataFrame:
    return D.gather_scatter_hubs(_tx(spark, folder))


def cycles(spark: SparkSession, folder: str) -> DataFrame:
    return D.cycles(_tx(spark, folder))


def structuring(spark: SparkSession, folder: str) -> DataFrame:
    return D.structuring(_tx(spark, folder))


def dormancy(spark: SparkSession, folder: str) -> DataFrame:
    return D.dormancy(_tx(spark, folder))


def unusual_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    return D.unusual_exchange_rates(stored_ledger(spark, folder))


def rapid_movement(spark: SparkSession, folder: str) -> DataFrame:
    return D.rapid_movement(_tx(spark, folder))


def round_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return D.round_amounts(_tx(spark, folder))


def smurfing(spark: SparkSession, folder: str) -> DataFrame:
    return D.smurfing(_tx(spark, folder))


def odd_hours(spark: SparkSession, folder: str) -> DataFrame:
    return D.odd_hours(_tx(spark, folder))


def rolling_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return B.rolling_burst_alerts(_tx(spark, folder))


def coordinated_senders(spark: SparkSession, folder: str) -> DataFrame:
    return G.coordinated_senders(_tx(spark, folder))


def alert_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Store the transactions behind every alert beside the ledger and return them."""
    path = ledger_path(spark, folder) + f"/alert_evidence/{uuid.uuid4().hex[:12]}"
    E.alert_evidence(stored_ledger(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def account_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    return D.risk_scores(stored_ledger(spark, folder))


def account_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store one profile per account, in buckets by account, and return them."""
    name = f"account_profiles_{uuid.uuid4().hex[:12]}"
    return O.store_by_account(spark, O.account_profiles(stored_ledger(spark, folder)), name,
                              storage_path(spark, "profiles", name))


def detector_precision(spark: SparkSession, folder: str) -> DataFrame:
    return D.detector_precision(stored_ledger(spark, folder))


# ---- graph -----------------------------------------------------------------

def suspect_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    return N.suspect_neighbourhood(_tx(spark, folder))


def laundering_networks(spark: SparkSession, folder: str) -> DataFrame:
    return N.laundering_networks(_tx(spark, folder))


def layering_chains(spark: SparkSession, folder: str) -> DataFrame:
    return N.layering_chains(_tx(spark, folder))


def long_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return N.long_cycles(_tx(spark, folder))


def risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    return N.risk_propagation(stored_ledger(spark, folder))


# ---- estimates -------------------------------------------------------------

def approx_distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_distinct_counterparties(_tx(spark, folder))


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_rate_quantiles(stored_ledger(spark, folder))


def heavy_hitter_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return K.heavy_hitter_accounts(_tx(spark, folder))


# ---- screening and upkeep --------------------------------------------------

def aml_daily_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Run all detectors; store the alert summary and risk scores beside the ledger."""
    ledger = stored_ledger(spark, folder)
    hits, _ = S.screen(spark, ledger, ledger_path(spark, folder) + "/screening")
    return hits


def alert_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every day's windowed alerts into a standing alert table.

    The last day is merged once more, to show that a rerun changes nothing.
    """
    alerts = S.daily_alerts(_tx(spark, folder)).persist()
    days = sorted(r["day"] for r in alerts.select("day").distinct().collect())
    path = storage_path(spark, "alerts", uuid.uuid4().hex[:12])
    for part in (days, days[-1:]):
        if part:
            S.merge_alert_days(spark, path, alerts, part)
    alerts.unpersist()
    return S.read_alert_table(spark, path)


def alert_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Age of every standing alert and whether its account is still active."""
    return A.alert_aging(alert_upsert(spark, folder), _tx(spark, folder))


def account_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last transfer time and days active of every account."""
    return A.account_first_seen(_tx(spark, folder))


def currency_pair_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Median exchange rate of every currency pair by week."""
    return A.currency_pair_drift(stored_ledger(spark, folder))


def label_patterns(spark: SparkSession, folder: str) -> DataFrame:
    ledger = stored_ledger(spark, folder)
    return M.label_patterns(ledger.financial_transaction, ledger.transaction_pattern, "flag")


def dim_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the account dimension of later feed files into that of earlier ones."""
    raw = read_inputs(spark, folder)
    long = I.long_lines(I.classify(I.distinct_lines(raw.feed)))
    early = long.where(F.col("feed_file") < SECOND_BATCH_FROM)
    late = long.where(F.col("feed_file") >= SECOND_BATCH_FROM)
    path = storage_path(spark, "bank_account", uuid.uuid4().hex[:12])
    M.write_version(spark, path, I.dim_accounts(early, raw.account_master))
    existing = M.read_current(spark, path, L.TABLE_SCHEMAS["bank_account"])
    M.write_version(spark, path, M.dim_merge(existing, I.dim_accounts(late, raw.account_master)))
    return M.read_current(spark, path, L.TABLE_SCHEMAS["bank_account"])


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_inputs(spark, folder)
    return M.integrity_audit(stored_ledger(spark, folder), raw.bank_master, raw.account_master)


def layout_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lookup layout of the ledger (once) and fetch one account's range."""
    path = ledger_path(spark, folder) + "/layout_account_day"
    if not M.layout_exists(spark, path):
        M.write_lookup_layout(_tx(spark, folder), path)
    return M.lookup(spark, path, LOOKUP_ACCOUNT, *LOOKUP_RANGE)


def load_ledger_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed in two batches of whole files into a new ledger, then read it."""
    raw = read_inputs(spark, folder)
    files = M.feed_files(raw.feed)
    path = storage_path(spark, "ledger-incremental", uuid.uuid4().hex[:12])
    first = [f for f in files if f < SECOND_BATCH_FROM]
    second = [f for f in files if f >= SECOND_BATCH_FROM]
    for batch in (first, second):
        if batch:
            M.append_files(spark, raw, batch, path)
    return L.read_ledger(spark, path).financial_transaction


# ---- learned scores --------------------------------------------------------

def illicit_transfer_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on transfers before October 2022, score later ones; model and scores stored."""
    base = ledger_path(spark, folder) + "/learning"
    scores = ML.illicit_transfer_classifier(stored_ledger(spark, folder),
                                            base + "/illicit_transfer_model")
    scores.write.mode("overwrite").parquet(base + "/illicit_transfer_scores")
    return spark.read.parquet(base + "/illicit_transfer_scores")


def attempt_pattern_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learn attempt pattern types from odd attempts and predict the even ones."""
    parsed = PT.parse_pattern_files(read_inputs(spark, folder).pattern_lines)
    model = storage_path(spark, "models", "attempt_pattern", uuid.uuid4().hex[:12])
    return ML.attempt_pattern_classifier(parsed, model)
