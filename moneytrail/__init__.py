"""moneytrail: anti-money-laundering analytics on Apache Spark.

The library loads raw bank-transfer feeds into a typed ledger of banks,
accounts, laundering patterns and transactions, reports on illicit
activity, serves role-specific views, and runs behavioural detectors
(fan-out, cycles, structuring, smurfing, rapid movement, ...), all as
DataFrame functions that Catalyst plans and Spark executes.

Entry points:

* ``moneytrail.jobs`` -- one function per job taking ``(spark, folder)``,
  where ``folder`` holds the raw input tables as Parquet.
* ``moneytrail.plans`` -- the DataFrame-to-DataFrame building blocks the
  jobs are made of, for use on your own DataFrames.
"""

__all__ = ["jobs", "session"]
