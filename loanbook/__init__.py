"""Loan-ledger analytics on Spark.

The package turns a raw consumer-loan ledger into typed delinquency tables and
default labels for credit-risk modelling, and computes portfolio reports over
them. Everything is expressed with the DataFrame API so that Catalyst plans
the scans, filters and shuffles:

* ``functions``  column expressions (typing, delinquency measures, calendar)
* ``operators``  ``DataFrame -> DataFrame`` transforms and reports
* ``sources``    readers and writers of the ledger and the layered datamart
* ``plans``      batch jobs that land bronze, silver and gold partitions
* ``streaming``  Structured Streaming versions of the landing jobs
* ``jobs``       ready-made jobs that read a folder of Parquet tables
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs", "schema"]
