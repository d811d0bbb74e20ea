"""ledgerloom: company annual-accounts filings to an analysis-ready panel, on Spark.

Delivery archives (XML filings inside zips inside zips) are opened, parsed
and checked; usable filings are staged with their mapped form amounts, and
everything else is quarantined with one reason.  Staged filings become a
panel with one row per company and year (the best filing per closing date,
then the highest sales per year) with 56 financial metrics, merged with a
legacy source that wins shared company-years.

Modules:

- ``jobs``: every job as a function of (spark, data folder).
- ``sources``: archives, XML, the code mapping, staging
  and the legacy extract.
- ``operators``: extraction, amounts, the metric catalogue, top-1 selection
  and group ranks.
- ``plans``: ingest, panels, reports and the incremental upsert.
- ``streaming``: archives as a stream of files.
- ``functions``: scalar column functions; ``sinks``: exports.
"""
