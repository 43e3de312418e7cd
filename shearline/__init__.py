"""Customer and sales analytics for service businesses, built on Spark DataFrames.

The package turns raw spreadsheet exports of a shop (customer sign-ups, sales, a price
list and monthly revenue goals) into typed staging tables, customer and sales marts and
the figures of a daily report.  Every operator takes and returns DataFrames, so the same
code runs on a laptop session or a cluster.

Layout:

* ``functions``  column expressions: trimming, phone keys, lenient and strict parsing,
  calendar labels and exact money rounding.
* ``sources``    reading the sheet tables and parsing raw CSV export lines.
* ``operators``  staging, marts, report figures, segments, demand, data quality,
  referral graphs, approximate summaries and history.
* ``plans``      stored tables and the daily refresh, report and end-to-end run.
* ``streaming``  incremental versions of the sales aggregates.
* ``jobs``       one ``(spark, tables_dir)`` entry point per published query.
"""

__version__ = "0.1.0"
