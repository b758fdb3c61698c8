"""Spark-native analytics for a consumer-loan book.

The package turns flat lending exports into a validated star schema, repairs
corrupted band labels, and answers the risk, borrower and repayment questions of
the loan book as DataFrame jobs: reusable views, analytical reports,
parameterised dashboards and filter-aware BI measures.

Layout:

* ``sources``    -- typed readers, the full-refresh loader, merges and exports
* ``functions``  -- column expressions: exact rounding, ratios, bands, labels
* ``operators``  -- reusable DataFrame operators: first-per-key, dimension joins,
                    star modelling, data-quality checks, label repair, measures
* ``plans``      -- the views, reports, dashboards and report pages
* ``streaming``  -- incremental ingestion of export files
* ``jobs``       -- one callable per job, ``job(spark, folder)``
"""

from loanstar.star import Star

__all__ = ["Star"]
