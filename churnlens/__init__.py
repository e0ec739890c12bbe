"""Subscription and product analytics on Spark.

The package turns a B2B software company's relational tables (plans, accounts,
subscriptions, invoices, tickets, team members) and its raw JSON event exports
(product activity and onboarding steps) into revenue, churn, engagement,
funnel, duplicate-account and segmentation reports.

Layout:

* ``sources``   - typed table readers, the JSON document parser, CSV export.
* ``functions`` - column expressions shared by operators (id coercion, time
  parsing, rounding, statistics, name normalisation).
* ``operators`` - pure functions from DataFrames to a DataFrame.
* ``plans``     - multi-step jobs that write tables (report runs, validation,
  incremental upserts).
* ``streaming`` - Structured Streaming versions of the event jobs.
* ``jobs``      - one function per report taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
