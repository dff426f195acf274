"""Product growth analytics on Spark.

From a user table, a purchase log and a weekly activity panel the package computes
conversion funnels, A/B test summaries and significance, cohort retention, revenue
per user and churn predictions.  Every analysis is a function from DataFrames to a
DataFrame, so Catalyst plans, prunes and distributes the whole computation.

Layout:

* ``sources``   - reading the three input tables by column name, and their schemas.
* ``functions`` - column expressions shared by the analyses (exact rounding, the
  normal tail, month labels, the seeded split).
* ``operators`` - the analyses themselves, ``DataFrame -> DataFrame``.
* ``plans``     - jobs that read a folder of tables, run analyses and write results.
* ``streaming`` - Structured Streaming versions of the purchase and activity jobs.
"""

__version__ = "0.1.0"
