"""marketbars: daily stock-bar ETL and analytics on Spark.

The library turns delivered per-symbol CSV bar files into a symbol-partitioned
price table, keeps that table clean (deduplication, conflict and overlap
reports, keyed upserts, a live update feed) and publishes each symbol's mean
adjusted close per calendar year as a summary table or as CSV reports.

Every step is a function over Spark DataFrames built from built-in
expressions, so Catalyst prunes columns, pushes filters into the scans and
pre-aggregates before each shuffle.  Any number of symbols is handled in one
pass: the symbol is a grouping key, never a loop.

`python -m marketbars <command>` runs the jobs from the command line (for
`spark-submit`); `marketbars.plans.queries` holds ready-made queries over a
folder of bar tables.
"""

__version__ = "0.1.0"
