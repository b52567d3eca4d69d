"""commispark: monthly sales-commission analytics on Apache Spark.

The package turns raw monthly extracts of a mobile operator's business sales
(activations, deactivations, package movements, add-on services, shared-minute
bundles, people and KPI workbooks) into commission figures: netted movements,
allocated bundle and add-on revenue, rule-driven gross exclusions, clawbacks
after early deactivation, target-versus-actual scorecards, data-quality
findings and per-team reports.

Layout:

* ``functions`` - column expressions (signs, parent codes, tenure bands, month
  labels, text scrubbing, money rounding).
* ``operators`` - ``DataFrame -> DataFrame`` transforms (netting, rule
  matching, clawbacks, commissions, quality checks, scorecards, reports).
* ``sources`` - typed readers for the history tables, text extracts,
  spreadsheet workbooks and month panels.
* ``sinks`` - period-partitioned history tables: replace a month, append,
  update by key, snapshot, CSV export.
* ``plans`` - end-to-end jobs that read a folder of tables and run one
  business question each.
* ``streaming`` - Structured Streaming versions of the ingest and clawback jobs.
"""

__version__ = "0.1.0"
