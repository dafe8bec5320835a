"""Jobs over a telemetry data set directory and the stores they maintain.

* :mod:`hostpulse.plans.reports`: rollups, merges and reports of stored views
  and typed samples, and the host-counter and text jobs.
* :mod:`hostpulse.plans.parsing`: jobs that parse raw log lines, datagrams and
  archive lines.
* :mod:`hostpulse.plans.publishing`: jobs that write exports, backfills and
  stores and return what they wrote.
* :mod:`hostpulse.plans.lambda_store` and :mod:`hostpulse.plans.minute_store`:
  the batch/speed store split by arrival batch, and the updatable minute view.

``sql/`` holds DuckDB statements of the jobs' expected results, used by the
tests.
"""
