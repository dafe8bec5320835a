"""hostpulse: service telemetry on Spark.

Agents report CPU, RAM and disk of each service about once a second. hostpulse
ingests those samples from JSON datagrams, CSV log lines and a JSON-lines
archive, rolls them up into mergeable per-minute (batch) and per-second
(speed) views, keeps the views current with Structured Streaming, and reports
each service's averages and peaks over any time range.

Every public function takes and returns DataFrames (or paths); the heavy work
is expressed with built-in Spark SQL expressions so that Catalyst can push
filters into Parquet scans, prune columns and aggregate partially before each
shuffle.
"""

from hostpulse.schemas import METRICS, REPORT_COLUMNS, SAMPLE_COLUMNS, VIEW_COLUMNS

__all__ = ["METRICS", "REPORT_COLUMNS", "SAMPLE_COLUMNS", "VIEW_COLUMNS"]
