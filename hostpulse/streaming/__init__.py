"""Structured Streaming jobs that keep the logs and views current.

Every stream reads files with a checkpoint and writes each micro-batch with
``foreachBatch`` through versioned publishing keyed by the micro-batch id: a
replayed micro-batch finds its complete output and adds nothing, a restart
resumes from the checkpoint without losing or doubling input, and no
watermark is used, so rows of any lateness reach their own buckets.
"""

from hostpulse.streaming.ingest import stream_ingest
from hostpulse.streaming.views import stream_minute_view, stream_speed_view, stream_wire_second_view

__all__ = ["stream_ingest", "stream_minute_view", "stream_speed_view", "stream_wire_second_view"]
