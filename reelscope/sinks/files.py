"""Writers for the lake, exports, outboxes and stream sources."""

from __future__ import annotations

from reelscope.plans.stream_jobs import csv_export, csv_to_parquet, publish_records
from reelscope.streaming.common import overwrite_batch
from reelscope.streaming.ingest import lake_sink as csv_append_sink
from reelscope.streaming.ingest import warehouse_sink as warehouse_append_sink


def alert_outbox_sink(path: str):
    """Alerts of each batch to an outbox folder, rewritten if the batch is replayed."""

    def write(alerts, batch_id: int) -> None:
        overwrite_batch(alerts, path, batch_id)

    return write


__all__ = [
    "alert_outbox_sink",
    "csv_append_sink",
    "csv_export",
    "csv_to_parquet",
    "publish_records",
    "warehouse_append_sink",
]
