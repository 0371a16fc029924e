"""Readers and cleaners that turn raw tables into point and item sets."""
from pointstream.sources.items import (
    first_deliveries,
    ingest_items,
    item_line_rejects,
    read_item_batches,
    stream_length_by_batch,
    stream_prefix,
)
from pointstream.sources.pickups import pickup_points, pickup_rejects, read_pickups
from pointstream.sources.sinks import write_table

__all__ = [
    "first_deliveries",
    "ingest_items",
    "item_line_rejects",
    "pickup_points",
    "pickup_rejects",
    "read_item_batches",
    "read_pickups",
    "stream_length_by_batch",
    "stream_prefix",
    "write_table",
]
