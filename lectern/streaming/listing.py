"""Streaming extraction of meeting report links from fetched listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lectern.sources import listing
from lectern.streaming.feed import start_batches, write_batch

PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp, html string"


def start_link_extraction(stream: DataFrame, links_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append the links of every arriving page batch to the link table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(listing.meeting_links(batch), links_path, batch_id)

    return start_batches(stream, handle, checkpoint, available_now)
