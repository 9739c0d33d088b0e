"""Streaming ingestion of landed feed responses, producing the same final state as the batch load."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.ingest.arrivals import apply_responses
from hazeline.sources.folders import scratch_space
from hazeline.sources.tables import FEED_RESPONSES
from hazeline.sources.warehouse import Warehouse
from hazeline.streaming.inbox import Inbox


def stream_responses(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Load responses into the three raw tables and the request log as they arrive."""

    def process_batch(batch: DataFrame) -> None:
        with scratch_space(warehouse.spark) as scratch:
            apply_responses(warehouse, batch, scratch)

    return inbox.start(inbox.read(FEED_RESPONSES), process_batch)
