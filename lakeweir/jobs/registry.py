"""Register all tables stored in a lake, for catalogs that do not persist between sessions."""

from lakeweir.functions.keys import HOURLY_PREFIX
from lakeweir.jobs.declared import FEEDS, get_feed_table
from lakeweir.jobs.ingest import UploadIngestion
from lakeweir.jobs.launch import RunLauncher
from lakeweir.jobs.merge import MERGED_TABLES
from lakeweir.lake import Lake
from lakeweir.sinks.hourly import HourlyDataset


def register_stored_tables(lake: Lake, hourly_prefix: str = HOURLY_PREFIX) -> None:
    """Register the upload tables, run history, feeds, merged tables and hourly dataset without reloading data."""
    ingestion = UploadIngestion(lake)
    ingestion.tables.register()
    RunLauncher(ingestion).register()
    for feed in FEEDS.values():
        if (table := get_feed_table(lake, feed)).has_files():
            table.register()
            feed.create_view(lake.catalog)
    for merged_table in MERGED_TABLES.values():
        merged_table.register(lake)
    HourlyDataset(lake, hourly_prefix).register()
