"""Object sensor that emits one run request for each polled object newer than the stored cursor."""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.keys import DROP_PREFIX
from lakeweir.functions.times import iso_text, parse_instant, utc_literal
from lakeweir.lake import Lake
from lakeweir.operators.discovery import (
    compute_poll_cursors,
    find_requested_objects,
    build_run_requests,
)
from lakeweir.scratch import materialize_and_measure, scratch_scope
from lakeweir.session import create_single_row_df
from lakeweir.sources.objects import list_folder


class Sensor:
    """Commits run requests and the cursor atomically, so a restart neither duplicates nor skips a request.

    A timestamp cursor misses objects that become visible late. Ingestion avoids this by using a ledger instead.
    """

    def __init__(self, lake: Lake, prefix: str = DROP_PREFIX, name: str = "sensor"):
        self.lake = lake
        self.prefix = prefix
        self.requests = lake.state(name)

    def progress(self) -> dict[str, str]:
        """Return the stored ``cursor`` and ``last_poll`` time as ISO 8601 strings, or ``{}`` before the first poll."""
        return json.loads(self.requests.commit().note or "{}")

    def poll_folder(self) -> DataFrame:
        """List the drop folder once, then store and return run requests for the new objects."""
        spark = self.lake.spark
        now = utc_literal(datetime.now(UTC))
        # Include the folder marker so the poll is recorded even if no objects are listed.
        folder_marker = create_single_row_df(spark).select(
            F.lit(f"{self.prefix.rstrip('/')}/").alias("object_key")
        )
        with scratch_scope():
            listing = list_folder(spark, self.lake.root, self.prefix).unionByName(
                folder_marker, allowMissingColumns=True
            )
            self.poll(listing.withColumn("listed_at", now))
        return self.requests.read().filter(F.col("listed_at") == now)

    def poll(self, listings: DataFrame) -> None:
        """Process the listings taken after the last stored poll, in chronological order."""
        progress = self.progress()
        if progress:
            listings = listings.filter(
                F.col("listed_at") > parse_instant(F.lit(progress["last_poll"]))
            )
        cursor, last_poll = (
            iso_text(F.max(column)) for column in ("cursor_after", "listed_at")
        )
        progress_agg = F.struct(cursor.alias("cursor"), last_poll.alias("last_poll"))
        with scratch_scope():
            polls, new_progress = materialize_and_measure(
                compute_poll_cursors(listings, self.prefix, progress.get("cursor")),
                progress_agg,
            )
            progress_json = json.dumps(
                new_progress.asDict() if new_progress["last_poll"] else progress
            )
            self.requests.append(
                build_run_requests(
                    find_requested_objects(listings, polls, self.prefix)
                ),
                progress_json,
            )
