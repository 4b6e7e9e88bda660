"""Combined sensor and ingestion job: poll the drop folder, execute run requests, and record the run history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from lakeweir.functions import keys
from lakeweir.functions.times import utc_literal
from lakeweir.jobs.ingest import UploadIngestion
from lakeweir.operators.alignment import COLUMN_MISMATCH, TYPE_MISMATCH
from lakeweir.operators.discovery import run_tags
from lakeweir.operators.ordered import OrderedGroups, rows_before
from lakeweir.operators.runs import CANCELED, FAILURE, SUCCESS
from lakeweir.schemas import (
    ARRIVAL_ORDER,
    LOCATED_OBJECT_SCHEMA,
    OBJECT_VERSION_COLUMNS,
    RUN_SCHEMA,
    concat_schemas,
    build_schema,
)
from lakeweir.scratch import materialize_and_measure, scratch_scope
from lakeweir.sources.objects import list_folder

_RUN_DETAILS_SCHEMA = build_schema(
    run_key=StringType(),
    poll_no=LongType(),
    table_name=StringType(),
    reason=StringType(),
)
RUN_HISTORY_SCHEMA = concat_schemas(RUN_SCHEMA, _RUN_DETAILS_SCHEMA)


class RunLauncher:
    """Launches exactly one run for each new or overwritten file, regardless of the outcome.

    Both requests and their runs are committed with the poll number. Requests with a higher poll number than the
    run history's are therefore pending and are executed first after a restart. All runs from one poll are batched
    into the same few Spark jobs.
    """

    def __init__(self, ingestion: UploadIngestion):
        self.ingestion = ingestion
        self.requests = ingestion.lake.state("launches/requests")
        self._runs = ingestion.lake.state("launches/runs")

    def run_folder(self, prefix: str = keys.DROP_PREFIX) -> None:
        """Poll a lake prefix and execute the run requests, then build the ingestion's models, if any."""
        self.run_open_requests()
        self.poll(prefix)
        self.run_open_requests()

    @scratch_scope()
    def poll(self, prefix: str = keys.DROP_PREFIX) -> None:
        """Store a run request for each listed object version that has none, regardless of its age.

        The poll number only advances when new versions are found.
        """
        lake = self.ingestion.lake
        last_commit = self.requests.commit()
        unseen = self.requests.unseen(
            list_folder(lake.spark, lake.root, prefix), OBJECT_VERSION_COLUMNS
        )
        new_objects, new_count = materialize_and_measure(unseen, F.count("*"))
        if new_count:
            poll_no = (last_commit.note or 0) + 1
            run_id = F.col("earlier") + last_commit.row_count + 1
            numbered = OrderedGroups([], ARRIVAL_ORDER).scan(
                new_objects, {"earlier": rows_before()}
            )
            id_columns = run_id.alias("run_id"), F.lit(poll_no).cast("long").alias(
                "poll_no"
            )
            self.requests.append(
                numbered.select(*LOCATED_OBJECT_SCHEMA.names, *run_tags(), *id_columns),
                poll_no,
            )

    def run_open_requests(self) -> None:
        """Ingest pending requests and record their runs. A run is canceled if its file changed after the request."""
        last_requested_poll, last_completed_poll = (
            table.commit().note or 0 for table in (self.requests, self._runs)
        )
        if last_requested_poll == last_completed_poll:
            return
        requests = self.requests.read().filter(F.col("poll_no") > last_completed_poll)
        started_at = datetime.now(UTC)
        self.ingestion.run(requests.select(LOCATED_OBJECT_SCHEMA.names))

        outcome = F.col("outcome")
        reason = F.coalesce(
            "reason", F.when(outcome.isin(COLUMN_MISMATCH, TYPE_MISMATCH), outcome)
        )
        run_columns = {
            "status": F.when(outcome.isNull(), CANCELED)
            .when(reason.isNull(), SUCCESS)
            .otherwise(FAILURE),
            "reason": reason,
            "table_name": keys.table_name(F.col("object_key")),
            "started_at": utc_literal(started_at),
            "ended_at": utc_literal(datetime.now(UTC)),
        }
        outcomes = self.ingestion.ledger().select(
            *OBJECT_VERSION_COLUMNS, "outcome", "reason"
        )
        runs = requests.join(outcomes, OBJECT_VERSION_COLUMNS, "left").withColumns(
            run_columns
        )
        self._runs.append(runs.select(RUN_HISTORY_SCHEMA.names), last_requested_poll)
        self.register()

    def history(self) -> DataFrame:
        """Return one row per run, with the columns that ``lakeweir.operators.runs`` expects plus run details."""
        return self._runs.read(if_absent=RUN_HISTORY_SCHEMA)

    def register(self) -> None:
        """Register the run history, if any, as the catalog view ``ingestion_runs``."""
        if self._runs.commit().loads:
            self.ingestion.lake.catalog.create_view(
                "ingestion_runs", self._runs.as_sql()
            )
