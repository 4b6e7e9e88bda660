"""Ingestion job that writes each upload to silver and appends it to the table derived from its file name."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.keys import DROP_PREFIX, table_alias, join_path
from lakeweir.functions.times import minute_parts, partition_folder
from lakeweir.lake import Lake
from lakeweir.models.build import build_after_load
from lakeweir.models.project import Project
from lakeweir.operators.alignment import APPENDED, CREATED, Alignment
from lakeweir.operators.profiling import (
    PROFILE_SCHEMA,
    profile_versions,
    filter_readable,
    summarize_blocks,
)
from lakeweir.schemas import OBJECT_VERSION_COLUMNS
from lakeweir.scratch import scratch_scope
from lakeweir.sinks.moves import MoveJournal, Run, build_moves
from lakeweir.sinks.upload_files import MANIFEST_SCHEMA, stage_uploads
from lakeweir.sinks.upload_tables import UploadTables
from lakeweir.sources.objects import list_folder
from lakeweir.sources.uploads import (
    READERS,
    Readers,
    decode_uploads,
    get_rejected_versions,
    materialize_decoded,
)

# Outcomes for versions that are never validated against a table schema.
QUARANTINED = "quarantined"
SILVER_ONLY = "silver_only"

_VERSION_SCHEMA = f"{PROFILE_SCHEMA}, folder string"
_SCHEMA_DIFF_COLUMNS = ["misplaced_columns", "missing_columns", "extra_columns"]
_LEDGER_SCHEMA = ", ".join(
    [
        _VERSION_SCHEMA,
        "outcome string",
        *[f"{name} bigint" for name in _SCHEMA_DIFF_COLUMNS],
    ]
)

logger = logging.getLogger(__name__)


class UploadIngestion:
    """Ingests each object version exactly once. The Spark job count does not grow with the number of files or schemas.

    A run stages its silver files and publishes them through a journal. It then defines and appends to the tables
    (unless ``silver_only`` is set) and records the versions in the ledger. These steps are idempotent, so a run
    interrupted before publishing has no effect, and one interrupted later is completed by the next run.
    """

    def __init__(
        self,
        lake: Lake,
        align: Alignment | None = None,
        project: Project | None = None,
        readers: Readers = READERS,
        silver_only: bool = False,
    ):
        self.lake = lake
        self.project = project
        self.readers = readers
        self.silver_only = silver_only
        self.tables = UploadTables(lake, align)
        self.quarantine = lake.quarantine("uploads")
        self._ledger = lake.state("ingestion/ledger")
        self._journal = MoveJournal(
            lake.spark, lake.path("state", "ingestion"), self._append_and_record
        )

    @scratch_scope()
    def run_folder(self, prefix: str = DROP_PREFIX) -> None:
        """Ingest new uploads under a lake prefix, which may also be the key of a single file."""
        self.run(list_folder(self.lake.spark, self.lake.root, prefix))

    def run(self, objects: DataFrame) -> None:
        """Ingest versions not yet in the ledger, then build the project's models unless they are up to date."""
        if published_run := self.write_silver(objects):
            self._journal.close(published_run)
        if self.project is not None and (commit_number := self._ledger.commit().number):
            build_after_load(self.project, self.lake, f"ingestion {commit_number}")

    @scratch_scope()
    def write_silver(self, objects: DataFrame) -> Run | None:
        """Run phase one: write any versions not yet in the ledger to silver, or quarantine them."""
        run = self._journal.begin()
        pending = self._ledger.unseen(objects, OBJECT_VERSION_COLUMNS)
        decoded = summarize_blocks(
            decode_uploads(pending, self.readers, quarantine=self.quarantine.root)
        )
        metrics = (
            F.count_if(F.col("first_row") == 1),
            F.count("reason"),
            F.sum("row_count"),
        )
        blocks, (version_count, rejected_count, row_count) = materialize_decoded(
            decoded, *metrics
        )
        if not version_count:
            return None
        logger.info(
            "run %s read %d rows from %d new uploads and rejected %d",
            run.name,
            row_count,
            version_count,
            rejected_count,
        )
        if rejected_count:
            self.quarantine.append_missing(
                get_rejected_versions(blocks), OBJECT_VERSION_COLUMNS
            )

        minute_folder = partition_folder(
            minute_parts(F.col("last_modified"), self.lake.zone)
        )
        folder = F.when(F.col("reason").isNull(), minute_folder)
        profiles = run.store(
            "versions", profile_versions(blocks).withColumn("folder", folder)
        )
        stage_uploads(
            filter_readable(blocks),
            filter_readable(profiles),
            run.stage,
            run.location("receipts"),
        )
        target = join_path(self.lake.silver_root, "folder", "file")
        self._journal.publish(
            run,
            [
                build_moves(
                    run.stored("receipts", MANIFEST_SCHEMA),
                    join_path(run.stage, "file"),
                    target,
                )
            ],
        )
        return run

    def ledger(self) -> DataFrame:
        """Return one row per processed version, with its profile, silver ``folder`` and ``outcome``."""
        return self._ledger.read(if_absent=_LEDGER_SCHEMA)

    def table_totals(self) -> DataFrame:
        """Return each table's catalog alias, row count and number of accepted and rejected uploads."""
        is_accepted = F.col("outcome").isin(CREATED, APPENDED)
        return (
            self.ledger()
            .filter(~F.col("outcome").isin(QUARANTINED, SILVER_ONLY))
            .groupBy("table_name")
            .agg(
                table_alias(F.col("table_name")).alias("alias"),
                F.sum(F.when(is_accepted, F.col("row_count"))).alias("row_count"),
                F.count_if(is_accepted).alias("uploads_taken"),
                F.count_if(~is_accepted).alias("uploads_refused"),
            )
        )

    def _append_and_record(self, run: Run) -> None:
        """Run phase two: copy schema-compatible silver files to their tables and record all versions in the ledger."""
        versions = run.stored("versions", _VERSION_SCHEMA)
        if self.silver_only:
            null_diff_columns = dict.fromkeys(
                _SCHEMA_DIFF_COLUMNS, F.lit(None).cast("bigint")
            )
            entries = versions.withColumns(
                {"verdict": F.lit(SILVER_ONLY), **null_diff_columns}
            )
        else:
            self.tables.define(versions)
            self.tables.append(run.stored("receipts", MANIFEST_SCHEMA), run.name)
            entries = self.tables.with_verdicts(versions)
        outcome = F.when(F.col("reason").isNull(), F.col("verdict")).otherwise(
            QUARANTINED
        )
        self._ledger.append_once(
            entries.withColumn("outcome", outcome).select(self.ledger().columns),
            run.name,
        )
