"""Mirror the ingested tables to another catalog, such as an Iceberg catalog."""

import logging
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.functions.headers import UPLOAD_ID
from lakeweir.functions.keys import version_id
from lakeweir.functions.times import TIME_OF_DAY_PARTS, DAY_PARTS, day_folder
from lakeweir.jobs.ingest import UploadIngestion
from lakeweir.operators.alignment import APPENDED, CREATED
from lakeweir.operators.keyed import semi_join_keys, anti_join_keys
from lakeweir.scratch import materialize, scratch_scope
from lakeweir.sinks.catalog import quote
from lakeweir.sinks.partitioned import read_partitioned

logger = logging.getLogger(__name__)


@scratch_scope()
def mirror_tables(
    ingestion: UploadIngestion,
    database: str,
    table_format: str = "iceberg",
    at_once: int = 8,
) -> None:
    """Append missing uploads to the tables of a target database, such as ``iceberg.silver``.

    The session must be configured with the table format's library and catalog. Each table gets a single append,
    which is atomic in a transactional format. Rows include their upload id, so an interrupted run is safe to retry.
    Most tables are too small to saturate a cluster, so ``at_once`` tables are written concurrently.
    """
    lake = ingestion.lake
    mirror_ledger = lake.state(f"mirrors/{database}")
    ingested_uploads = (
        ingestion.ledger()
        .filter(F.col("outcome").isin(CREATED, APPENDED))
        .select(
            "table_name",
            "folder",
            version_id(F.col("object_key"), F.col("last_modified")).alias(UPLOAD_ID),
        )
    )
    pending = materialize(mirror_ledger.unseen(ingested_uploads, [UPLOAD_ID]))
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    @scratch_scope()
    def append_pending_uploads(table: Row) -> None:
        target = f"{database}.{quote(table['alias'])}"
        uploads = pending.filter(F.col("table_name") == table["table_name"])
        if lake.spark.catalog.tableExists(target):
            uploads = materialize(
                anti_join_keys(uploads, lake.spark.table(target), [UPLOAD_ID])
            )
        _read_upload_rows(uploads, table).write.saveAsTable(
            target, table_format, "append", partitionBy=DAY_PARTS
        )
        logger.info("%s is up to date", target)

    tables = semi_join_keys(ingestion.tables.definitions(), pending, ["table_name"])
    with ThreadPoolExecutor(at_once) as pool:
        for batch in batched(tables.toLocalIterator(), 8 * at_once):
            list(pool.map(append_pending_uploads, batch))
    mirror_ledger.append(pending.select(UPLOAD_ID))


def _read_upload_rows(uploads: DataFrame, table: Row) -> DataFrame:
    """Read a table's rows for the given uploads, scanning only their day partitions."""
    days = [
        day
        for (day,) in uploads.select(day_folder(F.col("folder"))).distinct().collect()
    ]
    columns = filter(
        None,
        [
            table["columns_ddl"],
            f"{UPLOAD_ID} string",
            *[f"{name} bigint" for name in TIME_OF_DAY_PARTS],
        ],
    )
    schema = StructType.fromDDL(", ".join(columns))
    rows = read_partitioned(
        uploads.sparkSession, table["table_location"], schema, DAY_PARTS, days
    )
    return semi_join_keys(rows, uploads, [UPLOAD_ID])
