"""Schemas of the DataFrames shared between jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


def type_names(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


# A version is one upload of an object. Each sheet row references the version it was read from.
OBJECT_VERSION_COLUMNS = ["object_key", "last_modified"]
SOURCE_VERSION_COLUMNS = ["source_key", "source_modified"]

# Uniquely identifies a sheet row. The object key comes last because keys share long prefixes, which slows sorting.
SOURCE_ROW_COLUMNS = ["row_no", "source_modified", "source_key"]

# Object versions are processed in this order.
ARRIVAL_ORDER = ["last_modified", "object_key"]

# Sorts sheet rows from oldest to newest.
RECENCY_ORDER = ["source_modified", "source_key", "row_no"]

LISTED_OBJECT_SCHEMA = build_schema(
    object_key=StringType(), last_modified=TimestampNTZType(), size_bytes=LongType()
)
STORED_OBJECT_SCHEMA = concat_schemas(
    LISTED_OBJECT_SCHEMA, build_schema(content=BinaryType())
)
LOCATED_OBJECT_SCHEMA = concat_schemas(
    LISTED_OBJECT_SCHEMA, build_schema(location=StringType())
)
POLLED_OBJECT_SCHEMA = concat_schemas(
    LISTED_OBJECT_SCHEMA, build_schema(listed_at=TimestampNTZType())
)

RUN_SCHEMA = build_schema(
    run_id=LongType(),
    s3_key=StringType(),
    s3_last_modified=StringType(),
    status=StringType(),
    started_at=TimestampNTZType(),
    ended_at=TimestampNTZType(),
)

TRANSACTION_SCHEMA = build_schema(
    id_transaccion=StringType(),
    id_producto=LongType(),
    id_cliente=LongType(),
    fecha_evento=TimestampNTZType(),
    cantidad=LongType(),
    precio_unitario=DoubleType(),
    descuento=DoubleType(),
    coste_envio=DoubleType(),
    region=StringType(),
    metodo_pago=StringType(),
)
TRANSACTION_ID, *TRANSACTION_VALUES = TRANSACTION_SCHEMA.names
CHANNEL_TRANSACTION_SCHEMA = concat_schemas(
    TRANSACTION_SCHEMA, build_schema(canal=StringType())
)
BATCH_SCHEMA = build_schema(id=LongType(), fecha=StringType(), valor=DoubleType())

_LINEAGE_SCHEMA = build_schema(
    source_key=StringType(), source_modified=TimestampNTZType(), row_no=LongType()
)
TRANSACTION_ROW_SCHEMA = concat_schemas(_LINEAGE_SCHEMA, TRANSACTION_SCHEMA)
BATCH_ROW_SCHEMA = concat_schemas(_LINEAGE_SCHEMA, BATCH_SCHEMA)
