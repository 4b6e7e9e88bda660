"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

OBJECT_IS_UPLOAD = (
    "starts_with(object_key, 'ingest/') AND NOT ends_with(object_key, '/')"
)

TRANSACTION_VALUES = "id_producto, id_cliente, fecha_evento, cantidad, precio_unitario, descuento, coste_envio, region, metodo_pago"
NEWEST_FIRST = "source_modified DESC, source_key DESC, row_no DESC"


def to_local_time(utc_ts: str) -> str:
    return f"(({utc_ts} AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Madrid')"


def minute_parts(utc_ts: str) -> str:
    return ", ".join(
        f'{part}({to_local_time(utc_ts)}) AS "{part}"'
        for part in ("year", "month", "day", "hour", "minute")
    )


def format_iso_timestamp(utc_ts: str) -> str:
    return f"replace(strftime({utc_ts}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"


def file_name(key: str) -> str:
    return f"string_split({key}, '/')[-1]"


def stem(key: str) -> str:
    name = file_name(key)
    return rf"if(contains(ltrim({name}, '.'), '.'), regexp_replace({name}, '\.[^.]*$', ''), {name})"


def table_name(key: str) -> str:
    return rf"lower(regexp_replace({stem(key)}, '[^\pL\pN]', '_', 'g'))"


def select_current_rows(table: str) -> str:
    return f"""(
        SELECT DISTINCT * FROM {table} QUALIFY source_modified = max(source_modified) OVER (PARTITION BY source_key)
    )"""


DATED_BATCH_ROWS = f"""(
    SELECT source_key, if(isfinite(valor), valor, NULL) AS valor,
           if(regexp_full_match(fecha, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') AND trim(fecha, ' ') >= '0001',
              try_cast(trim(fecha, ' ') AS DATE), NULL) AS value_date
    FROM {select_current_rows("batch_rows")}
)"""
