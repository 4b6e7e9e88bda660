-- One clean row per transaction, with its amount. NaN and infinite numbers count as missing.
-- A build caches this view, so it has no WITH clause: Spark would miss the cache in any query that has another.
SELECT
    id_transaccion,
    id_producto,
    id_cliente,
    fecha_evento,
    CAST(fecha_evento AS date) AS event_date,
    cantidad,
    nullif(lower(regexp_replace(region, outer_space, '')), '') AS region,
    nullif(lower(regexp_replace(metodo_pago, outer_space, '')), '') AS metodo_pago,
    if(abs(amount) < double('inf'), amount, NULL) AS amount
FROM (
    SELECT
        *,
        cantidad * precio_unitario * (1 - if(abs(descuento) < double('inf'), descuento, 0))
            + if(abs(coste_envio) < double('inf'), coste_envio, 0) AS amount,
        r'\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z' AS outer_space
    FROM {{ ref('newest_transactions') }}
) priced
