"""Small input tables covering edge cases. All data, including the corrupt files, is synthetic."""

import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from lakeweir.sources.tables import DECLARED_SCHEMAS
from tests.support.files import (
    RawCell,
    make_arrow_table,
    time_at,
    make_object_rows,
    make_parquet_file,
    make_workbook,
    make_zip,
)

# Covers ties, fractional seconds, both occurrences of a repeated DST hour, that day's boundaries, and a New York DST gap.
TIMES = [
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 10, 25, 21, 59, 59, 999999),
    datetime(2025, 10, 25, 22),
    datetime(2025, 10, 26, 0, 30, 0, 120000),
    datetime(2025, 10, 26, 1, 30),
    datetime(2025, 10, 26, 23),
    datetime(2025, 10, 26, 23, 59, 59),
    datetime(2025, 10, 27),
    datetime(2025, 10, 31, 23, 5, 0, 1),
    datetime(2025, 11, 2, 6, 30),
]
FILE_NAMES = [
    *[
        "a-b.csv",
        "a_b.CSV",
        "A b.xlsx",
        ".csv",
        "..xls",
        "a.",
        "x.tar.gz",
        "a.csv ",
        "a.csv.bak",
        "_oculto.csv",
    ],
    *[
        "Año 😀.xlsx",
        "año.xlsx",
        "50% [x]=y|z.csv",
        "línea\nrota.csv",
        "b.csv\n",
        "sin_punto",
        "",
    ],
    *["p.parquet", "P.PARQUET", "p.parquet.tmp", "p.parquet/", ".parquet"],
]
_OCTOBER_PARTITION = "silver/parquet_by_hour/year=2025/month=10"


def write(output_dir):
    """Write every table to ``output_dir`` as Parquet and return the directory path."""
    rng = random.Random(7)
    rows_by_table = {
        "ingest_objects": make_object_rows(*_make_uploads()),
        "landing_objects": make_object_rows(*_make_landing_files()),
        "hourly_objects": make_object_rows(*_make_hourly_files()),
        "bucket_listings": (listings := _make_listings(rng)),
        "run_history": _runs(rng, listings),
        "transaction_rows": _make_sheet_rows(rng, _make_transaction),
        "batch_rows": _make_sheet_rows(rng, _make_batch_row),
    }
    tables = {
        name: make_arrow_table(rows, DECLARED_SCHEMAS[name])
        for name, rows in rows_by_table.items()
    } | _make_order_tables()
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_uploads():
    sold_at = datetime(2025, 3, 9, 2, 30, 0, 250000)
    error_cell, blank_cell = RawCell('t="e"', "<f>1/0</f><v>#DIV/0!</v>"), RawCell(
        's="1"'
    )
    rich_text_cell = RawCell(
        't="inlineStr"',
        "<is><r><t>東</t></r><r><t>京</t></r><rPh><t>トウ</t></rPh></is>",
    )
    sales_header = b"id_transaccion;cantidad;precio_unitario;region\n"
    days_cell = RawCell('s="2"', "<v>3</v>")
    sales_rows = [
        [
            "ID_TRANSACCION",
            "cantidad ",
            "fecha_evento",
            "region",
            "precio_unitario",
            "otra",
        ],
        ["t1", 2.0, sold_at, "Norte", 3, "x"],
        [7, "3", "2025-01-02 03:04:05", True, " 1e2", None],
        ["t2", 2.5, "2025-02-30 00:00:00", "NA", error_cell],
    ]
    files = [
        ("ventas.csv", sales_header + b"t1;+4;.5; SUR \nt3; 007 ;1e999;\nt3;1;2,5;x\n"),
        (
            "Ventas.xlsx",
            make_workbook(
                sheets={"registros": sales_rows, "notas": [["n"]]}, from_1904=True
            ),
        ),
        (
            "otra/ventas.XLSX",
            make_workbook(sheets={"notas": [], "registros": sales_rows}, shared=False),
        ),
        ("otra/sustituido.xlsx", make_workbook(sheets={"registros": sales_rows})),
        ("t.csv", b"a,b,c\n1,x,1.5\n2,y,2\n"),
        ("1/t.csv", b"A|B|C\r\n3|True|4\r\n"),
        ("2/t.csv", b"c\tb\ta\n5\t6\t7.5\n"),
        ("3/t.csv", b"b,a,c\nz,8,\n"),
        ("4/t.csv", b"a,b\n1,2\n"),
        ("5/t.csv", b"a,b,c,d\n"),
        (
            "6/T.xlsx",
            make_workbook(
                ["a", "b", "c"], [1, sold_at, None], [], [blank_cell], [error_cell]
            ),
        ),
        (
            "LOTE-007.csv",
            b"VALOR,id,fecha\n1,9223372036854775807, 2025-01-01\n12.,9223372036854775808,NA\n-0.0,1.0\n",
        ),
        (
            "lote_12.xlsx",
            make_workbook(
                ["id", "fecha", "valor"],
                [1, sold_at, "4"],
                [1, "ayer", 1e20],
                [1e20, 5, False],
            ),
        ),
        ("lote_13.csv", b'id,fecha\n1,"abierto\n'),
        ("lote_x.csv", b"id\n1\n"),
        (
            "citas.csv",
            b'\xef\xbb\xbf\n\r\n"a;b","c""d", e\n"x\r\ny",q"r\\,""\n\n,,\nu\rv,"NA", NA\nw\r',
        ),
        ("una.csv", b'"solo,una"\n1,2;3\n"x\ny"\n""\n \n'),
        (
            "nombres.csv",
            "a,A,a_3,a,,_c4, b ,NA,${env:HOME},x.`y`,a'b\n1,2,3,4,5,6,7,8,9,10,11\n".encode(),
        ),
        ("horas.csv", b"Year,year_,n,MINUTE\n1999,1,2,true\n"),
        ("mes.csv", b"month\n1\n2\n"),
        (
            "largo 😀.csv",
            b'n,texto\n1,"' + b'x""\n' * 20_000 + b'"\n2,\x00\xf0\x9f\x98\x80\n',
        ),
        (
            "select.xlsx",
            make_workbook(
                [],
                [None, 2025, 1.5, "NA", rich_text_cell],
                [days_cell],
                [None] * 6 + [rich_text_cell],
            ),
        ),
        ("solo_cabecera.xlsx", make_workbook(["a", "b"])),
        (".csv", b"n\n1\n"),
        ("_metadata.csv", b"_metadata,file,alias\n1,2,3\n"),
        ("vacio.csv", b""),
        ("marca.csv", b"\xef\xbb\xbf\r\n\n"),
        ("latin.csv", "año\n1\n".encode("latin-1")),
        ("suplente.csv", b"a\n\xed\xa0\x80\n"),
        ("sobra.csv", b"a,b\n1,2,\n"),
        ("tras_cita.csv", b'a,b\n"1"x,2\n'),
        ("cabecera_rota.csv", b'"a,b\n1,2\n'),
        ("vacio.xlsx", b""),
        ("cortado.xlsx", make_workbook(["a"], [1])[:-30]),
        ("ajeno.xlsx", make_zip({"nota.txt": "hola"})),
        ("roto.xlsx", make_workbook(["a"], [1], [RawCell("", "<v>2")])),
        ("sin_valores.xlsx", make_workbook([blank_cell])),
        ("viejo.XLS", b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + bytes(504)),
        ("notas.txt", b""),
        ("carpeta.csv/", b""),
        ("otra/sustituido.xlsx", b"ya no es un libro"),
        ("t.csv", b"a,b,c\n1,x,1.5\n2,y,2\n"),
    ]
    versions = [
        (f"ingest/{name}", TIMES[index // 4], content)
        for index, (name, content) in enumerate(files)
    ]
    return versions + versions[::3]


def _make_sales_file(num_rows, **overrides):
    columns = {
        "id_transaccion": pa.array(
            [f"t{index % 3}" for index in range(num_rows)], pa.string()
        ),
        "cantidad": pa.array([index or None for index in range(num_rows)], pa.int64()),
        "fecha_evento": pa.array(TIMES[:num_rows], pa.timestamp("us")),
        "precio_unitario": pa.array(
            [nan, inf, 1.5, None, 2.0, 3.0, 4.0][:num_rows], pa.float64()
        ),
    }
    return make_parquet_file(
        **{
            **overrides,
            **{
                name: values
                for name, values in columns.items()
                if name not in overrides
            },
        }
    )


def _make_landing_files():
    valid_file = _make_sales_file(7)
    dict_encoded = pa.array(["s"]).dictionary_encode()
    files = [
        ("a/p.parquet", 0, valid_file),
        ("b/p.parquet", 1, valid_file),
        (
            "a/_r.PARQUET",
            2,
            _make_sales_file(
                2, cantidad=pa.array([1, 2], pa.int32()), canal=["web", None]
            ),
        ),
        (
            "50% [x]=y/.o:ñ.parquet",
            3,
            _make_sales_file(2, fecha_evento=pa.array([-1, 1_999], pa.timestamp("ns"))),
        ),
        (
            "c/viejo.parquet",
            60,
            _make_sales_file(
                1, fecha_evento=pa.array([5], pa.timestamp("ms", "UTC")), hour=[True]
            ),
        ),
        (
            "c/anidado.parquet",
            61,
            _make_sales_file(1, extra=[[1, 2]], Cantidad=["x"], region=dict_encoded),
        ),
        ("c/sin_filas.parquet", 600, _make_sales_file(0)),
        ("d/sin_filas.parquet", 240, _make_sales_file(0)),
        ("c/cortado.parquet", 120, valid_file[:-9]),
        ("c/paginas_rotas.parquet", 4, valid_file[:4] + b"\xff" * 60 + valid_file[64:]),
        ("c/falso.parquet", 5, b"a,b\n1,2\n"),
        ("c/vacio.parquet", 6, b""),
        ("c/p.parquet.tmp", 7, valid_file),
        ("c/_SUCCESS", 8, b""),
        ("c/viejo.parquet/", 9, b""),
    ]
    return [
        (f"landing/parquet/{name}", time_at(minutes), content)
        for name, minutes, content in files
    ]


def _make_hourly_files():
    files = [
        ("08/p.parquet", _make_sales_file(3)),
        ("08/_q.parquet", _make_sales_file(2, canal=["tpv", "tpv"])),
        ("08/r.parquet", _make_sales_file(3)),
        ("08/cortado.parquet", _make_sales_file(3)[:50]),
        ("08/_SUCCESS", b""),
        ("08/dentro/x.parquet", _make_sales_file(4)),
        ("08_tmp/p.parquet", _make_sales_file(5)),
        ("09_tmp/p.parquet", _make_sales_file(4)),
        ("09_tmp/cortado.parquet", b"PAR1"),
        (
            "10/a.parquet",
            _make_sales_file(2, fecha_evento=pa.array([1, 2_001], pa.timestamp("ns"))),
        ),
        ("10/b.parquet", _make_sales_file(0)),
        ("10/cortado.parquet", b"PAR1"),
        ("10_tmp/cortado.parquet", b""),
        ("11/p.parquet", b""),
        ("11_tmp/p.parquet", _make_sales_file(1)),
        ("12/a.parquet", _make_sales_file(1)),
        ("12/b.parquet", _make_sales_file(1)),
        ("13/sin_filas.parquet", _make_sales_file(0)),
        ("7/p.parquet", _make_sales_file(1)),
    ]
    return [
        (f"{_OCTOBER_PARTITION}/day=20/hour={name}", time_at(0), content)
        for name, content in files
    ]


def _make_listings(draw):
    prefixes = [
        "ingest/",
        "ingest/a//b.c/",
        "Ingest/",
        "ingest_viejo/",
        "",
        "/",
        "landing/parquet/",
    ]
    prefixes += [
        "landing/parquet/x/",
        "warehouse/t/",
        f"{_OCTOBER_PARTITION}/day=26/hour=23/",
        f"{_OCTOBER_PARTITION}/day=26/hour=23_tmp/",
    ]
    bucket_state = {
        prefix + name: (draw.choice(TIMES[:4]), 0)
        for prefix in prefixes
        for name in FILE_NAMES
    }
    rows = [("ingest/", TIMES[0], 0, datetime(2025, 1, 1))]
    for poll in range(4):
        for key, (modified, size) in bucket_state.items():
            if draw.random() < 0.6:
                modified = draw.choice([modified, *TIMES[poll + 2 : 2 * poll + 5]])
                size = draw.choice([0, 2**27, 2**33 + 1])
            bucket_state[key] = (modified, size)
            if draw.random() < 0.8:
                rows.append((key, modified, size, datetime(2025, 11, 3 + 2 * poll)))
    return [*rows, ("otro/x", TIMES[0], 1, datetime(2025, 11, 4))]


def _runs(draw, listings):
    edge_case_tags = [
        None,
        "",
        "ayer",
        " 2025-10-26T00:30:00Z",
        "2025-10-26T00:30:00Z\n",
        "2025-10-26t00:30:00z",
    ]
    edge_case_tags += [
        "2025-02-30T00:00:00Z",
        "2025-10-26T24:00:00Z",
        "2025-10-26T00:00:60Z",
        "2025-10-26T00:30:00",
    ]
    edge_case_tags += [
        "2025-10-26T00:30:00+18:01",
        "2025-10-26T00:30:00-18:00",
        "2025-10-26T00:30:00.1234567Z",
    ]
    edge_case_tags += [
        "2025-10-26T00:30:00.12-00:30",
        "0000-01-01T00:00:00Z",
        "2024-02-29T23:59:59.000000-00:00",
    ]
    tags = [
        (draw.choice([None, "ingest/a-b.csv", "ingest/x/a-b.xlsx"]), tag)
        for tag in edge_case_tags * 3
    ]
    for key, modified, *_ in draw.choices(
        [row for row in listings if row[0].startswith("ingest/")], k=150
    ):
        local_time = modified + timedelta(hours=2)
        tags.append(
            (
                key,
                draw.choice(
                    [f"{modified.isoformat()}Z", f"{local_time.isoformat()}+02:00"]
                ),
            )
        )
    runs = []
    for run_id, (key, tag) in enumerate(tags):
        started_at = draw.choice(TIMES)
        status = draw.choice(["SUCCESS", "SUCCESS", "success", "FAILURE"])
        ended_at = draw.choice(
            [None, started_at, started_at + timedelta(seconds=draw.uniform(-5, 4000))]
        )
        runs.append((run_id, key, tag, status, started_at, ended_at))
    return runs


def _make_sheet_rows(draw, row_factory):
    """Generate sheet versions with inserted and deleted rows, gaps in row numbers, and some duplicate rows."""
    rows = []
    for name in [
        "a-b.xlsx",
        "x/A b.xlsx",
        "Año 😀.xlsx",
        "～.xlsx",
        "😀.xlsx",
        "_.xlsx",
        "order.xlsx",
        "sin_nombre/",
    ]:
        sheet = []
        for modified in sorted(draw.sample(TIMES, draw.randint(1, 7))):
            sheet = [row for row in sheet if draw.random() < 0.8]
            sheet += [row_factory(draw, name) for _ in range(draw.randint(1, 9))]
            rows += [
                (f"ingest/{name}", modified, 2 * index + 1, *row)
                for index, row in enumerate(sheet)
            ]
    rows += [
        ("ingest/sin_ids.xlsx", TIMES[3], 1, *row_factory(draw, "")),
        ("ingest/sin_ids.xlsx", TIMES[9], 1),
    ]
    rows += draw.sample(rows, 40)
    draw.shuffle(rows)
    return rows


def _make_transaction(draw, source):
    ids = [
        None,
        *[f"{source}{number}" for number in range(12)],
        *(["", "T1", "t1", "t1 "] if "b" in source else []),
    ]
    return (
        draw.choice(ids),
        draw.choice([None, *range(1000, 1030)]),
        draw.choice([None, 1, 1, 1, 2, 3, 4]),
        draw.choice([None, datetime(2025, 9, 30), *TIMES]),
        draw.choice([None, -3, 0, 1, 1, 10, 11]),
        draw.choice([None, nan, inf, 4.99, 5.0, 20.5, 500.0]),
        draw.choice([None, nan, -inf, 0.0, -0.0, 0.25, 0.26, 1.0]),
        draw.choice([None, nan, inf, 2.5]),
        draw.choice([None, "", " ", "Norte", " NORTE ", "Sur", "Ávila\n"]),
        draw.choice([None, "\t", "Tarjeta", "tarjeta ", "Crédito", "Monedero"]),
    )


def _make_batch_row(draw, _):
    dates = [
        None,
        "",
        "2025-03-07",
        " 2025-03-08 ",
        "\t2025-03-07",
        "2025-3-7",
        "2025-02-30",
        "2025-03-07 00:00:00",
    ]
    dates += [
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2025-03-07\n",
        "２０２５-03-07",
    ]
    ids = [None, -(2**40), *range(-3, 25), *range(65530, 65541), 2**40]
    return (
        draw.choice(ids),
        draw.choice(dates),
        draw.choice([None, nan, inf, -1.0, 2.25]),
    )


def _make_order_tables():
    order_dates = pa.array(
        [TIMES[0], TIMES[1], None, TIMES[2], TIMES[2], TIMES[2]], pa.timestamp("us")
    )
    tables = {
        "region": {"r_regionkey": [0, 1], "r_name": ["ESTE", "OESTE"]},
        "nation": {
            "n_nationkey": [0, 1, 2],
            "n_name": ["A", "B", "C"],
            "n_regionkey": [0, 1, 9],
        },
        "customer": {"c_custkey": [1, 2, 3, 4, 5], "c_nationkey": [0, 1, 2, None, 7]},
        "supplier": {
            "s_suppkey": pa.array([], pa.int64()),
            "s_nationkey": pa.array([], pa.int32()),
        },
        "part": {"p_partkey": [1]},
        "orders": {
            "o_orderkey": [1, 2, 3, 4, 5, 6],
            "o_custkey": [1, 1, 2, 3, None, 9],
            "o_orderdate": order_dates,
        },
        "lineitem": {
            "l_orderkey": [1, 1, 1, 2, 3, 4, 5, 6, 8, 8],
            "l_partkey": [1, 1, None, 2, 2, 1, 1, 1, 1, 3],
            "l_suppkey": [1] * 10,
            "l_extendedprice": [10.0, 10.0, nan, inf, 5.0, 1.0, 1.0, 1.0, 1.0, None],
            "l_discount": [0.1, 0.1, 0.0, 0.0, None, 0.0, 0.0, 0.0, 0.0, 0.0],
        },
    }
    return {name: pa.table(columns) for name, columns in tables.items()}
