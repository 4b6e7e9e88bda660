"""Pure-Python reference implementations of the upload queries, run file by file and sharing no logic with the library."""

import io
import math
import os
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import cache, cached_property
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from lakeweir.functions.cells import NULL_MARKERS
from lakeweir.schemas import BATCH_SCHEMA, TRANSACTION_SCHEMA

TIME_PARTS = ["year", "month", "day", "hour", "minute"]
DELIMITER_NAMES = {
    ",": "comma",
    "\t": "tab",
    ";": "semicolon",
    "|": "bar",
    None: "none",
}


class RejectedError(Exception):
    pass


class ErrorCell(str):
    pass


@dataclass
class Upload:
    key: str
    modified: datetime
    content: bytes
    reason: str | None = None
    header: list = field(default_factory=list)
    rows: list = field(default_factory=list)

    @property
    def version(self):
        return self.key, self.modified

    @property
    def table(self):
        stem = os.path.splitext(self.key.split("/")[-1])[0]
        return re.sub(r"\W", "_", stem).lower()

    @property
    def parts(self):
        return (
            self.modified.replace(tzinfo=UTC)
            .astimezone(ZoneInfo("Europe/Madrid"))
            .timetuple()[:5]
        )

    @property
    def folder(self):
        return (
            None
            if self.reason
            else "/".join(
                f"{name}={part:02d}" for name, part in zip(TIME_PARTS, self.parts)
            )
        )

    @cached_property
    def names(self):
        names = []
        for index, raw_name in enumerate(self.header):
            name = raw_name.strip() or f"_c{index}"
            while name.lower() in map(str.lower, names):
                name += f"_{index}"
            names.append(name)
        return names

    @cached_property
    def columns(self):
        """The inferred type and non-null count of each column, keyed by lowercase name."""
        column_values = (
            [row[index] for row in self.rows if row[index] is not None]
            for index in range(len(self.header))
        )
        return {
            name.lower(): (widest_type(map(kind_of, values)), len(values))
            for name, values in zip(self.names, column_values)
        }

    def declared(self, schema):
        for row_no, row in enumerate(self.rows, 1):
            values = dict(zip(self.columns, row))
            yield row_no, *[
                convert(values.get(column.name), column.dataType.simpleString())
                for column in schema
            ]


def read_upload(key, modified, content, sheet=None):
    try:
        if key.lower().endswith(".csv"):
            header, *rows = parse_csv_records(content)
        elif key.lower().endswith(".xlsx"):
            header, *rows = read_sheet_rows(content, sheet)
        else:
            raise RejectedError(
                "legacy_xls" if key.lower().endswith(".xls") else "unsupported_format"
            )
    except RejectedError as error:
        return Upload(key, modified, content, str(error))
    column_count = max(map(len, [header, *rows]))
    header = [
        str(int(cell)) if isinstance(cell, float) and cell.is_integer() else cell
        for cell in header
    ]
    header = [
        "" if cell is None else str(cell)
        for cell in header + [None] * (column_count - len(header))
    ]
    rows = [
        [
            None if isinstance(cell, ErrorCell) or cell in NULL_MARKERS else cell
            for cell in row
        ]
        for row in rows
    ]
    return Upload(
        key,
        modified,
        content,
        None,
        header,
        [row + [None] * (column_count - len(row)) for row in rows],
    )


def detect_csv_dialect(content):
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        raise RejectedError("bad_encoding") from None
    header = next(filter(None, text.replace("\r\n", "\n").split("\n")), None)
    if header is None:
        raise RejectedError("no_header")
    unquoted_text = "".join(header.split('"')[::2])
    delimiter = next(
        (character for character in ",\t;|" if character in unquoted_text), None
    )
    return text, delimiter, 1 + (unquoted_text.count(delimiter) if delimiter else 0)


def parse_csv_records(content):
    text, delimiter, _ = detect_csv_dialect(content)
    records, record, value, state = [], [], "", "start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), "\n"]:
        if state == "quoted":
            value, state = (value, "closed") if token == '"' else (value + token, state)
        elif token == '"' and state != "plain":
            value = value + '"' * (state == "closed")
            state = "quoted"
        elif token == delimiter:
            record, value, state = [*record, value], "", "start"
        elif token in ("\n", "\r\n"):
            records += [[*record, value]] if record or state != "start" else []
            record, value, state = [], "", "start"
        elif state == "closed":
            raise RejectedError("bad_record")
        else:
            value, state = value + token, "plain"
    if state == "quoted" or any(len(record) > len(records[0]) for record in records):
        raise RejectedError("bad_record")
    return records


def read_sheet_rows(content, sheet_name):
    try:
        package = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            part: minidom.parseString(package.read(part)) for part in package.namelist()
        }
        workbook = parts["xl/workbook.xml"]
    except (zipfile.BadZipFile, ExpatError, KeyError):
        raise RejectedError("bad_workbook") from None

    def find_all(node, tag):
        return node.getElementsByTagName(tag) if node else []

    def get_text(node, tag="t"):
        elements = (
            item for item in find_all(node, tag) if item.parentNode.tagName != "rPh"
        )
        return "".join(child.data for item in elements for child in item.childNodes)

    shared_strings = [
        get_text(item) for item in find_all(parts.get("xl/sharedStrings.xml"), "si")
    ]
    format_ids = [
        item.getAttribute("numFmtId")
        for item in find_all(find_all(parts["xl/styles.xml"], "cellXfs")[0], "xf")
    ]
    uses_1904_epoch = (
        find_all(workbook, "workbookPr")[0].getAttribute("date1904") == "1"
    )

    def parse_cell(cell):
        raw_value = get_text(cell, "v")
        match cell.getAttribute("t"):
            case "inlineStr":
                return get_text(cell)
            case "s":
                return shared_strings[int(raw_value)]
            case "b":
                return raw_value == "1"
            case "e":
                return ErrorCell(raw_value)
            case "str":
                return raw_value
        if format_ids[int(cell.getAttribute("s") or 0)] not in ("14", "22", "164"):
            return float(raw_value)
        return datetime(1899, 12, 30) + timedelta(
            days=1462 * uses_1904_epoch, seconds=round(float(raw_value) * 86400, 3)
        )

    relationships = find_all(parts["xl/_rels/workbook.xml.rels"], "Relationship")
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    rows = []
    for sheet in [
        sheet
        for sheet in find_all(workbook, "sheet")
        if sheet_name in (None, sheet.getAttribute("name"))
    ][:1]:
        for row in find_all(parts[targets[sheet.getAttribute("r:id")]], "row"):
            if cells := {
                ord(c.getAttribute("r")[0]) - ord("A"): parse_cell(c)
                for c in find_all(row, "c")
                if c.childNodes
            }:
                rows.append([cells.get(index) for index in range(max(cells) + 1)])
    if not rows:
        raise RejectedError("no_header")
    return rows


def kind_of(value):
    if isinstance(value, bool) or value in (
        "True",
        "TRUE",
        "true",
        "False",
        "FALSE",
        "false",
    ):
        return "boolean"
    if isinstance(value, datetime):
        return "timestamp_ntz"
    if isinstance(value, float):
        return (
            "bigint" if value.is_integer() and -(2**63) <= value < 2**63 else "double"
        )
    if not set(value) <= set("0123456789+-.eE \t\n\r\f\v"):
        return "string"
    try:
        float(value)
    except ValueError:
        return "string"
    return (
        "bigint"
        if not set(value) & set(".eE") and -(2**63) <= int(value) < 2**63
        else "double"
    )


def widest_type(types):
    types = set(types)
    return (
        types.pop()
        if len(types) == 1
        else "double" if types == {"bigint", "double"} else "string"
    )


def convert(value, target_type):
    source_type = None if value is None else kind_of(value)
    if target_type == "string":
        return value if isinstance(value, str) else None
    if target_type in ("bigint", "double"):
        return (
            {"bigint": int, "double": float}[target_type](value)
            if source_type in ("bigint", target_type)
            else None
        )
    try:
        return (
            value
            if source_type == target_type
            else datetime.fromisoformat(re.fullmatch(r"....-..-.. ..:..:..", value)[0])
        )
    except (TypeError, ValueError):
        return None


@cache
def uploads_in(data_dir):
    """Return every object version in arrival order, excluding folder markers."""
    objects = pq.read_table(f"{data_dir}/ingest_objects.parquet").to_pylist()
    versions = sorted(
        {(row["last_modified"], row["object_key"], row["content"]) for row in objects}
    )
    return [
        read_upload(key, modified, content)
        for modified, key, content in versions
        if not key.endswith("/")
    ]


def get_readable_uploads(data_dir, suffix=""):
    return [
        upload
        for upload in uploads_in(data_dir)
        if not upload.reason and upload.key.lower().endswith(suffix)
    ]


@cache
def tables_in(data_dir):
    uploads_by_table = defaultdict(list)
    for upload in get_readable_uploads(data_dir):
        uploads_by_table[upload.table].append(upload)
    return uploads_by_table


def csv_detect_dialect(data_dir):
    for upload in uploads_in(data_dir):
        if upload.key.lower().endswith(".csv"):
            dialect = (None, None)
            if upload.reason not in ("bad_encoding", "no_header"):
                _, delimiter, column_count = detect_csv_dialect(upload.content)
                dialect = (DELIMITER_NAMES[delimiter], column_count)
            yield *upload.version, upload.content.startswith(
                b"\xef\xbb\xbf"
            ), upload.reason != "bad_encoding", *dialect


def csv_read_records(data_dir, suffix=".csv"):
    for upload in get_readable_uploads(data_dir, suffix):
        for row_no, row in enumerate(upload.rows, 1):
            yield from (
                (*upload.version, row_no, col_no, value)
                for col_no, value in enumerate(row, 1)
            )


def xlsx_read_cells(data_dir):
    cell_types = {str: "text", float: "number", bool: "boolean", datetime: "date"}
    for *cell_key, value in csv_read_records(data_dir, ".xlsx"):
        if value is not None:
            yield *cell_key, cell_types[type(value)], *[
                value if type(value) is cell_type else None for cell_type in cell_types
            ]


def xlsx_read_named_sheet(data_dir):
    for upload in {upload.key: upload for upload in uploads_in(data_dir)}.values():
        if upload.key.lower().endswith(".xlsx"):
            sheet = read_upload(*upload.version, upload.content, "registros")
            yield from (
                (*upload.version, *row) for row in sheet.declared(TRANSACTION_SCHEMA)
            )


def clean_header_names(data_dir):
    for upload in get_readable_uploads(data_dir):
        yield from (
            (*upload.version, col_no, *names)
            for col_no, names in enumerate(zip(upload.header, upload.names), 1)
        )


def infer_column_types(data_dir):
    for upload in get_readable_uploads(data_dir):
        for col_no, name in enumerate(upload.names, 1):
            yield *upload.version, col_no, name, *upload.columns[name.lower()]


def file_profile(data_dir):
    for upload in get_readable_uploads(data_dir):
        counts = (
            len(upload.rows),
            len(upload.header),
            sum(row.count(None) for row in upload.rows),
        )
        yield *upload.version, upload.key.lower().split(".")[-1], len(
            upload.content
        ), *counts


def quarantine_files(data_dir):
    return [
        (*upload.version, len(upload.content), upload.reason)
        for upload in uploads_in(data_dir)
        if upload.reason
    ]


def schema_drift_report(data_dir):
    for table, uploads in tables_in(data_dir).items():
        schemas = [
            {
                name: (col_no, data_type)
                for col_no, (name, (data_type, _)) in enumerate(u.columns.items(), 1)
            }
            for u in uploads
        ]
        for upload, old_schema, new_schema in zip(uploads[1:], schemas, schemas[1:]):
            for name in old_schema | new_schema:
                old = old_schema.get(name, (None, None))
                new = new_schema.get(name, (None, None))
                changes = {
                    "added": not old[0],
                    "removed": not new[0],
                    "retyped": old[1] != new[1],
                    "moved": True,
                }
                if old != new:
                    yield *upload.version, name, table, next(
                        filter(changes.get, changes)
                    ), *old, *new


def table_definitions(data_dir):
    for table, (first_upload, *_) in tables_in(data_dir).items():
        columns = [
            (name, first_upload.columns[name.lower()][0])
            for name in first_upload.names
            if name.lower() not in TIME_PARTS
        ]
        columns += [(name, "bigint") for name in TIME_PARTS]
        yield table, *first_upload.version, len(columns), ", ".join(
            f"`{n.replace('`', '``')}` {data_type}" for n, data_type in columns
        )


def evaluate_append(upload, first_upload, by_name):
    """Validate an upload against the schema of the table's first upload and return the status and inserted row count."""
    if (
        set(upload.columns) != set(first_upload.columns)
        if by_name
        else len(upload.columns) != len(first_upload.columns)
    ):
        return "column_mismatch", 0
    for source_col, target_col in zip(
        first_upload.columns if by_name else upload.columns, first_upload.columns
    ):
        (source_type, non_null_count), target_type = (
            upload.columns[source_col],
            first_upload.columns[target_col][0],
        )
        if (
            non_null_count
            and target_type not in (source_type, "string")
            and (source_type, target_type) != ("bigint", "double")
        ):
            return "type_mismatch", 0
    return "created" if upload is first_upload else "appended", len(upload.rows)


def append_by_position(data_dir):
    for upload in get_readable_uploads(data_dir):
        first_upload = tables_in(data_dir)[upload.table][0]
        status, inserted_count = evaluate_append(upload, first_upload, by_name=False)
        misplaced_count = sum(
            source_col != target_col
            for source_col, target_col in zip(upload.columns, first_upload.columns)
        )
        yield *upload.version, upload.table, status, (
            None if status == "column_mismatch" else misplaced_count
        ), inserted_count


def append_by_name(data_dir):
    for upload in get_readable_uploads(data_dir):
        first_upload = tables_in(data_dir)[upload.table][0]
        status, inserted_count = evaluate_append(upload, first_upload, by_name=True)
        source_cols = set(upload.columns)
        target_cols = set(first_upload.columns)
        yield *upload.version, upload.table, status, len(
            target_cols - source_cols
        ), len(source_cols - target_cols), inserted_count


def append_with_new_columns(data_dir):
    for table, uploads in tables_in(data_dir).items():
        for name in {name for upload in uploads for name in upload.columns}:
            uploads_with_column = [
                upload for upload in uploads if name in upload.columns
            ]
            column_stats = [upload.columns[name] for upload in uploads_with_column]
            counts = sum(non_null_count for _, non_null_count in column_stats), sum(
                len(upload.rows) for upload in uploads
            )
            data_type = widest_type(
                source_type
                for source_type, non_null_count in column_stats
                if non_null_count
            )
            yield table, name, data_type, len(uploads_with_column), uploads_with_column[
                0
            ].modified, *counts


def ingest_to_silver(data_dir):
    for upload in uploads_in(data_dir):
        status, inserted_count = "quarantined", 0
        if not upload.reason:
            status, inserted_count = evaluate_append(
                upload, tables_in(data_dir)[upload.table][0], by_name=False
            )
        yield *upload.version, upload.table, status, upload.folder, len(
            upload.rows
        ), inserted_count


def ingest_resume_after_stop(data_dir):
    for upload in uploads_in(data_dir):
        yield *upload.version, upload.modified < datetime(2025, 10, 27), bool(
            upload.reason
        ), len(upload.rows)


def stream_ingest_files(data_dir):
    return [
        (*u.version, u.table, u.reason, u.folder, len(u.rows))
        for u in uploads_in(data_dir)
    ]


def ingest_transaction_files(data_dir):
    for upload in get_readable_uploads(data_dir):
        if "id_transaccion" in upload.columns:
            yield from (
                (*upload.version, *row, *upload.parts)
                for row in upload.declared(TRANSACTION_SCHEMA)
            )


def ingest_batch_files(data_dir):
    for upload in get_readable_uploads(data_dir):
        if batch_match := re.fullmatch("lote_([0-9]+)", upload.table):
            yield from (
                (*upload.version, row_no, batch_match[1], *row, *upload.parts)
                for row_no, *row in upload.declared(BATCH_SCHEMA)
            )


def ingest_files_to_report(data_dir):
    def finite_or_none(number):
        return number if number is not None and math.isfinite(number) else None

    def sum_non_null(values):
        return (
            sum(non_null_values)
            if (non_null_values := [value for value in values if value is not None])
            else None
        )

    groups = defaultdict(list)
    latest_by_id = {
        row[3]: row[6:12]
        for row in ingest_transaction_files(data_dir)
        if row[3] is not None
    }
    for sold_at, units, price, discount, shipping, region in latest_by_id.values():
        amount = None
        if units is not None and finite_or_none(price) is not None:
            amount = finite_or_none(
                units * price * (1 - (finite_or_none(discount) or 0))
                + (finite_or_none(shipping) or 0)
            )
        groups[
            sold_at and sold_at.date().replace(day=1),
            (region or "").strip().lower() or None,
        ].append((units, amount))
    return [
        (*group_key, len(sales), *map(sum_non_null, zip(*sales)))
        for group_key, sales in groups.items()
    ]
