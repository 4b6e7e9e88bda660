"""Helpers for building small workbooks, Parquet files and rows in memory."""

import io
import os
import zipfile
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakeweir import schemas
from tests.support.compare import local_path

START = datetime(2025, 10, 20, 8)

_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES = f"""<styleSheet xmlns="{_MAIN_NAMESPACE}">
    <numFmts>
        <numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
        <numFmt numFmtId="165" formatCode="0.0 &quot;days&quot;;[Red]\\-0.0\\m"/>
    </numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="14"/></cellXfs>
</styleSheet>"""


@dataclass(frozen=True)
class RawCell:
    """A worksheet cell defined by its raw XML attributes and content."""

    attributes: str
    content: str = ""


def time_at(minutes):
    return START + timedelta(minutes=minutes)


def make_workbook(*rows, sheets=None, from_1904=False, shared=True):
    """Build an ``.xlsx`` file from one sheet of ``rows``, or from ``sheets`` with parts numbered in reverse order."""
    sheets, strings = sheets or {"datos": rows}, []

    def make_cell(value):
        if isinstance(value, bool):
            return RawCell('t="b"', f"<v>{value:d}</v>")
        if isinstance(value, datetime):
            days = (
                value - (datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30))
            ) / timedelta(days=1)
            return RawCell('s="1"', f"<v>{days!r}</v>")
        if isinstance(value, str):
            strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
            inline_cell = RawCell('t="inlineStr"', f"<is>{strings[-1]}</is>")
            return (
                RawCell('t="s"', f"<v>{len(strings) - 1}</v>")
                if shared
                else inline_cell
            )
        return value if isinstance(value, RawCell) else RawCell("", f"<v>{value!r}</v>")

    def render_row(number, values):
        cells = {
            chr(ord("A") + index): make_cell(value)
            for index, value in enumerate(values)
            if value is not None
        }
        xml = "".join(
            f'<c r="{column}{number}" {cell.attributes}>{cell.content}</c>'
            for column, cell in cells.items()
        )
        return f'<row r="{number}">{xml}</row>'

    parts = {"xl/styles.xml": _STYLES}
    relationships = {"styles": ("styles", "/xl/styles.xml")}
    sheets_xml = ""
    for number, (name, values) in zip(range(len(sheets), 0, -1), sheets.items()):
        data = (
            "<sheetData>"
            + "".join(
                render_row(*numbered_row) for numbered_row in enumerate(values, 1)
            )
            + "</sheetData>"
        )
        parts[f"xl/worksheets/sheet{number}.xml"] = (
            f'<worksheet xmlns="{_MAIN_NAMESPACE}">{data}</worksheet>'
        )
        relationships[f"sheet{number}"] = ("worksheet", f"worksheets/sheet{number}.xml")
        sheets_xml += f'<sheet name="{name}" sheetId="{number}" r:id="sheet{number}"/>'
    if shared:
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_MAIN_NAMESPACE}">{"".join(f"<si>{text}</si>" for text in strings)}</sst>'
        )
        relationships["texts"] = ("sharedStrings", "sharedStrings.xml")
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
        f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = _relationships_xml(relationships)
    parts["_rels/.rels"] = _relationships_xml(
        {"book": ("officeDocument", "xl/workbook.xml")}
    )
    return make_zip(parts)


def make_zip(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_parquet_file(**columns):
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), buffer, row_group_size=3)
    return buffer.getvalue().to_pybytes()


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples and a Spark schema. Omitted trailing values become null."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_object_rows(*objects):
    return [
        (key, modified, len(content), content) for key, modified, content in objects
    ]


def make_objects_df(spark, *objects):
    """Build a DataFrame of stored objects from (key, modification time, bytes) tuples."""
    return make_df(spark, make_object_rows(*objects), schemas.STORED_OBJECT_SCHEMA)


def drop(lake, *objects):
    """Write (key, modification time, bytes) tuples to the lake as files, overwriting existing keys."""
    for key, modified, content in objects:
        tmp_path = local_path(lake.path("draft"))
        path = local_path(lake.path(key))
        path.parent.mkdir(parents=True, exist_ok=True)
        tmp_path.write_bytes(content)
        os.utime(tmp_path, (0, modified.replace(tzinfo=UTC).timestamp()))
        tmp_path.replace(path)


def _relationships_xml(relationships):
    items = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{"".join(items)}</Relationships>'
