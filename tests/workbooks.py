"""Helpers for building synthetic XLSX workbooks for tests."""

import io
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _build_relationships_xml(**relationships: tuple[str, str]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f"<Relationships>{elements}</Relationships>"


def build_raw_workbook(
    sheet_data: str, shared_strings: str = "", properties: str = ""
) -> bytes:
    """Build an XLSX workbook from the row XML of its first sheet.

    The first sheet is deliberately stored as `sheet2.xml` rather than `sheet1.xml`.
    """
    dummy_row = '<row r="1"><c r="A1"><v>99</v></c></row>'
    parts = {
        "_rels/.rels": _build_relationships_xml(
            book=("officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr {properties}/><sheets><sheet name="Nómina" sheetId="2" r:id="first"/>'
        '<sheet name="Notas" sheetId="1" r:id="second"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            second=("worksheet", "worksheets/sheet1.xml"),
            first=("worksheet", "/xl/worksheets/sheet2.xml"),
            strings=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for part, rows in (("sheet1", dummy_row), ("sheet2", sheet_data)):
        sheet = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        parts[f"xl/worksheets/{part}.xml"] = sheet
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def row_xml(row: str) -> str:
    """Convert a pipe-delimited row to worksheet XML with inline string cells."""
    cells = (
        f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        for text in row.split("|")
    )
    return f"<row>{''.join(cells)}</row>"


def build_workbook(rows: Sequence[str]) -> bytes:
    """Build an XLSX workbook from pipe-delimited rows (see `row_xml`)."""
    return build_raw_workbook("".join(map(row_xml, rows)))


def build_large_workbook(sheet_chunks: Iterable[str], image_size_mib: int = 0) -> bytes:
    """Build a compressed workbook with a zero-filled image, writing the first sheet in chunks."""
    template = ZipFile(io.BytesIO(build_raw_workbook("\0")))
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for name in template.namelist():
            prefix, placeholder, suffix = template.read(name).partition(b"\0")
            with archive.open(name, "w", force_zip64=True) as part:
                part.write(prefix)
                part.writelines(map(str.encode, sheet_chunks if placeholder else ()))
                part.write(suffix)
        with archive.open("xl/media/image1.bmp", "w", force_zip64=True) as image:
            image.writelines([bytes(2**20)] * image_size_mib)
    return buffer.getvalue()


def build_roster_filename(suffix: str) -> str:
    """Return a roster filename with the standard prefix and the given suffix."""
    return f"NOMINA-EMPLEADO-FIJO-{suffix}.xlsx"


def write_roster_files(inbox: Path, files: Mapping[str, Sequence[str] | bytes]) -> str:
    """Write rosters to `inbox`, named by `build_roster_filename`, and return the folder path."""
    inbox.mkdir(exist_ok=True)
    for suffix, content in files.items():
        data = content if isinstance(content, bytes) else build_workbook(content)
        (inbox / build_roster_filename(suffix)).write_bytes(data)
    return str(inbox)


# Three monthly layouts covering title rows, a total row, a missing branch and a foreign currency.
ROSTER_ROWS_BY_MONTH = {
    "ENERO-2025": [
        "REPORTE MENSUAL",
        "",
        "Cant.|Sucursal|Dirección|Departamento|Nombres|Apellidos|Cargo|Sueldo Nominal|Estatus",
        "1|1|CREDITO|COBROS|ANA|PEREZ|AUXILIAR|$20,000.00|FIJO",
        "2|2|CREDITO|COBROS|LUIS|GOMEZ|AUXILIAR|18000|FIJO",
        "3||LEGAL|CONTRATOS|EVA|DIAZ|ABOGADO|40000|FIJO",
        "||||TOTAL|||78000|",
    ],
    "JULIO-2025": [
        "Cantidad|Nombre|Apellido|Sucursal|Direccion|Departamento|Posición|Ingreso Bruto|Estado"
        "|Fecha de Contratación",
        "1|ANA|PEREZ|1|CREDITO|COBROS|ANALISTA|30000|FIJO|43831",
        "|LUIS|GOMEZ|2|CREDITO|COBROS|AUXILIAR|19000|TEMPORAL|03/04/2020",
        "1|RAUL|SOTO|1|CREDITO|COBROS|AUXILIAR|RD$15,000|FIJO|",
    ],
    "MARZO-2026": [
        "REPORTE MENSUAL",
        "NOMBRES|APELLIDOS|SEXO|SUCURSAL|DIRECCIÓN|DEPARTAMENTO|CARGAR|INGRESO BRUTO|INGRESO NETO"
        "|CATEGORÍA SERVIDOR",
        "ANA|PEREZ|Femenino|1|CREDITO|COBROS|AUXILIAR|22000|19000|FIJO",
    ],
}
