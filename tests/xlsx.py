"""Builds small .xlsx workbooks for the tests (made-up plate exports)."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(rows, strings: list[str], inline: bool) -> str:
    out = [f'<worksheet xmlns="{MAIN}"><sheetData>']
    for r, cells in rows:
        out.append(f'<row r="{r}">')
        for c, value in cells:
            ref = f"{_col(c)}{r}"
            if value is None:
                continue
            if isinstance(value, (int, float)):
                out.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif inline:
                out.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>')
            else:
                if value not in strings:
                    strings.append(value)
                out.append(f'<c r="{ref}" t="s"><v>{strings.index(value)}</v></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def workbook(sheets: list[tuple[str, list]], inline: bool = False) -> bytes:
    """sheets: (name, rows) with rows as (row number, [(column index, value), ...])."""
    strings: list[str] = []
    parts = {}
    for i, (_, rows) in enumerate(sheets, 1):
        parts[f"xl/worksheets/sheet{i}.xml"] = _sheet_xml(rows, strings, inline)
    book = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, 1))
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1)
    )
    rels += f'<Relationship Id="rId{len(sheets) + 1}" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
    sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{book}</sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        if strings:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()


HEADER = ["Well", "Extra", "Sample", "DyeName(s)", "Target", "Conc(copies/µL)", "Accepted Droplets"]


def plate_rows(records, header=HEADER):
    """records: (well, sample, dye, target, conc, droplets); header in row 1, data from row 2."""
    order = {name: i for i, name in enumerate(header)}
    rows = [(1, [(i, h) for i, h in enumerate(header)])]
    for n, (well, sample, dye, target, conc, drops) in enumerate(records, 2):
        cells = [
            (order["Well"], well),
            (order["Sample"], sample),
            (order["DyeName(s)"], dye),
            (order["Target"], target),
            (order["Conc(copies/µL)"], conc),
            (order["Accepted Droplets"], drops),
        ]
        if "Extra" in order:
            cells.append((order["Extra"], "x"))
        rows.append((n, sorted(cells)))
    return rows
