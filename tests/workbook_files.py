"""Small .xlsx files for tests, written with the standard library."""

import io
import zipfile

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows, title="", identifier="", created=""):
    """One sheet of `rows`; text becomes text cells, floats number cells, and (days,) a date cell."""
    xml = []
    for n, cells in enumerate(rows, 1):
        xml.append(f'<row r="{n}">')
        for i, v in enumerate(cells):
            ref = f"{chr(65 + i)}{n}"
            if isinstance(v, str):
                xml.append(f'<c r="{ref}" t="inlineStr"><is><t>{v.replace("&", "&amp;")}</t></is></c>')
            elif v is not None:
                xml.append(f'<c r="{ref}" s="1"><v>{v[0]}</v></c>' if isinstance(v, tuple) else f'<c r="{ref}"><v>{v}</v></c>')
        xml.append("</row>")
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets><sheet name="General" sheetId="1" '
                           'r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                                      'relationships"><Relationship Id="r1" Target="worksheets/a.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>',
        "xl/worksheets/a.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml)}</sheetData></worksheet>',
        "docProps/core.xml": '<p xmlns:dc="http://purl.org/dc/elements/1.1/" xmlns:t="http://purl.org/dc/terms/">'
                             f'<dc:title>{title}</dc:title><dc:identifier>{identifier}</dc:identifier>'
                             f'<t:created>{created}</t:created></p>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, content in parts.items():
            z.writestr(name, content)
    return out.getvalue()
