"""Workbook decoding, month headers and sheet folding on small built inputs."""

import io
import zipfile

from commispark.operators import scorecard as sc


def _workbook() -> bytes:
    # A two-sheet workbook made up for the test: shared strings, inline text,
    # numbers and an error cell.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   '<sheet name="A" sheetId="1" r:id="rId1"/><sheet name="B" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/s1.xml" Type="x"/>'
                   '<Relationship Id="rId2" Target="/xl/worksheets/s2.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<si><t>DATOS</t></si><si><r><t>Ven</t></r><r><t>ta</t></r></si></sst>')
        z.writestr("xl/worksheets/s1.xml",
                   '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1"><v>44166</v></c></row>'
                   '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3" t="e"><v>#DIV/0!</v></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/s2.xml",
                   '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                   '<row r="1"><c r="B1" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_stack_targets_actuals(spark):
    t = spark.createDataFrame([("U1", "10")], "datos string, valor string")
    a = spark.createDataFrame([("U1", "#DIV/0!")], "datos string, valor string")
    got = sorted((r.tipo, r.valor) for r in sc.stack_targets_actuals(t, a).collect())
    assert got == [("actual", None), ("target", 10.0)]
