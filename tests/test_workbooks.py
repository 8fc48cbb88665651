"""Workbook decoding on files the test builds itself, including broken ones.

Every workbook here is made up for the test: the expected rows are the cells the
test wrote, so decoding must reproduce them exactly.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

import pytest

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def make_workbook(sheets: list[tuple[str, list[list]]], shared: bool = False) -> bytes:
    """An .xlsx with the given sheets; None cells are left out, bools are t="b" cells."""
    strings: list[str] = []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        sheet_xml = []
        for name, rows in sheets:
            out = [f'<worksheet xmlns="{MAIN}"><sheetData>']
            for r, row in enumerate(rows, start=1):
                out.append(f'<row r="{r}">')
                for c, v in enumerate(row, start=1):
                    ref = f"{_col(c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, bool):
                        out.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
                    elif isinstance(v, (int, float)):
                        out.append(f'<c r="{ref}"><v>{v}</v></c>')
                    elif shared:
                        strings.append(v)
                        out.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                    else:
                        out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
                out.append("</row>")
            out.append("</sheetData></worksheet>")
            sheet_xml.append("".join(out))
        book = "".join(
            f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, start=1)
        )
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{book}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="{RELS}/worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for i, xml in enumerate(sheet_xml, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", xml)
        if shared:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
    return buf.getvalue()


ORDERS = [
    ["order_id", "customer_id", "order_date", "product_category", "order_value", "payment_method", "delivered"],
    [1, 10, "2025-01-02", "Toys", 12.5, " credit card ", True],
    [2, None, "not a date", "Toys, Games", None, "UPI", "pending"],
    [None, None, None, None, None, None, None],
    [3, 11, "2025-01-03 10:00:00", 'say "hi"', 7, "Cash", False],
    [3, 11, "2025-01-03 10:00:00", 'say "hi"', 7, "Cash", False],
]
CUSTOMERS = [["customer_id", "gender", "age", "city", "loyalty_score"], [10, " male ", 30, "Rivermoor", 5.5]]


def _files(spark):
    files = [
        ("a.xlsx", make_workbook([("customers", CUSTOMERS), ("orders", ORDERS), ("notes", [["note"], ["hello"]])])),
        ("b.xlsx", make_workbook([("Orders", ORDERS), ("orders", ORDERS[:2])], shared=True)),
        ("c.xlsx", b"order_id,customer_id\n1,2\n"),
        ("d.xlsx", b""),
    ]
    return spark.createDataFrame(files, "file_name string, content binary")


def _with_parts(book: bytes, **parts: str) -> bytes:
    """The workbook with further parts, or other text in place of those it has."""
    old, buf = zipfile.ZipFile(io.BytesIO(book)), io.BytesIO()
    texts = {name: old.read(name).decode() for name in old.namelist()}
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in (texts | {f"xl/{k}.xml": v for k, v in parts.items()}).items():
            z.writestr(name, text)
    return buf.getvalue()


def _sheet(rows: str) -> str:
    return f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>'


# Cell styles: 0 general, 1 built-in date, 2 own date format, 3 elapsed hours, 4 red amounts.
STYLES = f"""<styleSheet xmlns="{MAIN}"><numFmts>
<numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/><numFmt numFmtId="165" formatCode="[h]:mm"/>
<numFmt numFmtId="166" formatCode="0.00&quot; days&quot;;[Red]-0.00"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs>
</styleSheet>"""


def test_ingested_tables_keep_all_columns_and_types(spark, tmp_path):
    from basketlens.plans import ingest

    odd = [["note", None, "note", "Note", "seen", "n", "share"], ["a", "b", "c", "d", True, 2**53 + 1, 0.5],
           [None, None, None, None, False, 7, 1]]
    files = [
        ("a.xlsx", make_workbook([("odd", odd), ("bare", [["x", "y"]]), ("blank", []), ("Customers", CUSTOMERS)])),
        ("b.xlsx", make_workbook([("odd", [["n", "seen"], [8, "maybe"]]), ("orders", ORDERS)])),
        ("c.xlsx", b""),
    ]
    files = spark.createDataFrame(files, "file_name string, content binary")
    sizes = {(r.file_name, r.sheet): (r.rows, r.columns) for r in ingest.ingest_workbooks(spark, files, str(tmp_path)).collect()}
    assert sizes == {
        ("a.xlsx", "odd"): (2, 6), ("a.xlsx", "bare"): (0, 2), ("a.xlsx", "blank"): (0, 0),
        ("a.xlsx", "Customers"): (1, 5), ("b.xlsx", "odd"): (1, 2), ("b.xlsx", "orders"): (4, 7),
    }
    table = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    assert dict(table("odd").dtypes) == {
        "note": "string", "Unnamed: 1": "string", "note.1": "string", "Note.2": "string",
        "seen": "string", "n": "bigint", "share": "double",
    }
    assert sorted(map(tuple, table("odd").collect()), key=lambda r: r[5]) == [
        (None, None, None, None, "False", 7, 1.0),
        (None, None, None, None, "maybe", 8, None),
        ("a", "b", "c", "d", "True", 2**53 + 1, 0.5),
    ]
    assert table("bare").columns == ["x", "y"] and table("bare").count() == 0
    assert dict(table("Customers").dtypes)["age"] == "bigint"
    assert [r.file_name for r in table("_errors").collect()] == ["c.xlsx"]
    profile = {r[0]: tuple(r[1:]) for r in ingest.clean_and_inspect(spark, files).collect()}
    assert profile["bare"] == (0, 2) and profile["orders"] == (2, 7)


def _damaged(book: bytes) -> bytes:
    """The workbook with one compressed part overwritten."""
    packed, buf = zipfile.ZipFile(io.BytesIO(book)), io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name in packed.namelist():
            z.writestr(name, packed.read(name))
    data = bytearray(buf.getvalue())
    part = zipfile.ZipFile(io.BytesIO(data)).getinfo("xl/workbook.xml")
    start = part.header_offset + 30 + len(part.filename)
    data[start : start + part.compress_size] = b"\xff" * part.compress_size
    return bytes(data)


def _encrypted(book: bytes) -> bytes:
    """The workbook with all members marked as encrypted."""
    data = bytearray(book)
    for mark, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        at = data.find(mark)
        while at >= 0:
            data[at + flags] |= 1
            at = data.find(mark, at + 4)
    return bytes(data)


def test_damaged_files_do_not_stop_the_load(spark, tmp_path):
    from basketlens.plans import ingest

    good = make_workbook([("orders", ORDERS)])
    files = [("good", good), ("damaged", _damaged(good)), ("encrypted", _encrypted(good))]
    loaded = ingest.ingest_workbooks(spark, spark.createDataFrame(files, "file_name string, content binary"), str(tmp_path))
    assert [tuple(r) for r in loaded.collect()] == [("good", "orders", 4, 7)]
    assert sorted(r.file_name for r in spark.read.parquet(f"{tmp_path}/_errors").collect()) == ["damaged", "encrypted"]


def test_export_stream_tells_date_cells_from_text(spark, tmp_path):
    """Made-up orders; the same rows arrive in several files, batches and forms of date."""
    from basketlens.streaming.exports import ExportStream

    head = "".join(f'<c t="str"><v>{name}</v></c>' for name in ORDERS[0])
    rest = '<c t="str"><v>Toys</v></c><c><v>5</v></c>'
    rows = f'<row>{head}</row><row><c><v>1</v></c><c><v>2</v></c><c s="2"><v>45658.5000001</v></c>{rest}</row>'
    text = f'<row><c><v>1</v></c><c><v>2</v></c><c t="str"><v>2025-01-01 12:00:00</v></c>{rest}</row>'
    dated = _with_parts(make_workbook([("orders", [])]), styles=STYLES)
    dated = _with_parts(dated, **{"worksheets/sheet1": _sheet(rows + text + text)})
    batches = [[("a", dated), ("x", b"")], [], [("b", dated), ("y", b"1,2"), ("c", make_workbook([("Orders", ORDERS)]))]]
    stream = ExportStream(spark, str(tmp_path), compact_every=2)
    for i, files in enumerate(batches):
        for _ in range(2):  # The second time as after a stop before the batch was committed.
            stream.process_batch(spark.createDataFrame(files, "file_name string, content binary"), i)
    found = sorted(r.order_date.isoformat(timespec="milliseconds") for r in stream.clean_orders().collect())
    assert found == ["2025-01-01T12:00:00.000", "2025-01-01T12:00:00.009"]
    assert sorted(r.file_name for r in stream.errors().collect()) == ["x", "y"]
