"""Raw closing-stock export files read into stock.

Every file here is made up for the test, except in the round trip, which writes
the sample stock table out as export files and reads them back."""

from __future__ import annotations

import os
import tempfile
from xml.sax.saxutils import escape

from replenish.operators.stock import load_stock
from replenish.sources.stock_xml import read_stock_files, scan_stock_xml


def stock_file(names, qtys, godown="Main Location", declared="UTF-8") -> str:
    items = ""
    for i in range(max(len(names), len(qtys))):
        name = (
            f"<DSPACCNAME><DSPDISPNAME>{escape(names[i])}</DSPDISPNAME></DSPACCNAME>" if i < len(names) else ""
        )
        if i >= len(qtys):
            qty = ""
        elif qtys[i] is None:
            qty = "<DSPSTKINFO><DSPCLQTY/></DSPSTKINFO>"
        else:
            qty = f"<DSPSTKINFO><DSPCLQTY>{escape(qtys[i])}</DSPCLQTY></DSPSTKINFO>"
        items += f"<TALLYMESSAGE>{name}{qty}</TALLYMESSAGE>"
    return (
        f'<?xml version="1.0" encoding="{declared}"?><ENVELOPE><BODY><DESC><STATICVARIABLES>'
        f'<SVFROMDATE TYPE="Date">1-Apr-2025</SVFROMDATE><SVTODATE TYPE="Date">30-Jun-2025</SVTODATE>'
        f"<STOCKGODOWNNAME>{escape(godown)}</STOCKGODOWNNAME></STATICVARIABLES></DESC>"
        f"<DATA>{items}</DATA></BODY></ENVELOPE>"
    )


def test_made_up_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "Main_Location.xml": stock_file(["OUD OIL", "MUSK & AMBER", "ROSE"], [" 5 pcs", None, " 7 pcs"]).encode("utf-8"),
        "branch_a.xml": b"\xff\xfe" + stock_file(["oud_oil", "ROSE"], [" 2 pcs", "(-)3 pcs"], "Branch A", "UTF-16").encode("utf-16-le"),
        "Branch_B.xml": stock_file(["MUSK & AMBER", "ROSE"], [" 4 pcs"], "Branch B").encode("utf-8"),
        "notes.txt": b"not an export",
    }
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    exports = {r.file_name: r for r in read_stock_files(spark, folder).collect()}
    assert sorted(exports) == ["Branch_B.xml", "Main_Location.xml", "branch_a.xml"]
    main = exports["Main_Location.xml"]
    assert main.item_names == ["OUD OIL", "MUSK & AMBER", "ROSE"] and main.closing_qtys == [" 5 pcs", "", " 7 pcs"]
    assert main.godown_name == "Main Location" and main.to_date == "30-Jun-2025"
    assert exports["branch_a.xml"].item_names == ["oud_oil", "ROSE"]
    got = {(r.product, r.location): r.current_stock for r in load_stock(read_stock_files(spark, folder)).collect()}
    assert got == {
        ("OUD OIL", "Main Location"): 5.0,
        ("MUSK  AMBER", "Main Location"): 0.0,
        ("ROSE", "Main Location"): 7.0,
        ("OUD OIL", "Branch A"): 2.0,
        ("ROSE", "Branch A"): 3.0,
        ("MUSK  AMBER", "Branch B"): 4.0,
    }


def test_round_trip_of_the_stock_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/stock_exports.parquet")
    rows = table.select("file_name", "godown_name", "item_names", "closing_qtys").collect()
    files = [
        (r.file_name, bytearray(stock_file(r.item_names, r.closing_qtys, r.godown_name).encode("utf-8")))
        for r in rows
    ]
    frame = spark.createDataFrame(files, "file_name string, content binary")
    expected = {tuple(r) for r in load_stock(table).collect()}
    got = {tuple(r) for r in load_stock(scan_stock_xml(frame)).collect()}
    assert got == expected and len(got) > 0


def test_names_with_references(spark):
    text = stock_file(["X"], [" 5 pcs"]).replace(">X<", ">CAF&#201; &#38; <![CDATA[B & C]]> &lt;D&#4;<")
    row = scan_stock_xml(spark.createDataFrame([("Shop.xml", text.encode())], "file_name string, content binary")).first()
    assert row.item_names == ["CAFÉ & B & C <D"] and row.closing_qtys == [" 5 pcs"]
