"""Tests for ingesting workbooks and saved emails. All emails and corrupt files here are synthetic."""

import os
from datetime import datetime, timezone
from email.message import EmailMessage

from tests.support import read_input_rows, values, write
from tests.workbook_builder import RawCell, build_workbook
from tradeloom.plans.mail.links import extract_mail_links
from tradeloom.sources.inputs import read_input, find_unreadable_files
from tradeloom.sources.schemas import DISTRIBUTOR_COLUMNS


def test_distributor_workbook_round_trip_preserves_values_and_order(
    spark, rough, tmp_path
):
    workbooks, expected = {}, {}
    for row in read_input_rows(rough, "distributor_rows"):
        cells = [row[name] for name in DISTRIBUTOR_COLUMNS]
        sheets = workbooks.setdefault(f"{row['edition']}/{row['source_file']}", {})
        sheets.setdefault(row["sheet_name"], [DISTRIBUTOR_COLUMNS]).append(cells)
        sheet_key = (row["edition"], row["source_file"], row["sheet_name"])
        expected.setdefault(sheet_key, []).append(tuple(cell or None for cell in cells))
    for name, sheets in workbooks.items():
        write(tmp_path, f"distributor_rows/{name}", build_workbook(sheets))

    actual = {}
    for row in values(read_input(spark, str(tmp_path), "distributor_rows")):
        actual.setdefault(row[1:4], []).append(row[4:])
    assert actual == expected


def test_typed_cells_are_formatted_as_in_csv_export(spark, tmp_path):
    cases = [
        (40115.0, "40115"),
        (2.5, "2.5"),
        (1e-7, "0.0000001"),
        (True, "TRUE"),
        (datetime(2026, 9, 6), "2026-09-06"),
        (datetime(2026, 9, 6, 1, 30, 7), "2026-09-06 01:30:07"),
        (RawCell('t="d"><v>2026-09-06T00:00:00</v>'), "2026-09-06"),
        (RawCell('s="1"><v>1E+300</v>'), "1" + "0" * 300),
        (RawCell('t="e"><v>#DIV/0!</v>'), None),
        (RawCell('t="str"><f>A1</f><v>computed</v>'), "computed"),
        (
            RawCell(
                't="inlineStr"><is><r><t>two </t></r><r><t>runs</t></r><rPh><t>sound</t></rPh></is>'
            ),
            "two runs",
        ),
    ]
    padding = [None] * 27
    rows = [
        [],
        ["City", *padding, " Quantity "],
        *(["x", *padding, cell] for cell, _ in cases),
        [],
        ["last"],
    ]
    write(
        tmp_path,
        "ledger_rows/2026.xlsx",
        build_workbook({"delivery": rows, "return": []}),
    )
    actual = values(
        read_input(spark, str(tmp_path), "ledger_rows"), "row_id", "sheet", "quantity"
    )
    assert [row[1:] for row in actual] == [
        *(("delivery", text) for _, text in cases),
        ("delivery", None),
    ]


def test_product_master_reads_first_sheet_and_skips_corrupt_workbooks(
    spark, tmp_path, caplog
):
    header = [
        "ItemName",
        "Brand Group",
        "SubCategory",
        "Category",
        "Variant",
        "Product Name",
        "Type of Item",
    ]
    valid_workbook = build_workbook(
        {"Products": [header, list("abdcefg")], "Old": [header, ["retired"]]}
    )
    write(tmp_path, "product_master/a.xlsx", valid_workbook)
    write(tmp_path, "product_master/~$a.xlsx", valid_workbook)
    write(tmp_path, "product_master/b.csv", "item name\nfrom text\n")
    write(tmp_path, "product_master/cut.xlsx", valid_workbook[:-40])
    write(
        tmp_path,
        "product_master/torn.xlsx",
        build_workbook({"S": [header, ["early"], [RawCell('t="s"><v>99</v>')]]}),
    )

    master_df = read_input(spark, str(tmp_path), "product_master").drop("row_id")
    assert values(master_df) == [tuple("abcdefg"), ("from text", *[None] * 6)]
    assert (
        "cut.xlsx, BadZipFile" in caplog.text and "torn.xlsx, IndexError" in caplog.text
    )


def test_shop_export_is_read_once_with_or_without_csv_conversion(spark, tmp_path):
    write(tmp_path, "shop_orders/Mall/a.csv", "order_number\nconverted\n")
    write(
        tmp_path,
        "shop_orders/Mall/a.xlsx",
        build_workbook({"S": [["order_number"], ["twice"]]}),
    )
    write(
        tmp_path,
        "shop_orders/Mall/b.xlsx",
        build_workbook({"S": [["order_number"], ["unconverted"]]}),
    )
    write(tmp_path, "shop_orders/Mall/c.xlsx", "no workbook")
    orders_df = read_input(spark, str(tmp_path), "shop_orders")
    assert values(orders_df, "file_name", "order_number") == [
        ("a.csv", "converted"),
        ("b.csv", "unconverted"),
    ]
    assert values(
        find_unreadable_files(spark, str(tmp_path), "shop_orders"), "shop", "file_name"
    ) == [("Mall", "c.xlsx")]


def test_saved_emails_are_ingested_with_links_and_attachments(spark, tmp_path):
    message = EmailMessage()
    message["From"], message["Subject"] = "Portal <portal@chain.example>", "Stok café"
    message["Message-ID"], message["Date"] = (
        "<1@chain.example>",
        "Fri, 25 Sep 2026 06:00:00 +0700",
    )
    message.set_content("see the other part")
    message.add_alternative(
        '<a href="https://files.example/a?x=1&amp;y=2">report</a>', subtype="html"
    )
    message.add_attachment(
        b"\x00\xff", maintype="application", subtype="zip", filename="stok é.zip"
    )
    write(tmp_path, "report_mails/1.eml", message.as_bytes())
    malformed_eml = b"From: \xff\nDate: soon\nContent-Type: text/plain; charset=nope\n\nAt <https://files.example/b?a&lt;c>."
    saved_at = datetime(2026, 4, 5, 3, 30)
    os.utime(
        write(tmp_path, "report_mails/2.eml", malformed_eml),
        (0, saved_at.replace(tzinfo=timezone.utc).timestamp()),
    )

    emails_df = read_input(spark, str(tmp_path), "report_mails")
    assert values(emails_df.drop("body_html")) == [
        (
            1,
            "<1@chain.example>",
            datetime(2026, 9, 24, 23),
            "portal@chain.example",
            "Stok café",
            [("stok é.zip", b"\x00\xff")],
        ),
        (2, None, saved_at, "?", None, []),
    ]
    assert values(extract_mail_links(emails_df), "url") == [
        "https://files.example/a?x=1&y=2",
        "https://files.example/b?a&lt;c",
    ]
