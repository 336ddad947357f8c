"""Tests for the jobs that process report emails. All senders, links and attachments are synthetic."""

import json
import re
from datetime import datetime
from html.parser import HTMLParser
from urllib.parse import unquote, urlsplit

import pytest

from tests.support import (
    list_published_folders,
    list_part_files,
    read_published_column,
    read_input_rows,
    values,
    write,
)
from tradeloom.errors import InputError
from tradeloom.functions.links import ASSET_EXTENSIONS, NOISE_HOSTS, OPT_OUT_HINTS
from tradeloom.plans.mail.attachments import mail_attachment_filing
from tradeloom.plans.mail.links import report_download_plan, report_link_collection

EDGE_CASE_BODIES = [
    "<a title='x > href=\"https://no.example\"' data-href='https://no.example' HREF = https://a.example/1>x</a>",
    '<A\nhref=" https://a.example/2?a=1&#38;b=2. " originalsrc="">https://a.example/3,</A>'
    '<abbr href="https://no.example">',
    '<!-- <a href="https://no.example">https://no.example</a> --> 1 < 2 https://a.example/4<br>tail',
    "(https://a.example/5). 'http://a.example/6'\xa0https://a.example/5 ftp://no.example "
    "<img src='https://no.example'>",
    '<a href="https://x.safelinks.example/?url=https%3A%2F%2Fcdn.example%2Fx"><a href="HTTPS://a.example/7"/>',
    "<p>" + "word " * 40_000 + "https://a.example/last</p>",
]


def make_mail_row(hour=8, day=25, sender="portal@a.example", **fields):
    return {"received_at": datetime(2026, 9, day, hour), "sender": sender, **fields}


class ReferenceLinkParser(HTMLParser):
    """Collect candidate links from an email body using Python's built-in HTML parser."""

    def __init__(self, body):
        super().__init__()
        self.anchors, self.bare = [], []
        self.feed(body)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.anchors.append(
                dict(attrs).get("originalsrc") or dict(attrs).get("href") or ""
            )

    def handle_data(self, data):
        self.bare += re.findall(r"""https?://[^\s<>"']+""", data)


def extract_reference_links(body):
    parser, links = ReferenceLinkParser(body), []
    for url in (
        candidate.strip().rstrip(".,;)") for candidate in parser.anchors + parser.bare
    ):
        if not url.lower().startswith(("http://", "https://")):
            continue
        redirect_targets = [
            param[4:]
            for param in urlsplit(url).query.split("&")
            if param.startswith("url=") and param[4:]
        ]
        if urlsplit(url).hostname.endswith("safelinks.example") and redirect_targets:
            url = unquote(redirect_targets[0])
        parts = urlsplit(url.lower())
        is_noise = (
            f".{parts.hostname}".endswith(tuple(f".{host}" for host in NOISE_HOSTS))
            or any(hint in url.lower() for hint in OPT_OUT_HINTS)
            or parts.path.endswith(
                tuple(f".{extension}" for extension in ASSET_EXTENSIONS)
            )
        )
        if not is_noise and url not in links:
            links.append(url)
    return links


def test_extracted_links_match_reference_html_parser(spark, rough, inputs):
    def get_route(url):
        routes = {
            "by_branch_Stok": "stock",
            "by_branch_Selling_Out": "sell_out_branch",
            "_All_Store": "sell_out_store",
        }
        return next(
            (name for marker, name in routes.items() if marker in url), "Unsorted"
        )

    mails = read_input_rows(rough, "report_mails") + [
        make_mail_row(mail_id=-n, body_html=body)
        for n, body in enumerate(EDGE_CASE_BODIES)
    ]
    expected = {
        (row["mail_id"], n, url, get_route(url))
        for row in mails
        for n, url in enumerate(extract_reference_links(row["body_html"] or ""), 1)
    }
    assert values(report_link_collection(spark, inputs(report_mails=mails))) == sorted(
        expected
    )


def test_rerun_processes_only_new_mails(spark, inputs, output):
    input_dir = inputs(
        report_mails=[
            make_mail_row(body_html="https://a.example/by_branch_Stok"),
            make_mail_row(body_html="no link"),
        ]
    )
    report_link_collection(spark, input_dir, str(output))
    first_run_files = list_part_files(output / "report_links")
    report_link_collection(spark, input_dir, str(output))
    assert list_part_files(output / "report_links") == first_run_files

    inputs.add(
        input_dir, report_mails=[make_mail_row(body_html="https://a.example/other")]
    )
    assert values(
        report_link_collection(spark, input_dir, str(output)), "mail_id", "route"
    ) == [
        (1, "stock"),
        (3, "Unsorted"),
    ]
    assert sorted(
        path.parent.name for path in list_part_files(output / "report_links")
    ) == [
        "to=Unsorted",
        "to=none",
        "to=stock",
    ]


def test_download_plan_keeps_latest_link_per_report(spark, inputs):
    def make_url(name, ticket=1):
        return f"https://files.example/out/{name}?ticket=a/{ticket}"

    mails = [
        make_mail_row(day=20, body_html=make_url("by_branch_Stok_1")),
        make_mail_row(
            12, 24, "PORTAL@a.example", body_html=make_url("by_branch_Stok_1", 2)
        ),
        make_mail_row(13, body_html=make_url("by_branch_Stok_1", 3)),
        make_mail_row(
            sender="portal@b.example",
            body_html=f"{make_url('by_branch_Stok_1')} {make_url('prices')}",
        ),
        make_mail_row(11, 24, body_html=make_url("by_branch_Stok_2")),
    ]
    downloaded_files = [
        {
            "dataset": "stock",
            "folder": "portal@b.example",
            "file_name": "by_branch_Stok_1",
        }
    ]
    plan_df = report_download_plan(
        spark, inputs(report_mails=mails, stored_files=downloaded_files)
    )
    assert values(plan_df, "sender", "url", "link_count", "verdict") == [
        ("portal@a.example", make_url("by_branch_Stok_1", 2), 2, "download"),
        ("portal@a.example", make_url("by_branch_Stok_2"), 1, "expired"),
        ("portal@b.example", make_url("by_branch_Stok_1"), 1, "collected"),
        ("portal@b.example", make_url("prices"), 1, "unroutable"),
    ]


def test_attachments_are_deduplicated_by_content_without_name_collisions(
    spark, inputs, tmp_path, output
):
    def make_mail_with_attachments(*payloads, name="../Stock é.CSV"):
        return make_mail_row(
            attachments=[
                {"file_name": name, "payload": payload} for payload in payloads
            ]
        )

    def read_saved_attachments():
        return sorted(
            (path.parent.name, path.read_bytes())
            for path in (output / "attachments").rglob("*")
            if path.is_file()
        )

    input_dir = inputs(
        report_mails=[
            make_mail_with_attachments(b"one", b"two", b"one", None),
            make_mail_with_attachments(b"", name="\N{GRINNING FACE}" * 200),
        ]
    )
    assert values(mail_attachment_filing(spark, input_dir, str(output)), "copies") == [
        1,
        1,
        2,
    ]
    assert read_saved_attachments() == [
        ("Unsorted", b""),
        ("Unsorted", b"one"),
        ("Unsorted", b"two"),
    ]

    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps(
            [
                {"folder": "finance", "sender": "finance@"},
                {"folder": "tables", "safe_name": r"\.csv$"},
            ]
        )
    )
    inputs.add(input_dir, report_mails=[make_mail_with_attachments(b"two", b"three")])
    mail_attachment_filing(spark, input_dir, str(output), rules_file=str(rules_path))
    assert read_saved_attachments() == [
        ("Unsorted", b""),
        ("Unsorted", b"one"),
        ("Unsorted", b"two"),
        ("tables", b"three"),
    ]
    assert len(read_published_column(output / "filed_attachments", "sha256")) == 4


def test_routes_can_be_configured(spark, inputs, output, tmp_path):
    input_dir = inputs(
        report_mails=[
            make_mail_row(
                body_html="https://a.example/promo_Stok https://a.example/by_branch_Stok"
            )
        ]
    )
    routes_path = write(
        tmp_path,
        "routes.json",
        json.dumps({"promotions": ["promo"], "any_stock": ["Stok"]}),
    )
    report_link_collection(spark, input_dir, str(output), routes_file=str(routes_path))
    (run_dir,) = (output / "report_links").glob("run=*")
    assert list_published_folders(run_dir) == ["to=any_stock", "to=promotions"]
    with pytest.raises(InputError, match="list of markers"):
        report_link_collection(
            spark,
            input_dir,
            routes_file=str(write(tmp_path, "bad.json", '{"stock": "Stok"}')),
        )


def test_named_html_entities_are_decoded_once(spark, inputs):
    encoded_url = "https&colon;&sol;&sol;a.example/by&lowbar;branch&lowbar;Stok?a&equals;&amp;sol;b"
    (row,) = report_link_collection(
        spark,
        inputs(
            report_mails=[make_mail_row(body_html=f'<a href="{encoded_url}">x</a>')]
        ),
    ).collect()
    assert (
        row.url == "https://a.example/by_branch_Stok?a=&sol;b"
        and row.route != "Unsorted"
    )
