"""Extract and route the signed report links that retail portals email instead of attaching files."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    expr,
    isnotnull,
    lower,
    posexplode_outer,
    struct,
    substring_index,
    transform,
    when,
)

from tradeloom.catalog import job
from tradeloom.errors import InputError
from tradeloom.functions.dates import timestamp_ntz_literal
from tradeloom.functions.links import (
    is_noise_url,
    is_web_url,
    extract_link_candidates,
    tidy_url,
    unwrap_redirect,
)
from tradeloom.functions.names import folder_label
from tradeloom.functions.text import classify, first_match
from tradeloom.operators.joins import anti_join, flag_matches
from tradeloom.parameters import DEFAULT_NOW
from tradeloom.paths import ClusterPath
from tradeloom.sinks.journals import Journal
from tradeloom.sinks.outputs import OutputFolder
from tradeloom.sources.inputs import read_input
from tradeloom.sources.schemas import LONG, build_schema

Routes = Mapping[str, Sequence[str]]

# The first route with a marker in the URL is used. Order matters: stock links may also contain "_All_Store".
ROUTE_MARKERS = {
    "stock": ("by_branch_Stok",),
    "sell_out_branch": ("by_branch_Selling_Out",),
    "sell_out_store": ("_All_Store",),
}
UNSORTED_ROUTE = "Unsorted"
LINK_TTL = timedelta(hours=24)


@job
def report_link_collection(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    routes_file: str | None = None,
) -> DataFrame:
    """Extract report links from email bodies, unwrap redirects, drop irrelevant URLs and route each link.

    Each run appends links from unprocessed emails to ``report_links``, partitioned by route. An email
    with no links gets one row with a null URL, so it is not reprocessed either. ``routes_file`` is a
    JSON object mapping each route to its list of markers, with the most specific route first.
    """
    routes = (
        ROUTE_MARKERS
        if routes_file is None
        else parse_routes(ClusterPath(spark, routes_file).read_text())
    )
    table = Journal(
        OutputFolder(spark, output),
        "report_links",
        to=when(isnotnull("route"), folder_label("route")),
    )
    processed_ids = table.read(build_schema("mail_id", mail_id=LONG))
    links = extract_mail_links(
        anti_join(
            read_input(spark, inputs, "report_mails"), processed_ids, ["mail_id"]
        ),
        routes,
    )
    table.append(links)
    return table.read(links.schema).filter("url IS NOT NULL")


@job
def report_download_plan(
    spark: SparkSession, inputs: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Decide for each linked report whether to download it now, and from which link.

    Closed periods are requested daily and resent under the same name, and two retail chains use the
    same names, so reports are keyed by sender, route and file name. A report is ``collected`` if it
    exists in the object store, with the route as dataset and the sender as folder.
    """
    emails = read_input(spark, inputs, "report_mails").filter(
        col("received_at") <= timestamp_ntz_literal(now)
    )
    links = extract_mail_links(emails, also=["sender", "received_at"]).filter(
        "url IS NOT NULL"
    )
    return plan_downloads(links, read_input(spark, inputs, "stored_files"), now)


def parse_routes(text: str) -> Routes:
    try:
        routes = json.loads(text)
        if not all(isinstance(markers, list) for markers in routes.values()):
            raise ValueError("every route needs a list of markers")
    except (AttributeError, ValueError) as error:
        raise InputError(f"the routes cannot be read: {error}") from error
    return routes


def extract_mail_links(
    emails: DataFrame, routes: Routes = ROUTE_MARKERS, also: Sequence[str] = ()
) -> DataFrame:
    """Return each email's distinct links, numbered in order, or one row with a null URL if it has none.

    Extraction uses array functions within each row. Duplicate email rows are removed afterwards,
    so only the links are shuffled, not the bodies.
    """
    web_urls = F.filter(
        transform(extract_link_candidates("body_html"), tidy_url), is_web_url
    )
    target_urls = transform(web_urls, lambda url: unwrap_redirect(url))
    report_urls = array_distinct(F.filter(target_urls, lambda url: ~is_noise_url(url)))
    links = emails.select(
        "mail_id", *also, posexplode_outer(report_urls).alias("offset", "url")
    )
    route = when(isnotnull("url"), classify("url", routes, UNSORTED_ROUTE))
    return links.distinct().select(
        "mail_id", expr("offset + 1 AS link_no"), "url", route.alias("route"), *also
    )


def plan_downloads(
    links: DataFrame, stored_files: DataFrame, now: datetime
) -> DataFrame:
    """Return each report's latest link, marked ``unroutable``, ``collected``, ``expired`` or ``download``."""
    file_name = substring_index(substring_index("url", "?", 1), "/", -1)
    reports = links.groupBy(
        lower("sender").alias("sender"), "route", file_name.alias("file_name")
    ).agg(
        count("*").alias("link_count"),
        F.max(struct("received_at", "mail_id", "url")).alias("newest"),
    )
    join_keys = {"dataset": "route", "folder": "sender", "file_name": "file_name"}
    collected_files = stored_files.filter(col("dataset").isin(*ROUTE_MARKERS))
    verdict = first_match(
        [
            (col("route") == UNSORTED_ROUTE, "unroutable"),
            (col("is_collected"), "collected"),
            (
                col("newest.received_at") < timestamp_ntz_literal(now - LINK_TTL),
                "expired",
            ),
        ],
        "download",
    )
    return flag_matches(reports, collected_files, join_keys, "is_collected").select(
        "sender",
        "route",
        "file_name",
        "link_count",
        "newest.*",
        verdict.alias("verdict"),
    )
