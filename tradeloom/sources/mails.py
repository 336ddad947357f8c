"""Read email messages stored as individual ``.eml`` files."""

from __future__ import annotations

import email
import email.policy
import html
from collections.abc import Iterator
from datetime import timezone
from email.message import EmailMessage
from email.utils import parseaddr

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructType

from tradeloom.execution import register_module_by_value
from tradeloom.functions.dates import to_utc_timestamp_ntz
from tradeloom.sources.payloads import decode_payloads
from tradeloom.sources.schemas import INPUT_SCHEMAS

register_module_by_value(__name__)


def decode_mails(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``payload`` into the ``report_mails`` columns.

    If the date header is missing or invalid, ``received_at`` falls back to the file modification time.
    Plain-text bodies are HTML-escaped so that link extraction works the same way for both body types.
    """
    emails_df = decode_payloads(
        files_df, _parse_mail, StructType(INPUT_SCHEMAS["report_mails"].fields[1:])
    )
    return emails_df.withColumn(
        "received_at", coalesce("received_at", to_utc_timestamp_ntz("file_time"))
    )


def _parse_mail(payload: bytes) -> Iterator[dict]:
    message = email.message_from_bytes(payload, policy=email.policy.default)
    # Use raw header values because the strict parsers fail on some malformed message IDs and addresses.
    raw_headers = {
        name.lower(): value.encode(errors="replace").decode().strip()
        for name, value in message.raw_items()
    }
    sent_at = getattr(message["date"], "datetime", None)
    yield {
        "message_key": raw_headers.get("message-id") or None,
        "received_at": (
            sent_at.astimezone(timezone.utc).replace(tzinfo=None)
            if sent_at and sent_at.tzinfo
            else sent_at
        ),
        "sender": parseaddr(raw_headers.get("from", ""))[1],
        "subject": message["subject"],
        "body_html": _body_to_html(message.get_body(("html", "plain"))),
        "attachments": [
            {"file_name": part.get_filename(), "payload": part.get_payload(decode=True)}
            for part in message.walk()
            if not part.is_multipart() and (part.is_attachment() or part.get_filename())
        ],
    }


def _body_to_html(body: EmailMessage | None) -> str | None:
    if body is None:
        return None
    try:
        text = body.get_content()
    except LookupError:
        text = body.get_payload(decode=True).decode(errors="replace")
    # Plain-text emails wrap URLs in angle brackets; the added space keeps the escaped bracket out of the URL.
    return (
        text
        if body.get_content_subtype() == "html"
        else html.escape(text.replace(">", " >"), quote=False)
    )
