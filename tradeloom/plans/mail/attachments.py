"""Deduplicate email attachments by content and route them to folders using filing rules."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    octet_length,
    posexplode,
    right,
    sha2,
    struct,
    substring,
    when,
)

from tradeloom.catalog import job
from tradeloom.errors import InputError
from tradeloom.execution import materialize
from tradeloom.functions.names import folder_label, safe_file_name
from tradeloom.functions.text import first_match, or_else
from tradeloom.operators.joins import anti_join, match
from tradeloom.paths import ClusterPath
from tradeloom.plans.mail.links import UNSORTED_ROUTE
from tradeloom.sinks.journals import Journal
from tradeloom.sinks.named_files import save_files
from tradeloom.sinks.outputs import OutputFolder
from tradeloom.sources.inputs import read_input

# File systems limit names to 255 bytes, and one character can take up to four bytes.
_MAX_STORED_NAME_BYTES = 220


@dataclass(frozen=True)
class FilingRule:
    """Routes an attachment to ``folder`` if all three regular expressions find a match, ignoring case."""

    folder: str
    sender: str = ""
    subject: str = ""
    safe_name: str = ""

    def applies(self) -> Column:
        sender_matches, subject_matches, name_matches = (
            or_else(column).rlike(f"(?i){getattr(self, column)}")
            for column in ("sender", "subject", "safe_name")
        )
        return sender_matches & subject_matches & name_matches


DEFAULT_RULES = (
    FilingRule("stock", sender="portal@|reports@", subject="stock"),
    FilingRule("sell_out", subject="^sell out", safe_name=r"\.csv\z"),
    FilingRule("finance", sender="finance@"),
)


@job
def mail_attachment_filing(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    rules_file: str | None = None,
) -> DataFrame:
    """Save each distinct attachment once, under a sanitized name, in the folder of the first matching rule.

    Files are written to ``attachments/<folder>/<hash prefix>-<name>`` to avoid name collisions. Hashes
    are recorded in ``filed_attachments`` after the files are written, so later runs skip them.
    ``rules_file`` is a JSON list of objects with the fields of ``FilingRule``.
    """
    output_folder = OutputFolder(spark, output)
    rules = (
        DEFAULT_RULES
        if rules_file is None
        else parse_filing_rules(ClusterPath(spark, rules_file).read_text())
    )
    attachments = extract_attachments(read_input(spark, inputs, "report_mails"))
    filing_plan = materialize(build_filing_plan(attachments, rules), "plan")

    journal = Journal(output_folder, "filed_attachments")
    new_attachments = anti_join(
        filing_plan, journal.read(filing_plan.schema), ["sha256"]
    ).withColumn("path", _stored_path())
    target_paths = new_attachments.select("mail_id", "attachment_no", "path")
    # Payloads are written by the tasks that read them; a duplicate email row is skipped as its file already exists.
    save_files(
        match(attachments, target_paths, ["mail_id", "attachment_no"]),
        output_folder.path / "attachments",
    )
    journal.append(new_attachments)
    return filing_plan


def parse_filing_rules(text: str) -> list[FilingRule]:
    try:
        return [FilingRule(**rule) for rule in json.loads(text)]
    except (TypeError, ValueError) as error:
        raise InputError(f"the filing rules cannot be read: {error}") from error


def extract_attachments(emails: DataFrame) -> DataFrame:
    exploded = emails.select(
        "*", posexplode("attachments").alias("offset", "attachment")
    )
    return exploded.selectExpr(
        "mail_id",
        "received_at",
        "sender",
        "subject",
        "offset + 1 AS attachment_no",
        "attachment.*",
    ).filter("payload IS NOT NULL")


def build_filing_plan(
    attachments: DataFrame, rules: Sequence[FilingRule] = DEFAULT_RULES
) -> DataFrame:
    """Return one row per distinct payload, named and routed by its first occurrence.

    Payloads are hashed before aggregation to keep them out of the shuffle.
    """
    metadata_columns = (
        "received_at",
        "mail_id",
        "attachment_no",
        "file_name",
        "sender",
        "subject",
    )
    occurrences = attachments.select(
        sha2("payload", 256).alias("sha256"), *metadata_columns
    ).distinct()
    deduplicated = occurrences.groupBy("sha256").agg(
        F.min(struct(*metadata_columns)).alias("first"), count("*").alias("copies")
    )
    with_safe_name = deduplicated.select("sha256", "first.*", "copies").withColumn(
        "safe_name", safe_file_name("file_name")
    )
    destination = first_match(
        [(rule.applies(), rule.folder) for rule in rules], UNSORTED_ROUTE
    )
    return with_safe_name.select(
        "sha256",
        "mail_id",
        "attachment_no",
        "safe_name",
        destination.alias("dest_folder"),
        "copies",
    )


def _stored_path() -> Column:
    within_limit = octet_length("safe_name") <= _MAX_STORED_NAME_BYTES
    file_name = when(within_limit, col("safe_name")).otherwise(
        right("safe_name", lit(_MAX_STORED_NAME_BYTES // 4))
    )
    return concat(
        folder_label("dest_folder"),
        lit("/"),
        substring("sha256", 1, 24),
        lit("-"),
        file_name,
    )
