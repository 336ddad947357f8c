"""Quarter filtering for ERP jobs. The ERP stores UTC timestamps, but its reports use local quarters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.periods import in_local_days
from tradeloom.parameters import parse_quarter_bounds
from tradeloom.sources.inputs import read_input


def read_erp_lines(
    spark: SparkSession, inputs: str, quarters: str, as_of: date
) -> DataFrame:
    """Read the flat export lines with an order date in the given local ``quarters``, or every line for ``all``."""
    lines = read_input(spark, inputs, "erp_lines")
    date_bounds = parse_quarter_bounds(quarters, as_of)
    return (
        lines
        if date_bounds is None
        else lines.filter(in_local_days("ordered_at", *date_bounds))
    )
