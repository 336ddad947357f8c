"""Connected components by iterative graph contraction, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from tradeloom.execution import materialize


def connected_components(
    edges: DataFrame, components: DataFrame | None = None
) -> DataFrame:
    """Map each node ``id`` to the smallest id in its ``component``. That root node itself is omitted.

    ``edges`` has the columns ``left_id`` and ``right_id``; ``components`` is a previous result to extend.
    Each iteration attaches every node to its smallest lower-id neighbour and contracts the resulting
    trees. This takes a logarithmic number of iterations, each materialized to the shared folder.
    """
    while True:
        edges, edge_count = _materialize_and_count(
            _cross_component_edges(edges, components), lit(True)
        )
        if not edge_count:
            return (
                components if components is not None else edges.toDF("id", "component")
            )
        parents = edges.groupBy(col("right_id").alias("id")).agg(
            F.min("left_id").alias("component")
        )
        components = _resolve_roots(
            materialize(
                parents if components is None else components.union(parents), "hooks"
            )
        )


def with_component(
    df: DataFrame, components: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Add the component of ``id_column`` as ``output_column``, defaulting to the id itself if unmatched."""
    joined = df.join(
        components.toDF("_id", "_component"), col(id_column) == col("_id"), "left"
    )
    return joined.withColumn(output_column, coalesce("_component", id_column)).drop(
        "_id", "_component"
    )


def _cross_component_edges(edges: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is not None:
        for endpoint in ("left_id", "right_id"):
            edges = with_component(edges, components, endpoint, endpoint)
    ordered_ids = (
        "least(left_id, right_id) AS left_id",
        "greatest(left_id, right_id) AS right_id",
    )
    return edges.filter("left_id != right_id").selectExpr(*ordered_ids).distinct()


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping, which halves the tree depth on every iteration."""
    changed = True
    while changed:
        grandparents = with_component(parents, parents, "component", "above")
        grandparents, changed = _materialize_and_count(
            grandparents, expr("above != component")
        )
        parents = grandparents.selectExpr("id", "above AS component")
    return parents


def _materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized = materialize(
        df.observe(observation, count_if(condition).alias("rows")), "components"
    )
    return materialized, observation.get["rows"]
