"""Connected components of an edge list, by hooking and pointer jumping."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.plans.staging import stage, stage_counted


def with_endpoint_columns(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the vertex columns of both endpoints, prefixed with `src_` and `dst_`."""
    for endpoint in ("dst", "src"):
        renamed = vertices.toDF(
            *[
                endpoint if name == "id" else f"{endpoint}_{name}"
                for name in vertices.columns
            ]
        )
        edges = edges.join(renamed, endpoint, how)
    return edges


def compose_label_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Compose two mappings from `id` to `label`, where `next_mapping` remaps some of the labels in `mapping`."""
    joined = mapping.join(
        next_mapping.selectExpr("id AS label", "label AS final"), "label", "left"
    )
    return joined.selectExpr("id", "coalesce(final, label) AS label")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `id` that is the `src` or `dst` of an edge, with the smallest id in its component as `label`.

    Every vertex hooks onto its smallest neighbour, and each resulting tree is contracted to one vertex for the next
    pass. Two passes at least halve the vertices that still have edges, so the number of passes is logarithmic
    regardless of path length.
    """
    mappings = []
    remaining = stage_counted(edges.select("src", "dst"))
    while remaining.count or not mappings:
        candidate_labels = remaining.rows.selectExpr(
            "explode(array(src, dst)) AS id", "least(src, dst) AS label"
        )
        mappings.append(
            _resolve_roots(
                stage(candidate_labels.groupBy("id").agg(F.min("label").alias("label")))
            )
        )
        label_cols = "src_label", "dst_label"
        cross_edges = with_endpoint_columns(remaining.rows, mappings[-1]).where(
            "src_label != dst_label"
        )
        remaining = stage_counted(
            cross_edges.select(F.least(*label_cols), F.greatest(*label_cols))
            .toDF("src", "dst")
            .distinct()
        )
    return reduce(
        lambda acc, mapping: compose_label_mappings(mapping, acc), reversed(mappings)
    )


def _resolve_roots(forest: DataFrame) -> DataFrame:
    """Replace each vertex's parent (`label`) with the root of its tree. Each pointer jump halves the depth."""
    while True:
        with_grandparent = forest.join(
            forest.selectExpr("id AS label", "label AS grandparent"), "label"
        )
        staged = stage_counted(
            with_grandparent, moved=F.expr("count_if(label != grandparent)")
        )
        forest = staged.rows.selectExpr("id", "grandparent AS label")
        if not staged.measures["moved"]:
            return forest
