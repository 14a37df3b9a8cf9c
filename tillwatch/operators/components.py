"""Connected components of an undirected graph, by randomised contraction.

Each iteration replaces every node with the lowest-hash member of its neighbourhood. This never
merges separate components or adds an edge, and it removes a constant fraction of the nodes on
average, so even a long chain converges in a logarithmic number of iterations (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.staging import StagedDataFrame, stage, refresh_size_estimate

_STEPS_PER_ESTIMATE = 5
# Early iterations rank by node id, which immediately contracts a star centred on its lowest id.
_STEPS_BY_ID = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``component``, identified by the id of one of its members.

    ``edges`` has two columns of node ids. Nodes that have only self-loops are omitted.
    """
    remaining_edges = stage(_deduplicate_edges(edges))
    mappings: list[StagedDataFrame] = []
    while remaining_edges.row_count:
        mappings.append(
            stage(_select_representatives(remaining_edges.rows, len(mappings)))
        )
        remaining_edges = stage(_contract_edges(remaining_edges.rows, mappings[-1]))
        if len(mappings) % _STEPS_PER_ESTIMATE == 0:
            remaining_edges = refresh_size_estimate(remaining_edges)
    if not mappings:
        return remaining_edges.rows.toDF("node", "component")

    # The mappings shrink each iteration, so composing in reverse keeps all but one join small.
    labels = mappings.pop()
    while mappings:
        relabelled = _relabel_nodes(
            mappings.pop().rows.toDF("member", "label"), "label", labels
        )
        labels = stage(relabelled.toDF("node", "component"))
    return labels.rows


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    return (
        edges.select(
            F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
        )
        .filter(F.col("low") != F.col("high"))
        .distinct()
    )


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        priority = (
            F.col(endpoint)
            if iteration < _STEPS_BY_ID
            else F.xxhash64(F.lit(f"step {iteration}"), endpoint)
        )
        return F.struct(priority.alias("hash"), F.col(endpoint).alias("id"))

    return (
        edges.withColumn(
            "winner", F.least(build_sort_key("low"), build_sort_key("high"))
        )
        .select(F.explode(F.array("low", "high")).alias("node"), "winner.*")
        .groupBy("node")
        .agg(F.min_by("id", "hash").alias("component"))
    )


def _contract_edges(edges: DataFrame, representatives: StagedDataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        edges = _relabel_nodes(edges, endpoint, representatives)
    return _deduplicate_edges(edges)


def _relabel_nodes(df: DataFrame, column: str, labels: StagedDataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unmatched ids unchanged."""
    labelled = lookup_join(df.withColumnRenamed(column, "node"), labels, ["node"])
    return labelled.withColumn(column, F.coalesce("component", "node")).select(
        *df.columns
    )
