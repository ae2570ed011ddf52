"""Connected components for graphs of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.storage import materialize

_PASSES_BY_VALUE = 2


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its component's representative node as ``label``.

    ``edge_list`` must have two columns of the same type. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): each node merges into the lowest-hash node in its neighbourhood, with a
    new hash per pass. Cliques contract in one pass and chains in a logarithmic number of passes.
    Stars, the usual shape of duplicate groups, would also take logarithmically many. The first
    passes therefore merge by minimum value, which contracts a star centred on its smallest node in
    one pass.
    """
    src, dst = map(F.col, edge_list.columns)
    bidirectional_edges = F.stack(F.lit(2), src, dst, dst, src).alias(
        "node", "neighbour"
    )
    edges = materialize(
        edge_list.where(src != dst).select(bidirectional_edges), "edges"
    )

    label_mappings = []
    while not edges.isEmpty():
        label_mappings.append(
            materialize(_choose_representatives(edges, len(label_mappings)), "merges")
        )
        edges = materialize(_contract_edges(edges, label_mappings[-1]), "edges")

    labels = edges.toDF("node", "label")
    for label_mapping in reversed(label_mappings):
        final_labels = labels.toDF("label", "final_label")
        labels = label_mapping.join(final_labels, "label", "left").select(
            "node", F.coalesce("final_label", "label").alias("label")
        )
    return labels


def _choose_representatives(edges: DataFrame, pass_index: int) -> DataFrame:
    candidates = edges.select(
        "node", F.explode(F.array("node", "neighbour")).alias("label")
    )
    min_by_hash = F.min_by(
        "label", F.struct(F.xxhash64(F.lit(pass_index), "label"), "label")
    )
    representative = F.min("label") if pass_index < _PASSES_BY_VALUE else min_by_hash
    return candidates.groupBy("node").agg(representative.alias("label"))


def _contract_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    return (
        edges.join(label_mapping, "node")
        .join(label_mapping.toDF("neighbour", "neighbour_label"), "neighbour")
        .where(F.col("label") != F.col("neighbour_label"))
        .select(
            F.col("label").alias("node"), F.col("neighbour_label").alias("neighbour")
        )
        .distinct()
    )
