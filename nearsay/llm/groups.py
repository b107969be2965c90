"""Connected component helpers for grouping linked rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators.components import connected_components
from nearsay.operators.joins import lookup_join
from nearsay.scratch import store


def find_components(links: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one link."""
    return store(
        connected_components(links).select(F.col("id").alias("node"), "component")
    )


def with_component_min(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Replace ``first`` with its minimum over each node's component. Nodes without a component are unchanged."""
    with_components = nodes.join(components, "node", "left")
    component_mins = (
        with_components.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("first").alias("smallest"))
    )
    keyed = with_components.withColumn("component", F.coalesce("component", "node"))
    return (
        lookup_join(keyed, component_mins, ["component"], "left")
        .withColumn("first", F.coalesce("smallest", "first"))
        .drop("component", "smallest")
    )
