"""Group permits that refer to the same property."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.keys import permit_key
from lotline.functions.text import is_blank
from lotline.operators.components import with_components
from lotline.operators.partitioning import skew_join
from lotline.sources.scratch import materialize


def property_groups(permits: DataFrame) -> DataFrame:
    """Return `base_id, group_id, n_permits`, grouping permits transitively by shared address or parcel number.

    Addresses and parcels are the graph's nodes and permits are its edges, so all permits for one
    campus deduplicate to a single edge. Addresses without a number or street create no edges, nor
    do parcel numbers without a digit, which are placeholders.
    """
    address = F.when(
        ~is_blank("addr_number") & ~is_blank("street"),
        F.concat(F.lit("a"), permit_key()),
    )
    parcel = F.expr("IF(parcel_no RLIKE '[0-9]', 'p' || parcel_no, NULL)")
    edges = permits.select("base_id", parcel.alias("parcel"), address.alias("address"))
    nodes = edges.selectExpr(
        "base_id", "coalesce(parcel, address, string(base_id)) AS node"
    )
    members = materialize(
        with_components(nodes, "node", edges.select("parcel", "address")).drop("node")
    )
    groups = members.groupBy("component").agg(
        F.min("base_id").alias("group_id"), F.count("*").alias("n_permits")
    )
    return skew_join(members, groups, "component").drop("component")
