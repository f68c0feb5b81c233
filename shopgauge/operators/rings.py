"""Detection of shop rings that share waybill numbers."""

from pyspark.sql import DataFrame

from shopgauge.functions.shipping import VALID_WAYBILL
from shopgauge.functions.sql import named
from shopgauge.operators.graphs import connected_components
from shopgauge.operators.joins import join_summary
from shopgauge.session import materialize


def find_waybill_rings(sales_orders: DataFrame) -> DataFrame:
    """Assign each shop that shares a waybill to its ring (connected component).

    Shops sharing a waybill are linked to the one with the lowest ID rather than pairwise, so the
    number of edges grows linearly with the number of shops using that waybill.
    """
    shipments = sales_orders.where(f"{VALID_WAYBILL} AND shop_id IS NOT NULL")
    shared_waybills = materialize(
        shipments.groupBy("express_id")
        .agg(*named(first_shop="min(shop_id)", last_shop="max(shop_id)"))
        .where("first_shop < last_shop")
    )
    edges = materialize(
        join_summary(shipments, shared_waybills, ["express_id"])
        .select("express_id", "shop_id", "first_shop")
        .distinct()
    )
    members = connected_components(edges, "shop_id", "first_shop").selectExpr(
        "node AS shop_id", "component AS ring_id"
    )
    ring_sizes = members.groupBy("ring_id").agg(*named(ring_size="count(*)"))
    waybill_counts = edges.groupBy("shop_id").agg(*named(shared_waybills="count(*)"))
    return (
        join_summary(members, ring_sizes, ["ring_id"])
        .join(waybill_counts, "shop_id")
        .select("shop_id", "ring_id", "ring_size", "shared_waybills")
    )
