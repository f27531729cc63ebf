"""Publish the key metrics as gold views, which always reflect the current source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwise.functions.clock import CLOCK_ORIGIN
from tillwise.operators.views import render_view_sql
from tillwise.rules import ADDON_CLASS, ANCHOR_CLASS, ATTACH_MINUTES
from tillwise.sources.lakehouse import Lakehouse
from tillwise.sources.tables import get_table_relation

GOLD_VIEWS = ("attach_metrics", "addon_baseline", "addon_lift", "restaurant_conv")


def _render_subquery(view: str, **inputs: str | int) -> str:
    return f"({render_view_sql(view, lines='lines', **inputs)})"


@dataclass(frozen=True)
class ViewInputs:
    """SQL relations that the gold views read from.

    Each view combines ``receipt_lines`` and ``products`` once, in the ``lines`` CTE. By default,
    attached receipts and anchor purchases are derived from that CTE.
    """

    receipt_lines: str
    products: str
    restaurant_day: str | None = None
    attached: str = _render_subquery(
        "attached_receipts", window_seconds=ATTACH_MINUTES * 60
    )
    purchases: str = _render_subquery("anchor_purchases", attached=attached)
    anchors: str = "(SELECT * FROM lines WHERE is_anchor)"

    @classmethod
    def from_lakehouse(cls, lake: Lakehouse) -> "ViewInputs":
        """Create inputs that reference the persisted bronze and silver tables."""
        baskets_table = lake.silver.name("baskets")
        return cls(
            receipt_lines=lake.bronze.name("receipt_lines"),
            products=lake.silver.name("dim_products"),
            restaurant_day=lake.silver.name("restaurant_day"),
            purchases=_render_subquery(
                "stored_anchor_purchases", baskets=baskets_table
            ),
            anchors=baskets_table,
        )

    @classmethod
    def from_folder(cls, data_dir: str) -> "ViewInputs":
        """Create inputs that query the typed tables in ``data_dir`` in place, bypassing silver."""
        orders_relation = get_table_relation(data_dir, "restaurant_orders")
        return cls(
            receipt_lines=get_table_relation(data_dir, "receipt_lines"),
            products=get_table_relation(data_dir, "products"),
            restaurant_day=f"(SELECT *, CAST(ts AS DATE) AS date FROM {orders_relation})",
        )


def publish_gold_view(lake: Lakehouse, view: str, inputs: ViewInputs) -> DataFrame:
    """Create or replace a view from its SQL template in :mod:`.operators.views` and return it."""
    lines_sql = render_view_sql(
        "lines",
        **vars(inputs),
        anchor_class=ANCHOR_CLASS,
        addon_class=ADDON_CLASS,
        clock_origin=CLOCK_ORIGIN,
    )
    subquery = _render_subquery(
        view, **vars(inputs), baseline=_render_subquery("addon_baseline")
    )
    return lake.gold.publish_view(
        view, f"WITH lines AS ({lines_sql}) SELECT * FROM {subquery}"
    )
