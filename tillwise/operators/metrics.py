"""DataFrame operators for the core metrics, which are defined in :mod:`.views`."""

from pyspark.sql import DataFrame

from tillwise.operators.views import evaluate_view


def attach_metrics(lines: DataFrame, attached: DataFrame) -> DataFrame:
    """Compute the anchor receipt count and attach rate per anchor family and date.

    A receipt counts under every anchor family it contains, once for each date and card of its
    anchor lines. Rows with a null family or date have an attached count of zero.
    """
    purchases = evaluate_view("anchor_purchases", lines=lines, attached=attached)
    return evaluate_view("attach_metrics", purchases=purchases)


def attach_rate_fact(lines: DataFrame, attached: DataFrame) -> DataFrame:
    """Compute attach rates, counting a receipt once on each date of the family's anchor lines.

    Matches :func:`attach_metrics` when each receipt has a single date and card.
    """
    return evaluate_view("fct_attach_rate", lines=lines, attached=attached)


def addon_baseline(lines: DataFrame) -> DataFrame:
    """Compute each add-on product's units sold and its share of all add-on units, ``p_addon``."""
    return evaluate_view("addon_baseline", lines=lines)


def addon_lift(lines: DataFrame) -> DataFrame:
    """Compute lift: the share of an anchor family's receipts with an add-on, over its ``p_addon``.

    The denominator is a share of units, not of receipts, so a lift of 1 does not imply
    independence. Use it to rank products within a family.
    """
    return evaluate_view("addon_lift", lines=lines, baseline=addon_baseline(lines))


def restaurant_conversion(anchors: DataFrame, restaurant_day: DataFrame) -> DataFrame:
    """Compute anchor customers, their same-day restaurant conversions and spend for each date.

    Each day's baskets without a loyalty card count as a single customer who never converts.
    """
    return evaluate_view(
        "restaurant_conv", anchors=anchors, restaurant_day=restaurant_day
    )
