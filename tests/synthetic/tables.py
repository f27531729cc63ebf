"""Generate the demo retailer's five input tables as DataFrames built on ``spark.range``.

Random values are derived from a hash of the seed and the row key, so the tables are mutually
consistent without joins and reproducible on any cluster.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    explode,
    floor,
    format_string,
    hour,
    isnull,
    least,
    lit,
    log,
    make_dt_interval,
    sequence,
    when,
)

from tillwise.functions.clock import is_weekend
from tillwise.functions.draws import KeyedRandom
from tillwise.rules import (
    ADDON_CATEGORIES,
    ADDON_CLASS,
    AFTERNOON_FROM_HOUR,
    ANCHOR_CLASS,
    ANCHOR_FAMILIES,
    IMPULSE_FAMILIES,
    SEED,
)
from tests.synthetic import profile

_FAMILIES = [*ANCHOR_FAMILIES, *ADDON_CATEGORIES]
_FIRST_STORE_ID = 1101
_RECEIPT_IDS_PER_STORE_DAY = 10_000


@dataclass(frozen=True)
class DemoRetailer:
    """Generator for retail data of configurable size, using the distributions in :mod:`.profile`."""

    spark: SparkSession
    start: dt.date
    days: int = 60
    stores: int = 1
    members: int = 6000
    products_per_family: int = 50
    seed: int = SEED

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables, keyed by name."""
        return {
            "receipt_lines": self.receipt_lines(),
            "products": self.products(),
            "loyalty_members": self.loyalty_members(),
            "restaurant_orders": self.restaurant_orders(),
            "campaigns": self.campaigns(),
        }

    def products(self) -> DataFrame:
        """Generate the product catalog, with a contiguous ID range for each family."""
        rng = self._draws("id")
        family_size = self.products_per_family
        family = lit(_FAMILIES)[floor(col("id") / family_size)]
        is_anchor = family.isin(*ANCHOR_FAMILIES)
        price = when(is_anchor, rng.integer("price", *profile.ANCHOR_PRICES)).otherwise(
            rng.integer("price", *profile.ADDON_PRICES)
        )
        return self.spark.range(len(_FAMILIES) * family_size).select(
            (col("id") + profile.FIRST_PRODUCT_ID).alias("product_id"),
            family.alias("family"),
            when(is_anchor, ANCHOR_CLASS).otherwise(ADDON_CLASS).alias("size_class"),
            format_string("%.3s-%03d", family, col("id") % family_size + 1).alias(
                "sku"
            ),
            price.cast("double").alias("price"),
            F.round(price * rng.uniform("margin", *profile.MARGIN_SHARE), 2).alias(
                "margin"
            ),
        )

    def loyalty_members(self) -> DataFrame:
        """Generate loyalty members with sequential IDs starting at 1."""
        rng = self._draws("loyalty_id")
        # The sum of two exponential draws has a gamma distribution of shape 2.
        distance = -profile.DISTANCE_SCALE_KM * log(
            rng.uniform("out") * rng.uniform("back")
        )
        return (
            self.spark.range(1, self.members + 1)
            .toDF("loyalty_id")
            .withColumn("home_distance_km", F.round(distance, 1))
            .withColumn("household_size", self._household_size())
        )

    def trips(self) -> DataFrame:
        """Generate one row per receipt. ``anchor`` is the anchor family, or null for casual trips."""
        day_rng = self._draws("id")
        trip_rng = self._draws("receipt_id")
        weekend_factor = when(is_weekend("date"), profile.WEEKEND_FACTOR).otherwise(1)
        visits = day_rng.integer("visits", *profile.DAILY_VISITS) * weekend_factor
        num_receipts = floor(
            visits * day_rng.uniform("buyers", *profile.CONVERSION_RATE)
        )
        base_id = col("id") * _RECEIPT_IDS_PER_STORE_DAY
        minute_of_day = trip_rng.choice(
            "hour", profile.CHECKOUT_HOUR_WEIGHTS
        ) * 60 + trip_rng.integer("minute", 0, 60)
        is_planned = trip_rng.uniform("planned") < profile.PLANNED_TRIP_SHARE
        num_addons = trip_rng.choice("addons", profile.ADDON_LINE_COUNT_WEIGHTS)
        num_lines = when(
            is_planned,
            1
            + num_addons
            + trip_rng.choice("impulses", profile.IMPULSE_LINE_COUNT_WEIGHTS),
        )
        return (
            self.spark.range(self.days * self.stores)
            .withColumn("date", lit(self.start) + (col("id") / self.stores).cast("int"))
            .withColumn(
                "receipt_id", explode(sequence(base_id + 1, base_id + num_receipts))
            )
            .select(
                "receipt_id",
                (col("id") % self.stores + _FIRST_STORE_ID).alias("store_id"),
                _add_minutes(col("date").cast("timestamp_ntz"), minute_of_day).alias(
                    "ts"
                ),
                trip_rng.integer("member", 1, self.members + 1).alias("loyalty_id"),
                when(is_planned, trip_rng.one_of("anchor", ANCHOR_FAMILIES)).alias(
                    "anchor"
                ),
                num_addons.alias("addons"),
                num_lines.otherwise(
                    trip_rng.choice("casual", profile.CASUAL_LINE_COUNT_WEIGHTS)
                ).alias("lines"),
            )
        )

    def receipt_lines(self) -> DataFrame:
        """Generate receipt lines. Planned trips list the anchor, then add-ons, then impulse items."""
        rng = self._draws("receipt_id", "line")
        line_index = col("line")
        addon_family = _sample_family_by_affinity(
            rng, ADDON_CATEGORIES, profile.ADDON_AFFINITY_SHARE
        )
        family = (
            when(isnull("anchor"), rng.choice("family", profile.CASUAL_FAMILY_WEIGHTS))
            .when(line_index == 0, col("anchor"))
            .when(line_index <= col("addons"), addon_family)
            .otherwise(
                _sample_family_by_affinity(
                    rng, IMPULSE_FAMILIES, profile.IMPULSE_AFFINITY_SHARE
                )
            )
        )
        family_offset = (
            array_position(lit(_FAMILIES), family) - 1
        ) * self.products_per_family
        product_index = family_offset + rng.integer(
            "product", 0, self.products_per_family
        )
        return (
            self.trips()
            .withColumn("line", explode(sequence(lit(0), col("lines") - 1)))
            .withColumn("product_id", product_index + profile.FIRST_PRODUCT_ID)
            .withColumn("qty", rng.choice("qty", profile.QUANTITY_WEIGHTS))
            .drop("anchor", "addons", "lines", "line")
        )

    def restaurant_orders(self) -> DataFrame:
        """Generate post-checkout meal orders for a sample of trips, reusing receipt IDs as order IDs."""
        rng = self._draws("receipt_id")
        delay = rng.integer("delay", *profile.MEAL_DELAY_MINUTES)
        candidate_dishes = [
            rng.one_of(f"dish {n}", profile.MENU) for n in profile.DISH_COUNT_WEIGHTS
        ]
        dishes = F.slice(
            array(*candidate_dishes),
            1,
            rng.choice("dishes", profile.DISH_COUNT_WEIGHTS),
        )
        meal_trips = self.trips().filter(rng.uniform("hungry") < self._meal_chance())
        return meal_trips.select(
            col("receipt_id").alias("order_id"),
            "store_id",
            _add_minutes(col("ts"), delay).alias("ts"),
            "loyalty_id",
            array_join(dishes, ";").alias("menu_items"),
            F.round(rng.uniform("bill", *profile.MEAL_VALUE), 2).alias("basket_value"),
        )

    def campaigns(self) -> DataFrame:
        """Generate the campaign calendar. No campaign starts in the last week."""
        rng = self._draws("id")
        families = list(profile.PROMOTED_FAMILIES)
        start = lit(self.start) + rng.integer("start", 0, max(1, self.days - 7)).cast(
            "int"
        )
        end = start + rng.integer("length", *profile.CAMPAIGN_DAYS).cast("int")
        return self.spark.range(len(families) * profile.CAMPAIGNS_PER_FAMILY).select(
            lit(families)[col("id") % len(families)].alias("family"),
            start.cast("string").alias("start_date"),
            end.cast("string").alias("end_date"),
            rng.one_of("offer", profile.OFFERS).alias("campaign_type"),
        )

    def _draws(self, *keys: str) -> KeyedRandom:
        return KeyedRandom(self.seed, keys)

    def _household_size(self) -> Column:
        return self._draws("loyalty_id").choice(
            "household", profile.HOUSEHOLD_SIZE_WEIGHTS
        )

    def _meal_chance(self) -> Column:
        def capped_uplift(count: Column, per_unit: float, cap: float = 1.0) -> Column:
            return least(count.cast("int") * per_unit, lit(cap))

        planned_prob = profile.PLANNED_MEAL_PROB + (
            capped_uplift(col("lines"), *profile.MEAL_PROB_PER_LINE)
            + capped_uplift(
                self._household_size() - 1, *profile.MEAL_PROB_PER_COMPANION
            )
            + capped_uplift(
                hour("ts") >= AFTERNOON_FROM_HOUR, profile.MEAL_PROB_AFTERNOON_UPLIFT
            )
            + capped_uplift(is_weekend("ts"), profile.MEAL_PROB_WEEKEND_UPLIFT)
        )
        capped_prob = least(planned_prob, lit(profile.MAX_MEAL_PROB))
        return when(isnull("anchor"), profile.CASUAL_MEAL_PROB).otherwise(capped_prob)


def _add_minutes(ts: Column, minutes: Column) -> Column:
    return ts + make_dt_interval(mins=minutes.cast("int"))


def _sample_family_by_affinity(
    rng: KeyedRandom, families: Sequence[str], affinity_share: float
) -> Column:
    """Sample one of ``families`` from a mixture of the anchor's affinity weights and a uniform distribution."""
    uniform_weight = (1 - affinity_share) / len(families)
    branches = []
    for anchor, weights in profile.ADDON_AFFINITY.items():
        affinity = dict(zip(ADDON_CATEGORIES, weights, strict=True))
        scale = affinity_share / sum(affinity[name] for name in families)
        mixture = {name: uniform_weight + scale * affinity[name] for name in families}
        branches.append(when(col("anchor") == anchor, rng.choice("family", mixture)))
    return coalesce(*branches)
