"""Distribution parameters for the demo retailer. Dictionaries map outcomes to their weights."""

# Catalog: integer price ranges, and the range of the margin as a fraction of price.
FIRST_PRODUCT_ID = 1001
ANCHOR_PRICES = (49, 9999)
ADDON_PRICES = (9, 1499)
MARGIN_SHARE = (0.2, 0.6)

# Members: home distance follows a gamma distribution of shape 2 with this scale.
DISTANCE_SCALE_KM = 5
HOUSEHOLD_SIZE_WEIGHTS = {1: 0.25, 2: 0.35, 3: 0.2, 4: 0.15, 5: 0.05}

# Daily traffic per store and the distribution of checkout hours.
DAILY_VISITS = (800, 1600)
WEEKEND_FACTOR = 1.3
CONVERSION_RATE = (0.4, 0.7)
CHECKOUT_HOUR_WEIGHTS = {
    10: 0.04,
    11: 0.05,
    12: 0.06,
    13: 0.08,
    14: 0.12,
    15: 0.15,
    16: 0.16,
    17: 0.14,
    18: 0.10,
    19: 0.10,
}

# A planned trip's basket contains one anchor, some add-ons and some impulse items.
PLANNED_TRIP_SHARE = 0.35
ADDON_LINE_COUNT_WEIGHTS = {1: 0.2, 2: 0.4, 3: 0.3, 4: 0.1}
IMPULSE_LINE_COUNT_WEIGHTS = {1: 0.7, 2: 0.3}
QUANTITY_WEIGHTS = {1: 0.92, 2: 0.08}

# Each anchor family's affinity for CHAIRS, LAMPS, TEXTILES, KITCHENWARE, DECOR and STORAGE, and the
# shares of add-on and impulse lines sampled by affinity rather than uniformly.
ADDON_AFFINITY = {
    "SOFAS": (0.5, 10, 9, 0.5, 7, 3),
    "BEDS": (0.3, 8, 15, 0.2, 2, 6),
    "WARDROBES": (5, 2, 4, 0.3, 1, 12),
    "TABLES": (15, 1, 2, 10, 5, 0.5),
}
ADDON_AFFINITY_SHARE = 0.95
IMPULSE_AFFINITY_SHARE = 0.90

# Casual trips sample a few lines from the full catalog, so they may also include anchors.
CASUAL_LINE_COUNT_WEIGHTS = {1: 0.3, 2: 0.3, 3: 0.2, 4: 0.15, 5: 0.05}
CASUAL_FAMILY_WEIGHTS = {
    "SOFAS": 0.04,
    "BEDS": 0.05,
    "WARDROBES": 0.05,
    "TABLES": 0.05,
    "CHAIRS": 0.15,
    "LAMPS": 0.18,
    "TEXTILES": 0.20,
    "KITCHENWARE": 0.12,
    "DECOR": 0.10,
    "STORAGE": 0.06,
}

# Meal probability. Uplifts apply only to planned trips; tuples are (uplift per unit, cap).
CASUAL_MEAL_PROB = 0.14
PLANNED_MEAL_PROB = 0.30
MEAL_PROB_PER_LINE = (0.04, 0.25)
MEAL_PROB_PER_COMPANION = (0.05, 0.15)
MEAL_PROB_AFTERNOON_UPLIFT = 0.15
MEAL_PROB_WEEKEND_UPLIFT = 0.10
MAX_MEAL_PROB = 0.85

# Meals: minutes after checkout, number of dishes, menu items and order value.
MEAL_DELAY_MINUTES = (30, 181)
DISH_COUNT_WEIGHTS = {1: 0.6, 2: 0.3, 3: 0.1}
MENU = ("SOUP", "SALAD", "PASTA", "CURRY", "TEA", "CAKE")
MEAL_VALUE = (6, 35)

# Campaigns: promoted families, campaigns per family, days from start to end, and offer types.
PROMOTED_FAMILIES = ("LAMPS", "TEXTILES", "KITCHENWARE", "DECOR")
CAMPAIGNS_PER_FAMILY = 4
CAMPAIGN_DAYS = (3, 10)
OFFERS = ("BOGO", "%OFF10", "%OFF20")
