"""Business rule constants, used as default parameter values by the operators."""

# Catalog size classes that determine a line's basket role.
ANCHOR_CLASS = "LARGE"
ADDON_CLASS = "SMALL"

# Product families. The order of ADDON_CATEGORIES breaks ties between recommendations.
ANCHOR_FAMILIES = ("SOFAS", "BEDS", "WARDROBES", "TABLES")
ADDON_CATEGORIES = ("CHAIRS", "LAMPS", "TEXTILES", "KITCHENWARE", "DECOR", "STORAGE")
IMPULSE_FAMILIES = ("DECOR", "KITCHENWARE", "LAMPS")

# Length of the add-on attach window (inclusive), measured from the receipt's first anchor.
ATTACH_MINUTES = 120

# Purchases at or after this hour count as afternoon purchases.
AFTERNOON_FROM_HOUR = 14

# Minimum restaurant propensity score for a receipt to get a coupon.
COUPON_THRESHOLD = 0.6

# Receipts at or above this score quantile form the high-propensity segment.
HIGH_PROPENSITY_QUANTILE = 0.8

# Random seed for all data splits and random forests.
SEED = 42
