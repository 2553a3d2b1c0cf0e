"""Domain constants shared by every stage.

These are the defaults of the segmentation model: they must stay equal to
the values the exported medoids were fitted with.
"""

# Reading value that marks a missed dial reading (nulls are gaps as well).
GAP_MARKER = -1

# Readings a document needs before it can be filled and differenced
# (96 monthly periods, January 2015 to December 2022).
MIN_READINGS = 96

# Billing periods covered by a full series.
PERIODS = 96

# Leading consumption values correlated with the indicators.
CORRELATION_WINDOW = 95

# Consumption values a series needs before it is profiled.
MIN_PROFILE_VALUES = 12

# Indicator columns of the `indicators` table, in the order they are reported.
INDICATORS = ("unemployment_rate", "gas_price", "exchange_rate", "cpi")

# Output column prefix of each indicator's correlation (`<prefix>_r`, `<prefix>_p`).
INDICATOR_PREFIX = {
    "unemployment_rate": "unemployment",
    "gas_price": "gas_price",
    "exchange_rate": "exchange",
    "cpi": "cpi",
}

# Feature order of the consumption medoid export.
CONSUMPTION_FEATURES = (
    "mean", "std", "median", "max", "min",
    "unemployment_r", "cpi_r", "exchange_r",
)

# Field order of the census record and of the census medoid export.
CENSUS_FEATURES = (
    "households", "age_15_64", "men", "indigenous", "immigrants",
    "acceptable_materials", "house", "apartment", "wall_masonry",
    "wall_concrete", "roof_concrete", "roof_metal",
)

MODEL_FEATURES = {"consumption": CONSUMPTION_FEATURES, "census": CENSUS_FEATURES}

# Queue column of each stage in the control documents.
STAGE_QUEUES = {
    1: "needs_interpolation",
    2: "needs_macro_correlations",
    3: "needs_consumption_classification",
    4: "needs_census_classification",
}

# Series statuses, in the order they are tested.
SERIES_STATUSES = ("missing", "too_short", "all_missing", "negative", "ok")
