"""Column names, valid ranges and bins for the rent model. Rents are in euros per month and areas in m²."""

from fractions import Fraction

LISTING_ID = "listing_id"
TARGET = "base_rent"
FALLBACK_TARGET = "total_rent"
PREDICTION = "predicted_rent"
REGION = "regio1"
POSTAL_CODE = "geo_plz"
DISTRICT = "geo_bln"

NUMERIC_FEATURES = (
    "living_space",
    "rooms",
    "floor_no",
    "building_age",
    "log_size",
    "rooms_per_m2",
    "amenity_score",
)
TEXT_FEATURES = (
    "geo_plz",
    "geo_bln",
    "heating_type",
    "flat_condition",
    "age_bin",
    "size_bin",
)
FEATURES = NUMERIC_FEATURES + TEXT_FEATURES
AMENITIES = ("has_kitchen", "has_balcony", "has_garden", "cellar")
FEATURE_GROUPS = {
    "numeric": NUMERIC_FEATURES,
    "categorical": TEXT_FEATURES,
    "boolean": AMENITIES,
}

# Categorical fields shown as drop-downs in the request form, and numeric features monitored for drift.
FORM_FIELDS = ("geo_bln", "geo_plz", "flat_condition", "heating_type")
DRIFT_FEATURES = ("living_space", "rooms", "floor_no")

# Deduplication key that identifies a flat, and the sort order of its postings.
FLAT_KEY_COLUMNS = ("geo_plz", "street", "living_space", "no_rooms", "floor_no")
POSTING_ORDER = ("listed_on", "listing_id")

# Placeholder for missing categorical values.
UNKNOWN = "unknown"

# Plausible value ranges (inclusive).
RENT_RANGE = (100, 10_000)
LIVING_SPACE_RANGE = (10, 500)
ROOMS_RANGE = (0.5, 20)
FLOOR_RANGE = (0, 50)
YEAR_RANGE = (1800, 2030)

# A fixed reference year keeps building ages consistent between training and later scoring.
AGE_REFERENCE_YEAR = 2026
MAX_BUILDING_AGE = 200
MAX_ROOMS_PER_M2 = 0.1

# Bin labels mapped to inclusive upper edges. The first bin starts above zero.
AGE_BINS = {"very_new": 5, "new": 20, "medium": 50, "old": 100, "very_old": 200}
SIZE_BINS = {"small": 40, "medium": 70, "large": 100, "very_large": 500}
PRICE_BANDS = {"<€500": 500, "€500-1000": 1000, "€1000-1500": 1500, ">€1500": 10_000}
SIZE_BANDS = {"<40m²": 40, "40-70m²": 70, "70-100m²": 100, ">100m²": 500}

SEED = 42
CALIBRATION_SEED = 7
TEST_FRACTION = Fraction(1, 5)
N_FOLDS = 5

# Target miscoverage rate for prediction intervals.
ALPHA = Fraction(1, 10)

# A model is considered degraded once its error exceeds its initial error by this factor.
DEGRADATION_FACTOR = 1.1

SERVED_MODEL = "final_model"
