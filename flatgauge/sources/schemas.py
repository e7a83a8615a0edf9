"""Explicit schemas. No job uses schema inference, so postal codes keep their leading zeros throughout the pipeline."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LISTINGS = _schema(
    listing_id=BIGINT,
    listed_on=DATE,
    regio1=TEXT,
    regio3=TEXT,
    geo_plz=TEXT,
    street=TEXT,
    base_rent=DOUBLE,
    service_charge=DOUBLE,
    heating_costs=DOUBLE,
    total_rent=DOUBLE,
    living_space=DOUBLE,
    no_rooms=DOUBLE,
    floor_no=INT,
    year_constructed=INT,
    has_kitchen=FLAG,
    balcony=FLAG,
    garden=FLAG,
    cellar=FLAG,
    flat_condition=TEXT,
    interior_qual=TEXT,
    heating_type=TEXT,
    firing_types=TEXT,
    description=TEXT,
)

MODELLING_TABLE = _schema(
    listing_id=BIGINT,
    listed_on=DATE,
    living_space=DOUBLE,
    rooms=DOUBLE,
    floor_no=INT,
    building_age=INT,
    log_size=DOUBLE,
    rooms_per_m2=DOUBLE,
    amenity_score=INT,
    geo_plz=TEXT,
    geo_bln=TEXT,
    heating_type=TEXT,
    flat_condition=TEXT,
    age_bin=TEXT,
    size_bin=TEXT,
    base_rent=DOUBLE,
)

RENT_REQUESTS = _schema(
    request_id=BIGINT,
    received_at=TIME,
    living_space=DOUBLE,
    rooms=DOUBLE,
    floor_no=INT,
    year_constructed=INT,
    geo_plz=TEXT,
    geo_bln=TEXT,
    heating_type=TEXT,
    flat_condition=TEXT,
    has_kitchen=FLAG,
    has_balcony=FLAG,
    has_garden=FLAG,
    cellar=FLAG,
)

PAST_ESTIMATES = _schema(
    estimate_id=BIGINT,
    offer_id=BIGINT,
    model_name=TEXT,
    split_name=TEXT,
    stage=TEXT,
    scored_at=TIME,
    geo_plz=TEXT,
    geo_bln=TEXT,
    living_space=DOUBLE,
    rooms=DOUBLE,
    actual_rent=DOUBLE,
    predicted_rent=DOUBLE,
)

LISTING_FEED = _schema(record_no=BIGINT, changed_at=TIME, csv_record=TEXT)
MERGED_LISTINGS = StructType([*LISTINGS, *_schema(changed_at=TIME, record_no=BIGINT)])
REQUEST_LOG = _schema(line_no=BIGINT, json_line=TEXT)

SAVED_MODELS = _schema(model_name=TEXT, model_json=TEXT, conformal_q=DOUBLE)
SAVED_SCALING = _schema(
    input_name=TEXT,
    input_index=BIGINT,
    feature=TEXT,
    fill_value=DOUBLE,
    center=DOUBLE,
    spread=DOUBLE,
)
SAVED_CATEGORIES = _schema(
    input_name=TEXT, input_index=BIGINT, feature=TEXT, category=TEXT
)
