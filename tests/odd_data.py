"""Edge-case rows appended to the regular tables. All rows, including the malformed text, are synthetic."""

import datetime
import shutil
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparing import TABLES

BASE_LISTING = dict(
    listed_on=datetime.date(2025, 3, 1),
    regio1="Velmark",
    regio3="Kernwall_Kernwall",
    geo_plz="08150",
    base_rent=900.0,
    living_space=60.0,
    no_rooms=2.0,
)
EDGE_CASE_LISTINGS = [
    {},
    dict.fromkeys(BASE_LISTING),
    dict(listed_on=None, geo_plz=None, regio3=None),
    dict(
        listed_on=datetime.date(2026, 1, 1),
        geo_plz="",
        regio3="_",
        heating_type="unknown",
    ),
    dict(base_rent=inf, total_rent=-inf, service_charge=inf),
    dict(base_rent=-inf, living_space=inf, no_rooms=-inf),
    dict(base_rent=nan, living_space=nan, no_rooms=nan),
    dict(living_space=None, no_rooms=None),
    dict(living_space=0.0),
    dict(living_space=-0.0, no_rooms=0.0),
    dict(living_space=-1.0, base_rent=0.0),
    dict(
        base_rent=100.0,
        living_space=10.0,
        no_rooms=20.0,
        floor_no=-(2**31),
        year_constructed=-(2**31),
    ),
    dict(base_rent=10_000.0, living_space=500.0, no_rooms=0.5, year_constructed=2026),
    dict(regio3="A__A_", flat_condition="￮"),
    dict(regio3="Solo", flat_condition="\U0001f3e0"),
    dict(regio3="Tilmer_Höhe_Nord", heating_type='say "`x`" \\ %s'),
    dict(regio1="Lonely"),
    dict(regio1="Newcomer", listed_on=datetime.date(2026, 2, 1)),
    dict(regio1="Rentless", base_rent=nan),
]

BASE_REQUEST = dict(
    received_at=datetime.datetime(2026, 8, 5, 23, 59, 59), living_space=60.0, rooms=2.0
)
EDGE_CASE_REQUESTS = [
    {},
    dict(
        living_space=10.0,
        rooms=20.0,
        floor_no=0,
        year_constructed=2030,
        geo_bln="Kernwall",
    ),
    dict(
        living_space=500.0,
        rooms=0.5,
        floor_no=50,
        year_constructed=1800,
        geo_bln="",
        geo_plz="x" * 5000,
    ),
    dict(living_space=nan, rooms=None, floor_no=-1, year_constructed=2**31 - 1),
    dict(living_space=inf, rooms=-inf),
    dict(living_space=0.0),
]

BASE_ESTIMATE = dict(
    offer_id=1,
    model_name="odd",
    split_name="grouped",
    stage="test",
    scored_at=datetime.datetime(2025, 7, 31, 23, 59),
)
EDGE_CASE_ESTIMATES = [
    *[dict(actual_rent=500.1, predicted_rent=500.1, living_space=nan, geo_bln="")] * 4,
    dict(actual_rent=inf, predicted_rent=700.0),
    dict(actual_rent=700.0, predicted_rent=-inf),
    dict(stage="calibration", actual_rent=500.0, predicted_rent=500.0),
    dict(stage="calibration", actual_rent=-1.0, predicted_rent=500.0),
    dict(
        stage="live",
        actual_rent=500.0,
        predicted_rent=-1.0,
        living_space=40.0,
        geo_bln="unknown",
    ),
    dict(stage="live", actual_rent=500.0, predicted_rent=400.0),
    dict(
        stage="live",
        model_name="untested",
        actual_rent=800.0,
        predicted_rent=800.0,
        geo_bln="Kernwall",
    ),
]

EDGE_CASE_JSON_LINES = [
    "{}",
    "[]",
    "null",
    "  ",
    ' {"rooms": 2, "floor": 3, "ts": "2026-07-12T23:59:59", "prediction": 1e3}\t',
    '{"rooms": "2", "floor": true, "livingSpace": [1], "geo_plz": 8150, "ts": "2026-07-13T00:00:00.5"}',
    '{"livingSpace": 50.5, "ts": "2026-02-30T10:00:00"}',
    '{"livingSpace": 50.5, "ts": "2026-07-13 10:00:00"}',
    '{"floor": 2.5, "livingSpace": 1e999}',
    '{"rooms": 2} trailing',
    '{"rooms": 2}{"rooms": 3}',
    "{'rooms': 2}",
]

# Simulate data skew by repeating one listing until it makes up about a third of the table.
HOT_KEY_COPIES = 500


def write_edge_case_dataset(source_dir: str, target_dir: Path) -> None:
    listings = [
        BASE_LISTING | row | dict(listing_id=-index)
        for index, row in enumerate(EDGE_CASE_LISTINGS)
    ]
    requests = [
        BASE_REQUEST | row | dict(request_id=-index)
        for index, row in enumerate(EDGE_CASE_REQUESTS)
    ]
    extra_rows = {
        "listings": listings + listings[:8] + listings[:1] * HOT_KEY_COPIES,
        "rent_requests": requests * 2,
        "past_estimates": [
            BASE_ESTIMATE | row | dict(estimate_id=-index)
            for index, row in enumerate(EDGE_CASE_ESTIMATES)
        ],
        "request_log": [
            dict(line_no=-index, json_line=line)
            for index, line in enumerate(EDGE_CASE_JSON_LINES)
        ],
    }
    for name in TABLES:
        source_path = Path(source_dir, f"{name}.parquet")
        target_path = target_dir / f"{name}.parquet"
        if name in extra_rows:
            table = pq.read_table(source_path)
            pq.write_table(
                pa.concat_tables(
                    [table, pa.Table.from_pylist(extra_rows[name], table.schema)]
                ),
                target_path,
            )
        else:
            shutil.copyfile(source_path, target_path)
