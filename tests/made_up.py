"""Synthetic test data, including deliberately malformed text. None of it is real."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cabflow.plans.inputs import CAPITAL
from cabflow.sources import schemas
from cabflow.sources.datasets import DATASET_TABLES

LAT, LON = 13.7, 100.6
DAY = date(2023, 1, 31)
MIDNIGHT = datetime(2023, 1, 31)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.RINGS: pa.list_(
        pa.list_(pa.struct({"lon": pa.float64(), "lat": pa.float64()}))
    ),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named dataset table's schema; missing values are null."""
    columns = {
        column: _ARROW_TYPES[dtype] for column, dtype in DATASET_TABLES[name].items()
    }
    return pa.Table.from_pylist(rows, pa.schema(columns))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), schemas.to_ddl(DATASET_TABLES[name])
    )


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset as Parquet files; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in DATASET_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def format_time_of_day(second: int) -> str:
    return f"{second // 3600:02d}:{second // 60 % 60:02d}:{second % 60:02d}"


def ping(
    minute: float, km_north: float = 0, light: int | None = 1, **other: object
) -> dict:
    """Build a ping for taxi ``a``, offset in minutes from :data:`MIDNIGHT` and km from the centre."""
    time = MIDNIGHT + timedelta(seconds=round(minute * 60))
    return {
        "vehicle_id": "a",
        "gpsvalid": 1,
        "lat": round(LAT + km_north / 111.195, 5),
        "lon": LON,
        "date_time": time,
        "speed": 0.0,
        "heading": 0,
        "for_hire_light": light,
        "engine_acc": 1,
        "partition_month": f"{time:%Y%m}",
        **other,
    }


def csv_line(row: dict) -> str:
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in schemas.PING_FIELDS
    )


def stay(
    start: int, end: int, lat: float = LAT, lon: float = LON, **other: object
) -> dict:
    """Build an archived stay row; ``start`` and ``end`` are seconds since midnight."""
    day = other.get("trip_date", DAY)
    return {
        "id": "a",
        "trip_date": day,
        "trip_sequence": 1,
        "mobility_type": "STAY",
        "passenger": 0,
        "total_distance": 0.0,
        "total_time": round((end - start) / 60, 2),
        "overall_speed": 0.0,
        "average_speed": 0.0,
        "start_time": format_time_of_day(start),
        "end_time": format_time_of_day(end),
        "total_points": 5,
        "sub_district": "Mid",
        "district": "Centre",
        "province": CAPITAL,
        "point_list": json.dumps([[lat, lon]]),
        "partition_month": f"{day:%Y%m}",
        **other,
    }


def move(
    start: int, path: list[tuple[float, float]], step: int = 60, **other: object
) -> dict:
    """Build an archived row for an occupied move along a path of (lat, lon) points."""
    points = [
        [format_time_of_day(start + i * step), *position]
        for i, position in enumerate(path)
    ]
    distance_km = round(sum(map(math.dist, path, path[1:])) * 111, 2)
    seconds = step * (len(path) - 1)
    defaults = {
        "mobility_type": "MOVE",
        "passenger": 1,
        "total_distance": distance_km,
        "overall_speed": round(distance_km * 3600 / seconds, 2) if seconds else 0.0,
        "total_points": len(path),
        "point_list": json.dumps(points, separators=(",", ":")),
        **dict.fromkeys(("sub_district", "district", "province"), ""),
    }
    return stay(start, start + seconds, **(defaults | other))


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def area(
    area_id: int, names: tuple[str | None, str, str], *rings: list[list[float]]
) -> dict:
    vertices = [[{"lon": lon, "lat": lat} for lon, lat in ring] for ring in rings]
    return dict(zip(schemas.AREAS, (area_id, *names, vertices)))


def feature(shape: str, coordinates: list, **overrides: str | None) -> str:
    properties = {
        "ADM3_EN": "Mid",
        "ADM2_EN": "Centre",
        "ADM1_EN": CAPITAL,
        **overrides,
    }
    geometry = {"coordinates": coordinates, "type": shape}
    return json.dumps(
        {"type": "Feature", "geometry": geometry, "properties": properties}
    )


# A central polygon with an island inside a hole, two neighbours, an overlap, and a diagonal edge.
AREAS = [
    area(
        7,
        ("Mid", "Centre", CAPITAL),
        box(100.59, 13.69, 100.61, 13.71),
        box(100.602, 13.702, 100.608, 13.708),
        box(100.604, 13.704, 100.606, 13.706)[::-1],
    ),
    area(3, (None, "North", CAPITAL), box(100.59, 13.71, 100.61, 13.73)),
    area(9, ("Mid", "L'Est", "Ôutland"), box(100.605, 13.68, 100.64, 13.72)),
    area(
        1,
        ("Wedge", "Centre", CAPITAL),
        [[100.57, 13.67], [100.5990007, 13.67], [100.57, 13.7310001], [100.57, 13.67]],
    ),
]

# Point list values that are invalid for both stays and moves.
MALFORMED_POINT_LISTS = [
    None,
    "",
    "[]",
    "null",
    "[[13.7,100",
    '[["13.7","100.6"]]',
    "[[13.7,100.6],[13.7,100.6]]",
    '[["08:00:00",13.7,100.6]]',
    '[["08:00:00",13.7,100.6],["08:01:00",13.7,null]]',
    '[["08:00:00",13.7,100.6],["24:00:00",13.7,100.6]]',
    '[["08:00:00",13.7,100.6],["08:01:00",13.7,100.6]] extra',
]

# CSV lines for the 31 January 2023 file, each malformed in one way.
MALFORMED_LINES = [
    "vehicle_id,gpsvalid,lat,lon,date_time,speed,heading,for_hire_light,engine_acc",
    "a,1,13.7,100.6,2023-01-31 08:00:00,0,0,1",
    "a,1,13.7,100.6,2023-01-31 08:00:00,0,0,1,1,",
    "a,1,13.7,100.6,,0,0,1,1",
    "a,1,13.7,100.6,2023-02-30 08:00:00,0,0,1,1",
    "a,1,13.7,100.6,2023-01-31 24:00:00,0,0,1,1",
    "a,1,13.7,100.6,2023-01-31 8:00:00,0,0,1,1",
    "a,1, 13.7,100.6,2023-01-31 08:00:00,0,0,1,1",
    "a,1,NaN,100.6,2023-01-31 08:00:00,0,0,1,1",
    "a,1,1e1,100.6,2023-01-31 08:00:00,0,0,1,1",
    "a,1,+13.7,100.6,2023-01-31 08:00:00,0,0,1,1",
    "a,1,13.7,100.6,2023-01-31 08:00:00,0,12.5,1,1",
    "a,1,13.7,100.6,2023-01-31 08:00:00,0,2147483648,1,1",
    '"a,b",1,13.7,100.6,2023-01-31 08:00:00,0,0,1,1',
    " ",
]

INVALID_FEATURES = [
    feature("Polygon", [box(0, 0, 1, 1)])[:-1],
    feature("Polygon", [box(0, 0, 1, 1)]) + "}",
    feature("Polygon", [box(0, 0, 1, 1)], ADM2_EN=None),
    feature("Polygon", [box(0, 0, 1, 1)[:-1]]),
    feature("Polygon", [[[0, 0], [1, 1], [0, 0]]]),
    feature("Polygon", []),
    feature("MultiPolygon", [[]]),
    feature("Point", [0, 0]),
    "[]",
]


def edge_case_pings(rng: random.Random) -> list[dict]:
    """Generate pings with tied timestamps, toggling lights, two-ping stays and boundary values."""
    rows = []
    lengths = [1, 2, 3, *(rng.randint(4, 40) for _ in range(60)), 150, 330, 520]
    for track_idx, length in enumerate(lengths):
        vehicle_id = ("a", "A", "a ", "é")[track_idx % 4] + str(track_idx // 8)
        second = track_idx // 4 % 2 * 86_400 + rng.randrange(200)
        lat = LAT
        lon = LON
        light = 1
        stationary_prob = rng.choice([0.5, 0.8, 0.95])
        toggle_prob = rng.choice([0.03, 0.3])
        for _ in range(length):
            second += rng.choice(
                [0, 0, 1, 30, 60, 60, 120, 180, 300] + [480, 481] * (length < 50)
            )
            max_step = (
                0.0003
                if rng.random() < stationary_prob
                else rng.choice([0.0014, 0.002, 0.02])
            )
            lat = round(
                lat + rng.uniform(-max_step, max_step) + (LAT - lat) * max_step * 30, 4
            )
            lon = round(
                lon + rng.uniform(-max_step, max_step) + (LON - lon) * max_step * 30, 4
            )
            light = rng.choice([0, 1, None, 2]) if rng.random() < toggle_prob else light
            row = ping(
                second / 60, light=light, vehicle_id=vehicle_id, lat=lat, lon=lon
            )
            row["speed"] = rng.choice([0.0, 0.0, 30.0, 200.0, 255.0, math.nan, None])
            row["engine_acc"] = rng.choice([1, 1, 1, 0, None])
            rows += [row] * rng.choice([1] * 9 + [2])

    anomalies = [{"vehicle_id": None}, {"gpsvalid": None}, {"heading": 360}]
    anomalies += [{"lat": 95.0}, {"lat": 90.0}]
    anomalies += [
        {axis: value}
        for axis in ("lat", "lon")
        for value in (None, 0.0, math.nan, math.inf)
    ]
    anomalies += [
        {"lat": -LAT, "lon": LON - 180},
        {"lon": 181.0},
        {"lat": 13.71},
        {"lon": 100.602},
    ]
    rows += [rng.choice(rows) | anomaly for anomaly in anomalies * 3]
    rows += [ping(n, n * 1.5 + 9 * (n == 7), vehicle_id="racer") for n in range(12)]
    rows += [
        ping(n / 6, n * 0.004, n // 90 % 2, vehicle_id="creeper") for n in range(450)
    ]
    rows += [
        ping(n, vehicle_id="stuck") for n in [5] * 260 + [30, 1439, 1445, 1475, 1506]
    ]
    rng.shuffle(rows)
    return rows


def edge_case_trips(rng: random.Random) -> list[dict]:
    """Generate clustered, overlapping, duplicate and zero-duration episodes, some malformed."""
    rows = []
    days = [DAY + timedelta(n) for n in (-9, -1, 0, 0, 0, 1)]
    for _ in range(1500):
        start = rng.choice(
            [8 * 3600 + 60 * rng.randrange(100), 60 * rng.randrange(1100)]
        )
        keys = {
            "id": rng.choice(["hot"] * 12 + [f"t{n}" for n in range(24)]),
            "trip_date": rng.choice(days),
            "trip_sequence": rng.randint(1, 30),
        }
        if rng.random() < 0.7:
            end = start + 60 * rng.choice([0, 8, 10, 10, 10, 15, 16, 200, 201])
            row = stay(start, end, *_random_clustered_position(rng, 6), **keys)
            row["province"] = rng.choice([CAPITAL] * 9 + [""])
        else:
            path = [
                _random_clustered_position(rng, 5)
                for _ in range(rng.choice([2, 3, 4, 9]))
            ]
            step_seconds = rng.choice([0, 60, 90, 121])
            row = move(
                start, path, step_seconds, passenger=rng.choice([0, 1, 1]), **keys
            )
        if rng.random() < 0.1:
            row["point_list"] = json.dumps(json.loads(row["point_list"]), indent=1)
        rows += [row] * rng.choice([1] * 9 + [2])

    base_rows = (stay(0, 600), move(0, [(LAT, LON), (13.71, LON), (13.72, LON)]))
    rows += [
        row | {"point_list": text}
        for row in base_rows
        for text in MALFORMED_POINT_LISTS
    ]
    rows += [
        stay(0, 600, 90.0, LON),
        stay(0, 600, LAT, 181.0),
        stay(0, 600, 1e1, -1e-3),
    ]
    rows += [stay(0, 600, 0.0, 179.9999), stay(5, 600, 0.0, -179.9999, id="b")]
    for vehicle in range(40):
        starts = [8 * 3600 + 60 * rng.randrange(30) for _ in range(3)]
        positions = [
            (round(rng.gauss(LAT + vehicle % 2 / 750, 1e-4), 6), LON) for _ in starts
        ]
        rows += [
            stay(t, t + 900, *pos, id=f"rerun{vehicle}")
            for t, pos in zip(starts, positions)
        ]
    for vehicle, first_second, km in (
        ("garage", 420, 0),
        ("late", 421, 0),
        ("moved", 0, 0.2),
    ):
        rows += [
            stay(
                first_second,
                86_340,
                LAT + n * km / 111,
                id=vehicle,
                trip_date=DAY + timedelta(n),
            )
            for n in range(3)
        ]
    return rows


def edge_case_rides(rng: random.Random) -> list[dict]:
    """Generate rides clustered by taxi stand and hour, with null, empty and repeated area names."""
    area_names = [(a["sub_district"], a["district"], a["province"]) for a in AREAS] + [
        ("", "", "")
    ]
    rows = []
    for sequence in range(1500):
        day = DAY + timedelta(rng.choice([-20, -12, -8, -1, 0, 0, 1]))
        endpoints = [
            (
                rng.choice([0, 7, 7, 7, 8, 8, 9, 23]),
                *_random_clustered_position(rng, 5),
                *rng.choice(area_names),
            )
            for _ in range(2)
        ]
        values = (
            f"t{rng.randrange(30)}",
            day,
            sequence,
            *endpoints[0],
            *endpoints[1],
            f"{day:%Y%m}",
        )
        rows.append(dict(zip(schemas.RIDES, values)))
    hot_key_row = rows[0] | {"origin_province": CAPITAL, "origin_district": "Station"}
    out_of_bounds = [
        hot_key_row | {"origin_lat": 90.0},
        hot_key_row | {"origin_lon": 181.0},
    ]
    return rows + [hot_key_row] * 250 + out_of_bounds


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    pings = edge_case_pings(rng)
    incoming = [row | {"heading": n} for n, row in enumerate(rng.choices(pings, k=150))]
    incoming += [
        ping(n, n * 0.3, vehicle_id="new") for n in rng.choices(range(2880), k=150)
    ]
    suffixes = [
        ".csv",
        ".late.csv",
        ".csv.out",
        ".a b+%.csv",
        "_copy.csv",
        ".tmp",
        ".CSV",
    ]
    lines = [
        (f"{p['date_time']:%Y%m%d}{rng.choice(suffixes)}", csv_line(p))
        for p in incoming
    ]
    for file_name in ("20230131.csv", "20230201.csv"):
        lines += [
            (file_name, line) for line in ["", csv_line(ping(0)), *MALFORMED_LINES]
        ]
    rng.shuffle(lines)

    features = [
        feature("Polygon", [box(100.59, 13.69, 100.6, 13.71)], ADM3_EN='Ré "new"'),
        feature("MultiPolygon", [[box(100.6, 13.69, 100.61, 13.7)], [box(0, 0, 1, 1)]]),
        feature("Polygon", [box(100.58, 13.68, 100.62, 13.72)], ADM3_EN=None),
        *INVALID_FEATURES,
    ]
    runs = [
        dict(
            zip(
                schemas.RUN_LOG,
                (MIDNIGHT, "trip", "", "", n % 2, n, 9 - n, *config, n / 4, ""),
            )
        )
        for n, config in enumerate([(2, 1, "4g"), (2, 1, "4G"), (None, 1, "4g")] * 3)
    ]
    return write_dataset(
        folder,
        probe_data=pings,
        probe_lines=[
            {"line_id": 3 * i, "file_name": file_name, "line": line}
            for i, (file_name, line) in enumerate(lines)
        ],
        trip_archive=edge_case_trips(rng),
        od_archive=edge_case_rides(rng),
        admin_areas=AREAS,
        area_features=[
            {"feature_idx": n, "feature": text} for n, text in enumerate(features)
        ],
        run_stats=[run | {"partition_month": "202301"} for run in runs],
    )


def _random_clustered_position(
    rng: random.Random, decimals: int
) -> tuple[float, float]:
    """Sample a position at one of a few stands about a clustering radius apart, or anywhere nearby."""
    lat_offset, lon_offset, stddev = rng.choice(
        [(0, 0, 0.0001)] * 3
        + [
            (0.0008, 0.0008, 0.0001),
            (0.002, 0, 0.0003),
            (0.015, 0, 0.0008),
            (0, 0, 0.012),
        ]
    )
    return (
        round(rng.gauss(LAT + lat_offset, stddev), decimals),
        round(rng.gauss(LON + lon_offset, stddev), decimals),
    )
