"""Schemas for every table that the library reads or writes."""

POINT_LIST = "array<struct<time:string,lat:double,lon:double>>"
RINGS = "array<array<struct<lon:double,lat:double>>>"

# The nine fields of a raw CSV line, in file order.
PING_FIELDS = {
    "vehicle_id": "string",
    "gpsvalid": "int",
    "lat": "double",
    "lon": "double",
    "date_time": "timestamp_ntz",
    "speed": "double",
    "heading": "int",
    "for_hire_light": "int",
    "engine_acc": "int",
}

PINGS = {**PING_FIELDS, "partition_month": "string"}

DELIVERED_LINES = {"line_id": "bigint", "file_name": "string", "line": "string"}

TRIPS = {
    "id": "string",
    "trip_date": "date",
    "trip_sequence": "int",
    "mobility_type": "string",
    "passenger": "int",
    "total_distance": "double",
    "total_time": "double",
    "overall_speed": "double",
    "average_speed": "double",
    "start_time": "string",
    "end_time": "string",
    "total_points": "int",
    "sub_district": "string",
    "district": "string",
    "province": "string",
    "point_list": POINT_LIST,
    "partition_month": "string",
}

ARCHIVED_TRIPS = {**TRIPS, "point_list": "string"}

_RIDE_ENDPOINT_FIELDS = {
    "hour": "int",
    "lat": "double",
    "lon": "double",
    "sub_district": "string",
    "district": "string",
    "province": "string",
}

RIDES = {
    "id": "string",
    "trip_date": "date",
    "trip_sequence": "int",
    **{f"origin_{name}": dtype for name, dtype in _RIDE_ENDPOINT_FIELDS.items()},
    **{f"destination_{name}": dtype for name, dtype in _RIDE_ENDPOINT_FIELDS.items()},
    "partition_month": "string",
}

SPEED_POINTS = {
    "id": "string",
    "trip_date": "date",
    "hour": "int",
    "lat": "double",
    "lon": "double",
    "speed": "double",
    "acc": "double",
    "partition_month": "string",
}

RUN_LOG = {
    "process_ts": "timestamp_ntz",
    "name": "string",
    "start_date": "string",
    "end_date": "string",
    "total_date": "int",
    "input_record": "bigint",
    "output_record": "bigint",
    "executor_instances": "int",
    "executor_cores": "int",
    "executor_memory": "string",
    "process_time": "double",
    "partition_month": "string",
}

ARCHIVED_RUN_LOG = {**RUN_LOG, "input_record": "int", "output_record": "int"}

AREAS = {
    "region_idx": "bigint",
    "sub_district": "string",
    "district": "string",
    "province": "string",
    "rings": RINGS,
}

BOUNDED_AREAS = {
    **AREAS,
    "min_lon": "double",
    "min_lat": "double",
    "max_lon": "double",
    "max_lat": "double",
}

AREA_FEATURES = {"feature_idx": "bigint", "feature": "string"}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
