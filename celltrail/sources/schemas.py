"""Column names and schemas of the input tables."""

SUBSCRIBER = "hash_number_a"

# Maps the 21 raw call record columns, in export order, to their names in the typed table.
TYPED_COLUMN_MAPPING = {
    "hash_number_a": "number_a",
    "hash_tariff": "tariff",
    "event": "event",
    "event_sub": "sub_event",
    "network_service_direction": "direction",
    "event_start_date": "event_timestamp",
    "lat": "lat",
    "lon": "lon",
    "cost": "cost",
    "hash_number_b": "number_b",
    "number_b_category": "number_b_category",
    "call_duration_minutes": "duration",
    "data_volume_mb": "data_volume",
    "hash_accum_code": "accum_code",
    "device_type": "device_type",
    "phone_price_category": "device_price_category",
    "interest_1": "interest1",
    "interest_2": "interest2",
    "interest_3": "interest3",
    "interest_4": "interest4",
    "interest_5": "interest5",
}
RECORD_COLUMNS = tuple(TYPED_COLUMN_MAPPING)
INTEREST_COLUMNS = tuple(
    name for name in RECORD_COLUMNS if name.startswith("interest_")
)
RECORD_SCHEMA = ", ".join(f"{name} string" for name in RECORD_COLUMNS)

_NUMERIC_TYPES = {
    "lat": "double",
    "lon": "double",
    "cost": "double",
    "duration": "double",
    "data_volume": "double",
    "device_price_category": "int",
}
TYPED_SCHEMA = ", ".join(
    [
        *(
            f"{name} {_NUMERIC_TYPES.get(name, 'string')}"
            for name in TYPED_COLUMN_MAPPING.values()
        ),
        "event_date date",
    ]
)

_EXTRACT_TYPES = {
    "lat": "double",
    "lon": "double",
    "datetime": "timestamp_ntz",
    "weekday": "int",
}
EXTRACT_COLUMNS = (
    *(name for name in RECORD_COLUMNS if name != "event_start_date"),
    "datetime",
    "weekday",
)
EXTRACT_SCHEMA = ", ".join(
    f"{name} {_EXTRACT_TYPES.get(name, 'string')}" for name in EXTRACT_COLUMNS
)

TABLE_SCHEMAS = {
    "call_records": RECORD_SCHEMA,
    "late_records": f"delivered_at timestamp_ntz, {RECORD_SCHEMA}",
    "call_files": "file_name string, line_no bigint, line string",
    "app_logs": "log_id bigint, hash_number_a string, logged_at timestamp_ntz, app_name string, lat double, lon double",
    "label_lines": "line_id bigint, line string",
    "service_areas": "area_id bigint, area_name string, lat double, lon double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
