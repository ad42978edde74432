"""Column expressions shared by the models: keys, casts, labels and parsers."""

from tripmart.functions.scalar import (
    PAYMENT_LABELS,
    base_id,
    green_service_zone,
    month_start,
    payment_code,
    payment_description,
    shared_ride_description,
    surrogate_key,
    timestamp_text,
    to_int,
    to_numeric,
    to_wall_clock,
)
from tripmart.functions.text import parse_field, clean_field
from tripmart.functions.sql import register_functions
from tripmart.functions.udf import base_id_udf

__all__ = [
    "PAYMENT_LABELS",
    "base_id",
    "base_id_udf",
    "clean_field",
    "green_service_zone",
    "month_start",
    "parse_field",
    "payment_code",
    "payment_description",
    "register_functions",
    "shared_ride_description",
    "surrogate_key",
    "timestamp_text",
    "to_int",
    "to_numeric",
    "to_wall_clock",
]
