"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping

# Violation record fields used by the jobs. `record_id` increases in arrival order.
RECORD_FIELDS = {
    "record_id": "bigint",
    "created_datetime": "string",
    "modified_datetime": "string",
    "latitude": "double",
    "longitude": "double",
    "vehicle_number": "string",
    "vehicle_type": "string",
    "violation_type": "string",
    "validation_status": "string",
    "police_station": "string",
    "location": "string",
    "junction_name": "string",
}
UNUSED_FIELDS = {
    "description": "string",
    "closed_datetime": "string",
    "action_taken_timestamp": "string",
}
EXPORT_FIELDS = RECORD_FIELDS | UNUSED_FIELDS


def ddl(fields: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


TABLE_SCHEMAS = {
    "violations": ddl(EXPORT_FIELDS),
    "violation_updates": f"update_id bigint, delivered_at timestamp, {ddl(EXPORT_FIELDS)}",
    "export_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "road_nodes": "node_id bigint, lat double, lon double",
    "road_edges": "src bigint, dst bigint, length_m double",
    "risk_requests": (
        "request_id bigint, latitude double, longitude double, target_time timestamp, "
        "police_station string, vehicle_type string"
    ),
    "patrol_visits": "visit_id bigint, cluster_id string, vehicle string, arrived_at timestamp, left_at timestamp",
    "offence_severities": "offence string, severity int",
    "vehicle_weights": "vehicle_type string, footprint_weight double",
}
