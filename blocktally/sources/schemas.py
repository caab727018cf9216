"""Schemas of the input tables.

Unless noted otherwise, all columns are nullable and tables may contain duplicate rows or keys.
"""

from collections.abc import Mapping, Sequence

SCHEMAS = {
    # One row per delivered block. `delivery_id` and `arrived_at` are never null, and rows with
    # the same id are exact duplicates.
    "deliveries": {
        "delivery_id": "bigint",
        "builder_pubkey": "string",
        "inserted_at": "timestamp",
        "arrived_at": "timestamp",
        "block_number": "bigint",
        "num_tx": "int",
        "gas_used": "bigint",
        "extra_data": "string",
    },
    # Builder registry: free-text names that operators entered for their keys.
    "builders": {"builder_pubkey": "string", "description": "string"},
    # Manually maintained mapping from description to organisation. It has no nulls, and
    # `description` is unique.
    "aliases": {"description": "string", "alias_org": "string"},
    # Block profit measurements, keyed by `measurement_id`.
    "block_profits": {
        "measurement_id": "bigint",
        "block_number": "bigint",
        "measured_at": "timestamp",
        "revenue": "bigint",
        "payout": "bigint",
    },
    # Registry changelog. `change_id` is never null, and rows with the same id are exact duplicates.
    "builder_changes": {
        "change_id": "bigint",
        "builder_pubkey": "string",
        "change_type": "string",
        "description": "string",
        "changed_at": "timestamp",
    },
    # Raw JSON delivery notices from another node, keyed by `line_id`.
    "delivery_feed": {
        "line_id": "bigint",
        "received_at": "timestamp",
        "raw_line": "string",
    },
    # Scheduler log of report run attempts, keyed by `run_id`. `report` is never null.
    "report_runs": {
        "run_id": "bigint",
        "report": "string",
        "scheduled_at": "timestamp",
        "started_at": "timestamp",
        "outcome": "string",
    },
}


def get_column_types(table: str, columns: Sequence[str] = ()) -> dict[str, str]:
    """Return the types of the given columns of an input table, defaulting to all columns."""
    return {name: SCHEMAS[table][name] for name in columns or SCHEMAS[table]}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
