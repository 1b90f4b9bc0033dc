"""Aggregate tables that dashboards read instead of the fact table. Each is replaced atomically."""

from __future__ import annotations

from clickstar.analytics import sketches, traffic
from clickstar.schemas import (
    DIM_DATE,
    DIM_DEVICE,
    DIM_LOCATION,
    DIM_STORE,
    FACT,
    TableSpec,
)
from clickstar.sources.tables import Table
from clickstar.sources.warehouse import Warehouse

TRAFFIC_CUBE = TableSpec(
    "traffic_cube",
    {
        "rolled_up": "int",
        "country_code": "string",
        "store_id": "string",
        "device_type": "string",
        "hour": "int",
        "views": "bigint",
        "visitors": "bigint",
    },
)
VISITOR_SKETCHES = TableSpec(
    "visitor_sketches",
    {"store_key": "bigint", "view_day": "date", "views": "bigint", "sketch": "binary"},
)


def refresh_cube(source: Warehouse, target: Warehouse) -> Table:
    """Rebuild the traffic cube table in `target` from the star schema in `source`."""
    inputs = map(source.read, (FACT, DIM_LOCATION, DIM_STORE, DIM_DEVICE, DIM_DATE))
    table = target.table(TRAFFIC_CUBE).create()
    table.replace(traffic.cube(*inputs))
    return table


def refresh_visitor_sketches(source: Warehouse, target: Warehouse) -> Table:
    """Rebuild each store's daily visitor sketches in `target` from the fact table in `source`."""
    table = target.table(VISITOR_SKETCHES).create()
    table.replace(sketches.visitor_sketches(source.read(FACT)))
    return table
