"""Starkeep: dimensional warehouses on Spark, loaded from snapshots of operational tables."""

from starkeep.audits.suite import validation_suite
from starkeep.models.sales import SALES
from starkeep.plans.refresh import catch_up, refresh, refresh_warehouse
from starkeep.schema.star import Dimension, Fact, StarModel
from starkeep.schema.tables import Field, Rule, Table
from starkeep.warehouse.releases import Warehouse

__all__ = [
    "SALES",
    "Dimension",
    "Fact",
    "Field",
    "Rule",
    "StarModel",
    "Table",
    "Warehouse",
    "catch_up",
    "refresh",
    "refresh_warehouse",
    "validation_suite",
]
