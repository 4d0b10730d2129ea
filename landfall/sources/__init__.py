"""Inputs and storage: the landing tables, CSV exports and the warehouse."""

from landfall.sources.landing import LandingTables
from landfall.sources.warehouse import Warehouse

__all__ = ["LandingTables", "Warehouse"]
