"""Retail demand forecasting and inventory planning on Apache Spark."""

from shelfcast.policy import Policy
from shelfcast.sources.database import Database
from shelfcast.sources.warehouse import Warehouse

__all__ = ["Database", "Policy", "Warehouse"]
