"""Demand planning for stock held in many locations, on Spark.

Loads sales vouchers and closing-stock exports into clean tables, forecasts
lead-time demand, classes every product and location by how fast it sells,
computes safety stock and reorder points, and nets the needs of all locations
into one purchase order for the central warehouse.
"""

from replenish.config import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
