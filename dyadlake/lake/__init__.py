"""Medallion data lake layers: raw Bronze, enriched Silver and aggregated Gold."""

from dyadlake.lake.lake import TABLE_NAMES, Lake, Refresh

__all__ = ["TABLE_NAMES", "Lake", "Refresh"]
