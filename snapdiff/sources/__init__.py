"""Distributed scans of landed API records, always with fixed schemas."""

from snapdiff.sources.landed import LandedTables, read_landed

__all__ = ["LandedTables", "read_landed"]
