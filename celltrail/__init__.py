"""Mobility and behaviour analytics for the call records and app logs of a mobile network."""

from celltrail.settings import Settings, overridden

__all__ = ["Settings", "overridden"]
__version__ = "0.1.0"
