"""A PySpark data warehouse for telemetry from a free-to-play tournament game."""

__version__ = "0.1.0"
