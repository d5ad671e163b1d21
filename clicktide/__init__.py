"""Event-time e-commerce analytics on PySpark: leaderboards, login alerts, order timeouts."""

__version__ = "0.1.0"
