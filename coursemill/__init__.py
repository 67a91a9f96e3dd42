"""Learning analytics on Spark: build tables, reports and badges from a course platform's exports."""

__version__ = "0.1.0"
