"""Transaction fraud scoring, alerting and model monitoring on Apache Spark."""

__version__ = "0.1.0"
