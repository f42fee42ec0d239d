"""Room-climate telemetry on Spark: ingest, decoding, anomaly detection, reports and models."""

__version__ = "0.1.0"
