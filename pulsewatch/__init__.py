"""pulsewatch: heart-rate monitoring on Spark.

Raw JSON deliveries from wearable devices are parsed, checked, labelled with
an alert type and stored as NDJSON batch files; stored readings are then
profiled per patient, cumulatively and over watermarked sliding windows.
Every step is a DataFrame transformation built from Spark's own
expressions, so the same code serves tables, folders and live streams.
"""

__version__ = "0.1.0"
