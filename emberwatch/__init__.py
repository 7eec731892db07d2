"""emberwatch: wildfire risk analytics on Spark.

Satellite fire detections, vegetation index scenes, gridded weather, terrain
rasters and telemetry streams become daily panels per district and per grid
cell, labels, trained MLlib models, two-day-ahead forecasts and alerts.

Layout:

- ``sources``: declared table schemas, readers, JSON reply decoding, sinks.
- ``functions``: column expressions (units, indices, rules, projections).
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, windows,
  joins, spatial joins, ordering, metrics, models).
- ``plans``: end-to-end jobs that read the landed tables from a folder and
  return one result DataFrame each.
- ``streaming``: Structured Streaming ingestion of telemetry and forecasts.
"""

__version__ = "0.1.0"
