"""gridsight: power-grid and weather analytics on Apache Spark.

The package turns raw grid telemetry (hourly energy balance, reservoir storage
and inflow, plant availability, thermal dispatch, capacity factor, solar
curtailment) and hourly station weather into cleaned staging relations,
dimensions and daily facts, derives daily time-series features for an
energy-deficit risk model, and trains, validates, explains and batch-scores
that model with MLlib.

Layout:

- ``sources``   raw-table schemas, readers for Parquet feeds and CSV files
- ``functions`` column expressions (parsing, cleaning, keys, ratios, bands)
- ``operators`` reusable DataFrame operators (rollups, windows, joins, top-k)
- ``plans``     the jobs: staging, dimensions, facts, quality rules, features,
                validation, metrics, training, explanation and scoring
- ``streaming`` incremental ingest and incrementally maintained daily facts
"""

__version__ = "0.1.0"
