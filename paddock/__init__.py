"""paddock: turn JSON timing-API feeds into clean, incrementally maintained Spark tables.

The package is organised by what a data team touches:

* ``paddock.functions``  - column expressions (timestamp normalisation, text cuts, money, JSON, URLs)
* ``paddock.operators``  - DataFrame operators (filters, joins, keyed loads, quality checks, responses)
* ``paddock.sources``    - ingestion and export (REST on executors, REST as a data source, CSV, JDBC)
* ``paddock.plans``      - the motorsport timing model: typed tables, loaders, staging views, marts
* ``paddock.streaming``  - the same loads run as Structured Streaming jobs with idempotent sinks
"""

__version__ = "0.1.0"
