"""Ingestion and export: catalog sources, REST fetches on executors, a REST data source, CSV, JDBC."""
