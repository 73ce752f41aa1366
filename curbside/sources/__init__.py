"""Data sources and storage: inputs, connectors, tables and the catalog."""
