"""End-to-end jobs that process feeds through every layer, from ingestion to published views."""
