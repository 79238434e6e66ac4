"""Ingestion of published files and uploaded archives into the raw zone, with defensive parsing and validation."""
