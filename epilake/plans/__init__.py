"""Refresh pipelines: raw feeds to lake tables and extracts, and on to the serving database."""
