"""Upserts and change tracking for corrected, added and withdrawn case reports."""
