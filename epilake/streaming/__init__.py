"""Streaming jobs that incrementally update tables as feed files arrive.

Each job processes the files that arrived since its last run and then stops, so it can be scheduled as often
as needed. Reports may arrive months late and must never be dropped, so no watermarks are used.
"""
