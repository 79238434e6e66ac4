"""Readers for feeds, the publisher's files and uploaded archives."""
