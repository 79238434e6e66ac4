"""Shared DataFrame operators, each designed to handle key skew."""
