"""Data quality checks on the feeds and dimensions, for rows the refresh would silently drop, duplicate or misdate."""
