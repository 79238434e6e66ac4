"""Dashboard tables: country metrics, source trends, hospital load, age structure and response measures."""
