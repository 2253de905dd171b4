"""The catalogue's analytical queries, one module per subject."""
