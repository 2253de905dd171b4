"""Reading the catalogue tables and writing reports."""
