"""Spark-native analytics for a film and television catalogue.

The package loads the catalogue's typed tables (titles, episodes, ratings,
credits, crews, people, localized titles and a feed of rating observations),
answers analytical questions about them as lazy DataFrame plans, and writes
the answers as reports.  Every query is a function from DataFrames to a
DataFrame built from Spark's own operators, so Catalyst and adaptive query
execution choose the physical plan on whatever cluster runs it.
"""

__all__ = ["jobs"]
