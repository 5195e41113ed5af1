"""crashgrid: Spark-native analytics for geolocated, timestamped incident records.

The package turns raw incident text into typed, clean and feature layers, reports severity
risk along time, weather and road dimensions, assigns incidents to regions with a grid-indexed
point-in-polygon join, builds map layers and trains severity classifiers with MLlib. Every
operator is a lazy ``DataFrame -> DataFrame`` function; jobs in :mod:`crashgrid.plans` chain them.
"""

__version__ = "0.1.0"
