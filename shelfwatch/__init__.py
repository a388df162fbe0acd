"""Clean, store and analyse lists of publications banned in prisons, using Spark."""

__version__ = "0.1.0"
