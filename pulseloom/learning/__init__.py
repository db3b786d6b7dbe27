"""Models trained on the archive using Spark MLlib and aggregations.

Every supervised model is evaluated on held-out patients or days.
"""
