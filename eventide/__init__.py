"""eventide: near-real-time analytics over keyed event streams on Spark.

The package decodes raw topic records (video views, meter readings and weather
documents), lands them as queryable datasets, keeps running engagement metrics,
pairs energy readings with weather observations and fits usage models, using
only DataFrames, Spark SQL, Structured Streaming and MLlib so that the same
transformations run on tables and on streams.
"""

__version__ = "0.1.0"
