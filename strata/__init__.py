"""strata: data preparation, profiling, hypothesis testing and k-means clustering on Spark.

Every operator takes and returns Spark DataFrames.  Learned state (fences, fill
values, ranges, categories, centroids) is a small model that reaches the driver;
the rows themselves never do.
"""

__version__ = "0.1.0"
