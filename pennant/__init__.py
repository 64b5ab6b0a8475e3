"""pennant: Spark-native standings analytics and qualification forecasting.

The package turns raw league standings, season statistics, roster movements and
stored web pages into clean tables, point-in-time features, model tables,
forecasts and evaluation reports.  Every operator takes and returns Spark
DataFrames so that the same code runs on a laptop and on a large cluster.

Layout:

- ``sources``   readers for the raw tables and file-like inputs, and the sinks
- ``functions`` column expressions that clean and decode published text cells
- ``operators`` DataFrame-to-DataFrame building blocks (features, metrics, reports)
- ``ml``        model preparation, fitting and backtests on ``pyspark.ml``
- ``plans``     end-to-end jobs that read a table folder and return a result
- ``streaming`` incremental refresh jobs built on Structured Streaming
"""

__version__ = "0.1.0"
