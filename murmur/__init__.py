"""murmur: Spark-native processing of social posts and market messages.

The package decodes JSON messages landed from a topic, labels their sentiment,
removes duplicates, sets failed messages aside, publishes results to topics and
warehouse tables with checkpointed recovery, computes dashboard and service
metrics, and trains and scores a small sequence-regression model on executors.

Layout:

- ``sources``   reading landed tables and topic streams
- ``functions`` column expressions (decoding, sentiment, prices, JSON kinds)
- ``operators`` batch DataFrame operators over the landed tables
- ``sinks``     topic publishing and the results / posts tables
- ``streaming`` Structured Streaming branches of the main job
- ``plans``     runnable jobs of the form ``job(spark, tables_dir) -> DataFrame``
- ``forecast``  price-return sequences and the LSTM trained across executors
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
