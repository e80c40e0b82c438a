"""tidepool: Spark-native jobs for staff tables, text, message topics, Avro payloads
and scheduler event logs.

Every operator is a function from DataFrames (plus plain parameters) to a DataFrame,
so it composes with ``DataFrame.transform`` and runs unchanged on a laptop or a
large cluster. Input and output paths are always arguments.
"""

__version__ = "0.1.0"
