"""tessera: traffic, face-capture, text, recommendation, graph and machine-learning
jobs expressed as Spark DataFrame plans.

Every public job is a function of a SparkSession and a folder of Parquet tables that
returns a DataFrame; the building blocks (sources, column functions, operators and
streaming runners) are importable on their own.
"""

__version__ = "0.1.0"
