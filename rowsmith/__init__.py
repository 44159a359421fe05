"""Build, load, tune and monitor relational datasets with Spark."""

__version__ = "0.1.0"
