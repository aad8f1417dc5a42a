"""Profile, prepare and risk-score wide payment tables on Apache Spark."""

__version__ = "0.1.0"
