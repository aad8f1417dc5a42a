"""Exceptions for schema and data quality validation failures."""


class SchemaError(ValueError):
    """Raised when column names or types do not match the expected schema."""


class DataQualityError(ValueError):
    """Raised when rows violate a constraint on a job's input or output."""
