"""Errors raised by the pipeline gates."""


class DataQualityError(RuntimeError):
    """Raised when a dataset fails a data-quality gate (for example too few rows)."""


class PipelineConfigurationError(RuntimeError):
    """Raised when a stage cannot run with the inputs or settings it was given."""
