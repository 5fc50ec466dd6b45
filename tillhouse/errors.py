"""Exceptions for job failures that an operator can act on."""

from pyspark.sql import DataFrame


class TillhouseError(Exception):
    """Base class for all Tillhouse exceptions."""


class SettingsError(TillhouseError, ValueError):
    """A setting is missing or invalid."""


class MissingColumnsError(TillhouseError, ValueError):
    """A dataset is missing required columns."""


class MissingDataError(TillhouseError):
    """A dataset expected from an upstream stage does not exist."""


class QualityGateError(TillhouseError):
    """An extract failed a critical data quality rule."""


class ValidationError(TillhouseError):
    """The warehouse, or the state that a load was about to publish, is inconsistent."""


class HistoryError(ValidationError):
    """The merged product history is inconsistent; ``blockers`` has one row per invalid product."""

    def __init__(self, message: str, blockers: DataFrame):
        super().__init__(message)
        self.blockers = blockers


class RunIdInUseError(TillhouseError):
    """The run log already has a run with this id."""


class PublishConflictError(TillhouseError):
    """A concurrent writer published first, so this draft is based on a stale snapshot."""


class DrillRefusedError(TillhouseError):
    """The change drill cannot be applied to this source."""
