"""Exceptions and warnings for expected job failures."""


class TermwatchError(Exception):
    """Base class for all termwatch errors."""


class SettingsError(TermwatchError, ValueError):
    """A setting is unknown, malformed or missing."""


class QualityError(TermwatchError):
    """A delivery failed a data quality check."""


class OrphanKeyError(TermwatchError):
    """A session or assessment references a student or school that doesn't exist."""


class InvalidDateError(TermwatchError):
    """A CSV record has an unparseable value in a date column that requires strict parsing."""


class HeaderError(TermwatchError):
    """An input CSV header is missing required columns."""


class ConvergenceError(TermwatchError):
    """An iterative algorithm didn't converge, so its result would violate the job's guarantees."""


class ConvergenceWarning(UserWarning):
    """A model fit reached its iteration limit, so its coefficients may be suboptimal."""


class RelationshipError(TermwatchError):
    """The dashboard's tables don't form a valid star schema."""


class PrivacyError(TermwatchError):
    """A data release would allow students to be re-identified from their attributes."""


class OutputError(TermwatchError, FileExistsError):
    """An output path or table name is already used by something the job must not overwrite."""


class MissingStageError(TermwatchError, FileNotFoundError):
    """A stage depends on a table that an upstream stage hasn't written yet."""
