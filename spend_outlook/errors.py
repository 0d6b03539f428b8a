"""Exceptions that abort a job before it modifies any data."""


class SpendOutlookError(ValueError):
    """Base class for all input and configuration errors raised by this library."""


class SettingsError(SpendOutlookError):
    """An argument or setting is missing or invalid."""


class SchemaError(SpendOutlookError):
    """An input table is missing a declared column, or a column does not conform to the schema."""


class UnitIdError(SpendOutlookError):
    """The business unit table contains a duplicate or null unit ID."""


class MalformedMonthError(SpendOutlookError):
    """A cost record has a billing month that is not in ``yyyyMM`` format."""


class NoRowsError(SpendOutlookError):
    """There are no rows to forecast, publish or report."""


class PublishError(SpendOutlookError):
    """The rows to publish do not match what the caller declared."""
