"""Exceptions raised by aerosift jobs."""


class AerosiftError(Exception):
    """Base class for all aerosift exceptions."""


class BadDelivery(AerosiftError):
    """A delivery does not exist or is missing an entity or column. No data was written."""


class NoSuccessfulRunError(AerosiftError):
    """The run ledger has no successful ingestion run to process."""


class MissingTableError(AerosiftError, KeyError):
    """A required table does not exist, usually because an upstream job has not run."""


class Refused(AerosiftError):
    """A precondition failed before the job started writing."""


class DataQualityError(AerosiftError):
    """A row count, key or integrity check failed."""


class ConcurrentWriteError(AerosiftError):
    """Another writer changed the same table first."""
