"""The ways in which a job refuses to go on."""


class TallyhouseError(Exception):
    """Base of all errors that the library raises on purpose."""


class ConfigurationError(TallyhouseError):
    """The session lacks a setting that the job needs."""


class MissingInputError(TallyhouseError):
    """An input file, table, column or model is not there."""


class CorruptInputError(TallyhouseError):
    """A file cannot be read without losing some of it."""


class InvalidQueryError(TallyhouseError):
    """A question is not a query that the marts can answer."""


class RowCountError(TallyhouseError):
    """A stored table does not hold the rows that were sent to it."""


class QualityError(TallyhouseError):
    """The data broke a quality rule."""


class ModelError(TallyhouseError):
    """A model cannot be trained, loaded or explained."""
