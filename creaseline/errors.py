"""Exceptions raised by creaseline jobs. Each message states what needs to be fixed."""


class CreaselineError(Exception):
    """Base class that lets callers distinguish creaseline errors from Spark errors."""


class ConfigurationError(CreaselineError):
    """The Spark session or input location is misconfigured."""


class NoMatchFilesError(CreaselineError):
    """The input contains no ``.json`` files, so a rebuild would publish empty tables."""


class RejectedFilesError(CreaselineError):
    """Input files failed validation in strict mode."""


class UnknownIdentityError(CreaselineError):
    """Team or venue names could not be resolved by the policies in strict mode."""


class QualityError(CreaselineError):
    """At least one data-quality check failed."""


class IncompleteExportError(CreaselineError):
    """An export directory is missing, still being written, or only partially written."""


class ConvergenceError(CreaselineError):
    """An iterative model did not converge to the required tolerance."""
