"""Validation helpers and exceptions for job arguments and output."""


class OptionError(ValueError):
    """Raised when a job is given an invalid option or path."""


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


def validate_integer(name: str, value: object, minimum: int = 1) -> int:
    """Return ``value`` if it is an integer of at least ``minimum``, otherwise raise :class:`OptionError`."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise OptionError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )
    return value


def validate_proportion(name: str, value: float) -> float:
    """Return ``value`` if it is in the range (0, 1], otherwise raise :class:`OptionError`."""
    if not 0 < value <= 1:
        raise OptionError(f"{name} must lie above 0 and not above 1, not {value!r}")
    return value
