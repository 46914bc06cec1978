"""Errors that callers are expected to handle."""


class StarloomError(Exception):
    """Base class for this library's errors."""


class ConstraintViolation(StarloomError):
    """Rows violate a table's declared constraints. Nothing was committed."""


class AdoptionRefused(ConstraintViolation):
    """Imported tables violate constraints. ``offences`` holds row counts by table and rule."""

    ANY_RULE = "any"

    def __init__(self, violation_counts: dict[str, dict[str, int]]):
        super().__init__(violation_counts)
        self.offences = violation_counts

    def __str__(self) -> str:
        return "the tables break constraints: " + ", ".join(
            f"{rule} in {row_count} rows of {table}"
            for table, rule_counts in self.offences.items()
            for rule, row_count in rule_counts.items()
            if row_count and rule != self.ANY_RULE
        )


class CommitConflict(StarloomError):
    """A concurrent writer committed first. Reopen the tables and retry."""


class TableNotFound(StarloomError):
    """The requested table or version does not exist at the given location."""
