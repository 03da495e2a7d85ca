"""Exceptions raised when input fails validation."""

from collections.abc import Iterable


class InvalidInputError(ValueError):
    """The input files are invalid. ``reasons`` holds one message per problem."""

    def __init__(self, summary: str, reasons: Iterable[str]):
        self.summary = summary
        self.reasons = list(reasons)
        super().__init__(f"{summary}: {'; '.join(self.reasons)}")


class FolderValidationError(InvalidInputError):
    """A folder contains unexpected files, invalid headers or malformed records."""


class ViewInputError(InvalidInputError):
    """An input required by the document view is missing from the tables."""
