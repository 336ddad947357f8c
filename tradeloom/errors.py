"""Exceptions for expected job failures."""


class JobError(Exception):
    """Base class for job failures caused by invalid data or arguments. The message describes what to fix."""


class InputError(JobError):
    """Raised when an input or required column is missing, or an argument cannot be parsed."""


class MissingColumnsError(InputError):
    """Raised when an input, or one of its files, is missing columns that would otherwise be read as null."""


class CheckFailed(JobError):
    """Raised when a data quality check fails. The data protected by the check is left unchanged."""

    def __init__(self, subject: str, problems: list[str]):
        super().__init__(f"{subject}: {'; '.join(problems)}")
        self.subject = subject
        self.problems = problems
