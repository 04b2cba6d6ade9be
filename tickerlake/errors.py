"""Exceptions raised by jobs. Each message tells the operator what to check."""


class LakeError(RuntimeError):
    """Base class for the library's exceptions."""


class IncompleteOutputError(LakeError):
    """Raised when a job tries to read output that is missing or only partially written."""


class MissingInputError(LakeError):
    """Raised when a stream's input table is missing, so that the job does not succeed without reading any data."""


class MissingMembersTableError(LakeError):
    """Raised when no listing page has a members table, which probably means the page layout has changed."""


class TableExistsError(LakeError):
    """Raised when a gold table already exists and the caller did not ask to replace it."""


class TableOwnershipError(TableExistsError):
    """Raised when a gold table's name is already registered by another lake."""


class StageFailedError(LakeError):
    """Raised when a pipeline stage fails. Downstream stages are not started."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"the {stage} stage failed: {cause}")
        self.stage = stage
