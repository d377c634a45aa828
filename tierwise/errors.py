"""Application-level exception raised by jobs."""


class UpdateError(Exception):
    """Raised to abort an update. ``error_class`` is a short error code that a scheduler can act on."""

    def __init__(self, error_class: str, message: str):
        super().__init__(message)
        self.error_class = error_class
