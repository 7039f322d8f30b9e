"""One error type for every data problem a feed refuses to paper over."""

from __future__ import annotations


class FeedError(Exception):
    """Raised when input data or parameters cannot produce a correct feed."""


class MissingColumnsError(FeedError):
    """Raised when a feed's required source columns are absent."""

    def __init__(self, feed: str, missing: list[str]):
        self.feed = feed
        self.missing = sorted(missing)
        super().__init__(f"{feed}: missing required columns {self.missing}")


class EmptyInputError(FeedError):
    """Raised when a feed's input or result has no rows."""
