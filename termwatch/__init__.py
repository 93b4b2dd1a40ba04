"""Engagement, retention and risk analytics for learning programs that run across many schools."""

from termwatch.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
