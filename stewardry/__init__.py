"""Spark jobs for data cataloging, lineage and PII governance across a data estate."""

from stewardry.session import build_session
from stewardry.settings import Settings
from stewardry.sources.estate import Estate

__all__ = ["Estate", "Settings", "build_session"]
