"""Motor-racing analytics on Spark, from raw result tables to evaluated podium models."""

from pitwall.session import build_session
from pitwall.sources.archive import Archive

__all__ = ["Archive", "build_session"]
