"""Market-regime analytics on Spark: compute per-minute scores and labels from price quotes."""

from marketvane.session import build_session, configure
from marketvane.settings import ScoreSettings
from marketvane.sources.store import Store

__all__ = ["ScoreSettings", "Store", "build_session", "configure"]
