"""Heart-rate monitoring on Spark: ingestion, live clinical profiles and archive analytics."""

from pulseloom.config import CURRENT_RULES, EARLIER_RULES, AlertRules, Windowing
from pulseloom.session import build_session

__all__ = ["CURRENT_RULES", "EARLIER_RULES", "AlertRules", "Windowing", "build_session"]
