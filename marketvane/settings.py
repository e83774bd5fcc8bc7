"""Window and threshold settings for regime scoring."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

LOOKBACK_SLACK_MINUTES = 5


@dataclass(frozen=True)
class ScoreSettings:
    """Window lengths and label thresholds.

    A window of ``n`` covers the current row and the ``n`` preceding rows. Both thresholds are
    inclusive, and the upper one is checked first.
    """

    z_window: int = 60
    vol_window: int = 15
    hi_threshold: float = 0.5
    lo_threshold: float = -0.5

    def __post_init__(self) -> None:
        if min(self.z_window, self.vol_window) < 0:
            raise ValueError(f"window lengths cannot be negative: {self}")

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> ScoreSettings:
        """Build settings from known keys in ``values``, using defaults for missing or null ones."""
        provided = [
            field for field in fields(cls) if values.get(field.name) is not None
        ]
        return cls(
            **{
                field.name: type(field.default)(values[field.name])
                for field in provided
            }
        )

    @property
    def history_rows(self) -> int:
        """Number of preceding quotes a feature row needs. The oldest only supplies a base price."""
        return max(self.z_window, self.vol_window) + 1

    @property
    def lookback_minutes(self) -> int:
        """Minutes of history that a quick refresh reads before the latest stored feature."""
        return self.z_window + LOOKBACK_SLACK_MINUTES


DEFAULT_SETTINGS = ScoreSettings()
