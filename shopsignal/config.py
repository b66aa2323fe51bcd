"""Scoring configuration shared by every recommender in the library."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, fields


@dataclass(frozen=True)
class ScoringConfig:
    """Weights, floors and list lengths of the hybrid recommender.

    Defaults: CF 0.7, content 0.2, popularity 0.1; CF scores below 0.15
    and content scores below 0.08 are dropped after normalisation; a rating of
    3 or more counts as relevant; list length adapts to the user's activity
    level (6 / 10 / 14).
    """

    cf_weight: float = 0.7
    cb_weight: float = 0.2
    popularity_weight: float = 0.1
    min_cf_score: float = 0.15
    min_cb_score: float = 0.08
    relevance_threshold: float = 3.0
    adaptive_k: bool = True
    k_low: int = 6
    k_medium: int = 10
    k_high: int = 14
    # IQR multiplier of the fence that clips CF predictions before scaling.
    cf_iqr_fence: float = 1.2
    # Popularity score used when a product has none.
    default_popularity: float = 0.5
    # CF proxy multipliers of the whole-catalog scorer, per activity level.
    proxy_low: float = 0.8
    proxy_medium: float = 1.0
    proxy_high: float = 1.2
    extra: dict = field(default_factory=dict)

    @property
    def max_k(self) -> int:
        return max(self.k_low, self.k_medium, self.k_high)

    def k_for(self, level: str | None) -> int:
        if not self.adaptive_k:
            return self.k_medium
        return {"low": self.k_low, "high": self.k_high}.get(level, self.k_medium)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_dict(cls, values: dict) -> "ScoringConfig":
        """Build a config from stored values; absent keys take the defaults."""
        known = {f.name for f in fields(cls)}
        return cls(**{k: v for k, v in values.items() if k in known})
