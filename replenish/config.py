"""Planning parameters.

Every job takes one frozen :class:`Policy`. Its values become literals in the
Spark plans, so changing a parameter never changes the shape of a plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Demand classes, in the order the safety multipliers are listed.
NON_MOVING = "Non-Moving"
SLOW_MOVING = "Slow-Moving"
MEDIUM_DEMAND = "Medium-Demand"
FAST_MOVING = "Fast-Moving"
ULTRA_FAST_MOVING = "Ultra-Fast-Moving"
TRENDING = "Trending"
SEASONAL = "Seasonal"
NEW_PRODUCT = "New-Product"
DEFAULT = "Default"

# Safety-stock multiplier per demand class; "Default" covers any other label.
DEFAULT_MULTIPLIERS = (
    ("Non-Moving", 0.0),
    ("Slow-Moving", 0.5),
    ("Medium-Demand", 0.75),
    ("Fast-Moving", 1.5),
    ("Ultra-Fast-Moving", 2.0),
    ("Trending", 1.75),
    ("Seasonal", 1.25),
    ("New-Product", 1.0),
    ("Default", 1.0),
)

# Substrings of a cleaned product name that keep it out of forecasting
# (testers and bags); the leading space of " BAG" is part of the keyword.
DEFAULT_EXCLUSION_KEYWORDS = ("TESTER", " BAG")

UNKNOWN_PRODUCT = "Unknown_Product"
UNKNOWN_LOCATION = "Unknown_Godown"


@dataclass(frozen=True)
class Policy:
    """Replenishment settings shared by every job."""

    lead_time_days: int = 45
    """Supplier lead time; also the forecast horizon in days."""
    moq: float = 30.0
    """Minimum order quantity; also the fallback demand of an unmodelled key."""
    non_moving_threshold: float = 10.0
    """Units a year at or below which an item is non-moving."""
    seasonal_years_back: tuple[int, ...] = (1, 2, 3)
    seasonal_period_months: int = 3
    recent_window_days: int = 365
    trending_threshold: float = 1.5
    seasonal_threshold: float = 2.0
    ultra_fast_from: float = 1001.0
    fast_from: float = 501.0
    medium_from: float = 101.0
    medium_to: float = 500.0
    """Upper end of the medium band, used by the buffer and intermittent policies."""
    slow_to: float = 100.0
    """Upper end of the slow band, used by the buffer and intermittent policies."""
    base_safety_days: float = 7.0
    multipliers: tuple[tuple[str, float], ...] = DEFAULT_MULTIPLIERS
    exclusion_keywords: tuple[str, ...] = DEFAULT_EXCLUSION_KEYWORDS
    hub: str = "Main Location"
    """Central warehouse that places the network's purchase order."""
    sales_file_glob: str = "sales*.xml"
    month_days: float = 30.4375
    """Average month length used to turn a period's units into a monthly rate."""
    changepoint_prior: float = 0.3
    """Scale of the seasonal model's prior on changes of the trend's slope."""
    seasonal_prior: float = 1.0
    """Scale of its prior on yearly and weekly effects; 1 is as large as the trend itself."""
    holiday_prior: float = 0.8
    """Scale of its prior on holiday effects."""
    seasonality: str = "multiplicative"
    """Whether seasonal and holiday effects are shares of the trend (``multiplicative``)
    or units that come on top of it (``additive``)."""
    croston_alphas: tuple[int, int] = (10, 30)
    """Smoothing constants searched by Croston, in hundredths, inclusive."""
    dedup_columns: tuple[str, ...] = field(
        default=("sale_date", "product", "location", "quantity", "source_file")
    )

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)

DEFAULT_POLICY = Policy()
