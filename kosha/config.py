"""Business constants of the savings report: band edges, thresholds, weights, model settings.

Every value here is a parameter of a published figure. Reports take a ``ReportConfig`` so a
team can rerun the same job for another date or with other thresholds without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Band:
    """Right-closed binning: label i covers ``edges[i] < x <= edges[i + 1]``.

    The lowest edge itself and anything outside the edges get no label (NULL).
    """

    name: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError(f"band {self.name}: {len(self.edges)} edges for {len(self.labels)} labels")


# Customer segments the summary tables group by; edges and labels as published.
AGE_GROUP = Band(
    "age_group",
    (18, 25, 35, 45, 55, 65, 100),
    ("18-25", "26-35", "36-45", "46-55", "56-65", "65+"),
)
INCOME_SEGMENT = Band(
    "income_segment",
    (0, 300000, 600000, 1000000, 1500000, 9999999),
    ("Low (<3L)", "Lower-Mid (3-6L)", "Mid (6-10L)", "Upper-Mid (10-15L)", "High (>15L)"),
)
CREDIT_CATEGORY = Band(
    "credit_category",
    (300, 580, 670, 740, 800, 901),
    ("Poor", "Fair", "Good", "Very Good", "Excellent"),
)
HEALTH_TIER = Band(
    "health_tier",
    (0, 40, 60, 75, 101),
    ("At Risk", "Needs Attention", "Stable", "Healthy"),
)
SAVINGS_SEGMENT = Band(
    "savings_segment",
    (0, 5000, 15000, 30000, 9999999),
    ("Low (<5K/mo)", "Medium (5-15K)", "High (15-30K)", "Premium (>30K)"),
)
RISK_LABEL = Band(
    "churn_risk_label",
    (-1, 20, 50, 75, 101),
    ("Low Risk", "Medium Risk", "High Risk", "Critical Risk"),
)

# The seven numeric inputs of the stress-risk model, in model order.
RISK_FEATURES = (
    "credit_score",
    "debt_to_income",
    "yearly_income",
    "savings_capacity",
    "num_credit_cards",
    "current_age",
    "financial_health_score",
)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one daily report run."""

    as_of: dt.datetime = dt.datetime(2025, 11, 1, 0, 0, 0)

    # Data quality: the valid credit-score range.
    credit_min: int = 300
    credit_max: int = 900

    # Financial health score: (credit - floor) / span * w_credit + (1 - clip(dti)) * w_dti
    # + log1p(income) / log1p(max income) * w_income, rounded to 2 places.
    credit_floor: int = 300
    credit_span: int = 600
    w_credit: float = 50.0
    w_dti: float = 30.0
    w_income: float = 20.0

    # Savings capacity: monthly income minus this transaction minus an EMI share of the debt.
    emi_rate: float = 0.02

    # Financial stress: all three must hold.
    stress_dti: float = 0.4
    stress_credit: int = 670
    stress_income: float = 400000.0

    # KPI threshold for a "high" credit score.
    high_credit: int = 740

    # Outlier fence multiplier on the inter-quartile range.
    iqr_k: float = 1.5

    # Random-forest stress-risk model. Its rows are dealt into so many partitions at least, and into
    # more where these would hold more than ``partition_rows`` each.
    num_trees: int = 100
    training_partitions: int = 16
    partition_rows: int = 250_000
    max_depth: int = 5
    seed: int = 42
    test_share: float = 0.2
    # The per-split feature subset: floor(sqrt(7)) = 2 of the seven features.
    feature_subset: str = "2"
    max_bins: int = 256

    # Daily drops: a row dated more than this many days before its drop is late.
    late_days: int = 7

    # Spending sprees: days between two transactions of one spree, at most.
    spree_gap_days: int = 2

    # Spending alerts: earlier transactions that a client needs, and how many times their mean
    # an amount must exceed.
    alert_history: int = 5
    alert_factor: float = 3.0

    # Trailing amount fence: days in a window, and the size of a day's quantile sketch. This size
    # keeps ranks within about 0.2 % of the number of amounts.
    fence_days: int = 30
    sketch_size: int = 2048


DEFAULT_CONFIG = ReportConfig()
