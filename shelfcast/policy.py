"""Business thresholds and model settings shared across jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Inventory planning configuration, passed to every job that depends on a threshold."""

    # Restocking: flag stock that covers fewer than `coverage_days` of demand. Products with no sales
    # are assumed to sell `idle_sales_rate` units per day, so they are still flagged when out of stock.
    coverage_days: float = 15.0
    idle_sales_rate: float = 0.01

    # Safety stock for reorder points, in standard deviations of demand; 1.65 gives a 95% service level.
    service_factor: float = 1.65
    # Fallback lead time for the restock simulation when no supplier list provides one.
    default_lead_days: int = 7

    # Sourcing: an offer must exceed this unit margin and have at least this trend score.
    sourcing_margin: float = 10.0
    sourcing_trend: float = 0.75

    # Purchasing: order enough for `horizon_days` of forecast demand plus `safety_days` at recent sales velocity.
    horizon_days: int = 30
    safety_days: int = 7
    velocity_days: int = 30
    min_sale_days: int = 3
    fast_quantile: float = 0.6
    fast_trend: float = 0.6
    min_margin_ratio: float = 0.15
    require_cheaper: bool = True
    markup: float = 1.2

    # Models: the label is a rolling sum over `label_window` sales, ending `label_lead` sales ahead.
    label_window: int = 7
    label_lead: int = 1
    holdout_share: float = 0.2
    backtest_days: int = 30
    seed: int = 42
    learning_rate: float = 0.1
    global_trees: int = 100
    global_depth: int = 5
    sku_trees: int = 150
    sku_depth: int = 6
    smoothing: float = 0.1

    def __post_init__(self) -> None:
        if self.min_sale_days < 3:
            raise ValueError("min_sale_days must be at least 3")
        if not 0 <= self.holdout_share <= 0.5:
            raise ValueError("holdout_share must lie between 0 and 0.5")
        if not 0 <= self.fast_quantile <= 1:
            raise ValueError("fast_quantile must lie between 0 and 1")
        for name in (
            "horizon_days",
            "velocity_days",
            "label_window",
            "label_lead",
            "idle_sales_rate",
            "smoothing",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")


DEFAULT_POLICY = Policy()
