"""Run configuration and model parameters, validated before any Spark work starts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default dates for Python callers. The CLI always requires them explicitly.
RUN_DATE = date(2017, 8, 1)
REPORT_DATE = date(2017, 7, 31)

# Date of the full SKU match snapshot. Later snapshots are incremental.
BASE_MATCH_DATE = date(2017, 6, 10)

CLICK_LOG_DAYS = 91
SHOP_SALES_DAYS = 32

SELLERS = ("self", "pop", "all")
LEVELS = ("lvl3", "lvl4")
ITEM_TYPES = ("sku", "brand")
BASKET_RULES = ("day", "order")

# Level-3 category codes, or None for all categories.
Categories = tuple[str, ...] | None


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def require_choice(name: str, value: str, choices: tuple[str, ...]) -> None:
    require(
        value in choices, f"{name} must be one of {', '.join(choices)}; got {value!r}"
    )


def month_end_before(day: date) -> date:
    return day - timedelta(days=day.day)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        require(
            self.start <= self.end,
            f"the period starts on {self.start}, after its end {self.end}",
        )

    @classmethod
    def through(cls, end: date, num_days: int) -> DateRange:
        """Return the range of ``num_days`` days ending on ``end``, inclusive."""
        return cls(end - timedelta(days=num_days - 1), end)

    @classmethod
    def before(cls, day: date, num_days: int) -> DateRange:
        """Return the range of ``num_days`` days ending the day before ``day``."""
        return cls.through(day - timedelta(days=1), num_days)

    @property
    def days(self) -> list[date]:
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]

    def holds(self, column: str) -> Column:
        return F.col(column).between(self.start, self.end)

    def holds_time(self, column: str) -> Column:
        """Return the ``holds`` range predicate for a timestamp column, without casting each value to a date."""
        start, stop = (
            F.lit(day).cast("timestamp_ntz")
            for day in (self.start, self.end + timedelta(days=1))
        )
        return (F.col(column) >= start) & (F.col(column) < stop)


@dataclass(frozen=True)
class RunConfig:
    """Categories and date range for a category analysis.

    Attributes:
        end_date: Last day of the analysis, also used as the snapshot date.
        categories: Level-3 category codes. Defaults to all categories.
        start_date: First day of the analysis. By default the range spans ``years`` years of calendar months.
        merge_categories: Analyse the categories as one, identified by their codes joined with '-'.
    """

    end_date: date = REPORT_DATE
    categories: Categories = None
    start_date: date | None = None
    years: int = 1
    merge_categories: bool = False

    def __post_init__(self) -> None:
        require(
            type(self.end_date) is date,
            f"end_date must be a date; got {self.end_date!r}",
        )
        require(self.years >= 1, "years must be at least 1")
        require(
            self.start_date is None or self.start_date <= self.end_date,
            "start_date is after end_date",
        )
        if self.categories is None:
            require(
                not self.merge_categories, "merge_categories needs a list of categories"
            )
            return
        codes = (
            ()
            if isinstance(self.categories, str)
            else tuple(dict.fromkeys(self.categories))
        )
        require(
            bool(codes) and all(isinstance(code, str) for code in codes),
            f"categories must be a non-empty list of codes as text; got {self.categories!r}",
        )
        object.__setattr__(self, "categories", codes)

    @classmethod
    def before(cls, run_date: date, categories: Categories = None) -> RunConfig:
        """Return a config whose period ends with the last full month before ``run_date``."""
        return cls(month_end_before(run_date), categories)

    @property
    def period(self) -> DateRange:
        year, month = divmod(
            (self.end_date.year - self.years) * 12 + self.end_date.month, 12
        )
        return DateRange(self.start_date or date(year, month + 1, 1), self.end_date)


@dataclass(frozen=True)
class ScopeConfig:
    """Settings for splitting categories into scopes, the sets of items that customers can switch between.

    Attributes:
        seller: 'self' for first-party SKUs, 'pop' for marketplace SKUs, 'all' for both.
        level: 'lvl3' for one scope per category, 'lvl4' for one per subclass.
        item_type: Whether switching is measured between SKUs or between brands.
    """

    seller: str = "all"
    level: str = "lvl3"
    item_type: str = "sku"

    def __post_init__(self) -> None:
        require_choice("seller", self.seller, SELLERS)
        require_choice("level", self.level, LEVELS)
        require_choice("item_type", self.item_type, ITEM_TYPES)


@dataclass(frozen=True)
class SwitchingOptions:
    """Thresholds for measuring switching between consecutive baskets.

    Attributes:
        head_share: Keep the best sellers that make up this share of units sold; 1 keeps all SKUs.
        min_orders, max_orders: Order count bounds per customer, to exclude one-time buyers and resellers.
        min_sales, min_weeks: An item needs sales above ``min_sales`` and must sell in at least ``min_weeks`` weeks.
        basket: 'day' merges a customer's same-day orders, 'order' treats each order as a basket.
        full_price_only: Exclude order lines where less than ``full_price_share`` of the price was paid.
        adjust_for_variety: Adjust item pairs for how widely their buyers spread their spend.
    """

    head_share: float = 0.8
    min_orders: int = 2
    max_orders: int = 30
    min_sales: float = 0.0
    min_weeks: int = 10
    basket: str = "day"
    full_price_only: bool = False
    full_price_share: float = 0.95
    adjust_for_variety: bool = True

    def __post_init__(self) -> None:
        require_choice("basket", self.basket, BASKET_RULES)
        require(0 < self.head_share <= 1, "head_share must be above 0 and at most 1")
        require(
            1 <= self.min_orders <= self.max_orders,
            "min_orders must lie between 1 and max_orders",
        )


@dataclass(frozen=True)
class HaloOptions:
    """Settings for the loyal-customer halo analysis.

    Attributes:
        sku_date: Date of the SKU snapshot used to map orders to categories.
        lookback_days: Days of order history to include before the end date.
        primary_share: Primary customers are the top spenders who account for this share of sales.
        focus_share: Share of a category's primary customers classified as focus customers.
        missing_class_as_zero: Also compute a halo for SKUs that one customer class never bought.
    """

    sku_date: date = date(2017, 4, 18)
    lookback_days: int = 365
    primary_share: float = 0.8
    focus_share: float = 0.05
    missing_class_as_zero: bool = False

    def __post_init__(self) -> None:
        require(0 < self.primary_share < 1, "primary_share must lie between 0 and 1")
        require(0 <= self.focus_share <= 1, "focus_share must lie between 0 and 1")


@dataclass(frozen=True)
class ModelOptions:
    """Hyperparameter search settings for the profit model.

    Attributes:
        trials: Number of forest configurations to try: at most 100 for profit rates and 50 for net profits.
        trees: Minimum and maximum number of trees, within 10 to 500.
        depths: Minimum and maximum tree depth, within 1 to 10. Training time doubles with each level.
        train_share: Probability that a labelled SKU is assigned to the training set rather than the test set.
    """

    trials: int = 10
    trees: tuple[int, int] = (10, 500)
    depths: tuple[int, int] = (1, 10)
    train_share: float = 0.7
    seed: int = 101

    def __post_init__(self) -> None:
        (min_trees, max_trees), (min_depth, max_depth) = self.trees, self.depths
        require(1 <= self.trials <= 100, "trials must lie between 1 and 100")
        require(
            10 <= min_trees <= max_trees <= 500,
            "trees must be a range within 10 to 500",
        )
        require(
            1 <= min_depth <= max_depth <= 10, "depths must be a range within 1 to 10"
        )
        require(0 < self.train_share < 1, "train_share must lie between 0 and 1")


@dataclass(frozen=True)
class TreeOptions:
    """Node split criteria for a consumer decision tree.

    Attributes:
        min_transitions: Minimum number of basket transitions between different SKUs needed to split a node.
        min_gain: Minimum gain over chance in the switched spend that stays within the same attribute value.
        min_significance: Minimum size of that gain, in standard errors.
    """

    max_depth: int = 3
    min_transitions: int = 10
    min_gain: float = 0.01
    min_significance: float = 2.0

    def __post_init__(self) -> None:
        require(self.max_depth >= 1, "max_depth must be at least 1")
        require(self.min_gain > 0, "min_gain must be positive")


@dataclass(frozen=True)
class AssortmentOptions:
    """Objective and constraints for assortment optimization.

    Attributes:
        max_dropped_sales: Maximum share of a category's current sales that dropped SKUs may account for.
        refill: Maximum number of competitor SKUs to add per dropped SKU.
        sales_weight: Weight of sales relative to margin in the objective.
    """

    max_dropped_sales: float = 0.05
    refill: float = 1.0
    sales_weight: float = 0.1

    def __post_init__(self) -> None:
        require(
            0 <= self.max_dropped_sales < 1,
            "max_dropped_sales must be at least 0 and below 1",
        )
        require(self.refill >= 0, "refill must not be negative")
        require(self.sales_weight >= 0, "sales_weight must not be negative")
