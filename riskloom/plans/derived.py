"""The 35 features derived from transaction time, product, card, address, email and device."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import epsilon_ratio, flag, guarded_ratio
from riskloom.functions.sql_text import quoted
from riskloom.functions.text import (
    address_key,
    device_family,
    mail_provider,
    classify_email_domain,
    classify_region_risk,
)
from riskloom.functions.time import hour_group, weekend_flag
from riskloom.operators.columns import exclude_columns
from riskloom.operators.group_features import (
    FirstSeenCodes,
    GroupFeature,
    GroupStatistics,
)
from riskloom.operators.missing import fill_sentinel
from riskloom.operators.ordering import with_lag_diff
from riskloom.operators.steps import FittedStep
from riskloom.schema import (
    AMOUNT,
    CARD_COLUMNS,
    DEVICE_COLUMNS,
    IDENTITY,
    KEY,
    EMAIL_COLUMNS,
    PRODUCT,
    TEST_TRANSACTION,
    TIME,
)
from riskloom.session import run_concurrently

# High-fraud products and billing regions, and the major commercial email domains.
RISKY_PRODUCTS = ["C", "H", "R"]
RISKY_REGIONS = [264, 325]
COMMERCIAL_DOMAINS = ("gmail.com", "yahoo.com", "outlook.com")

AMOUNT_KEYS = [*CARD_COLUMNS, *EMAIL_COLUMNS, "device_type"]
AMOUNT_GROUPS = [
    GroupFeature([key], f"new_{key}_transaction_count", f"new_{key}_transaction_mean")
    for key in AMOUNT_KEYS
]
AMOUNT_GROUP_NAMES = [name for _, *names in AMOUNT_GROUPS for name in names]
# Transaction keys are unique, so a device's row count equals its distinct transaction count.
DEVICE_GROUP = GroupFeature(DEVICE_COLUMNS, "new_device_transaction_count")
CARD_EMAIL_GROUP = GroupFeature(["card1", "p_emaildomain"], "new_card_email_freq")
GAP = "new_transaction_dt_diff"

FEATURE_NAMES = [
    "new_is_weekend",
    *AMOUNT_GROUP_NAMES,
    "new_is_fraud_high_product_cd",
    "new_transaction_amt_card1_ratio",
    "new_transaction_amt_card4_ratio",
    DEVICE_GROUP.count_name,
    "new_device_info_group",
    "new_device_type_flag",
    "new_addr_combined",
    "new_addr1_group",
    "new_hour_group",
    *(f"{column}_{part}" for column in EMAIL_COLUMNS for part in ("provider", "type")),
    "new_transaction_amt_to_card1_ratio",
    GAP,
    CARD_EMAIL_GROUP.count_name,
]

_REQUIRED_SOURCE_COLUMNS = [KEY, TIME, AMOUNT, PRODUCT, "day", "hour"]
_OPTIONAL_SOURCE_COLUMNS = [
    *CARD_COLUMNS,
    "addr1",
    "addr2",
    *EMAIL_COLUMNS,
    *DEVICE_COLUMNS,
]

# Maximum build-side rows (about 200 bytes each) per partition of a hash join, which cannot spill.
_MAX_HASHED_ROWS = 1_000_000


def time_features() -> dict[str, Column]:
    """Return the weekend flag and time-of-day bucket, derived from ``day`` and ``hour``."""
    return {
        "new_is_weekend": weekend_flag(F.col("day")),
        "new_hour_group": hour_group(F.col("hour")),
    }


def product_address_features() -> dict[str, Column]:
    """Return product and region risk indicators and a combined region-country category."""
    return {
        "new_is_fraud_high_product_cd": flag(F.col(PRODUCT).isin(RISKY_PRODUCTS)),
        "new_addr1_group": classify_region_risk(F.col("addr1"), RISKY_REGIONS),
        "new_addr_combined": address_key(F.col("addr1"), F.col("addr2")),
    }


def mail_features(
    commercial_domains: Sequence[str] = COMMERCIAL_DOMAINS,
) -> dict[str, Column]:
    """Return the provider and type of the payer and recipient email domains."""
    features = {}
    for name in EMAIL_COLUMNS:
        features[f"{name}_provider"] = mail_provider(F.col(name))
        features[f"{name}_type"] = classify_email_domain(
            F.col(name), commercial_domains
        )
    return features


def device_features() -> dict[str, Column]:
    """Return the device family and a desktop flag."""
    return {
        "new_device_info_group": device_family(F.col("device_info")),
        "new_device_type_flag": flag(F.col("device_type") == "desktop"),
    }


def amount_ratios() -> dict[str, Column]:
    """Return ratios of the amount to ``card1`` (epsilon and guarded) and to ``card4_code``."""
    amount = F.col(AMOUNT)
    return {
        "new_transaction_amt_card1_ratio": epsilon_ratio(amount, F.col("card1")),
        "new_transaction_amt_to_card1_ratio": guarded_ratio(amount, F.col("card1")),
        "new_transaction_amt_card4_ratio": epsilon_ratio(amount, F.col("card4_code")),
    }


def select_source_columns(df: DataFrame, *passthrough: Column) -> DataFrame:
    """Select the feature source columns, filling missing optional values with a sentinel.

    An absent optional column is treated as all null.
    """
    types = {field.name: field.dataType for field in (*TEST_TRANSACTION, *IDENTITY)}
    optional_columns = (
        name if name in df.columns else F.lit(None).cast(types[name]).alias(name)
        for name in _OPTIONAL_SOURCE_COLUMNS
    )
    return fill_sentinel(
        df.select(*_REQUIRED_SOURCE_COLUMNS, *optional_columns, *passthrough),
        _OPTIONAL_SOURCE_COLUMNS,
    )


@dataclass(eq=False)
class DerivedFeatures(FittedStep):
    """Append the derived features, using fitted group statistics and category codes.

    If the time gap feature is disabled and all lookups are broadcast, no shuffle is needed.
    Otherwise the time gap and group statistics are computed on a narrow projection of the source
    columns and joined back by key, so that the wide table is shuffled at most once. Row-level
    features are added after the join.
    """

    statistics: GroupStatistics
    codes: FirstSeenCodes
    commercial_domains: list[str]
    with_gap: bool

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        commercial_domains: Sequence[str] = COMMERCIAL_DOMAINS,
        with_gap: bool = True,
    ) -> "DerivedFeatures":
        """Fit on a cleaned table. With ``with_gap=False``, rows are transformed independently."""
        source_df = select_source_columns(df)
        groups = [*AMOUNT_GROUPS, DEVICE_GROUP, CARD_EMAIL_GROUP]
        statistics, codes = run_concurrently(
            df.sparkSession,
            [
                lambda: GroupStatistics.fit(source_df, groups, AMOUNT, KEY),
                lambda: FirstSeenCodes.fit(source_df, ["card4"], KEY),
            ],
        )
        return cls(statistics, codes, list(commercial_domains), with_gap)

    @property
    def _in_place(self) -> bool:
        return (
            not self.with_gap
            and self.statistics.is_broadcast
            and self.codes.is_broadcast
        )

    def _with_figures(self, rows: DataFrame) -> DataFrame:
        if self.with_gap:
            rows = with_lag_diff(rows, TIME, KEY, GAP)
        return self.codes.transform(self.statistics.transform(rows))

    def join_shuffled_figures(self, df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
        """Join the time gap and lookup features of ``cleaned_df`` by key, if they need a shuffle.

        Use a shuffle hash join if they fit in memory, to avoid sorting and spilling the wide rows.
        """
        if self._in_place:
            return df
        source_df = select_source_columns(cleaned_df)
        features_df = self._with_figures(source_df).drop(
            *exclude_columns(source_df.columns, [KEY])
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fits_in_memory = source_df.count() <= num_partitions * _MAX_HASHED_ROWS
        return df.join(
            features_df.hint("shuffle_hash" if fits_in_memory else "merge"), KEY, "left"
        )

    def complete(self, joined: DataFrame) -> DataFrame:
        """Add the remaining features to cleaned rows without a shuffle.

        ``joined`` must already contain any columns added by ``join_shuffled_figures``.
        """
        base_columns = exclude_columns(joined.columns, [*FEATURE_NAMES, "card4_code"])
        row_struct = F.expr(f"struct({', '.join(map(quoted, base_columns))})").alias(
            "_row"
        )
        source_df = select_source_columns(
            joined,
            row_struct,
            *map(F.col, exclude_columns(joined.columns, base_columns)),
        )
        features_df = (
            self._with_figures(source_df) if self._in_place else source_df
        ).withColumns(
            time_features()
            | product_address_features()
            | mail_features(self.commercial_domains)
            | device_features()
            | amount_ratios()
        )
        feature_names = (
            FEATURE_NAMES if self.with_gap else exclude_columns(FEATURE_NAMES, [GAP])
        )
        return features_df.select("_row.*", *feature_names)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.complete(self.join_shuffled_figures(dataset, dataset))
