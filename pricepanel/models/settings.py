"""Model types and their training settings."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.numbers import parse_decimal

# Gradient-boosted regression trees and extremely randomised trees (extra trees).
BOOSTED, AVERAGED = "xgb", "et"
MODEL_TYPES = (BOOSTED, AVERAGED)

UNLIMITED_DEPTH = 2**31 - 1

_SQL_TYPES = {str: "string", int: "int", float: "double", bool: "boolean"}


def resolve_model_types(model_type: str | None) -> tuple[str, ...]:
    """Return the requested model type as a tuple, or all model types if it is None."""
    if model_type is None:
        return MODEL_TYPES
    if model_type not in MODEL_TYPES:
        raise ValueError(
            f"Unknown model type {model_type!r}: choose from {', '.join(MODEL_TYPES)}"
        )
    return (model_type,)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a single fit, named as in common tree libraries."""

    model_type: str = BOOSTED
    n_estimators: int = 100
    max_depth: int = 6
    seed: int = 42

    # Boosted trees only: learning rate, L2 and L1 leaf regularisation, minimum split gain, minimum days
    # per child, and the fractions of days and features sampled for each tree.
    learning_rate: float = 0.3
    reg_lambda: float = 1.0
    reg_alpha: float = 0.0
    gamma: float = 0.0
    min_child_weight: float = 1.0
    subsample: float = 1.0
    colsample_bytree: float = 1.0

    # Extra trees only; max_features is the fraction of features considered at each split.
    max_features: float = 1.0
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    bootstrap: bool = False

    def __post_init__(self):
        resolve_model_types(self.model_type)
        if self.n_estimators < 1 or self.max_depth < 0:
            raise ValueError("A model needs at least one tree and a depth of 0 or more")

    def column(self, **overrides: Column) -> Column:
        """Return the settings as a struct column. Non-null values in ``overrides`` take precedence."""
        values = {name: F.lit(value) for name, value in asdict(self).items()}
        values |= {
            name: F.coalesce(column, values[name]) for name, column in overrides.items()
        }
        return F.struct(
            *(
                values[field.name].cast(_SQL_TYPES[field.type]).alias(field.name)
                for field in fields(self)
            )
        )


SETTING_NAMES = tuple(field.name for field in fields(TreeSettings))
AVERAGING_SETTINGS = (
    "max_features",
    "min_samples_split",
    "min_samples_leaf",
    "bootstrap",
)
SHARED_SETTINGS = ("n_estimators", "max_depth", "seed")
_SETTING_TYPES = {field.name: field.type for field in fields(TreeSettings)}

# Range checks by setting name. Each validator accepts either a number or a Column.
_SETTING_VALIDATORS = {
    name: validator
    for names, validator in {
        ("n_estimators", "max_depth", "min_samples_leaf"): lambda count: (count >= 1)
        & (count < 2**31),
        ("min_samples_split",): lambda count: (count >= 2) & (count < 2**31),
        ("seed",): lambda seed: (seed >= 0) & (seed < 2**31),
        (
            "learning_rate",
            "subsample",
            "colsample_bytree",
            "max_features",
        ): lambda ratio: (ratio > 0)
        & (ratio <= 1),
        ("reg_lambda", "reg_alpha", "gamma", "min_child_weight"): lambda value: (
            value >= 0
        )
        & (value < math.inf),
    }.items()
    for name in names
}

# Each learner's defaults for unspecified settings.
LEARNER_DEFAULTS = {
    BOOSTED: TreeSettings(BOOSTED),
    AVERAGED: TreeSettings(AVERAGED, max_depth=UNLIMITED_DEPTH),
}

# Settings for the daily models (also the tuning baseline), the inference registry model and the backtest model.
BASE_SETTINGS = {
    BOOSTED: TreeSettings(
        BOOSTED,
        n_estimators=200,
        max_depth=11,
        learning_rate=0.01,
        reg_lambda=10.0,
        gamma=0.01,
    ),
    AVERAGED: TreeSettings(AVERAGED, n_estimators=40, max_depth=11),
}
REGISTRY_SETTINGS = TreeSettings(BOOSTED, n_estimators=40, max_depth=11)
BACKTEST_SETTINGS = LEARNER_DEFAULTS[BOOSTED]


def get_setting_names(model_type: str) -> list[str]:
    """Return the names of the settings supported by a model type."""
    specific = (
        name
        for name in SETTING_NAMES[1:]
        if (name in AVERAGING_SETTINGS) == (model_type == AVERAGED)
    )
    return list(dict.fromkeys([*SHARED_SETTINGS, *specific]))


def validate_setting(model_type: str, name: str, value: object) -> int | float | bool:
    """Cast a configured value to its setting's type. Raise ValueError for an unknown setting or invalid value."""
    if name not in get_setting_names(model_type):
        raise ValueError(
            f"Unknown {model_type} setting {name!r}: choose from {', '.join(get_setting_names(model_type))}"
        )
    setting_type = _SETTING_TYPES[name]
    if type(value) not in (
        (int, float) if setting_type is float else (setting_type,)
    ) or not (setting_type is bool or _SETTING_VALIDATORS[name](value)):
        raise ValueError(
            f"Invalid value for the {model_type} setting {name}: {value!r}"
        )
    return setting_type(value)


def parse_boosting_settings(df: DataFrame) -> dict[str, Column]:
    """Parse the boosting setting columns in ``df`` as numbers, replacing invalid values with null.

    Strings must be plain decimal numbers, or one to nine digits for integer settings.
    """

    def parse_setting(name, is_string):
        value = F.col(name)
        is_integer = _SETTING_TYPES[name] is int
        if is_string and is_integer:
            value = F.when(value.rlike(r"\A[0-9]{1,9}\z"), value)
        number = parse_decimal(value.cast("string"))
        is_valid = _SETTING_VALIDATORS[name](number) & (
            number % 1 == 0 if is_integer else F.lit(True)
        )
        return F.when(is_valid, number).cast(_SQL_TYPES[_SETTING_TYPES[name]])

    return {
        name: parse_setting(name, dtype == "string")
        for name, dtype in df.dtypes
        if name in get_setting_names(BOOSTED)
    }


def boosting_parameter_columns() -> dict[str, Column]:
    """Return the ``settings`` struct fields that apply to boosted models, keyed by name, for run logging."""
    return {
        name: F.col("settings")[name]
        for name in SETTING_NAMES
        if name not in AVERAGING_SETTINGS
    }


def with_settings(samples: DataFrame, settings: Sequence[TreeSettings]) -> DataFrame:
    """Repeat each row once per entry in ``settings``, adding the ``settings`` and ``model_type`` columns."""
    exploded = samples.withColumn(
        "settings", F.explode(F.array(*(config.column() for config in settings)))
    )
    return exploded.withColumn("model_type", F.col("settings.model_type"))
