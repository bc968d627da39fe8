"""Rent-model inputs: the design matrix, the seeded split and the per-unit training rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.functions.dates import month_name, weekday_name
from leaselens.operators.sequence import nulls_last

NUMERIC_FEATURES = ["lease_term", "beds", "baths", "sq_ft", "est_vacancy", "days_till_available"]
LABEL = "true_monthly_cost"
# Indicator families: prefix, the column it reads and the level left out as baseline.
FAMILIES = [
    ("city", "city", "Washington DC"),
    ("weekday", "_weekday", "Friday"),
    ("month", "_month", "December"),
]
DESIGN_KEY = ["file_version", "line_no", "unique_id", "day_recorded"]


@dataclass(frozen=True)
class DesignLevels:
    """Indicator levels of each family (sorted) and the names of every feature, in order."""

    levels: dict[str, list[str]]

    def indicator_names(self) -> list[tuple[str, str, str]]:
        out = []
        for prefix, _col, baseline in FAMILIES:
            levels = self.levels.get(prefix, [])
            drop = baseline if baseline in levels else (levels[0] if levels else None)
            out.extend((prefix, level, f"{prefix}_{level}") for level in levels if level != drop)
        return out

    def feature_names(self) -> list[str]:
        return NUMERIC_FEATURES + [name for _p, _l, name in self.indicator_names()]


def complete_rows(curated: DataFrame) -> DataFrame:
    """Rows with a label and every numeric feature, with weekday and month names."""
    cond = F.col(LABEL).isNotNull()
    for c in NUMERIC_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return curated.filter(cond).withColumns(
        {"_weekday": weekday_name("day_recorded"), "_month": month_name("day_recorded")}
    )


def find_levels(rows: DataFrame) -> DesignLevels:
    """The distinct levels of each family among ``rows``: one aggregation whose result is a
    handful of names (model-sized state, like a fitted one-hot encoder)."""
    aggs = [F.array_sort(F.collect_set(col)).alias(prefix) for prefix, col, _b in FAMILIES]
    first = rows.agg(*aggs).first()
    return DesignLevels({prefix: list(first[prefix] or []) for prefix, _c, _b in FAMILIES})


def feature_columns(levels: DesignLevels) -> dict[str, F.Column]:
    cols = {c: F.col(c).cast("double") for c in NUMERIC_FEATURES}
    family_col = {prefix: col for prefix, col, _b in FAMILIES}
    for prefix, level, name in levels.indicator_names():
        cols[name] = F.coalesce((F.col(family_col[prefix]) == F.lit(level)).cast("double"), F.lit(0.0))
    return cols


def design_rows(curated: DataFrame, levels: DesignLevels | None = None) -> tuple[DataFrame, DesignLevels]:
    """Design rows as wide columns (one per feature) plus the key and ``label``."""
    rows = complete_rows(curated)
    levels = levels or find_levels(rows)
    cols = feature_columns(levels)
    wide = rows.select(*DESIGN_KEY, *[c.alias(n) for n, c in cols.items()], F.col(LABEL).alias("label"))
    return wide, levels


def as_feature_map(wide: DataFrame, levels: DesignLevels) -> DataFrame:
    """Wide design rows to the ``features`` map form."""
    entries = []
    for name in levels.feature_names():
        entries.extend([F.lit(name), F.col(f"`{name}`")])
    return wide.select(*DESIGN_KEY, F.create_map(*entries).alias("features"), "label")


def split_hash(seed: int) -> F.Column:
    """u in [0, 1): the first 16 hex digits of MD5('seed|unique_id|day|file_version|line_no')
    as an unsigned integer over 2^64. Depends only on the row, never on partitioning."""
    text = F.concat_ws(
        "|", F.lit(str(seed)), F.col("unique_id"), F.date_format("day_recorded", "yyyy-MM-dd"),
        F.col("file_version").cast("string"), F.col("line_no").cast("string"),
    )
    top = F.conv(F.substring(F.md5(text), 1, 16), 16, 10)
    return top.cast("double") / F.lit(float(2 ** 64))


def with_membership(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    return rows.withColumn("u", split_hash(seed)).withColumn("in_train", F.col("u") < F.lit(fraction))


def train_test_membership(design: DataFrame, fraction: float = 0.7, seed: int = 100) -> DataFrame:
    return with_membership(design, fraction, seed).select(*DESIGN_KEY, "u", "in_train")


def representative_row_per_unit(curated: DataFrame, by: str = "min_price") -> DataFrame:
    """One whole row per unit, at the smallest (by, day, url, file_version, line_no).

    A ``min_by`` aggregate, so each task reduces its share of a unit's rows before the
    shuffle and no unit's rows ever gather in one place."""
    # Copies made by a url listed twice in the catalog differ only in the catalog columns,
    # which break the remaining ties.
    order = nulls_last([by, "day_recorded", "url", "file_version", "line_no", "apartment_name", "city", "address"])
    picked = (
        curated.filter(F.col(by).isNotNull())
        .groupBy("unique_id")
        .agg(F.min_by(F.struct(*[F.col(c) for c in curated.columns if c != "unique_id"]), order).alias("r"))
    )
    return picked.select("unique_id", "r.*")


def standardization(train_wide: DataFrame, names: list[str]) -> DataFrame:
    """Per feature: training mean and population standard deviation (one aggregation)."""
    aggs = []
    for n in names:
        aggs += [F.avg(F.col(f"`{n}`")).alias(f"m{len(aggs)}"), F.stddev_pop(F.col(f"`{n}`")).alias(f"s{len(aggs)}")]
    row = train_wide.agg(*aggs).first()
    values = list(row)
    rows = [(n, values[2 * i], values[2 * i + 1]) for i, n in enumerate(names)]
    return train_wide.sparkSession.createDataFrame(rows, "feature string, mean double, std_pop double")
