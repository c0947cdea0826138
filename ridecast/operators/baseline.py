"""Hierarchical historical-mean baseline and its level-by-level fallback.

Seven levels of mean demand, zeros included and without smoothing:

===== ==============================================
L1    city_key, station_key, hour, weekday
L2    city_key, station_key, hour
L3    city_key, station_key
L4    city_key, hour, weekday
L5    city_key, hour
L6    hour, weekday
L7    all rows
===== ==============================================

Fitting pre-aggregates the panel to L1 sums and counts (one partial
aggregate) and writes them, so the panel is scanned once. They are the L1
table as they stand; one ``GROUPING SETS`` aggregate rolls them up to the
other levels, which have far fewer rows.

Prediction uses the most specific level whose key was seen in the fitted
rows; only an absent key falls back, so a mean of 0 is a hit. Instead of six
joins the lookup needs one join on the station: every station's L1 and L2
means are packed into small maps (at most 168 and 24 entries, the
hour-by-weekday domain), city-level maps are one row per city, L6 has at most
168 rows and the L7 mean is a scalar subquery.

A rolling backtest needs one baseline per cut-off. All of them come from one
pass: sums per key and time between two cut-offs add up to the sums before any.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.columns import CITY_KEY, HOUR_START, STATION_KEY
from ridecast.functions.calendar import hour_of, weekday_of
from ridecast.session import materialize, spread

LEVEL_KEYS = {
    "L1": [CITY_KEY, STATION_KEY, "hour", "weekday"],
    "L2": [CITY_KEY, STATION_KEY, "hour"],
    "L3": [CITY_KEY, STATION_KEY],
    "L4": [CITY_KEY, "hour", "weekday"],
    "L5": [CITY_KEY, "hour"],
    "L6": ["hour", "weekday"],
    "L7": [],
}
LEVELS = list(LEVEL_KEYS)
_GROUPING_COLUMNS = [CITY_KEY, STATION_KEY, "hour", "weekday"]


def _grouping_id(keys: list[str]) -> int:
    """Spark's grouping_id: one bit per grouping column, set when the column is rolled up."""
    bits = 0
    for col in _GROUPING_COLUMNS:
        bits = (bits << 1) | (0 if col in keys else 1)
    return bits


_LEVEL_OF_GROUPING_ID = {_grouping_id(keys): level for level, keys in LEVEL_KEYS.items()}


def with_hour_weekday(panel: DataFrame) -> DataFrame:
    """Hour (0-23) and weekday (Monday 0) from ``target_hour_start``."""
    return panel.withColumns({"hour": hour_of(HOUR_START), "weekday": weekday_of(HOUR_START)})


def level_one_sums(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum and count of demand per L1 key (and columns ``by``); the only pass over the panel."""
    return (
        with_hour_weekday(panel)
        .groupBy(*by, *LEVEL_KEYS["L1"])
        .agg(F.sum("demand").cast("double").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )


def baseline_tables(panel: DataFrame) -> DataFrame:
    """One row per level and key value: ``mean_demand`` and ``n_rows``; columns outside the level are null."""
    sums = materialize(level_one_sums(panel), "level-one-sums")
    first = sums.select(F.lit("L1").alias("level"), *_GROUPING_COLUMNS, (F.col("_sum") / F.col("_n")).alias("mean_demand"), F.col("_n").alias("n_rows"))
    return first.unionByName(_rolled_up(sums, levels=LEVELS[1:]))


def _rolled_up(sums: DataFrame, by: Sequence[str] = (), levels: Sequence[str] = LEVELS) -> DataFrame:
    """The ``levels`` from L1 sums, apart for each value of the columns ``by``."""
    rolled = sums.groupingSets([[*by, *LEVEL_KEYS[level]] for level in levels], *by, *_GROUPING_COLUMNS).agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("n_rows"), F.grouping_id().alias("_gid")
    )
    level = F.create_map(*[x for gid, lvl in _LEVEL_OF_GROUPING_ID.items() for x in (F.lit(gid), F.lit(lvl))])[F.col("_gid")]
    return rolled.select(
        *by,
        level.alias("level"),
        F.col(CITY_KEY),
        F.col(STATION_KEY),
        F.col("hour").cast("int"),
        F.col("weekday").cast("int"),
        (F.col("_sum") / F.col("n_rows")).alias("mean_demand"),
        F.col("n_rows").cast("bigint"),
    )


def fold_of(cutoffs: Sequence[datetime]) -> Column:
    """How many of the ascending cut-offs a panel row has reached; 0 before the first."""
    return sum((F.col(HOUR_START) >= F.lit(cut)).cast("int") for cut in cutoffs)


def _hw(hour: Column, weekday: Column) -> Column:
    return hour * F.lit(7) + weekday


def _means_map(level: str, key: Column) -> Column:
    entry = F.when(F.col("level") == level, F.struct(key.alias("key"), F.col("mean_demand").alias("value")))
    return F.map_from_entries(F.collect_list(entry))


@dataclass
class Baseline:
    """A fitted baseline: lookup tables derived from the long ``tables`` frame.

    With columns ``by`` it holds one baseline for each of their values, and
    rows are predicted by the one with their value.
    """

    tables: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def fit(cls, panel: DataFrame) -> Baseline:
        return cls(baseline_tables(panel))

    @classmethod
    def fit_before(cls, panel: DataFrame, cutoffs: Sequence[datetime]) -> Baseline:
        """One baseline for each ascending cut-off, of all earlier rows; ``fold`` is 1 for the first."""
        sums = level_one_sums(panel.withColumn("fold", fold_of(cutoffs)), ["fold"]).filter(F.col("fold") < len(cutoffs))
        later = sums.withColumn("fold", F.explode(F.sequence(F.col("fold") + 1, F.lit(len(cutoffs)))))
        return cls(_rolled_up(later, ["fold"]), ("fold",))

    @property
    def station_profile(self) -> DataFrame:
        t = self.tables.filter(F.col("level").isin("L1", "L2", "L3"))
        return spread(t, *self.by, CITY_KEY, STATION_KEY).groupBy(*self.by, CITY_KEY, STATION_KEY).agg(
            _means_map("L1", _hw(F.col("hour"), F.col("weekday"))).alias("_l1"),
            _means_map("L2", F.col("hour")).alias("_l2"),
            F.max(F.when(F.col("level") == "L3", F.col("mean_demand"))).alias("_l3"),
        )

    @property
    def city_profile(self) -> DataFrame:
        t = self.tables.filter(F.col("level").isin("L4", "L5"))
        return t.groupBy(*self.by, CITY_KEY).agg(
            _means_map("L4", _hw(F.col("hour"), F.col("weekday"))).alias("_l4"),
            _means_map("L5", F.col("hour")).alias("_l5"),
        )

    @property
    def hour_weekday_means(self) -> DataFrame:
        return self.tables.filter(F.col("level") == "L6").select(*self.by, "hour", "weekday", F.col("mean_demand").alias("_l6"))

    @property
    def global_mean(self) -> Column:
        return self.tables.filter(F.col("level") == "L7").select(F.max("mean_demand")).scalar()

    def predict(self, rows: DataFrame, pred_col: str = "baseline_pred", level_col: str | None = "level") -> DataFrame:
        """Add the fallback prediction to rows carrying city_key, station_key, hour and weekday."""
        joined = (
            rows.join(self.station_profile, [*self.by, CITY_KEY, STATION_KEY], "left")
            # One row per city: small by construction.
            .join(F.broadcast(self.city_profile), [*self.by, CITY_KEY], "left")
            # At most 24 x 7 rows.
            .join(F.broadcast(self.hour_weekday_means), [*self.by, "hour", "weekday"], "left")
        )
        if self.by:
            means = self.tables.filter(F.col("level") == "L7").select(*self.by, F.col("mean_demand").alias("_l7"))
            joined = joined.join(means, list(self.by), "left")
        overall = F.col("_l7") if self.by else self.global_mean
        hw = _hw(F.col("hour"), F.col("weekday"))
        candidates = [
            ("L1", F.try_element_at(F.col("_l1"), hw)),
            ("L2", F.try_element_at(F.col("_l2"), F.col("hour"))),
            ("L3", F.col("_l3")),
            ("L4", F.try_element_at(F.col("_l4"), hw)),
            ("L5", F.try_element_at(F.col("_l5"), F.col("hour"))),
            ("L6", F.col("_l6")),
        ]
        pred = F.coalesce(*[c for _, c in candidates], overall)
        out = joined.withColumn(pred_col, pred)
        if level_col:
            level = F.lit("L7")
            for name, c in reversed(candidates):
                level = F.when(c.isNotNull(), F.lit(name)).otherwise(level)
            out = out.withColumn(level_col, level)
        return out.drop("_l1", "_l2", "_l3", "_l4", "_l5", "_l6", "_l7")
