"""The evaluation dataset build: a ride export to numbered station-hour targets and labels.

Order of work: key the rides, count sparse demand and reduce the two
dimensions (three partial aggregates), build the zero-filled grid per
station, keep daytime hours, cap the hours per city, number the rows, attach
station and city-hour attributes, then split into a label-free targets table
and a private labels table. The labelled panel is written once to the shared
work folder and both tables are projections of it, so the build runs once
for both outputs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridecast.columns import (
    CITY_KEY,
    HOUR_START,
    PANEL_KEYS,
    STATION_ATTRS,
    STATION_KEY,
    STATION_KEYS,
    WEATHER,
)
from ridecast.functions.calendar import date_of, hour_of, weekday_of
from ridecast.operators.dimensions import city_hour_weather, station_dimension
from ridecast.operators.keys import keyed_rides, with_keys
from ridecast.operators.panel import build_grid, hourly_demand
from ridecast.operators.sampling import (
    DAYTIME_HOURS,
    DEFAULT_HOUR_CAPS,
    DEFAULT_SEED,
    cap_eval_hours,
    filter_target_hours,
    stable_ids,
)
from ridecast.session import materialize, work_path

log = logging.getLogger(__name__)

TARGET_COLUMNS = [
    "id",
    HOUR_START,
    "city",
    "start_station_id",
    *STATION_ATTRS,
    *WEATHER,
    "date",
    "weekday",
    "weekend",
    "holiday",
    "holiday_name",
    "working_day",
    "hour_ts",
    "hour",
]
LABEL_COLUMNS = ["id", "city", "start_station_id", HOUR_START, "demand"]
CITY_HOUR_COLUMNS = [*WEATHER, "weekend", "holiday", "holiday_name", "working_day"]


@dataclass(frozen=True)
class BuildOptions:
    """Parameters of the dataset build; the defaults are the standard evaluation build."""

    grid_mode: str = "active_window"
    before: int = 0
    after: int = 0
    min_hours: int = 72
    keep_hours: Iterable[int] | str | None = DAYTIME_HOURS
    caps: Mapping[str, int] | None = None
    seed: int = DEFAULT_SEED
    on_invalid: str = "error"

    def hour_caps(self) -> Mapping[str, int]:
        return DEFAULT_HOUR_CAPS if self.caps is None else self.caps


@dataclass
class BuildParts:
    """The intermediate tables of a build, before the rows are numbered."""

    keyed: DataFrame
    demand: DataFrame
    stations: DataFrame
    city_hours: DataFrame
    grid: DataFrame


def build_parts(rides: DataFrame, options: BuildOptions = BuildOptions()) -> BuildParts:
    """Key the rides and build the thinned grid with its two dimensions."""
    if "start_station_id" not in rides.columns and "station_id" not in rides.columns:
        raise ValueError("rides need a station column")
    if "hour_ts" not in rides.columns and "started_at" not in rides.columns:
        raise ValueError("rides need a time column")
    keyed = keyed_rides(rides, on_invalid=options.on_invalid)
    # Sparse demand feeds the grid, the city bounds and the audits: write it once.
    # Rides left out are counted in the same pass.
    invalid = Observation()
    counted = with_keys(rides).select(*PANEL_KEYS).observe(invalid, F.count_if(F.col(HOUR_START).isNull()).alias("rides"))
    demand = materialize(hourly_demand(counted.filter(F.col(HOUR_START).isNotNull())), "hourly-demand")
    log.info("rides left out for an invalid hour: %d", invalid.get["rides"])
    grid = build_grid(demand, options.grid_mode, options.before, options.after, options.min_hours)
    # The thinned grid is read twice by the hour cap (its distinct hours, then its rows).
    grid = materialize(filter_target_hours(grid, options.keep_hours), "thinned-grid")
    grid = cap_eval_hours(grid, options.hour_caps(), options.seed)
    return BuildParts(keyed, demand, station_dimension(keyed), city_hour_weather(keyed), grid)


def require_unique(right: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``right`` written once; stops the build if a key repeats, since its join would multiply rows."""
    right = materialize(right, name)
    if not right.groupBy(*keys).count().filter("count > 1").isEmpty():
        raise ValueError(f"{name}: repeated values of {', '.join(keys)}")
    return right


def labelled_panel(parts: BuildParts) -> DataFrame:
    """Numbered grid rows with raw ids, station and city-hour attributes and demand."""
    numbered = stable_ids(parts.grid)
    stations = require_unique(parts.stations, STATION_KEYS, "stations")
    city_hours = require_unique(parts.city_hours.select(CITY_KEY, HOUR_START, *CITY_HOUR_COLUMNS), [CITY_KEY, HOUR_START], "city-hours")
    panel = numbered.join(stations, STATION_KEYS, "left").join(city_hours, [CITY_KEY, HOUR_START], "left")
    return panel.withColumns(
        {
            "date": date_of(HOUR_START),
            "weekday": weekday_of(HOUR_START),
            "hour": hour_of(HOUR_START),
            "hour_ts": F.col(HOUR_START),
        }
    )


def targets_of(panel: DataFrame) -> DataFrame:
    """The public targets: features without demand, ride-only columns or internal keys."""
    return panel.select(*TARGET_COLUMNS)


def labels_of(panel: DataFrame) -> DataFrame:
    """The private labels: id, raw city and station, hour and demand."""
    return panel.select(*LABEL_COLUMNS)


@dataclass
class EvalSet:
    """A materialised build: the labelled panel written once, with its two projections."""

    panel: DataFrame
    panel_path: str

    @property
    def targets(self) -> DataFrame:
        return targets_of(self.panel)

    @property
    def labels(self) -> DataFrame:
        return labels_of(self.panel)


def build_eval_set(rides: DataFrame, options: BuildOptions = BuildOptions(), panel_path: str | None = None) -> EvalSet:
    """Run the whole build and write the labelled panel once (to the shared work folder by default)."""
    parts = build_parts(rides, options)
    panel = labelled_panel(parts)
    spark = rides.sparkSession
    path = panel_path or work_path(spark, "labelled-panel")
    panel.select(*PANEL_KEYS, *[c for c in panel.columns if c not in PANEL_KEYS]).write.mode("overwrite").parquet(path)
    return EvalSet(spark.read.parquet(path), path)


def write_eval_set(eval_set: EvalSet, targets_path: str, labels_path: str, fmt: str = "parquet") -> tuple[str, str]:
    """Write the targets and labels tables; CSV gets ``yyyy-MM-dd HH:mm:ss`` timestamps."""
    from ridecast.sources.sinks import write_table

    write_table(eval_set.targets, targets_path, fmt=fmt)
    write_table(eval_set.labels, labels_path, fmt=fmt)
    return targets_path, labels_path


def join_cardinality(parts: BuildParts) -> DataFrame:
    """Prove each enrichment join of the build is many-to-one.

    One row per join (station, city_hour, demand): rows of the thinned grid,
    key values repeated on the right side, and rows after the left join.
    """
    grid = parts.grid.select(*PANEL_KEYS)
    grid_rows = grid.select(F.count(F.lit(1))).scalar()
    checks = [
        ("station", parts.stations, STATION_KEYS),
        ("city_hour", parts.city_hours, [CITY_KEY, HOUR_START]),
        ("demand", parts.demand, PANEL_KEYS),
    ]
    rows = []
    for name, right, keys in checks:
        right_keys = right.select(*keys)
        dup = right_keys.groupBy(*keys).count().filter(F.col("count") > 1).select(F.count(F.lit(1))).scalar()
        out_rows = grid.join(right_keys, keys, "left").select(F.count(F.lit(1))).scalar()
        rows.append(
            grid.sparkSession.range(1).select(
                F.lit(name).alias("join_name"),
                grid_rows.alias("grid_rows"),
                dup.alias("duplicate_right_keys"),
                out_rows.alias("output_rows"),
            )
        )
    out = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return out.withColumn("passes", (F.col("duplicate_right_keys") == 0) & (F.col("output_rows") == F.col("grid_rows")))

