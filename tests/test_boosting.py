"""Boosted trees against a plain calculation on a few rows."""

import numpy as np
import pytest

from ridecast.ml.boosting import TreeEnsemble, bin_limits, fit_trees

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 8, (300, 3)).astype(float)
    values[::9, 2] = -1e9
    label = (values[:, 0] * 3 + (values[:, 1] > 4) * values[:, 2].clip(0) + rng.integers(0, 3, 300)).astype(int)
    return values, label


def grown(values, target, depth):
    """Mean of each row's leaf in the tree that lowers the squared error most at every node."""
    out = np.full(len(target), target.mean())
    if not depth:
        return out
    best = (1e-9, None)
    for f in range(values.shape[1]):
        for at in np.unique(values[:, f])[:-1]:
            left = values[:, f] <= at
            parts = target[left], target[~left]
            gain = sum(p.sum() ** 2 / len(p) for p in parts) - target.sum() ** 2 / len(target)
            if gain > best[0] + 1e-9:
                best = gain, left
    if best[1] is not None:
        for side in (best[1], ~best[1]):
            out[side] = grown(values[side], target[side], depth - 1)
    return out


def frame(spark, rows, parts):
    data = [(*map(float, v), int(y)) for v, y in zip(*rows, strict=True)]
    return spark.createDataFrame(data, "a double, b double, c double, label bigint").repartition(parts)


def test_trees_equal_a_plain_calculation(spark, rows, tmp_path):
    values, label = rows
    plain, errors = grown(values, label.astype(float), 3), []
    for i in range(4):
        errors.append(np.abs(label - plain).mean())
        plain = plain + 0.5 * grown(values, np.where(label >= plain, 1.0, -1.0), 3)
    for parts in (1, 7):
        table = frame(spark, rows, parts)
        model = fit_trees(table, FEATURES, "label", 4, 0.5, 3, 32, 1)
        assert model.errors(table, "label") == pytest.approx(errors)
    model.save(spark, f"{tmp_path}/trees")
    again = TreeEnsemble.load(spark, f"{tmp_path}/trees")
    pairs = table.select(model.predicted().alias("x"), again.predicted().alias("y")).collect()
    assert all(p.x == p.y for p in pairs)


def test_one_stage_for_each_level(spark, rows):
    table = frame(spark, rows, 2).localCheckpoint()
    sc = spark.sparkContext
    sc.setJobGroup("boosting-stages", "")
    try:
        fit_trees(table, FEATURES, "label", 10, 0.1, 4, 32, 1)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("boosting-stages")]
    ran = {s for job in jobs for s in job.stageIds if (info := tracker.getStageInfo(s)) and info.numCompletedTasks}
    assert 40 <= len(ran) <= 50


def test_long_fits_keep_only_the_newest_checkpoint(spark, rows, monkeypatch):
    monkeypatch.setattr("ridecast.ml.boosting.CHECKPOINT_ROUNDS", 2)
    removed = []
    monkeypatch.setattr("ridecast.ml.boosting.remove_written", lambda _, path: removed.append(path))
    table = frame(spark, rows, 2)
    saved = fit_trees(table, FEATURES, "label", 7, 0.5, 3, 32, 1)
    assert len(set(removed)) == len(removed) == 3
    monkeypatch.undo()
    assert saved.errors(table, "label") == fit_trees(table, FEATURES, "label", 7, 0.5, 3, 32, 1).errors(table, "label")


def test_limits_hold_a_frequent_value_apart():
    few = bin_limits(np.array([0.0, 0.0, 1.0, np.nan, 3.0]), 32)
    assert few.tolist() == [0.5, 2.0]
    many = bin_limits(np.concatenate([np.zeros(900), np.arange(1, 101)]), 8)
    assert len(many) <= 7 and many[0] == 0.5
    assert len(bin_limits(np.arange(1000.0), 32)) == 31
