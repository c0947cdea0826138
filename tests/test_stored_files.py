"""Checks of the files as they are stored: columns, model names, CSV cells, texts at the edge."""

from pyspark.sql import functions as F

from ridecast.functions.keys import add_station_key, ride_hour
from ridecast.operators.audits import stability_audit
from ridecast.plans import evaluation
from ridecast.sources.tables import read_rides_csv, read_table


def stored(spark, data_dir, tmp_path, **changed):
    for name in ("target_rows", "target_labels", "forecasts"):
        table = read_table(spark, f"{data_dir}/sf0.001", name)
        changed.get(name, lambda x: x)(table).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_guard_sees_columns_that_targets_must_not_have(spark, data_dir, tmp_path):
    root = stored(spark, data_dir, tmp_path, target_rows=lambda x: x.drop("id").withColumn("demand", F.lit(1)), target_labels=lambda x: x.drop("city"))
    row = evaluation.leakage_audit(spark, root).first()
    assert (row["banned_columns"], row["has_id"], row["label_columns_missing"], row["passes"]) == ("demand", False, "city", False)


def test_cyclical_features_derive_absent_columns(spark, data_dir, tmp_path):
    root = stored(spark, data_dir, tmp_path, target_rows=lambda x: x.drop("hour", "weekday"))
    whole = evaluation.cyclical_features(spark, f"{data_dir}/sf0.001").orderBy("id").collect()
    assert evaluation.cyclical_features(spark, root).orderBy("id").collect() == whole


def test_models_named_like_numbers_stay_apart(spark, data_dir, tmp_path):
    def renamed(x):
        one = x.filter("model = 'hist_mean_v1'")
        return one.withColumn("model", F.lit("1")).union(one.withColumn("model", F.lit("01")))

    board = evaluation.model_evaluation(spark, stored(spark, data_dir, tmp_path, forecasts=renamed), str(tmp_path / "out"))
    assert {r["model"] for r in board.collect()} == {"1", "01"}


def test_odd_station_ids_and_hours(spark):
    ids = {"12e2147483647": "12e2147483647", " 20417.0 ": "20417", "1e3": "1000", "0e99999999999": "0", "7e-99999999": "7e-99999999"}
    rows = add_station_key(spark.createDataFrame([(x,) for x in ids], "start_station_id string")).collect()
    assert {r["start_station_id"]: r["station_key"] for r in rows} == ids
    hours = spark.createDataFrame([("2026-01-05 08:00:00\n",), ("2026-01-05 08:00:00",)], "h string")
    assert hours.filter(ride_hour("h").isNotNull()).count() == 1


def test_quoted_csv_cells_keep_their_commas_and_quotes(spark, tmp_path):
    (tmp_path / "rides.csv").write_text('row_seq,holiday_name,city,start_station_id,hour_ts\n1,"the ""big"", day",city 1,7,\n')
    row = read_rides_csv(spark, str(tmp_path / "rides.csv")).first()
    assert (row["holiday_name"], row["city"]) == ('the "big", day', "city 1")


def test_stability_audit_catches_changing_and_order_dependent_forecasters(spark, data_dir):
    targets = read_table(spark, f"{data_dir}/sf0.001", "target_rows").select("id", "city")
    calls = []

    def changing(rows):
        calls.append(1)
        return rows.select("id", F.lit(float(len(calls))).alias("prediction"))

    row = stability_audit(targets, changing).first()
    assert row["n_repeat_mismatch"] == row["n_rows"] > 0

    by_place = lambda rows: rows.select("id", F.monotonically_increasing_id().cast("double").alias("prediction"))
    row = stability_audit(targets, by_place).first()
    assert row["n_repeat_mismatch"] == 0 and row["n_shuffle_mismatch"] > 0
