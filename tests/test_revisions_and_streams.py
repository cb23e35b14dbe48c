import datetime as dt
import os
import pathlib
import shutil

import pytest

from voltlens import schemas
from voltlens.operators import upsert
from voltlens.streaming import queries

from .builders import grid_row
from .oracle import canonical_rows

T0 = dt.datetime(2019, 1, 2, 2, 0)


def _rows():
    return [
        grid_row(ba="AAAA", hour=1, demand="900", published=T0),
        grid_row(ba="AAAA", hour=1, demand="950", published=T0 + dt.timedelta(days=30)),  # revision
        grid_row(ba="AAAA", hour=1, demand="800", published=T0 + dt.timedelta(days=2)),
        grid_row(ba="AA,AA", hour=2, demand="1,000", published=T0),
        grid_row(ba="AAAA", hour=2, demand="2,000", published=T0),  # same key, greater text wins
        grid_row(ba="BBBB", date="1/2/2019", hour=1, demand=None, published=T0),
        grid_row(ba="BBBB", date="01/02/2019", hour=1, demand="10", published=T0),
        grid_row(ba="CCCC", date="01/05/2020", hour=3, published=T0),
        grid_row(ba="CCCC", date="01/05/2020", hour=3, published=T0),  # exact repeat
        grid_row(ba=None),
        grid_row(date="02/30/2019"),
        grid_row(hour=None),
    ]


def _merge_in_batches(spark, root, batches):
    table = f"{root}/table"
    for i, batch in enumerate(batches):
        df = spark.createDataFrame(batch, schemas.GRID_HOURLY)
        upsert.merge_batch(spark, df, table, f"{root}/staging", f"{root}/quarantine", batch_id=i)
    return upsert.read_keyed_table(spark, table)


def test_upsert_keeps_latest_revision_per_key(spark, scratch_dir):
    out = _merge_in_batches(spark, scratch_dir, [_rows()]).collect()
    by_key = {(r.balancing_authority, r.data_date, r.hour_number): r for r in out}
    assert len(out) == 4
    assert by_key[("AAAA", dt.date(2019, 1, 2), 1)].demand_mw == 950.0
    assert by_key[("AAAA", dt.date(2019, 1, 2), 2)].demand_mw == 2000.0
    assert by_key[("BBBB", dt.date(2019, 1, 2), 1)].demand_mw == 10.0
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine").count()
    assert quarantined == 3


def test_upsert_is_independent_of_batch_order_and_reruns(spark, scratch_dir):
    rows = _rows()
    whole = canonical_rows(_merge_in_batches(spark, f"{scratch_dir}/a", [rows]).toPandas())
    forward = [rows[i::3] for i in range(3)]
    backward = list(reversed(forward))
    got_f = canonical_rows(_merge_in_batches(spark, f"{scratch_dir}/b", forward).toPandas())
    got_b = canonical_rows(_merge_in_batches(spark, f"{scratch_dir}/c", backward + [backward[0]]).toPandas())
    assert got_f == whole == got_b


def _land(spark, folder, name, rows, part):
    df = spark.createDataFrame(rows, schemas.RAW_TABLES[name])
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/landing-{part}")
    target = f"{folder}/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    for f in os.listdir(f"{folder}/landing-{part}"):
        if f.endswith(".parquet"):
            os.replace(f"{folder}/landing-{part}/{f}", f"{target}/{part}-{f}")


def test_interrupted_merge_loses_no_stored_row(spark, scratch_dir, monkeypatch):
    rows = _rows()
    half = len(rows) // 2
    whole = _merge_in_batches(spark, f"{scratch_dir}/whole", [rows[:half], rows[half:], rows[half:]])
    whole_rows = canonical_rows(whole.toPandas())

    root = f"{scratch_dir}/broken"
    _merge_in_batches(spark, root, [rows[:half]])
    overwrite = upsert._overwrite_partitions

    def stop_between_delete_and_write(df, table_path):
        shutil.rmtree(next(p for p in pathlib.Path(table_path).glob("*/*") if p.is_dir()))
        raise RuntimeError("stopped")

    monkeypatch.setattr(upsert, "_overwrite_partitions", stop_between_delete_and_write)
    with pytest.raises(RuntimeError, match="stopped"):
        _merge_in_batches(spark, root, [rows[half:]])
    monkeypatch.setattr(upsert, "_overwrite_partitions", overwrite)
    repeated = _merge_in_batches(spark, root, [rows[half:]])
    assert canonical_rows(repeated.toPandas()) == whole_rows


def test_interrupted_clean_up_loses_no_stored_row(spark, scratch_dir, monkeypatch):
    """What is left of a half-deleted stage must not replace the partitions it came from."""
    rows = _rows()
    third = len(rows) // 3
    batches = [rows[:third], rows[third : 2 * third], rows[2 * third :]]
    whole = canonical_rows(_merge_in_batches(spark, f"{scratch_dir}/whole", batches).toPandas())

    root = f"{scratch_dir}/broken"
    _merge_in_batches(spark, root, batches[:1])
    remove = upsert._remove_own_dir

    def stop_after_one_file(spark, stage):
        next(pathlib.Path(stage).glob("part-*")).unlink()
        raise RuntimeError("stopped")

    monkeypatch.setattr(upsert, "_remove_own_dir", stop_after_one_file)
    with pytest.raises(RuntimeError, match="stopped"):
        _merge_in_batches(spark, root, batches[1:2])
    monkeypatch.setattr(upsert, "_remove_own_dir", remove)
    assert canonical_rows(_merge_in_batches(spark, root, batches[2:]).toPandas()) == whole
