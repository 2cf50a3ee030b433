import datetime as dt
import glob
import os

import pytest

from daylake.operators import sinks

D6, D7 = dt.date(2024, 1, 6), dt.date(2024, 1, 7)


def _table(spark, rows):
    return spark.createDataFrame(rows, "id long, data_atualizacao date")


def _content(spark, path):
    return sorted((r.id, r.data_atualizacao) for r in spark.read.parquet(path).collect())


def test_overwrite_replaces_only_present_days(spark, scratch):
    path = f"{scratch}/t"
    sinks.overwrite_partitions(_table(spark, [(1, D6), (2, D6)]), path, "data_atualizacao")
    sinks.overwrite_partitions(_table(spark, [(3, D7), (4, D7)]), path, "data_atualizacao")
    sinks.overwrite_partitions(_table(spark, [(5, D7)]), path, "data_atualizacao")
    sinks.overwrite_partitions(_table(spark, []), path, "data_atualizacao")
    assert _content(spark, path) == [(1, D6), (2, D6), (5, D7)]
    sinks.overwrite_partitions(_table(spark, [(5, D7)]), path, "data_atualizacao")
    assert _content(spark, path) == [(1, D6), (2, D6), (5, D7)]


def test_write_partitioned_rejects_null_dates_and_existing_data(spark, scratch):
    with pytest.raises(ValueError):
        sinks.write_partitioned(_table(spark, [(1, None), (2, D6)]), f"{scratch}/a", "data_atualizacao")
    assert not os.path.exists(f"{scratch}/a")
    sinks.write_partitioned(_table(spark, [(1, D6), (2, D7), (2, D7)]), f"{scratch}/b", "data_atualizacao")
    dirs = sorted(n for n in os.listdir(f"{scratch}/b") if os.path.isdir(f"{scratch}/b/{n}"))
    assert dirs == ["data_atualizacao=2024-01-06", "data_atualizacao=2024-01-07"]
    assert _content(spark, f"{scratch}/b") == [(1, D6), (2, D7), (2, D7)]
    with pytest.raises(FileExistsError):
        sinks.write_partitioned(_table(spark, [(3, D6)]), f"{scratch}/b", "data_atualizacao")
    assert _content(spark, f"{scratch}/b") == [(1, D6), (2, D7), (2, D7)]


def test_copy_rejects_overlap_and_keeps_source(spark, scratch):
    src = f"{scratch}/src"
    sinks.write_partitioned(_table(spark, [(1, D6), (2, D7), (2, D7)]), src, "data_atualizacao")
    for bad in [src, f"{src}/inner", scratch]:
        with pytest.raises(ValueError):
            sinks.copy_table(spark, src, bad, partition_col="data_atualizacao")
    copy = sinks.copy_table(spark, src, f"{scratch}/dst", partition_col="data_atualizacao")
    assert sorted((r.id, r.data_atualizacao) for r in copy.collect()) == _content(spark, src)
    assert os.path.isdir(f"{scratch}/dst/data_atualizacao=2024-01-06")
    assert _content(spark, src) == [(1, D6), (2, D7), (2, D7)]


def test_compaction_limits_files_and_keeps_rows(spark, scratch):
    path = f"{scratch}/t"
    rows = [(i % 50, D6 if i % 2 else D7) for i in range(400)]
    _table(spark, rows).repartition(16).write.partitionBy("data_atualizacao").parquet(path)
    before = _content(spark, path)
    after = sinks.compact_partitions(spark, path, "data_atualizacao", 2)
    assert sorted((r.id, r.data_atualizacao) for r in after.collect()) == before
    for day in ("2024-01-06", "2024-01-07"):
        assert 1 <= len(glob.glob(f"{path}/data_atualizacao={day}/*.parquet")) <= 2


def test_retention_drops_whole_old_partitions(spark, scratch):
    path = f"{scratch}/t"
    _table(spark, [(1, D6), (2, D7), (3, dt.date(2024, 1, 8))]).write.partitionBy("data_atualizacao").parquet(path)
    left = sinks.drop_partitions_before(spark, path, "data_atualizacao", D7)
    assert sorted((r.id, r.data_atualizacao) for r in left.collect()) == [(2, D7), (3, dt.date(2024, 1, 8))]


def test_compaction_spreads_days_over_tasks(spark, scratch, monkeypatch):
    path, asked = os.path.join(scratch, "t"), []
    _table(spark, [(i, D6 if i % 2 else D7) for i in range(40)]).write.partitionBy("data_atualizacao").parquet(path)
    frame = type(spark.range(0))
    spread = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda self, *by: asked.append(by[0]) or spread(self, *by))
    assert sinks.compact_partitions(spark, path, "data_atualizacao", 3).count() == 40
    assert asked == [6]
