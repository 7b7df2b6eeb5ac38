import random
from pathlib import Path

import pytest

from tarmac.sources.batch_tables import BatchTable, KeyedTable
from tests.support import assert_same_rows, column


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, folder):
    table = BatchTable(folder, {"id": "bigint"})
    assert table.read().count() == 0 and table.last_batch() is None
    for batch_id in (-3, 10, 10):
        table.append(spark.range(batch_id, batch_id + 2), batch_id)
    assert sorted(column(table.read(), "id")) == [-3, -2, 10, 11]

    (Path(folder.path) / "batch_10/_SUCCESS").unlink()
    assert sorted(column(table.read(), "id")) == [-3, -2] and table.last_batch() == -3
    table.append(spark.range(20, 21), 10)
    assert sorted(column(table.read(), "id")) == [-3, -2, 20]


@pytest.mark.parametrize("newest_by", ["merged_in", "value"])
def test_upserts_and_deletes_match_reference_dict_across_snapshots(
    spark, folder, newest_by
):
    rng = random.Random(2)
    table = KeyedTable(
        folder, {"key": "int", "value": "int"}, ["key"], newest_by, snapshot_every=3
    )
    values = iter(rng.sample(range(1000), 1000))
    expected = {}
    for batch_id in range(7):
        changes = [
            (key, next(values), rng.random() < 0.3) for key in rng.sample(range(30), 12)
        ]
        table.merge(
            spark.createDataFrame(changes, "key int, value int, is_deleted boolean"),
            batch_id,
        )
        for key, value, is_deleted in changes:
            if newest_by == "merged_in" or value > expected.get(key, (-1,))[0]:
                expected[key] = value, is_deleted
    active_rows = [
        {"key": key, "value": value}
        for key, (value, is_deleted) in expected.items()
        if not is_deleted
    ]
    assert_same_rows(table.read(), active_rows)
    folders_read = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert folders_read == {"snapshots/batch_5", "changes/batch_6"}
