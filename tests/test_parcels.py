"""Packed batches preserve every row under its key, regardless of the number of keys."""

import pyarrow as pa
import pytest

from sillon.operators import parcels


@pytest.mark.parametrize("keys_at_once", [1, 100])
def test_packed_batches_are_compact_and_lossless(spark, monkeypatch, keys_at_once):
    monkeypatch.setattr(parcels, "ROWS_AT_ONCE", 15_000)
    monkeypatch.setattr(parcels, "KEYS_AT_ONCE", keys_at_once)
    rows = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "id % 3 - 1 AS a",
        "int(id % 2) AS b",
        "id",
        "if(id % 5 > 0, concat('é', id), NULL) AS name",
        "id / 7 AS x",
    )
    packed, unpack = parcels.pack_batches_by_key(rows, ["a", "b"], 6)
    packed, rows = packed.toArrow(), rows.toArrow()
    assert len(packed) < 30 and packed.nbytes < rows.nbytes / 2
    for a in (-1, 0, 1, 2):
        for b in (0, 1):
            group, expected = (
                t.filter((t["a"].to_numpy() == a) & (t["b"].to_numpy() == b))
                for t in (packed, rows)
            )
            assert (
                unpack(group).sort_by("id").to_pylist()
                == expected.drop_columns(["a", "b"]).to_pylist()
            )


def test_packing_does_not_allocate_a_full_sorted_copy(spark, monkeypatch):
    df = spark.range(300_000).selectExpr(
        "id % 7 AS a", *(f"id / {n} AS x{n}" for n in range(1, 6))
    )
    batches = df.toArrow().to_batches()
    map_funcs = []
    allocated_bytes = []
    compress = pa.compress
    monkeypatch.setattr(df, "mapInArrow", lambda func, _: map_funcs.append(func))
    parcels.pack_batches_by_key(df, ["a"], 7)

    def compress_spy(*args, **kwargs):
        allocated_bytes.append(pa.total_allocated_bytes())
        return compress(*args, **kwargs)

    monkeypatch.setattr(pa, "compress", compress_spy)
    baseline_bytes = pa.total_allocated_bytes()
    list(map_funcs[0](batches))
    assert max(allocated_bytes) - baseline_bytes < 1.3 * sum(
        batch.nbytes for batch in batches
    )
