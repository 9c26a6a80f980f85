"""Test that a Python task's peak memory doesn't grow with the number or length of histories. All data is synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa

from barloom.models import regimes
from barloom.operators.workers import matrix_to_list_array, rebatch_by_length


def test_rebatch_limits_values_per_batch_without_splitting_lists():
    lengths = [30_000, 5, 250_000, 60_000, 30_000, 5, 30_000, 5, 5]
    batch = pa.record_batch(
        [pa.array([np.zeros(length) for length in lengths])], names=["values"]
    )
    lengths_by_chunk = [
        chunk["values"].value_lengths().to_pylist()
        for chunk in rebatch_by_length([batch], "values", 3)
    ]
    assert lengths_by_chunk == [
        [250_000],
        [60_000, 30_000],
        [30_000, 30_000, 5],
        [5, 5, 5],
    ]


def test_regime_fitting_peak_memory_does_not_scale_with_symbol_count():
    model = regimes.RegimeModel(
        np.full(3, 1 / 3), np.full((3, 3), 1 / 3), np.eye(3), np.ones((3, 3))
    )

    def measure_peak_bytes(num_symbols: int) -> int:
        histories = matrix_to_list_array(
            np.random.default_rng(0).normal(size=(num_symbols, 1_000))
        )
        batch = pa.record_batch([histories] * 3, names=list(regimes.FEATURES))
        tracemalloc.start()
        try:
            num_days = sum(
                stats["value"][1].as_py() for stats in regimes._e_step(model, [batch])
            )
            assert num_days == 1_000 * num_symbols
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(1_000) < 1.5 * measure_peak_bytes(200)


def test_arrow_batch_size_is_bounded_for_long_histories(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                [[len(batch)], [batch.nbytes]], names=["histories", "bytes"]
            )

    histories = spark.range(4_000, numPartitions=1).selectExpr(
        "array_repeat(DOUBLE(id), 1000) AS returns"
    )
    batch_sizes = histories.mapInArrow(
        measure_batch_sizes, "histories BIGINT, bytes BIGINT"
    ).collect()
    assert sum(row.histories for row in batch_sizes) == 4_000
    assert max(row.bytes for row in batch_sizes) < 10_000_000
