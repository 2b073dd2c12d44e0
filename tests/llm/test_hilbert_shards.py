import zlib
from itertools import product

import numpy as np

from contrail.llm.hilbert_shards import hilbert_index, hilbert_shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def test_the_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 3), (3, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=dims))).T
        order = np.argsort(hilbert_index(cells, bits))
        assert sorted(hilbert_index(cells, bits).tolist()) == list(range(cells.shape[1]))
        assert (np.abs(np.diff(cells[:, order], axis=1)).sum(axis=0) == 1).all()


def test_shards_are_equal_and_gapless(spark):
    rows = [(i, None if i % 9 == 0 else "é" * (i % 7), [None, "en", "de"][i % 3], "hot" if i % 2 else f"s{i % 5}", i % 11, "x") for i in range(500)]
    rows += rows[:3]
    found = hilbert_shards(spark.createDataFrame(rows, SCHEMA), 7).toPandas()
    assert sorted(found.doc_id) == sorted(r[0] for r in rows)
    sizes = found.groupby("shard").size()
    assert sorted(sizes.index) == list(range(7)) and sizes.max() - sizes.min() <= 1
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    text = {r[0]: (r[1] or "").encode() for r in rows}
    assert all(r.size_ == len(text[r.doc_id]) + 8 and r.text_crc32 == zlib.crc32(text[r.doc_id]) for r in found.rename(columns={"size": "size_"}).itertuples())


def test_empty_table(spark):
    assert hilbert_shards(spark.createDataFrame([], SCHEMA), 7).collect() == []
