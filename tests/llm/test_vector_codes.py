"""Test bucketed product quantization training against an in-memory Lloyd's algorithm."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from dockcast.llm import vector_codes
from dockcast.llm.vector_codes import BUCKET_KEY, Codebooks, MemberTable
from dockcast.session import CHECKPOINT_SETTING
from tests.llm.corpora import get_physical_plan


def table(spark, rows):
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id long, vector array<long>"
    ).coalesce(3)
    return vectors_df.withColumns(
        dict.fromkeys([*BUCKET_KEY, "part", "nearest", "code"], lit("extra"))
    )


def reference_quantize(vectors, positions, size, rounds):
    """Return the codebooks and each vector ID's code and squared error as Python integers."""
    width = -(-max(map(len, vectors.values())) // positions)
    padded = [
        v + [0] * (positions * width - len(v)) for _, v in sorted(vectors.items())
    ]
    is_int64_safe = max(abs(x) for vector in padded for x in vector) < 2**20
    codebooks, codes, errors = [], [], 0
    for subvectors in np.hsplit(
        np.array(padded, np.int64 if is_int64_safe else object), positions
    ):
        codebook = subvectors[:size].copy()
        for iteration in range(rounds + 1):
            distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for entry in set(nearest) if iteration < rounds else ():
                codebook[entry] = subvectors[nearest == entry].sum(axis=0) // int(
                    (nearest == entry).sum()
                )
        codebooks.append(codebook.tolist())
        codes.append(nearest.tolist())
        errors = errors + distances.min(axis=1)
    return codebooks, dict(
        zip(sorted(vectors), zip(map(list, zip(*codes)), errors.tolist()))
    )


def encoded(codebooks, vectors_df):
    rows = vectors_df.select("vec_id", codebooks.encode("vector")).collect()
    return {vec_id: result and tuple(result) for vec_id, result in rows}


@pytest.mark.parametrize(("spread", "offset"), [(3, 0), (500, 0), (40, 2**61)])
def test_fit_handles_ties_empty_clusters_skew_and_int64_overflow(spark, spread, offset):
    points = np.random.default_rng(13).integers(-spread, spread, (300, 6)) + offset
    points[::3] = points[0]
    vectors = dict(zip(range(-50, 550, 2), points.tolist()))
    vectors_df = table(spark, reversed(vectors.items()))
    codebooks = Codebooks.fit(vectors_df, positions=3, size=12, rounds=3)
    assert (
        codebooks.entries.tolist(),
        encoded(codebooks, vectors_df),
    ) == reference_quantize(vectors, 3, 12, 3)


def test_save_load_encode_and_decode_with_edge_case_rows(spark, tmp_path):
    valid_vectors = {
        1: [1, 2],
        2: [-3],
        3: [],
        4: [0, 5, 7, -1, 9],
        2**62: [4] * 5,
        7: [1, 2],
    }
    vectors_df = table(
        spark,
        [
            *valid_vectors.items(),
            (1, [1, 2]),
            (5, None),
            (6, [1, None]),
            (None, [9] * 9),
        ],
    )
    Codebooks.fit(vectors_df, positions=2, size=3, rounds=2).save(spark, str(tmp_path))
    codebooks = Codebooks.load(spark, str(tmp_path))
    entries, codes = reference_quantize(valid_vectors, 2, 3, 2)
    assert codebooks.entries.tolist() == entries
    assert encoded(codebooks, vectors_df.dropna(subset="vec_id")) == codes | {
        5: None,
        6: None,
    }

    round_trip_df = vectors_df.withColumn("encoded", codebooks.encode("vector")).dropna(
        subset="encoded"
    )
    round_trip_df = round_trip_df.select(
        "vector", codebooks.decode("encoded.code"), "encoded.error"
    )
    for vector, decoded, error in round_trip_df.collect():
        original, reconstructed = (
            np.pad(np.array(v, int), (0, 9 - len(v))) for v in (vector, decoded)
        )
        assert ((original - reconstructed) ** 2).sum() == error
    assert not spark.catalog.listTables(pattern="codebook_members_*")
    assert not list(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("*/members"))


def test_handles_empty_tables_and_zero_length_vectors(spark, tmp_path):
    vectors_df = table(spark, [(1, []), (2, [])])
    assert encoded(Codebooks.fit(vectors_df), vectors_df) == dict.fromkeys(
        [1, 2], ([0] * 4, 0)
    )
    Codebooks.fit(vectors_df.limit(0)).save(spark, str(tmp_path))
    assert encoded(Codebooks.load(spark, str(tmp_path)), vectors_df) == {
        1: None,
        2: None,
    }


def test_aggregates_within_buckets_and_shuffles_only_reassigned_members(spark):
    vectors_df = table(
        spark, [(vec_id, [vec_id if vec_id % 3 else 0]) for vec_id in range(600)]
    )
    subvectors_df = vector_codes.split_into_subvectors(vectors_df, positions=1, width=1)
    with MemberTable.temporary(spark, buckets=4, owner_rows=40) as members:
        bucketed_df = members.settle(
            subvectors_df.withColumn("nearest", expr("int(part[0] div 30)"))
        )
        assert (
            bucketed_df.groupBy(*BUCKET_KEY).count().agg(F.max("count")).first()[0] < 60
        )
        aggregation_plan = get_physical_plan(
            vector_codes.sum_members_by_entry(bucketed_df, 1)
        )
        (shuffle,) = [
            line for line in aggregation_plan.splitlines() if "Exchange" in line
        ]
        assert "salt" not in shuffle and "Bucketed: true" in aggregation_plan

        reassigned_df = members.migrated(
            bucketed_df.withColumn("nearest", expr("least(entry, 18)"))
        )
        assert reassigned_df.agg(count("*"), F.max("entry")).first() == (600, 18)
        unshuffled_plan, shuffled_plan = get_physical_plan(reassigned_df).split(
            "Exchange"
        )
        assert "Filter NOT" in shuffled_plan and "Filter (" in unshuffled_plan


def test_training_resumes_from_saved_codebooks_and_stops_on_convergence(
    spark, tmp_path, monkeypatch
):
    vectors = dict(enumerate([x, -x] for x in (0, 1, 2, 9, 20, 21, 40)))
    vectors_df = table(spark, vectors.items())
    settle_calls = []
    original_settle = MemberTable.settle
    Codebooks.fit(vectors_df, positions=2, size=2, rounds=1).save(spark, str(tmp_path))
    codebooks = Codebooks.load(spark, str(tmp_path))
    monkeypatch.setattr(
        MemberTable,
        "settle",
        lambda *args: settle_calls.append(1) or original_settle(*args),
    )
    converged_entries = codebooks.refined(vectors_df, rounds=49).entries.tolist()
    assert (
        codebooks.entries.tolist()
        != converged_entries
        == reference_quantize(vectors, 2, 2, 50)[0]
    )
    assert len(settle_calls) < 5
    assert codebooks.refined(vectors_df.limit(0), rounds=1) is codebooks
    with pytest.raises(ValueError, match="not 3"):
        codebooks.refined(table(spark, [(1, [1, 2, 3])]), rounds=1)
