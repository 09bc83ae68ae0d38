from __future__ import annotations

import random
import re
from itertools import combinations, product
from operator import xor

import pytest
from xxhash import xxh64_intdigest

from ratehouse.llm import queries, simhash
from tests.llm.corpora import (
    edge_case_pairs,
    documents,
    sort_rows,
    prose,
    table_rows,
    collect_sorted_tuples,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_groups(pairs):
    fingerprints = [fingerprint(text) for _, text in pairs]
    groups = [{i} for i in range(len(pairs))]
    for i, j in combinations(range(len(pairs)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    member_ids = [
        [pairs[member][0] for member in group if pairs[member][0] is not None]
        for group in groups
    ]
    return [
        (doc_id, value, min(ids, default=None))
        for (doc_id, _), value, ids in zip(pairs, fingerprints, member_ids)
    ]


def signed(value):
    return value - (value >> 63 << 64)


def test_simhash_query_matches_brute_force(spark, sample_dir, tmp_path):
    pairs = [
        (row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")
    ]
    pairs += [(-1 - doc_id, f"{text} edited") for doc_id, text in pairs[:100]]
    documents(spark, pairs).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force_groups(pairs)
    ]
    assert collect_sorted_tuples(
        queries.simhash_groups(spark, str(tmp_path))
    ) == sort_rows(expected)
    assert len({component_id for _, _, component_id in expected}) < len(
        {value for _, value, _ in expected}
    )


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(2, 2), (2, 8), (3, 4), (0, 2), (1, 32)]
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, max_distance, segment_bits
):
    rng = random.Random(max_distance)
    values = {0, 1, 3, 1 << 63, 3 << 62, 2**64 - 1, 2**64 - 4, 2**62 - 1}
    for base_value in [rng.getrandbits(64) for _ in range(20)]:
        for _ in range(15):
            flipped_bits = rng.sample(
                rng.choice([range(64), range(58, 64), range(4)]), rng.randrange(4)
            )
            values.add(base_value ^ sum(1 << bit for bit in flipped_bits))
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in values] * 2, "fingerprint long"
    )
    near_pairs = [
        pair
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    expected = [tuple(sorted(map(signed, pair))) for pair in near_pairs]
    assert collect_sorted_tuples(
        simhash.find_near_duplicate_pairs(fingerprints_df, max_distance, segment_bits)
    ) == sort_rows(expected)


def test_skewed_cell_is_split_without_losing_pairs(spark, monkeypatch):
    # The first 1,024 values have one bit set in each of their ten lowest 2-bit segments, so they share a grid point.
    values = [
        int("".join(segments), 2) for segments in product(["01", "10"], repeat=10)
    ] + [0b0101_0101_0101_0101_0111]
    original_cells_around = simhash._cells_around
    max_cell_sizes = []

    def cells_around_spy(*args):
        cells_df = original_cells_around(*args)
        max_cell_sizes.append(
            cells_df.groupBy("cell").count().groupBy().max("count").first()[0]
        )
        return cells_df

    monkeypatch.setattr(simhash, "_cells_around", cells_around_spy)
    pairs_df = simhash.find_near_duplicate_pairs(
        spark.createDataFrame(zip(values), "fingerprint long")
    )
    assert collect_sorted_tuples(pairs_df) == sort_rows(
        pair for pair in combinations(sorted(values), 2) if xor(*pair).bit_count() <= 2
    )
    assert max(max_cell_sizes) <= 65


def test_edge_case_groups_match_brute_force(awkward_docs):
    expected = [
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in brute_force_groups(edge_case_pairs())
    ]
    assert collect_sorted_tuples(
        simhash.find_near_duplicate_groups(awkward_docs)
    ) == sort_rows(expected)


def test_dedup_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(awkward_docs):
    deduped_df = simhash.drop_near_duplicates(awkward_docs)
    assert deduped_df.columns == awkward_docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in [1, 4, 4, None, -5, 6, 7, 8, 9, 10]
    )


def test_transitive_matches_and_exact_duplicates_each_form_one_group(spark):
    words, chain = prose(9, 3_000).split(), []
    for step in range(400):
        edited = [*words[: 7 * step], "edit", *words[7 * step + 1 :]]
        if (
            len(chain) < 8
            and 0
            < (fingerprint(" ".join(edited)) ^ fingerprint(" ".join(words))).bit_count()
            <= 2
        ):
            chain.append(" ".join(words := edited))
    assert (fingerprint(chain[0]) ^ fingerprint(chain[-1])).bit_count() > 2
    groups_df = simhash.find_near_duplicate_groups(
        documents(spark, [*chain, *["the same few words"] * 3_000])
    )
    assert collect_sorted_tuples(groups_df.groupBy("component_id").count()) == [
        (0, len(chain)),
        (len(chain), 3_000),
    ]


def test_empty_input_has_no_groups(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).count() == 0
