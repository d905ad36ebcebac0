"""Test sequence packing against a brute-force bin search and with a token ID round trip."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_zipf_words, table
from tillhouse.llm.packing import (
    BIN_BITS,
    SPLIT_PATTERN,
    pack_best_fit,
    pack_documents,
    build_packed_sequences,
    place,
    read_vocabulary,
)
from tillhouse.llm.queries import packing_plan

SIZES_SCHEMA = "doc_id long, source string, cluster int, n_tokens long"
DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
BITMASK_STRATEGY = st.sampled_from([0, 1, 2, 4, 8, 16])


def validate_and_get_bins(plan: list, capacity: int) -> list[list]:
    """Return each bin's chunks, asserting that they are contiguous, fit the capacity and share no source or cluster."""
    bins = defaultdict(list)
    for chunk in sorted(plan, key=lambda chunk: chunk.offset):
        bins[chunk.bin_id].append(chunk)
    for chunks in bins.values():
        *offsets, end = accumulate((chunk.n_tokens for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and end <= capacity
        for column in ("source", "cluster"):
            values = [chunk[column] for chunk in chunks if chunk[column] is not None]
            assert len(values) == len(set(values))
    return list(bins.values())


@settings(max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), BITMASK_STRATEGY, BITMASK_STRATEGY),
        min_size=1,
        max_size=40,
    )
)
def test_each_chunk_is_placed_in_best_fitting_compatible_bin(chunks):
    bins = []
    for chunk, placement in zip(chunks, place(*zip(*chunks), 10), strict=True):
        size, source, cluster = chunk
        candidates = [
            (-sum(member[0] for member in members), bin_index)
            for bin_index, members in enumerate([*bins, []])
            if sum(member[0] for member in members) + size <= 10
            and not any(member[1] & source or member[2] & cluster for member in members)
        ]
        negated_fill, bin_index = min(candidates)
        assert placement == (bin_index, -negated_fill)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append(chunk)


def test_places_every_token_once_and_fills_bins_despite_source_skew(spark):
    rng = random.Random(0)
    rows = [
        (i, f"s{i % 3 and i % 17}", i % 900, int(rng.lognormvariate(4.2, 0.9)) + 1)
        for i in range(3000)
    ]
    plan = pack_best_fit(
        table(spark, rows, SIZES_SCHEMA), capacity=128, shard_pieces=1000
    ).collect()
    spans_by_doc = defaultdict(list)
    for chunk in sorted(plan, key=lambda chunk: chunk.first_token):
        spans_by_doc[chunk.doc_id].append((chunk.first_token, chunk.n_tokens))
    assert spans_by_doc == {
        doc_id: [(start, min(128, n - start)) for start in range(0, n, 128)]
        for doc_id, _, _, n in rows
    }
    assert sum(row[3] for row in rows) > 0.97 * 128 * len(
        validate_and_get_bins(plan, 128)
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, None, None, 3),
        (1, None, None, 3),
        (None, None, None, 3),
        (2, "a", 1, None),
        (3, "a", 1, 0),
    ]
    plan = pack_best_fit(table(spark, rows, SIZES_SCHEMA), capacity=10).collect()
    assert [
        [chunk.doc_id for chunk in chunks] for chunks in validate_and_get_bins(plan, 10)
    ] == [[1, 1, None]]
    assert pack_documents(table(spark, [], DOCUMENTS_SCHEMA)).isEmpty()


def test_duplicate_rows_are_distributed_across_shards(spark):
    plan = pack_best_fit(
        table(spark, [(1, "a", 1, 5)] * 500, SIZES_SCHEMA), capacity=10, shard_pieces=50
    ).collect()
    assert len(validate_and_get_bins(plan, 10)) == 500
    assert max(Counter(chunk.bin_id >> BIN_BITS for chunk in plan).values()) < 100


def test_near_duplicates_from_different_sources_never_share_a_sequence(spark, tmp_path):
    words = [f"w{i}" for i in range(9)] * 20
    texts = [" ".join(words), " ".join([*words, "more"]), "\n".join(words).upper()]
    rows = [(doc_id, text, f"s{doc_id}") for doc_id, text in enumerate(texts)]
    rows += [
        (None, "no id", None),
        (None, "no id", None),
        (7, "one id", None),
        (7, None, None),
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    plan = packing_plan(spark, str(tmp_path)).collect()
    assert Counter(chunk.doc_id for chunk in plan) == Counter(row[0] for row in rows)
    assert (
        len({chunk.bin_id for chunk in plan if chunk.source})
        == len(validate_and_get_bins(plan, 2048))
        == 3
    )
    assert len({chunk.bin_id for chunk in plan if chunk.doc_id is None}) == 2


def test_packed_sequences_round_trip_document_tokens(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "copy",
        "copy",
        " " * 200_000,
        " ".join(generate_zipf_words(rng, 30_000)),
    ]
    texts += [" ".join(generate_zipf_words(rng, rng.randrange(60))) for _ in range(40)]
    texts += [
        "".join(rng.choices("  \n\t\u00a0\u2003\u3000's1é漢.", k=30))
        for _ in range(200)
    ] + [""]
    docs_df = table(
        spark,
        [(doc_id, text, f"s{doc_id % 7}") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    plan_df = pack_documents(docs_df, capacity=512)
    validate_and_get_bins(chunks := plan_df.collect(), 512)

    sequences = {
        row.bin_id: row.token_ids
        for row in build_packed_sequences(docs_df, plan_df).collect()
    }
    tokens = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.first_token):
        tokens[chunk.doc_id] += sequences[chunk.bin_id][
            chunk.offset : chunk.offset + chunk.n_tokens
        ]
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_vocabulary(),
        special_tokens={},
    )
    assert tokens == {
        doc_id: [*encoding.encode_ordinary(text or ""), encoding.n_vocab]
        for doc_id, text in enumerate(texts)
    }
    assert sum(map(len, sequences.values())) == sum(map(len, tokens.values()))
