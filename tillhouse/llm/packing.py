"""Best-fit packing of documents into training sequences, keeping same-source and duplicate documents separate.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling", 2024). The
packing plan is computed from token counts alone, in hash-partitioned shards of bounded size, so that a large source or
duplicate cluster is spread across all shards.
"""

from __future__ import annotations

import base64
import math
import os
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.frames import broadcast_value
from tillhouse.llm.texts import (
    SLICE_BYTES,
    sum_by_group,
    to_list_array,
    slice_batches,
    get_utf8_buffers,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that byte-level BPE vocabularies of this kind apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Longer runs with no word boundary are encoded in chunks to bound the tokenizer's memory and stack usage.
MAX_CHUNK_CHARS = 1 << 16
DUPLICATES_PER_CHUNK = 1 << 16
# A bin ID holds the shard in its high bits and the bin's index within the shard in this many low bits.
BIN_BITS = 24

# Bytes that cannot start a whitespace character. SPLIT_PATTERN always splits before a space followed by one of them.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    cluster: Column | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Count tokens per document (doc_id, text, source), including an EOS token, and pack with ``pack_best_fit``.

    ``cluster`` identifies a document's duplicate cluster; by default, documents with identical text share a cluster.
    ``vocabulary`` is the path to a BPE ranks file and defaults to a file in ``TOKENIZER_DIR``. Null or empty text
    yields only the EOS token.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    count_tokens = _make_tokenizer_udf(docs.sparkSession, vocabulary, with_ids=False)
    cluster = xxhash64(text) if cluster is None else cluster
    return pack_best_fit(
        docs.select(
            "doc_id",
            "source",
            cluster.alias("cluster"),
            count_tokens(text).alias("n_tokens"),
        ),
        capacity,
    )


def pack_separating_duplicates(
    docs: DataFrame,
    groups: DataFrame,
    capacity: int = 2048,
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack like ``pack_documents``, using each document's ``component`` from ``group_by_simhash`` as its cluster.

    Tokens are counted before the join with ``groups`` to avoid shuffling text. IDs may be duplicated or null.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    doc_id = col("doc_id").cast("long").alias("doc_id")
    count_tokens = _make_tokenizer_udf(docs.sparkSession, vocabulary, with_ids=False)
    join_key = struct(doc_id, xxhash64(text).alias("text_hash")).alias("key")
    token_counts = docs.select(
        join_key, doc_id, "source", count_tokens(text).alias("n_tokens")
    )
    clusters = groups.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        F.min("component").alias("cluster")
    )
    return pack_best_fit(
        skew_aware_join(token_counts, clusters, "key", "left"), capacity
    )


def pack_best_fit(
    token_counts: DataFrame, capacity: int = 2048, shard_pieces: int = 4096
) -> DataFrame:
    """Pack rows (doc_id, source, cluster, n_tokens) into bins, with at most one piece per source or cluster in a bin.

    Each document is split into pieces of ``capacity`` tokens plus a remainder. Pieces are assigned longest first to the
    eligible bin with the least free space. Returns one row per piece: ``doc_id``, ``source``, ``cluster``,
    ``first_token`` (its start in the document), ``n_tokens``, ``bin_id`` and ``offset`` (its start in the bin).

    A null source or cluster never conflicts. Rows with a null or non-positive token count are dropped. Ties are broken
    by ID, then in favor of the older bin. Duplicate rows are each packed, and empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("a bin must hold at least one token")
    rows = token_counts.select(
        col("doc_id").cast("long"), "source", "cluster", col("n_tokens").cast("long")
    )
    rows = materialize(rows).filter(col("n_tokens") > 0)
    piece_count = rows.agg(F.sum(ceil(col("n_tokens") / capacity))).first()[0] or 1

    piece_starts = sequence(lit(0), col("n_tokens") - 1, lit(capacity))
    pieces = _with_duplicate_index(rows).withColumn(
        "first_token", explode(piece_starts)
    )
    shard_hash = xxhash64(
        "doc_id", "source", "cluster", "n_tokens", "copy", "first_token"
    )
    pieces = pieces.select(
        "doc_id",
        "source",
        "cluster",
        "first_token",
        least(col("n_tokens") - col("first_token"), lit(capacity)).alias("n_tokens"),
        pmod(shard_hash, lit(math.ceil(piece_count / shard_pieces))).alias("shard"),
    )
    output_schema = (
        pieces.drop("shard")
        .schema.toNullable()
        .add("bin_id", "long")
        .add("offset", "long")
    )
    return pieces.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity), output_schema
    )


def build_packed_sequences(
    docs: DataFrame, plan: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Build one row per bin of a plan: ``bin_id``, ``token_ids``, and the ``doc_ids`` and ``offsets`` of its pieces.

    Texts are joined by ID, so IDs must be non-null. If several texts share an ID, the lexicographically greatest one
    is used.
    """
    encode = _make_tokenizer_udf(docs.sparkSession, vocabulary, with_ids=True)
    texts = docs.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("text").cast("string").alias("text")
    )
    tokens = texts.select("doc_id", encode(coalesce("text", lit(""))).alias("tokens"))
    token_ids = F.slice(
        "tokens", col("first_token").cast("int") + 1, col("n_tokens").cast("int")
    )
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", token_ids.alias("ids")))
    )
    bins = plan.join(tokens, "doc_id").groupBy("bin_id").agg(pieces.alias("pieces"))
    return bins.select(
        "bin_id",
        flatten("pieces.ids").alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def place(
    sizes: Sequence[int],
    source_masks: Sequence[int],
    cluster_masks: Sequence[int],
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and offset of each piece. Sources and clusters are single-bit masks, or 0 for none.

    Open bins are sorted by free space and track bitmaps of the sources and clusters they contain. The search starts
    at the fullest bin that fits the piece and scans forward until it finds one with no conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    bin_count = 0
    for size, source_mask, cluster_mask in zip(sizes, source_masks, cluster_masks):
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            free_space, bin_index, bin_sources, bin_clusters = open_bins[i]
            if not (bin_sources & source_mask or bin_clusters & cluster_mask):
                del open_bins[i]
                break
        else:
            free_space = capacity
            bin_index = bin_count
            bin_sources = 0
            bin_clusters = 0
            bin_count += 1
        if free_space > size:
            insort(
                open_bins,
                (
                    free_space - size,
                    bin_index,
                    bin_sources | source_mask,
                    bin_clusters | cluster_mask,
                ),
            )
        yield bin_index, capacity - free_space


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read BPE ranks from a file with one Base64-encoded token and its rank per line."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def _with_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add a ``copy`` index to duplicate rows, generated in chunks, so that they do not all hash to the same shard."""
    chunk_starts = sequence(lit(0), col("count") - 1, lit(DUPLICATES_PER_CHUNK))
    chunks = (
        rows.groupBy(*rows.columns)
        .count()
        .withColumn("first", explode(chunk_starts))
        .repartition("doc_id", "first")
    )
    copy_indices = sequence(
        "first", least("count", col("first") + DUPLICATES_PER_CHUNK) - 1
    )
    return chunks.select(*rows.columns, explode(copy_indices).alias("copy"))


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack a shard longest first and with the most common source first, and return the plan with fewer bins.

    Each piece of that source needs a separate bin. If packed last, its short pieces may find no open bin to share.
    """

    def pack_in_order(pieces: pa.Table) -> pa.Table:
        placements = place(
            pieces["n_tokens"].to_pylist(),
            _assign_bitmasks(pieces["source"]),
            _assign_bitmasks(pieces["cluster"]),
            capacity,
        )
        bin_indices, offsets = map(np.array, zip(*placements))
        bin_ids = pieces["shard"].to_numpy() << BIN_BITS | bin_indices
        return (
            pieces.drop_columns("shard")
            .append_column("bin_id", [bin_ids])
            .append_column("offset", [offsets])
        )

    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "first_token", "source", "cluster")
    ]
    by_length = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
    source_masks = _assign_bitmasks(by_length["source"])
    source_counts = Counter(filter(None, source_masks))
    top_source = max(source_counts, key=source_counts.get, default=None)
    by_source = by_length.take(
        np.argsort([source != top_source for source in source_masks], kind="stable")
    )
    return min(
        map(pack_in_order, (by_length, by_source)),
        key=lambda plan: pc.max(plan["bin_id"]).as_py(),
    )


def _assign_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value to its own bit (null to 0), so that bitmaps never report a false conflict."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]


def _make_tokenizer_udf(
    spark: SparkSession, vocabulary: str | None, with_ids: bool
) -> Callable[[Column], Column]:
    """Create a UDF returning token IDs or their count, including a trailing EOS token (last vocabulary ID + 1)."""
    load_ranks = broadcast_value(spark, read_vocabulary(vocabulary))

    @arrow_udf("array<int>" if with_ids else "long")
    def tokenize(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = None
        for batch in slice_batches(
            (pa.record_batch({"text": texts}) for texts in text_batches),
            4 * SLICE_BYTES,
        ):
            if encoding is None:
                encoding = tiktoken.Encoding(
                    "bpe",
                    pat_str=SPLIT_PATTERN,
                    mergeable_ranks=load_ranks(),
                    special_tokens={},
                )
            words, word_counts = _pretokenize(batch["text"])
            word_tokens = pa.array(
                (_encode_word(encoding, x) for x in words.dictionary.to_numpy(False)),
                pa.list_(pa.int32()),
            )
            token_counts = sum_by_group(
                word_tokens.value_lengths()
                .take(words.indices)
                .to_numpy()
                .astype(np.int64),
                word_counts,
            )
            if with_ids:
                tokens = np.insert(
                    word_tokens.take(words.indices).flatten().to_numpy(),
                    np.cumsum(token_counts),
                    encoding.n_vocab,
                )
                yield to_list_array(tokens, token_counts + 1)
            else:
                yield pa.array(token_counts + 1)

    return tokenize


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each word's leading space, and return the words and the word count of each text.

    The words are dictionary-encoded so that each distinct word is tokenized only once.
    """
    data, offsets = get_utf8_buffers(texts)
    boundaries = np.flatnonzero((data[:-1] == ord(" ")) & _IS_WORD_START_BYTE[data[1:]])
    boundaries = np.insert(boundaries, np.searchsorted(boundaries, offsets), offsets)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    first_word_indices = np.searchsorted(boundaries, offsets[:-1])
    return words.dictionary_encode(), np.diff(first_word_indices, append=len(words))


def _encode_word(encoding: tiktoken.Encoding, word: str) -> list[int]:
    if len(word) <= MAX_CHUNK_CHARS:
        return encoding.encode_ordinary(word)
    chunks = (
        word[start : start + MAX_CHUNK_CHARS]
        for start in range(0, len(word), MAX_CHUNK_CHARS)
    )
    return [token for chunk in chunks for token in encoding.encode_ordinary(chunk)]
