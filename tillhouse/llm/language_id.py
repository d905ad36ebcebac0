"""Language identification using prediction by partial matching (PPM): predict the language with the shortest code length.

Each language has a tree of byte contexts up to a fixed order, with escape method C and exclusion (Moffat,
"Implementing the PPM data compression scheme", 1990). The statistics are frozen after training, so a byte's cost
depends only on the preceding bytes, and each distinct n-gram in a batch is scored once.

Counts are never pruned. Trees within a size limit are broadcast in full. Larger trees stay in a DataFrame: the costs
of frequent n-grams are broadcast, and the rest are looked up with a join. Both strategies give the same code lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    when,
    zip_with,
)

from tillhouse.llm.context_tables import build_context_table, compute_gram_costs
from tillhouse.llm.frames import (
    BatchIterator,
    select_id_and_text,
    select_keyed_texts,
    top_k_by_count,
    broadcast_value,
)
from tillhouse.llm.texts import (
    SLICE_BYTES,
    lookup_sorted,
    sum_by_group,
    to_list_array,
    counts_to_group_ids,
    slice_batches,
    get_utf8_buffers,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_LANGUAGES = 4096
# This byte never occurs in valid UTF-8, so it is safe to use as start-of-text padding.
START_BYTE = 0xFF
CHUNK_BYTES = 2 * SLICE_BYTES

_CODE_LENGTHS_SCHEMA = "has_letter boolean, lengths array<double>"


class ContextTreeLevel(NamedTuple):
    """One level of a context tree. N-grams are sorted big-endian integers, so ``gram >> 8`` is an n-gram's context.

    ``symbol_bits`` and ``escape_bits`` each end with a sentinel 0, used for unseen n-grams and contexts.
    """

    grams: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class InMemoryLanguageModel:
    """PPM model with one context tree per language, sorted by name. Levels run from the longest context to the empty one."""

    order: int
    trees: dict[str, list[ContextTreeLevel]]

    @property
    def languages(self) -> list[str]:
        return list(self.trees)

    def coded(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``has_letter`` and the per-language code ``lengths`` for each row, without a shuffle."""
        score_partition = partial(
            _score_with_trees, load=broadcast_value(docs.sparkSession, self)
        )
        return select_id_and_text(docs).mapInArrow(
            score_partition, f"doc_id long, {_CODE_LENGTHS_SCHEMA}"
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, counts in _iter_gram_chunks(texts, self.order):
            unique_grams, inverse = _unique_with_inverse(grams)
            for lang_index, tree in enumerate(self.trees.values()):
                bits[:, lang_index] += sum_by_group(
                    (
                        compute_gram_bits(tree, unique_grams)
                        * (unique_grams & 0xFF != START_BYTE)
                    )[inverse],
                    counts,
                )
        return bits


@dataclass(frozen=True)
class DistributedLanguageModel:
    """PPM model whose trees are stored in the ``contexts`` DataFrame.

    ``prices`` holds the precomputed cost in bits of each ``frequent`` n-gram (row) in each language (column).
    """

    order: int
    languages: list[str]
    contexts: DataFrame
    frequent: np.ndarray
    prices: np.ndarray

    def coded(self, docs: DataFrame) -> DataFrame:
        """Same output as ``InMemoryLanguageModel.coded``. Only rare n-grams are shuffled, which avoids hot keys."""
        score_partition = partial(
            _score_with_cost_table,
            load=broadcast_value(docs.sparkSession, (self.frequent, self.prices)),
            order=self.order,
        )
        schema = f"doc_id long, text_hash long, {_CODE_LENGTHS_SCHEMA}, rare array<struct<gram: long, times: long>>"
        partial_scores = materialize(
            select_keyed_texts(docs).mapInArrow(score_partition, schema)
        )
        partial_scores = partial_scores.withColumn("key", struct("doc_id", "text_hash"))

        rare_grams = partial_scores.select("key", inline("rare"))
        rare_grams = skew_aware_join(
            rare_grams.distinct(),
            compute_gram_costs(rare_grams, self.contexts, self.order),
            "gram",
        )
        cost_sums = (
            F.sum(col("times") * col("prices")[lang_index])
            for lang_index in range(len(self.languages))
        )
        rare_costs = rare_grams.groupBy("key").agg(array(*cost_sums).alias("rest"))
        lengths = coalesce(zip_with("lengths", "rest", lambda x, y: x + y), "lengths")
        return skew_aware_join(partial_scores, rare_costs, "key", "left").select(
            "doc_id", "has_letter", lengths.alias("lengths")
        )


def fit_language_model(
    docs: DataFrame, order: int = 4, broadcast_grams: int = 2_000_000
) -> InMemoryLanguageModel | DistributedLanguageModel:
    """Count all byte n-grams in the training rows (text, lang) and build a context tree for each language.

    At most ``broadcast_grams`` (n-gram, language) pairs are collected and broadcast; this limit does not affect the
    results. Rows with a null language or null or empty text are ignored, and duplicate rows are each counted.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    labelled = docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    counts = labelled.mapInArrow(
        partial(_count_grams, order=order), "lang string, gram long, count long"
    )
    counts = materialize(
        counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    vocab_sizes = dict(counts.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(vocab_sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if sum(vocab_sizes.values()) > broadcast_grams:
        return _build_distributed_model(
            counts, order, sorted(vocab_sizes), broadcast_grams // len(vocab_sizes)
        )

    all_counts, trees = counts.toArrow(), {}
    for language in sorted(vocab_sizes):
        lang_counts = all_counts.filter(pc.field("lang") == language).sort_by("gram")
        trees[language] = build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return InMemoryLanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: InMemoryLanguageModel | DistributedLanguageModel
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its posterior ``score`` and the code length in ``bits`` for each input row.

    Texts of any length are scored in full, in chunks. Ties are broken by language name. A text that is null or has no
    letters is labelled ``und`` with score 0 and null bits, as is every text if the model is empty.
    """
    scored = model.coded(docs).withColumn(
        "bits", when(col("has_letter"), array_min("lengths"))
    )
    best_language = get(
        lit(model.languages), (array_position("lengths", col("bits")) - 1).cast("int")
    )
    normaliser = aggregate(
        "lengths", lit(0.0), lambda acc, length: acc + F.pow(2.0, col("bits") - length)
    )
    score = when(col("bits").isNotNull(), 1 / normaliser).otherwise(0.0).alias("score")
    return scored.select(
        "doc_id",
        coalesce(best_language, lit(UNDETERMINED)).alias("lang_pred"),
        score,
        "bits",
    )


def build_context_tree(
    grams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextTreeLevel]:
    """Build the levels of a context tree from the counts of sorted n-grams of ``order + 1`` bytes.

    In a context with n observations of d distinct bytes, a byte has probability count / (n + d) and the escape has
    probability d / (n + d). After an escape, those bytes are excluded from the next shorter context. This scales all
    remaining probabilities there by the same factor, which is folded into the escape cost. After an escape from the
    empty context, the unseen bytes are uniformly distributed.
    """
    levels = []
    for context_length in range(order, -1, -1):
        contexts, first_indices, num_symbols = np.unique(
            grams >> 8, return_index=True, return_counts=True
        )
        total_mass = sum_by_group(counts, num_symbols) + num_symbols
        symbol_bits = np.log2(np.repeat(total_mass, num_symbols) / counts)

        suffixes, suffix_indices = np.unique(
            grams & (1 << 8 * context_length) - 1, return_inverse=True
        )
        counts = np.bincount(suffix_indices, counts)
        if context_length:
            parent_indices = np.unique(suffixes >> 8, return_inverse=True)[1]
            excluded_prob = (
                sum_by_group(counts[suffix_indices], num_symbols)
                / np.bincount(parent_indices, counts + 1)[
                    parent_indices[suffix_indices[first_indices]]
                ]
            )
        else:
            excluded_prob = num_symbols / 256
        escape_bits = np.log2(total_mass / num_symbols * (1 - excluded_prob))
        levels.append(
            ContextTreeLevel(
                grams, np.append(symbol_bits, 0), contexts, np.append(escape_bits, 0)
            )
        )
        grams = suffixes
    return levels


def compute_gram_bits(tree: list[ContextTreeLevel], grams: np.ndarray) -> np.ndarray:
    """Return the cost in bits of each n-gram's last byte.

    This is its symbol cost in the longest context where it was observed, plus the escape costs of all longer contexts.
    """
    bits = np.zeros(len(grams))
    pending = np.arange(len(grams))
    for gram_length, level in zip(range(len(tree), 0, -1), tree):
        suffixes = grams[pending] & (1 << 8 * gram_length) - 1
        gram_indices = lookup_sorted(level.grams, suffixes)
        bits[pending] += level.symbol_bits[gram_indices]
        is_unseen = gram_indices == len(level.grams)
        pending = pending[is_unseen]
        bits[pending] += level.escape_bits[
            lookup_sorted(level.contexts, suffixes[is_unseen] >> 8)
        ]
    bits[pending] += 8
    return bits


def _build_distributed_model(
    counts: DataFrame, order: int, languages: list[str], max_frequent_grams: int
) -> DistributedLanguageModel:
    contexts = build_context_table(counts, order)
    frequent_grams = top_k_by_count(
        counts.groupBy("gram").agg(F.sum("count").alias("count")), max_frequent_grams
    )
    cost_table = (
        compute_gram_costs(frequent_grams, contexts, order).toArrow().sort_by("gram")
    )
    costs = pc.list_flatten(cost_table["prices"]).to_numpy().reshape(-1, len(languages))
    return DistributedLanguageModel(
        order, languages, contexts, cost_table["gram"].to_numpy(), costs
    )


def _score_with_trees(
    batches: BatchIterator, load: Callable[[], InMemoryLanguageModel]
) -> BatchIterator:
    model = load()
    for batch in slice_batches(batches, CHUNK_BYTES):
        yield _with_code_lengths(batch, model.code_lengths(batch["text"]))


def _score_with_cost_table(
    batches: BatchIterator, load: Callable[[], tuple], order: int
) -> BatchIterator:
    """Sum the costs of each text's frequent n-grams, and emit its ``rare`` n-grams to be scored by a later join."""
    frequent_grams, costs = load()
    costs = np.pad(costs.T, ((0, 0), (0, 1)))
    for batch in slice_batches(batches, CHUNK_BYTES):
        bits = np.zeros((len(batch), len(costs)))
        rare_chunks = []
        for grams, counts in _iter_gram_chunks(batch["text"], order):
            unique_grams, inverse = _unique_with_inverse(grams)
            gram_indices = lookup_sorted(frequent_grams, unique_grams)[inverse]
            bits += np.column_stack(
                [sum_by_group(lang_costs[gram_indices], counts) for lang_costs in costs]
            )
            is_rare = (gram_indices == len(frequent_grams)) & (
                grams & 0xFF != START_BYTE
            )
            rare_chunks.append(
                pa.table(
                    {
                        "row": counts_to_group_ids(counts)[is_rare],
                        "gram": grams[is_rare],
                    }
                )
            )
        rare_counts = (
            pa.concat_tables(rare_chunks)
            .group_by(["row", "gram"])
            .aggregate([([], "count_all")])
            .sort_by("row")
        )
        row_indices, rare_grams, occurrences = (
            rare_counts[name].to_numpy() for name in ("row", "gram", "count_all")
        )
        entries = pa.StructArray.from_arrays(
            [rare_grams, occurrences], ["gram", "times"]
        )
        rare_lists = to_list_array(
            entries, np.bincount(row_indices, minlength=len(batch))
        )
        yield _with_code_lengths(batch, bits).append_column("rare", rare_lists)


def _with_code_lengths(batch: pa.RecordBatch, bits: np.ndarray) -> pa.RecordBatch:
    has_letter = pc.match_substring_regex(batch["text"], r"\p{L}")
    lengths = to_list_array(bits.ravel(), np.full(len(bits), bits.shape[1]))
    return (
        batch.drop_columns("text")
        .append_column("has_letter", has_letter)
        .append_column("lengths", lengths)
    )


def _unique_with_inverse(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique n-grams and inverse indices. Dictionary encoding first avoids sorting duplicates."""
    encoded = pa.array(grams).dictionary_encode()
    unique_grams, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_grams, ranks[encoded.indices.to_numpy()]


def _iter_gram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-grams with the number belonging to each text. N-grams ending in ``START_BYTE`` are padding."""
    data, offsets = get_utf8_buffers(texts)
    data = np.concatenate(
        [
            np.insert(data, np.repeat(offsets[:-1], order), START_BYTE),
            np.full(8, START_BYTE, np.uint8),
        ]
    )
    offsets = offsets + order * np.arange(len(offsets))
    byte_windows = np.ndarray(offsets[-1], ">u8", data, strides=1)
    start = 0
    for chunk in np.array_split(byte_windows, max(1, offsets[-1] // CHUNK_BYTES)):
        yield (chunk >> 8 * (7 - order)).view(np.int64), np.diff(
            np.clip(offsets, start, start + len(chunk))
        )
        start += len(chunk)


def _count_grams(batches: BatchIterator, order: int) -> BatchIterator:
    for batch in slice_batches(batches, 8 * CHUNK_BYTES):
        for language in batch["lang"].unique():
            for grams, _ in _iter_gram_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            ):
                unique_grams, counts = np.unique(grams, return_counts=True)
                count_batch = pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "gram": unique_grams,
                        "count": counts,
                    }
                )
                yield count_batch.filter(unique_grams & 0xFF != START_BYTE)
