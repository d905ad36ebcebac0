"""A class-based bigram language model: P(word | previous) = P(class | previous class) * P(word | class).

The model follows Brown et al., "Class-based n-gram models of natural language", 1992. Classes are learned by exchange
clustering, in which tasks reassign a fraction of the words at a time (Uszkoreit and Brants, "Distributed word
clustering for large scale class-based language modeling in machine translation", 2008).

Classes are assigned to *units*. A unit is the end-of-text token, a word that reaches a minimum count, or all rarer
words in one suffix bucket. Emission probabilities use exact per-word counts regardless of vocabulary size. Counts and
classes are broadcast for the most frequent words and joined for the rest, so common words never become hot keys.

In DataFrames, a unit is keyed by (``unit``, ``word``). A broadcast unit has its own ID and an empty word. A *tail*
word, which reaches the minimum count but is not broadcast, is keyed by its suffix bucket's ID and the word itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    log10,
    pmod,
    shiftright,
    sign,
    stack,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.frames import (
    BatchIterator,
    select_keyed_texts,
    lot,
    top_k_by_count,
    broadcast_value,
)
from tillhouse.llm.texts import (
    SLICE_BYTES,
    sum_by_group,
    splitmix64,
    counts_to_group_ids,
    find_run_starts,
    slice_batches,
    split_words,
    get_utf8_buffers,
)
from tillhouse.session import materialize, get_shuffle_partitions

# Unit ID and class ID of the end-of-text token, which is also the start token. Its vocabulary entry is the empty string.
END_UNIT = 0
NUM_SUFFIX_BUCKETS = 1024
FIRST_WORD_UNIT = 1 + NUM_SUFFIX_BUCKETS
BATCH_BYTES = 4 * SLICE_BYTES
TOKENS_PER_BUCKET = 1 << 20
TOKENS_PER_PASS_TASK = 10 * TOKENS_PER_BUCKET
UNITS_PER_BATCH = 256

_UNIT_KEY_COLUMNS = ["unit", "word"]
_BLOCKS_SCHEMA = "bucket long, size long, data binary"
_NEIGHBOURS_SCHEMA = (
    "unit int, word string, seed long, repeats long, after binary, before binary"
)
_NEIGHBOUR_DTYPE = np.dtype([("other", "<i4"), ("count", "<i8")])


class TokenBatch(NamedTuple):
    """A dictionary-encoded batch of texts, where ``which`` maps each token position to an index into ``words``.

    ``units`` and ``counts`` have one entry per distinct word. The count is 0 for words outside the lexicon.
    """

    words: pa.Array
    units: np.ndarray
    counts: np.ndarray
    which: np.ndarray
    lengths: np.ndarray

    def bigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and current unit IDs for each token, including one end token per text."""
        units = np.insert(self.units[self.which], np.cumsum(self.lengths), END_UNIT)
        return np.roll(units, 1), units


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words``, sorted by descending count. The first ``clustered`` each have their own unit."""

    words: pa.Array
    counts: np.ndarray
    clustered: int

    def read(self, texts: pa.Array) -> TokenBatch:
        words, lengths = split_words(texts)
        encoded = words.dictionary_encode()
        rank = (
            pc.index_in(encoded.dictionary, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        units = np.where(
            rank < self.clustered,
            FIRST_WORD_UNIT + rank,
            _hash_suffix_units(encoded.dictionary),
        )
        return TokenBatch(
            encoded.dictionary,
            units,
            np.append(self.counts, 0)[rank],
            encoded.indices.to_numpy(),
            lengths,
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted class-based bigram model.

    ``vocabulary`` (word, count) and ``tail`` (unit, word, class; None if there are no tail words) are DataFrames. All
    other fields are bounded in size by the training parameters.
    """

    vocabulary: DataFrame
    tail: DataFrame | None
    lexicon: Lexicon
    token_count: int
    distinct_count: int
    text_count: int
    unit_classes: np.ndarray
    transitions: np.ndarray
    class_masses: np.ndarray


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    min_count: int = 10,
    passes: int = 12,
    broadcast_words: int = 1 << 19,
) -> ClassBigramModel:
    """Fit a model by counting words and bigrams, then clustering the units to increase the training likelihood.

    Text is split on ASCII whitespace and A-Z is lowercased. Words that occur at least ``min_count`` times are
    clustered individually. Emissions use add-one smoothing with one unknown word per suffix bucket, and transitions
    are interpolated with the class priors, so every text has a finite score. Null text is treated as empty, duplicate
    rows are all counted, and empty input gives a uniform model. ``broadcast_words`` only controls which words are
    broadcast rather than joined; it does not affect the classes or scores.
    """
    if classes < 2:
        raise ValueError("the ends of texts take one class, so at least two are needed")
    texts = select_keyed_texts(docs)
    word_counts = texts.select("text").mapInArrow(
        _count_words, "word string, unit int, count long"
    )
    vocabulary = materialize(
        word_counts.groupBy("word", "unit").agg(F.sum("count").alias("count"))
    )
    has_own_unit = (col("count") >= min_count) & (col("unit") != END_UNIT)
    unit_stats = vocabulary.groupBy("unit").agg(
        F.sum("count").alias("tokens"),
        count("*").alias("words"),
        count_if(has_own_unit).alias("singles"),
        F.sum(when(has_own_unit, 0).otherwise(col("count") + 1)).alias("pooled"),
    )
    unit_ids, *stat_columns = unit_stats.toArrow().columns
    token_counts, distinct_counts, own_unit_counts, pooled_counts = (
        np.bincount(unit_ids, column, FIRST_WORD_UNIT) for column in stat_columns
    )
    seeded_words = vocabulary.filter(col("unit") != END_UNIT).withColumn(
        "seed", xxhash64("word")
    )
    top_words = top_k_by_count(seeded_words, broadcast_words).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    counts = top_words["count"].to_numpy()
    num_clustered = int((counts >= min_count).sum())
    lexicon = Lexicon(top_words["word"].combine_chunks(), counts, num_clustered)

    # A unit's seed determines its initial class and the passes in which it can be reassigned.
    seeds = np.append(
        np.arange(FIRST_WORD_UNIT), top_words["seed"].to_numpy()[:num_clustered]
    )
    unit_classes = np.append(END_UNIT, 1 + seeds[1:] % (classes - 1)).astype(np.int32)
    tail = None
    if own_unit_counts.sum() > num_clustered:
        oov_words = (
            seeded_words.filter(col("count") < int(counts[-1]))
            if len(counts)
            else seeded_words
        )
        initial_class = (1 + pmod("seed", lit(classes - 1))).cast("int")
        tail = materialize(
            oov_words.filter(has_own_unit).select(
                *_UNIT_KEY_COLUMNS, initial_class.alias("class")
            )
        )
    neighbours, links = _count_neighbours(
        texts, lexicon, tail, seeds, int(token_counts.sum())
    )
    # Coalesce because each pass streams its rows, and launching a task costs about as much as scanning one bucket's file.
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(token_counts.sum() / TOKENS_PER_PASS_TASK),
    )
    unit_classes, tail, bigrams = _cluster(
        neighbours.coalesce(num_partitions), links, unit_classes, tail, classes, passes
    )

    class_masses = np.bincount(
        unit_classes,
        np.concatenate([token_counts[:1], pooled_counts[1:], counts[:num_clustered]])
        + 1,
        classes,
    )
    if tail is not None:
        for class_id, mass in (
            tail.join(vocabulary, _UNIT_KEY_COLUMNS)
            .groupBy("class")
            .agg(F.sum(col("count") + 1))
            .collect()
        ):
            class_masses[class_id] += mass
    transitions = (bigrams + classes * class_masses / class_masses.sum()) / (
        bigrams.sum(axis=1, keepdims=True) + classes
    )
    corpus_stats = (
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        int(token_counts[END_UNIT]),
    )
    return ClassBigramModel(
        vocabulary.select("word", "count"),
        tail,
        lexicon,
        *corpus_stats,
        unit_classes,
        transitions,
        class_masses,
    )


def score_texts(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Score each text as a sequence of words followed by an end token.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10 probability under an
    add-one unigram baseline), ``score`` (log10 probability under the model) and ``perplexity``. Null or blank text is
    scored as just the end token. Rows are deduplicated by ID and text, and a null ID is treated like any other.
    """
    log_transitions = np.log10(
        model.transitions.clip(np.finfo(float).tiny) / model.class_masses.clip(1)
    )
    load = broadcast_value(
        docs.sparkSession, (model.lexicon, model.unit_classes, log_transitions)
    )
    partial_scores = select_keyed_texts(docs).mapInArrow(
        partial(_compute_partial_scores, load=load, end_count=model.text_count),
        "doc_id long, text_hash long, word string, times long, "
        "whole struct<tokens: long, known: long, log_counts: double, log_steps: double>",
    )
    # Summary rows have a null word. To avoid skew, give them a per-document join key that cannot match any word.
    join_key = coalesce(
        partial_scores["word"], concat_ws(" ", lit(""), "doc_id", "text_hash")
    )
    partial_scores = partial_scores.join(
        model.vocabulary, join_key == model.vocabulary["word"], "left"
    ).fillna({"count": 0})
    num_copies = count("whole")
    transition_score = F.max("whole.log_steps")
    if model.tail is not None:
        tail_deltas = _extract_tail_bigrams(
            select_keyed_texts(docs), model.lexicon, model.tail
        ).mapInArrow(
            partial(_compute_tail_score_deltas, load=load),
            "doc_id long, text_hash long, change double",
        )
        partial_scores = partial_scores.drop("word").unionByName(
            tail_deltas, allowMissingColumns=True
        )
        transition_score += coalesce(F.sum("change"), lit(0)) / num_copies
    doc_totals = partial_scores.groupBy("doc_id", "text_hash").agg(
        F.max("whole.tokens").alias("n_tokens"),
        (F.max("whole.known") + F.sum(col("times") * sign("count")) / num_copies)
        .cast("long")
        .alias("n_known"),
        (
            F.max("whole.log_counts")
            + F.sum(col("times") * log10(col("count") + 1)) / num_copies
        ).alias("log_counts"),
        transition_score.alias("log_steps"),
    )
    base_score = col("log_counts") - col("n_tokens") * math.log10(
        model.token_count + model.distinct_count + 1
    )
    score = col("log_counts") + col("log_steps")
    perplexity = F.pow(10.0, -score / col("n_tokens")).alias("perplexity")
    return doc_totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        score.alias("score"),
        perplexity,
    )


def log_likelihood(bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the training log-likelihood from the class bigram counts."""
    return _x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum()


def compute_move_gains(
    bigrams: np.ndarray,
    current_class: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    repeats: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood, up to a constant, after moving a unit from ``current_class`` to each class.

    ``after`` and ``before`` count the other units that follow and precede it, by class. ``repeats`` counts how often
    it follows itself. Inputs with one row per unit give one result row per unit, each evaluated independently.
    """
    shape = after.shape
    (current_class, repeats), (after, before) = np.atleast_1d(
        current_class, repeats
    ), np.atleast_2d(after, before)
    is_current = current_class[:, None] == np.arange(len(bigrams))
    repeats = repeats[:, None]
    diagonal_delta = after + before + repeats
    base_diagonal = bigrams.diagonal() - is_current * diagonal_delta
    gains = (
        _x_log_x_delta(base_diagonal, diagonal_delta)
        - _x_log_x_delta(base_diagonal, after)
        - _x_log_x_delta(base_diagonal, before)
    )
    for counts, added, opposite in (
        (bigrams, after, before),
        (bigrams.T, before, after),
    ):
        # Outside the current class's row and column, units with equal counts have equal gains, so compute them once.
        unit_idx, class_idx = np.nonzero(added * ~is_current)
        unique_keys, inverse = np.unique(
            added[unit_idx, class_idx].astype(np.int64) * len(counts) + class_idx,
            return_inverse=True,
        )
        increments, class_ids = np.divmod(unique_keys, len(counts))
        move_gains, starts = np.zeros(added.shape), find_run_starts(unit_idx)
        # Process one class at a time so that the terms being summed stay in the CPU cache.
        class_terms = (
            _x_log_x(row[class_ids] + increments) - old_terms[class_ids]
            for row, old_terms in zip(counts, _x_log_x(counts))
        )
        move_gains[unit_idx[starts]] = np.transpose(
            [np.add.reduceat(terms.take(inverse), starts) for terms in class_terms]
        )
        move_gains += _x_log_x_delta(
            counts.T[current_class] - opposite, added[is_current][:, None]
        )
        stay_gains = _x_log_x_delta(
            np.where(is_current, base_diagonal, counts[current_class] - added), added
        ).sum(axis=1, keepdims=True)
        gains += np.where(is_current, stay_gains, move_gains)
    unit_counts = after.sum(axis=1, keepdims=True) + repeats
    return (
        gains
        - 2
        * _x_log_x_delta(bigrams.sum(axis=1) - is_current * unit_counts, unit_counts)
    ).reshape(shape)


def _extract_tail_bigrams(
    texts: DataFrame, lexicon: Lexicon, tail: DataFrame
) -> DataFrame:
    """Return each bigram occurrence with a tail word: its lexicon-encoded ``pair``, tail words and their classes."""
    pairs = texts.mapInArrow(
        partial(
            _extract_oov_bigrams, load=broadcast_value(texts.sparkSession, lexicon)
        ),
        "doc_id long, text_hash long, pair long, first_word string, second_word string",
    )
    for side in ("first", "second"):
        # Lexicon words are null here. To avoid skew, give them a per-document join key that cannot match any word.
        join_key = coalesce(
            f"{side}_word", concat_ws(" ", lit(""), "doc_id", "text_hash")
        )
        pairs = pairs.join(
            tail.select("word", "class").toDF("found", f"{side}_class"),
            join_key == col("found"),
            "left",
        )
        pairs = pairs.withColumn(f"{side}_word", coalesce("found", lit(""))).drop(
            "found"
        )
    return pairs.filter(coalesce("first_class", "second_class").isNotNull())


def _count_neighbours(
    texts: DataFrame,
    lexicon: Lexicon,
    tail: DataFrame | None,
    seeds: np.ndarray,
    token_count: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return each unit's counts of adjacent broadcast units, and an edge list (``links``) of its tail neighbours.

    Most bigrams are rare, so their counts are shuffled once, in compressed blocks, to the buckets of both their units.
    """
    spark = texts.sparkSession
    buckets = max(get_shuffle_partitions(spark), token_count // TOKENS_PER_BUCKET)
    load = broadcast_value(spark, lexicon)
    blocks = texts.select("text").mapInArrow(
        lambda batches: _build_count_blocks(_count_bigrams(batches, load), buckets),
        _BLOCKS_SCHEMA,
    )

    def merge_blocks(blocks: DataFrame) -> DataFrame:
        partitioned = blocks.repartition(buckets, "bucket").sortWithinPartitions(
            "bucket"
        )
        return partitioned.mapInArrow(
            partial(_merge_count_blocks, load=broadcast_value(spark, seeds)),
            _NEIGHBOURS_SCHEMA,
        )

    if tail is None:
        return materialize(merge_blocks(blocks)), None

    # The lexicon maps tail words to their suffix buckets, so subtract their bigrams to avoid double counting.
    pairs = materialize(
        _extract_tail_bigrams(texts, lexicon, tail)
        .groupBy("pair", "first_word", "second_word")
        .count()
    )
    negated_counts = pairs.select("pair", (-col("count")).alias("count"))
    head_neighbours = merge_blocks(
        blocks.union(
            negated_counts.mapInArrow(
                partial(_build_count_blocks, buckets=buckets), _BLOCKS_SCHEMA
            )
        )
    )

    first_key = shiftright("pair", 32).cast("int"), col("first_word")
    second_key = col("pair").bitwiseAND(0x7FFFFFFF).cast("int"), col("second_word")
    edges = pairs.select(
        stack(
            lit(2),
            *first_key,
            *second_key,
            lit(True),
            *second_key,
            *first_key,
            lit(False),
        ),
        (first_key[0] == second_key[0]) & (first_key[1] == second_key[1]),
        "count",
    ).toDF(*_UNIT_KEY_COLUMNS, "other", "other_word", "is_after", "is_repeat", "count")
    is_after = col("is_after")
    is_repeat = col("is_repeat")
    is_tail_neighbour = col("other_word") != ""
    neighbour = when(~is_repeat & ~is_tail_neighbour, struct("other", "count"))
    edges_by_word = edges.filter(col("word") != "").groupBy(*_UNIT_KEY_COLUMNS)
    tail_neighbours = edges_by_word.agg(
        xxhash64("word").alias("seed"),
        F.sum(when(is_repeat & is_after, col("count")).otherwise(0)).alias("repeats"),
        collect_list(when(is_after, neighbour)).alias("after"),
        collect_list(when(~is_after, neighbour)).alias("before"),
    )
    links = edges.filter(is_tail_neighbour & ~is_repeat).select(
        *_UNIT_KEY_COLUMNS, "other_word", "is_after", "count"
    )
    return materialize(
        head_neighbours.union(
            tail_neighbours.mapInArrow(_serialize_neighbour_batches, _NEIGHBOURS_SCHEMA)
        )
    ), materialize(links)


def _with_tail_classes(
    neighbours: DataFrame, links: DataFrame | None, tail: DataFrame | None
) -> DataFrame:
    """Add each tail word's ``class`` and every unit's per-class counts of tail neighbours, if there is a tail."""
    if tail is None:
        return neighbours
    counts = links.join(
        tail.select("word", "class").toDF("other_word", "class"), "other_word"
    )
    counts = counts.groupBy(*_UNIT_KEY_COLUMNS, "is_after", "class").agg(
        F.sum("count").alias("count")
    )
    tail_class_counts = counts.groupBy(*_UNIT_KEY_COLUMNS).agg(
        collect_list(when(col("is_after"), struct("class", "count"))).alias(
            "tail_after"
        ),
        collect_list(when(~col("is_after"), struct("class", "count"))).alias(
            "tail_before"
        ),
    )
    return neighbours.join(tail_class_counts, _UNIT_KEY_COLUMNS, "left").join(
        tail, _UNIT_KEY_COLUMNS, "left"
    )


def _cluster(
    neighbours: DataFrame,
    links: DataFrame | None,
    unit_classes: np.ndarray,
    tail: DataFrame | None,
    classes: int,
    passes: int,
) -> tuple[np.ndarray, DataFrame | None, np.ndarray]:
    """Run exchange clustering and return the broadcast units' classes, the updated tail and the class bigram counts.

    A sweep visits all units in random order, and each pass moves the next fraction of them to their best classes.
    Simultaneous moves can conflict, so a pass that lowers the likelihood is discarded and retried with fewer units.
    The loop runs beyond ``passes`` if needed to finish the first sweep, so every unit is visited at least once.
    """
    spark = neighbours.sparkSession

    def collect_bigram_counts(
        unit_classes: np.ndarray, tail: DataFrame | None
    ) -> np.ndarray:
        count_fn = partial(
            _count_class_bigrams,
            load=broadcast_value(spark, unit_classes),
            classes=classes,
        )
        successors = _with_tail_classes(neighbours, links, tail).drop(
            "before", "tail_before"
        )
        cell_counts = (
            successors.mapInArrow(count_fn, "cell long, count double")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        return (
            np.bincount(*cell_counts.columns, classes * classes)
            .astype(float)
            .reshape(classes, classes)
        )

    bigrams = collect_bigram_counts(unit_classes, tail)
    move_fraction = 0.5
    sweep = 0
    start = 0.0
    while passes > 0 or sweep == 0:
        passes = passes - 1
        stop = min(1.0, start + move_fraction)
        sweep_position = lot("seed", "sweep")
        candidates = neighbours.withColumn("sweep", lit(sweep)).filter(
            (sweep_position >= start) & (sweep_position < stop)
        )
        propose_fn = partial(
            _propose_moves, load=broadcast_value(spark, unit_classes), bigrams=bigrams
        )
        moves = _with_tail_classes(
            candidates.filter(col("unit") != END_UNIT), links, tail
        )
        moves = moves.mapInArrow(propose_fn, "unit int, word string, best int")
        proposed_tail = None
        if tail is not None:
            moves = materialize(moves)
            new_class = coalesce("best", "class").alias("class")
            proposed_tail = materialize(
                tail.join(moves, _UNIT_KEY_COLUMNS, "left").select(
                    *_UNIT_KEY_COLUMNS, new_class
                )
            )
        moves = moves.filter(col("word") == "").select("unit", "best").toArrow()
        proposed_classes = unit_classes.copy()
        proposed_classes[moves["unit"].to_numpy()] = moves["best"].to_numpy()
        proposed_bigrams = (
            bigrams
            if tail is None and not len(moves)
            else collect_bigram_counts(proposed_classes, proposed_tail)
        )
        if log_likelihood(proposed_bigrams) < log_likelihood(
            bigrams
        ) - _get_rounding_tolerance(bigrams):
            move_fraction = (stop - start) / 2
            continue
        unit_classes, tail, bigrams, move_fraction = (
            proposed_classes,
            proposed_tail,
            proposed_bigrams,
            min(0.5, move_fraction * 1.5),
        )
        sweep, start = (sweep, stop) if stop < 1 else (sweep + 1, 0.0)
    return unit_classes, tail, bigrams


def _build_count_blocks(batches: BatchIterator, buckets: int) -> BatchIterator:
    """Compress bigram counts into per-bucket blocks, with keys bit-packed as (unit, neighbour precedes, neighbour)."""
    for batch in filter(len, batches):
        pairs = batch["pair"].to_numpy()
        reversed_pairs = (pairs & 0x7FFFFFFF) << 32 | 1 << 31 | pairs >> 32
        keys, counts = _sum_counts_by_key(
            [
                np.stack([pair_keys, batch["count"].to_numpy()])
                for pair_keys in (pairs, reversed_pairs)
            ]
        )
        bucket_ids = ((keys >> 32) % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        block_indices, payloads = (
            np.split(order, find_run_starts(bucket_ids[order])[1:]),
            [],
        )
        for indices in block_indices:
            # Delta-encoded keys and counts are small, so grouping their bytes by position compresses well.
            values = np.column_stack(
                [np.diff(keys[indices], prepend=0), counts[indices]]
            )
            payloads.append(
                pa.compress(values.view(np.uint8).T.ravel(), "zstd", asbytes=True)
            )
        block_buckets = [int(bucket_ids[indices[0]]) for indices in block_indices]
        yield pa.record_batch(
            {
                "bucket": block_buckets,
                "size": list(map(len, block_indices)),
                "data": payloads,
            }
        )


def _merge_count_blocks(
    batches: BatchIterator, load: Callable[[], np.ndarray]
) -> BatchIterator:
    """Merge blocks into one row per unit. Merging is incremental, so memory scales with a bucket's distinct bigrams."""
    seeds = load()
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, blocks in groupby(rows, lambda row: row["bucket"]):
        buffered, num_pending = [], 0
        for block in blocks:
            data = np.frombuffer(
                pa.decompress(block["data"], 16 * block["size"], "zstd"), np.uint8
            )
            key_deltas, counts = data.reshape(16, -1).T.copy().view(np.int64).T
            buffered.append(np.stack([np.cumsum(key_deltas), counts]))
            if (num_pending := num_pending + block["size"]) > max(
                TOKENS_PER_BUCKET, buffered[0].shape[1]
            ):
                buffered = [_sum_counts_by_key(buffered)]
                num_pending = 0
        keys, counts = _sum_counts_by_key(buffered)
        unit_ids = keys >> 32
        is_after = keys & 1 << 31 == 0
        neighbour_ids = keys & 0x7FFFFFFF
        starts = find_run_starts(unit_ids)
        unique_units = unit_ids[starts].astype(np.int32)
        sizes = np.diff(starts, append=len(keys))
        columns = {
            "unit": unique_units,
            "word": [""] * len(unique_units),
            "seed": seeds[unique_units],
        }
        columns["repeats"] = sum_by_group(
            counts * (is_after & (neighbour_ids == unit_ids)), sizes
        )
        for side, side_mask in (("after", is_after), ("before", ~is_after)):
            mask = side_mask & (neighbour_ids != unit_ids) & (counts > 0)
            columns[side] = _serialize_neighbours(
                neighbour_ids[mask],
                counts[mask],
                sum_by_group(mask.astype(np.int64), sizes),
            )
        yield pa.record_batch(columns)


def _sum_counts_by_key(chunks: list[np.ndarray]) -> np.ndarray:
    """Aggregate stacked (keys, counts) arrays into sorted unique keys and their total counts.

    Most bigrams occur once per batch, so only the keys are sorted and counts other than 1 are applied afterwards.
    """
    keys, counts = np.concatenate(chunks, axis=1)
    unique_keys, totals = np.unique(keys, return_counts=True)
    non_singletons = np.flatnonzero(counts != 1)
    np.add.at(
        totals,
        np.searchsorted(unique_keys, keys[non_singletons]),
        counts[non_singletons] - 1,
    )
    return np.stack([unique_keys, totals])


def _serialize_neighbours(
    neighbour_ids: np.ndarray, counts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Serialize each unit's neighbours to binary, which clustering passes read much faster than list columns."""
    data = np.rec.fromarrays([neighbour_ids, counts], dtype=_NEIGHBOUR_DTYPE).tobytes()
    offsets = pa.array(
        np.append(0, np.cumsum(sizes)) * _NEIGHBOUR_DTYPE.itemsize, pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def _serialize_neighbour_batches(batches: BatchIterator) -> BatchIterator:
    for batch in _split_unit_batches(batches):
        *leading_columns, after, before = batch.columns
        serialized = (
            _serialize_neighbours(*lists.flatten().flatten(), lists.value_lengths())
            for lists in (after, before)
        )
        yield pa.record_batch([*leading_columns, *serialized], batch.schema.names)


def _split_unit_batches(batches: BatchIterator) -> BatchIterator:
    return (
        batch.slice(start, UNITS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), UNITS_PER_BATCH)
    )


def _get_current_classes(batch: pa.RecordBatch, unit_classes: np.ndarray) -> np.ndarray:
    broadcast_classes = unit_classes[batch["unit"].to_numpy()]
    return (
        pc.coalesce(batch["class"], broadcast_classes).to_numpy()
        if "class" in batch.schema.names
        else broadcast_classes
    )


def _count_neighbour_classes(
    batch: pa.RecordBatch, side: str, unit_classes: np.ndarray, classes: int
) -> np.ndarray:
    """Count each unit's neighbours on the given side by class, excluding self-transitions."""
    _, offsets, data = (
        batch[side].cast(pa.large_binary()).take(np.arange(len(batch))).buffers()
    )
    sizes = (
        np.diff(np.frombuffer(offsets, np.int64, len(batch) + 1))
        // _NEIGHBOUR_DTYPE.itemsize
    )
    neighbours = np.frombuffer(data or b"", _NEIGHBOUR_DTYPE, sizes.sum())
    flat_indices = counts_to_group_ids(sizes) * classes + unit_classes.take(
        neighbours["other"]
    )
    counts = (
        np.bincount(flat_indices, neighbours["count"], len(batch) * classes)
        .astype(float)
        .reshape(-1, classes)
    )
    if "class" in batch.schema.names:
        tail_lists = batch[f"tail_{side}"]
        tail_classes, tail_counts = (
            field.to_numpy() for field in tail_lists.flatten().flatten()
        )
        counts[
            counts_to_group_ids(tail_lists.value_lengths().fill_null(0).to_numpy()),
            tail_classes,
        ] += tail_counts
    return counts


def _count_class_bigrams(
    batches: BatchIterator, load: Callable[[], np.ndarray], classes: int
) -> BatchIterator:
    unit_classes = load()
    bigrams = np.zeros((classes, classes))
    for batch in _split_unit_batches(batches):
        current_classes = _get_current_classes(batch, unit_classes)
        after = _count_neighbour_classes(batch, "after", unit_classes, classes)
        flat_indices = current_classes[:, None] * classes + np.arange(classes)
        bigrams += np.bincount(
            flat_indices.ravel(), after.ravel(), bigrams.size
        ).reshape(bigrams.shape)
        np.add.at(
            bigrams, (current_classes, current_classes), batch["repeats"].to_numpy()
        )
    yield pa.record_batch(
        {"cell": np.flatnonzero(bigrams), "count": bigrams[bigrams > 0]}
    )


def _propose_moves(
    batches: BatchIterator, load: Callable[[], np.ndarray], bigrams: np.ndarray
) -> BatchIterator:
    unit_classes = load()
    for batch in _split_unit_batches(batches):
        current_classes = _get_current_classes(batch, unit_classes)
        neighbour_counts = (
            _count_neighbour_classes(batch, side, unit_classes, len(bigrams))
            for side in ("after", "before")
        )
        gains = compute_move_gains(
            bigrams, current_classes, *neighbour_counts, batch["repeats"].to_numpy()
        )
        rows = np.arange(len(batch))
        best_classes = 1 + gains[:, 1:].argmax(axis=1)
        is_better = gains[rows, best_classes] > gains[
            rows, current_classes
        ] + _get_rounding_tolerance(bigrams)
        yield batch.select(_UNIT_KEY_COLUMNS).append_column(
            "best", pa.array(best_classes, pa.int32())
        ).filter(is_better)


def _count_words(batches: BatchIterator) -> BatchIterator:
    for batch in slice_batches(batches, BATCH_BYTES):
        words, counts = pc.value_counts(split_words(batch["text"])[0]).flatten()
        yield pa.record_batch(
            {
                "word": pa.concat_arrays([words, pa.array([""], words.type)]),
                "unit": np.append(_hash_suffix_units(words), END_UNIT).astype(np.int32),
                "count": np.append(counts, len(batch)),
            }
        )


def _count_bigrams(
    batches: BatchIterator, load: Callable[[], Lexicon]
) -> BatchIterator:
    lexicon = load()
    for batch in slice_batches(batches, BATCH_BYTES):
        previous, current = lexicon.read(batch["text"]).bigrams()
        yield pa.record_batch(
            list(np.unique(previous << 32 | current, return_counts=True)),
            ["pair", "count"],
        )


def _extract_oov_bigrams(
    batches: BatchIterator, load: Callable[[], Lexicon]
) -> BatchIterator:
    """Yield a row per bigram occurrence with an out-of-vocabulary (OOV) word. Lexicon words are emitted as null."""
    lexicon = load()
    for batch in slice_batches(batches, BATCH_BYTES):
        tokens = lexicon.read(batch["text"])
        previous, current = tokens.bigrams()
        second_idx = np.insert(
            np.where(tokens.counts[tokens.which] > 0, -1, tokens.which),
            np.cumsum(tokens.lengths),
            -1,
        )
        first_idx = np.roll(second_idx, 1)
        positions = np.flatnonzero((first_idx >= 0) | (second_idx >= 0))
        keys = batch.select(["doc_id", "text_hash"]).take(
            counts_to_group_ids(tokens.lengths + 1)[positions]
        )
        words = (
            tokens.words.take(
                pa.array(word_idx[positions], mask=word_idx[positions] < 0)
            )
            for word_idx in (first_idx, second_idx)
        )
        column_names = [*keys.schema.names, "pair", "first_word", "second_word"]
        yield pa.record_batch(
            [*keys.columns, previous[positions] << 32 | current[positions], *words],
            column_names,
        )


def _compute_tail_score_deltas(
    batches: BatchIterator, load: Callable[[], tuple]
) -> BatchIterator:
    """Compute each bigram's score correction from using its tail words' own classes instead of their suffix buckets'."""
    _, unit_classes, log_transitions = load()
    for batch in batches:
        pairs = batch["pair"].to_numpy()
        first_classes = unit_classes[pairs >> 32]
        second_classes = unit_classes[pairs & 0x7FFFFFFF]
        resolved_classes = (
            pc.coalesce(batch["first_class"], first_classes).to_numpy(),
            pc.coalesce(batch["second_class"], second_classes).to_numpy(),
        )
        deltas = pa.array(
            log_transitions[resolved_classes]
            - log_transitions[first_classes, second_classes]
        )
        yield batch.select(["doc_id", "text_hash"]).append_column("change", deltas)


def _compute_partial_scores(
    batches: BatchIterator, load: Callable[[], tuple], end_count: int
) -> BatchIterator:
    """For each text, yield a summary row computed from the lexicon and a row per distinct OOV word to join later."""
    lexicon, unit_classes, log_transitions = load()
    for batch in slice_batches(batches, BATCH_BYTES):
        tokens = lexicon.read(batch["text"])
        keys = batch.select(["doc_id", "text_hash"])
        previous, current = tokens.bigrams()
        in_lexicon = (tokens.counts > 0)[tokens.which]
        log_counts = sum_by_group(
            np.log10(tokens.counts + 1)[tokens.which], tokens.lengths
        )
        totals = {
            "tokens": tokens.lengths + 1,
            "known": sum_by_group(in_lexicon.astype(np.int64), tokens.lengths)
            + (end_count > 0),
            "log_counts": log_counts + math.log10(end_count + 1),
            "log_steps": sum_by_group(
                log_transitions[unit_classes[previous], unit_classes[current]],
                tokens.lengths + 1,
            ),
        }
        summary = pa.record_batch(totals).to_struct_array()
        column_names = [*keys.schema.names, "word", "times", "whole"]
        null_words = pa.nulls(len(keys), tokens.words.type)
        yield pa.record_batch(
            [*keys.columns, null_words, np.zeros(len(keys), np.int64), summary],
            column_names,
        )

        doc_word_pairs, oov_counts = np.unique(
            (counts_to_group_ids(tokens.lengths) << 32 | tokens.which)[~in_lexicon],
            return_counts=True,
        )
        oov_words = tokens.words.take(doc_word_pairs & 0x7FFFFFFF)
        yield pa.record_batch(
            [
                *keys.take(doc_word_pairs >> 32).columns,
                oov_words,
                oov_counts,
                pa.nulls(len(doc_word_pairs), summary.type),
            ],
            column_names,
        )


def _hash_suffix_units(words: pa.Array) -> np.ndarray:
    """Hash each word's last two bytes to the unit ID of a suffix bucket."""
    data, offsets = get_utf8_buffers(words)
    suffixes = (
        data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.uint64) << 8
        | data[offsets[1:] - 1]
    )
    return 1 + (splitmix64(suffixes) % NUM_SUFFIX_BUCKETS).view(np.int64)


def _get_rounding_tolerance(bigrams: np.ndarray) -> float:
    """Return the largest change in log-likelihood that is treated as floating-point error."""
    return 1e-14 * _x_log_x(bigrams.sum())


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
