"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Documents and items are split into overlapping passages of hashed TF-IDF terms. A randomised SVD (Halko, Martinsson and
Tropp, "Finding structure with randomness", 2011) of all passages defines a latent space, in which every document
passage is compared with the item passages. A candidate is reported as a leak only if the surrounding text shares a long
subsequence with the item, or shares a shorter one and contains the item's answer. An exact match of a long n-gram is a
leak on its own. These matches are looked up in a table of all item n-grams, because such a short excerpt may not be
close to the item in the latent space.

The index is broadcast, so documents are checked without a shuffle. Additional corpus scans are needed only when the
index exceeds the size limit for one broadcast; their results are joined back to the documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.frames import (
    BatchIterator,
    select_id_and_text,
    document_join_condition,
    select_keyed_texts,
    broadcast_value,
    sum_over_tasks,
)
from tillhouse.llm.texts import (
    HashedTerms,
    sum_by_group,
    to_list_array,
    counts_to_group_ids,
    places,
    find_run_starts,
    slice_batches,
    split_terms,
)
from tillhouse.session import materialize

# A passage consists of two adjacent half-passages ("halves"), so consecutive passages overlap by 50%.
HALF_PASSAGE_TERMS = 16
PASSAGE_TERMS = 2 * HALF_PASSAGE_TERMS
SLOT_BITS = 20
# Zero-weight hash slot used to pad a text's last half-passage.
PADDING_SLOT = 1 << SLOT_BITS
OVERSAMPLING = 10
CLOSING_TERMS = 3
SCORES_PER_BATCH = 1 << 19
CACHE_BLOCK_ROWS = 1024
TASKS_PER_SUM = 512
HALVES_PER_BATCH = 4096
CANDIDATES_PER_BATCH = 128
# Number of term hash bits used to prefilter candidates before verification.
PREFILTER_BITS = 12
# Each SVD task outputs a full tall-and-skinny matrix, so it should process many passages to amortise that cost.
PASSAGES_PER_TASK = 1 << 19

# One corpus scan: a function that maps a text column to an array column of leaks.
LeakScanner = Callable[[Column], Column]

_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "cosine": pa.float64(),
        "first_term": pa.int64(),
    }
)
_LEAK_LIST_TYPE = from_arrow_type(pa.list_(_LEAK_TYPE))
# Serialised passages of one text: the hash slots of each half-passage, and the inverse squared norm of the passage
# starting at each half (0 if none starts there).
_PACKED_SCHEMA = "halves binary, scales binary"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    min_cosine: minimum latent cosine for a candidate, relative to the score of a verbatim copy of a shorter passage.
    min_overlap: fraction of an item's terms that must appear in order, in a window of ``stretch`` times its length.
    min_overlap_with_answer: overlap threshold used instead when the item's answer appears nearby.
    min_terms: minimum number of shared terms. Fewer are inconclusive, so shorter items never match.
    section_terms: longer items are verified in overlapping sections of this length, so excerpts also count as leaks.
    run_terms: n-gram length at which an exact match is a leak, regardless of overlap and cosine.
    rank, power_iterations: dimension of the latent space, and the number of extra passes that improve its accuracy.
    block_bytes: approximate size of the blocks the benchmark is indexed in. Each block has its own latent space.
    scan_bytes: maximum combined size of the block indexes that share one broadcast and one corpus scan.
    """

    min_cosine: float = 0.3
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.5
    stretch: float = 1.5
    min_terms: int = 6
    section_terms: int = 72
    rank: int = 128
    power_iterations: int = 1
    block_bytes: int = 1 << 19
    scan_bytes: int = 1 << 27
    run_terms: int = 13


class Passages(NamedTuple):
    """Overlapping passages for a batch of texts.

    ``halves`` has one row of hash slots per half-passage. For each passage, ``first`` is the index of its first half,
    ``row`` is the row of its text, and ``offset`` is the position of its first term.
    """

    halves: np.ndarray
    first: np.ndarray
    row: np.ndarray
    offset: np.ndarray

    def slots(self) -> np.ndarray:
        return np.hstack([self.halves[self.first], self.halves[self.first + 1]])

    def around(self, row: int, term_offset: int) -> int:
        """Return the index of the last passage of text ``row`` that contains the term at ``term_offset``."""
        start, stop = np.searchsorted(self.row, [row, row + 1])
        return min(start + term_offset // HALF_PASSAGE_TERMS, stop - 1)


class Ngrams(NamedTuple):
    """Hashed n-grams, each with the ``row`` of its text and the ``offset`` of its first term."""

    hashes: np.ndarray
    row: np.ndarray
    offset: np.ndarray

    def distinct(self, subset: np.ndarray | slice = slice(None)) -> Ngrams:
        """Deduplicate n-grams within each text, keeping the first occurrence, and sort them by hash."""
        order = np.argsort(self.hashes[subset], kind="stable")
        hashes, row, offset = (values[subset][order] for values in self)
        unique_idx = np.union1d(find_run_starts(hashes), find_run_starts(row))
        return Ngrams(hashes[unique_idx], row[unique_idx], offset[unique_idx])


class BenchmarkItem(NamedTuple):
    """A benchmark item with its text and answer stored as term hashes."""

    item_id: int | None
    terms: np.ndarray
    answer: np.ndarray

    def section_start(self, offset: int, length: int) -> int:
        """Return the start of the section of at most ``length`` terms that surrounds the passage at ``offset``."""
        return max(
            0, min(offset - (length - PASSAGE_TERMS) // 2, len(self.terms) - length)
        )


@dataclass(frozen=True)
class LatentIndex:
    """Search index for a block of items, with a latent vector per term and a probe (query vector) per passage.

    ``columns`` maps each hash slot to its term vector, or to a zero vector if the slot is out of vocabulary. Each probe
    is scaled so that its own passage has cosine 1, which compensates for the information lost in the projection.
    ``runs`` holds the items' distinct n-grams. ``has_run`` is a bitmap of their slots, which lets most document n-grams
    skip the binary search.
    """

    items: list[BenchmarkItem]
    passages: Passages
    idf: np.ndarray
    columns: np.ndarray
    term_vectors: np.ndarray
    probes: np.ndarray
    norms: np.ndarray
    runs: Ngrams
    has_run: np.ndarray

    @property
    def nbytes(self) -> int:
        """Size of the index arrays in bytes, excluding ``idf``, which is shared by all blocks."""
        arrays = (
            *self.passages,
            self.columns,
            self.term_vectors,
            self.probes,
            self.norms,
            *self.runs,
            self.has_run,
        )
        return sum(x.nbytes for x in arrays) + sum(
            item.terms.nbytes + item.answer.nbytes for item in self.items
        )

    def candidates(
        self, doc_passages: Passages, min_cosine: float
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (document row, document offset, item index, item offset, cosine) for each pair of similar passages."""
        half_vectors = _sum_halves(
            self.term_vectors, *_lookup_known_terms(doc_passages.halves, self.columns)
        )
        norms = _compute_tfidf_norms(doc_passages.slots(), self.idf)
        thresholds = min_cosine * self.norms
        batch_size = max(1, SCORES_PER_BATCH // len(self.probes))
        for start in range(0, len(norms), batch_size):
            first_half = doc_passages.first[start : start + batch_size]
            batch_norms = norms[start : start + batch_size, None]
            scores = (
                half_vectors[first_half] + half_vectors[first_half + 1]
            ) @ self.probes.T
            # Prune early: most passages score below even the lowest probe threshold.
            candidate_idx = np.flatnonzero(
                scores.max(axis=1)
                >= np.minimum(min_cosine * batch_norms[:, 0], thresholds.min())
            )
            scores = scores[candidate_idx]
            batch_norms = batch_norms[candidate_idx]
            hits = np.flatnonzero(
                scores >= np.minimum(min_cosine * batch_norms, thresholds)
            )
            passage_idx, probe_idx = np.divmod(hits, len(self.probes))
            cosine = np.minimum(scores.ravel()[hits] / batch_norms[passage_idx, 0], 1)
            doc_positions = (
                doc_passages.row[start + candidate_idx[passage_idx]],
                doc_passages.offset[start + candidate_idx[passage_idx]],
            )
            item_positions = (
                self.passages.row[probe_idx],
                self.passages.offset[probe_idx],
            )
            yield from zip(
                *(
                    values.tolist()
                    for values in (*doc_positions, *item_positions, cosine)
                )
            )

    def quotes(self, doc_ngrams: Ngrams) -> Iterator[tuple[int, int, int, int]]:
        """Return (document row, document offset, item index, item offset) for each exact n-gram match."""
        doc_ngrams = doc_ngrams.distinct(
            np.flatnonzero(self.has_run[_get_hash_slots(doc_ngrams)])
        )
        start, stop = (
            np.searchsorted(self.runs.hashes, doc_ngrams.hashes, side)
            for side in ("left", "right")
        )
        doc_ngram_idx = counts_to_group_ids(stop - start)
        item_ngram_idx = start[doc_ngram_idx] + places(stop - start)
        doc_positions = (
            doc_ngrams.row[doc_ngram_idx],
            doc_ngrams.offset[doc_ngram_idx],
        )
        item_positions = (
            self.runs.row[item_ngram_idx],
            self.runs.offset[item_ngram_idx],
        )
        return zip(*(values.tolist() for values in (*doc_positions, *item_positions)))

    def cosine(
        self,
        doc_passages: Passages,
        row: int,
        doc_offset: int,
        item: int,
        item_offset: int,
    ) -> float:
        """Return the latent cosine similarity of the passages containing the given document and item offsets."""
        first_half = doc_passages.first[doc_passages.around(row, doc_offset)]
        slots = doc_passages.halves[first_half : first_half + 2].reshape(
            1, PASSAGE_TERMS
        )
        score = (
            _sum_rows(self.term_vectors, self.columns[slots])
            @ self.probes[self.passages.around(item, item_offset)]
        )
        return np.clip(score / _compute_tfidf_norms(slots, self.idf), -1, 1).item()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document row and matching ``benchmark`` item (item_id, text, optionally answer).

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``overlap`` (the fraction of the item, or of a long
    item's best section, in the longest common subsequence), ``has_answer``, the latent ``cosine`` and ``first_term``
    (the start of the best-matching window in the document). Matching ignores case and punctuation. If an item has no
    answer, its last three terms are used instead. An exact match of ``search.run_terms`` consecutive terms is a leak
    regardless of overlap.

    Texts are never truncated. Null or empty texts and items produce no matches, and neither does an empty benchmark.
    Items are deduplicated, duplicate documents are each reported, and null ids are preserved.
    """
    return _run_scanners(_build_scanners(docs, benchmark, search), docs)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the highest-overlap item for each row. Ties go to the highest item id."""

    def to_ranking_struct(leak: Column) -> Column:
        return struct(
            *(
                leak[name].alias(name)
                for name in ("overlap", "item_id", "cosine", "has_answer")
            )
        )

    best_match = array_max(transform("leaks", to_ranking_struct)).alias("best")
    report_df = _with_leaks(select_id_and_text(docs), benchmark, search).select(
        "row.doc_id", best_match
    )
    return report_df.select(
        "doc_id", col("best").isNotNull().alias("contaminated"), "best.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all input columns."""
    return (
        _with_leaks(docs, benchmark, search).where(size("leaks") == 0).select("row.*")
    )


def randomized_svd(
    passages_df: DataFrame,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    rank: int,
    power_iterations: int,
    corpus_df: DataFrame | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and right singular vectors of the passage-term matrix A.

    Each passage (slots, weight) is one row of A: its L2-normalised TF-IDF vector times the square root of its weight,
    restricted to the columns in ``vocabulary``. Each pass multiplies A^T A by a tall-and-skinny matrix on the
    executors, so only matrices of that shape are broadcast and collected. ``corpus_df`` provides additional weighted
    passages, serialised as one row per text.
    """
    serialize = partial(
        _serialize_slot_batches, load=broadcast_value(passages_df.sparkSession, idf)
    )
    # Python operators in the same task each start a worker that stays alive. Materialise to run them in separate tasks.
    packed_df = materialize(
        materialize(passages_df).mapInArrow(
            serialize, f"{_PACKED_SCHEMA}, weight double"
        )
    )
    packed_df = packed_df if corpus_df is None else packed_df.union(corpus_df)
    columns = _map_slots_to_columns(vocabulary)
    idf_weights = idf[vocabulary, None]
    product = np.random.default_rng(0).standard_normal(
        (len(vocabulary), min(len(vocabulary), rank + OVERSAMPLING))
    )
    for _ in range(power_iterations + 2):
        basis = np.linalg.qr(product)[0]
        load = broadcast_value(
            passages_df.sparkSession, (_append_zero_row(idf_weights * basis), columns)
        )
        product = idf_weights * sum_over_tasks(
            packed_df,
            partial(_compute_gram_product, load=load),
            basis.shape,
            TASKS_PER_SUM,
        )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    return (
        np.sqrt(eigenvalues.clip(0))[::-1][:rank],
        basis @ eigenvectors[:, ::-1][:, :rank],
    )


def lcs_length(match_masks: Sequence[int], length: int) -> int:
    """Return the length of the longest common subsequence (LCS) of a text and an item of ``length`` terms.

    ``match_masks`` holds, for each term of the text, a bitmask of its positions in the item. Uses the algorithm from
    Hyyrö, "Bit-parallel LCS-length computation revisited", 2004.
    """
    unmatched = full_mask = (1 << length) - 1
    for mask in filter(None, match_masks):
        new_matches = unmatched & mask
        unmatched = (unmatched + new_matches | unmatched - new_matches) & full_mask
    return length - unmatched.bit_count()


def split_passages(terms: HashedTerms) -> Passages:
    """Split each text into overlapping passages. Any text with at least one term produces a passage."""
    half_counts = np.where(
        terms.counts > 0, np.maximum(2, -(-terms.counts // HALF_PASSAGE_TERMS)), 0
    )
    first_half = np.cumsum(half_counts) - half_counts
    halves = np.full(half_counts.sum() * HALF_PASSAGE_TERMS, PADDING_SLOT, np.int32)
    halves[
        np.repeat(first_half * HALF_PASSAGE_TERMS, terms.counts) + places(terms.counts)
    ] = _get_hash_slots(terms)
    passage_counts = np.maximum(half_counts - 1, 0)
    row = counts_to_group_ids(passage_counts)
    position = places(passage_counts)
    return Passages(
        halves.reshape(-1, HALF_PASSAGE_TERMS),
        first_half[row] + position,
        row,
        position * HALF_PASSAGE_TERMS,
    )


def extract_ngrams(terms: HashedTerms, length: int) -> Ngrams:
    """Return all hashed n-grams of ``length`` terms, without crossing text boundaries."""
    hashes = terms.hashes
    # Each step combines two overlapping n-grams into one of up to twice the length. The term hashes are already well
    # mixed, so a polynomial hash is sufficient.
    ngram_length = 1
    while ngram_length < length:
        step = min(ngram_length, length - ngram_length)
        hashes = hashes[:-step] * pow(_ROLLING_HASH_BASE, step, 1 << 64) + hashes[step:]
        ngram_length = ngram_length + step
    counts = np.maximum(terms.counts - length + 1, 0)
    row = counts_to_group_ids(counts)
    offset = places(counts)
    return Ngrams(
        hashes[(np.cumsum(terms.counts) - terms.counts)[row] + offset], row, offset
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``leaks`` array.

    The last scan is applied directly as a column expression; results from any earlier scans are joined back.
    """
    *earlier_scanners, last_scanner = _build_scanners(docs, benchmark, search)
    rows_df = docs.select(
        struct(docs["*"]).alias("row"), "doc_id", col("text").cast("string")
    )
    leaks = last_scanner(col("text"))
    if earlier_scanners:
        earlier_leaks = _run_scanners(earlier_scanners, docs).groupBy(
            "doc_id", "text_hash"
        )
        earlier_leaks = materialize(
            earlier_leaks.agg(collect_set(struct(*_LEAK_TYPE.names)).alias("earlier"))
        )
        rows_df = rows_df.join(
            earlier_leaks, document_join_condition(rows_df, earlier_leaks), "left"
        )
        leaks = concat(leaks, coalesce("earlier", array()))
    return rows_df.select("row", leaks.alias("leaks"))


def _run_scanners(scanners: Sequence[LeakScanner], docs: DataFrame) -> DataFrame:
    leak_dfs = (
        select_keyed_texts(docs).select(
            "doc_id", "text_hash", inline(scanner(col("text")))
        )
        for scanner in scanners
    )
    return reduce(DataFrame.union, map(materialize, leak_dfs))


def _build_scanners(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> list[LeakScanner]:
    """Build as many scanners as needed to cover all items with size-limited broadcasts, and always at least one."""
    scanners, indexes = [], []
    for index in _build_indexes(select_keyed_texts(docs), benchmark, search):
        if indexes and sum(x.nbytes for x in (*indexes, index)) > search.scan_bytes:
            scanners.append(_scan(docs.sparkSession, indexes, search))
            indexes = []
        indexes.append(index)
    return [*scanners, _scan(docs.sparkSession, indexes, search)]


def _scan(
    spark: SparkSession, indexes: list[LatentIndex], search: LeakSearchConfig
) -> LeakScanner:
    if not indexes:
        return lambda text: array().cast(_LEAK_LIST_TYPE)
    load = broadcast_value(spark, indexes)

    @arrow_udf(_LEAK_LIST_TYPE)
    def find_leaks_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_indexes = load()
        for batch in slice_batches(
            pa.record_batch({"text": column}) for column in columns
        ):
            terms = split_terms(batch["text"])
            texts, passages = np.split(
                terms.hashes, np.cumsum(terms.counts)[:-1]
            ), split_passages(terms)
            ngrams = extract_ngrams(terms, search.run_terms)
            leaks_by_row: list[list[tuple]] = [[] for _ in texts]
            for index in block_indexes:
                for row, leak in _search_index(index, texts, passages, ngrams, search):
                    leaks_by_row[row].append(leak)
            yield pa.array(leaks_by_row, pa.list_(_LEAK_TYPE))

    return find_leaks_udf


def _build_indexes(
    texts_df: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> Iterator[LatentIndex]:
    """Yield an index for each benchmark block, fitting the IDF weights and the latent space on all documents."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items_df = benchmark.select(
        col("item_id").cast("long"),
        col("text").cast("string"),
        answer.cast("string").alias("answer"),
    )
    items_df = materialize(
        items_df.where(col("text").rlike(r"[\p{L}\p{N}]")).distinct()
    )
    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws("", "text", "answer")))
    ).first()[0]
    if not total_bytes:
        return

    counts = sum_over_tasks(
        texts_df.select("text"),
        _count_document_frequencies,
        (PADDING_SLOT + 2,),
        TASKS_PER_SUM,
    )
    document_count, passage_count = counts[PADDING_SLOT:]
    idf = np.append(
        np.log1p((document_count + 1) / (counts[:PADDING_SLOT] + 1)), 0
    ).astype(np.float32)
    spark = texts_df.sparkSession
    corpus_df = materialize(
        texts_df.select("text").mapInArrow(
            partial(_serialize_text_batches, load=broadcast_value(spark, idf)),
            _PACKED_SCHEMA,
        )
    )
    corpus_df = corpus_df.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(passage_count / PASSAGES_PER_TASK),
        )
    )

    num_blocks = math.ceil(total_bytes / search.block_bytes)
    for block_id in range(num_blocks):
        block_df = items_df.where(
            pmod(xxhash64(*items_df.columns), lit(num_blocks)) == block_id
        )
        if not block_df.isEmpty():
            yield _build_index(block_df, corpus_df, passage_count, idf, search)


def _count_document_frequencies(batches: BatchIterator) -> np.ndarray:
    """Return the document frequency of each hash slot, followed by the document count and the passage count."""
    counts = np.zeros(PADDING_SLOT + 2, np.int64)
    for batch in slice_batches(batches):
        terms = split_terms(batch["text"])
        doc_slot_pairs = np.sort(
            counts_to_group_ids(terms.counts) << SLOT_BITS | _get_hash_slots(terms)
        )
        np.add.at(
            counts,
            doc_slot_pairs[find_run_starts(doc_slot_pairs)] & PADDING_SLOT - 1,
            1,
        )
        counts[PADDING_SLOT:] += (
            len(batch),
            np.maximum(
                terms.counts > 0, (terms.counts - 1) // HALF_PASSAGE_TERMS
            ).sum(),
        )
    return counts


def _serialize_text_batches(
    batches: BatchIterator, load: Callable[[], np.ndarray]
) -> BatchIterator:
    idf = load()
    for batch in slice_batches(batches):
        yield _serialize_passages(split_passages(split_terms(batch["text"])), idf)


def _serialize_slot_batches(
    batches: BatchIterator, load: Callable[[], np.ndarray]
) -> BatchIterator:
    idf = load()
    for batch in batches:
        halves = batch["slots"].flatten().to_numpy().reshape(-1, HALF_PASSAGE_TERMS)
        row = np.arange(len(batch))
        yield _serialize_passages(
            Passages(halves, 2 * row, row, np.zeros_like(row)), idf
        ).append_column("weight", batch["weight"])


def _serialize_passages(passages: Passages, idf: np.ndarray) -> pa.RecordBatch:
    scales = np.zeros(len(passages.halves), np.float32)
    scales[passages.first] = 1 / np.square(_compute_tfidf_norms(passages.slots(), idf))
    spans = list(
        pairwise([*passages.first[passages.offset == 0].tolist(), len(scales)])
    )
    columns = (
        [values[start:stop].tobytes() for start, stop in spans]
        for values in (passages.halves, scales)
    )
    return pa.record_batch(
        [pa.array(column, pa.binary()) for column in columns], ["halves", "scales"]
    )


def _extract_passage_rows(batches: BatchIterator) -> BatchIterator:
    for batch in slice_batches(batches):
        slots = split_passages(split_terms(batch["text"])).slots()
        yield pa.record_batch(
            {"slots": to_list_array(slots.ravel(), np.full(len(slots), PASSAGE_TERMS))}
        )


def _build_index(
    block: DataFrame,
    corpus_df: DataFrame,
    passage_count: float,
    idf: np.ndarray,
    search: LeakSearchConfig,
) -> LatentIndex:
    """Build the index for one block from an SVD of its passages and all corpus passages.

    Corpus passages are weighted so that their total weight does not exceed the block's. The vocabulary is limited to
    the block's terms, since no other term contributes to a dot product with its passages. Singular vectors are divided
    by their singular values to down-weight components that many passages share.
    """
    item_batch = (
        block.toArrow()
        .sort_by([(name, "ascending") for name in block.columns])
        .combine_chunks()
        .to_batches()[0]
    )
    terms = split_terms(item_batch["text"])
    answers = split_terms(item_batch["answer"])
    hashes = (np.split(x.hashes, np.cumsum(x.counts)[:-1]) for x in (terms, answers))
    items = [
        BenchmarkItem(item_id, text, answer if len(answer) else text[-CLOSING_TERMS:])
        for item_id, text, answer in zip(item_batch["item_id"].to_pylist(), *hashes)
    ]
    passages = split_passages(terms)
    vocabulary = np.unique(_get_hash_slots(terms))

    passages_df = block.mapInArrow(
        _extract_passage_rows, "slots array<int>"
    ).withColumn("weight", lit(1.0))
    corpus_df = corpus_df.withColumn(
        "weight", lit(min(1.0, len(passages.row) / max(1, int(passage_count))))
    )
    singular_values, singular_vectors = randomized_svd(
        passages_df, vocabulary, idf, search.rank, search.power_iterations, corpus_df
    )
    columns = _map_slots_to_columns(vocabulary)
    term_vectors = _append_zero_row(
        singular_vectors * idf[vocabulary, None] / np.hypot(singular_values, 1)
    )

    passage_vectors = _sum_rows(term_vectors, columns[passages.slots()])
    norms = _compute_tfidf_norms(passages.slots(), idf)
    probes = (
        passage_vectors
        * (norms / np.square(passage_vectors).sum(axis=1).clip(1e-12))[:, None]
    )
    ngrams = extract_ngrams(terms, search.run_terms).distinct()
    ngram_bitmap = np.zeros(PADDING_SLOT, bool)
    ngram_bitmap[_get_hash_slots(ngrams)] = True
    return LatentIndex(
        items, passages, idf, columns, term_vectors, probes, norms, ngrams, ngram_bitmap
    )


def _compute_gram_product(
    batches: BatchIterator, load: Callable[[], tuple]
) -> np.ndarray:
    """Compute a partial Gram matrix product by projecting each passage and adding the result to each of its terms."""
    term_vectors, columns = load()
    product = np.zeros(term_vectors[:-1].shape)
    for batch in batches:
        halves, scales = batch["halves"].to_pylist(), batch["scales"].to_pylist()
        weights = np.repeat(
            batch["weight"].to_numpy(), [len(values) // 4 for values in scales]
        )
        halves = np.frombuffer(b"".join(halves), np.int32).reshape(
            -1, HALF_PASSAGE_TERMS
        )
        scales = (np.frombuffer(b"".join(scales), np.float32) * weights).astype(
            np.float32
        )
        for start in range(0, len(halves) - 1, HALVES_PER_BATCH):
            term_ids, counts = _lookup_known_terms(
                halves[start : start + HALVES_PER_BATCH + 1], columns
            )
            # Append an empty half to produce the trailing zero row used for padding.
            half_vectors = _sum_halves(term_vectors, term_ids, np.append(counts, 0))
            projected = half_vectors[:-2] + half_vectors[1:-1]
            projected *= scales[start : start + len(projected), None]
            # Each half accumulates the projections of the passage it starts and the passage it ends.
            half_vectors[0], half_vectors[-2] = projected[0], projected[-1]
            np.add(projected[1:], projected[:-1], out=half_vectors[1:-2])
            _scatter_add_to_terms(
                product, term_ids, counts_to_group_ids(counts), half_vectors
            )
    return product


def _lookup_known_terms(
    halves: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened column indices of the in-vocabulary terms, and their count per half-passage."""
    term_ids = columns.take(halves)
    known_idx = np.flatnonzero(term_ids != columns[PADDING_SLOT])
    return term_ids.take(known_idx).astype(np.int64), np.bincount(
        known_idx // HALF_PASSAGE_TERMS, minlength=len(halves)
    )


def _sum_halves(
    term_vectors: np.ndarray, term_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum the term vectors of each half-passage, given flattened ``term_ids`` and the term ``counts`` per half."""
    half_vectors = np.empty((len(counts), term_vectors.shape[1]), term_vectors.dtype)
    for half_ids, sums in _iter_segment_sums(
        term_vectors, term_ids, np.cumsum(counts) - counts, counts
    ):
        half_vectors[half_ids] = sums
    return half_vectors


def _scatter_add_to_terms(
    totals: np.ndarray, term_ids: np.ndarray, half_ids: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values[half_id]`` to ``totals[term_id]`` for each pair. The last row of ``values`` must be zero."""
    pairs = np.sort(term_ids << 32 | half_ids)
    starts = find_run_starts(pairs >> 32)
    term_ids = pairs[starts] >> 32
    half_ids = pairs & 0xFFFFFFFF
    counts = np.diff(starts, append=len(pairs))
    is_rare = counts <= HALF_PASSAGE_TERMS
    rare_term_ids = term_ids[is_rare]
    for segment_ids, sums in _iter_segment_sums(
        values, half_ids, starts[is_rare], counts[is_rare]
    ):
        totals[rare_term_ids[segment_ids]] += sums

    # Pad frequent terms' half ids into fixed-width chunks, which are much faster to sum than variable-length segments.
    term_ids = term_ids[~is_rare]
    half_ids = half_ids[np.repeat(~is_rare, counts)]
    counts = counts[~is_rare]
    chunk_counts = -(-counts // HALF_PASSAGE_TERMS)
    chunks = np.full(chunk_counts.sum() * HALF_PASSAGE_TERMS, len(values) - 1)
    chunks[
        np.repeat((np.cumsum(chunk_counts) - chunk_counts) * HALF_PASSAGE_TERMS, counts)
        + places(counts)
    ] = half_ids
    totals[term_ids] += sum_by_group(
        _sum_rows(values, chunks.reshape(-1, HALF_PASSAGE_TERMS)), chunk_counts
    )


def _search_index(
    index: LatentIndex,
    texts: Sequence[np.ndarray],
    passages: Passages,
    ngrams: Ngrams,
    search: LeakSearchConfig,
) -> Iterator[tuple[int, tuple]]:
    """Return the text's row and the best match for each indexed item found in each text."""
    # Passages from the same leak imply roughly the same start offset. Deduplicate on it to verify each section once.
    candidates: dict[tuple[int, int, int, int], tuple] = {}
    for row, doc_offset, item, item_offset, cosine in index.candidates(
        passages, search.min_cosine
    ):
        section_start = index.items[item].section_start(
            item_offset, search.section_terms
        )
        begin = doc_offset - item_offset + section_start
        key = row, item, section_start, begin // HALF_PASSAGE_TERMS
        candidates[key] = max(candidates.get(key, ()), (cosine, begin))
    best_matches: dict[tuple[int, int], tuple] = {}
    candidate_sections = (
        (
            row,
            item,
            cosine,
            begin,
            index.items[item].terms[
                section_start : section_start + search.section_terms
            ],
        )
        for (row, item, section_start, _), (cosine, begin) in candidates.items()
    )
    for row, item, cosine, begin, section in _prefilter_candidates(
        candidate_sections, texts, index.items, search
    ):
        if match := _verify(
            texts[row], begin, section, index.items[item].answer, search
        ):
            overlap, has_answer, first_term = match
            best_matches[row, item] = max(
                best_matches.get((row, item), ()),
                (overlap, has_answer, cosine, first_term),
            )

    ngram_matches: dict[tuple[int, int, int, int], tuple[int, int]] = {}
    for row, doc_offset, item, item_offset in index.quotes(ngrams):
        if (row, item) not in best_matches:
            ngram_matches.setdefault(
                (
                    row,
                    item,
                    item_offset // HALF_PASSAGE_TERMS,
                    (doc_offset - item_offset) // HALF_PASSAGE_TERMS,
                ),
                (doc_offset, item_offset),
            )
    for (row, item, _, _), (doc_offset, item_offset) in ngram_matches.items():
        section_start = index.items[item].section_start(
            item_offset, search.section_terms
        )
        section = index.items[item].terms[
            section_start : section_start + search.section_terms
        ]
        answer = index.items[item].answer
        overlap, has_answer, first_term = _verify(
            texts[row],
            doc_offset - item_offset + section_start,
            section,
            answer,
            search,
            True,
        )
        cosine = index.cosine(passages, row, doc_offset, item, item_offset)
        best_matches[row, item] = max(
            best_matches.get((row, item), ()), (overlap, has_answer, cosine, first_term)
        )
    return (
        (row, (index.items[item].item_id, *match))
        for (row, item), match in best_matches.items()
    )


def _prefilter_candidates(
    candidates: Iterator[tuple],
    texts: Sequence[np.ndarray],
    items: Sequence[BenchmarkItem],
    search: LeakSearchConfig,
) -> Iterator[tuple]:
    """Yield the candidates (row, item, cosine, begin, section) whose search window may share enough terms for a leak.

    Terms are compared by a short hash prefix, so false positives are possible but false negatives are not.
    """
    min_overlap = min(search.min_overlap, search.min_overlap_with_answer)
    while batch := list(islice(candidates, CANDIDATES_PER_BATCH)):
        sections = [candidate[-1] for candidate in batch]
        windows = [
            texts[row][
                _get_search_window(begin, len(section), len(items[item].answer), search)
            ]
            for row, item, _, begin, section in batch
        ]
        in_window = np.zeros(len(batch) << PREFILTER_BITS, bool)
        section_keys = _build_prefilter_keys(sections)
        in_window[_build_prefilter_keys(windows)] = True
        shared_counts = np.bincount(
            section_keys >> PREFILTER_BITS, in_window[section_keys]
        )
        lengths = np.bincount(section_keys >> PREFILTER_BITS)
        yield from compress(
            batch,
            (
                shared_counts >= np.maximum(search.min_terms, lengths * min_overlap)
            ).tolist(),
        )


def _build_prefilter_keys(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Build a key for each term by packing its sequence index with the top bits of its hash."""
    prefixes = np.repeat(
        np.arange(len(sequences)) << PREFILTER_BITS, list(map(len, sequences))
    )
    return prefixes | (np.concatenate(sequences) >> 64 - PREFILTER_BITS).view(np.int64)


def _get_search_window(
    begin: int, length: int, answer_length: int, search: LeakSearchConfig
) -> slice:
    """Return the slice of a text to search for a section of ``length`` terms starting near ``begin`` and its answer."""
    width = math.ceil(length * search.stretch)
    return slice(
        max(0, begin - PASSAGE_TERMS - (width - length)),
        max(0, begin + width + PASSAGE_TERMS + answer_length),
    )


def _verify(
    text: np.ndarray,
    begin: int,
    section: np.ndarray,
    answer: np.ndarray,
    search: LeakSearchConfig,
    is_quoted: bool = False,
) -> tuple[float, bool, int] | None:
    """Verify a candidate near ``begin`` and return (overlap, has_answer, first_term) for its best span, or None.

    If ``is_quoted`` is set, an exact n-gram match has already confirmed the leak, so no minimum overlap applies.
    """
    length = len(section)
    width = math.ceil(length * search.stretch)
    window = _get_search_window(begin, length, len(answer), search)
    window_start, window_terms = window.start, text[window]
    has_answer = answer.tobytes() in window_terms.tobytes()
    min_overlap = search.min_overlap_with_answer if has_answer else search.min_overlap
    min_lcs = 0 if is_quoted else max(search.min_terms, length * min_overlap)

    window_terms, section_terms = window_terms.tolist(), section.tolist()
    if sum(map(set(window_terms).__contains__, section_terms)) < min_lcs:
        return None
    mask_by_term: dict[int, int] = {}
    for position, term in enumerate(section_terms):
        mask_by_term[term] = mask_by_term.get(term, 0) | 1 << position
    match_masks = [mask_by_term.get(term, 0) for term in window_terms]
    window_lcs = lcs_length(match_masks, length)
    if window_lcs < min_lcs:
        return None
    # Ties go to the last span. A span's LCS is bounded by its number of matching terms and by the whole window's LCS.
    best_lcs, best_offset = -1, 0
    for offset in reversed(range(0, len(match_masks), max(1, length // 8))):
        span = match_masks[offset : offset + width]
        if len(span) - span.count(0) >= max(min_lcs, best_lcs + 1):
            best_lcs, best_offset = max(
                (best_lcs, best_offset), (lcs_length(span, length), offset)
            )
        if best_lcs == window_lcs:
            break
    return (
        (best_lcs / length, has_answer, window_start + best_offset)
        if best_lcs >= min_lcs
        else None
    )


def _get_hash_slots(terms: HashedTerms) -> np.ndarray:
    return (terms.hashes >> 64 - SLOT_BITS).view(np.int64)


def _map_slots_to_columns(vocabulary: np.ndarray) -> np.ndarray:
    """Map each hash slot to its vocabulary index, or to ``len(vocabulary)`` if it is out of vocabulary."""
    columns = np.full(PADDING_SLOT + 1, len(vocabulary), np.int32)
    columns[vocabulary] = np.arange(len(vocabulary))
    return columns


def _append_zero_row(matrix: np.ndarray) -> np.ndarray:
    return np.pad(matrix.astype(np.float32, order="C"), ((0, 1), (0, 0)))


def _sum_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Gather and sum the rows of ``table`` for each list of indices in ``rows``."""
    sums = np.empty((len(rows), table.shape[1]), table.dtype)
    batch_size = max(1, CACHE_BLOCK_ROWS // rows.shape[1])
    for start in range(0, len(rows), batch_size):
        table.take(rows[start : start + batch_size].T, axis=0).sum(
            axis=0, out=sums[start : start + batch_size]
        )
    return sums


def _iter_segment_sums(
    table: np.ndarray, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (segment ids, sums), summing the ``table`` rows indexed by each short segment of ``rows``.

    Segments are grouped by length, so no padding is needed.
    """
    for length in np.flatnonzero(np.bincount(lengths)).tolist():
        segment_ids = np.flatnonzero(lengths == length)
        row_ids = rows[starts[segment_ids] + np.arange(length)[:, None]]
        batch_size = CACHE_BLOCK_ROWS // (2 * length + 2)
        for start in range(0, len(segment_ids), batch_size):
            yield segment_ids[start : start + batch_size], np.add.reduce(
                table.take(row_ids[:, start : start + batch_size], axis=0)
            )


def _compute_tfidf_norms(slots: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector. A term's k-th occurrence adds 2k - 1 to its squared count."""
    slots = np.ascontiguousarray(np.sort(slots, axis=1).T)
    increments = np.ones(slots.shape, np.uint8)
    for position in range(1, PASSAGE_TERMS):
        increments[position] += (slots[position] == slots[position - 1]) * (
            increments[position - 1] + 1
        )
    squares = idf.take(slots)
    squares *= squares
    squares *= increments
    return np.sqrt(squares.sum(axis=0))
