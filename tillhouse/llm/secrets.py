"""Detect and redact credentials, using only built-in Spark functions.

A credential consists of an identifier, a secret and an endpoint. Strong patterns are reported wherever they match. A
weak match, such as a username or a random-looking token, is inconclusive alone and is reported only when an interval
join finds a complementary match nearby in the same scope. Text is scanned once; only match offsets are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.frames import document_join_condition, select_keyed_texts
from tillhouse.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class SecretPattern(NamedTuple):
    """A regex detection rule. The value is capture group ``group``, which must end where the match ends.

    Matches are leftmost and non-overlapping. Those with a value shorter than ``min_length`` are then dropped.
    """

    kind: str
    role: str | None
    is_strong: bool
    pattern: str
    group: int = 0
    min_length: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_LONG_MIXED_TOKEN_LOOKAHEAD = (
    r"(?=[\w+/-]{20})(?=[\w+/-]*[A-Z])(?=[\w+/-]*[a-z])(?=[\w+/-]*\d)"
)

# Order matters: findings that start at the same offset are listed in pattern order.
DEFAULT_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    SecretPattern("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", SECRET, True, r"[0-9a-f]{24,}"),
    SecretPattern(
        "account",
        IDENTIFIER,
        False,
        rf"(?i)(?:user(?:name)?|login|(?:client|app|account)_?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        1,
    ),
    SecretPattern(
        "phrase",
        SECRET,
        False,
        rf"""(?i)(?:pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT_PATTERN}([^\s"',;]{{3,}})""",
        1,
    ),
    SecretPattern(
        "opaque",
        SECRET,
        False,
        rf"""(?<![^\s"'=:]){_LONG_MIXED_TOKEN_LOOKAHEAD}[\w+/-]+=*""",
    ),
    SecretPattern("login", SECRET, False, r"://([^\s:@/]+:[^\s@/]+@)", 1),
    SecretPattern("url", ENDPOINT, False, r"""(?<![a-z])[a-z]{2,16}+://[^\s"'<>]+"""),
    SecretPattern(
        "host",
        ENDPOINT,
        False,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.:/-]+)",
        1,
    ),
)
# A scope ends at a blank line, a config section header, a horizontal rule or a code fence.
SCOPE_DELIMITER = SecretPattern(
    "break", None, False, r"\n(?=[ \t]*+(?:\r?\n|\[[\w .-]+\]|---|```))"
)

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def find_secrets(
    docs: DataFrame,
    reach: int = 200,
    patterns: Sequence[SecretPattern] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``findings`` per document, with findings sorted by start and pattern order.

    A finding has ``start``, ``value_start`` and ``end`` (code points, end exclusive), ``kind``, ``role``, ``is_strong``
    and ``partners``, the start offsets of its linked matches. A secret is linked to every identifier and endpoint in
    the same scope within ``reach`` code points. A weak match is reported if it has a link and is not contained in a
    strong match with the same role.

    Text is never truncated. Null and empty texts have no findings. Rows are deduplicated by ID and text, a null ID is
    treated as a regular key, and empty input returns an empty result.
    """
    scanned = materialize(
        select_keyed_texts(docs).select(
            *_DOCUMENT_KEY_COLUMNS, _extract_matches(patterns).alias("matches")
        )
    )
    documents = scanned.select(
        struct(*_DOCUMENT_KEY_COLUMNS).alias("document"), "matches"
    )
    matched_docs = documents.filter(col("matches").isNotNull()).dropDuplicates(
        ["document"]
    )
    linked_matches = _join_nearby_matches(
        materialize(_locate_matches(matched_docs, patterns)), reach
    )

    finding = struct(
        "start", "number", "value_start", "end", "kind", "role", "is_strong", "partners"
    )
    finding_rows = linked_matches.select("document", finding.alias("finding"))
    all_rows = finding_rows.unionByName(
        documents.select("document"), allowMissingColumns=True
    )
    findings = transform(
        sort_array(collect_list("finding")), lambda x: x.dropFields("number")
    )
    return (
        all_rows.groupBy("document")
        .agg(findings.alias("findings"))
        .select("document.*", "findings")
    )


def redact_secrets(
    docs: DataFrame,
    mark: str = "[REDACTED]",
    reach: int = 200,
    patterns: Sequence[SecretPattern] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Replace detected values in ``text`` with ``mark``, merging touching spans and keeping all rows and columns."""
    findings = find_secrets(docs, reach, patterns).select(
        *_DOCUMENT_KEY_COLUMNS, inline("findings")
    )
    findings = findings.withColumn("start", col("value_start"))
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEY_COLUMNS)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = findings.withColumn("clear_from", F.max("end").over(preceding_window))
    gap = struct(
        coalesce("clear_from", lit(0)).alias("start"), col("start").alias("end")
    )
    starts_new_span = col("clear_from").isNull() | (col("start") > col("clear_from"))
    edits = findings.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_list(when(starts_new_span, gap))).alias("gaps"),
        F.max("end").alias("rest"),
    )
    edits = materialize(edits)

    text = docs["text"].cast("string")
    clean_segments = transform(
        edits["gaps"],
        lambda span: substr(text, span["start"] + 1, span["end"] - span["start"]),
    )
    redacted = coalesce(
        array_join(array_append(clean_segments, substr(text, edits["rest"] + 1)), mark),
        text,
    )
    joined = docs.join(edits, document_join_condition(docs, edits), "left")
    return joined.withColumn("text", redacted).drop(
        *(edits[name] for name in edits.columns)
    )


def _extract_matches(patterns: Sequence[SecretPattern]) -> Column:
    """Return the lengths of each pattern's matches and of the gaps before them, or null if nothing is reportable."""
    text = col("text")

    def extract_lengths(spec: SecretPattern) -> Column:
        pattern = lit(spec.pattern)

        def measure_match(match: Column, gap: Column) -> Column:
            value = (
                regexp_extract(match, spec.pattern, spec.group) if spec.group else match
            )
            value_size = when(length(value) >= spec.min_length, length(value)).alias(
                "value_size"
            )
            return struct(
                length(gap).alias("gap"), length(match).alias("size"), value_size
            )

        return zip_with(
            regexp_extract_all(text, pattern, 0), split(text, pattern), measure_match
        )

    has_candidate = lit(False)
    for spec in patterns:
        if spec.is_strong or spec.role == SECRET:
            has_candidate |= text.rlike(spec.pattern)
    return when(
        has_candidate, array(*map(extract_lengths, [*patterns, SCOPE_DELIMITER]))
    )


def _locate_matches(
    matched_docs: DataFrame, patterns: Sequence[SecretPattern]
) -> DataFrame:
    """Return one row per match, with its offsets in the text and its scope index."""
    rows = matched_docs.select(
        "document", posexplode("matches").alias("number", "matches")
    )
    rows = rows.select(
        "document", "number", posexplode("matches").alias("place", "match")
    )
    cumulative_window = Window.partitionBy("document", "number").orderBy("place")
    rows = rows.withColumn(
        "end",
        F.sum(col("match.gap") + col("match.size")).over(cumulative_window).cast("int"),
    )
    start_columns = {
        "start": col("end") - col("match.size"),
        "value_start": col("end") - col("match.value_size"),
    }
    rows = rows.withColumns(start_columns).dropna(subset="value_start")

    is_delimiter = col("number") == len(patterns)
    rows = rows.withColumn(
        "scope",
        count_if(is_delimiter).over(Window.partitionBy("document").orderBy("start")),
    )
    metadata_columns = [
        lit([getattr(spec, name) for spec in patterns])[col("number")].alias(name)
        for name in ("kind", "role", "is_strong")
    ]
    return rows.filter(~is_delimiter).select(
        "document", "scope", "start", "value_start", "end", "number", *metadata_columns
    )


def _join_nearby_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return the reportable matches with their ``partners``.

    The self-join is bucketed by text offset, so each match is compared only with the few near it, regardless of how
    many the document has.
    """

    def explode_buckets(margin: int) -> DataFrame:
        first, last = (
            floor(bound / max(reach, 64))
            for bound in (col("start") - margin, col("end") + margin)
        )
        return matches.withColumn("cell", explode(sequence(first, last)))

    join_keys = ["document", "scope", "cell"]
    neighbors = explode_buckets(0).select(
        *join_keys, struct("start", "end", "role", "is_strong").alias("other")
    )
    distance = greatest("start", "other.start") - least("end", "other.end")
    is_partner = ((col("role") == SECRET) != (col("other.role") == SECRET)) & (
        distance <= reach
    )
    is_within = (col("other.start") <= col("start")) & (col("end") <= col("other.end"))
    is_covered = col("other.is_strong") & (col("role") == col("other.role")) & is_within
    linked_matches = (
        explode_buckets(reach)
        .join(neighbors, join_keys)
        .groupBy(*matches.columns)
        .agg(
            sort_array(collect_set(when(is_partner, col("other.start")))).alias(
                "partners"
            ),
            bool_or(is_covered).alias("is_covered"),
        )
    )
    return linked_matches.filter(
        col("is_strong") | (size("partners") > 0) & ~col("is_covered")
    )
