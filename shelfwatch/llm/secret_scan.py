"""Detect credentials, and use ownership counts to distinguish copied examples from live secrets.

Regexes find candidates, then each value's repositories and owners are counted across the corpus. A value
shared by many unrelated owners is a documentation example, while a high-entropy value with a single
owner is probably real. Only hashes of the values are shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.arrays import let, slice_range
from shelfwatch.functions.text import ColumnOrName, to_column, null_to_empty
from shelfwatch.llm.expressions import (
    CHUNK_CHARS,
    int_div,
    document_key,
    entropy,
    chunk_text,
)
from shelfwatch.operators.skew import lookup_join
from shelfwatch.scratch import materialize, store

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
SHARED = "shared"
LIVE = "live"
REDACTED = "[REDACTED]"


class SecretPattern(NamedTuple):
    """Detection rule for one kind of secret. Capture ``group`` holds the value and must end the match.

    Matches are leftmost and non-overlapping; those with a value shorter than ``min_length`` are then dropped.
    Examples and placeholders are only reported if ``always`` is set.
    A finding spans the value, or the full match if ``spans_match`` is set (e.g. an assignment including its name).
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    always: bool = False
    spans_match: bool = False


_ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        _ASSIGNMENT_REGEX,
        group=2,
        min_length=6,
        always=True,
        spans_match=True,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", always=True),
    SecretPattern("hex", r"[0-9a-f]{24,}", always=True),
)
# Published provider token formats and standard credential locations.
EXTENDED_SECRET_PATTERNS = (
    SecretPattern(
        "provider",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretPattern(
        "web_token",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]{16,}",
    ),
    SecretPattern("bearer", r"Bearer ([A-Za-z0-9._~+/=-]{20,})", 1),
    SecretPattern("url_password", r"://[^\s:/@]*+:([^\s/@]{6,}+)(?=@)", 1),
    SecretPattern(
        "private_key", r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{40,}+)(?=-----END)", 1
    ),
)
SECRET_PATTERNS = (*BASE_SECRET_PATTERNS, *EXTENDED_SECRET_PATTERNS)


class OwnershipConfig(NamedTuple):
    """Columns that identify a document's owner and repository, and thresholds for classifying values.

    All null owners count as one owner, and an owner's null repositories count as one repository.
    """

    owner: ColumnOrName = "source"
    repository: ColumnOrName = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5
    min_entropy: float = 2.5


_PLACEHOLDER_REGEX = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{5}"


def _extract_matches(text: Column, kind_index: int, kind: SecretPattern) -> Column:
    """Return one struct per match. Spark exposes no match offsets, so ``advance`` is the distance between match ends."""

    def get_lengths(match: Column, gap: Column) -> Column:
        return F.struct(F.length(match).alias("match"), F.length(gap).alias("gap"))

    def build_matches(values: Column) -> Column:
        full_matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
        gaps = F.split(text, kind.pattern)
        sizes = F.zip_with(full_matches, F.slice(gaps, 1, F.size(values)), get_lengths)

        def build_match_struct(value: Column, size: Column) -> Column:
            return F.struct(
                F.lit(kind_index).alias("kind_no"),
                (size["gap"] + size["match"]).alias("advance"),
                (size["match"] if kind.spans_match else F.length(value)).alias(
                    "length"
                ),
                F.length(value).alias("value_length"),
                F.when(F.length(value) >= kind.min_length, F.sha2(value, 256)).alias(
                    "value_sha256"
                ),
                F.when(value.rlike(_PLACEHOLDER_REGEX), 0.0)
                .otherwise(entropy(value))
                .alias("randomness"),
            )

        return F.when(
            F.size(values) > 0, F.zip_with(values, sizes, build_match_struct)
        ).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(kind.pattern), kind.group), build_matches
    )


def _scan(
    docs: DataFrame, kinds: Sequence[SecretPattern], ownership: OwnershipConfig
) -> DataFrame:
    """Return each row's ``document``, owner, repository and ``matches`` in a single pass over the texts."""
    matches = F.concat(
        *(
            _extract_matches(null_to_empty("text"), index, kind)
            for index, kind in enumerate(kinds)
        )
    )
    ownership_cols = [
        to_column(ownership.owner).alias("owner"),
        to_column(ownership.repository).alias("repository"),
    ]
    return materialize(
        docs.select(
            document_key().alias("document"), *ownership_cols, matches.alias("matches")
        )
    )


def _classify_secret_values(
    scanned: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Return each value's ownership counts and ``verdict``. Map-side aggregation at every step avoids hot keys."""
    candidates = scanned.select("owner", "repository", F.inline("matches")).where(
        F.isnotnull("value_sha256")
    )
    key_cols = ["value_sha256", "randomness"]
    per_owner = (
        candidates.select(*key_cols, "owner", "repository")
        .distinct()
        .groupBy(*key_cols, "owner")
        .count()
    )
    counts = per_owner.groupBy(*key_cols).agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    verdict = (
        F.when(
            (n_owners >= ownership.example_owners)
            & (n_repositories >= ownership.example_repositories),
            EXAMPLE,
        )
        .when(F.col("randomness") < ownership.min_entropy, PLACEHOLDER)
        .when(n_owners > 1, SHARED)
        .otherwise(LIVE)
    )
    return counts.select(
        "value_sha256", "n_repositories", "n_owners", verdict.alias("verdict")
    )


def _collect_findings(
    scanned: DataFrame, kinds: Sequence[SecretPattern], ownership: OwnershipConfig
) -> DataFrame:
    """Aggregate ``findings`` per ``document``, omitting documents that have none."""
    exploded = scanned.select(
        "document", F.posexplode("matches").alias("match_no", "match")
    )
    window = (
        Window.partitionBy("document", "kind_no")
        .orderBy("match_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = exploded.select("document", "match_no", "match.*").distinct()
    candidates = matches.withColumn("end", F.sum("advance").over(window)).where(
        F.isnotnull("value_sha256")
    )
    classified = lookup_join(
        candidates, _classify_secret_values(scanned, ownership), ["value_sha256"]
    )

    always_report = F.get(F.lit([kind.always for kind in kinds]), "kind_no")
    finding = F.struct(
        (F.col("end") - F.col("length")).alias("start"),
        "kind_no",
        F.get(F.lit([kind.name for kind in kinds]), "kind_no").alias("kind"),
        *("end", "verdict", "n_repositories", "n_owners", "value_sha256"),
        (F.col("end") - F.col("value_length")).alias("value_start"),
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(finding)), lambda f: f.dropFields("kind_no")
    )
    reported = classified.where(always_report | F.col("verdict").isin(LIVE, SHARED))
    return reported.groupBy("document").agg(sorted_findings.alias("findings"))


def scan_secrets(
    docs: DataFrame,
    kinds: Sequence[SecretPattern] = SECRET_PATTERNS,
    ownership: OwnershipConfig = OwnershipConfig(),
) -> DataFrame:
    """Scan the full text and return ``doc_id`` and ``findings`` for each input row, including duplicates.

    A finding has ``start`` and ``end`` (0-based code point offsets, end exclusive), ``kind``, ``verdict``,
    ``n_repositories``, ``n_owners``, ``value_sha256`` and ``value_start``, the offset of the secret itself
    (an assignment starts earlier, at its name). Findings are sorted by start, then by the order of
    ``kinds``; different kinds may overlap. In order of precedence, the verdict is ``example`` for a widely
    shared value, ``placeholder`` for one that does not look random, ``live`` for one owner and ``shared`` for
    several. Null and empty texts have no findings, duplicate rows do not affect ownership counts, and empty
    input gives empty output. Extra columns not referenced by ``ownership`` are ignored, regardless of name.
    """
    scanned = _scan(docs, kinds, ownership)
    joined = lookup_join(
        scanned.select("document"),
        _collect_findings(scanned, kinds, ownership),
        ["document"],
    )
    return joined.select(
        "document.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _redact_text(text: Column, findings: Column) -> Column:
    """Replace each run of adjacent or overlapping secret values with one redaction marker.

    With starts and ends sorted independently, the text to keep lies between each end and the next start. Each
    gap is extracted from only the chunks that cover it, because seeking to a character offset is a linear scan.
    """
    gap_starts = F.array_prepend(F.sort_array(findings["end"]), 0)
    gap_ends = F.array_append(
        F.sort_array(findings["value_start"]), F.length(text).cast("bigint")
    )
    gaps = F.filter(
        F.arrays_zip(gap_starts.alias("start"), gap_ends.alias("end")),
        lambda gap, index: (gap["start"] < gap["end"])
        | (index == 0)
        | (index == F.size(findings)),
    )

    def extract_gaps(chunks: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_chunks = slice_range(
                chunks,
                int_div(gap["start"], CHUNK_CHARS),
                int_div(gap["end"] + CHUNK_CHARS - 1, CHUNK_CHARS),
            )
            return F.substr(
                F.concat_ws("", gap_chunks),
                gap["start"] % CHUNK_CHARS + 1,
                gap["end"] - gap["start"],
            )

        return F.transform(gaps, extract_gap)

    return F.array_join(let(chunk_text(text), extract_gaps), REDACTED)


def redact_secrets(
    docs: DataFrame,
    kinds: Sequence[SecretPattern] = SECRET_PATTERNS,
    ownership: OwnershipConfig = OwnershipConfig(),
) -> DataFrame:
    """Return all rows and columns, with every value reported by ``scan_secrets`` redacted in ``text``.

    Texts of any length are processed in full, and null texts stay null. Duplicate rows, null ids and other
    columns (regardless of name) are preserved. Empty input gives empty output.
    """
    findings = store(
        _collect_findings(_scan(docs, kinds, ownership), kinds, ownership),
        "secret-spans",
    )
    keyed = docs.select(F.struct("*").alias("row"), document_key().alias("document"))
    joined = lookup_join(keyed, findings, ["document"])
    text = F.col("row.text")
    redacted = F.when(F.isnull("findings"), text).otherwise(
        _redact_text(text, F.col("findings"))
    )
    return joined.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )
