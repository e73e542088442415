"""Incremental secret scanning that never scans the same content twice with the same rule.

Each document version is content-addressed: its text is a blob identified by its SHA-256. A ledger table records which
rule versions have scanned each blob and their findings. A run scans only the pairs missing from the ledger, appends
the results atomically, and joins the findings back to all paths and versions that reference the blob.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    greatest,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from martwright.llm.workers import (
    materialize_and_free_shuffle,
    distribute_package,
    text_or_empty,
)
from martwright.operators.joins import salted_join
from martwright.sources.tables import Table

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"
FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """Finds leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    A finding spans the whole match. Character classes and case folding are ASCII-only. The pattern must be valid in
    both Python and RE2, which is used to prefilter candidate texts in linear time.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offset of each finding, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(\s+[A-Za-z0-9+/=]{16,})*([^-]{0,20}-----END [A-Z ]+-----)?",
    ),
    Rule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule(
        "vendor_token",
        r"\b(gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{16,})",
    ),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
    Rule("bearer", r"\bBearer [\w.~+/-]*[0-9][\w.~+/-]{15,}=*"),
)


def blob_address() -> Column:
    """Return the content address (binary SHA-256) of the ``text`` column."""
    return unhex(sha2(text_or_empty(), 256))


def scan_secrets(
    versions: DataFrame,
    ledger: Table,
    rules: Sequence[Rule] = DEFAULT_RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update ``ledger`` and return each row's ``keys`` with the ``spans`` of secrets found in its ``text``.

    ``keys`` identify a row, e.g. a path and a revision. Spans are sorted by start offset, then by rule order; spans
    from different rules may overlap. Null and empty texts have no spans. Each input row produces one output row, even
    with duplicate or null keys, and other columns are ignored. A failed run leaves the ledger unchanged.
    """
    findings = _findings_by_path(versions, ledger, rules, keys)
    return findings.select(
        "path.*", coalesce("spans", array().cast(SPANS_TYPE)).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    ledger: Table,
    rules: Sequence[Rule] = DEFAULT_RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Replace each contiguous range of ``text`` covered by findings with ``REDACTED``, keeping all rows and columns.

    Texts without findings, including nulls, are unchanged.
    """
    findings = materialize_and_free_shuffle(
        _findings_by_path(docs, ledger, rules, keys)
        .where(col("spans").isNotNull())
        .distinct()
    )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        struct(*keys).alias("path"),
        blob_address().alias("blob"),
    )
    text = when(col("spans").isNull(), col("row.text")).otherwise(
        _redact_spans(col("row.text"), col("spans"))
    )
    redacted = col("row").withField("text", text).alias("row")
    return (
        keyed_docs.join(findings, ["path", "blob"], "left")
        .select(redacted)
        .select("row.*")
    )


def _findings_by_path(
    versions: DataFrame, ledger: Table, rules: Sequence[Rule], keys: Sequence[str]
) -> DataFrame:
    ledger.create(LEDGER_SCHEMA)
    hashed_docs = versions.select(
        struct(*keys).alias("path"),
        blob_address().alias("blob"),
        text_or_empty().alias("text"),
    )
    manifest = materialize_and_free_shuffle(hashed_docs.select("path", "blob"))
    pending = materialize_and_free_shuffle(
        _find_unscanned_blobs(manifest, ledger.read(), rules)
    )
    if not pending.isEmpty():
        # Include the path hash in the join key to avoid skew from duplicate blobs; only one copy is scanned.
        texts = hashed_docs.withColumn("holder", xxhash64("path")).join(
            pending, ["holder", "blob"]
        )
        ledger.append(_scan(texts.select("blob", "rules", "text"), rules).distinct())
    return salted_join(manifest, _current_spans(ledger.read(), rules), ["blob"], "left")


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")


def _find_unscanned_blobs(
    manifest: DataFrame, ledger_entries: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each blob that needs scanning, with its pending ``rules`` and the hash of one path that references it."""
    scanned = ledger_entries.groupBy("blob").agg(
        flatten(collect_list("rules")).alias("seen")
    )
    blobs = (
        manifest.groupBy("blob")
        .agg(F.min(xxhash64("path")).alias("holder"))
        .join(scanned, "blob", "left")
    )
    pending_rules = coalesce(
        array_except(_rule_versions(rules), "seen"), _rule_versions(rules)
    )
    return blobs.select("blob", "holder", pending_rules.alias("rules")).where(
        size("rules") > 0
    )


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    distribute_package(blobs.sparkSession)
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings = [[] for _ in range(len(batch))]
            pending_versions = batch["rules"].flatten()
            parent_rows = pc.list_parent_indices(batch["rules"])
            for version, rule in rules_by_version.items():
                rows = pc.unique(
                    parent_rows.filter(pc.equal(pending_versions, version))
                )
                texts = (
                    batch["text"]
                    if len(rows) == len(batch)
                    else batch["text"].take(rows)
                )
                for row in rows.filter(
                    pc.match_substring_regex(texts, rule.pattern)
                ).to_pylist():
                    findings[row] += [
                        (version, *span)
                        for span in rule.find(batch["text"][row].as_py())
                    ]
            yield batch.drop_columns("text").append_column(
                "findings", pa.array(findings, FINDINGS_TYPE)
            )

    return blobs.mapInArrow(scan_batches, LEDGER_SCHEMA)


def _current_spans(ledger_entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the spans of each blob with findings, excluding findings from obsolete rule versions."""
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")
    findings = (
        ledger_entries.select("blob", inline("findings"))
        .withColumn(
            "place", array_position(_rule_versions(rules), col("rule")).cast("int")
        )
        .where(col("place") > 0)
    )
    spans = transform(
        sort_array(collect_list(struct("start", "place", "end"))),
        lambda finding: struct(
            element_at(kinds, finding.place), finding.start, finding.end
        ),
    )
    return findings.groupBy("blob").agg(spans.cast(SPANS_TYPE).alias("spans"))


def _redact_spans(text: Column, spans: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return text.substr(start + 1, end - start)

    # With starts and ends sorted independently, there is a gap wherever a start exceeds the preceding end.
    starts = spans.start
    ends = sort_array(spans.end)
    gaps = zip_with(
        array_prepend(ends, -1),
        array_append(starts, length(text) + 1),
        lambda end, start: when(start > end, slice_text(greatest(end, lit(0)), start)),
    )
    return array_join(gaps, REDACTED)
