"""Incrementally scan all versions of all texts for credentials, never rescanning content. Uses only Spark SQL."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from barloom.llm.shuffles import salted_left_join, staged
from barloom.llm.texts import sanitize_text
from barloom.sources import filesystem
from barloom.sources.scratch import release

_SPAN_FIELDS = "start: int, end: int"
_LEDGER_SCHEMA = f"blob_id binary, rule_versions array<string>, findings array<struct<rule_version: string, {_SPAN_FIELDS}>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret, using the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. Matches whose ``group`` has fewer than ``min_length`` characters are
    dropped. The span always covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A digest of the rule's fields, so any change produces a new version."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of PEM keys, JSON web tokens, code-hosting and chat tokens, and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,40}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("service_token", r"(?:gh[pousr]_|xox[abprs]-)[A-Za-z0-9-]{20,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{6,256}@"),
)


class SecretLedger:
    """A Parquet ledger of which blobs have been scanned by which rules, and the resulting findings.

    A blob is a text identified by its SHA-256. The ledger is append-only and stores offsets, never the secrets
    themselves. Input ``versions`` tables have a ``text`` column, and ``key_cols`` that identify where it was seen, such
    as a path and a revision.

    Null texts are treated as the empty blob, and long texts are not truncated. Null keys and duplicate rows are
    allowed, and each row gets a result. Spans with the same start follow rule order. Existing columns are preserved,
    except ``blob_id`` and ``spans``, and empty input produces empty output.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = DEFAULT_RULES
    ) -> None:
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("there must be at least one rule, and one rule per kind")
        self.spark = spark
        self.folder = folder
        self.rules = tuple(rules)

    def scan(
        self, versions: DataFrame, key_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger from ``versions`` and return them with their findings, as in ``attach``."""
        self.update(versions, key_cols)
        return self.attach(versions, key_cols)

    def update(self, versions: DataFrame, key_cols: Sequence[str] = ("doc_id",)) -> int:
        """Scan the (blob, rule version) pairs not yet in the ledger, and return their count."""
        copies = versions.select(
            _blob_id(), xxhash64(*key_cols).alias("copy"), sanitize_text().alias("text")
        )
        pending_rules = array_except(
            self._rule_versions(), coalesce("rule_versions", array())
        )
        blobs = copies.groupBy("blob_id").agg(F.min("copy").alias("copy"))
        pending_blobs = blobs.join(
            self._merged("rule_versions"), "blob_id", "left"
        ).withColumn("rule_versions", pending_rules)
        pending_blobs = staged(
            pending_blobs.filter(size("rule_versions") > 0), "unseen-blobs"
        )
        num_pairs = pending_blobs.select(F.sum(size("rule_versions"))).first()[0] or 0
        if num_pairs:
            # Including ``copy`` in the join key avoids skew: any number of duplicates of a blob spread across tasks.
            self._findings(copies.join(pending_blobs, ["blob_id", "copy"])).write.mode(
                "append"
            ).parquet(self.folder)
        release(pending_blobs)
        return num_pairs

    def attach(
        self, versions: DataFrame, key_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Add ``blob_id`` and ``spans``, the blob's recorded findings for the current rules, ordered by start.

        Each span has a ``kind`` and zero-based ``start`` and ``end`` offsets in code points, with ``end`` exclusive.
        """
        rule_versions = self._rule_versions()
        kinds = lit([rule.kind for rule in self.rules])

        def to_sort_key(finding: Column) -> Column:
            rule_position = array_position(rule_versions, finding.rule_version).cast(
                "int"
            )
            return struct(
                finding.start.alias("start"),
                rule_position.alias("rule"),
                finding.end.alias("end"),
            )

        def to_span(finding: Column) -> Column:
            kind = element_at(kinds, finding.rule)
            return struct(
                kind.alias("kind"),
                finding.start.alias("start"),
                finding.end.alias("end"),
            )

        sorted_spans = sort_array(
            F.filter(
                transform("findings", to_sort_key), lambda finding: finding.rule > 0
            )
        )
        blob_spans = self._merged("findings").select(
            "blob_id", sorted_spans.alias("spans")
        )
        # Deduplicate, since concurrent runs may have recorded the same finding.
        distinct_spans = F.filter(
            "spans", lambda span, index: ~span.eqNullSafe(get("spans", index - 1))
        )
        blob_spans = blob_spans.select(
            "blob_id", transform(distinct_spans, to_span).alias("spans")
        )
        with_blob_id = versions.drop("blob_id", "spans").select("*", _blob_id())
        joined = salted_left_join(
            with_blob_id, blob_spans, "blob_id", xxhash64(*key_cols)
        )
        return joined.withColumn("spans", coalesce("spans", array()))

    def entries(self) -> DataFrame:
        """Read the ledger, which has one row per blob scan with the ``rule_versions`` used and their ``findings``."""
        if filesystem.exists(self.spark, self.folder):
            return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)
        return self.spark.range(0).select(
            inline(lit(None).cast(f"array<struct<{_LEDGER_SCHEMA}>>"))
        )

    def _rule_versions(self) -> Column:
        return lit([rule.version for rule in self.rules])

    def _merged(self, column: str) -> DataFrame:
        """Concatenate the non-empty ``column`` arrays per blob. A blob has at most one entry per rule set change."""
        entries = self.entries().filter(size(column) > 0)
        return entries.groupBy("blob_id").agg(
            flatten(collect_list(column)).alias(column)
        )

    def _findings(self, blobs: DataFrame) -> DataFrame:
        """Scan blobs and build their ledger entries. End offsets are the running sum of gap and match lengths."""
        match_lengths = concat(*map(_extract_match_lengths, self.rules))
        scanned = blobs.select(
            "blob_id", "rule_versions", match_lengths.alias("steps")
        ).dropDuplicates(["blob_id"])
        matches = scanned.selectExpr(
            "blob_id", "rule_versions", "posexplode_outer(steps) AS (number, step)"
        )
        matches = matches.select("blob_id", "rule_versions", "number", "step.*")
        match_window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
        running_window = match_window.rowsBetween(Window.unboundedPreceding, 0)
        with_offsets = matches.withColumn(
            "end", F.sum(col("gap") + col("length")).over(running_window).cast("int")
        )
        finding = when(
            col("accepted"),
            struct("rule_version", expr("end - length AS start"), "end"),
        )
        return with_offsets.groupBy("blob_id", "rule_versions").agg(
            collect_list(finding).alias("findings")
        )


def redacted(placeholder: str = "[SECRET]") -> Column:
    """Return ``text`` with each region covered by ``spans`` replaced by ``placeholder``, or unchanged if none."""
    # With starts and ends sorted independently, uncovered text lies exactly between end n and start n + 1.
    redaction_inputs = struct(
        split("text", "").alias("characters"),
        array_prepend(sort_array("spans.end"), 0).alias("ends"),
        array_append("spans.start", length("text")).alias("starts"),
    )

    def redact(inputs: Column) -> Column:
        def extract_gap(start: Column, index: Column) -> Column:
            previous_end = get(inputs.ends, index)
            keep_gap = (start > previous_end) | (index == 0) | (index == size("spans"))
            return when(
                keep_gap,
                array_join(
                    F.slice(inputs.characters, previous_end + 1, start - previous_end),
                    "",
                ),
            )

        return array_join(transform(inputs.starts, extract_gap), placeholder)

    return when(
        size("spans") > 0, transform(array(redaction_inputs), redact)[0]
    ).otherwise(col("text"))


def _blob_id() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("blob_id")


def _extract_match_lengths(rule: Rule) -> Column:
    """Return the preceding gap length, match length and ``accepted`` flag for each match, if the rule is pending."""
    pattern = lit(rule.pattern)
    matches = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def measure_match(match: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            length(match.gap).alias("gap"),
            length(match.whole).alias("length"),
            (length(match.value) >= rule.min_length).alias("accepted"),
        )

    match_lengths = transform(
        F.filter(matches, lambda match: match.whole.isNotNull()), measure_match
    )
    should_extract = array_contains("rule_versions", rule.version) & regexp_like(
        "text", pattern
    )
    return when(should_extract, match_lengths).otherwise(array())
