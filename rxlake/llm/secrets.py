"""Incremental secret scanning over a corpus's version history, without rescanning identical content.

Each file version maps to a blob, content-addressed by the SHA-256 of its text. A ledger records which
rule versions have been applied to each blob, along with their findings. A run scans only the (blob, rule
version) pairs missing from the ledger, then joins the findings back to the input rows on blob ID.
Only built-in Spark functions are used. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.expressions import sql_literal, struct
from rxlake.llm.spans import Pattern, find_matches, redact_spans
from rxlake.operators.frames import summarize
from rxlake.operators.joins import lookup
from rxlake.storage.lake import Lake
from rxlake.storage.scratch import materialize

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""

BASIC_RULES = (
    Pattern(
        "assign",
        _ASSIGNMENT,
        f"length(regexp_extract(value, {sql_literal(_ASSIGNMENT)}, 2)) >= 12",
        hint="[:=]",
    ),
    Pattern("access", r"AKIA[A-Z0-9]{14,}"),
    Pattern("hex", r"[0-9a-f]{16,}"),
)

# A PEM key matches through its END marker, including any headers or escaped line breaks. A truncated key matches
# only through its last base64 run, so the text after it is preserved.
_PEM_MARKER = "[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_PEM_BODY = f"(?:[^-]++|-(?!----))*+-----END {_PEM_MARKER}"
_TRUNCATED_PEM_BODY = r"(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{16,}+)++"
_NAMED_KEY = r"""(?i)(?:secret|access|private|account|signing)[_-]?key["']?\x20*+[:=]\x20*+["']?[\w+/.=-]{16,}+"""

# Publicly documented key and token formats.
RULES = (
    *BASIC_RULES,
    Pattern(
        "private_key",
        f"-----BEGIN {_PEM_MARKER}(?:{_COMPLETE_PEM_BODY}|{_TRUNCATED_PEM_BODY})",
    ),
    Pattern("named_key", _NAMED_KEY, "value RLIKE '[0-9]'", hint="[:=]"),
    Pattern(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+",
        hint=r"\.eyJ",
    ),
    Pattern(
        "github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,})", hint="_"
    ),
    Pattern("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Pattern("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}+=*", "value RLIKE '[0-9]'"),
    Pattern("url_login", r"(?<=://)[^\s/:@]{1,256}+:[^\s/@]{3,256}+(?=@)", hint="://"),
)

_LEDGER_SCHEMA = """
    blob_id binary, rule_versions array<string>, findings array<struct<rule_version: string, start: int, end: int>>"""
_BLOB_ID = "unhex(sha2(coalesce(text, ''), 256)) AS blob_id"


def rule_version(rule: Pattern) -> str:
    """Return a version ID that changes whenever the rule's matching logic changes."""
    return f"{rule.kind}@{hashlib.sha256(repr((rule.regex, rule.check, rule.hint)).encode()).hexdigest()[:12]}"


@dataclass(frozen=True)
class BlobLedger:
    """An append-only lake table of scan results. Each row stores a blob's findings together with the rule
    versions applied, so an interrupted run leaves only complete records and is safe to retry.
    """

    lake: Lake
    rules: Sequence[Pattern] = RULES
    folder: str = "secret_ledger"

    def entries(self) -> DataFrame:
        """Read all recorded scan results."""
        return self.lake.read(self.folder, _LEDGER_SCHEMA)

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return blob_id, text and the pending ``rule_versions`` for each blob that still needs scanning.

        Pending work is computed from hashes alone. When there is little of it, as in most runs, Spark
        applies the semi-join during the read, so previously scanned text is not shuffled.
        """
        hashed_docs = docs.selectExpr(_BLOB_ID, "coalesce(text, '') AS text")
        scanned = summarize(
            self.entries(), ["blob_id"], seen="flatten(collect_set(rule_versions))"
        )
        missing = (
            f"array_except({self._versions}, coalesce(seen, array())) AS rule_versions"
        )
        scan_status = (
            hashed_docs.select("blob_id")
            .distinct()
            .join(scanned, "blob_id", "left")
            .selectExpr("blob_id", missing)
        )
        pending = materialize(scan_status.filter("size(rule_versions) > 0"))
        blobs = summarize(hashed_docs, ["blob_id"], text="any_value(text)")
        return blobs.join(pending, "blob_id", "semi").join(pending, "blob_id")

    def scan(self, docs: DataFrame) -> None:
        """Apply pending rules to ``text`` and append the results to the ledger. Null is treated as an empty string."""
        rule_exprs = []
        for rule in self.rules:
            version = sql_literal(rule_version(rule))
            finding = struct(
                {"rule_version": version, "start": "s.start", "end": "s.end"}
            )
            should_scan = (
                f"array_contains(rule_versions, {version}) AND {rule.may_match('text')}"
            )
            rule_exprs.append(
                f"IF({should_scan}, transform({find_matches('text', rule, 0)}, s -> {finding}), array())"
            )
        findings = f"concat({', '.join(rule_exprs)}) AS findings"
        scanned = self.unseen(docs).selectExpr("blob_id", "rule_versions", findings)
        scanned.write.mode("append").parquet(self.lake.path(self.folder))

    def findings(self) -> DataFrame:
        """Return blob_id and sorted ``spans`` for each blob with findings from the current rule versions."""
        kinds = f"array({', '.join(sql_literal(rule.kind) for rule in self.rules)})"
        ranked = (
            self.entries()
            .selectExpr("blob_id", "inline(findings)")
            .withColumn(
                "rank",
                F.expr(f"int(array_position({self._versions}, rule_version)) - 1"),
            )
            .filter("rank >= 0")
        )
        span = f"struct(start, rank, end, {kinds}[rank] AS kind)"
        return summarize(ranked, ["blob_id"], spans=f"sort_array(collect_set({span}))")

    @property
    def _versions(self) -> str:
        return f"array({', '.join(sql_literal(rule_version(rule)) for rule in self.rules)})"


def _with_scan_result(
    docs: DataFrame, ledger: BlobLedger, output_column: str, result_sql: str
) -> DataFrame:
    """Scan and add a column computed from text and spans. Input columns get positional aliases to avoid collisions."""
    ledger.scan(docs)
    alias_to_column = {f"column_{i}": column for i, column in enumerate(docs.columns)}
    text_alias = next(
        alias for alias, column in alias_to_column.items() if column.lower() == "text"
    )
    hashed_docs = (
        docs.toDF(*alias_to_column)
        .selectExpr("*", f"{text_alias} AS text")
        .selectExpr("*", _BLOB_ID)
    )
    joined = lookup(hashed_docs, ledger.findings(), ["blob_id"]).withColumn(
        "spans", F.expr("coalesce(spans, array())")
    )
    columns = {
        column.lower(): F.col(alias).alias(column)
        for alias, column in alias_to_column.items()
    }
    return joined.select(
        *{**columns, output_column: F.expr(result_sql).alias(output_column)}.values()
    )


def with_secret_spans(docs: DataFrame, ledger: BlobLedger) -> DataFrame:
    """Update the ledger and add ``spans``, the sorted secret spans in the full ``text`` (none if it is null or empty).

    The input may contain any versions of any files, including duplicates; results depend only on the text.
    """
    return _with_scan_result(docs, ledger, "spans", "spans")


def redact_secrets(docs: DataFrame, ledger: BlobLedger) -> DataFrame:
    """Update the ledger and replace secrets in ``text`` with placeholders such as ``[ACCESS]``. Null text stays null."""
    return _with_scan_result(docs, ledger, "text", redact_spans("text", "spans"))
