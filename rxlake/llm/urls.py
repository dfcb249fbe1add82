"""URL filtering with host and path rules, falling back to boosted trees on lexical features."""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.functions.text import ascii_lower
from rxlake.llm.boosting import BoostedTrees, fit_trees, logistic
from rxlake.llm.expressions import count_characters, let, sql_literal, share
from rxlake.llm.sampling import take_bounded_sample
from rxlake.operators.frames import summarize
from rxlake.operators.joins import lookup
from rxlake.storage.scratch import materialize

BLOCK_THRESHOLD = 0.8

# Pseudo-count of URLs used to smooth each suffix's block rate towards the overall rate.
SUFFIX_PRIOR_URLS = 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CHARACTER_RUN = r"(?s)(.)\1*+"
_QUERY = "regexp_extract(url, '^[^?#]*[?]([^#]*)', 1)"
SUFFIXES = {
    "host_suffix": "substring_index(substring_index(host, '.', -1), ':', 1)",
    "file_suffix": "lower(regexp_extract(right(path, 9), '[.]([A-Za-z0-9]+)$', 1))",
}


def _entropy(text: str) -> str:
    """Build a SQL expression for Shannon entropy in bits per character, counting characters as runs in the sorted text."""
    runs = f"regexp_extract_all(array_join(sort_array(split({text}, '')), ''), {sql_literal(_CHARACTER_RUN)}, 0)"
    frequencies = let(
        {"characters": f"length({text})"},
        f"transform({runs}, run -> length(run) / characters)",
    )
    return f"aggregate({frequencies}, 0D, (bits, p) -> bits - p * log2(p))"


LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "query_length": f"length({_QUERY})",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "parameters": f"regexp_count({_QUERY}, '[^&;]+')",
    "digit_ratio": share(count_characters("url", "0-9"), "length(url)"),
    "host_digit_ratio": share(count_characters("host", "0-9"), "length(host)"),
    "host_hyphens": count_characters("host", r"\-"),
    "escapes": count_characters("url", "%@"),
    "url_entropy": _entropy("url"),
    "host_entropy": _entropy("host"),
    "path_entropy": _entropy("path"),
    "is_https": "int(url ILIKE 'https://%')",
}
FEATURES = [
    *LEXICAL_FEATURES,
    *(f"{suffix}_{stat}" for suffix in SUFFIXES for stat in ("urls", "blocked")),
]

RuleIndex = dict[int, DataFrame]


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus a materialized table of labelled URL counts and block rates for each suffix type."""

    trees: BoostedTrees
    suffix_statistics: dict[str, DataFrame]
    blocked_share: float


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame of host, path and verdict from pairs such as ("block", "example.org/ads/")."""
    parts = [(verdict, *rule.partition("/")) for verdict, rule in rules]
    rows = [
        {"host": host, "path": slash + path, "verdict": verdict}
        for verdict, host, slash, path in parts
    ]
    schema = pa.schema({"host": "string", "path": "string", "verdict": "string"})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _parse_urls(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return df.select(
        *extra_columns,
        url.alias("url"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
    )


def index_rules(rules: DataFrame) -> RuleIndex:
    """Materialize (host, path, verdict) rules as lookup tables, dropping rules with a null field.

    There is one table per host depth (number of labels). Spark broadcasts the small ones, so a typical
    rule list avoids shuffling the URLs, while a list with millions of rules still works.
    """
    rules = rules.select(
        ascii_lower(F.col("host")).alias("domain"), "path", "verdict"
    ).dropna()
    priority_struct = "struct(length(domain || path) AS size, length(domain) AS depth, verdict, path, domain || path AS rule)"
    by_domain = summarize(rules, ["domain"], rules=f"collect_set({priority_struct})")
    label_count = F.size(F.split("domain", "[.]"))
    depths = sorted(
        depth for (depth,) in rules.select(label_count).distinct().collect()
    )
    return {
        depth: materialize(by_domain.filter(label_count == depth)) for depth in depths
    }


def _with_matching_rule(urls: DataFrame, index: RuleIndex) -> DataFrame:
    null_rule = "CAST(NULL AS struct<size: int, depth: int, verdict: string, path: string, rule: string>)"
    urls = urls.withColumn("best", F.expr(null_rule))
    for depth, rules in index.items():
        urls = lookup(
            urls.withColumn("domain", F.substring_index("host", ".", -depth)),
            rules,
            ["domain"],
        )
        best_match = F.expr(
            "greatest(best, array_max(filter(rules, rule -> startswith(path, rule.path))))"
        )
        urls = urls.withColumn("best", best_match).drop("rules")
    return urls.select("*", "best.rule", "best.verdict")


def label_by_rules(pages: DataFrame, index: RuleIndex) -> DataFrame:
    """Return training examples (url, ``blocked``) for the pages that match a rule."""
    return (
        _with_matching_rule(_parse_urls(pages), index)
        .filter("rule IS NOT NULL")
        .selectExpr("url", "verdict = 'block' AS blocked")
    )


def _with_url_features(
    urls: DataFrame, suffix_statistics: dict[str, DataFrame], blocked_share: float
) -> DataFrame:
    for suffix, statistics in suffix_statistics.items():
        urls = lookup(
            urls.withColumn(suffix, F.expr(SUFFIXES[suffix])), statistics, [suffix]
        )
        urls = urls.fillna({f"{suffix}_urls": 0, f"{suffix}_blocked": blocked_share})
    return urls.withColumns(
        {name: F.expr(sql) for name, sql in LEXICAL_FEATURES.items()}
    )


def fit_url_model(
    examples: DataFrame, max_urls: int = 20_000, trees: int = 12
) -> UrlModel:
    """Train on (url, ``blocked``) examples, ignoring null labels. With no labelled examples, every score is 0.5.

    Suffix statistics use all examples. The trees are fitted on a sample of at most ``max_urls``.
    """
    labelled = materialize(
        _parse_urls(
            examples.filter("blocked IS NOT NULL"),
            F.col("blocked").cast("int").alias("label"),
        )
    )
    blocked_share = labelled.selectExpr("coalesce(avg(label), 0.5D)").first()[0]
    smoothed_rate = f"(sum(label) + {SUFFIX_PRIOR_URLS * blocked_share!r}D) / (count(*) + {SUFFIX_PRIOR_URLS})"
    statistics = {}
    for suffix, sql in SUFFIXES.items():
        aggregations = {
            f"{suffix}_urls": "count(*)",
            f"{suffix}_blocked": smoothed_rate,
        }
        statistics[suffix] = materialize(
            summarize(labelled, [F.expr(sql).alias(suffix)], **aggregations)
        )
    sample = _with_url_features(
        take_bounded_sample(labelled, max_urls), statistics, blocked_share
    ).select("label", *FEATURES)
    return UrlModel(
        fit_trees(materialize(sample), FEATURES, trees, depth=4, min_leaf=10),
        statistics,
        blocked_share,
    )


def with_url_verdict(
    pages: DataFrame,
    index: RuleIndex,
    model: UrlModel,
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Add host, path, rule, verdict and block_score for each ``url``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule matches its host and all subdomains by path prefix. The longest match wins; ties go to the
    longer host, then to block over allow. If no rule matches, ``rule`` is null and the verdict is
    block for scores of at least ``block_threshold``, otherwise allow.
    """
    urls = _with_matching_rule(_parse_urls(pages, F.struct("*").alias("page")), index)
    with_features = _with_url_features(
        urls, model.suffix_statistics, model.blocked_share
    )
    scored = with_features.withColumn(
        "block_score", F.expr(logistic(model.trees.log_odds()))
    )
    model_verdict = F.when(F.col("block_score") >= block_threshold, "block").otherwise(
        "allow"
    )
    classified = scored.withColumn("verdict", F.coalesce("verdict", model_verdict))
    output_columns = ["host", "path", "rule", "verdict", "block_score"]
    return classified.select(
        *(
            F.col("page")[name].alias(name)
            for name in pages.drop(*output_columns).columns
        ),
        *output_columns,
    )
