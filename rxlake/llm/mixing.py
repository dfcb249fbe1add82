"""Mix sources to target weights by sampling whole documents zero or more times.

All documents in a source have the same expected number of copies, e.g. 1.4. Each gets the integer part,
and the fractional parts are resolved by pivotal sampling (Deville and Tillé, 1998; Srinivasan, 2001).
Each step randomly reallocates the expected word count between two documents so that one is included or
excluded, then pairs the other with the next document. Every step preserves the source total and each
document's expectation. Each group leaves one document unresolved, and these are combined in a tree
reduction, so even a source that holds most of the corpus is distributed across all tasks.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.expressions import words
from rxlake.operators.frames import summarize, union_all
from rxlake.operators.joins import lookup
from rxlake.operators.skew import with_row_number
from rxlake.storage.scratch import materialize

FAN_IN = 256

WeightFunction = Callable[[DataFrame], DataFrame]


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles through ``pattern``, with sources in code point order and nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(
            sources.withColumn("all", F.lit(0)),
            ["all"],
            [F.asc_nulls_last("source")],
            "place",
        )
        weight = F.lit([float(value) for value in pattern])[
            ((F.col("place") - 1) % len(pattern)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("all", "place")

    return add_weights


def listed_weights(weights_df: DataFrame) -> WeightFunction:
    """Return a weight function backed by a (source, weight) lookup table. Unlisted sources are excluded."""
    totals_df = summarize(weights_df, ["source"], weight="double(sum(weight))")
    return lambda sources: lookup(sources, totals_df, ["source"], match_nulls=True)


def compute_source_targets(
    sources: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` column that allocates ``fraction`` of the total ``source_size`` in proportion to ``weight``.

    Targets are capped at ``max_copies`` times the source size. The excess is redistributed among uncapped
    sources until none exceeds its cap, and any remainder is dropped. Null or negative weights count as 0.
    """
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    total_size, uncapped_weight = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "sum(weight)"
    ).first()
    cap = f"double({max_copies} * source_size)"
    target = "0D"
    remaining_size = fraction * total_size
    prev_num_capped = 0
    while uncapped_weight:
        allocation = f"{float(remaining_size)!r}D * weight / {uncapped_weight!r}D"
        target = f"least({cap}, {allocation})"
        is_capped = f"{allocation} > {cap}"
        num_capped, capped_size, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(IF({is_capped}, {cap}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if num_capped <= prev_num_capped:
            break
        remaining_size = fraction * total_size - capped_size
        prev_num_capped = num_capped
    return sources.withColumn("target", F.expr(target))


def pivotal_sample(
    sizes: Sequence[int], inclusion_probs: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but one inclusion probability to 0 or 1, preserving the size-weighted sum and each expectation."""
    probs, pivot = list(inclusion_probs), 0
    for i in range(1, len(sizes)):
        pivot_mass = sizes[pivot] * probs[pivot]
        total = pivot_mass + sizes[i] * probs[i]
        lower = max(0.0, total - sizes[i])
        upper = min(sizes[pivot], total)
        receiver, donor = (
            (pivot, i)
            if lower + draws[i] * (upper - lower) < pivot_mass
            else (i, pivot)
        )
        if total >= sizes[receiver]:
            probs[receiver], probs[donor], pivot = (
                1.0,
                min(1.0, (total - sizes[receiver]) / sizes[donor]),
                donor,
            )
        else:
            probs[receiver], probs[donor], pivot = (
                total / sizes[receiver],
                0.0,
                receiver,
            )
    return probs


def _sample_node(node: pa.Table) -> pa.Table:
    node = node.sort_by([("turn", "ascending"), ("doc_id", "ascending")])
    probs = pivotal_sample(
        node["size"].to_pylist(), node["chance"].to_pylist(), node["draw"].to_pylist()
    )
    if node["nodes"][0].as_py() == 1:
        probs = [float(prob >= 0.5) for prob in probs]
    return node.set_column(
        node.schema.get_field_index("chance"), "chance", [probs]
    ).drop_columns(["turn", "draw"])


def _apply_dependent_rounding(
    units: DataFrame, max_source_docs: int, seed: int
) -> DataFrame:
    """Round ``chance`` to 0 or 1 with one reduction tree per source. ``nodes`` is the current level's node count."""
    is_fractional = "chance > 0 AND chance < 1"
    resolved_dfs = [units.filter(f"NOT ({is_fractional})")]
    for level in range(
        max(1, math.ceil(math.log2(max_source_docs or 1) / math.log2(FAN_IN)))
    ):
        pending_df = units.filter(is_fractional).selectExpr(
            "*",
            f"xxhash64({seed}, {level}, 'turn', doc_id) AS turn",
            f"shiftrightunsigned(xxhash64({seed}, {level}, 'draw', doc_id), 11) / {2**53}D AS draw",
        )
        level_df = materialize(
            pending_df.groupBy("source", "node").applyInArrow(
                _sample_node, units.schema
            )
        )
        resolved_dfs.append(level_df.filter(f"NOT ({is_fractional})"))
        units = level_df.withColumns(
            {
                "node": F.expr(f"node div {FAN_IN}"),
                "nodes": F.expr(f"ceil(nodes / {FAN_IN})"),
            }
        )
    return union_all(resolved_dfs)


def plan_mix(
    docs_df: DataFrame,
    weight_fn: WeightFunction,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan the number of copies per document. Returns doc_id, size, source_size, target, taken, source and copies.

    Sizes are word counts of the full ``text``. ``weight_fn`` adds a ``weight`` column to a DataFrame of sources.
    Each source's last unresolved document is rounded to the nearest integer, so the words ``taken`` from a source
    differ from its ``target`` by at most half its longest document. The result depends only on the rows and seed.

    Null is treated as a separate source. Null or empty text has size 0 and is never sampled. Rows with
    the same doc_id and source are treated as one document, and their sizes are summed.
    """
    sizes_df = docs_df.selectExpr("doc_id", "source", f"size({words('text')}) AS size")
    units = materialize(summarize(sizes_df, ["doc_id", "source"], size="sum(size)"))
    totals_df = materialize(
        summarize(units, ["source"], source_size="sum(size)", documents="count(*)")
    )
    targets_df = compute_source_targets(weight_fn(totals_df), fraction, max_copies)
    expected_copies = "IF(size = 0, 0D, target / source_size)"
    leaves_df = lookup(units, targets_df, ["source"], match_nulls=True).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        f"floor({expected_copies}) AS sure",
        f"{expected_copies} - floor({expected_copies}) AS chance",
        f"ceil(documents / {FAN_IN}) AS nodes",
        f"pmod(xxhash64({seed}, doc_id), ceil(documents / {FAN_IN})) AS node",
    )
    rounded_df = _apply_dependent_rounding(
        leaves_df, totals_df.agg(F.max("documents")).first()[0], seed
    )
    copies = "int(sure + chance)"
    return rounded_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"size * {copies} AS taken",
        "source",
        f"{copies} AS copies",
    )


def apply_mix(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return each document row, unchanged, as many times as the plan's ``copies`` column specifies."""
    nested_df = docs_df.select("doc_id", "source", F.struct("*").alias("document"))
    copies_df = plan_df.filter("copies > 0").select("doc_id", "source", "copies")
    sampled_df = lookup(
        nested_df, copies_df, ["doc_id", "source"], "inner", match_nulls=True
    )
    return sampled_df.select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document.*")
