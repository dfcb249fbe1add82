"""Document quality filtering based on classifying each line as content or boilerplate.

A conditional random field (CRF) labels all lines of a document jointly, so a short line counts as content
within prose but as boilerplate within a menu. Filtering a corpus takes a single pass with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.llm.batches import to_list_array, sizes_to_offsets, slice_text_batches
from rxlake.llm.chain_crf import TRAINING_CHUNK_SIZE, ChainCrf, fit_chain_crf
from rxlake.llm.expressions import WORD_PATTERN, sql_literal
from rxlake.llm.lines import FEATURES, extract_line_features
from rxlake.llm.sampling import sample_labelled_documents
from rxlake.llm.sharing import limit_arrow_batch_size
from rxlake.operators.frames import summarize
from rxlake.storage.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.4
TEMPLATE_DOCUMENTS = 5

_BATCH_BYTES = 1024 * 1024
_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, content_share double, line_is_content array<boolean>"
)
_LINES_SQL = rf"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE {sql_literal(WORD_PATTERN)})"


def sample_training_lines(docs: DataFrame, max_lines: int) -> DataFrame:
    """Sample at most ``max_lines`` lines, keeping every document column except ``text``.

    Chunks of consecutive lines are taken round-robin across documents, starting at a per-document offset,
    so that a very long document cannot dominate the sample.

    Each row has ``line_no`` (its index among lines containing a word), ``line_hash``, ``size`` and ``features``.
    """

    @F.arrow_udf("array<array<double>>")
    def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_text_batches(batches, _BATCH_BYTES):
            lines = extract_line_features(texts)
            vectors = to_list_array(
                np.arange(len(lines.document) + 1) * len(FEATURES),
                lines.features.ravel(),
            )
            yield to_list_array(
                sizes_to_offsets(np.bincount(lines.document, minlength=len(texts))),
                vectors,
            )

    other_columns = [name for name in docs.columns if name != "text"]
    featurized = docs.withColumns(
        {
            "line": F.expr(_LINES_SQL),
            "features": features_udf.asNondeterministic()("text"),
        }
    )
    chunk_count = f"ceil(size(line) / {TRAINING_CHUNK_SIZE}) AS runs"
    lines = featurized.selectExpr(
        *other_columns,
        chunk_count,
        "posexplode(arrays_zip(line, features)) AS (line_no, entry)",
    )
    line_columns = (
        "xxhash64(entry.line) AS line_hash",
        "length(entry.line) AS size",
        "entry.features",
    )
    sampling_round = (
        f"pmod(line_no div {TRAINING_CHUNK_SIZE} + hash(doc_id), runs) AS turn"
    )
    line_features = lines.selectExpr(
        *other_columns, "line_no", *line_columns, sampling_round
    )
    ordered = line_features.orderBy(
        "turn", F.hash("doc_id"), "doc_id", "line_no", "line_hash"
    )
    return materialize(ordered.limit(max_lines).drop("turn"))


def fit_line_model(lines: DataFrame, spliced: bool = False) -> ChainCrf:
    """Fit the CRF on the output of ``sample_training_lines`` with an added ``is_content`` label.

    ``spliced`` concatenates the documents into one sequence. With document-level labels, the CRF would
    otherwise see no transitions between content and boilerplate and would learn that they never occur.

    With no content examples, return a model that labels every line as content, as training would reject everything.
    """
    sort_keys = [
        (name, "ascending") for name in ("doc_id", "line_no", "line_hash", "is_content")
    ]
    table = lines.toArrow().sort_by(sort_keys)
    is_content = table["is_content"].to_numpy().astype(float)
    if not is_content.any():
        return ChainCrf((0.0,) * len(FEATURES), 0.0)
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    is_sequence_start = (table["line_no"].to_numpy() == 0) & (not spliced)
    return fit_chain_crf(features, is_sequence_start, is_content)


def fit_weakly_supervised_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3_000,
    max_lines: int = 40_000,
) -> ChainCrf:
    """Fit the CRF from document-level ``quality`` labels, sampling up to ``max_documents`` and ``max_lines``.

    All lines of a low-quality document are labelled boilerplate. So are template lines, which appear in at
    least TEMPLATE_DOCUMENTS documents across the corpus, unless they make up most of the document, in which
    case it is just a duplicate. Null labels are ignored. With no high-quality documents, the model labels
    every line as content.
    """
    lines = sample_training_lines(
        sample_labelled_documents(docs, labels, max_documents), max_lines
    )
    corpus_hashes = docs.selectExpr(
        r"explode(array_distinct(transform(split(text, '\n'), line -> xxhash64(line))))"
    )
    matched_hashes = corpus_hashes.toDF("line_hash").join(
        F.broadcast(lines.select("line_hash")), "line_hash", "semi"
    )
    shared_flags = summarize(
        matched_hashes, ["line_hash"], is_shared=f"count(*) >= {TEMPLATE_DOCUMENTS}"
    )
    net_shared_chars = F.sum(F.expr("IF(is_shared, size, -size)")).over(
        Window.partitionBy("doc_id")
    )
    is_template = F.col("is_shared") & (net_shared_chars < 0)
    is_content = (F.col("label") == 1) & ~is_template
    labelled = lines.join(F.broadcast(shared_flags), "line_hash").withColumn(
        "is_content", is_content
    )
    return fit_line_model(labelled, spliced=True)


def _build_verdict_column(model: ChainCrf, min_content_share: float) -> Column:
    def evaluate_batch(texts: pa.Array) -> pa.StructArray:
        lines = extract_line_features(texts)
        is_content = model.viterbi(lines.features, lines.begins_document)

        def sum_per_doc(line_values: np.ndarray | None) -> np.ndarray:
            return np.bincount(lines.document, line_values, len(texts)).astype(np.int64)

        words = sum_per_doc(lines.words)
        chars = sum_per_doc(lines.word_chars)
        repeated = sum_per_doc(lines.repeated_words)
        base_failed = (words < MIN_WORDS) | (
            100 * repeated > MAX_REPEATED_PERCENT * words
        )
        content_share = sum_per_doc(lines.word_chars * is_content) / np.maximum(
            chars, 1
        )
        fields = {
            "n_words": words,
            "word_chars": chars,
            "n_symbols": sum_per_doc(lines.symbols),
            "n_dup_lines": sum_per_doc(lines.repeats_earlier),
            "n_repeat_words": repeated,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
            "content_share": content_share,
            "line_is_content": to_list_array(
                sizes_to_offsets(sum_per_doc(None)), is_content
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    @F.arrow_udf(_VERDICT_SCHEMA)
    def verdict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(evaluate_batch, slice_text_batches(batches, _BATCH_BYTES))

    return verdict_udf.asNondeterministic()("text")


def with_quality_verdict(
    docs: DataFrame, model: ChainCrf, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Add a ``verdict`` struct with counts, per-line labels and a ``kept`` flag for the full ``text``.

    ``base_failed`` is true if the text has fewer than MIN_WORDS words (including null or empty text), or
    if more than MAX_REPEATED_PERCENT of its words are in repeated 5-grams. Any other text is kept if
    content lines account for at least ``min_content_share`` of its word characters.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("verdict", _build_verdict_column(model, min_content_share))


def filter_by_quality(
    docs: DataFrame, model: ChainCrf, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Return the rows that ``with_quality_verdict`` flags as ``kept``, unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(_build_verdict_column(model, min_content_share)["kept"])
