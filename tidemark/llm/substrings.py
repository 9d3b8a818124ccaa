"""Remove duplicate passages from within documents.

A paragraph is a line with at least one word. MinHash banding generates candidate paragraphs, exact
Jaccard similarity verifies them, and paragraphs in the same connected component are considered
matches. A paragraph shorter than a shingle only matches exact duplicates. A paragraph of at least
``min_words`` words is removed if it matches an earlier one. Shorter paragraphs are removed when a
consecutive sequence of them matches an earlier sequence pairwise and totals at least ``min_words``
words, counting both by their own lengths and by the lengths of their first occurrences.

Paragraph matching misses passages that are embedded in a line or wrapped differently. An exact pass
therefore also removes every sliding window of ``min_words`` words that occurs earlier in any
document, unless it overlaps its own first occurrence. A window's anchor is its minimum n-gram hash
(its minimizer), and a run is a sequence of consecutive windows with the same anchor. A duplicate
run is removed entirely. Individual windows are compared only across the first occurrences of
distinct runs that share an anchor, which lie at the boundaries of shared passages, and within runs
long enough to contain a repeat. Identical windows always share an anchor, so none are missed.

Words are split on whitespace, ASCII-lowercased and compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.minhash import MinHash, find_bucket_collisions, build_similarity_edges
from tidemark.llm.support.components import (
    connected_components,
    find_component_representatives,
)
from tidemark.llm.support.tables import (
    ROW_KEY_COLUMNS,
    unnest_row,
    nest_row,
    salted_lookup_join,
    row_key,
    write_intermediate,
)
from tidemark.llm.support.words import (
    Words,
    splitmix64_mix,
    concat_ranges,
    sizes_to_offsets,
    reduce_sliding_windows,
)
from tidemark.llm.support.workers import to_list_array, map_arrays, map_texts
from tidemark.sources.scratch import temporary_steps

MIN_WORDS = 50

_HASHES_TYPE = pa.list_(pa.int64())
_PARAGRAPH_TYPE = pa.struct(
    {"node": pa.int64(), "at": pa.int32(), "size": pa.int32(), "bands": _HASHES_TYPE}
)
_RUN_TYPE = pa.struct(
    {"anchor": pa.int64(), "run": pa.int64(), "at": pa.int32(), "size": pa.int32()}
)
_SKETCH_TYPE = pa.struct(
    {"paragraphs": pa.list_(_PARAGRAPH_TYPE), "runs": pa.list_(_RUN_TYPE)}
)
_SHINGLE_SET_TYPE = pa.struct({"node": pa.int64(), "shingles": _HASHES_TYPE})
_WINDOW_TYPE = pa.struct({"window": pa.int64(), "at": pa.int32()})
_MATCH_FEATURES_TYPE = pa.struct(
    {"shingle_sets": pa.list_(_SHINGLE_SET_TYPE), "windows": pa.list_(_WINDOW_TYPE)}
)
_PASSAGES_TYPE = pa.list_(
    pa.struct({"passage": pa.int64(), "at": pa.int32(), "size": pa.int32()})
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_EDIT_TYPE = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "spans": _SPANS_TYPE}
)


def remove_repeated_passages(
    docs: DataFrame, method: MinHash = MinHash(), min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_removed_words`` and ``removed_spans``.

    Each span gives the ``start`` and ``end`` of a removed range, in code points of the original
    text. The first occurrence of a passage is kept, ordered by ``doc_id`` (nulls last), text hash
    and position. Texts are never truncated; null, empty and unaffected texts are returned unchanged.
    Duplicates within a text, or across different texts with the same id, are removed like any other.
    Every row is returned, and duplicate rows are edited identically. Empty input gives empty output.
    """
    edits_df = _compute_edits(docs, method, min_words)
    return unnest_row(
        edits_df,
        text=F.coalesce("edit.text", "row.text"),
        n_removed_words=F.col("edit.n_words"),
        removed_spans=F.col("edit.spans"),
    )


def deduplicate_passages(
    docs: DataFrame, method: MinHash = MinHash(), min_words: int = MIN_WORDS
) -> DataFrame:
    """Like :func:`remove_repeated_passages`, but return only the columns of ``docs``.

    Rows that lose all their words are dropped. ``n_chars``, if present, is updated for edited texts.
    """
    text = F.col("edit.text")
    updated_columns = {"text": F.coalesce(text, "row.text")}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = F.coalesce(length, "row.n_chars")
    return unnest_row(
        _compute_edits(docs, method, min_words).filter(~text.eqNullSafe("")),
        **updated_columns,
    )


def _compute_edits(docs: DataFrame, method: MinHash, min_words: int) -> DataFrame:
    """Return each ``row`` with its ``edit``. Only affected texts are sent to Python again."""
    if min_words < method.shingle_words:
        raise ValueError("min_words must be at least the words of a shingle")
    docs_with_cuts = nest_row(docs, *row_key()).join(
        _find_repeats(docs, method, min_words), ROW_KEY_COLUMNS, "left"
    )
    text = F.when(F.col("cuts").isNotNull(), F.col("row.text"))
    edit = map_texts(
        partial(_apply_cuts, min_words=min_words), _EDIT_TYPE, text, F.col("cuts")
    )
    return docs_with_cuts.select("row", edit.alias("edit"))


def _find_repeats(docs: DataFrame, method: MinHash, min_words: int) -> DataFrame:
    """Return ``cuts``, the word ranges to remove, for each affected document.

    Each range covers ``size`` words starting at offset ``at``. Ranges may overlap.
    """
    texts = docs.select(*row_key(), "text")
    sketch = map_texts(
        partial(_compute_sketches, method=method, min_words=min_words),
        _SKETCH_TYPE,
        F.col("text"),
    )
    with temporary_steps(docs.sparkSession):
        sketches = write_intermediate(
            texts.select(*ROW_KEY_COLUMNS, sketch.alias("found")).select(
                *ROW_KEY_COLUMNS, "found.*"
            )
        )
        occurrences = sketches.select(*ROW_KEY_COLUMNS, F.inline("paragraphs"))
        # Deduplicate exact copies first so that only distinct paragraphs enter the LSH buckets.
        paragraphs = write_intermediate(
            occurrences.groupBy("node").agg(
                F.min(F.struct(*ROW_KEY_COLUMNS, "at", "size")).alias("first"),
                F.count("*").alias("copies"),
                F.first("size").alias("size"),
                F.first("bands").alias("bands"),
            )
        )
        collisions = find_bucket_collisions(paragraphs)
        runs = _find_shared_runs(sketches, min_words)
        candidates = _find_candidate_documents(
            paragraphs.join(collisions, "node", "left_semi"), runs
        )
        features = write_intermediate(
            _extract_match_features(texts, candidates, method, min_words)
        )

        edges = build_similarity_edges(
            collisions, features.select(F.inline("shingle_sets")), method
        )
        representatives = find_component_representatives(
            paragraphs, connected_components(edges)
        )
        occurrences_with_first = salted_lookup_join(
            occurrences.drop("bands"), representatives, "node"
        )
        span_columns = [*ROW_KEY_COLUMNS, "at", "size"]
        duplicates = write_intermediate(
            occurrences_with_first.filter(
                F.struct(*span_columns) != F.col("first")
            ).drop("node")
        )
        passages = _repeats(
            write_intermediate(_build_passages(duplicates, min_words)),
            "passage",
            F.col("first.size"),
        )
        windows = _repeats(
            features.select(*ROW_KEY_COLUMNS, F.inline("windows")),
            "window",
            F.lit(min_words),
        )
        cuts = (
            duplicates.filter(F.col("size") >= min_words)
            .select(span_columns)
            .union(passages.select(span_columns))
            .union(runs.filter("repeats").select(span_columns))
            .union(windows.withColumn("size", F.lit(min_words)).select(span_columns))
        )
        cuts_by_document = cuts.groupBy(*ROW_KEY_COLUMNS).agg(
            F.collect_set(F.struct("at", "size")).alias("cuts")
        )
        return write_intermediate(cuts_by_document, keep=True)


def _find_shared_runs(sketches: DataFrame, min_words: int) -> DataFrame:
    """Return runs whose anchor occurs more than once, flagging later duplicates in ``repeats``.

    A run is ``varied`` if its anchor has other distinct runs, or if it is long enough to contain
    the same window twice.
    """
    runs = sketches.select(*ROW_KEY_COLUMNS, F.inline("runs"))
    has_long_run = F.max(F.col("size") >= 2 * min_words)
    anchors = runs.groupBy("anchor").agg(
        (has_long_run | (F.count("*") > 1)).alias("shared"),
        (has_long_run | (F.min("run") < F.max("run"))).alias("varied"),
    )
    shared_runs = write_intermediate(
        salted_lookup_join(runs, anchors.filter("shared"), "anchor").drop(
            "anchor", "shared"
        )
    )
    first_occurrences = shared_runs.groupBy("run").agg(
        F.min(F.struct(*ROW_KEY_COLUMNS, "at")).alias("first")
    )
    runs_with_first = salted_lookup_join(shared_runs, first_occurrences, "run")
    return write_intermediate(
        runs_with_first.withColumn(
            "repeats", _is_after_first_occurrence(F.lit(min_words))
        ).drop("first")
    )


def _find_candidate_documents(
    candidate_paragraphs: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the documents to re-read, with the ``paragraphs`` and ``runs`` to verify in each."""
    paragraph = F.struct("node", "first.at", "size").alias("paragraphs")
    candidate_runs = runs.filter(F.col("varied") & ~F.col("repeats"))
    return write_intermediate(
        _collect_by_document(
            candidate_paragraphs.select("first.id", "first.digest", paragraph),
            candidate_runs.select(
                *ROW_KEY_COLUMNS, F.struct("at", "size").alias("runs")
            ),
        )
    )


def _extract_match_features(
    texts: DataFrame, candidates: DataFrame, method: MinHash, min_words: int
) -> DataFrame:
    compute_features = partial(
        _compute_match_features, method=method, min_words=min_words
    )
    features = map_texts(
        compute_features,
        _MATCH_FEATURES_TYPE,
        F.col("text"),
        F.col("paragraphs"),
        F.col("runs"),
    )
    features_df = (
        texts.dropDuplicates(ROW_KEY_COLUMNS)
        .join(candidates, ROW_KEY_COLUMNS)
        .select(*ROW_KEY_COLUMNS, features.alias("found"))
    )
    return features_df.select(*ROW_KEY_COLUMNS, "found.*")


def _build_passages(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Return minimal sequences of matched paragraphs reaching ``min_words``, hashed as ``passage``.

    ``duplicates`` contains the paragraphs that are not the ``first`` of their component.
    """
    matched = duplicates.unionByName(duplicates.select("first.*", "first").distinct())
    component = F.xxhash64("first").alias("component")
    weight = F.col("first.size").alias("weight")
    paragraph = F.struct("at", "size", component, weight)
    documents = matched.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(paragraph)).alias("lines"),
        F.sum("first.size").alias("n_words"),
    )
    passages = map_arrays(
        partial(_merge_adjacent_paragraphs, min_words=min_words),
        _PASSAGES_TYPE,
        "lines",
    )
    passages_df = documents.filter(F.col("n_words") >= min_words).select(
        *ROW_KEY_COLUMNS, passages.alias("found")
    )
    return passages_df.select(*ROW_KEY_COLUMNS, F.inline("found"))


def _merge_adjacent_paragraphs(documents: pa.Array, min_words: int) -> pa.ListArray:
    """Build the shortest passages reaching ``min_words`` that start or end at each paragraph.

    Together they cover every longer sequence of adjacent paragraphs. Each paragraph is weighted by
    the word count of its component's first occurrence, so matching sequences are split identically.
    """
    word_offsets, sizes, components, weights = (
        field.to_numpy() for field in documents.flatten().flatten()
    )
    doc_offsets = sizes_to_offsets(documents.value_lengths().to_numpy())
    is_sequence_start = np.ones(len(word_offsets), bool)
    is_sequence_start[1:] = word_offsets[1:] != (word_offsets + sizes)[:-1]
    is_sequence_start[doc_offsets[:-1]] = True
    sequence_ids = np.cumsum(is_sequence_start)
    cumulative_weights = sizes_to_offsets(weights)
    indices = np.arange(len(word_offsets))
    forward = (
        indices,
        np.searchsorted(cumulative_weights, cumulative_weights[:-1] + min_words) - 1,
    )
    backward = (
        np.searchsorted(cumulative_weights, cumulative_weights[1:] - min_words, "right")
        - 1,
        indices,
    )
    endpoints = np.concatenate([forward, backward], axis=1)
    endpoints = endpoints[:, (endpoints[0] >= 0) & (endpoints[1] < len(word_offsets))]
    first, last = np.unique(
        endpoints[:, sequence_ids[endpoints[0]] == sequence_ids[endpoints[1]]], axis=1
    )
    hashes = (
        xxh64_intdigest(components[i : j + 1].tobytes()) for i, j in zip(first, last)
    )
    passage_arrays = [
        np.fromiter(hashes, np.uint64).view(np.int64),
        word_offsets[first],
        word_offsets[last] + sizes[last] - word_offsets[first],
    ]
    passages = pa.StructArray.from_arrays(
        passage_arrays, fields=_PASSAGES_TYPE.value_type
    )
    return to_list_array(passages, np.searchsorted(first, doc_offsets))


def _repeats(occurrences: DataFrame, key: str, size: Column) -> DataFrame:
    """Return ``occurrences`` that start after the ``size`` words of their ``key``'s first one."""
    position = F.struct(*occurrences.drop(key).columns)
    first_occurrences = occurrences.groupBy(key).agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    duplicate_keys = first_occurrences.filter(F.col("copies") > 1).drop("copies")
    return salted_lookup_join(occurrences, duplicate_keys, key).filter(
        _is_after_first_occurrence(size)
    )


def _is_after_first_occurrence(size: Column) -> Column:
    """Check if a row is in a later document than ``first``, or at least ``size`` words after it."""
    first_end = F.struct(
        "first.id", "first.digest", (F.col("first.at") + size).alias("at")
    )
    return F.struct(*ROW_KEY_COLUMNS, "at") >= first_end


def _collect_by_document(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Collect each non-key column into a set per document. Document size bounds each set's size."""
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    value_columns = [
        name for name in combined_df.columns if name not in ROW_KEY_COLUMNS
    ]
    return combined_df.groupBy(*ROW_KEY_COLUMNS).agg(
        *[F.collect_set(name).alias(name) for name in value_columns]
    )


def _runs(words: Words, min_words: int) -> pa.ListArray:
    """Compute each text's runs. ``run`` is the sum of the window hashes; ``size`` is in words."""
    ngram_size = max(1, min_words // 3)
    window_starts = words.windows(min_words)
    anchors = reduce_sliding_windows(
        words.grams(ngram_size), min_words - ngram_size + 1, np.minimum
    )[window_starts]
    is_run_start = np.ones(len(window_starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        np.diff(words.owners[window_starts]) > 0
    )
    run_starts = np.flatnonzero(is_run_start)
    run_arrays = [
        anchors[run_starts].view(np.int64),
        np.add.reduceat(words.grams(min_words)[window_starts], run_starts).view(
            np.int64
        ),
        _word_offsets(words, window_starts[run_starts]),
        (np.diff(run_starts, append=len(window_starts)) + min_words - 1).astype(
            np.int32
        ),
    ]
    return _group_by_text(
        words,
        window_starts[run_starts],
        pa.StructArray.from_arrays(run_arrays, fields=_RUN_TYPE),
    )


def _compute_sketches(
    texts: Sequence[bytes], method: MinHash, min_words: int
) -> pa.StructArray:
    words = Words(texts)
    line_breaks = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_starts = np.searchsorted(words.starts, line_breaks)
    is_paragraph = np.diff(line_starts) > 0
    paragraph_starts = line_starts[:-1][is_paragraph]
    sizes = np.diff(line_starts)[is_paragraph]

    has_shingles = sizes >= method.shingle_words
    n_shingles = sizes[has_shingles] - method.shingle_words + 1
    shingles = words.grams(method.shingle_words)[
        concat_ranges(paragraph_starts[has_shingles], n_shingles)
    ]
    shingle_offsets = sizes_to_offsets(n_shingles)[:-1]
    bands = method.band_keys(shingles, shingle_offsets)
    positions_in_line = (
        np.arange(len(words)) - np.repeat(paragraph_starts, sizes)
    ).view(np.uint64)
    paragraph_arrays = [
        np.add.reduceat(
            splitmix64_mix(words.hashes + positions_in_line), paragraph_starts
        ).view(np.int64),
        _word_offsets(words, paragraph_starts),
        sizes.astype(np.int32),
        to_list_array(bands.ravel(), sizes_to_offsets(has_shingles) * bands.shape[1]),
    ]
    sketch_arrays = [
        _group_by_text(
            words,
            paragraph_starts,
            pa.StructArray.from_arrays(paragraph_arrays, fields=_PARAGRAPH_TYPE),
        ),
        _runs(words, min_words),
    ]
    return pa.StructArray.from_arrays(sketch_arrays, fields=_SKETCH_TYPE)


def _compute_match_features(
    texts: Sequence[bytes],
    wanted: pa.Array,
    runs: pa.Array,
    method: MinHash,
    min_words: int,
) -> pa.StructArray:
    """Compute shingle sets for the ``wanted`` paragraphs and a hash for each window in ``runs``."""
    words = Words(texts)
    shingles = words.grams(method.shingle_words).view(np.int64)

    def build_shingle_set(
        first_word: int, node: int, at: int, size: int
    ) -> tuple[int, np.ndarray]:
        return node, np.unique(
            shingles[first_word + at :][: size - method.shingle_words + 1]
        )

    shingle_sets = [
        [build_shingle_set(first_word, **paragraph) for paragraph in paragraphs]
        for first_word, paragraphs in zip(words.bounds, wanted.to_pylist())
    ]
    run_offsets, run_sizes = (field.to_numpy() for field in runs.flatten().flatten())
    text_offsets = np.repeat(words.bounds[:-1], runs.value_lengths().to_numpy())
    window_starts = np.sort(
        concat_ranges(text_offsets + run_offsets, run_sizes - min_words + 1)
    )
    window_arrays = [
        words.grams(min_words)[window_starts].view(np.int64),
        _word_offsets(words, window_starts),
    ]
    feature_arrays = [
        pa.array(shingle_sets, pa.list_(_SHINGLE_SET_TYPE)),
        _group_by_text(
            words,
            window_starts,
            pa.StructArray.from_arrays(window_arrays, fields=_WINDOW_TYPE),
        ),
    ]
    return pa.StructArray.from_arrays(feature_arrays, fields=_MATCH_FEATURES_TYPE)


def _word_offsets(words: Words, word_indices: np.ndarray) -> np.ndarray:
    return (word_indices - words.bounds[words.owners[word_indices]]).astype(np.int32)


def _group_by_text(
    words: Words, word_indices: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return to_list_array(values, np.searchsorted(word_indices, words.bounds))


def _apply_cuts(texts: Sequence[bytes], cuts: pa.Array, min_words: int) -> list[tuple]:
    edits = [(None, 0, [])] * len(texts)
    words = Words(texts, keep_case=True)
    for row in np.flatnonzero(cuts.is_valid()):
        word_slice = slice(*words.bounds[row : row + 2])
        cut_starts, cut_sizes = (
            field.to_numpy() for field in cuts[row].values.flatten()
        )
        coverage_deltas = np.zeros(word_slice.stop - word_slice.start + 1, np.int64)
        np.add.at(coverage_deltas, cut_starts, 1)
        np.subtract.at(coverage_deltas, cut_starts + cut_sizes, 1)
        removal_mask = np.cumsum(coverage_deltas) > 0
        # Recheck the length: a near-duplicate can be shorter than the passage it matches.
        for start_word, end_word in np.flatnonzero(
            np.diff(removal_mask, prepend=False)
        ).reshape(-1, 2):
            removal_mask[start_word:end_word] = end_word - start_word >= min_words
        text_start = words.text_starts[row]
        spans = _find_removal_spans(
            texts[row],
            words.starts[word_slice] - text_start,
            words.ends[word_slice] - text_start,
            removal_mask,
        )
        text, spans = _delete_spans(texts[row], spans)
        edits[row] = (text, int(removal_mask.sum()), spans)
    return edits


def _find_removal_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, removal_mask: np.ndarray
) -> list[tuple]:
    """Return the byte span of each sequence of words to remove.

    A span includes the adjacent whitespace on the side with fewer line breaks, or on both sides
    if it is at the start or end of the text.
    """
    spans = []
    for start_word, end_word in np.flatnonzero(
        np.diff(removal_mask, prepend=False)
    ).reshape(-1, 2):
        start = starts[start_word]
        end = ends[end_word - 1]
        padded_start = ends[start_word - 1] if start_word else 0
        padded_end = starts[end_word] if end_word < len(starts) else len(text)
        if not start_word or end_word == len(starts):
            spans.append((padded_start, padded_end))
        elif text.count(b"\n", padded_start, start) < text.count(
            b"\n", end, padded_end
        ):
            spans.append((padded_start, end))
        else:
            spans.append((start, padded_end))
    return spans


def _delete_spans(text: bytes, spans: Sequence[tuple]) -> tuple[str, list[tuple]]:
    """Delete sorted byte ``spans`` and return the remaining text and the spans in code points."""
    boundaries = [0, *[offset for span in spans for offset in span], len(text)]
    parts = [
        text[start:end].decode(errors="replace")
        for start, end in zip(boundaries, boundaries[1:])
    ]
    char_offsets = np.cumsum([len(part) for part in parts]).tolist()
    return "".join(parts[::2]), list(zip(char_offsets[::2], char_offsets[1::2]))
