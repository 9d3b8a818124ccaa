"""Detect benchmark contamination in training documents using winnowing.

In each sliding window of words, only the n-gram with the smallest hash is selected as a
fingerprint (Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same n-gram, so
joining documents to benchmark items on fingerprint finds every shared window. Each seed match is
then extended word by word in both directions, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.support.tables import (
    ROW_KEY_COLUMNS,
    unnest_row,
    nest_row,
    row_key,
    write_intermediate,
)
from tidemark.llm.support.words import (
    ALPHANUMERIC,
    Words,
    splitmix64_mix,
    reduce_sliding_windows,
)
from tidemark.llm.support.workers import map_texts
from tidemark.operators.skew import salted_join

# Cap the Bloom filter of benchmark fingerprints at 32 MB. A larger benchmark only raises the
# false positive rate, so more fingerprints reach the join.
_MAX_FILTER_WORDS = 1 << 22
_NUM_BLOOM_HASHES = 4
_LOW_32_BITS_MASK = (1 << 32) - 1

# A seed holds a fingerprint, its window size, its word offset, and the context its windows can
# cover: the preceding words in reverse order, and the words from its offset onward.
_SEEDS_TYPE = pa.list_(
    pa.struct(
        {
            "fingerprint": pa.int64(),
            "window": pa.int32(),
            "at": pa.int32(),
            "before": pa.list_(pa.binary()),
            "after": pa.list_(pa.binary()),
        }
    )
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "seeds": _SEEDS_TYPE})


@dataclass(frozen=True)
class Winnowing:
    """Winnowing parameters.

    Every overlap of ``window_words`` consecutive words is detected. The n-gram size,
    ``phrase_words``, affects only performance.
    """

    window_words: int = 10
    phrase_words: int = 7

    def __post_init__(self) -> None:
        if min(self.window_words, self.phrase_words) < 1:
            raise ValueError("windows and phrases need at least one word")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, method: Winnowing = Winnowing()
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``hit_words`` and sorted ``item_ids`` for each row.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII
    characters, with A to Z lowercased. A word is a hit if it falls in a window shared with an item;
    an item shorter than the window size counts as one window. ``hit_words`` holds the zero-based
    positions of those words.

    Texts are never truncated, and only fingerprints that pass the benchmark's Bloom filter are
    shuffled. Null and empty texts have no words. Item ids are deduplicated and cast to strings,
    with null as the empty string. Rows with a null document id and duplicate rows each produce an
    output row. An empty benchmark produces no hits.
    """
    scanned_df, hits_df = _find_hits(docs, benchmark, method)
    spans = F.collect_set(F.struct("first", "last"))
    hit_positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
    )
    doc_hits_df = hits_df.groupBy("serial").agg(
        F.sort_array(F.array_distinct(hit_positions)).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hit_words = F.coalesce("hit_words", F.array())
    return scanned_df.join(doc_hits_df, "serial", "left").select(
        "doc_id",
        "n_words",
        F.size(hit_words).cast("long").alias("n_hit"),
        hit_words.alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, method: Winnowing = Winnowing()
) -> DataFrame:
    """Drop rows in which :func:`measure_contamination` finds a hit, leaving the rest unchanged."""
    _, hits_df = _find_hits(docs, benchmark, method)
    contaminated_keys_df = write_intermediate(
        hits_df.select(*ROW_KEY_COLUMNS).distinct()
    )
    return unnest_row(
        nest_row(docs, *row_key()).join(
            contaminated_keys_df, ROW_KEY_COLUMNS, "left_anti"
        )
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, method: Winnowing
) -> tuple[DataFrame, DataFrame]:
    """Return the documents keyed by ``serial``, and hits spanning words ``first`` to ``last``."""
    item_seeds_df = _build_benchmark_seeds(benchmark, method)
    n_seeds, windows = item_seeds_df.agg(F.count("*"), F.collect_set("window")).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds_df, n_seeds)
    )
    scan = partial(
        _scan_documents, windows=windows, phrase=method.phrase_words, bloom=bloom
    )
    scanned_df = write_intermediate(
        docs.select(
            *row_key(),
            "doc_id",
            map_texts(scan, _SCAN_RESULT_TYPE, F.col("text")).alias("scan"),
        )
        .select(*ROW_KEY_COLUMNS, "doc_id", "scan.*")
        .withColumn("serial", F.monotonically_increasing_id())
    )
    doc_seeds_df = scanned_df.select("serial", *ROW_KEY_COLUMNS, F.inline("seeds"))
    hits_df = (
        salted_join(doc_seeds_df, item_seeds_df, ["fingerprint", "window"])
        .withColumn(
            "first", F.col("at") - _common_prefix_length("before", "item_before")
        )
        .withColumn(
            "last", F.col("at") + _common_prefix_length("after", "item_after") - 1
        )
        .filter(F.col("last") - F.col("first") + 1 >= F.col("window"))
    )
    return scanned_df, hits_df


def _build_benchmark_seeds(benchmark: DataFrame, method: Winnowing) -> DataFrame:
    seeds = map_texts(partial(_scan_items, method=method), _SEEDS_TYPE, F.col("text"))
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    return write_intermediate(
        benchmark.select(item_id.alias("item_id"), seeds.alias("seeds"))
        .select("item_id", F.inline("seeds"))
        .drop("at")
        .distinct()
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    matches = F.zip_with(left_col, right_col, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(matches, False), False) - 1


def _build_bloom_filter(seeds_df: DataFrame, n_seeds: int) -> np.ndarray:
    bitset = np.zeros(min(1 << n_seeds.bit_length(), _MAX_FILTER_WORDS), np.int64)
    low = F.col("fingerprint").bitwiseAND(_LOW_32_BITS_MASK)
    high = F.shiftrightunsigned("fingerprint", 32)
    probes = [
        (low + probe * high) % (64 * len(bitset)) for probe in range(_NUM_BLOOM_HASHES)
    ]
    bitmasks = (
        seeds_df.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitset


def _probe_bloom_filter(bloom: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Return the indices of the fingerprints that may be in the benchmark."""
    candidates = np.arange(len(fingerprints))
    for probe in range(_NUM_BLOOM_HASHES):
        low = fingerprints[candidates] & _LOW_32_BITS_MASK
        high = fingerprints[candidates] >> 32 & _LOW_32_BITS_MASK
        bit = (low + probe * high) & (64 * len(bloom) - 1)
        candidates = candidates[bloom[bit >> 6] >> (bit & 63) & 1 == 1]
    return candidates


def _winnow(words: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and fingerprint of each window's lowest-hash n-gram, leftmost on ties."""
    phrase = min(phrase, window)
    ngram_hashes = words.grams(phrase)
    sort_keys = ngram_hashes.view(np.int64) & ~_LOW_32_BITS_MASK | np.arange(
        len(ngram_hashes)
    )
    positions = (
        reduce_sliding_windows(sort_keys, window - phrase + 1, np.minimum)[
            words.windows(window)
        ]
        & _LOW_32_BITS_MASK
    )
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return positions, splitmix64_mix(ngram_hashes[positions]).view(np.int64)


def _iter_seeds(
    words: Words,
    positions: np.ndarray,
    fingerprints: np.ndarray,
    window: int,
    phrase: int,
) -> Iterator[tuple[int, tuple]]:
    """Yield a (text index, seed) pair for each fingerprint."""
    for position, fingerprint in zip(positions.tolist(), fingerprints.tolist()):
        text_index = words.owners[position]
        start, end = words.bounds[text_index : text_index + 2].tolist()
        before = words.spelled(slice(max(start, position - window + phrase), position))[
            ::-1
        ]
        after = words.spelled(slice(position, min(end, position + window)))
        yield text_index, (fingerprint, window, position - start, before, after)


def _scan_items(texts: Sequence[bytes], method: Winnowing) -> list[list[tuple]]:
    seeds_by_item = []
    for text in texts:
        words = Words([text], ALPHANUMERIC)
        sizes = max(1, min(len(words), method.window_words)), method.phrase_words
        seeds_by_item.append(
            [seed for _, seed in _iter_seeds(words, *_winnow(words, *sizes), *sizes)]
        )
    return seeds_by_item


def _scan_documents(
    texts: Sequence[bytes], windows: Sequence[int], phrase: int, bloom: Broadcast
) -> list[tuple]:
    words = Words(texts, ALPHANUMERIC)
    seeds_by_doc = [[] for _ in texts]
    for window in windows:
        positions, fingerprints = _winnow(words, window, phrase)
        candidates = _probe_bloom_filter(bloom.value, fingerprints)
        for text_index, seed in _iter_seeds(
            words, positions[candidates], fingerprints[candidates], window, phrase
        ):
            seeds_by_doc[text_index].append(seed)
    return list(zip(np.diff(words.bounds).tolist(), seeds_by_doc))
