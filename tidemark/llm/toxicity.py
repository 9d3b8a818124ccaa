"""Toxicity scoring with a weighted lexicon that can be trained on labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.lexicon import Lexicon, normalize_words
from tidemark.llm.support.tables import unnest_row, nest_row, write_intermediate
from tidemark.llm.support.workers import map_batches, map_texts, slice_by_size
from tidemark.sources.scratch import temporary_steps

_STEM_LENGTHS = range(4, 9)
_MIN_TOXIC_EXAMPLES = 3
# Smoothing pseudocount added to each term's clean example count to down-weight rare terms.
_CONFIDENCE_FACTOR = 3
_TERM_COUNT_BATCH_BYTES = 1 << 22

_MATCH_TYPE = pa.struct({"density": pa.float64(), "terms": pa.list_(pa.string())})
_TERM_COUNT_SCHEMA = pa.schema(
    {"term": pa.string(), "toxic": pa.bool_(), "examples": pa.int64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic regression on the square root of its match density."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    bias: float = -4.0
    slope: float = 50.0


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 and the ``matched_terms`` that contributed to it.

    The score depends only on the text, which is never truncated, and requires no shuffle. Null and
    empty texts get the minimum score, the same as a text with no matches. Duplicate rows get the
    same score, and empty input produces empty output.
    """
    model = model or ToxicityModel()
    matched = nest_row(docs, _lexicon_match_column(model.lexicon).alias("match"))
    log_odds = model.bias + model.slope * F.sqrt("match.density")
    return unnest_row(
        matched, score=1 / (1 + F.exp(-log_odds)), matched_terms=F.col("match.terms")
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel | None = None,
    max_examples: int = 20_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Extend ``base_model`` with words and stems that predict toxicity, and refit its coefficients.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_examples`` labelled documents
    are sampled by a hash of the id, and at most ``max_terms`` terms are added to limit model size.
    Null ids and labels are ignored. Examples are deduplicated by text and count as toxic if any
    duplicate is labelled toxic. Returns ``base_model`` unchanged unless both classes are present.
    """
    base_model = base_model or ToxicityModel()
    with temporary_steps(docs.sparkSession):
        examples = write_intermediate(
            _sample_training_examples(docs, labels, max_examples)
        )
        toxic_share = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
        if toxic_share in (None, 0, 1):
            return base_model
        counts = _select_discriminative_terms(examples, toxic_share, max_terms)
        build_lexicon = partial(
            _extend_lexicon, base_model.lexicon, counts, toxic_share
        )

        # Match each example using leave-one-out counts; otherwise the fit would be overconfident.
        toxic = examples.filter("toxic").withColumn(
            "match", _lexicon_match_column(build_lexicon(less_toxic=1))
        )
        clean = examples.filter("NOT toxic").withColumn(
            "match", _lexicon_match_column(build_lexicon(less_clean=1))
        )
        feature = F.round(F.sqrt("match.density"), 3)
        observations = (
            toxic.union(clean)
            .groupBy(feature, F.col("toxic").cast("int"))
            .count()
            .collect()
        )
    return ToxicityModel(
        build_lexicon(),
        *_fit_logistic_regression(np.array(sorted(observations)), base_model),
    )


def _lexicon_match_column(lexicon: Lexicon) -> Column:
    broadcast_lexicon = SparkSession.active().sparkContext.broadcast(lexicon)
    return map_texts(
        partial(_match_lexicon, lexicon=broadcast_lexicon), _MATCH_TYPE, F.col("text")
    )


def _match_lexicon(texts: Sequence[bytes], lexicon: Broadcast) -> list[tuple]:
    return [lexicon.value.match(text.decode(errors="replace")) for text in texts]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", (F.col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(max_examples)
    )
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return (
        docs.select("doc_id", text.alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _select_discriminative_terms(
    examples: DataFrame, toxic_share: float, max_terms: int
) -> list[tuple]:
    """Return the terms most predictive of toxicity, with their toxic and clean example counts."""
    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    precision = toxic_count / (toxic_count + clean_count + _CONFIDENCE_FACTOR - 1)
    return (
        map_batches(examples, _count_terms, _TERM_COUNT_SCHEMA)
        .groupBy("term")
        .agg(
            F.expr("sum(if(toxic, examples, 0))").alias("in_toxic"),
            F.expr("sum(if(toxic, 0, examples))").alias("in_clean"),
        )
        .filter(
            (toxic_count >= _MIN_TOXIC_EXAMPLES)
            & (precision > _min_precision(toxic_share))
        )
        .orderBy(precision.desc(), "term")
        .limit(max_terms)
        .collect()
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (False, True):
            texts = batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), _TERM_COUNT_BATCH_BYTES
            ):
                counts = Counter()
                for text in texts[row_slice].to_pylist():
                    words = set(normalize_words(text.decode(errors="replace")))
                    stems = {
                        f"{w[:n]}*" for n in _STEM_LENGTHS for w in words if len(w) >= n
                    }
                    counts.update(words)
                    counts.update(stems)
                columns = [
                    list(counts),
                    [is_toxic] * len(counts),
                    list(counts.values()),
                ]
                yield pa.record_batch(columns, schema=_TERM_COUNT_SCHEMA)


def _min_precision(toxic_share: float) -> float:
    """Return the precision threshold for a term: one third of the way from the base rate to 1."""
    return toxic_share + (1 - toxic_share) / 3


def _extend_lexicon(
    lexicon: Lexicon,
    counts: Sequence[tuple],
    toxic_share: float,
    less_toxic: int = 0,
    less_clean: int = 0,
) -> Lexicon:
    """Return a copy of ``lexicon`` extended with terms weighted by their smoothed precision."""
    weights = dict(lexicon.weights)
    threshold = _min_precision(toxic_share)
    for term, in_toxic, in_clean in counts:
        toxic_count = in_toxic - less_toxic
        clean_count = max(0, in_clean - less_clean)
        weight = (
            toxic_count / (toxic_count + clean_count + _CONFIDENCE_FACTOR) - threshold
        ) / (1 - threshold)
        if toxic_count >= _MIN_TOXIC_EXAMPLES and weight > weights.get(term, 0):
            weights[term] = weight
    return Lexicon(weights, lexicon.exceptions)


def _fit_logistic_regression(
    observations: np.ndarray, prior: ToxicityModel
) -> list[float]:
    """Fit a logistic regression to (feature, label, count) rows and return its bias and slope.

    The coefficients are regularized towards ``prior``, which keeps them finite under perfect
    separation. Updates use an upper bound on the Hessian of the loss, so they never overshoot.
    """
    features, labels, counts = observations.T
    design_matrix = np.stack([np.ones(len(features)), features], axis=1)
    prior_mean = np.array([prior.bias, prior.slope])
    penalty = np.diag(1 / np.maximum(np.abs(prior_mean) / 2, 1) ** 2)
    inv_hessian_bound = np.linalg.inv(
        design_matrix.T * counts @ design_matrix / 4 + penalty
    )
    coefs = prior_mean
    for _ in range(5000):
        residuals = labels - (1 + np.tanh(design_matrix @ coefs / 2)) / 2
        coefs = coefs + inv_hessian_bound @ (
            design_matrix.T @ (counts * residuals) - penalty @ (coefs - prior_mean)
        )
    return [float(coefs[0]), max(0.0, float(coefs[1]))]
