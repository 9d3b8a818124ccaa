"""Tests for lexicon matching and toxicity model training. Insults and obfuscations are synthetic."""

from __future__ import annotations

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, given, random_sentence, table
from tests.support import assert_same_rows, collect_sorted_rows
from tidemark.llm.lexicon import Lexicon
from tidemark.llm.queries import toxicity_scores
from tidemark.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity


@pytest.mark.parametrize(
    "text, terms",
    [
        ("What an IDIOT!", ["idiot*"]),
        ("idiot!You", ["idiot*"]),
        ("1d10ts and id!ots", ["idiot*"]),
        ("$tup1d 1oser", ["loser", "stupid"]),
        ("m\u043er\u03bfn, ｓｃｕｍ, tr\u200bash$$$", ["moron*", "scum", "trash"]),
        ("just shut,\n up", ["shut up"]),
        ("an oxymoron in a scumble", []),
        ("pond scum in the tr4sh can", []),
        ("pond scum, you scum", ["scum"]),
        ("", []),
    ],
)
def test_lexicon_matches_obfuscated_terms_and_ignores_benign_text(text, terms):
    assert Lexicon().match(text)[1] == terms


def test_matches_are_weighted_and_normalized_by_length():
    lexicon = Lexicon({"bad": 1.0, "bad*": 0.25, "ass": 1.0}, exceptions=())
    assert lexicon.match("bad badly 455")[0] == pytest.approx(1.25 / 103)
    assert lexicon.match("bad" + " fine" * 899)[0] == pytest.approx(1 / 1000)
    assert lexicon.match("bad " * 200)[0] == pytest.approx(3 / 300)
    assert Lexicon({}, ()).match("bad") == (0, [])


def test_scores_edge_case_rows_and_matches_terms_at_end_of_long_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "You stupid moron."),
        (21, EDGE_CASE_ROWS[5][1] + " idiot"),
    ]
    scored_rows = collect_sorted_rows(
        score_toxicity(documents(spark, rows)), "doc_id", "score", "matched_terms"
    )
    assert len(scored_rows) == len(rows)
    assert [doc_id for doc_id, score, _ in scored_rows if not 0 < score < 0.3] == [20]
    assert [doc_id for doc_id, _, terms in scored_rows if terms] == [20, 21]
    assert collect_sorted_rows(score_toxicity(documents(spark, []))) == []


def test_learned_stem_generalizes_to_unseen_words(spark):
    doc_ids = range(100, 200)
    rows = [
        (n, random_sentence(n, 60) + f" zorg{'xyz'[n % 3]} zorgq" * (n % 5 == 0))
        for n in doc_ids
    ]
    labels = [(n, int(n % 5 == 0)) for n in doc_ids] + [
        (None, 1),
        (1, 0),
        (2, None),
        (7, 0),
    ]
    labels = table(spark, labels + labels[:3], "doc_id long, toxic int")
    model = train_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), labels, max_examples=80
    )
    unseen_df = documents(
        spark,
        [(1, f"{random_sentence(1, 60)} zorgle z0rgish"), (2, random_sentence(2, 60))],
    )
    (_, toxic_score), (_, clean_score) = collect_sorted_rows(
        score_toxicity(unseen_df, model), "doc_id", "score"
    )
    assert toxic_score > 0.5 and clean_score < 0.1


@pytest.mark.parametrize("labels", [[], [(7, 0), (8, 0)]])
def test_training_without_both_classes_returns_default_model(spark, labels):
    labels = table(spark, labels, "doc_id long, toxic int")
    assert (
        train_toxicity_model(documents(spark, EDGE_CASE_ROWS), labels)
        == ToxicityModel()
    )


def test_holdout_recall_and_precision_exceed_threshold(spark, data_root):
    labels = dict(given(f"{data_root}/sf0.1", "labels", "doc_id", "toxic"))
    scores = collect_sorted_rows(toxicity_scores(spark, f"{data_root}/sf0.1"))
    outcomes = [
        (labels[i], prediction)
        for i, held_out, _, prediction in scores
        if held_out and i in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.9


def test_holdout_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    source_dir = f"{data_root}/sf0.001"
    shutil.copy(f"{source_dir}/documents.parquet", tmp_path)
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2)}
        for doc_id, toxic in given(source_dir, "labels", "doc_id", "toxic")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)),
        collect_sorted_rows(toxicity_scores(spark, source_dir)),
    )
