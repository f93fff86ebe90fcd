"""Tests for the toxicity model: parity with pure-Python references and held-out accuracy.

The toxic words in this file are made up for testing.
"""

import math
import random
import re
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.builders import append_parquet_file
from tests.support import assert_rows_equal, get_data_dir, rows_of
from workhorizon.llm import ftrl
from workhorizon.llm.queries import document_toxicity
from workhorizon.llm.toxicity import (
    ToxicityModel,
    find_toxic_passages,
    score_toxicity,
    train_toxicity_model,
)

DOCS = "doc_id bigint, text string"
LABELS = "doc_id bigint, toxic int"


def reference_features(text):
    def mix_hash(value):
        value = value * 0x9E3779B97F4A7C15 % 2**64
        return value ^ value >> 32

    def is_separator(char):
        category = unicodedata.category(char)
        return category[0] in "PZ" or category in ("Sm", "Sk", "Cc")

    normalized = unicodedata.normalize("NFKC", text or "").lower()
    words = "".join(" " if is_separator(char) else char for char in normalized).split()
    hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
    stems = [~xxhash.xxh3_64_intdigest(word[:5].encode()) for word in words]
    skip_grams = [
        mix_hash(a + gap) + b for gap in (1, 2, 3) for a, b in zip(hashes, hashes[gap:])
    ]
    counts = Counter(mix_hash(unigram) >> 40 & ~1 for unigram in hashes + stems)
    counts.update(mix_hash(skip_gram) >> 40 | 1 for skip_gram in skip_grams)
    return {
        s: min(50 * n / len(words), 1) * (0.3 if s % 2 else 1)
        for s, n in counts.items()
    }


def score_texts(spark, model, texts):
    scored = score_toxicity(spark.createDataFrame(list(enumerate(texts)), DOCS), model)
    return [row.score for row in sorted(scored.collect())]


def test_ftrl_matches_published_update_rule():
    rng, (alpha, beta, l1, l2, epochs) = random.Random(1), (0.7, 1.0, 2.0, 0.1, 3)
    rows = [
        {slot: rng.random() for slot in rng.sample(range(30), 6)} for _ in range(200)
    ]
    z, n = defaultdict(float), defaultdict(float)

    def weight(i):
        shrunk = z[i] - math.copysign(l1, z[i])
        return (
            0 if abs(z[i]) <= l1 else -shrunk / ((beta + math.sqrt(n[i])) / alpha + l2)
        )

    for row in rows * epochs:
        p = 1 / (1 + math.exp(-sum(weight(i) * x for i, x in row.items())))
        for i, x in row.items():
            g = (p - (min(row) < 3)) * x
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / alpha * weight(i)
            n[i] += g * g
    examples = [
        ftrl.Example(np.array([*r]), np.array([*r.values()]), min(r) < 3) for r in rows
    ]
    fitted = ftrl.fit(
        examples,
        np.full(30, -np.inf),
        ftrl.Hyperparameters(alpha, beta, l1, l2, epochs),
    )
    assert fitted == pytest.approx([weight(i) for i in range(30)])
    assert (fitted[:3] > 1).all()


def test_edge_case_scores_match_python_reference(
    odd_docs, with_clashing_columns, collect_intact
):
    docs = [*odd_docs, (7, "«Ｓnarg»—you snarg,SNARGLING… a+b|c"), (8, "?!")]
    features = {text: reference_features(text) for _, text in docs}
    rng = random.Random(2)
    weights = {
        slot: rng.random() / 9
        for vector in features.values()
        for slot in vector
        if slot % 3
    }
    model = ToxicityModel(*map(np.array, zip(*sorted(weights.items()))), bias=-3.0)
    rows = collect_intact(score_toxicity(with_clashing_columns(docs), model))
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
    for row in rows:
        margin = -3 + sum(
            weights.get(slot, 0) * x for slot, x in features[row.text].items()
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_classifier_recall_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions = (
        document_toxicity(spark, data_dir).filter("held_out").join(labels, "doc_id")
    )
    confusion_matrix = Counter(rows_of(predictions.select("toxic", "predicted")))
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] > 0.98 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


def test_scores_ignore_held_out_labels_and_extra_columns(spark, folder, tmp_path):
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    for label in labels:
        label["toxic"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 4 == 2
    append_parquet_file(tmp_path, "labels", pa.Table.from_pylist(labels[::-1]))
    docs = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    for chunk in (docs[500:], docs[:500]):
        append_parquet_file(tmp_path, "documents", chunk)
    assert_rows_equal(
        document_toxicity(spark, str(tmp_path)),
        rows_of(document_toxicity(spark, folder)),
    )


def test_learns_skip_gram_when_unigrams_are_uninformative(spark, prose):
    def make_text(is_toxic):
        first, last = ("you", "grelb") if is_toxic else ("grelb", "you")
        return f"{prose(5)} {first} {prose(2)} {last} {prose(5)}"

    docs = spark.createDataFrame(
        [(n, make_text(n % 2)) for n in range(300)] + [(300, None)], DOCS
    )
    labels = [(n, n % 2) for n in range(301)] + [(None, 1), (2, None), (1, 0), (999, 1)]
    model = train_toxicity_model(docs, spark.createDataFrame(labels, LABELS))
    toxic_score, clean_score, empty_score = score_texts(
        spark, model, [make_text(True), make_text(False), ""]
    )
    assert toxic_score > 0.7 and empty_score <= clean_score < 0.3
    assert len(model.slots) < 20 and (model.weights > 0).all()


def test_edge_case_passages_match_python_reference(
    odd_docs, prose, with_clashing_columns, collect_intact
):
    weights = dict.fromkeys(reference_features("snarg"), 4.0)
    model = ToxicityModel(*map(np.array, zip(*sorted(weights.items()))), bias=-3.0)
    mostly_clean = (
        f"😀 {prose(900)} Snarg, snarg!\n{prose(333)} snarg {prose(410)} snarg snarg "
    )
    docs = [*odd_docs, (7, mostly_clean), (8, " snarg ")]
    rows = collect_intact(find_toxic_passages(with_clashing_columns(docs), model))
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
    for row in rows:
        words = list(re.finditer(r"\S+", row.text or "", re.ASCII))
        max_offset, scores, covered = max(len(words) - 100, 0), [0], set()
        for offset in {min(pos, max_offset) for pos in range(0, len(words), 50)}:
            start = words[offset].start()
            end = words[offset : offset + 100][-1].end()
            features = reference_features(row.text[start:end])
            margin = -3 + sum(weights.get(slot, 0) * x for slot, x in features.items())
            scores.append(1 / (1 + math.exp(-margin)))
            covered.update(range(start, end) if scores[-1] >= 0.9 else ())
        assert [pos for span in row.toxic_spans for pos in range(*span)] == sorted(
            covered
        )
        assert row.worst_score == pytest.approx(max(scores))
    assert {row.doc_id: len(row.toxic_spans) for row in rows if row.toxic_spans} == {
        7: 2,
        8: 1,
    }
    for empty_docs in ([], [(1, None)]):
        result_df = find_toxic_passages(with_clashing_columns(empty_docs), model)
        assert_rows_equal(
            result_df.select("toxic_spans", "worst_score"),
            [([], 0.0)] * len(empty_docs),
        )


def test_saved_model_finds_held_out_toxic_passages_in_long_clean_texts(spark, tmp_path):
    data_dir = get_data_dir("sf0.1")
    held_out = "crc32(string(doc_id)) % 4 = 2"
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    train_toxicity_model(docs, labels.filter(f"NOT {held_out}")).save(
        spark, f"{tmp_path}/model"
    )
    model = ToxicityModel.load(spark, f"{tmp_path}/model")
    held_out_rows = (
        docs.join(labels.filter(held_out), "doc_id").orderBy("doc_id").collect()
    )
    clean, toxic = (
        [row.text for row in held_out_rows if row.toxic == label] for label in (0, 1)
    )
    rng = random.Random(3)
    paddings = ["\n".join(rng.sample(clean, 20)) for _ in toxic]
    texts = [
        f"{padding}\n{passage}\n{padding}" for padding, passage in zip(paddings, toxic)
    ] + clean
    scored = score_toxicity(spark.createDataFrame(list(enumerate(texts)), DOCS), model)
    rows = sorted(find_toxic_passages(scored, model).drop("text").collect())
    injected_rows = rows[: len(toxic)]
    clean_rows = rows[len(toxic) :]
    detected = [
        any(
            start < len(padding) + len(passage) and end > len(padding)
            for start, end in row.toxic_spans
        )
        for row, padding, passage in zip(injected_rows, paddings, toxic)
    ]
    assert sum(row.score >= 0.3 for row in injected_rows) < 0.5 * len(toxic)
    assert sum(detected) > 0.8 * len(toxic)
    assert sum(bool(row.toxic_spans) for row in clean_rows) < 0.01 * len(clean)


def test_training_respects_max_bytes_and_warns_without_toxic_examples(spark, prose):
    docs = spark.createDataFrame([(n, prose(30)) for n in range(5)], DOCS)
    labels = docs.selectExpr("doc_id", "1 AS toxic")
    for df, max_bytes in ((docs.limit(0), 10_000), (docs, 20)):
        with pytest.warns(UserWarning, match="no labelled document is toxic"):
            model = train_toxicity_model(df, labels, max_bytes=max_bytes)
    assert score_texts(spark, model, ["any text", None]) == [0, 0]
    assert score_toxicity(docs.limit(0), model).collect() == []
