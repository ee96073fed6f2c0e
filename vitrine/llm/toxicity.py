"""Toxicity scores by weak supervision.

Voters are lexicon entries and patterns: whole words, word stems of several
lengths, shouting and runs of exclamation marks. The lexicon is drawn from a
bounded sample of labelled documents: terms that hardly occur outside toxic
ones. A generative model with a hidden label then estimates how accurate each
voter is from how the voters agree; voters that fire together more often than
the hidden label explains are correlated and share one vote. A linear classifier
trained on the model's posterior labels scores every text, also by terms that
are too rare or too weak to vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import Words, arrow_column, mix, run_hashes, run_sums, text_blocks, word_hashes
from vitrine.sources.storage import materialize

TRAINING_ROWS = 20_000
"""Labelled documents that a model is fitted on, in the order of a hash of their ids."""

STEMS = (4, 5, 6, 8)
"""Word stems are the first so many bytes of a word."""

LEAST_SHARE, MOST_TERMS = 0.005, 6_000
"""Share of the toxic documents that must hold a term, and the number of terms in a model."""

PATTERNS = 2
_COUNTS = "term long, toxic long, clean long"


def text_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and stems of a block of texts, and the text that each belongs to."""
    sums = run_sums(words.data)
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    terms, owners = [words.hashes], [owner]
    for size in STEMS:
        long = words.ends - words.starts > size
        starts = words.starts[long]
        terms.append(mix(run_hashes(sums, starts, starts + size) + np.uint64(size)))
        owners.append(owner[long])
    return np.concatenate(terms), np.concatenate(owners)


def pattern_votes(texts: list[bytes]) -> np.ndarray:
    """A column per pattern: mostly capital letters; several runs of exclamation marks."""
    votes = np.zeros((len(texts), PATTERNS), bool)
    for i, text in enumerate(texts):
        capitals = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        votes[i] = capitals > 0.5 * len(text), text.count(b"!!") >= 5
    return votes


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term of a batch, the toxic and the clean documents that hold it."""
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for first, texts in text_blocks(batch.column(0)):
            terms, owners = text_terms(word_hashes(texts))
            once = np.unique(np.stack([terms.view(np.int64), owners]), axis=1) if len(terms) else np.zeros((2, 0), np.int64)
            found, order = np.unique(once[0], return_inverse=True)
            toxic = np.bincount(order, labels[first + once[1]], len(found)).astype(np.int64)
            every = np.bincount(order, minlength=len(found))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(toxic), pa.array(every - toxic)], ["term", "toxic", "clean"])


def present_terms(texts: list[bytes], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text and a place in ``terms``, sorted hashes, for the terms that the text holds."""
    found, owners = text_terms(word_hashes(texts))
    place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    known = terms[place] == found if len(terms) else np.zeros(len(found), bool)
    pairs = np.unique(owners[known] * (len(terms) + 1) + place[known])
    return pairs // (len(terms) + 1), pairs % (len(terms) + 1)


def _present(texts: pa.Array, terms: np.ndarray) -> pa.Array:
    rows = []
    for _, block in text_blocks(texts):
        owners, places = present_terms(block, terms)
        cuts = np.searchsorted(owners, np.arange(len(block) + 1))
        patterns = pattern_votes(block)
        rows += [np.append(places[a:b], len(terms) + np.flatnonzero(own)).astype(np.int32) for a, b, own in zip(cuts, cuts[1:], patterns)]
    return pa.array(rows, pa.list_(pa.int32()))


def label_model(votes: np.ndarray, prior: float, rounds: int = 25) -> np.ndarray:
    """The chance that each text is toxic, from votes and the share of toxic texts: a row per text, a column per voter.

    Expectation and maximisation alternate over a hidden label. A voter that
    does not fire abstains: its word may belong to another language. Voters
    correlated beyond what the label explains divide their weight among them.
    """
    fired = votes.astype(np.float64)
    silent = ~votes.any(axis=1)
    posterior = np.where(silent, prior / 4, 0.9)
    weight = np.ones(votes.shape[1])
    for at in range(rounds):
        given_toxic = (posterior @ fired + 0.1) / (posterior.sum() + 1)
        given_clean = ((1 - posterior) @ fired + 0.01) / ((1 - posterior).sum() + 1)
        if at % 8 == 0:
            left = fired - np.outer(posterior, given_toxic) - np.outer(1 - posterior, given_clean)
            scale = np.sqrt((left**2).mean(axis=0)) + 1e-9
            weight = 1 / np.maximum(1, (np.abs(left.T @ left / len(left) / np.outer(scale, scale)) > 0.5).sum(axis=0))
        odds = np.log(prior / (1 - prior)) + fired @ (weight * np.log(given_toxic / given_clean))
        posterior = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-4, 1 - 1e-4)
        if silent.any():  # the toxic texts that no voter found are among these
            posterior[silent] = np.clip((prior * len(votes) - posterior[~silent].sum()) / silent.sum(), min(0.05, prior), prior)
    return posterior


def fit_linear(rows: np.ndarray, columns: np.ndarray, size: int, target: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels over sparse 0/1 features: weights and intercept."""
    weights, bias, speed, rate = np.zeros(size), 0.0, np.zeros(size), 0.5
    scale = np.sqrt(np.bincount(columns, minlength=size) + 5.0)
    for _ in range(steps):
        odds = bias + np.bincount(rows, weights[columns], len(target))
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        gradient = np.bincount(columns, error[rows], size) / scale + 1e-3 * weights
        speed = 0.9 * speed + gradient / scale
        weights -= rate * speed
        bias -= rate * error.mean() * 4
    return weights, bias


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> dict:
    """A model for ``toxicity_score`` from labelled documents.

    Labelled rows beyond ``TRAINING_ROWS`` are not read; rows without a label or
    id are passed over. Without any labels, or if no term or pattern
    tells the classes apart, the model scores every text 0.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("boolean").alias("_toxic"))
    chosen = chosen.dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_ROWS)
    # The sample is bounded by TRAINING_ROWS, so it can be sent to every task.
    sample = materialize(docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("text", "_toxic"), spark, "labelled")
    least = LEAST_SHARE * sample.where("_toxic").count()
    counts = sample.mapInArrow(_count_terms, _COUNTS).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean") + 1)
    best = counts.where(F.col("toxic") >= least).withColumn("share", share).where("share > 0.8")
    best = np.array([(r["term"], r["toxic"], r["clean"]) for r in best.orderBy(F.desc(F.col("share") * F.sqrt("toxic")), "term").limit(MOST_TERMS).collect()], np.int64).reshape(-1, 3)
    best = best[np.argsort(best[:, 0].view(np.uint64))]
    terms = best[:, 0].copy().view(np.uint64)
    found = sample.select(arrow_column(partial(_present, terms=terms), "array<int>", "text").alias("found"), "_toxic").toPandas()
    nothing = {"terms": terms, "weights": np.zeros(len(terms) + PATTERNS), "bias": -30.0}
    if not len(found):
        return nothing
    rows = np.repeat(np.arange(len(found)), found["found"].map(len))
    columns = np.concatenate([np.asarray(x, np.int64) for x in found["found"]]).astype(np.int64)
    voters = np.argsort(-best[:, 1], kind="stable")[:400]
    place = np.full(len(terms) + PATTERNS, -1)
    # A pattern votes only if it tells the classes apart.
    place[voters] = np.arange(len(voters))
    size, truth = len(voters), found["_toxic"].to_numpy(bool)
    for pattern in range(len(terms), len(terms) + PATTERNS):
        hits = truth[rows[columns == pattern]]
        if len(hits) >= least and hits.sum() > 0.8 * (len(hits) + 1):
            place[pattern], size = size, size + 1
    if not size:
        return nothing
    votes = np.zeros((len(found), size), bool)
    votes[rows[place[columns] >= 0], place[columns][place[columns] >= 0]] = True
    target = label_model(votes, float(np.clip(truth.mean(), 0.001, 0.5)))
    weights, bias = fit_linear(rows, columns, len(terms) + PATTERNS, target)
    return {"terms": terms, "weights": weights, "bias": bias}


def _score(texts: pa.Array, model: dict) -> pa.Array:
    scores = [np.zeros(0)]
    for _, block in text_blocks(texts):
        owners, places = present_terms(block, model["terms"])
        odds = model["bias"] + np.bincount(owners, model["weights"][places], len(block))
        odds += pattern_votes(block) @ model["weights"][len(model["terms"]) :]
        scores.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return pa.array(np.concatenate(scores), pa.float64())


def toxicity_score(text: Column | str, model: dict) -> Column:
    """From 0 to 1, higher for texts that are likelier toxic; a null or empty text gets the intercept's score."""
    return arrow_column(partial(_score, model=model), "double", text)
