"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

A linear classifier over the words that a text contains is trained with the
non-negative positive-unlabelled risk: unlabelled texts count as clean, the share
of toxic ones among them is taken off by the class prior, and where that makes
the clean part of the risk negative, training steps back instead of fitting the
unlabelled toxic texts as clean.

Training uses seeded samples of at most ``max_toxic`` and ``max_unlabelled``
texts; every whole text is scored. Defined results: a null text is an empty one
and gets the score of a text without known words; with no confirmed toxic text
every score is 0. Columns of the input that carry a result's name are replaced."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.arrow import batched

_words = re.compile(r"\w+").findall


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the distinct words of a whole text."""
    distinct = set(_words((text or "").lower()))
    return np.fromiter((xxhash.xxh3_64_intdigest(word) for word in distinct), np.uint64, len(distinct))


@dataclass
class Classifier:
    vocabulary: np.ndarray  # sorted word hashes
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        return self.score_words(words_of(text))

    def score_words(self, words: np.ndarray) -> float:
        places = np.searchsorted(self.vocabulary, words)
        places[places == len(self.vocabulary)] = 0
        known = self.vocabulary[places] == words if len(self.vocabulary) else np.zeros(0, bool)
        return float(1 / (1 + np.exp(-(self.bias + self.weights[places[known]].sum() if len(self.vocabulary) else self.bias))))


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, min_score: float, steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> Classifier:
    """Minimises the non-negative risk with the logistic loss.

    ``toxic`` and ``unlabelled`` hold the word hashes of one text each. Only words
    whose shares in the two differ by ``min_score`` standard errors take part, so
    chance words of the few toxic texts don't."""
    if not toxic or prior <= 0:
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    texts = [*toxic, *unlabelled]
    found, counts = np.unique(np.concatenate(texts), return_counts=True)
    in_toxic, times = np.unique(np.concatenate(toxic), return_counts=True)
    hits = np.zeros(len(found))
    hits[np.searchsorted(found, in_toxic)] = times
    share, others = counts / len(texts), max(1, len(unlabelled))
    error = np.sqrt(share * (1 - share) * (1 / len(toxic) + 1 / others)) + 1e-12
    vocabulary = found[np.abs(hits / len(toxic) - (counts - hits) / others) >= min_score * error]
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words = np.concatenate(texts)
    column = np.minimum(np.searchsorted(vocabulary, words), max(0, len(vocabulary) - 1))
    known = vocabulary[column] == words if len(vocabulary) else np.zeros(len(words), bool)
    row, column = row[known], column[known]

    n, positive = len(texts), np.arange(len(texts)) < len(toxic)
    weights, bias = np.zeros(len(vocabulary)), np.log(prior / (1 - prior)) if prior < 1 else 0.0
    moment, square = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, steps + 1):
        margin = bias + np.bincount(row, weights[column], n)
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)  # loss of calling a text clean
        clean = (as_clean[~positive].mean() if unlabelled else 0.0) - prior * as_clean[positive].mean()
        slope = np.where(positive, -prior * chance / len(toxic), chance / max(1, len(unlabelled)))
        if clean < 0:
            slope = -slope
        else:
            slope = slope + np.where(positive, -prior * (1 - chance) / len(toxic), 0)
        gradient = np.append(np.bincount(column, slope[row], len(vocabulary)) + decay * weights, slope.sum())
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Classifier(vocabulary, weights, float(bias))


def estimated_error(classifier_scores: np.ndarray, toxic: np.ndarray, prior: float) -> float:
    """Share of wrong decisions, as far as confirmed toxic and unlabelled texts show it:
    toxic texts that were missed, and flagged unlabelled ones beyond the share that
    is toxic and was found."""
    flagged = classifier_scores >= 0.5
    found = flagged[toxic].mean()
    return prior * (1 - found) + max(0.0, flagged[~toxic].mean() - prior * found)


def choose_min_score(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, candidates: tuple[float, ...] = (2, 3, 4, 5, 6), folds: int = 3) -> float:
    """The limit for selecting words with the smallest estimated error on texts that the
    classifier was not trained on; of equal ones, the strictest. Copies of a text share
    a fold. With too few texts for all folds, the strictest limit."""
    texts, is_toxic = [*toxic, *unlabelled], np.arange(len(toxic) + len(unlabelled)) < len(toxic)
    fold = np.array([int(np.bitwise_xor.reduce(words, initial=np.uint64(0)) % np.uint64(folds)) for words in texts], dtype=int)
    if any(not (is_toxic & (fold == f)).any() or not (~is_toxic & (fold == f)).any() for f in range(folds)):
        return max(candidates)

    def error(min_score: float) -> float:
        total = 0.0
        for f in range(folds):
            learned, judged = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
            classifier = train([texts[i] for i in learned if is_toxic[i]], [texts[i] for i in learned if not is_toxic[i]], prior, min_score)
            total += estimated_error(np.array([classifier.score_words(texts[i]) for i in judged]), is_toxic[judged], prior)
        return total / folds

    return min(sorted(candidates, reverse=True), key=error)


def _sampled_words(documents: DataFrame, ids: DataFrame, most: int, seed: int) -> list[np.ndarray]:
    """Word hashes of the texts of at most ``most`` of ``ids``."""
    chosen = ids.distinct().orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(most)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in batched(batches):
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array([words_of(t).tobytes() for t in texts], pa.binary())], ["doc_id", "words"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = texts.mapInArrow(read, "doc_id long, words binary").toArrow().sort_by("doc_id")
    return [np.frombuffer(words.as_py(), np.uint64) for words in found["words"]]


def fit(documents: DataFrame, labels: DataFrame, max_toxic: int = 5000, max_unlabelled: int = 15000, seed: int = 5) -> Classifier:
    """Trains on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``,
    ``toxic``). The labels' mean is the class prior. Cross-validation on the same texts
    sets how clearly a word must tell the two apart."""
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = _sampled_words(documents, labels.where("toxic = 1").select("doc_id"), max_toxic, seed)
    unlabelled = _sampled_words(documents, documents.select("doc_id"), max_unlabelled, seed + 1)
    return train(toxic, unlabelled, prior, choose_min_score(toxic, unlabelled, prior))


def score_documents(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every text."""
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in batched(batches):
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array([shared.value.score(t) for t in texts], pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(documents: DataFrame, classifier: Classifier, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(classifier)
    text = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t.as_py()) < limit for t in batch.column(text)], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
