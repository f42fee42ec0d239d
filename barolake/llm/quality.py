"""A weakly supervised quality classifier (data programming: Ratner et al., NeurIPS 2016).

1. Simple, overlapping, noisy labeling functions vote on each document or abstain.
2. Expectation-maximization estimates each function's confusion matrix from their agreement across
   the corpus (Dawid and Skene, 1979). This yields a posterior label for any document.
3. A logistic regression on hashed features is trained on the posterior labels of a bounded sample.

Texts are not truncated. Null or blank text scores 0. Scores depend only on the text, so duplicate
rows get the same score and no other column is read. A model fitted on a corpus with no text keeps
every text that contains a word.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.llm import arrays
from barolake.llm.lexicon import COMMON_WORDS
from barolake.llm.words import (
    DIGIT,
    LOWER,
    N_KINDS,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    Characters,
    WordSet,
    iter_character_chunks,
)

BAD, ABSTAIN, GOOD = range(3)
N_FEATURES = 2**10
# Added to the word count when normalizing features, so very short texts carry little evidence.
SMOOTHING_WORDS = 4
RIDGE_PENALTY = 0.02

# Each function maps the ``_Profile`` metrics to its conditions for a (bad, good) vote.
LABELING_FUNCTIONS = {
    "symbols": lambda m: (m["symbols_per_word"] > 0.3, False),
    "non_words": lambda m: (m["non_words"] > 0.3, False),
    "shouting": lambda m: ((m["capitals"] > 0.6) & (m["words"] >= 3), False),
    "stacked_marks": lambda m: (m["stacked_marks"] > 0.4, False),
    "stutter": lambda m: ((m["stutter"] > 0.3) & (m["words"] >= 5), False),
    "repetition": lambda m: (m["repeated_phrases"] > 0.6, False),
    "word_length": lambda m: ((m["word_length"] > 15) & (m["words"] >= 10), False),
    "common_words": lambda m: (
        (m["common_words"] < 0.03) & (m["words"] >= 50),
        (m["common_words"] > 0.12)
        & (m["common_words"] < 0.7)
        & (m["repeated_phrases"] < 0.6),
    ),
    "sentences": lambda m: (
        False,
        (m["clause_ends"] > 0.03) & (m["plain_words"] > 0.85) & (m["stutter"] < 0.1),
    ),
}

# Prior probabilities of (bad, abstain, good) votes, given bad text and given good text. The prior
# has a pseudocount of ``_PRIOR_DOCUMENTS`` and prevents label switching between the two classes.
_PRIOR_VOTES = np.array([[0.45, 0.5, 0.05], [0.002, 0.498, 0.5]])
_PRIOR_DOCUMENTS = 10
_COMMON_WORD_SET = WordSet(COMMON_WORDS)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and vote probabilities (``chances``) by (class, function, vote)."""

    shares: np.ndarray
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of good text for rows with one vote per labeling function."""
        likelihoods = self.chances[:, np.arange(votes.shape[1]), votes].prod(axis=2)
        bad, good = self.shares[:, None] * likelihoods
        return good / (bad + good)

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each labeling function, excluding abstentions."""
        bad, good = self.shares[:, None, None] * self.chances
        correct = bad[:, BAD] + good[:, GOOD]
        incorrect = bad[:, GOOD] + good[:, BAD]
        return correct / (correct + incorrect)


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and a logistic regression with ``N_FEATURES`` weights."""

    labellers: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is of good quality."""

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = [
                self._scores(_Profile(chunk))
                for _, chunk in iter_character_chunks(texts)
            ]
            return pa.array(np.concatenate(scores))

        return F.arrow_udf(score_batch, "double")(text)

    def _scores(self, profile: "_Profile") -> np.ndarray:
        weight_sums = profile.total(
            sum(self.weights[feature] for feature in profile.features())
        )
        logits = self.intercept + weight_sums / (profile.n_words + SMOOTHING_WORDS)
        return np.where(profile.n_words > 0, _sigmoid(logits), 0.0)


def fit_quality_model(
    docs: DataFrame, max_training_texts: int = 10_000
) -> QualityModel:
    """Fit the label model on all documents and the classifier on a sample of distinct texts.

    The sample has at most ``max_training_texts`` texts. The driver collects one count per vote
    pattern and 2 KB per training text.
    """
    votes = _packed_profile_rows(_Profile.votes).alias("votes")
    patterns = docs.groupBy(votes).count().toArrow().sort_by("votes")
    vote_matrix = _unpack_matrix(patterns["votes"], np.uint8, len(LABELING_FUNCTIONS))
    label_model = fit_label_model(vote_matrix, patterns["count"].to_numpy())

    sample = _sample_distinct_texts(docs, max_training_texts)
    examples = sample.select(
        "lot", votes, _packed_profile_rows(_Profile.vectors).alias("vector")
    ).toArrow()
    examples = examples.sort_by("lot")
    soft_labels = label_model.posterior(
        _unpack_matrix(examples["votes"], np.uint8, len(LABELING_FUNCTIONS))
    )
    *weights, intercept = _fit_logistic(
        _unpack_matrix(examples["vector"], np.float16, N_FEATURES), soft_labels
    )
    return QualityModel(label_model, np.array(weights), intercept)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` and ``keep`` columns, replacing any with the same names."""
    scored = docs.withColumn("quality_score", model.score(F.col("text")))
    return scored.withColumn("keep", F.col("quality_score") >= threshold)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(model.score(F.col("text")) >= threshold)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 500
) -> LabelModel:
    """Fit a label model to distinct vote patterns and their counts by expectation-maximization."""
    vote_counts = np.eye(3)[votes] * counts[:, None, None]
    prior = np.repeat(_PRIOR_VOTES[:, None], votes.shape[1], axis=1)
    model = LabelModel(np.array([0.5, 0.5]), prior)
    for _ in range(max_iter):
        p_good = model.posterior(votes)
        soft_counts = (
            np.einsum("cp,plv->clv", [1 - p_good, p_good], vote_counts)
            + _PRIOR_DOCUMENTS * prior
        )
        totals = soft_counts[:, 0].sum(axis=1)
        model, prev_model = (
            LabelModel(totals / totals.sum(), soft_counts / totals[:, None, None]),
            model,
        )
        if np.abs(model.chances - prev_model.chances).max() < 1e-9:
            break
    return model


class _Profile:
    """Word-level statistics for labeling and scoring a batch of texts, split on whitespace."""

    def __init__(self, characters: Characters):
        self.characters = characters
        self.words = words = characters.words(characters.kinds != SPACE)
        self.n_words = words.per_text
        self.lengths = words.ends - words.starts
        self.first, self.last_but_one, self.last = (
            characters.kinds[offsets]
            for offsets in (words.starts, words.ends - 2, words.ends - 1)
        )
        word_keys = words.hashes + words.text.view(np.uint64)
        self.stutter = ~arrays.run_start_mask(word_keys)

        # Sort trigram hashes with their positions in the low bits to find repeats after the first.
        trigrams = arrays.window_hashes(word_keys, 3)
        bits = len(word_keys).bit_length()
        sorted_keys = np.sort(
            trigrams << bits | np.arange(len(trigrams), dtype=np.uint64)
        )
        self.repeated = np.zeros(len(word_keys), bool)
        self.repeated[
            sorted_keys[~arrays.run_start_mask(sorted_keys >> bits)] & 2**bits - 1
        ] = True

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        totals = np.zeros(len(self.n_words))
        has_words = self.n_words > 0
        totals[has_words] = np.add.reduceat(
            values, arrays.run_offsets(self.n_words[has_words])[:-1]
        )
        return totals

    def votes(self) -> np.ndarray:
        """Apply the labeling functions and return one row of votes per text."""
        clause_end = (self.last == PUNCTUATION) & (self.last_but_one == LOWER)
        per_word = {
            "non_words": (self.first < DIGIT)
            & (self.last < DIGIT)
            & (self.last_but_one < DIGIT),
            "capitals": (self.first == UPPER)
            & (self.last != LOWER)
            & (self.last_but_one != LOWER),
            "stacked_marks": (self.last < DIGIT)
            & (self.last_but_one < DIGIT)
            & (self.lengths > 2),
            "stutter": self.stutter,
            "repeated_phrases": self.repeated,
            "word_length": self.lengths,
            "common_words": _COMMON_WORD_SET.has(self.words.hashes),
            "clause_ends": clause_end,
            "plain_words": (self.last == LOWER) | clause_end,
        }
        totals = {name: self.total(values) for name, values in per_word.items()}
        totals["symbols_per_word"] = self.characters.count(SYMBOL)
        metrics = {
            name: total / np.maximum(self.n_words, 1) for name, total in totals.items()
        }
        metrics["words"] = self.n_words
        conditions = (
            labeling_fn(metrics) for labeling_fn in LABELING_FUNCTIONS.values()
        )
        votes = [
            np.select([bad, good], [BAD, GOOD], ABSTAIN) for bad, good in conditions
        ]
        return np.column_stack(votes).astype(np.uint8)

    def features(self) -> list[np.ndarray]:
        """Return hashed feature indices for each word's identity, shape, length and repetition."""
        shape = (self.first * N_KINDS + self.last_but_one) * N_KINDS + self.last
        raw_features = (
            shape,
            np.minimum(self.lengths, 20),
            self.stutter * 2 + self.repeated,
        )
        buckets = (
            (arrays.mix64(np.arange(3 * 256)) % N_FEATURES)
            .view(np.int64)
            .reshape(3, 256)
        )
        hashed = [
            table[feature] for table, feature in zip(buckets, raw_features, strict=True)
        ]
        return [(self.words.hashes & N_FEATURES - 1).view(np.int64), *hashed]

    def vectors(self) -> np.ndarray:
        """Return a vector of ``N_FEATURES`` smoothed feature frequencies for each text."""
        flat_indices = np.concatenate(
            [self.words.text * N_FEATURES + f for f in self.features()]
        )
        counts = np.bincount(flat_indices, minlength=len(self.n_words) * N_FEATURES)
        frequencies = counts.reshape(-1, N_FEATURES) / (
            self.n_words[:, None] + SMOOTHING_WORDS
        )
        return frequencies.astype(np.float16)


def _packed_profile_rows(method: Callable[[_Profile], np.ndarray]) -> Column:
    """Return a binary column holding each text's row of the matrix that ``method`` computes."""

    def pack(texts: pa.Array) -> pa.Array:
        matrix = np.concatenate(
            [method(_Profile(chunk)) for _, chunk in iter_character_chunks(texts)]
        )
        return arrays.pack_binary(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    return F.arrow_udf(pack, "binary")("text")


def _unpack_matrix(rows: pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    return arrays.unpack_binary(rows, dtype)[0].reshape(-1, width)


def _sample_distinct_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` distinct texts with the lowest hashes. Column ``lot`` holds the hash."""
    texts = docs.filter(F.col("text") != "").select(
        F.xxhash64("text").alias("lot"), "text"
    )
    max_hash = (
        texts.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(size)
        .agg(F.max("lot"))
        .first()[0]
    )
    return texts.filter(F.col("lot") <= F.lit(max_hash)).dropDuplicates(["lot"])


def _fit_logistic(
    vectors: np.ndarray, soft_labels: np.ndarray, max_iter: int = 30
) -> np.ndarray:
    """Fit weights and an intercept by Newton's method, minimizing cross-entropy on soft labels."""
    inputs = np.ones((len(vectors), N_FEATURES + 1), np.float32)
    inputs[:, :-1] = vectors
    weights = np.zeros(N_FEATURES + 1)
    penalty = RIDGE_PENALTY * np.eye(N_FEATURES + 1)
    for _ in range(max_iter):
        predicted = _sigmoid(inputs @ weights.astype(np.float32))
        gradient = (predicted - soft_labels).astype(
            np.float32
        ) @ inputs + penalty @ weights
        scaled = inputs * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + penalty, gradient)
        weights -= step
        if np.abs(step).max() < 0.01:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
