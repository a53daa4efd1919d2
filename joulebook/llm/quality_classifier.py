"""A quality classifier on hashed subword embeddings (Joulin et al., 2017).

Word unigrams, word bigrams and character n-grams are hashed into a learned embedding table. A document is represented
by the mean of its embeddings, which a softmax layer maps to probabilities for the bad and good classes.
"""

import io
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from joulebook.llm.frames import get_valid_labels, text_or_empty, unwrap_rows, wrap
from joulebook.operators.sampling import sample_exactly
from joulebook.sources.workspace import store
from joulebook.workers import make_row_udf, ship_package

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (3, 4, 5)
# Replaces a word that repeats the previous one, so that repetition is detected even for words unseen in training.
REPEAT_TOKEN = b"(ditto)"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ClassifierSettings:
    """Model size and training hyperparameters.

    Training uses the full text of at most ``max_examples`` labelled documents, sampled by id hash and partitioned
    into ``shards``. In each of the ``rounds``, every shard runs stochastic gradient descent from the same model for
    one epoch, or for enough epochs to reach ``min_steps`` steps, and the resulting models are averaged. Both learning
    rates decay linearly to zero.
    """

    hash_bits: int = 18
    dimensions: int = 8
    max_examples: int = 6000
    shards: int = 6
    rounds: int = 3
    min_steps: int = 300
    output_rate: float = 0.3
    embedding_rate: float = 15.0
    seed: int = 0


def _hash_ngrams(
    context: np.ndarray, tokens: np.ndarray, sizes: Sequence[int]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashes of the n-grams ending in ``tokens``, and the trailing context for the next block."""
    ngrams = window = np.concatenate([context, tokens])
    hashes = [tokens] if 1 in sizes else []
    for size in range(2, max(sizes) + 1):
        ngrams = ngrams[:-1] * _HASH_MULTIPLIER + window[size - 1 :]
        if size in sizes:
            hashes.append(ngrams[-len(tokens) :])
    return hashes, window[1 - max(sizes) :]


def hashed_features(
    text: str, hash_bits: int, block_bytes: int = 1 << 18
) -> Iterator[np.ndarray]:
    """Yield the embedding index of every feature occurrence in a text, one array per block of whole words."""
    last_word, word_context, char_context = (
        None,
        np.empty(0, np.uint32),
        np.array([ord(" ")], np.uint32),
    )
    for block in re.finditer(rb"(?s)\S.{0,%d}\S*" % block_bytes, text.encode()):
        words = block[0].split()
        tokens = [
            REPEAT_TOKEN if word == previous else word
            for previous, word in pairwise([last_word, *words])
        ]
        last_word, word_hashes = words[-1], np.fromiter(
            map(crc32, tokens), np.uint32, len(tokens)
        )
        code_points = np.frombuffer(
            b" ".join([*tokens, b""]).decode().encode("utf-32-le"), "<u4"
        )
        word_ngrams, word_context = _hash_ngrams(word_context, word_hashes, WORD_NGRAMS)
        char_ngrams, char_context = _hash_ngrams(
            char_context, code_points, CHARACTER_NGRAMS
        )
        yield (np.concatenate(word_ngrams + char_ngrams) * _HASH_MULTIPLIER) >> (
            32 - hash_bits
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


@dataclass(frozen=True)
class QualityModel:
    """The hashed feature embeddings, and the output weights and biases of the two classes."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, settings: ClassifierSettings) -> "QualityModel":
        output = np.random.default_rng(settings.seed).normal(
            0, settings.dimensions**-0.5, (settings.dimensions, 2)
        )
        embeddings = np.zeros(
            (1 << settings.hash_bits, settings.dimensions), np.float32
        )
        return cls(embeddings, output.astype(np.float32), np.zeros(2, np.float32))

    @classmethod
    def from_bytes(cls, content: bytes) -> "QualityModel":
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        """Serialize the model in ``.npz`` format."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @property
    def hash_bits(self) -> int:
        return len(self.embeddings).bit_length() - 1

    def descend(
        self, text: str, label: int, output_rate: float, embedding_rate: float
    ) -> None:
        """Apply one gradient descent step on the cross-entropy loss of a single document."""
        features = np.concatenate(
            [np.empty(0, np.uint32), *hashed_features(text, self.hash_bits)]
        )
        indices, counts = np.unique(features, return_counts=True)
        weights = (counts / max(len(features), 1)).astype(np.float32)
        vectors = self.embeddings.take(indices, axis=0)
        mean = weights @ vectors
        error = _softmax(mean @ self.output + self.bias)
        error[label] -= 1
        if len(indices):
            # L2-normalize the weights so that long documents contribute as much as short ones.
            updates = np.outer(
                weights / np.linalg.norm(weights), embedding_rate * self.output @ error
            )
            self.embeddings[indices] = vectors - updates
        self.output[:] -= output_rate * np.outer(mean, error)
        self.bias[:] -= output_rate * error


def _average_models(trained: pa.Table) -> pa.Table:
    """Average the per-shard models, weighted by their example counts."""
    trained, sums = trained.sort_by("shard"), {}
    weights = trained["weight"].to_pylist()
    for model, weight in zip(trained["model"], weights, strict=True):
        for name, values in vars(QualityModel.from_bytes(model.as_py())).items():
            sums[name] = sums.get(name, 0) + values * (weight / sum(weights))
    return pa.table({"model": [QualityModel(**sums).to_bytes()]})


def _train_round(
    examples: DataFrame, model: bytes, round_index: int, settings: ClassifierSettings
) -> bytes:
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def train_shard(key: tuple, shard: pa.Table) -> pa.Table:
        model, shard = QualityModel.from_bytes(broadcast_model.value), shard.sort_by(
            "draw"
        )
        rng = np.random.default_rng((settings.seed, round_index, key[0].as_py()))
        order = np.concatenate(
            [
                rng.permutation(len(shard))
                for _ in range(0, settings.min_steps or 1, len(shard))
            ]
        )
        for step, row in enumerate(order):
            decay = 1 - (round_index + step / len(order)) / settings.rounds
            learning_rates = (
                settings.output_rate * decay,
                settings.embedding_rate * decay,
            )
            model.descend(
                shard["text"][row].as_py(), shard["label"][row].as_py(), *learning_rates
            )
        return pa.table(
            {
                "shard": [key[0].as_py()],
                "model": [model.to_bytes()],
                "weight": [len(shard)],
            }
        )

    shards = examples.repartitionById(
        settings.shards, col("shard").cast("int")
    ).groupBy("shard")
    trained = shards.applyInArrow(train_shard, "shard long, model binary, weight long")
    averaged = trained.groupBy().applyInArrow(_average_models, "model binary").toArrow()
    broadcast_model.destroy()
    return averaged["model"][0].as_py() if len(averaged) else model


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train on the documents that ``labels`` marks 1 (good) or 0 (bad), using only text features.

    Null ids and labels are ignored, and examples are deduplicated by id. The model does not depend on row order or
    partitioning. With no training examples it scores every text 0.5.
    """
    spark = docs.sparkSession
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    matched_labels = get_valid_labels(labels, id_col, label_col).join(
        texts.select("id").distinct(), "id", "left_semi"
    )
    sampled_labels = sample_exactly(
        matched_labels, settings.max_examples, "id", settings.seed
    )
    examples = texts.join(broadcast(sampled_labels), "id").withColumn(
        "draw", xxhash64("id")
    )
    examples = examples.groupBy("draw").agg(
        F.min("label").alias("label"), F.max("text").alias("text")
    )
    examples = store(
        examples.withColumn("shard", pmod("draw", lit(settings.shards))), "examples"
    )

    ship_package(spark)
    model = QualityModel.untrained(settings).to_bytes()
    for round_index in range(settings.rounds):
        model = _train_round(examples, model, round_index, settings)
    return QualityModel.from_bytes(model)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and ``predicted``, 1 if ``score >= threshold``.

    A null or empty text has no features and is scored by the biases alone.
    """
    # Mean pooling and the output layer are both linear, so precompute each embedding's contribution to the log odds.
    log_odds = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    )
    intercept = float(model.bias[1] - model.bias[0])
    hash_bits = model.hash_bits

    def predict_probability(text: str) -> float:
        total, n_features = 0.0, 0
        for indices in hashed_features(text, hash_bits):
            total = total + float(log_odds.value.take(indices).sum())
            n_features = n_features + len(indices)
        return float(_softmax(np.array([0, intercept + total / max(n_features, 1)]))[1])

    scored = wrap(
        docs,
        score=make_row_udf(docs.sparkSession, predict_probability, "double")(
            text_or_empty(text_col)
        ),
    )
    return unwrap_rows(
        scored, score=col("score"), predicted=(col("score") >= threshold).cast("int")
    )
