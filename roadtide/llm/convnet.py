"""A small convolutional text classifier in NumPy (based on Kim, 2014).

Each word vector is the sum of two hash bucket embeddings, one for the word and one for its stem.
Filters of several widths are convolved over the whole text, followed by global max pooling and
a logistic output unit.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from roadtide.functions import ragged
from roadtide.llm import arrays, texts

_STEM_BYTES = 6
_TEXTS_PER_CLASS_AND_STEP = 12
_LEARNING_RATE = 0.01
_EMBEDDING_RATE = 0.02
_WEIGHT_DECAY = 1e-4
_WORD_DROPOUT = 0.2
# The odds that a label is wrong, and the probability of label 1 given no predictive words.
_LABEL_SMOOTHING = 0.1
_LEAK_PROBABILITY = 0.01
# Pseudo-count of negative examples per word. Downweights rare words that fit the labels by chance.
_PRIOR_MISSES = 5
_EM_PASSES = 20


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    dimensions: int = 8
    max_buckets: int = 2**18
    steps: int = 500
    seed: int = 0


@dataclass
class Network:
    """A text CNN. Buckets outside the training vocabulary share the last, all-zero embedding."""

    buckets: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, block: pa.Array) -> np.ndarray:
        buckets, lengths = _word_buckets(block)
        _, _, conv_out, offsets = self.convolve(
            _embedding_indices(self.buckets, buckets), lengths
        )
        return self.decide(np.maximum.reduceat(conv_out, offsets, axis=1).T)[1]

    def convolve(
        self, token_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return padded token ids, windows, feature maps and each text's first window offset.

        Texts are separated by padding, so no window spans two and an empty text still has a window.
        """
        embed_dim = self.embeddings.shape[1]
        width = self.filters.shape[1] // embed_dim
        offsets = ragged.starts(lengths + width)
        padded = np.full((2, token_ids.shape[1] + width * (len(lengths) + 1) - 1), -1)
        padded[:, ragged.concat_ranges(offsets + width, lengths)] = token_ids
        vectors = self.embeddings.take(padded[0], axis=0) + self.embeddings.take(
            padded[1], axis=0
        )
        windows = sliding_window_view(vectors.ravel(), width * embed_dim)[
            ::embed_dim
        ].copy()
        return padded, windows, self.filters @ windows.T, offsets

    def decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute hidden activations and the probability of label 1 from max-pooled features."""
        hidden = np.maximum(pooled.astype(np.float64) + self.filter_bias, 0)
        return hidden, 0.5 + 0.5 * np.tanh(
            ((hidden * self.weights).sum(axis=1) + self.bias) / 2
        )


def _word_buckets(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hash buckets for lowercased words and their stems, and word counts per text."""
    words = texts.words(
        *texts.terminated_bytes(pc.utf8_lower(block)), texts.LETTER | texts.DIGIT
    )
    stems = words._replace(sizes=np.minimum(words.sizes, _STEM_BYTES))
    return (
        np.stack([words.hashes(), stems.hashes() >> 32]).astype(np.uint32),
        words.per_text,
    )


def _embedding_indices(vocab: pd.Index, buckets: np.ndarray) -> np.ndarray:
    return vocab.get_indexer(buckets.ravel()).astype(np.int32).reshape(buckets.shape)


def train(blocks: list[pa.Array], labels: np.ndarray, config: NetworkConfig) -> Network:
    """Train a network by backpropagation on class-balanced mini-batches.

    If either class is missing, the network predicts 0.5 for every text.
    """
    vocab = _common_buckets(blocks, config.max_buckets)
    documents = []
    for buckets, lengths in map(_word_buckets, blocks):
        documents += _split_by_text(_embedding_indices(vocab, buckets), lengths)

    rng = np.random.default_rng(config.seed)
    widths = np.repeat(config.widths, config.filters_per_width)
    filter_mask = (
        np.arange(widths.max() * config.dimensions)
        < widths[:, None] * config.dimensions
    )
    network = Network(
        buckets=vocab,
        embeddings=rng.normal(0, 0.01, (len(vocab) + 1, config.dimensions)).astype(
            np.float32
        ),
        filters=(rng.normal(0, 0.5, filter_mask.shape) * filter_mask).astype(
            np.float32
        ),
        filter_bias=np.zeros(len(widths)),
        weights=np.zeros(len(widths)),
        bias=np.zeros(1),
    )
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if all(map(len, class_indices)):
        network.embeddings[:, 0] += 2 * np.sqrt(
            _fit_noisy_or(documents, labels, len(vocab) + 1)
        )
        network.embeddings[-1] = 0
        _run_gradient_descent(
            network, documents, class_indices, filter_mask, config.steps, rng
        )
    return network


def _split_by_text(words: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    return np.split(words, np.cumsum(lengths)[:-1], axis=1)


def _common_buckets(blocks: list[pa.Array], limit: int) -> pd.Index:
    """Return the top `limit` buckets by document frequency, with a minimum frequency of two."""
    doc_buckets = [np.empty(0, np.uint32)]
    for block in blocks:
        doc_buckets += [
            pd.unique(doc.ravel()) for doc in _split_by_text(*_word_buckets(block))
        ]
    doc_buckets = np.concatenate(doc_buckets)
    buckets, doc_freq = np.unique(doc_buckets, return_counts=True)
    top_idx = np.argsort(-doc_freq, kind="stable")[
        : min(limit, np.count_nonzero(doc_freq > 1))
    ]
    return pd.Index(buckets[top_idx])


def _fit_noisy_or(
    documents: list[np.ndarray], labels: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Fit a noisy-OR model by EM to estimate the probability that each token alone yields label 1.

    Max pooling only passes gradients to the argmax words. With random initialization, the few
    predictive words in a long text would rarely be selected, so this seeds one embedding dimension.
    """
    doc_freq, positive_docs = np.zeros(vocab_size, np.int64), []
    for token_ids, label in zip(documents, labels):
        unique_ids = pd.unique(token_ids[token_ids >= 0])
        doc_freq[unique_ids] += 1
        positive_docs += [unique_ids] * int(label)
    sizes = np.array([len(unique_ids) for unique_ids in positive_docs])
    batches = [
        (np.concatenate(positive_docs[s]), sizes[s])
        for s in arrays.slice_by_weight(sizes, vocab_size + 10**5)
    ]
    token_probs = np.full(vocab_size, 0.01)
    for _ in range(_EM_PASSES):
        expected_counts = np.zeros(vocab_size)
        for token_ids, lengths in batches:
            probs = token_probs[token_ids]
            doc_idx = arrays.parent_indices(lengths)
            miss_probs = np.exp(np.bincount(doc_idx, np.log1p(-probs)))
            expected_counts += np.bincount(
                token_ids,
                probs / (1 - (1 - _LEAK_PROBABILITY) * miss_probs[doc_idx]),
                vocab_size,
            )
        token_probs = expected_counts / (doc_freq + _PRIOR_MISSES)
    return token_probs * (doc_freq / (doc_freq + _PRIOR_MISSES)) ** 2


def _run_gradient_descent(
    network: Network,
    documents: list[np.ndarray],
    class_indices: list[np.ndarray],
    filter_mask: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Update the filters and output unit with Adam, and the max-pooled embeddings with SGD."""
    dense_params = [network.filters, network.filter_bias, network.weights, network.bias]
    moments = [np.zeros((2, *param.shape)) for param in dense_params]
    targets = np.repeat([0, 1], _TEXTS_PER_CLASS_AND_STEP)
    embed_dim = network.embeddings.shape[1]
    for step in range(1, steps + 1):
        sampled_idx = [
            rng.choice(indices, _TEXTS_PER_CLASS_AND_STEP) for indices in class_indices
        ]
        batch = [documents[idx] for idx in np.concatenate(sampled_idx)]
        token_ids = np.concatenate(batch, axis=1)
        token_ids[:, rng.random(token_ids.shape[1]) < _WORD_DROPOUT] = -1
        lengths = np.array([doc.shape[1] for doc in batch])
        padded, windows, conv_out, offsets = network.convolve(token_ids, lengths)
        feature_maps = np.split(conv_out, offsets[1:], axis=1)
        max_idx = (
            np.stack([fmap.argmax(axis=1) for fmap in feature_maps]) + offsets[:, None]
        )
        hidden, probs = network.decide(conv_out[np.arange(len(conv_out)), max_idx])

        likelihood = 1 - np.abs(probs - targets)
        logit_grad = (
            (probs - targets)
            * likelihood
            / (likelihood + _LABEL_SMOOTHING)
            / len(targets)
        )
        pool_grad = logit_grad[:, None] * network.weights * (hidden > 0)
        word_grad = (pool_grad[:, :, None] * network.filters).reshape(
            *max_idx.shape, -1, embed_dim
        )
        for ids in padded[:, max_idx[:, :, None] + np.arange(word_grad.shape[2])]:
            np.subtract.at(
                network.embeddings,
                ids,
                (_EMBEDDING_RATE * word_grad).astype(np.float32),
            )
        network.embeddings[-1] = 0

        filter_grad = np.einsum("tf,tfw->fw", pool_grad, windows[max_idx]) * filter_mask
        grads = [
            filter_grad,
            pool_grad.sum(axis=0),
            logit_grad @ hidden,
            logit_grad.sum(),
        ]
        for param, (first_moment, second_moment), grad in zip(
            dense_params, moments, grads
        ):
            grad = grad + _WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            param -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / denom
