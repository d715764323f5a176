"""A small causal self-attention network in NumPy, with manual backpropagation.

One attention head with a learned relative position bias feeds a ReLU layer. With a single head, the key projection is
absorbed into the query projection, and the value projection into the next layer. A hierarchical softmax predicts the
next token's class, then the token within it, which costs about the square root of a full softmax and still sums to 1.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from replycast.llm.ragged import RaggedArray

SCORING_WINDOWS = 640
# BLAS does up to this many multiplications without repacking the matrices. Repacking costs more than the matmul itself.
MATMUL_BLOCK_OPS = 1_000_000
SMALL_MATRIX_THRESHOLD = 256
CACHED_ROWS = 2048
# Block sizes are aligned to this many rows or columns to fill whole SIMD registers.
RUN = 64
ADAM_BETAS = (0.9, 0.98)
ADAM_EPSILON = 0.1


@dataclass(frozen=True)
class NetworkConfig:
    """Network hyperparameters. Each window predicts ``stride`` tokens, preceded by ``overlap`` context-only tokens.

    The defaults are small enough to train on every token in a corpus, at about a microsecond per token.
    """

    embedding: int = 8
    hidden: int = 16
    classes: int = 16
    stride: int = 12
    overlap: int = 4


class AttentionNetwork:
    """Next-token model over token IDs in descending frequency order. Weights are passed in as one flat vector."""

    def __init__(
        self, counts: np.ndarray, architecture: NetworkConfig = NetworkConfig()
    ):
        self.counts = counts
        self.architecture = architecture
        self.boundary = len(counts)
        # Balance the classes by total sqrt(count) so that frequent tokens fall into small classes.
        cum_mass = np.cumsum(np.sqrt(counts))
        class_ends = np.searchsorted(
            cum_mass,
            cum_mass[-1] * np.arange(1, architecture.classes) / architecture.classes,
        )
        self.class_offsets = np.unique([0, *class_ends, len(counts)])
        sizes = np.diff(self.class_offsets)
        self.class_of = np.repeat(np.arange(len(sizes) + 1), [*sizes, 1]).astype(
            np.min_scalar_type(len(sizes))
        )

        embed_dim = architecture.embedding
        hidden_dim = architecture.hidden
        window_size = architecture.overlap + architecture.stride
        self.distances = (
            np.arange(architecture.overlap, window_size)
            - np.arange(window_size)[:, None]
        )
        self.shapes = {
            "embeddings": (len(counts) + 1, embed_dim),
            "query": (embed_dim, embed_dim),
            "by_distance": (window_size,),
            "from_input": (embed_dim, hidden_dim),
            "from_context": (embed_dim, hidden_dim),
            "to_class": (len(sizes), hidden_dim),
            "to_symbol": (len(counts), hidden_dim),
        }

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random initial weights that predict the unigram distribution. Hidden unit 0 is a bias fixed at 1."""
        rng = np.random.default_rng(seed)
        params = np.zeros(sum(map(math.prod, self.shapes.values())), np.float32)
        weights = self._named(params)
        for name, scale in {
            "embeddings": 0.3,
            "query": 0.05,
            "from_input": 0.3,
            "from_context": 0.3,
        }.items():
            weights[name][:] = rng.normal(0, scale, self.shapes[name])
        weights["by_distance"][:] = (
            -np.log1p(np.abs(np.arange(len(self.distances)) - 1)) * 2
        )
        class_counts = np.add.reduceat(self.counts, self.class_offsets[:-1])
        weights["to_class"][:, 0] = np.log2(class_counts / class_counts.sum())
        weights["to_symbol"][:, 0] = np.log2(
            self.counts / class_counts[self.class_of[:-1]]
        )
        return params

    def windows(self, texts: RaggedArray) -> RaggedArray:
        """Split each text into sliding windows. Every token is in the last ``stride`` positions of exactly one window.

        The boundary token pads the start of each text and the end of its last window.
        """
        stride = self.architecture.stride
        prefix_len = self.architecture.overlap + 1
        n_windows = -(-texts.lengths // stride)
        first_window = np.cumsum(n_windows) - n_windows
        text_starts = first_window * stride + prefix_len * np.arange(len(texts))
        padded = np.full(
            (n_windows.sum() + 1) * stride + prefix_len * (len(texts) + 1),
            self.boundary,
            np.int32,
        )
        for start, text in zip((text_starts + prefix_len).tolist(), texts, strict=True):
            padded[start : start + len(text)] = text
        window_starts = np.repeat(
            text_starts - first_window * stride, n_windows
        ) + stride * np.arange(n_windows.sum())
        return RaggedArray.from_lengths(
            sliding_window_view(padded, prefix_len + stride)[window_starts], n_windows
        )

    def log_probabilities(self, params: np.ndarray, texts: RaggedArray) -> np.ndarray:
        """Return the log2 probability of each text."""
        windows = self.windows(texts)
        batches = np.split(
            windows.values, range(SCORING_WINDOWS, len(windows.values), SCORING_WINDOWS)
        )
        window_log_probs = [
            self.evaluate(params, batch).sum(axis=1, dtype=np.float64)
            for batch in batches
        ]
        return windows.with_values(np.concatenate(window_log_probs)).sums(np.float64)

    def train(
        self, params: np.ndarray, batches: Iterator[tuple[np.ndarray, float]]
    ) -> np.ndarray:
        """Run one Adam step per (windows, learning rate) batch and return the updated weights."""
        params, (beta1, beta2) = params.copy(), ADAM_BETAS
        first_moment, second_moment, gradient = (
            np.zeros_like(params) for _ in range(3)
        )
        weights = self._named(params)
        grads = self._named(gradient)
        for step, (windows, learning_rate) in enumerate(batches, start=1):
            # A tiny offset keeps the moments of unused weights from decaying into slow subnormal floats.
            gradient.fill(1e-12)
            self._add_gradient(weights, windows, grads)
            first_moment *= beta1
            first_moment += gradient
            second_moment *= beta2
            second_moment += np.square(gradient, out=gradient)
            update = np.sqrt(second_moment, out=gradient)
            update += ADAM_EPSILON
            np.divide(first_moment, update, out=update)
            update *= (
                learning_rate
                * (1 - beta1)
                / (1 - beta1**step)
                * math.sqrt((1 - beta2**step) / (1 - beta2))
            )
            params -= update
        return params

    def evaluate(
        self,
        params: np.ndarray,
        windows: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each target's log2 probability (0 for padding). Add the loss gradient to ``gradient`` if given."""
        weights = self._named(params)
        if gradient is not None:
            self._add_gradient(weights, windows, self._named(gradient))
        hidden = self._hidden(weights, *self._attend(weights, windows[:, :-1])[-2:])
        targets, order, row_offsets = self._sorted_targets(windows)
        target_positions = order[: len(targets)]
        log_probs = np.zeros(len(order), params.dtype)
        hidden = hidden.take(target_positions, axis=0)
        hidden = _transpose_contiguous(hidden)
        with np.errstate(over="ignore", invalid="ignore"):
            log_probs[target_positions] = self._predict(
                weights, hidden, targets, row_offsets
            )
        return log_probs.reshape(-1, self.architecture.stride)

    def _attend(self, weights: dict, inputs: np.ndarray) -> tuple:
        """Return keys, queries and attention weights per window, and the embedding and context per query position."""
        overlap = self.architecture.overlap
        embed_dim = self.architecture.embedding
        keys = weights["embeddings"].take(inputs, axis=0)
        input_embeds = keys[:, overlap:].reshape(-1, embed_dim)
        queries = (input_embeds @ weights["query"]).reshape(
            -1, self.architecture.stride, embed_dim
        )
        attention = _compute_attention_scores(keys, queries)
        bias = np.where(
            self.distances >= 0, weights["by_distance"][self.distances], -np.inf
        )
        attention += bias[:, None].repeat(len(inputs), axis=1)
        _softmax_inplace(attention)
        return (
            keys,
            queries,
            attention,
            input_embeds,
            (attention.transpose(1, 2, 0) @ keys).reshape(-1, embed_dim),
        )

    def _hidden(
        self, weights: dict, input_embeds: np.ndarray, context: np.ndarray
    ) -> np.ndarray:
        """Compute the ReLU hidden layer in blocks that fit in the CPU cache."""
        hidden = np.empty(
            (len(input_embeds), self.architecture.hidden), input_embeds.dtype
        )
        for block in _get_block_slices(len(hidden), CACHED_ROWS):
            activations = np.matmul(
                input_embeds[block], weights["from_input"], out=hidden[block]
            )
            buffer = context[block] @ weights["from_context"]
            activations += buffer
            buffer.fill(0)
            np.maximum(activations, buffer, out=activations)
            activations[:, 0] = 1
        return hidden

    def _sorted_targets(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return non-padding targets sorted by class, the sort order of all positions, and each class's row offset."""
        targets = windows[:, self.architecture.overlap + 1 :].astype(np.intp).ravel()
        classes = self.class_of.take(targets)
        order = np.argsort(classes, kind="stable")
        row_offsets = classes.searchsorted(
            np.arange(len(self.class_offsets), dtype=classes.dtype), sorter=order
        )
        return targets.take(order[: row_offsets[-1]]), order, row_offsets

    def _cells(
        self, targets: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sorted target's flat index into the class logits and into its own class's token logits."""
        sizes = np.diff(row_offsets)
        columns = np.arange(len(targets))
        block_offsets = self.class_offsets[:-1] * sizes + row_offsets[:-1]
        class_idx = (np.arange(len(sizes)) * len(targets)).repeat(sizes) + columns
        return class_idx, targets * sizes.repeat(
            sizes
        ) + columns - block_offsets.repeat(sizes)

    def _classes(self, row_offsets: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """Yield the vocabulary slice and sorted row slice of each class that has targets."""
        bounds = pairwise(
            zip(self.class_offsets.tolist(), row_offsets.tolist(), strict=True)
        )
        return (
            (slice(first, end), slice(start, stop))
            for (first, start), (end, stop) in bounds
            if stop > start
        )

    def _predict(
        self,
        weights: dict,
        hidden_t: np.ndarray,
        targets: np.ndarray,
        row_offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the log2 probabilities of targets sorted by class."""
        class_idx, token_idx = self._cells(targets, row_offsets)
        class_sums, class_logits = _compute_exp_logits(
            weights["to_class"], hidden_t, class_idx
        )[1:]
        sums = np.ones_like(class_sums)
        logits = np.zeros_like(class_logits)
        for vocab_slice, rows in self._classes(row_offsets):
            if len(layer := weights["to_symbol"][vocab_slice]) > 1:
                sums[rows], logits[rows] = _compute_exp_logits(
                    layer, hidden_t[:, rows], token_idx[rows]
                )[1:]
        return (class_logits - np.log2(class_sums)) + (logits - np.log2(sums))

    def _add_gradient(self, weights: dict, windows: np.ndarray, grads: dict) -> None:
        """Accumulate the loss gradient into ``grads`` without computing the loss itself."""
        overlap = self.architecture.overlap
        embed_dim = self.architecture.embedding
        inputs = windows[:, :-1].astype(np.intp)
        query_shape = (len(windows), self.architecture.stride, embed_dim)
        keys, queries, attention, input_embeds, context = self._attend(weights, inputs)
        targets, order, row_offsets = self._sorted_targets(windows)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(inverse_order))
        hidden = self._hidden(weights, input_embeds, context)
        relu_mask = hidden > 0

        # Alternate between two buffers, since newly allocated arrays would not be in the CPU cache.
        hidden, buffer = hidden.take(order, axis=0), hidden
        with np.errstate(over="ignore", invalid="ignore"):
            self._through_prediction(
                weights, hidden, targets, row_offsets, grads, d_hidden=buffer
            )
        d_hidden = buffer.take(inverse_order, axis=0, out=hidden, mode="clip")
        d_hidden *= relu_mask
        d_hidden[:, 0] = 0

        grads["from_input"] += input_embeds.T @ d_hidden
        grads["from_context"] += context.T @ d_hidden
        d_input_embeds = _blocked_matmul(
            d_hidden, _transpose_contiguous(weights["from_input"])
        )
        d_context = _blocked_matmul(
            d_hidden, _transpose_contiguous(weights["from_context"]), out=context
        ).reshape(query_shape)
        del hidden, d_hidden, buffer
        d_keys, d_queries = self._through_attention(
            attention, keys, queries, d_context, grads
        )
        grads["query"] += input_embeds.T @ d_queries
        d_input_embeds += d_queries @ _transpose_contiguous(weights["query"])
        d_keys[:, overlap:] += d_input_embeds.reshape(query_shape)
        _scatter_add_rows(
            grads["embeddings"], inputs.ravel(), d_keys.reshape(-1, embed_dim)
        )

    def _through_prediction(
        self, weights: dict, hidden, targets, row_offsets, grads: dict, d_hidden
    ) -> None:
        """Backpropagate through the output layers into ``d_hidden`` for class-sorted targets. Overwrites ``hidden``."""
        d_hidden[len(targets) :] = 0
        hidden = hidden[: len(targets)]
        d_hidden = d_hidden[: len(targets)]
        hidden_t, (class_idx, token_idx) = _transpose_contiguous(hidden), self._cells(
            targets, row_offsets
        )
        d_logits = _compute_logit_gradients(weights["to_class"], hidden_t, class_idx)
        grads["to_class"] += d_logits @ hidden
        _blocked_matmul(d_logits.T, weights["to_class"], out=d_hidden)
        for vocab_slice, rows in self._classes(row_offsets):
            layer = weights["to_symbol"][vocab_slice]
            class_hidden = hidden[rows]
            if len(layer) > 1:
                d_logits = _compute_logit_gradients(
                    layer, hidden_t[:, rows], token_idx[rows]
                )
                grads["to_symbol"][vocab_slice] += d_logits @ class_hidden
                _blocked_matmul(d_logits.T, layer, out=class_hidden)
            else:
                class_hidden.fill(0)
        d_hidden += hidden

    def _through_attention(
        self, attention, keys, queries, d_context, grads: dict
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate the context gradient through attention to the keys and queries."""
        d_scores = _compute_attention_scores(keys, d_context)
        d_scores -= np.einsum("kwq,kwq->wq", d_scores, attention)
        d_scores *= attention
        causal_mask = self.distances >= 0
        np.add.at(
            grads["by_distance"],
            self.distances[causal_mask],
            (np.ones(len(keys), keys.dtype) @ d_scores)[causal_mask],
        )
        d_keys = attention.transpose(1, 0, 2) @ d_context
        d_keys += d_scores.transpose(1, 0, 2) @ queries
        return d_keys, (d_scores.transpose(1, 2, 0) @ keys).reshape(-1, keys.shape[2])

    def _named(self, params: np.ndarray) -> dict[str, np.ndarray]:
        spans = pairwise(accumulate(map(math.prod, self.shapes.values()), initial=0))
        return {
            name: params[slice(*next(spans))].reshape(shape)
            for name, shape in self.shapes.items()
        }


def _get_block_slices(length: int, max_size: int) -> list[slice]:
    """Split ``length`` into equal slices of up to about ``max_size``. The last may overlap the previous one."""
    n_blocks = math.ceil(length / max(max_size - max_size % RUN, RUN))
    size = math.ceil(length / n_blocks / RUN) * RUN
    return [
        slice(max(min(start, length - size), 0), start + size)
        for start in range(0, length, size)
    ]


def _blocked_matmul(
    left: np.ndarray, right: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``left @ right``, using blocks when one matrix is large and the other is small."""
    n_rows, n_columns = len(left), right.shape[1]
    if (
        left.size * n_columns <= MATMUL_BLOCK_OPS
        or min(left.size, right.size) > SMALL_MATRIX_THRESHOLD
    ):
        return np.matmul(left, right, out=out)
    out = np.empty((n_rows, n_columns), left.dtype) if out is None else out
    for block in _get_block_slices(
        max(n_rows, n_columns), MATMUL_BLOCK_OPS // min(left.size, right.size)
    ):
        if n_rows > n_columns:
            np.matmul(left[block], right, out=out[block])
        else:
            np.matmul(left, right[:, block], out=out[:, block])
    return out


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Scatter-add rows into ``table``; indices may repeat. A complex dtype view processes two columns per pass."""
    if table.shape[1] % 2 == 0:
        complex_dtype = np.result_type(table.dtype, np.complex64)
        table = table.view(complex_dtype)
        rows = rows.view(complex_dtype)
    for column, values in zip(table.T, rows.T, strict=True):
        np.add.at(column, indices, values)


def _compute_attention_scores(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute per-window dot products with shape (key, window, query), since NumPy reduces the first axis fastest."""
    scores = np.empty((keys.shape[1], *queries.shape[:2]), keys.dtype)
    queries_t = _transpose_contiguous(queries.reshape(-1, queries.shape[2])).reshape(
        -1, *queries.shape[:2]
    )
    np.matmul(keys, queries_t.transpose(1, 0, 2), out=scores.transpose(1, 0, 2))
    return scores


def _transpose_contiguous(matrices: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose. Small matrix multiplications are much slower on a transposed view."""
    return np.ascontiguousarray(matrices.mT)


def _softmax_inplace(scores: np.ndarray) -> None:
    """Apply softmax along the first axis, in place."""
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= 1 / scores.sum(axis=0)


def _compute_exp_logits(
    layer: np.ndarray, hidden_t: np.ndarray, target_idx: np.ndarray | None = None
) -> tuple:
    """Return ``exp2(logits)``, its column sums and the logits at ``target_idx``, max-shifting them if unstable."""
    for subtract_max in (False, True):
        logits = _blocked_matmul(layer, hidden_t)
        if subtract_max:
            logits -= logits.max(axis=0)
        target_logits = None if target_idx is None else logits.take(target_idx)
        exp_logits = np.exp2(logits, out=logits)
        sums = np.ones(len(exp_logits), exp_logits.dtype) @ exp_logits
        if not _is_numerically_unstable(sums):
            break
    return exp_logits, sums, target_logits


def _compute_logit_gradients(
    layer: np.ndarray, hidden_t: np.ndarray, target_idx: np.ndarray
) -> np.ndarray:
    """Return the cross-entropy gradient: column-wise base-2 softmax of ``layer @ hidden_t`` minus one-hot targets."""
    d_logits, sums, _ = _compute_exp_logits(layer, hidden_t)
    d_logits *= np.reciprocal(sums, out=sums)
    d_logits.ravel()[target_idx] -= 1
    return d_logits


def _is_numerically_unstable(sums: np.ndarray) -> bool:
    """Check whether any softmax denominator has overflowed or is too close to the float32 limits."""
    return not 1e-20 <= sums[sums.argmin()] <= sums[sums.argmax()] <= 1e20
