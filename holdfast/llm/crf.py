"""A linear-chain conditional random field (Lafferty et al., 2001) on NumPy arrays.

Tokens are indices into a binary feature matrix with one row per token type. A label's emission
score sums the weighted features of all tokens within ``CONTEXT_RADIUS``. Type 0 is the padding
between texts. Label 0 means "outside any span" and is always assigned to padding.

Every other label represents one position in a span. Position 0 may follow any label, while later
positions may only follow the preceding label. This limits spans to the lengths seen in training,
whereas a single "inside" label could repeat across hundreds of similar words.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from holdfast.llm.optimisers import minimise

CONTEXT_RADIUS = 2
PADDING = OUTSIDE = 0

_OFFSETS = range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
_IMPOSSIBLE, _NEGLIGIBLE = -1e4, -200
_ROUNDING = 1e-2
_TOKENS_PER_ROW = 96
_TOKENS_AT_ONCE = 2**13


@dataclass(frozen=True)
class ChainModel:
    """A CRF with ``weights[offset, feature, label]`` and ``transitions[label, next_label]``."""

    positions: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tokens: np.ndarray,
        labels: np.ndarray,
        positions: np.ndarray,
        penalty: float = 0.1,
        steps: int = 100,
    ) -> "ChainModel":
        """Maximise the L2-penalised likelihood of a flat array of tokens, padded at both ends."""
        allowed = (positions == 0) | np.eye(len(positions), k=1, dtype=bool)
        shape = (len(_OFFSETS), features.shape[1], len(allowed))
        indices = _to_padded_rows(tokens)
        tokens, labels = tokens[indices], labels[indices]

        def build_model(params: np.ndarray) -> ChainModel:
            trans = params[: allowed.size].reshape(allowed.shape)
            weights = params[allowed.size :]
            return cls(
                positions, weights.reshape(shape), np.where(allowed, trans, _IMPOSSIBLE)
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, weight_grad, trans_grad = build_model(params).loss(
                features, tokens, labels
            )
            gradient = np.append(trans_grad * allowed, weight_grad) + penalty * params
            return loss + penalty / 2 * params @ params, gradient

        return build_model(
            minimise(objective, np.zeros(allowed.size + math.prod(shape)), steps)
        )

    def emissions(
        self, features: np.ndarray, tokens: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes emission scores at indices of a flat, padded array."""
        tables = (features @ self.weights).astype(np.float32)
        tables[CONTEXT_RADIUS, PADDING, OUTSIDE + 1 :] = _IMPOSSIBLE

        def scores_at(indices: np.ndarray) -> np.ndarray:
            scores = np.zeros((*indices.shape, len(self.positions)), np.float32)
            for table, offset in zip(tables, _OFFSETS):
                scores += table.take(tokens.take(indices + offset, mode="clip"), axis=0)
            return scores

        return scores_at

    def loss(
        self, features: np.ndarray, tokens: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood and gradients of padded rows by forward-backward."""
        indices = np.arange(tokens.size).reshape(tokens.shape)
        scores = self.emissions(features, tokens.ravel())(indices).astype(float)
        scores -= scores.max(axis=2, keepdims=True)
        exp_scores = np.exp(np.maximum(scores, _NEGLIGIBLE)).swapaxes(0, 1)
        exp_trans = np.exp(self.transitions)
        forward = exp_scores.copy()
        backward = np.ones(exp_scores.shape)
        scales = np.ones((*exp_scores.shape[:2], 1))
        trans_grad = np.zeros(exp_trans.shape)
        for t in range(1, len(exp_scores)):
            forward[t] *= forward[t - 1] @ exp_trans
            scales[t] = forward[t].sum(axis=1, keepdims=True)
            forward[t] /= scales[t]
        for t in reversed(range(1, len(exp_scores))):
            message = backward[t] * exp_scores[t] / scales[t]
            backward[t - 1] = message @ exp_trans.T
            trans_grad += (forward[t - 1].T @ message) * exp_trans
        gold_pairs = labels[:, :-1], labels[:, 1:]
        np.subtract.at(trans_grad, gold_pairs, 1)
        gold_score = np.take_along_axis(scores, labels[..., None], 2).sum()
        gold_score += self.transitions[gold_pairs].sum()

        valid = np.flatnonzero(tokens != PADDING)
        errors = (forward * backward).swapaxes(0, 1).reshape(tokens.size, -1)[valid]
        errors[np.arange(len(valid)), labels.ravel()[valid]] -= 1
        grad_by_type = [
            [
                np.bincount(tokens.ravel()[valid + offset], err, len(features))
                for err in errors.T
            ]
            for offset in _OFFSETS
        ]
        weight_grad = (np.array(grad_by_type) @ features).swapaxes(1, 2)
        return np.log(scales).sum() - gold_score, weight_grad, trans_grad

    def decode(self, features: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the most likely labels for a flat array of tokens, padded at both ends.

        Tokens that are provably outside any span split the chain into independent segments, which
        are batched by length for Viterbi decoding.
        """
        scores_at = self.emissions(features, tokens)
        is_candidate = np.zeros(len(tokens), bool)
        for start in range(0, len(tokens), _TOKENS_AT_ONCE):
            stop = min(start + _TOKENS_AT_ONCE + self.positions.max(), len(tokens))
            is_candidate[start:stop] |= self._may_be_inside(
                scores_at(np.arange(start, stop))
            )
        boundaries = np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        starts = boundaries[::2]
        lengths = np.diff(boundaries)[::2]

        labels = np.full(len(tokens), OUTSIDE, np.int16)
        widths = 2 ** np.ceil(np.log2(lengths + 1)).astype(int)
        for width in np.unique(widths):
            bucket = np.flatnonzero(widths == width)
            batch_size = max(_TOKENS_AT_ONCE // width, 1)
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                mask = np.arange(width) < lengths[batch, None]
                indices = (starts[batch, None] + np.arange(width)) * mask
                labels[indices[mask]] = viterbi(scores_at(indices), self.transitions)[
                    mask
                ]
        return labels

    def _may_be_inside(self, scores: np.ndarray) -> np.ndarray:
        """Flag tokens in any span that could outscore "outside", given best-case neighbours."""
        trans = self.transitions
        is_start = self.positions == 0
        entry_gain = (trans - trans[:, [OUTSIDE]]).max(axis=0)
        exit_gain = (trans - trans[OUTSIDE])[:, is_start].max(axis=1)
        margins = (scores - scores[:, [OUTSIDE]]).T
        is_candidate = np.zeros(len(scores), bool)
        for label, position in list(enumerate(self.positions))[OUTSIDE + 1 :]:
            if position == 0:
                gain = margins[label] + entry_gain[label]
            else:
                trans_gain = trans[label - 1, label] - trans[OUTSIDE, OUTSIDE]
                gain = gain[:-1] + trans_gain + margins[label, position:]
            starts = np.flatnonzero(gain > -exit_gain[label] - _ROUNDING)
            is_candidate[starts[:, None] + np.arange(position + 1)] = True
        return is_candidate


def _to_padded_rows(tokens: np.ndarray) -> np.ndarray:
    """Split token indices at padding tokens into rows of similar length, padded with index 0."""
    pad_indices = np.flatnonzero(tokens == PADDING)
    starts = pad_indices[
        np.unique(pad_indices // _TOKENS_PER_ROW, return_index=True)[1]
    ]
    lengths = np.diff(starts, append=len(tokens))
    offsets = np.arange(-CONTEXT_RADIUS, lengths.max() + CONTEXT_RADIUS)
    return (starts[:, None] + offsets) * ((offsets >= 0) & (offsets < lengths[:, None]))


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode a batch of sequences that each follow an outside token. Ties go to the lower label."""
    batch_size, length, _ = scores.shape
    best_scores = transitions[OUTSIDE] + scores[:, 0]
    backpointers = np.zeros(scores.shape, np.int16)
    for t in range(1, length):
        candidates = best_scores[:, None, :] + transitions.T
        backpointers[:, t] = candidates.argmax(axis=2)
        best_scores = candidates.max(axis=2) + scores[:, t]
    labels = np.empty((batch_size, length), np.int16)
    labels[:, -1] = best_scores.argmax(axis=1)
    for t in reversed(range(1, length)):
        labels[:, t - 1] = backpointers[np.arange(batch_size), t, labels[:, t]]
    return labels
