"""A linear-chain conditional random field (CRF) for binary sequence labelling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from barscreen.llm.network import minimise

_TRAINING_STEPS = 150
_REGULARISATION = 0.3


@dataclass(frozen=True)
class Chain:
    """CRF input with one row of ``features`` and one incoming edge type in ``edges`` per item.

    Edge type 0 marks the start of a sequence, so multiple sequences can be concatenated.
    """

    features: np.ndarray
    edges: np.ndarray


@dataclass(frozen=True)
class ChainModel:
    """A binary linear-chain CRF.

    The emission score for label 1 is ``features @ weights``. The transition score between
    adjacent items is ``transitions[edge, from, to]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, chain: Chain, labels: np.ndarray, num_edge_types: int) -> "ChainModel":
        """Fit a model by maximising the L2-regularised log-likelihood of the labelled sequences."""
        model = cls(np.zeros(chain.features.shape[1]), np.zeros((num_edge_types, 2, 2)))
        features = chain.features.astype(np.float64)
        labels = labels.astype(np.int64)
        observed = np.zeros((len(labels), 2, 2))
        observed[
            np.arange(len(labels)), np.roll(labels, 1) * (chain.edges > 0), labels
        ] = 1
        edge_one_hot = np.eye(num_edge_types)[chain.edges].T

        def compute_gradients() -> Sequence[np.ndarray]:
            residuals = model.pair_marginals(Chain(features, chain.edges)) - observed
            transition_grad = (edge_one_hot @ residuals.reshape(-1, 4)).reshape(
                -1, 2, 2
            )
            return (
                residuals[:, :, 1].sum(1) @ features + _REGULARISATION * model.weights,
                transition_grad + _REGULARISATION * model.transitions,
            )

        minimise(
            [model.weights, model.transitions],
            compute_gradients,
            _TRAINING_STEPS,
            rate=0.3,
        )
        return model

    def pair_marginals(self, chain: Chain) -> np.ndarray:
        """Compute (previous label, label) marginals with the forward-backward algorithm.

        The label preceding a sequence is taken to be 0. Each step is vectorised across sequences.
        """
        scores = self._scores(chain)
        potentials = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
        starts = np.flatnonzero(chain.edges == 0)
        lengths = np.diff(starts, append=len(potentials))
        indices_by_step = [
            starts[lengths > t] + t for t in range(1, lengths.max(initial=0))
        ]
        forward = np.tile([1.0, 0.0], (len(potentials), 1))
        backward = np.ones((len(potentials), 2))
        for idx in indices_by_step:
            forward[idx] = _normalise_rows(
                np.einsum("nf,nft->nt", forward[idx - 1], potentials[idx - 1])
            )
        for idx in reversed(indices_by_step):
            backward[idx - 1] = _normalise_rows(
                np.einsum("nft,nt->nf", potentials[idx], backward[idx])
            )
        joint = forward[:, :, None] * potentials * backward[:, None, :]
        return joint / joint.sum(axis=(1, 2), keepdims=True)

    def viterbi(self, chain: Chain) -> np.ndarray:
        """Return the most likely label sequence, breaking ties in favour of 0."""
        scores = self._scores(chain)
        # Ignore the previous label at each sequence start, so sequences are decoded independently.
        scores[chain.edges == 0, 1] = scores[chain.edges == 0, 0]
        margin, backpointers = 0.0, []
        for (score_00, score_01), (score_10, score_11) in scores.tolist():
            backpointers.append(
                (margin + score_10 > score_00, margin + score_11 > score_01)
            )
            margin = max(score_01, margin + score_11) - max(score_00, margin + score_10)
        labels = [margin > 0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return np.array(labels[-2::-1], bool)

    def _scores(self, chain: Chain) -> np.ndarray:
        scores = self.transitions[chain.edges]
        scores[:, :, 1] += (chain.features @ self.weights)[:, None]
        return scores


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
