"""A per-account latent class model: each persona (mixture component) has a categorical distribution over every trait.

The mixture is fitted by expectation-maximization (EM). Model selection accesses the data only through
`SufficientStatistics`, which are additive over any partitioning of the rows, so it finds the same personas whether an
account is processed by one task or distributed across many.

Most accounts have only a few rows, so each step is vectorized over a batch of accounts. Count and probability matrices
have one row per persona and one column per (account, value) pair. Accounts are fitted independently.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SMOOTHING = 0.1
# EM has converged when an iteration improves the log-likelihood per unit of weight by less than this.
_TOLERANCE = 1e-4


class SufficientStatistics(NamedTuple):
    """The log-likelihood of each account (`fit`) and the expected weighted counts by persona and value (`counts`)."""

    fit: np.ndarray
    counts: np.ndarray


class Vocabulary:
    """Assigns column indices to the trait values of a batch of accounts.

    Each account starts with a constant value shared by all its rows, followed by the values of its traits. `sizes` has
    one row per account: 1 for the constant value, then the cardinality of each trait.
    """

    def __init__(self, sizes: np.ndarray) -> None:
        self.sizes = sizes
        self.lengths = sizes.sum(axis=1)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.account_of = np.repeat(np.arange(len(sizes)), self.lengths)
        self.trait_of = np.repeat(np.arange(sizes.size), sizes.ravel())

    @classmethod
    def of(cls, trait_values: Mapping[str, Sequence[str]]) -> "Vocabulary":
        """Build the vocabulary for a single account from the values of each trait."""
        return cls(np.array([[1, *map(len, trait_values.values())]]))

    def __len__(self) -> int:
        return len(self.trait_of)

    def chances(self, counts: np.ndarray) -> np.ndarray:
        """M-step: return each persona's mixing weight and value probabilities, with probability 1 for unknown values."""
        counts = counts + _SMOOTHING
        totals = np.array(
            [
                np.bincount(self.trait_of, persona_counts)[self.trait_of]
                for persona_counts in counts
            ]
        )
        totals[:, self.firsts] = counts[:, self.firsts].sum(axis=0)
        return np.column_stack([counts / totals, np.ones(len(counts))])

    def penalty(self, counts: np.ndarray) -> np.ndarray:
        """Return the Akaike information criterion (AIC) penalty, in log-likelihood, for personas beyond the first.

        A trait that barely differs between personas is better modelled by one pooled distribution, so its penalty is
        capped at the log-likelihood gain it contributed.
        """
        n_extra_personas = len(counts) - 1
        persona_probs = self.chances(counts)[:, :-1]
        pooled_probs = self.chances(counts.sum(axis=0, keepdims=True))[:, :-1]
        gains = np.bincount(
            self.trait_of,
            (counts * np.log(persona_probs / pooled_probs)).sum(axis=0),
            self.sizes.size,
        )
        n_free_params = np.maximum(self.sizes - 1, 0)
        return n_extra_personas + np.clip(
            gains.reshape(self.sizes.shape), 0, n_extra_personas * n_free_params
        ).sum(axis=1)


class Accounts(Protocol):
    """The data interface required for model fitting."""

    vocabulary: Vocabulary

    def only(self, mask: np.ndarray) -> "Accounts":
        """Return the accounts selected by a boolean mask, which must select at least one."""

    def expectation(self, probs: np.ndarray) -> SufficientStatistics:
        """E-step: distribute each row's weight across the personas by posterior probability."""


class CodedRows(NamedTuple):
    """An in-memory implementation of `Accounts`.

    `codes` holds each row's vocabulary index for every trait. Unknown values are encoded as `len(vocabulary)`.
    """

    vocabulary: Vocabulary
    codes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, table: pa.Table, trait_values: Mapping[str, Sequence[str]]
    ) -> "CodedRows":
        """Encode a table with a `weight` column as a single account, given the values of each trait."""
        vocabulary = Vocabulary.of(trait_values)
        codes = [np.zeros(len(table), np.int64)]
        for offset, (trait, categories) in zip(
            np.cumsum(vocabulary.sizes), trait_values.items()
        ):
            indices = (
                pc.index_in(table[trait], pa.array(sorted(categories), pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
            codes.append(np.where(indices < 0, len(vocabulary), offset + indices))
        return cls(vocabulary, np.array(codes), table["weight"].to_numpy())

    def divided(self, account_indices: np.ndarray) -> "CodedRows":
        """Partition the rows by zero-based account index. Each account's vocabulary has only the values in its rows."""
        vocab_size = len(self.vocabulary)
        n_traits = len(self.codes)
        is_known = self.codes < vocab_size
        unique_keys, new_codes = np.unique(
            (account_indices.astype(np.int64) * vocab_size + self.codes)[is_known],
            return_inverse=True,
        )
        codes = np.full_like(self.codes, len(unique_keys))
        codes[is_known] = new_codes
        sizes = np.zeros((account_indices.max() + 1, n_traits), np.int64)
        np.add.at(
            sizes,
            (
                unique_keys // vocab_size,
                self.vocabulary.trait_of[unique_keys % vocab_size],
            ),
            1,
        )
        return CodedRows(Vocabulary(sizes), codes, self.weights)

    def only(self, mask: np.ndarray) -> "CodedRows":
        if mask.all():
            return self
        value_mask = np.append(mask[self.vocabulary.account_of], True)
        row_indices = np.flatnonzero(value_mask[self.codes[0]])
        codes = (np.cumsum(value_mask) - 1)[self.codes.take(row_indices, axis=1)]
        return CodedRows(
            Vocabulary(self.vocabulary.sizes[mask]), codes, self.weights[row_indices]
        )

    def expectation(self, probs: np.ndarray) -> SufficientStatistics:
        joint = self._joint(probs)
        likelihood = joint.sum(axis=0)
        counts = [
            np.bincount(
                self.codes.ravel(),
                np.tile(weighted_posteriors, len(self.codes)),
                probs.shape[1],
            )[:-1]
            for weighted_posteriors in joint * (self.weights / likelihood)
        ]
        log_likelihood = np.bincount(
            self.vocabulary.account_of[self.codes[0]], self.weights * np.log(likelihood)
        )
        return SufficientStatistics(log_likelihood, np.array(counts))

    def likeliest_personas(
        self, probs: np.ndarray, group_starts: np.ndarray
    ) -> pa.Array:
        """Return the 1-based persona with the highest summed posterior for each contiguous group of rows."""
        joint = self._joint(probs)
        posterior_sums = np.add.reduceat(
            joint / joint.sum(axis=0), group_starts, axis=1
        )
        return pa.array(posterior_sums.argmax(axis=0) + 1, pa.int32())

    def _joint(self, probs: np.ndarray) -> np.ndarray:
        return np.array(
            [persona_probs.take(self.codes).prod(axis=0) for persona_probs in probs]
        )


def fit_personas(accounts: Accounts) -> np.ndarray:
    """Fit each account's personas and return their probabilities, ordered by descending mixing weight.

    Starting from one persona, each is greedily split in two for as long as that lowers the AIC. An account with
    homogeneous behaviour, or too few plays to justify a split, keeps a single persona. Accounts with fewer personas
    than others are padded with personas whose mixing weight is 0.
    """
    vocabulary = accounts.vocabulary
    log_likelihood, counts = _run_em(accounts, np.ones((1, len(vocabulary))))
    best_scores = log_likelihood - vocabulary.penalty(counts)
    n_personas = np.ones(len(best_scores), int)
    n_finalized = np.zeros(len(best_scores), int)
    n_attempts = np.zeros(len(best_scores), int)
    while (is_active := n_finalized < n_personas).any():
        min_personas = n_personas[is_active].min()
        in_batch = is_active & (n_personas == min_personas)
        batch = accounts.only(in_batch)
        batch_column_mask = in_batch[vocabulary.account_of]
        initial_counts = _split_persona(
            batch.vocabulary,
            counts[:min_personas, batch_column_mask],
            n_finalized[in_batch],
            n_attempts[in_batch],
        )
        split_stats = _run_em(batch, initial_counts)
        scores = np.full(len(best_scores), -np.inf)
        scores[in_batch] = split_stats.fit - batch.vocabulary.penalty(
            split_stats.counts
        )
        improved = scores > best_scores
        if improved.any():
            improved_column_mask = improved[vocabulary.account_of]
            counts = np.pad(
                counts, [(0, max(min_personas + 1 - len(counts), 0)), (0, 0)]
            )
            counts[: min_personas + 1, improved_column_mask] = split_stats.counts[
                :, improved_column_mask[batch_column_mask]
            ]
        best_scores = np.maximum(best_scores, scores)
        n_personas += improved
        n_finalized += in_batch & ~improved
        n_attempts += in_batch

    persona_exists = np.arange(len(counts))[:, None] < n_personas
    counts[:, vocabulary.firsts] = np.where(
        persona_exists, counts[:, vocabulary.firsts], -_SMOOTHING
    )
    order = np.argsort(-counts[:, vocabulary.firsts].round(6), axis=0, kind="stable")
    return vocabulary.chances(
        np.take_along_axis(counts, order[:, vocabulary.account_of], axis=0)
    )


def _split_persona(
    vocabulary: Vocabulary,
    counts: np.ndarray,
    persona_indices: np.ndarray,
    n_attempts: np.ndarray,
) -> np.ndarray:
    """Move a random fraction of one persona's counts to a new persona, for each account.

    Every account draws from the same seeded random sequence.
    """
    account_indices = vocabulary.account_of
    columns = np.arange(len(vocabulary))
    draw_indices = (
        columns
        + (n_attempts * (vocabulary.lengths - 1) - vocabulary.firsts)[account_indices]
    )
    draw_indices[vocabulary.firsts] = 0
    moved_counts = (
        counts[persona_indices[account_indices], columns]
        * np.append(0.5, np.random.default_rng(0).random(draw_indices.max()))[
            draw_indices
        ]
    )
    split_counts = np.vstack([counts, moved_counts])
    split_counts[persona_indices[account_indices], columns] -= moved_counts
    return split_counts


def _run_em(accounts: Accounts, initial_counts: np.ndarray) -> SufficientStatistics:
    """Run EM from `initial_counts`, removing each account from the batch as soon as it converges."""
    stats = SufficientStatistics(
        np.full(len(accounts.vocabulary.sizes), -np.inf), initial_counts.copy()
    )
    active_indices = np.arange(len(stats.fit))
    active_columns = np.arange(initial_counts.shape[1])
    while True:
        vocabulary = accounts.vocabulary
        step_stats = accounts.expectation(
            vocabulary.chances(stats.counts.take(active_columns, axis=1))
        )
        improved = step_stats.fit - stats.fit[
            active_indices
        ] > _TOLERANCE * step_stats.counts[:, vocabulary.firsts].sum(axis=0)
        stats.fit[active_indices], stats.counts[:, active_columns] = step_stats
        if not improved.any():
            return stats
        accounts = accounts.only(improved)
        active_indices = active_indices[improved]
        active_columns = active_columns[improved[vocabulary.account_of]]
