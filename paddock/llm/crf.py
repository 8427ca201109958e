"""A linear-chain conditional random field with two tags, over many texts at once."""

from __future__ import annotations

import numpy as np


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Odds of tag 1 against tag 0 at every token: from the token alone, from all up to it, from all after it.

    ``scores`` holds the tokens' scores for tag 1 against tag 0, text after text; ``lengths`` the number
    of tokens of each text; ``moves[i, j]`` the score of tag j after tag i. Texts advance side by side,
    the longest first, so each step is one array operation over all texts that still have tokens.
    """
    lengths = np.asarray(lengths, np.int64)
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    (t00, t01), (t10, t11) = np.exp(moves)
    odds = np.exp(np.clip(scores, -30, 30))
    ahead, behind = odds.copy(), np.ones(len(odds))
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts longer than the step
    for step in range(1, steps):
        at = starts[:active[step]] + step
        last = ahead[at - 1]
        ahead[at] *= (t01 + last * t11) / (t00 + last * t10)
    for step in range(steps - 1, 0, -1):
        at = starts[:active[step]] + step
        later = odds[at] * behind[at]
        behind[at - 1] = (t10 + t11 * later) / (t00 + t01 * later)
    return odds, ahead, behind


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The probability of tag 1 at every token, given its whole text."""
    _, ahead, behind = forward_backward(scores, lengths, moves)
    both = ahead * behind
    return both / (1 + both)


def fit(features: np.ndarray, tags: np.ndarray, n_features: int, stretch: int = 32, untagged: int = 8,
        rounds: int = 60, rate: float = 0.5, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights of token features and of tag moves that make the given tags likeliest.

    ``features`` has a row of feature numbers per token; number 0 stands for no feature. For fitting only,
    the tokens are cut into chains of ``stretch`` tokens, and of chains without tag 1 every eighth (``untagged``)
    is used. Gradient ascent with a step size per weight.
    """
    weights, moves = np.zeros(n_features), np.zeros((2, 2))
    chains = len(tags) // stretch
    rows = np.arange(chains * stretch).reshape(chains, stretch)
    rows = rows[tags[rows].any(axis=1) | (np.arange(chains) % untagged == 0)].ravel()
    features, tags = features[rows], tags[rows]
    bias, n = -3.0, len(tags)
    lengths = np.full(n // stretch, stretch)
    later = np.ones(n, bool)
    later[np.cumsum(lengths) - lengths] = False
    later = np.flatnonzero(later)
    seen = np.bincount(2 * tags[later - 1] + tags[later], minlength=4).reshape(2, 2)
    squares, move_squares = np.full(n_features, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        odds, ahead, behind = forward_backward(weights[features].sum(axis=1) + bias, lengths, moves)
        p = ahead * behind / (1 + ahead * behind)
        slope = np.bincount(features.ravel(), np.repeat(tags - p, features.shape[1]), n_features) / n - decay * weights
        slope[0] = 0
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
        t, from_, to = np.exp(moves), ahead[later - 1], odds[later] * behind[later]
        pairs = np.stack([t[0, 0] + 0 * to, t[0, 1] * to, t[1, 0] * from_, t[1, 1] * from_ * to])
        slope = (seen - (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)) / n - decay * moves
        move_squares += slope**2
        moves += 0.2 * rate * slope / np.sqrt(move_squares)
    weights[0] = bias
    return weights, moves
