"""A character tagger in numpy: bidirectional LSTM with a linear-chain CRF on top.

Texts are sequences of character classes. Training minimises the CRF's negative log-likelihood with Adam; decoding
finds the best tag sequence with Viterbi. All functions work on a batch of equally long windows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def create(symbols: int, tags: int, hidden: int, seed: int = 0) -> Weights:
    rng = np.random.default_rng(seed)
    weights = {"out": rng.normal(0, 0.2, (2 * hidden, tags)), "out_bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
    for side in ("left", "right"):
        weights[f"{side}_in"] = rng.normal(0, 0.3, (symbols, 4 * hidden))
        weights[f"{side}_back"] = rng.normal(0, 0.3 / hidden**0.5, (hidden, 4 * hidden))
        weights[f"{side}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)  # remember at first
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(w: Weights, side: str, codes: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states [time, row, hidden] of one direction; ``keep`` also returns what the backward pass needs."""
    back, size = w[f"{side}_back"], w[f"{side}_back"].shape[0]
    table = w[f"{side}_in"] + w[f"{side}_bias"]
    h = c = np.zeros((codes.shape[0], size), np.float32)
    states, steps = np.empty((codes.shape[1], codes.shape[0], size), np.float32), []
    order = range(codes.shape[1]) if side == "left" else range(codes.shape[1] - 1, -1, -1)
    for t in order:
        z = table[codes[:, t]] + h @ back
        gates, new = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
        before, h_before = c, h
        c = gates[:, size:2 * size] * c + gates[:, :size] * new
        bent = np.tanh(c)
        h = states[t] = gates[:, 2 * size:] * bent
        if keep:
            steps.append((t, gates, new, before, bent, h_before))
    return states, steps


def scores(w: Weights, codes: np.ndarray) -> np.ndarray:
    """Tag scores [time, row, tag] of windows ``codes`` [row, time]."""
    states = np.concatenate([_lstm(w, side, codes, False)[0] for side in ("left", "right")], axis=2)
    return states @ w["out"] + w["out_bias"]


def decode(w: Weights, codes: np.ndarray) -> np.ndarray:
    """The best tag sequence per window, [row, time]."""
    emitted = scores(w, codes)
    best, came = emitted[0], []
    for step in emitted[1:]:
        paths = best[:, :, None] + w["moves"]
        came.append(paths.argmax(axis=1))
        best = paths.max(axis=1) + step
    tags = [best.argmax(axis=1)]
    rows = np.arange(len(codes))
    for origin in reversed(came):
        tags.append(origin[rows, tags[-1]])
    return np.stack(tags[::-1], axis=1)


def _lse(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def gradients(w: Weights, codes: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
    """Mean negative log-likelihood of the windows' ``tags`` and its gradient."""
    rows, length = codes.shape
    sides = {side: _lstm(w, side, codes, True) for side in ("left", "right")}
    states = np.concatenate([sides["left"][0], sides["right"][0]], axis=2)
    emitted, moves = states @ w["out"] + w["out_bias"], w["moves"]
    ahead, behind = [emitted[0]], [np.zeros_like(emitted[0])]
    for t in range(1, length):
        ahead.append(_lse(ahead[-1][:, :, None] + moves, 1) + emitted[t])
        behind.append(_lse(moves + (emitted[length - t] + behind[-1])[:, None, :], 2))
    behind.reverse()
    total = _lse(ahead[-1], 1)
    every, gold = np.arange(rows), tags.T
    wrong = np.exp(np.stack(ahead) + np.stack(behind) - total[:, None])
    loss = total.sum() - sum(emitted[t, every, gold[t]].sum() for t in range(length)) - moves[gold[:-1], gold[1:]].sum()
    for t in range(length):
        wrong[t, every, gold[t]] -= 1
    moved = np.zeros_like(moves)
    for t in range(1, length):
        pair = ahead[t - 1][:, :, None] + moves + (emitted[t] + behind[t])[:, None, :] - total[:, None, None]
        moved += np.exp(pair).sum(axis=0)
    np.subtract.at(moved, (gold[:-1].ravel(), gold[1:].ravel()), 1)
    grads = {"moves": moved, "out": np.einsum("trh,trk->hk", states, wrong), "out_bias": wrong.sum(axis=(0, 1))}
    down = wrong @ w["out"].T
    size = states.shape[2] // 2
    seen = np.eye(len(w["left_in"]), dtype=np.float32)[codes.T.ravel()]
    for side, part in (("left", down[:, :, :size]), ("right", down[:, :, size:])):
        back = w[f"{side}_back"]
        dzs, g_back = np.empty((length, rows, 4 * size), np.float32), np.zeros_like(back)
        dh = dc = np.zeros((rows, size), np.float32)
        for t, gates, new, before, bent, h_before in reversed(sides[side][1]):
            dh = dh + part[t]
            i, f, o = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
            dc = dc + dh * o * (1 - bent**2)
            dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)], axis=1)
            dzs[t] = dz
            g_back += h_before.T @ dz
            dh, dc = dz @ back.T, dc * f
        g_in = seen.T @ dzs.reshape(length * rows, -1)
        grads |= {f"{side}_in": g_in, f"{side}_back": g_back, f"{side}_bias": g_in.sum(axis=0)}
    return float(loss) / rows, {k: v / rows for k, v in grads.items()}


def train(w: Weights, codes: np.ndarray, tags: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.01, seed: int = 0) -> Weights:
    """Fit the weights to labelled windows."""
    rng, w = np.random.default_rng(seed), dict(w)
    mean, power = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step, last = 0, epochs * -(-len(codes) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(codes))
        for k in range(0, len(order), batch):
            step += 1
            pick = order[k:k + batch]
            _, grads = gradients(w, codes[pick], tags[pick])
            norm = max(1.0, float(np.sqrt(sum((g**2).sum() for g in grads.values()))) / 5)
            for name, g in grads.items():
                mean[name] = 0.9 * mean[name] + 0.1 * g / norm
                power[name] = 0.99 * power[name] + 0.01 * (g / norm) ** 2
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(power[name] / (1 - 0.99**step)) + 1e-6)
                w[name] = (w[name] - rate * (1 - 0.9 * step / last) * move).astype(np.float32)
    return w
