"""A small causal self-attention model in numpy, over classes of subword ids.

One attention head reads a window of ids and predicts the class of the next one;
the id within its class follows its share of the training corpus.  So every text
has a proper probability, while a prediction costs as many outputs as there are
classes, not ids.
"""

from __future__ import annotations

import numpy as np

#: Ids read at once, and how many of them a window shares with the one before.
WINDOW, OVERLAP = 32, 8


def window_places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts of these sizes, laid end to end: places, which exist, and which are scored here.

    Each place is scored in exactly one window, and past the first window with at
    least ``OVERLAP`` ids before it.
    """
    step = WINDOW - OVERLAP
    counts = np.maximum(1, -(-(sizes - OVERLAP) // step))
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    within = (number * step)[:, None] + np.arange(WINDOW)
    real = within < sizes[text][:, None]
    scored = real & ((number == 0)[:, None] | (np.arange(WINDOW) >= OVERLAP))
    starts = np.cumsum(sizes) - sizes
    return np.where(real, starts[text][:, None] + within, 0), real, scored


def _exp(x: np.ndarray, mask: np.ndarray | None = None) -> np.ndarray | float:
    """Exponentials in place, 0 outside of ``mask``; returns what was subtracted first: nothing, while no value can overflow or vanish."""
    top = 0.0
    if x.size and max(x.max(), -x.min()) > 60:
        if mask is not None:
            x += np.where(mask, 0, -np.inf).astype(x.dtype)
        top = x.max(-1)
        x -= top[..., None]
    np.exp(x, out=x)
    if mask is not None:
        x *= mask
    return top


class Adam:
    """Running means of slopes and of their squares, which set the size of each step."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.first, self.second = np.zeros((2, sum(w.size for w in weights.values())), np.float32)
        self.steps = 0.0

    def step(self, weights: dict[str, np.ndarray], slopes: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        g = np.concatenate([slopes[name].ravel() for name in weights])
        self.first += 0.1 * (g - self.first)
        self.second += 0.01 * (g * g - self.second)
        change = rate * (self.first / (1 - 0.9**self.steps)) / (np.sqrt(self.second / (1 - 0.99**self.steps)) + 1e-8)
        at = 0
        for w in weights.values():
            w -= change[at : at + w.size].reshape(w.shape)
            at += w.size


class Model:
    """Weights are a dict of arrays: ``e`` classes, ``p`` places, ``q k v`` attention, ``a b`` hidden layer, ``o c`` output."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def new(cls, classes: int, width: int, shares: np.ndarray, seed: int = 7) -> Model:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        return cls({
            "e": rng.normal(0, 1, (classes + 1, width)).astype(np.float32), "p": draw(WINDOW, width), "q": draw(width, width), "k": draw(width, width), "v": draw(width, width),
            "a": draw(2 * width, 2 * width), "b": np.zeros(2 * width, np.float32), "o": draw(2 * width, classes) * 0.1, "c": np.log(shares).astype(np.float32),
        })

    def attend(self, read: np.ndarray) -> tuple[np.ndarray, ...]:
        """What the hidden layer reads at each place of ``read``, windows of classes; then queries, keys, values and attention."""
        w = self.weights
        width = w["e"].shape[1]
        x = w["e"][read]
        x += w["p"]
        qkv = x.reshape(-1, width) @ np.concatenate([w["q"], w["k"], w["v"]], 1)
        q, k, v = (qkv.reshape(*read.shape, -1)[..., at : at + width] for at in (0, width, 2 * width))
        q *= x.dtype.type(width**-0.5)
        seen = q @ k.transpose(0, 2, 1)
        _exp(seen, _PAST)
        seen /= (seen @ np.ones(WINDOW, seen.dtype))[..., None]
        return np.concatenate([x, seen @ v], -1).reshape(-1, 2 * width), q, k, v, seen

    def outputs(self, both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer and the logits of all classes."""
        w = self.weights
        hidden = both @ w["a"]
        hidden += w["b"]
        np.maximum(hidden, 0, out=hidden)
        logits = hidden @ w["o"]
        logits += w["c"]
        return hidden, logits

    def forward(self, read: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class probabilities after each id of ``read``, and the hidden layer."""
        hidden, d = self.outputs(self.attend(read)[0])
        _exp(d)
        return (d / d.sum(-1, keepdims=True)).reshape(*read.shape, -1), hidden

    def log_probabilities(self, classes: np.ndarray, sizes: np.ndarray, at_once: int = 32) -> np.ndarray:
        """Natural log probability of each class given those before it in its text.

        Outputs are computed only at the places that a window scores.
        """
        out = np.zeros(len(classes), np.float64)
        places, _, scored = window_places(sizes)
        before = _shifted(classes, sizes, len(self.weights["c"]))
        for at in range(0, len(places), at_once):
            part = places[at : at + at_once]
            rows = np.flatnonzero(scored[at : at + at_once])
            mine = part.ravel()[rows]
            logits = self.outputs(self.attend(before[part])[0][rows])[1]
            own = logits[np.arange(len(rows)), classes[mine]]
            top = _exp(logits)
            out[mine] = own - top - np.log(logits @ np.ones(logits.shape[1], logits.dtype))
        return out

    def train(self, classes: np.ndarray, sizes: np.ndarray, adam: Adam, rate: float, at_once: int = 64, seed: int = 7) -> int:
        """One pass over all windows in random order; returns how many places were learnt from."""
        places, _, scored = window_places(sizes)
        before = _shifted(classes, sizes, len(self.weights["c"]))
        order = np.random.default_rng(seed).permutation(len(places))
        for rows in np.array_split(order, -(-len(order) // at_once)) if len(order) else ():
            adam.step(self.weights, self.slopes(before[places[rows]], classes[places[rows]], scored[rows]), rate)
        return int(scored.sum())

    def slopes(self, read: np.ndarray, wanted: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean loss over the scored places, at which alone outputs are computed."""
        w = self.weights
        rows = np.flatnonzero(scored)
        both, q, k, v, seen = self.attend(read)
        width, mine = q.shape[-1], both[rows]
        hidden, d = self.outputs(mine)
        _exp(d)
        # Rows of ``d`` stay as large as their exponentials; what meets them is scaled instead.
        total = d @ np.ones(d.shape[1], d.dtype)
        d[np.arange(len(rows)), wanted.ravel()[rows]] -= total
        scale = 1 / (total * max(1, len(rows)))
        out = {"o": (hidden * scale[:, None]).T @ d, "c": scale @ d}
        d = d @ w["o"].T
        d *= scale[:, None]
        d *= hidden > 0
        out |= {"a": mine.T @ d, "b": d.sum(0)}
        below = np.zeros_like(both)
        below[rows] = d @ w["a"].T
        dx, da = below[:, :width], below.reshape(*read.shape, -1)[..., width:]
        dqkv = np.empty((*read.shape, 3 * width), both.dtype)
        dq, dk, dv = (dqkv[..., at : at + width] for at in (0, width, 2 * width))
        np.matmul(seen.transpose(0, 2, 1), da, out=dv)
        ds = da @ v.transpose(0, 2, 1)
        ds *= seen
        seen *= (ds @ np.ones(WINDOW, ds.dtype))[..., None]
        ds -= seen
        np.matmul(ds, k, out=dq)
        dq *= both.dtype.type(width**-0.5)
        np.matmul(ds.transpose(0, 2, 1), q, out=dk)
        flat = dqkv.reshape(-1, 3 * width)
        out["q"], out["k"], out["v"] = np.split(both[:, :width].T @ flat, 3, 1)
        dx = dx + flat @ np.concatenate([w["q"], w["k"], w["v"]], 1).T
        out["p"] = dx.reshape(*read.shape, width).sum(0)
        order = np.argsort(read.ravel(), kind="stable")
        found, starts = np.unique(read.ravel()[order], return_index=True)
        out["e"] = np.zeros_like(w["e"])
        out["e"][found] = np.add.reduceat(dx[order], starts)
        return out


def packed(model: Model, adam: Adam) -> np.ndarray:
    """All numbers of a model in training as one row, so that rows of several can be averaged."""
    return np.concatenate([*(a.ravel() for a in model.weights.values()), adam.first, adam.second, [adam.steps]]).astype(np.float64)


def unpacked(row: np.ndarray, like: Model) -> tuple[Model, Adam]:
    """What :func:`packed` made a row of; ``like`` has the shapes."""
    model, at = Model({k: v.copy() for k, v in like.weights.items()}), 0
    adam = Adam(model.weights)
    for a in (*model.weights.values(), adam.first, adam.second):
        a[...] = row[at : at + a.size].reshape(a.shape)
        at += a.size
    adam.steps = float(row[at])
    return model, adam


#: Which places of a window each place may look at.
_PAST = np.tril(np.ones((WINDOW, WINDOW), np.float32))


def _shifted(classes: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """What the model reads before each place: the class before it, or the start sign."""
    before = np.roll(classes, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = start
    return before
