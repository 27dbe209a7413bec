"""A small gated recurrent language model in numpy.

The output softmax is factored: first the class of the next token, then the token
within its class, so a step costs the number of classes and the size of one class
and not the size of the vocabulary. Tokens are numbered by falling frequency and
`CLASS_SIZE` neighbours form a class. Token 0 ends a document and precedes its
first word.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
CLASS_SIZE = 32
END = 0
WINDOW = 16  # steps that gradients flow back through
STREAMS = (16, 256)  # fewest and most token streams trained side by side
STREAM_TOKENS = 4096  # length of a stream, as far as their number allows
SCORED = 32_768  # states whose next token is scored at once


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, written over `x`."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _row_sums(x: np.ndarray) -> np.ndarray:
    return x @ np.ones(x.shape[1], x.dtype)  # for short rows much faster than sum(axis=1)


def _softmax(x: np.ndarray) -> np.ndarray:
    """Shares of each row, written over `x`. States lie between -1 and 1, so no exponent gets large."""
    np.exp(x, out=x)
    x /= _row_sums(x)[:, None]
    return x


def _order(numbers: np.ndarray, end: int) -> np.ndarray:
    """Stable order of numbers below `end`; short integers are sorted much faster."""
    return np.argsort(numbers.astype(np.min_scalar_type(end)), kind="stable")


class RecurrentModel:
    """Weights by name in `weights`; all of them in one vector by `packed`."""

    def __init__(self, counts: np.ndarray, seed: int = 11):
        """Start at the frequencies `counts` of the tokens, whatever came before."""
        classes = -(-len(counts) // CLASS_SIZE)
        padded = np.full(classes * CLASS_SIZE, 1e-6)
        padded[: len(counts)] = counts + 1e-3
        by_class = padded.reshape(classes, CLASS_SIZE)
        rng = np.random.default_rng(seed)
        self.weights = {
            "input": rng.normal(0, 0.1, (classes * CLASS_SIZE, 3 * HIDDEN)),
            "gates": rng.normal(0, 0.1, (HIDDEN, 2 * HIDDEN)),
            "state": rng.normal(0, 0.1, (HIDDEN, HIDDEN)),
            "class": np.zeros((HIDDEN, classes)),
            "class_bias": np.log(by_class.sum(axis=1) / by_class.sum()),
            "token": np.zeros((classes, CLASS_SIZE, HIDDEN)),
            "token_bias": np.log(by_class / by_class.sum(axis=1, keepdims=True)),
        }
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def packed(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def unpack(self, values: np.ndarray) -> None:
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = values[at : at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def step(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next state after reading `tokens`, and what its gradient needs."""
        w = self.weights
        given = w["input"].take(tokens, axis=0)
        gates = state @ w["gates"]
        gates += given[:, : 2 * HIDDEN]
        gates = _sigmoid(gates)
        reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
        inner = state @ w["state"]
        new = reset * inner
        new += given[:, 2 * HIDDEN :]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, reset, keep, inner, new

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each next token."""
        w = self.weights
        order = _order(targets // CLASS_SIZE, len(w["class_bias"]))
        states, targets = states[order], targets[order]
        classes, own = np.divmod(targets, CLASS_SIZE)
        logits = states @ w["class"] + w["class_bias"]
        found = logits[np.arange(len(targets)), classes] - np.log(_row_sums(np.exp(logits)))
        bounds = np.searchsorted(classes, np.arange(len(w["class_bias"]) + 1))
        for c in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[c], bounds[c + 1])
            logits = states[part] @ w["token"][c].T + w["token_bias"][c]
            found[part] += logits[np.arange(len(logits)), own[part]] - np.log(_row_sums(np.exp(logits)))
        result = np.empty_like(found)
        result[order] = found
        return result

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """Log-likelihood of whole documents, each a row of tokens with END as its last.

        All documents advance together, the longest first, and each carries its
        state from its first token to its last.
        """
        lengths = np.array([len(d) for d in documents])
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        tokens = np.concatenate([documents[i] for i in order])
        base = np.cumsum(lengths) - lengths
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        totals = np.zeros(len(documents))
        state = np.zeros((len(documents), HIDDEN), np.float32)
        before = np.full(len(documents), END)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = 0
        for place, n in enumerate(active):
            state = self.step(before[:n], state[:n])[0]
            before = tokens[base[:n] + place]
            held.append((state, before))
            waiting += n
            if waiting >= SCORED or place == len(active) - 1:
                found = self.log_probabilities(np.concatenate([s for s, _ in held]), np.concatenate([t for _, t in held]))
                rows = np.concatenate([np.arange(len(t)) for _, t in held])
                totals += np.bincount(rows, found, len(documents))
                held, waiting = [], 0
        result = np.empty_like(totals)
        result[order] = totals
        return result

    def train(self, tokens: np.ndarray, rate: float = 0.2) -> None:
        """One pass of truncated backpropagation through documents laid end to end.

        The row is cut into parallel streams. Their state passes from window to
        window, while gradients stop at the start of a window. The last stream is
        filled up from the start of the row, so that no token is left out.
        """
        if len(tokens) < 2:
            return
        streams = min(max(len(tokens) // STREAM_TOKENS, STREAMS[0]), STREAMS[1])
        steps = -(-(len(tokens) - 1) // streams)
        missing = steps * streams + 1 - len(tokens)
        tokens = np.concatenate([tokens, np.resize(tokens[1:], missing)])
        given = tokens[: steps * streams].reshape(streams, steps).T
        wanted = tokens[1 : steps * streams + 1].reshape(streams, steps).T
        squares = {name: np.full_like(w, 1e-2) for name, w in self.weights.items()}
        state = np.zeros((streams, HIDDEN), np.float32)
        for start in range(0, steps, WINDOW):
            gradients, state = self._gradients(given[start : start + WINDOW], wanted[start : start + WINDOW], state)
            for name, (rows, change) in gradients.items():
                squares[name][rows] += change**2
                self.weights[name][rows] -= rate * change / np.sqrt(squares[name][rows])

    def _gradients(self, given: np.ndarray, wanted: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        w, passed, states, streams = self.weights, [], [], given.shape[1]
        for tokens in given:
            state = state * (tokens != END)[:, None].astype(np.float32)  # a new document starts afresh
            after, *parts = self.step(tokens, state)
            passed.append((state, *parts))
            states.append(after)
            state = after
        flat, targets = np.concatenate(states), wanted.ravel()
        n, (classes, own) = len(targets), np.divmod(targets, CLASS_SIZE)
        of_class = _softmax(flat @ w["class"] + w["class_bias"])
        of_class[np.arange(n), classes] -= 1
        # Tokens of one class lie side by side, so that each class takes one small product.
        order = _order(classes, len(w["class_bias"]))
        used, starts = np.unique(classes[order], return_index=True)
        parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], n], strict=True)]
        token, sorted_states = w["token"][used], flat[order]
        of_token = np.empty((n, CLASS_SIZE), flat.dtype)
        for weights, part in zip(token, parts, strict=True):
            np.matmul(sorted_states[part], weights.T, out=of_token[part])
        of_token = _softmax(of_token + w["token_bias"][classes[order]])
        of_token[np.arange(n), own[order]] -= 1
        sorted_back, spread = np.empty_like(flat), np.empty_like(token)
        for i, part in enumerate(parts):
            np.matmul(of_token[part], token[i], out=sorted_back[part])
            np.matmul(of_token[part].T, sorted_states[part], out=spread[i])
        back = of_class @ w["class"].T
        back[order] += sorted_back
        before, reset, keep, inner, new = (np.stack(part) for part in zip(*passed))
        by_new, by_keep, by_reset = (1 - keep) * (1 - new**2), (before - new) * keep * (1 - keep), inner * reset * (1 - reset)
        going_on = (given != END)[:, :, None].astype(np.float32)
        inputs, inners = np.empty((len(given), streams, 3 * HIDDEN), np.float32), np.empty_like(new)
        d_reset, d_keep, d_new = np.split(inputs, 3, axis=2)
        later = np.zeros_like(state)
        back = back.reshape(len(given), streams, HIDDEN)
        for t in range(len(given) - 1, -1, -1):
            change = back[t] + later
            np.multiply(change, by_new[t], out=d_new[t])
            np.multiply(change, by_keep[t], out=d_keep[t])
            np.multiply(d_new[t], by_reset[t], out=d_reset[t])
            np.multiply(d_new[t], reset[t], out=inners[t])
            later = change * keep[t] + inputs[t, :, : 2 * HIDDEN] @ w["gates"].T + inners[t] @ w["state"].T
            later *= going_on[t]
        inputs, before = inputs.reshape(n, -1), before.reshape(n, -1)
        gates, inner_weights = before.T @ inputs[:, : 2 * HIDDEN], before.T @ inners.reshape(n, -1)
        order = _order(given.ravel(), len(w["input"]))
        read, firsts = np.unique(given.ravel()[order], return_index=True)
        by_token = np.add.reduceat(inputs[order], firsts)
        every = slice(None)
        return {
            "input": (read, by_token / streams),
            "gates": (every, gates / streams),
            "state": (every, inner_weights / streams),
            "class": (every, flat.T @ of_class / streams),
            "class_bias": (every, of_class.sum(axis=0) / streams),
            "token": (used, spread / streams),
            "token_bias": (used, np.add.reduceat(of_token, starts) / streams),
        }, state
