"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Token ``t`` belongs to class ``t // CLASS_SIZE``. Its probability is ``P(class) * P(token | class)``,
so each prediction needs two small softmaxes instead of one over the full vocabulary.
"""

from __future__ import annotations

import math

import numpy as np

END_TOKEN_ID = 0
CLASS_SIZE = 64
_TOKENS_SCORED_AT_ONCE = 8192


class GruModel:
    """GRU with all parameters in one ``flat`` vector for model averaging; ``weights`` gives named views of it.

    An untrained model predicts exactly the token ``prior``. Every document starts from a zero hidden state,
    as if preceded by ``END_TOKEN_ID``. Inputs and targets have shape ``(steps, batch_size)``.
    """

    def __init__(self, prior: np.ndarray, hidden: int, seed: int = 0):
        self.hidden = hidden
        n_classes = math.ceil(len(prior) / CLASS_SIZE)
        self._shapes = {
            "embedding": (len(prior), hidden),
            "input": (3 * hidden, hidden),
            "recurrent": (3 * hidden, hidden),
            "bias": (3 * hidden, 1),
            "classes": (n_classes, hidden + 1),
            "tokens": (n_classes, CLASS_SIZE, hidden + 1),
        }
        self.flat = np.zeros(sum(map(math.prod, self._shapes.values())), np.float32)
        weights = self.weights
        rng = np.random.default_rng(seed)
        for name, std in (
            ("embedding", 0.1),
            ("input", hidden**-0.5),
            ("recurrent", hidden**-0.5),
        ):
            weights[name][:] = rng.normal(0, std, weights[name].shape)
        # Bias the update gate towards retaining the previous hidden state.
        weights["bias"][:hidden] = 1.5
        by_class = np.pad(
            prior, (0, -len(prior) % CLASS_SIZE), constant_values=1e-20
        ).reshape(-1, CLASS_SIZE)
        weights["classes"][:, -1] = np.log(by_class.sum(axis=1))
        weights["tokens"][:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )

    @property
    def weights(self) -> dict[str, np.ndarray]:
        return self._named(self.flat)

    def _named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self._shapes.values()])[:-1]
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self._shapes.items(), parts)
        }

    def log_likelihoods(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document, given as tokens ending with ``END_TOKEN_ID``.

        Documents are batched in descending order of length, and hidden states carry over between windows.
        """
        order = np.argsort(-np.diff(bounds), kind="stable")
        starts = bounds[order]
        lengths = np.diff(bounds)[order]
        totals = np.zeros(len(order))
        state = np.zeros((self.hidden, len(order)), self.flat.dtype)
        offset = 0
        while n_active := np.count_nonzero(lengths > offset):
            steps = np.arange(
                offset,
                min(offset + math.ceil(_TOKENS_SCORED_AT_ONCE / n_active), lengths[0]),
            )[:, None]
            idx = starts[:n_active] + np.minimum(steps, lengths[:n_active] - 1)
            states = self._run(tokens[idx - 1], state[:, :n_active])
            totals[order[:n_active]] += self._predict(states, tokens[idx]).sum(
                0, np.float64, where=steps < lengths[:n_active]
            )
            state, offset = states[-1], offset + len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the window's summed loss, truncated at its start, and the final hidden state."""
        weights = self.weights
        h = self.hidden
        flat_grad = np.zeros_like(self.flat)
        tape = []
        grads = self._named(flat_grad)
        states = self._run(inputs, state, tape)
        d_states = self._predict(states, targets, grads)
        d_input_proj = np.empty((len(inputs), 3 * h, inputs.shape[1]), flat_grad.dtype)
        d_next = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            prev_state, gates, hidden_proj, candidate = tape[step]
            d_state = d_states[step] + d_next
            d_preact = d_input_proj[step]
            d_preact[2 * h :] = d_state * (1 - gates[:h]) * (1 - candidate * candidate)
            d_preact[:h] = d_state * (prev_state - candidate)
            d_preact[h : 2 * h] = d_preact[2 * h :] * hidden_proj
            d_preact[: 2 * h] *= gates * (1 - gates)
            d_hidden_proj = d_preact.copy()
            d_hidden_proj[2 * h :] *= gates[h:]
            grads["recurrent"] += d_hidden_proj @ prev_state.T
            d_next = (d_state * gates[:h] + weights["recurrent"].T @ d_hidden_proj) * (
                inputs[step] != END_TOKEN_ID
            )
        grads["bias"][:, 0] = d_input_proj.sum(axis=0).sum(axis=1)
        grads["input"][:] = (
            d_input_proj @ weights["embedding"].take(inputs, axis=0)
        ).sum(axis=0)
        d_embedded = weights["input"].T @ d_input_proj
        token_ids = inputs.ravel().astype(np.intp)
        for unit in range(h):
            grads["embedding"][:, unit] = np.bincount(
                token_ids, d_embedded[:, unit].ravel(), len(grads["embedding"])
            )
        return flat_grad, states[-1]

    def _run(
        self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return the hidden state after each step, recording activations for backpropagation in ``tape`` if given."""
        weights, h = self.weights, self.hidden
        input_projs = (
            weights["input"]
            @ weights["embedding"].take(inputs, axis=0).transpose(0, 2, 1)
            + weights["bias"]
        )
        state_mask = (inputs != END_TOKEN_ID).astype(state.dtype)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for step, input_proj in enumerate(input_projs):
            prev_state = state * state_mask[step]
            hidden_proj = weights["recurrent"] @ prev_state
            # Update and reset gates. The sigmoid is computed via tanh to avoid overflow.
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[: 2 * h] + hidden_proj[: 2 * h])
            )
            candidate = np.tanh(input_proj[2 * h :] + gates[h:] * hidden_proj[2 * h :])
            states[step] = state = candidate + gates[:h] * (prev_state - candidate)
            if tape is not None:
                tape.append((prev_state, gates, hidden_proj[2 * h :], candidate))
        return states

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None
    ) -> np.ndarray:
        """Return target log probabilities or, given ``grads``, fill its output layers and return state gradients."""
        weights = self.weights
        order = np.argsort(
            (targets // CLASS_SIZE).astype(np.uint16), axis=None, kind="stable"
        )
        classes, offsets = np.divmod(targets.ravel()[order], CLASS_SIZE)
        features = np.ones((len(order), self.hidden + 1), states.dtype)
        features[:, :-1] = (
            states.transpose(0, 2, 1).reshape(len(order), -1).take(order, axis=0)
        )
        bounds = np.searchsorted(
            classes, np.arange(len(weights["classes"]) + 1)
        ).tolist()
        groups = [
            (class_id, slice(a, b))
            for class_id, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if a < b
        ]
        class_logits = weights["classes"] @ features.T
        token_logits = np.empty((CLASS_SIZE, len(order)), states.dtype)
        for class_id, group in groups:
            np.matmul(
                weights["tokens"][class_id],
                features[group].T,
                out=token_logits[:, group],
            )
        log_probs = _softmax(class_logits, classes, bool(grads)) + _softmax(
            token_logits, offsets, bool(grads)
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if not grads:
            return log_probs[inverse_order].reshape(targets.shape)

        grads["classes"][:] = class_logits @ features
        d_features = class_logits.T @ weights["classes"][:, :-1]
        for class_id, group in groups:
            grads["tokens"][class_id] = token_logits[:, group] @ features[group]
            d_features[group] += (
                token_logits[:, group].T @ weights["tokens"][class_id, :, :-1]
            )
        return (
            d_features.take(inverse_order, axis=0)
            .reshape(*targets.shape, -1)
            .transpose(0, 2, 1)
        )


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return each column's target log probability. Overwrites ``logits``, with loss gradients if ``compute_grad``."""
    columns = np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[targets, columns]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / sum_exp
        logits[targets, columns] -= 1
    return target_logits - np.log(sum_exp)


class Trainer:
    """Trains a model in place using truncated backpropagation through time and Adam (Kingma and Ba, 2015)."""

    def __init__(self, model: GruModel, learning_rate: float, window: int):
        self._model = model
        self._learning_rate = learning_rate
        self._window = window
        self._mean, self._square = np.zeros((2, len(model.flat)), model.flat.dtype)
        self._updates = 0

    def train(
        self, tokens: np.ndarray, fewest_updates: int = 100, max_batch_size: int = 384
    ) -> None:
        """Train one epoch on concatenated documents, split into parallel sequences that keep state across windows."""
        batch_size = min(
            max_batch_size, math.ceil(len(tokens) / (self._window * fewest_updates))
        )
        shape = batch_size, math.ceil(len(tokens) / batch_size)
        inputs, targets = (
            np.ascontiguousarray(np.resize(stream, shape).T)
            for stream in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self._model.hidden, batch_size), self._model.flat.dtype)
        for start in range(0, len(inputs), self._window):
            window = slice(start, start + self._window)
            gradient, state = self._model.gradient(
                inputs[window], targets[window], state
            )
            self._update(gradient)

    def _update(self, gradient: np.ndarray) -> None:
        # A small epsilon keeps the moments of unused weights from decaying into slow subnormal floats.
        gradient += 1e-12
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._learning_rate
            * math.sqrt(1 - 0.99**self._updates)
            / (1 - 0.9**self._updates)
        )
        self._model.flat -= step_size * self._mean / (np.sqrt(self._square) + 1e-3)
