"""The network that a task of the language model trains and runs: a gated recurrent unit (Cho and others, 2014).

Its softmax is factored (Goodman, 2001): it predicts a class of symbols, and then a member of that class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyhouse.llm import arrays

# Every document ends in this symbol. As an input it starts a document, from an empty state.
END = 0

_SCORING_BATCH_SIZE = 8192
# States lie in [-1, 1]. Bounding the output weights by this, in sum, keeps every exponential finite in 32 bits.
_MAX_LOGIT = 50.0


@dataclass(frozen=True)
class GruShape:
    """The size of the state, and of the output: `classes` with `members` symbols each."""

    hidden: int = 16
    classes: int = 32
    members: int = 32

    @property
    def symbols(self) -> int:
        """How many symbols the network reads and predicts."""
        return self.classes * self.members


class Gru:
    """Weights as views of one flat vector, which is what tasks exchange. The gates are update, reset and candidate."""

    def __init__(self, shape: GruShape, flat: np.ndarray | None = None) -> None:
        hidden = shape.hidden
        classes = shape.classes
        members = shape.members
        sizes = [
            (3, shape.symbols, hidden),
            (3, hidden, hidden),
            (hidden, classes),
            (classes, hidden, members),
        ]
        sizes += [(classes,), (classes, members)]
        bounds = arrays.lengths_to_offsets([math.prod(size) for size in sizes])
        self.shape = shape
        self.flat = np.zeros(bounds[-1], np.float32) if flat is None else flat
        views = (
            self.flat[start:end].reshape(size)
            for (start, end), size in zip(pairwise(bounds), sizes)
        )
        (
            self.inputs,
            self.recurrent,
            self.class_weights,
            self.member_weights,
            self.class_bias,
            self.member_bias,
        ) = views

    @classmethod
    def initial(cls, shape: GruShape, counts: np.ndarray, seed: int = 0) -> Gru:
        """An untrained network that predicts about the frequencies in `counts`."""
        network = cls(shape)
        random = np.random.default_rng(seed)
        network.flat[:] = random.normal(0, 0.02, len(network.flat))
        network.inputs[2] = random.normal(0, 0.5, network.inputs[2].shape)
        # Units start with memories from two to about fifty tokens long.
        network.inputs[0] += np.linspace(0, 4, shape.hidden)
        by_class = counts.reshape(shape.classes, shape.members) + 1.0
        network.class_bias[:] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.member_bias[:] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return network

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The natural log-probability of each document. Its state runs through all its windows, however long it is.

        Documents advance side by side, longest first, so those still running are always the leading rows of the state.
        """
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        totals = np.zeros(len(lengths))
        state = np.zeros((len(lengths), self.shape.hidden), self.flat.dtype)
        done = 0
        while done < len(running):
            bounds = arrays.lengths_to_offsets(
                running[done : done + _SCORING_BATCH_SIZE // running[done] + 1]
            )
            steps = arrays.segment_ids(bounds)
            documents = longest_first[np.arange(bounds[-1]) - bounds[steps]]
            places = offsets[documents] + done + steps
            # The symbol before a document is the END of another, and index -1 is the END of the last.
            drive = self.inputs.take(symbols[places - 1], axis=1)
            states = np.empty_like(drive[0])
            for start, end in pairwise(bounds.tolist()):
                state = states[start:end] = self._step(
                    state[: end - start], drive[:, start:end]
                )[0]
            totals += np.bincount(
                documents, self._predict(states, symbols[places]), len(lengths)
            )
            done += len(bounds) - 1
        return totals

    def train(
        self, symbols: np.ndarray, rate: float, window: int, max_lanes: int = 256
    ) -> None:
        """One pass of Adam over documents laid end to end, with a rate that falls towards zero.

        The stream is cut into lanes. Their states carry on from window to window, but gradients stop at the start of
        each. A short stream gets fewer lanes, so that it still gives some hundred updates.
        """
        lanes = min(len(symbols) // (128 * window) + 1, max_lanes)
        windows = -(-len(symbols) // (lanes * window))
        # The last lane is filled up from the start of the stream.
        stream = np.resize(symbols, windows * lanes * window)
        shifted = np.insert(stream[:-1], 0, END)
        inputs, targets = (
            part.reshape(lanes, windows, window).transpose(1, 2, 0)
            for part in (shifted, stream)
        )
        state = np.zeros((lanes, self.shape.hidden), self.flat.dtype)
        momentum = np.zeros_like(self.flat)
        energy = np.zeros_like(self.flat)
        limit = _MAX_LOGIT / self.shape.hidden
        for done in range(windows):
            slope, state = self.gradient(state, inputs[done], targets[done])
            momentum += 0.1 * (slope - momentum)
            energy += 0.01 * (slope * slope - energy)
            pace = (
                rate
                * (1 - done / windows)
                * math.sqrt(1 - 0.99 ** (done + 1))
                / (1 - 0.9 ** (done + 1))
            )
            self.flat -= pace * momentum / (np.sqrt(energy) + 1e-4)
            for weights in (self.class_weights, self.member_weights):
                weights.clip(-limit, limit, out=weights)

    def gradient(
        self, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of the mean loss over a window of steps by lanes, and the state after it."""
        slope = Gru(self.shape, np.zeros_like(self.flat))
        drive = self.inputs.take(inputs, axis=1)
        before = np.empty_like(drive[0])
        after = np.empty_like(drive[0])
        tape = []
        for step, symbols in enumerate(inputs):
            before[step] = state
            before[step, symbols == END] = 0
            state, *activations = self._step(before[step], drive[:, step])
            after[step] = state
            tape.append(activations)

        by_state = np.empty_like(after)
        self._predict(
            after.reshape(targets.size, -1),
            targets.ravel(),
            slope,
            by_state.reshape(targets.size, -1),
        )

        by_drive = np.empty_like(drive)
        by_recall = np.empty_like(drive)
        carried = 0
        for step in reversed(range(len(inputs))):
            update, reset, candidate, recalled = tape[step]
            total = by_state[step] + carried
            fresh = total * (1 - update)
            by_drive[2, step] = fresh * (1 - candidate * candidate)
            by_recall[2, step] = by_drive[2, step] * reset
            by_recall[1, step] = by_recall[2, step] * recalled * (1 - reset)
            by_recall[0, step] = fresh * update * (before[step] - candidate)
            carried = total * update + (by_recall[:, step] @ self.recurrent.mT).sum(
                axis=0
            )
            carried[inputs[step] == END] = 0
        by_drive[:2] = by_recall[:2]

        slope.recurrent[:] = before.reshape(inputs.size, -1).T @ by_recall.reshape(
            3, inputs.size, -1
        )
        cells = (
            inputs.astype(np.intp)[..., None] * self.shape.hidden
            + np.arange(self.shape.hidden)
        ).ravel()
        for table, values in zip(slope.inputs, by_drive):
            np.add.at(table.ravel(), cells, values.ravel())
        return slope.flat / targets.size, state

    def _step(self, state: np.ndarray, drive: np.ndarray) -> tuple[np.ndarray, ...]:
        recall = state @ self.recurrent
        update, reset = 0.5 + 0.5 * np.tanh(0.5 * (drive[:2] + recall[:2]))
        candidate = np.tanh(drive[2] + reset * recall[2])
        return (
            candidate + update * (state - candidate),
            update,
            reset,
            candidate,
            recall[2],
        )

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        slope: Gru | None = None,
        by_state: np.ndarray | None = None,
    ) -> np.ndarray:
        """The log-probability of each target. It fills `slope` and `by_state`, if given, with the loss's gradients."""
        order = np.argsort(targets, kind="stable")
        states, (classes, members) = states.take(order, axis=0), np.divmod(
            targets[order], self.shape.members
        )
        groups = [
            slice(*bounds)
            for bounds in pairwise(
                np.searchsorted(classes, np.arange(self.shape.classes + 1))
            )
        ]
        member_logits = self.member_bias.take(classes, axis=0)
        for group, weights in zip(groups, self.member_weights):
            member_logits[group] += states[group] @ weights
        class_logits = states @ self.class_weights + self.class_bias

        log_probabilities = np.zeros(len(targets))
        for logits, chosen in (class_logits, classes), (member_logits, members):
            cells = np.arange(0, logits.size, logits.shape[1]) + chosen
            own = logits.take(cells)
            totals = np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype)
            log_probabilities[order] += own - np.log(totals)
            if slope:
                logits /= totals[:, None]
                logits.ravel()[cells] -= 1

        if slope:
            class_errors = class_logits
            member_errors = member_logits
            slope.class_weights[:], slope.class_bias[:] = (
                states.T @ class_errors,
                class_errors.sum(axis=0),
            )
            pulls = class_errors @ self.class_weights.T
            for number, group in enumerate(groups):
                slope.member_weights[number] = states[group].T @ member_errors[group]
                slope.member_bias[number] = member_errors[group].sum(axis=0)
                pulls[group] += member_errors[group] @ self.member_weights[number].T
            by_state[order] = pulls
        return log_probabilities
