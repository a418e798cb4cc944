"""The gated recurrent network that tasks train and run for `language_model`.

The output is class-factored: P(symbol) = P(its class) * P(symbol | class), which takes two small
softmaxes in place of a large one. Arrays have one row per unit and one column per lane or token.
"""

import numpy as np

from sanimart.llm.batches import lengths_to_offsets, slice_by_size, concat_ranges

EOS_ID = 0
FLOAT_DTYPE = np.float32
TOKENS_PER_BATCH = 4096


class Network:
    """A GRU over `classes` squared symbols. All weights are views of the flat vector `weights`.

    A symbol's class is its quotient by `classes`, and its place in the class the remainder.
    """

    def __init__(self, classes: int, units: int, weights: np.ndarray | None = None):
        self.classes, self.units = classes, units
        shapes = [
            (units, classes**2),
            (3 * units, units),
            (3 * units, 1),
            (3 * units, units),
            # One output layer for each class, and a last one that picks the class.
            (classes + 1, classes, units),
            (classes + 1, classes, 1),
        ]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        self.weights = (
            np.zeros(ends[-1], FLOAT_DTYPE) if weights is None else weights.copy()
        )
        (
            self.embedding,
            self.inward,
            self.bias,
            self.onward,
            self.outward,
            self.prior,
        ) = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.weights, ends), shapes)
        )

    def __reduce__(self):
        return Network, (self.classes, self.units, self.weights)

    def with_weights(self, weights: np.ndarray) -> "Network":
        return Network(self.classes, self.units, weights)

    @staticmethod
    def predicting(shares: np.ndarray, classes: int, units: int) -> "Network":
        """An untrained network that gives each symbol its share, whatever came before."""
        network = Network(classes, units)
        random = np.random.default_rng(0)
        network.embedding[:] = random.normal(0, 0.3, network.embedding.shape)
        for matrix in (network.inward, network.onward):
            matrix[:] = random.normal(0, units**-0.5, matrix.shape)
        network.bias[:units] = 1
        by_class = shares.reshape(classes, classes)
        class_shares = by_class.sum(axis=1, keepdims=True)
        network.prior[:, :, 0] = np.log(
            np.vstack([by_class / class_shares, class_shares.T])
        )
        return network

    def _step(self, drive: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and the gates, echo and proposal that it was made of."""
        units, echo = self.units, self.onward @ state
        gates = 0.5 + 0.5 * np.tanh(drive[: 2 * units] + echo[: 2 * units])
        proposal = np.tanh(drive[2 * units :] + gates[units:] * echo[2 * units :])
        return (
            proposal + gates[:units] * (state - proposal),
            gates,
            echo[2 * units :],
            proposal,
        )

    def _softmaxes(self, states: np.ndarray, targets: np.ndarray):
        """Each output layer in use, with its tokens, their right answers and its probabilities.

        The targets must be sorted, so that the tokens of a class lie together.
        """
        classes, places = np.divmod(targets, self.classes)
        ends = np.searchsorted(classes, np.arange(self.classes + 1))
        layers = [(self.classes, slice(None), classes)]
        for layer in np.flatnonzero(np.diff(ends)):
            tokens = slice(ends[layer], ends[layer + 1])
            layers.append((layer, tokens, places[tokens]))
        for layer, tokens, answers in layers:
            odds = self.outward[layer] @ states[:, tokens]
            odds += self.prior[layer]
            odds -= odds.max(axis=0)
            np.exp(odds, out=odds)
            odds /= odds.sum(axis=0)
            yield layer, tokens, (answers, np.arange(len(answers))), odds

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The natural log probability of each run of symbols, all of which end with END.

        The runs advance side by side, longest first, each carrying its state to its very end.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        times = np.arange(lengths.max(initial=0))
        lanes_at = np.searchsorted(-lengths, -times)
        state = np.zeros((self.units, len(order)), FLOAT_DTYPE)
        totals = np.zeros(len(order))
        for window in slice_by_size(lanes_at, TOKENS_PER_BATCH):
            widths = lanes_at[window]
            lanes = concat_ranges(np.zeros_like(widths), widths)
            places = starts[lanes] + np.repeat(times[window], widths)
            drives = (
                self.inward @ self.embedding.take(symbols[places - 1], axis=1)
                + self.bias
            )
            states = np.empty((self.units, len(places)), self.weights.dtype)
            for start, width in zip(
                lengths_to_offsets(widths).tolist(), widths.tolist()
            ):
                state = self._step(drives[:, start : start + width], state[:, :width])[
                    0
                ]
                states[:, start : start + width] = state
            by_target = np.argsort(symbols[places], kind="stable")
            states = states.take(by_target, axis=1)
            targets = symbols[places[by_target]]
            logs = np.zeros(len(places))
            for _, tokens, answers, odds in self._softmaxes(states, targets):
                logs[tokens] += np.log(
                    np.maximum(odds[answers], np.finfo(FLOAT_DTYPE).tiny)
                )
            np.add.at(totals, order[lanes[by_target]], logs)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of the mean loss over a window of time steps by lanes, and the last state.

        Errors flow back to the window's start and no further. The state is cleared after END.
        """
        (steps, lanes), units = inputs.shape, self.units
        slopes = self.with_weights(np.zeros_like(self.weights))
        goes_on = (inputs != EOS_ID).astype(FLOAT_DTYPE)
        embedded = np.stack([self.embedding.take(row, axis=1) for row in inputs])
        states, trace = [], []
        for drive, kept in zip(self.inward @ embedded + self.bias, goes_on):
            before = state * kept
            state, *parts = self._step(drive, before)
            states.append(state)
            trace.append((before, *parts))

        by_target = np.argsort(targets.ravel(), kind="stable")
        states = np.hstack(states).take(by_target, axis=1)
        errors = np.zeros_like(states)
        for layer, tokens, answers, odds in self._softmaxes(
            states, targets.ravel()[by_target]
        ):
            odds[answers] -= 1
            slopes.outward[layer] = odds @ states[:, tokens].T
            slopes.prior[layer] = odds.sum(axis=1, keepdims=True)
            errors[:, tokens] += self.outward[layer].T @ odds
        by_time = np.empty_like(by_target)
        by_time[by_target] = np.arange(len(by_target))
        errors = errors.take(by_time, axis=1).reshape(units, steps, lanes)

        at_drives = np.empty((steps, 3 * units, lanes), errors.dtype)
        error = 0
        for step in reversed(range(steps)):
            before, gates, echo, proposal = trace[step]
            error = error + errors[:, step]
            at_drive = at_drives[step]
            passed_on = error * gates[:units]
            at_drive[2 * units :] = (error - passed_on) * (1 - proposal * proposal)
            at_drive[:units] = error * (before - proposal)
            at_drive[units : 2 * units] = at_drive[2 * units :] * echo
            at_drive[: 2 * units] *= 2 * gates * (1 - gates)
            at_echo = at_drive.copy()
            at_echo[2 * units :] *= gates[units:]
            slopes.onward += at_echo @ before.T
            slopes.inward += at_drive @ embedded[step].T
            error = (passed_on + self.onward.T @ at_echo) * goes_on[step]
        slopes.bias[:, 0] = at_drives.sum(axis=0).sum(axis=1)
        at_embedded = self.inward.T @ at_drives
        for unit, row in enumerate(slopes.embedding):
            row[:] = np.bincount(inputs.ravel(), at_embedded[:, unit].ravel(), len(row))
        return slopes.weights / inputs.size, state


class Trainer:
    """Adam steps on a copy of a network, by backpropagation truncated at `window` tokens."""

    MOST_LANES = 256
    FEWEST_STEPS = 100

    def __init__(self, network: Network, window: int, rate: float):
        self.network = network.with_weights(network.weights)
        self._window = window
        self._rate = rate
        self._steps = 0
        self._mean, self._square = np.zeros((2, len(network.weights)), FLOAT_DTYPE)

    def learn(self, symbols: np.ndarray) -> None:
        """Learns from every symbol of some runs that end with END, cut into parallel lanes."""
        lanes = min(
            len(symbols) // (self._window * self.FEWEST_STEPS) + 1, self.MOST_LANES
        )
        # The last lane is filled up by wrapping around to the start.
        targets = np.resize(symbols, (lanes, -(-len(symbols) // lanes))).T
        inputs = np.resize(np.roll(symbols, 1), targets.T.shape).T
        state = np.zeros((self.network.units, lanes), FLOAT_DTYPE)
        rate = self._rate * (lanes / self.MOST_LANES) ** 0.25
        for start in range(0, len(targets), self._window):
            window = slice(start, start + self._window)
            gradient, state = self.network.gradient(
                inputs[window], targets[window], state
            )
            self._steps += 1
            self._mean += 0.1 * (gradient - self._mean)
            self._square += 0.01 * (gradient * gradient - self._square)
            spread = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-5
            self.network.weights -= rate / (1 - 0.9**self._steps) * self._mean / spread
