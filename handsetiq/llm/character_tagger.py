"""A character-level tagger in numpy: a bidirectional LSTM whose scores a conditional random field turns into tags."""

from __future__ import annotations

import numpy as np

#: Printable ASCII has codes of its own; then white space and controls, any other character, and the space beyond a text's ends.
CONTROL, OTHER, BEYOND = 95, 96, 97
SYMBOLS = 98


def character_codes(text: str) -> np.ndarray:
    """One small number per character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 32, CONTROL, np.where(points < 127, points - 32, OTHER)).astype(np.uint8)


def _lstm(inputs: np.ndarray, w_in: np.ndarray, w_back: np.ndarray, bias: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gates, cells and outputs of every step; the last two begin with the zeros before the first step."""
    steps, batch, size = len(inputs), inputs.shape[1], w_back.shape[0]
    gates = inputs @ w_in + bias
    cells, outputs = np.zeros((2, steps + 1, batch, size), inputs.dtype)
    for t in range(steps):
        gate = np.tanh((gates[t] + outputs[t] @ w_back) * scale)
        gate[:, : 3 * size] = (gate[:, : 3 * size] + 1) / 2
        gates[t] = gate
        cells[t + 1] = gate[:, size : 2 * size] * cells[t] + gate[:, :size] * gate[:, 3 * size :]
        outputs[t + 1] = gate[:, 2 * size : 3 * size] * np.tanh(cells[t + 1])
    return gates, cells, outputs


def _lstm_gradients(inputs, w_in, w_back, gates, cells, outputs, wanted) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the inputs, both weight matrices and the bias, from those of the outputs."""
    size, before = w_back.shape[0], np.zeros_like(gates)
    to_output, to_cell = np.zeros_like(cells[0]), np.zeros_like(cells[0])
    for t in range(len(inputs) - 1, -1, -1):
        enter, keep, leave, new = (gates[t][:, i * size : (i + 1) * size] for i in range(4))
        shown, to_output = np.tanh(cells[t + 1]), to_output + wanted[t]
        to_cell = to_cell + to_output * leave * (1 - shown**2)
        before[t] = np.concatenate(
            [to_cell * new * enter * (1 - enter), to_cell * cells[t] * keep * (1 - keep), to_output * shown * leave * (1 - leave), to_cell * enter * (1 - new**2)], axis=1
        )
        to_output, to_cell = before[t] @ w_back.T, to_cell * keep
    flat = before.reshape(-1, 4 * size)
    return before @ w_in.T, inputs.reshape(len(flat), -1).T @ flat, outputs[:-1].reshape(len(flat), -1).T @ flat, flat.sum(axis=0)


class CharacterTagger:
    """Tags windows of one width, given as character codes."""

    def __init__(self, tags: int, embedding: int = 12, size: int = 20, seed: int = 1, dtype=np.float32):
        rnd = np.random.default_rng(seed)
        draw = lambda *shape: (rnd.normal(size=shape) / np.sqrt(shape[0])).astype(dtype)
        self.weights = {"letters": draw(SYMBOLS, embedding) * np.sqrt(SYMBOLS).astype(dtype) / 2, "out": draw(2 * size, tags), "out_bias": np.zeros(tags, dtype), "moves": np.zeros((tags, tags), dtype)}
        for way in ("right", "left"):
            bias = np.zeros(4 * size, dtype)
            bias[size : 2 * size] = 1  # cells keep their content at first
            self.weights |= {f"{way}_in": draw(embedding, 4 * size), f"{way}_back": draw(size, 4 * size), f"{way}_bias": bias}
        # A sigmoid is a tanh of half its argument, so one call serves all four gates.
        self._scale = np.repeat(np.array([0.5, 0.5, 0.5, 1], dtype), size)

    def _emissions(self, codes: np.ndarray) -> tuple[np.ndarray, dict]:
        w, inputs = self.weights, self.weights["letters"][codes.T]
        runs = {way: _lstm(x, w[f"{way}_in"], w[f"{way}_back"], w[f"{way}_bias"], self._scale) for way, x in (("right", inputs), ("left", inputs[::-1]))}
        both = np.concatenate([runs["right"][2][1:], runs["left"][2][:0:-1]], axis=2)
        return both @ w["out"] + w["out_bias"], {"inputs": inputs, "runs": runs, "both": both}

    def loss_and_gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the windows' tags, and its gradients."""
        w, (scores, kept), tags = self.weights, self._emissions(codes), tags.T
        steps, batch, kinds = scores.shape
        highest = scores.max(axis=2, keepdims=True)
        likely, moves = np.exp((scores - highest).astype(np.float64)), np.exp(w["moves"].astype(np.float64))
        ahead, behind, total = np.zeros_like(likely), np.ones_like(likely), highest.sum(dtype=np.float64)
        for t in range(steps):
            ahead[t] = likely[t] * (ahead[t - 1] @ moves if t else 1)
            size = ahead[t].sum(axis=1, keepdims=True)
            ahead[t] /= size
            total += np.log(size).sum()
        for t in range(steps - 2, -1, -1):
            behind[t] = (likely[t + 1] * behind[t + 1]) @ moves.T
            behind[t] /= behind[t].sum(axis=1, keepdims=True)
        chances = ahead * behind
        chances /= chances.sum(axis=2, keepdims=True)
        onwards = likely[1:] * behind[1:]
        onwards /= ((ahead[:-1] @ moves) * onwards).sum(axis=2, keepdims=True)
        pairs = np.einsum("tbi,tbj->ij", ahead[:-1], onwards) * moves
        true = np.eye(kinds)[tags]
        total -= (true * scores).sum() + w["moves"][tags[:-1], tags[1:]].sum(dtype=np.float64)
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)

        dtype = scores.dtype
        errors = ((chances - true) / batch).astype(dtype)
        found = {"moves": (pairs / batch).astype(dtype), "out_bias": errors.sum(axis=(0, 1)), "out": kept["both"].reshape(steps * batch, -1).T @ errors.reshape(steps * batch, -1)}
        wanted, size, letters = errors @ w["out"].T, w["right_back"].shape[0], np.zeros_like(w["letters"])
        for way, turn, part in (("right", 1, slice(None, size)), ("left", -1, slice(size, None))):
            inputs = kept["inputs"][::turn]
            to_inputs, *rest = _lstm_gradients(inputs, w[f"{way}_in"], w[f"{way}_back"], *kept["runs"][way], wanted[::turn, :, part])
            found |= dict(zip((f"{way}_in", f"{way}_back", f"{way}_bias"), rest))
            np.add.at(letters, codes.T[::turn], to_inputs)
        return total / batch, found | {"letters": letters}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.01, seed: int = 2) -> CharacterTagger:
        """Adam on random batches, with a rate that falls to zero."""
        rnd = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rnd.integers(len(codes), size=batch)
            for name, g in self.loss_and_gradients(codes[rows], tags[rows])[1].items():
                g = np.clip(g, -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] = (self.weights[name] - rate * (1 - step / (steps + 1)) * move).astype(g.dtype)
        return self

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of every window."""
        scores, moves = self._emissions(codes)[0], self.weights["moves"]
        best, came_from = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + moves
            came_from[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags = np.zeros(scores.shape[:2], np.int8)
        tags[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = np.take_along_axis(came_from[t], tags[t][:, None].astype(np.int64), axis=1)[:, 0]
        return tags.T
