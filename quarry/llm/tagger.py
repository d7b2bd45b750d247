"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Both directions run as one batched matrix product per character. Labels are 0
for ordinary text and 1 upwards for the kinds of personal data.
"""

from __future__ import annotations

import random
import string

import numpy as np

HIDDEN = 24
LABELS = 5
MARKS = " \n.@+-()[]_%:/,=\"'#*|"
CLASSES = len(MARKS) + 5
STEPS = 200
BATCH = 64
TRAINED_WINDOW = 64
TAGGED_AT_ONCE = 512


def class_of(char: str) -> int:
    if char in string.digits:
        return 1
    if char in MARKS:
        return 5 + MARKS.index(char)
    return 2 if char in string.ascii_lowercase else 3 if char in string.ascii_uppercase else 4


ASCII_CLASSES = np.array([class_of(chr(i)) for i in range(128)] + [4], dtype=np.int64)


def classes_of(windows: list[str], width: int) -> np.ndarray:
    """Character classes, one row per window; 0 beyond its end."""
    made = np.zeros((len(windows), width), dtype=np.int64)
    for row, window in zip(made, windows):
        codes = np.frombuffer(window.encode("utf-32-le", "replace"), dtype=np.uint32)
        row[: len(codes)] = ASCII_CLASSES[np.minimum(codes, 128)]
    return made


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class CharacterTagger:
    """Weights of the network; index 0 of the first axis runs forwards, 1 backwards."""

    def __init__(self, seed: int) -> None:
        rng = np.random.default_rng(seed)
        make = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.weights = {
            "input": make(2, CLASSES, 4 * HIDDEN), "recurrent": make(2, HIDDEN, 4 * HIDDEN),
            "output": make(2 * HIDDEN, LABELS), "bias": np.zeros(LABELS, np.float32), "moves": np.zeros((LABELS, LABELS), np.float32),
        }
        self.weights["input"][:, :, HIDDEN : 2 * HIDDEN] += 1  # remember at first

    def run(self, classes: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Label scores (batch, length, labels) and hidden states; ``keep`` collects what training needs."""
        batch, length = classes.shape
        w = self.weights
        both = np.stack([classes, classes[:, ::-1]])
        h = c = np.zeros((2, batch, HIDDEN), np.float32)
        states = np.empty((length, 2, batch, HIDDEN), np.float32)
        direction = np.arange(2)[:, None]
        for t in range(length):
            z = w["input"][direction, both[:, :, t]] + h @ w["recurrent"]
            gates = sigmoid(z[:, :, : 3 * HIDDEN])
            new = np.tanh(z[:, :, 3 * HIDDEN :])
            i, f, o = gates[:, :, :HIDDEN], gates[:, :, HIDDEN : 2 * HIDDEN], gates[:, :, 2 * HIDDEN :]
            before, c = c, f * c + i * new
            squashed = np.tanh(c)
            if keep is not None:
                keep.append((h, before, i, f, o, new, squashed))
            h = states[t] = o * squashed
        joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=2).transpose(1, 0, 2)
        return joined @ w["output"] + w["bias"], joined

    def tag(self, windows: list[str], width: int) -> list[np.ndarray]:
        """The best label sequence of each window."""
        found: list[np.ndarray] = []
        for start in range(0, len(windows), TAGGED_AT_ONCE):
            scores, _ = self.run(classes_of(windows[start : start + TAGGED_AT_ONCE], width))
            best, back = scores[:, 0], []
            for t in range(1, width):
                paths = best[:, :, None] + self.weights["moves"]
                back.append(paths.argmax(axis=1))
                best = paths.max(axis=1) + scores[:, t]
            labels = np.empty(scores.shape[:2], dtype=np.int8)
            labels[:, -1] = best.argmax(axis=1)
            for t in range(width - 2, -1, -1):
                labels[:, t] = np.take_along_axis(back[t], labels[:, t + 1, None].astype(int), axis=1)[:, 0]
            found += list(labels)
        return found

    def gradients(self, classes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of ``labels`` under the CRF."""
        keep: list = []
        scores, joined = self.run(classes, keep)
        batch, length = classes.shape
        w, moves = self.weights, self.weights["moves"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        log_sum = lambda x, axis: (top := x.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(x - top).sum(axis=axis))
        for t in range(1, length):
            ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
            s = length - 1 - t
            behind[:, s] = log_sum(moves + (scores[:, s + 1] + behind[:, s + 1])[:, None, :], 2)
        total = log_sum(ahead[:, -1], 1)[:, None, None]
        wrong = np.exp(ahead + behind - total)
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[..., None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (labels[:, :-1], labels[:, 1:]), 1)
        wrong[np.arange(batch)[:, None], np.arange(length), labels] -= 1
        wrong /= batch
        out = {"moves": pairs / batch, "bias": wrong.sum(axis=(0, 1)), "output": np.einsum("bth,btl->hl", joined, wrong)}
        to_state = wrong @ w["output"].T
        steps = np.stack([to_state[:, :, :HIDDEN], to_state[:, ::-1, HIDDEN:]])
        out["input"], out["recurrent"] = np.zeros_like(w["input"]), np.zeros_like(w["recurrent"])
        one_hot = np.eye(CLASSES, dtype=np.float32)[np.stack([classes, classes[:, ::-1]])]
        to_h = to_c = np.zeros((2, batch, HIDDEN), np.float32)
        for t in range(length - 1, -1, -1):
            h, before, i, f, o, new, squashed = keep[t]
            to_h = to_h + steps[:, :, t]
            to_c = to_c + to_h * o * (1 - squashed * squashed)
            z = np.concatenate(
                [to_c * new * i * (1 - i), to_c * before * f * (1 - f), to_h * squashed * o * (1 - o), to_c * i * (1 - new * new)], axis=2
            )
            out["input"] += one_hot[:, :, t].transpose(0, 2, 1) @ z
            out["recurrent"] += h.transpose(0, 2, 1) @ z
            to_h, to_c = z @ w["recurrent"].transpose(0, 2, 1), to_c * f
        return out


def made_up(rng: random.Random) -> tuple[str, int]:
    """An invented piece of personal data and its label, or a look-alike with label 0."""
    digits = lambda n: "".join(rng.choices(string.digits, k=n))
    name = lambda: "".join(rng.choices("aeinorstlumdc", k=rng.randint(2, 9)))
    part = lambda: str(rng.randint(0, 255))
    at = rng.choice(["@", "@", "@", " (at) ", "(at)", " [at] "])
    phones = [
        f"+{digits(rng.randint(1, 2))} ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}",
        f"{digits(3)}-{digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}", f"0{digits(3)} {digits(7)}",
    ]
    card = rng.choice([digits(16), digits(16), " ".join(digits(4) for _ in range(4)), "-".join(digits(4) for _ in range(4)), digits(15)])
    others = [
        f"{rng.randint(1, 9)}.{rng.randint(0, 20)}", f"{rng.randint(1, 9)}.{rng.randint(0, 20)}.{rng.randint(0, 9)}", str(rng.randint(0, 99999)),
        f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", f"{digits(2)}:{digits(2)}", f"{digits(2)}.{digits(2)}.20{digits(2)}",
        'token = "' + "".join(rng.choices("0123456789abcdef", k=40)) + '"', f"{digits(1)},{digits(3)},{digits(3)}", f"{digits(8)}", f"{digits(24)}",
        f"@{name()}", f"{digits(2)} @ {digits(1)}.{digits(2)}",
    ]
    return rng.choice([
        (f"{name()}{rng.choice(['.', '_', ''])}{rng.choice([name(), digits(2)])}{at}{name()}{rng.choice(['', digits(1)])}.{rng.choice(['example.com', 'org', 'net'])}", 1),
        (".".join(part() for _ in range(4)), 2), (card, 3), (rng.choice(phones), 4), (rng.choice(others), 0), (rng.choice(others), 0),
    ])


def labelled_windows(carriers: list[str], n: int, rng: random.Random) -> tuple[list[str], np.ndarray]:
    """``n`` windows of carrier words with made-up spans between them, and the label of each character."""
    words = [word for text in carriers for word in text.split() if not any(c.isdigit() or c == "@" for c in word)] or ["text"]
    windows, labels = [], np.zeros((n, TRAINED_WINDOW), dtype=np.int64)
    for row in labels:
        text = ""
        while len(text) < 2 * TRAINED_WINDOW:
            if rng.random() < 0.25:
                piece, label = made_up(rng)
            else:
                piece, label = rng.choice(words)[:30], 0
            text += piece + rng.choice([" ", " ", " ", " ", "\n", ", ", ". ", " | "])
            if label:
                end = len(text.rstrip(" \n,.|"))
                row_start = end - len(piece)
                shifted = np.arange(row_start, end) - TRAINED_WINDOW // 2
                row[shifted[(shifted >= 0) & (shifted < TRAINED_WINDOW)]] = label
        windows.append(text[TRAINED_WINDOW // 2 :][:TRAINED_WINDOW])
    return windows, labels


def train_tagger(carriers: list[str], seed: int = 11, steps: int = STEPS) -> CharacterTagger:
    """Train on made-up spans between the carriers' words, by Adam; the same input gives the same tagger."""
    rng, tagger = random.Random(seed), CharacterTagger(seed)
    mean = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    for step in range(1, steps + 1):
        windows, labels = labelled_windows(carriers, BATCH, rng)
        rate = 0.02 * min(1, 2 * (1 - (step - 1) / steps))
        found = tagger.gradients(classes_of(windows, TRAINED_WINDOW), labels)
        size = np.sqrt(sum(float((g * g).sum()) for g in found.values()))
        for k, g in found.items():
            g = g * min(1.0, 5 / (size + 1e-9))
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            tagger.weights[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return tagger
