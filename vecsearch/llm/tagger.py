"""A character tagger in NumPy: bidirectional LSTM with CRF transitions.

It labels characters with the kind of personal data they belong to. Inputs are classes of
characters (any digit, any capital, each telling sign), so it learns formats, not content.
``train`` fits it on labelled examples; ``Tagger.load`` reads the fitted weights.
"""

from __future__ import annotations

import os
import random

import numpy as np

KINDS = ("email", "ip", "card", "phone")
TAGS = 1 + 2 * len(KINDS)  # outside, then begin and inside of each kind
SIGNS = " \n@.-_+()/:#,%\"'=|!?$*&<>"
CLASSES = 5 + len(SIGNS)
HIDDEN = 16
WINDOW = 96
STRIDE = 48
WEIGHTS_FILE = os.path.join(os.path.dirname(os.path.abspath(__file__)), "tagger_weights.npz")


def char_classes(text: str) -> np.ndarray:
    """Class of every character: 0 other, 1 digit, 2 small letter, 3 capital, 4 other letter, then signs."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.zeros(256, np.int64)
    table[48:58], table[97:123], table[65:91], table[192:] = 1, 2, 3, 4
    for i, sign in enumerate(SIGNS):
        table[ord(sign)] = 5 + i
    return np.where(code < 256, table[np.minimum(code, 255)], 4)


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def lstm(p: dict, side: str, x: np.ndarray):
    """Hidden states of one direction over ``x`` (batch, time); also what its gradient needs."""
    batch, steps = x.shape
    h = c = np.zeros((batch, HIDDEN))
    out, kept = np.empty((batch, steps, HIDDEN)), []
    for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
        z = p["in" + side][x[:, t]] + h @ p["re" + side]
        i, f, o = np.split(sigmoid(z[:, :3 * HIDDEN]), 3, axis=1)
        g = np.tanh(z[:, 3 * HIDDEN:])
        before = h, c
        c = f * c + i * g
        h = o * np.tanh(c)
        out[:, t] = h
        kept.append((t, before, i, f, o, g, c))
    return out, kept


def lstm_gradient(p: dict, side: str, x: np.ndarray, kept, d_out: np.ndarray, grad: dict) -> None:
    d_h = d_c = np.zeros((len(x), HIDDEN))
    for t, (h0, c0), i, f, o, g, c in reversed(kept):
        d_h = d_h + d_out[:, t]
        tc = np.tanh(c)
        d_c = d_c + d_h * o * (1 - tc * tc)
        d_z = np.concatenate([d_c * g * i * (1 - i), d_c * c0 * f * (1 - f), d_h * tc * o * (1 - o), d_c * i * (1 - g * g)], 1)
        np.add.at(grad["in" + side], x[:, t], d_z)
        grad["re" + side] += h0.T @ d_z
        d_h, d_c = d_z @ p["re" + side].T, d_c * f


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def crf_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray):
    """Mean negative log-likelihood of ``tags`` and its gradients for scores and transitions."""
    batch, steps, _ = scores.shape
    ahead, back = scores.copy(), np.zeros_like(scores)
    for t in range(1, steps):
        ahead[:, t] += log_sum(ahead[:, t - 1, :, None] + moves, 1)
    for t in range(steps - 2, -1, -1):
        back[:, t] = log_sum(moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
    total = log_sum(ahead[:, -1], 1)
    d_scores = np.exp(ahead + back - total[:, None, None])
    pair = ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - total[:, None, None, None]
    d_moves = np.exp(pair).sum((0, 1))
    line, time = np.arange(batch)[:, None], np.arange(steps)[None, :]
    d_scores[line, time, tags] -= 1
    np.subtract.at(d_moves, (tags[:, :-1], tags[:, 1:]), 1)
    told = scores[line, time, tags].sum(1) + moves[tags[:, :-1], tags[:, 1:]].sum(1)
    return float((total - told).mean()), d_scores / batch, d_moves / batch


class Tagger:
    def __init__(self, p: dict[str, np.ndarray]):
        self.p = p

    @classmethod
    def load(cls, path: str = WEIGHTS_FILE) -> Tagger:
        with np.load(path) as f:
            return cls({k: f[k].astype(np.float64) for k in f.files})

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores of every character of a batch of windows."""
        return np.concatenate([lstm(self.p, s, x)[0] for s in "fb"], 2) @ self.p["out"] + self.p["bias"]

    def stretch_scores(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """Scores of whole stretches of text of any length. Overlapping windows are scored and
        each character keeps the scores of the window in which it stands most central."""
        windows, place = [], []
        for s, x in enumerate(stretches):
            for lo in range(0, max(1, len(x) - STRIDE), STRIDE):
                part = x[lo:lo + WINDOW]
                windows.append(np.pad(part, (0, WINDOW - len(part)), constant_values=5))
                place.append((s, lo, len(part)))
        out = [np.zeros((len(x), TAGS)) for x in stretches]
        for at in range(0, len(windows), 256):
            for scored, (s, lo, n) in zip(self.scores(np.stack(windows[at:at + 256])), place[at:at + 256]):
                first = 0 if lo == 0 else STRIDE // 2
                out[s][lo + first:lo + n] = scored[first:n]
        return out

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Best tag sequence over a whole stretch, windows reconciled by the transitions."""
        best, came = scores[0], np.zeros(scores.shape, np.int64)
        for t in range(1, len(scores)):
            step = best[:, None] + self.p["moves"]
            came[t] = step.argmax(0)
            best = step.max(0) + scores[t]
        tags = np.empty(len(scores), np.int64)
        tags[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = came[t, tags[t]]
        return tags

    def spans(self, texts: list[str]) -> list[list[tuple[int, str, int]]]:
        """``(start, kind, end)`` of what the tagger finds in each stretch of text."""
        out = []
        for scores in self.stretch_scores([char_classes(t) for t in texts]):
            tags, found, t = self.decode(scores), [], 0
            while t < len(tags):
                end = t + 1
                if tags[t]:
                    kind = (tags[t] - 1) // 2
                    while end < len(tags) and tags[end] == 2 * kind + 2:
                        end += 1
                    found.append((t, KINDS[kind], end))
                t = end
            out.append(found)
        return out


def example(r: random.Random) -> tuple[str, list[tuple[int, str, int]]]:
    """One made-up labelled text: filler with personal data in many formats, and look-alikes
    (dates, amounts, versions, codes) that aren't personal data."""
    digits = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    word = lambda: "".join(r.choice("aeiounrtshldmcé") for _ in range(r.randint(1, 9)))
    card = lambda j: j.join(digits(4) for _ in range(4))
    data = {
        "email": lambda: f"{word()}{r.choice(['.', '_', '', '-'])}{r.choice([word(), digits(2)])}@{word()}{r.choice(['', digits(1)])}.{r.choice(['com', 'example.com', 'org', 'co.uk'])}",
        "ip": lambda: ".".join(str(r.randint(1, 255)) for _ in range(4)),
        "card": lambda: card(r.choice(["", "", " ", "-", "."])),
        "phone": lambda: r.choice([f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}",
                                   f"{digits(3)}-{digits(3)}-{digits(4)}", f"0{digits(3)} {digits(7)}", f"+{digits(2)} {digits(3)} {digits(7)}"]),
    }
    other = [lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}", lambda: f"{digits(1)}.{digits(1)}.{digits(1)}", lambda: digits(r.randint(1, 6)), lambda: f"${digits(2)},{digits(3)}.{digits(2)}",
             lambda: f'token = "{"".join(r.choice("0123456789abcdef") for _ in range(40))}"', lambda: f"#{digits(8)}", lambda: f"{digits(2)}:{digits(2)}", lambda: f"Version {digits(1)}.{digits(1)}.", lambda: f"@{word()}"]
    text, spans = "", []
    while len(text) < WINDOW:
        pick = r.random()
        if pick < 0.12:
            kind = r.choice(KINDS)
            value = data[kind]()
            spans.append((len(text), kind, len(text) + len(value)))
            text += value
        elif pick < 0.22:
            text += r.choice(other)()
        else:
            w = word()
            text += r.choice([w, w, w.capitalize(), w.upper()])
        text += r.choice([" ", " ", " ", " ", ", ", ". ", "\n", "!! ", " | ", "%%% ", "$$$ "])
    return text[:WINDOW], [(a, k, min(b, WINDOW)) for a, k, b in spans if a < WINDOW]


def batch_of_examples(r: random.Random, size: int) -> tuple[np.ndarray, np.ndarray]:
    x, y = np.zeros((size, WINDOW), np.int64), np.zeros((size, WINDOW), np.int64)
    for i in range(size):
        text, spans = example(r)
        x[i] = char_classes(text)
        for a, kind, b in spans:
            y[i, a:b] = 2 * KINDS.index(kind) + 2
            y[i, a] -= 1
    return x, y


def train(steps: int = 1500, batch: int = 48, rate: float = 0.01, seed: int = 7) -> Tagger:
    """Fit a tagger on made-up labelled examples with Adam."""
    rng, r = np.random.default_rng(seed), random.Random(seed)
    p = {f"in{s}": rng.normal(0, 0.3, (CLASSES, 4 * HIDDEN)) for s in "fb"} | {f"re{s}": rng.normal(0, 0.25, (HIDDEN, 4 * HIDDEN)) for s in "fb"}
    p |= {"out": rng.normal(0, 0.3, (2 * HIDDEN, TAGS)), "bias": np.zeros(TAGS), "moves": np.zeros((TAGS, TAGS))}
    m, v = ({k: np.zeros_like(a) for k, a in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        x, y = batch_of_examples(r, batch)
        sides = {s: lstm(p, s, x) for s in "fb"}
        h = np.concatenate([sides[s][0] for s in "fb"], 2)
        _, d_scores, d_moves = crf_gradient(h @ p["out"] + p["bias"], p["moves"], y)
        grad = {k: np.zeros_like(a) for k, a in p.items()}
        grad["out"], grad["bias"], grad["moves"] = np.einsum("bth,btk->hk", h, d_scores), d_scores.sum((0, 1)), d_moves
        d_h = d_scores @ p["out"].T
        for i, s in enumerate("fb"):
            lstm_gradient(p, s, x, sides[s][1], d_h[:, :, i * HIDDEN:(i + 1) * HIDDEN], grad)
        scale = min(1.0, 5.0 / (np.sqrt(sum((g * g).sum() for g in grad.values())) + 1e-9))
        for k in p:
            g = grad[k] * scale
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
            p[k] -= rate * (1 - step / (steps + 1)) * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return Tagger(p)


if __name__ == "__main__":
    np.savez_compressed(WEIGHTS_FILE, **{k: a.astype(np.float32) for k, a in train().p.items()})
