"""A small causal self-attention model over words made of subword ids, in numpy.

Every word has a log probability under each of a few experts (word distributions that suit different kinds of
documents). From the words so far, one attention layer says how much each expert counts for the next word.
A word enters as the mean embedding of its subwords.
"""

from __future__ import annotations

import numpy as np

SPAN, CONTEXT = 32, 8  # words in a window, of which those that only serve as context after the first window


def windows(length: int) -> list[tuple[int, int]]:
    """Start of each window over a text of length words, and its first word to score; each word is scored once."""
    out = [(0, 0)]
    while out[-1][0] + SPAN < length:
        start = out[-1][0] + SPAN - CONTEXT
        out.append((start, CONTEXT))
    return out


def sum_rows(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows, of even width, that belong to each of n places."""
    # Two numbers are added at once as the parts of a complex one
    pairs = np.ascontiguousarray(rows, np.float32).view(np.complex64)
    width = pairs.shape[1]
    out = np.zeros(n * width, np.complex64)
    np.add.at(out, (at[:, None] * width + np.arange(width)).ravel(), pairs.ravel())
    return out.view(np.float32).reshape(n, 2 * width)


class AttentionModel:
    def __init__(self, subwords: int, experts: int, width: int = 12, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        shape = {"embed": (subwords, width), "query": (width, width), "key": (width, width), "value": (width, width), "out": (width, experts), "skip": (width, experts)}
        self.p = {n: (rng.normal(size=s) * (0.5 if n == "embed" else width**-0.5)).astype(np.float32) for n, s in shape.items()}
        self.p["bias"] = np.zeros(experts, np.float32)
        self.p["near"] = np.zeros(SPAN, np.float32)  # how much a word counts by its distance
        self.later = np.triu(np.full((SPAN, SPAN), -1e9, np.float32), 1)
        self.distance = np.abs(np.arange(SPAN)[:, None] - np.arange(SPAN))

    def forward(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """x: windows of word vectors (n, SPAN, width). weights: those of the experts for the word after each."""
        p = self.p
        # Query and key act on word vectors as one matrix, and so do value and output
        pair, read = p["query"] @ p["key"].T * np.float32(x.shape[2] ** -0.5), p["value"] @ p["out"]
        flat = x.reshape(-1, x.shape[2])  # one large product is faster than one for each window
        asked, told = (flat @ pair).reshape(x.shape), (flat @ read).reshape(*x.shape[:2], -1)
        att = asked @ x.transpose(0, 2, 1)
        att += p["near"][self.distance]
        np.clip(att, -60, 60, out=att)  # what exp can hold; cheaper than to take off each row's highest
        att += self.later
        np.exp(att, out=att)
        both = att @ np.concatenate([told, np.ones_like(told[..., :1])], 2)
        norm = both[..., -1:]
        seen = both[..., :-1] / norm
        # Experts lead, as sums over a short last axis are slow
        weights = np.ascontiguousarray(np.moveaxis(seen + (flat @ p["skip"] + p["bias"]).reshape(seen.shape), 2, 0))
        weights -= weights.max(0)
        np.exp(weights, out=weights)
        weights /= weights.sum(0)
        return {"pair": pair, "read": read, "asked": asked, "told": told, "att": att, "norm": norm, "seen": seen, "weights": np.moveaxis(weights, 0, 2)}

    def gradients(self, x: np.ndarray, likely: np.ndarray, real: np.ndarray) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
        """Mean log loss of the next words, and its gradients by parameter and by x.

        likely: each expert's probability of the next word, scaled per word; real: where there is a next word.
        """
        p, f, scale = self.p, self.forward(x), np.float32(x.shape[2] ** -0.5)
        weights = np.moveaxis(f["weights"], 2, 0)
        joint = weights * np.moveaxis(likely, 2, 0)
        total = joint.sum(0)
        n = max(1, int(real.sum()))
        d = np.ascontiguousarray(np.moveaxis((weights - joint / total) * (real / np.float32(n)).astype(np.float32), 0, 2))
        flat = lambda a: a.reshape(-1, a.shape[-1])
        g = {"skip": flat(x).T @ flat(d), "bias": flat(d).sum(0)}
        att = f["att"]
        att /= f["norm"]
        d_told = att.transpose(0, 2, 1) @ d
        d_att = d @ f["told"].transpose(0, 2, 1)
        d_att -= np.einsum("nsk,nsk->ns", d, f["seen"])[..., None]
        d_att *= att
        g["near"] = np.bincount(self.distance.ravel(), d_att.sum(0).ravel(), SPAN).astype(np.float32)
        met = d_att @ x
        d_pair, d_read = flat(x).T @ flat(met) * scale, flat(x).T @ flat(d_told)
        g |= {"query": d_pair @ p["key"], "key": d_pair.T @ p["query"], "value": d_read @ p["out"].T, "out": p["value"].T @ d_read}
        d_x = d_att.transpose(0, 2, 1) @ f["asked"]
        d_x += (flat(met) @ f["pair"].T + flat(d_told) @ f["read"].T + flat(d) @ p["skip"].T).reshape(x.shape)
        return float(-(np.log(total) * real).sum() / n), g, d_x

    def vectors(self, pieces: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Mean embedding of the subwords of each word; pieces holds those of all words in a row."""
        return sum_rows(np.repeat(np.arange(len(lengths)), lengths), self.p["embed"][pieces], len(lengths)) / lengths[:, None].astype(np.float32)

    def train(self, ids: np.ndarray, ends: np.ndarray, pieces: np.ndarray, lengths: np.ndarray, likely: np.ndarray, least: int = 1, batch: int = 256, rate: float = 0.02) -> None:
        """Adam on all words of some texts: each is the next word once in a pass. Passes repeat until least steps are done.

        ids: word numbers of all texts, each text led by its end mark; ends: where each text ends in them.
        pieces, lengths: subwords of all words in a row, and how many each has; likely: log probability by word and expert.
        """
        rng, width = np.random.default_rng(len(ids)), self.p["embed"].shape[1]
        begins = np.concatenate([[0], ends[:-1]])
        parts = -(-(ends - begins - 1) // SPAN)
        start = np.repeat(begins - SPAN * (np.cumsum(parts) - parts), parts) + SPAN * np.arange(parts.sum())
        end = np.repeat(ends, parts)
        first_piece = np.cumsum(lengths) - lengths
        chance = np.exp(likely - likely.max(1, keepdims=True)).T.copy()
        place = np.zeros(len(lengths), int)
        used = np.zeros(len(lengths), bool)
        first = {n: np.zeros_like(a) for n, a in self.p.items()}
        second = {n: np.zeros_like(a) for n, a in self.p.items()}
        step = 0
        while step < least or not step:
            order = rng.permutation(len(start))
            for i in range(0, len(order), batch):
                step += 1
                own = order[i : i + batch]
                at = start[own, None] + np.arange(SPAN + 1)
                real = at[:, 1:] < end[own, None]
                near = ids[np.minimum(at, len(ids) - 1)]
                used[near[:, :-1]] = True
                words = np.flatnonzero(used)
                place[words], used[words] = np.arange(len(words)), False
                where, size = place[near[:, :-1]], lengths[words]
                subwords = pieces[np.repeat(first_piece[words] - np.cumsum(size) + size, size) + np.arange(size.sum())]
                x = self.vectors(subwords, size)[where]
                _, g, d_x = self.gradients(x, np.moveaxis(chance[:, near[:, 1:]], 0, 2), real)
                by_word = sum_rows(where.ravel(), d_x.reshape(-1, width), len(words)) / size[:, None]
                g["embed"] = sum_rows(subwords, np.repeat(by_word, size, axis=0), len(self.p["embed"]))
                for n, a in g.items():
                    first[n] += 0.1 * (a - first[n])
                    second[n] += 0.01 * (a * a - second[n])
                    self.p[n] -= (rate * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def score(self, ids: np.ndarray, ends: np.ndarray, vectors: np.ndarray, likely: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each word (0 for the leading end marks), and the experts' weights for it.

        ids: word numbers of all texts, each text led by its end mark; ends: where each text ends in them.
        vectors, likely: by word number, the words' vectors and log probabilities by expert."""
        begins = np.concatenate([[0], ends[:-1]])
        spans = [(b + s, b + s + f, e) for b, e in zip(begins.tolist(), ends.tolist()) for s, f in windows(e - b - 1)]
        start, fresh, end = np.array(spans).T
        out, shares = np.zeros(len(ids)), np.zeros((len(ids), likely.shape[1]), np.float32)
        top = likely.max(1)
        chance = np.exp(likely - top[:, None])
        for i in range(0, len(start), 256):
            at = start[i : i + 256, None] + np.arange(SPAN)
            used = (at >= fresh[i : i + 256, None]) & (at < end[i : i + 256, None] - 1)
            weights = self.forward(vectors[ids[np.minimum(at, len(ids) - 1)]])["weights"][used]
            following = at[used] + 1
            word = ids[following]
            shares[following] = weights
            out[following] = np.log((weights.T * chance[word].T.copy()).sum(0)) + top[word]
        return out, shares
