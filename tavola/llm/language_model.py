"""A small causal self-attention model over subword ids, in numpy.

The model predicts the next id in three steps: a group of classes, a class of that group, the id
within its class. Frequent ids are a class of their own; others share classes of about equal weight.
Corpus counts of neighbouring ids give all steps a starting point; one attention layer and one hidden
layer over the whole window correct the first two. Only the classes of the group that is asked for are
computed, a fraction of all. The rarest ids form one last class and are told apart by their own counts.
"""

from __future__ import annotations

import numpy as np

WINDOW = 32
STRIDE = 24
START_ID, END_ID, IDS = 49406, 49407, 49408
# Fills windows after the end of a text; never a target.
PADDING = 65535
WIDTH, HIDDEN = 16, 32
INPUTS, TOLD_APART, OWN_CLASS, SHARED_CLASSES = 2048, 1024, 96, 31
CLASSES = OWN_CLASS + SHARED_CLASSES + 1
GROUPS = 8
MEMBERS = CLASSES // GROUPS
_BATCH = 256
# Upper limits of attention: none is paid to later positions.
_LIMITS = np.where(np.tri(WINDOW, dtype=bool), 40, -1e9).astype(np.float32)


def random_weights(seed: int = 5) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    shapes = {"embedding": (INPUTS, WIDTH), "position": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
              "value": (WIDTH, WIDTH), "hidden": (2 * WIDTH, HIDDEN), "hidden_bias": (HIDDEN,),
              "group": (HIDDEN, GROUPS), "group_bias": (GROUPS,), "output": (GROUPS, HIDDEN, MEMBERS), "output_bias": (GROUPS, MEMBERS)}
    spread = {"embedding": 0.3, "group": 0.02, "output": 0.02, "hidden_bias": 0, "group_bias": 0, "output_bias": 0}
    return {name: (random.normal(size=shape) * spread.get(name, shape[0] ** -0.5)).astype(np.float32) for name, shape in shapes.items()}


class Vocabulary:
    """Ids by frequency, their classes, and what corpus counts say of each id after another."""

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        self.ranks = np.empty(IDS, np.int64)
        self.ranks[order] = np.arange(IDS)
        self.inputs = np.minimum(self.ranks, INPUTS - 1)
        self._weight = counts[order] + 1.0
        middle = self._weight[OWN_CLASS:TOLD_APART]
        share = (np.cumsum(middle) - middle) / middle.sum()
        self._class_of_rank = np.concatenate([np.arange(OWN_CLASS), OWN_CLASS + (share * SHARED_CLASSES).astype(int), [CLASSES - 1]])
        self.classes = self._class_of_rank[np.minimum(self.ranks, TOLD_APART)]
        rare = self._weight[TOLD_APART:]
        self._among_rare = np.concatenate([np.zeros(TOLD_APART), np.log(rare / rare.sum())])[self.ranks].astype(np.float32)
        self.follow(np.zeros(INPUTS * (TOLD_APART + 1)))

    def pairs(self, windows: np.ndarray) -> np.ndarray:
        """Places, in a table of inputs by frequent ids, of all neighbours in ``windows``, padding left out."""
        real = windows[:, 1:] != PADDING
        return self.inputs[windows[:, :-1][real]].astype(np.int64) * (TOLD_APART + 1) + np.minimum(self.ranks[windows[:, 1:][real]], TOLD_APART)

    def follow(self, counts: np.ndarray) -> None:
        """Take the counts of neighbours, by place in that table, as the starting point."""
        overall = np.append(self._weight[:TOLD_APART], self._weight[TOLD_APART:].sum())
        smoothed = counts.reshape(INPUTS, -1) + 40 * overall / overall.sum()
        by_class = np.add.reduceat(smoothed, np.searchsorted(self._class_of_rank, np.arange(CLASSES)), axis=1)
        members = by_class.reshape(INPUTS, GROUPS, MEMBERS)
        by_group = members.sum(axis=2)
        self.following_group = np.log(by_group / by_group.sum(axis=1, keepdims=True)).astype(np.float32)
        self.following_member = np.log(members / by_group[:, :, None]).astype(np.float32).reshape(-1, MEMBERS)
        self._within = np.log(smoothed / by_class[:, self._class_of_rank]).astype(np.float32)

    def within(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Log-probabilities of ``ids`` within their classes after the inputs ``before``."""
        return self._within[before, np.minimum(self.ranks[ids], TOLD_APART)] + self._among_rare[ids]


def _attend(weights: dict[str, np.ndarray], inputs: np.ndarray, skipped: int) -> tuple:
    """What is known at all positions from ``skipped`` on, with what the gradient needs.

    Queries meet the keys as ``x @ (query @ key.T) @ x.T``, so no key is computed; values follow in ``_blend``.
    """
    x = weights["embedding"].take(inputs, axis=0)
    x += weights["position"]
    turned = np.ascontiguousarray(x.transpose(0, 2, 1))
    late = np.ascontiguousarray(x[:, skipped:]) if skipped else x
    asked = (late.reshape(-1, WIDTH) @ (weights["query"] @ weights["key"].T * WIDTH ** -0.5)).reshape(late.shape)
    attention = asked @ turned
    np.minimum(attention, _LIMITS[skipped:], out=attention)
    np.exp(attention, out=attention)
    total = (attention.reshape(-1, WINDOW) @ np.ones(WINDOW, x.dtype) + 1e-20).reshape(*late.shape[:2], 1)
    joined = np.empty((*late.shape[:2], 2 * WIDTH + 1), x.dtype)
    joined[..., :WIDTH] = late
    np.divide(attention @ x, total, out=joined[..., WIDTH:-1])
    joined[..., -1] = 1
    return x, turned, asked, attention, total, joined.reshape(-1, 2 * WIDTH + 1)


def _blend(weights: dict[str, np.ndarray]) -> np.ndarray:
    """From a position's own embedding, the attended ones (by way of their values) and 1 to the hidden layer."""
    hidden = weights["hidden"]
    return np.concatenate([hidden[:WIDTH], weights["value"] @ hidden[WIDTH:], weights["hidden_bias"][None]])


def _by_group(classes: np.ndarray) -> np.ndarray:
    return np.argsort((classes // MEMBERS).astype(np.int8), kind="stable")


def _choose(weights: dict[str, np.ndarray], vocabulary: Vocabulary, blend: np.ndarray, joined: np.ndarray, inputs: np.ndarray,
            classes: np.ndarray) -> tuple:
    """Probabilities of ``classes``, which are sorted by group, with what the gradient needs."""
    hidden = np.empty((len(classes), HIDDEN + 1), joined.dtype)
    hidden[:, -1] = 1
    np.maximum(joined @ blend, 0, out=hidden[:, :-1])
    groups = classes // MEMBERS
    bounds = np.searchsorted(groups, np.arange(GROUPS + 1)).tolist()
    by_group = hidden @ np.concatenate([weights["group"], weights["group_bias"][None]])
    by_group += vocabulary.following_group.take(inputs, axis=0)
    output = np.concatenate([weights["output"], weights["output_bias"][:, None]], axis=1)
    by_member = np.empty((len(classes), MEMBERS), hidden.dtype)
    for group in range(GROUPS):
        own = slice(bounds[group], bounds[group + 1])
        np.matmul(hidden[own], output[group], out=by_member[own])
    by_member += vocabulary.following_member.take(inputs * GROUPS + groups, axis=0)
    rows, found, steps = np.arange(len(classes)), 1, []
    for values, chosen in ((by_group, rows * GROUPS + groups), (by_member, rows * MEMBERS + classes % MEMBERS)):
        np.clip(values, -40, 40, out=values)
        np.exp(values, out=values)
        total = values @ np.ones(values.shape[1], values.dtype)
        found = found * (values.take(chosen) / total)
        steps.append((values, chosen, total))
    return found, hidden, bounds, steps


def gradients(weights: dict[str, np.ndarray], vocabulary: Vocabulary, windows: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean negative log-likelihood of the ids in ``windows``, padding left out, and its gradients."""
    real = np.flatnonzero(windows[:, 1:] != PADDING)
    inputs = vocabulary.inputs.take(windows[:, :-1], mode="clip")
    classes = vocabulary.classes.take(windows[:, 1:].ravel()[real])
    x, turned, asked, attention, total, joined = _attend(weights, inputs, 0)
    order, blend = _by_group(classes), _blend(weights)
    places = real[order]
    own = joined.take(places, axis=0)
    found, hidden, bounds, steps = _choose(weights, vocabulary, blend, own, inputs.take(places), classes[order])
    for values, chosen, sums in steps:
        values.ravel()[chosen] -= sums
        values *= (1 / (sums * len(real)))[:, None]
    d_group, d_member = steps[0][0], steps[1][0]
    d_hidden = d_group @ weights["group"].T
    d_output = np.empty((GROUPS, HIDDEN + 1, MEMBERS), hidden.dtype)
    for group in range(GROUPS):
        part = slice(bounds[group], bounds[group + 1])
        d_hidden[part] += d_member[part] @ weights["output"][group].T
        np.matmul(hidden[part].T, d_member[part], out=d_output[group])
    d_hidden *= hidden[:, :-1] > 0
    d_groups, d_blend = hidden.T @ d_group, own.T @ d_hidden
    result = {"group": d_groups[:-1], "group_bias": d_groups[-1], "output": d_output[:, :-1], "output_bias": d_output[:, -1],
              "hidden": np.concatenate([d_blend[:WIDTH], weights["value"].T @ d_blend[WIDTH:-1]]), "hidden_bias": d_blend[-1],
              "value": d_blend[WIDTH:-1] @ weights["hidden"][WIDTH:].T}
    # Back to the order of positions; those of padding take the last row, which is 0.
    d_own = np.zeros((len(real) + 1, 2 * WIDTH), hidden.dtype)
    np.matmul(d_hidden, blend[:-1].T, out=d_own[:-1])
    back = np.full(inputs.size, len(real))
    back[places] = np.arange(len(real))
    d_joined = d_own.take(back, axis=0).reshape(*inputs.shape, 2 * WIDTH)
    d_mixed = d_joined[..., WIDTH:] / total
    d_scores = d_mixed @ turned
    d_scores -= np.einsum("bij,bij->bi", d_mixed, joined.reshape(*inputs.shape, -1)[..., WIDTH:-1])[:, :, None]
    d_scores *= attention
    d_asked = (d_scores @ x).reshape(-1, WIDTH)
    d_match = x.reshape(-1, WIDTH).T @ d_asked * WIDTH ** -0.5
    result["query"], result["key"] = d_match @ weights["key"], d_match.T @ weights["query"]
    d_x = (d_asked @ (weights["key"] @ weights["query"].T * WIDTH ** -0.5)).reshape(x.shape)
    d_x += d_joined[..., :WIDTH]
    d_x += d_scores.transpose(0, 2, 1) @ asked
    d_x += attention.transpose(0, 2, 1) @ d_mixed
    result["position"] = (np.ones(len(x), x.dtype) @ d_x.reshape(len(x), -1)).reshape(WINDOW, WIDTH)
    result["embedding"] = np.zeros_like(weights["embedding"])
    np.add.at(result["embedding"].ravel(), (inputs.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel(), d_x.ravel())
    return -float(np.log(found).mean()), result


def as_vector(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([value.ravel() for value in weights.values()])


def from_vector(values: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Views of ``values`` under the names and shapes of ``like``."""
    ends = np.cumsum([value.size for value in like.values()])
    return {name: values[end - value.size:end].reshape(value.shape) for end, (name, value) in zip(ends, like.items())}


def fit(weights: dict[str, np.ndarray], vocabulary: Vocabulary, windows: np.ndarray, rate: float = 0.01, batch: int = 64,
        floor: float = 0.05) -> dict[str, np.ndarray]:
    """Weights after one pass of Adam over ``windows`` (rows of WINDOW + 1 ids), the rate falling to ``floor`` of itself."""
    values = as_vector(weights)
    weights = from_vector(values, weights)
    first, second = np.zeros_like(values), np.zeros_like(values)
    steps = -(-len(windows) // batch)
    for step in range(steps):
        slopes = gradients(weights, vocabulary, windows[step::steps])[1]
        slope = as_vector({name: slopes[name] for name in weights})
        now = rate * max(floor, 1 - step / steps)
        first *= 0.9
        first += 0.1 * slope
        second *= 0.99
        slope *= slope
        slope *= 0.01
        second += slope
        np.sqrt(second, out=slope)
        slope += 1e-8
        np.divide(first, slope, out=slope)
        slope *= now * (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        values -= slope
    return weights


def score_texts(weights: dict[str, np.ndarray], vocabulary: Vocabulary, texts: list[np.ndarray]) -> np.ndarray:
    """Log-probability of each id sequence (its end id included).

    Windows overlap by WINDOW - STRIDE ids, which serve as context; each id is scored once.
    """
    lengths = np.array([len(ids) for ids in texts], np.int64)
    row_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    ids = np.full(row_starts[-1] + WINDOW, END_ID, np.int64)
    for start, own in zip(row_starts, texts):
        ids[start] = START_ID
        ids[start + 1:start + 1 + len(own)] = own
    more = np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(texts)), more)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(more) - more, more) + 1
    sums, blend = np.zeros(len(texts)), _blend(weights)
    for rows, begins, skipped in ((np.arange(len(texts)), np.zeros(len(texts), np.int64), 0), (owner, number * STRIDE, WINDOW - STRIDE)):
        for at in range(0, len(rows), _BATCH):
            row, begin = rows[at:at + _BATCH], begins[at:at + _BATCH]
            places = (row_starts[row] + begin)[:, None] + np.arange(WINDOW)
            inputs = vocabulary.inputs.take(ids.take(places))
            joined = _attend(weights, inputs, skipped)[-1]
            inside = np.flatnonzero(begin[:, None] + np.arange(skipped, WINDOW) < lengths[row][:, None])
            targets = ids.take(places[:, skipped:].ravel()[inside] + 1)
            classes = vocabulary.classes.take(targets)
            order = _by_group(classes)
            inside, targets = inside[order], targets[order]
            before = inputs[:, skipped:].ravel()[inside]
            scores = np.log(_choose(weights, vocabulary, blend, joined.take(inside, axis=0), before, classes[order])[0]) + vocabulary.within(before, targets)
            sums += np.bincount(row[inside // (WINDOW - skipped)], scores, len(texts))
    return sums
