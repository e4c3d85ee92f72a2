"""A small causal self-attention model over subword ids, in numpy.

Ids are ranks by frequency. The model predicts the class of the next id, and ids within a class
have shares that add up to 1, so probabilities over all ids do too.
"""

from __future__ import annotations

import numpy as np

WIDTH = 16        # of embeddings
CLASSES = 64
INPUTS = 4096     # the most frequent ids have their own embedding, all others share one
CONTEXT = 8       # tokens before a window's first scored token
SCORED = 24       # tokens that a window scores
SPAN = CONTEXT + SCORED
BEGIN = INPUTS    # input before the first token


def new_weights(log_next: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """Small random weights, and the log shares of classes after each input, which training keeps.

    The output starts near those shares, so attention learns what lies beyond the last input.
    """
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5 / 2, shape).astype(np.float32)
    return {
        "embed": rng.normal(0, 0.3, (INPUTS + 1, WIDTH)).astype(np.float32),
        "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH), "value": draw(WIDTH, WIDTH), "mix": draw(WIDTH, WIDTH),
        "distance": np.zeros(SPAN, np.float32),
        "out": draw(WIDTH, CLASSES) * 0.1, "next": log_next,
    }


def windows(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over joined texts that score each token once.

    Returns for each window its input ids, which of them belong to the text, and
    the places in ``ids`` of the scored tokens (-1 beyond the text's end).
    """
    ends = np.cumsum(sizes)
    counts = -(-sizes // SCORED)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = (ends - sizes)[text]
    first = begin + nth * SCORED
    places = (first - CONTEXT - 1)[:, None] + np.arange(SPAN)
    before = places < begin[:, None]
    inputs = np.minimum(ids[np.clip(places, 0, len(ids) - 1)], INPUTS - 1)
    inputs[before] = BEGIN
    real = places >= begin[:, None] - 1
    scored = first[:, None] + np.arange(SCORED)
    return inputs, real, np.where(scored < ends[text][:, None], scored, -1)


def real_inputs(inputs: np.ndarray) -> np.ndarray:
    """Which inputs belong to the text: of the places before it, only the last does."""
    return np.append(inputs[:, 1:] != BEGIN, np.ones((len(inputs), 1), bool), axis=1)


def _distances() -> np.ndarray:
    """Tokens between each scored place and each input; negative for later inputs."""
    return np.arange(CONTEXT, SPAN)[:, None] - np.arange(SPAN)


def row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which a matrix product adds faster than ``sum``."""
    return x @ np.ones((x.shape[-1], 1), x.dtype)


def _reach(w: dict[str, np.ndarray]) -> np.ndarray:
    """The weight of each input by its distance to each scored place; 0 for later inputs."""
    apart = _distances()
    return np.where(apart >= 0, np.exp(w["distance"][np.maximum(apart, 0)]), 0).astype(np.float32)


def _attention(q: np.ndarray, k: np.ndarray, reach: np.ndarray, real: np.ndarray) -> np.ndarray:
    """How much each scored place attends to each input of its window."""
    a = q @ k.transpose(0, 2, 1)
    np.minimum(a, 30, out=a)
    np.exp(a, out=a)
    a *= reach
    some = np.flatnonzero(~real.all(axis=1))  # few windows begin a text
    a[some] *= real[some, None, :]
    a *= 1 / row_sums(a)
    return a


def forward(w: dict[str, np.ndarray], inputs: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
    """Masked attention for all windows at once; ``logits`` are over classes."""
    e = w["embed"].take(inputs, axis=0, mode="clip")  # faster than indexing
    q, k, v = e[:, CONTEXT:] @ w["query"], e @ w["key"], e @ w["value"]
    a = _attention(q, k, _reach(w), real)
    o = a @ v
    h = e[:, CONTEXT:] + o @ w["mix"]
    logits = h @ w["out"]
    logits += w["next"].take(inputs[:, CONTEXT:], axis=0, mode="clip")
    return {"e": e, "q": q, "k": k, "v": v, "a": a, "o": o, "h": h, "logits": logits}


def scoring_tables(w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """What ``forward`` works out for each input alone, worked out once for all windows."""
    return {
        "query": w["embed"] @ w["query"], "key": w["embed"] @ w["key"], "value": w["embed"] @ w["value"],
        "reach": _reach(w), "mix": w["mix"] @ w["out"], "next": w["next"] + w["embed"] @ w["out"],
    }


def class_log_probs(tables: dict[str, np.ndarray], inputs: np.ndarray, real: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural log of the probability of each scored token's class."""
    of = lambda name, ids: tables[name].take(ids, axis=0, mode="clip")  # faster than indexing
    last = inputs[:, CONTEXT:]
    a = _attention(of("query", last), of("key", inputs), tables["reach"], real)
    o = a @ of("value", inputs)
    logits = of("next", last.ravel())
    logits += o.reshape(-1, o.shape[-1]) @ tables["mix"]
    chosen = logits[np.arange(len(logits)), classes.ravel()]
    return (chosen - np.log(row_sums(np.exp(logits, out=logits))[:, 0])).reshape(classes.shape)


def gradients(w: dict[str, np.ndarray], inputs: np.ndarray, real: np.ndarray,
              classes: np.ndarray, counted: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean negative log probability of the ``counted`` tokens' classes."""
    f = forward(w, inputs, real)
    flat = lambda x: x.reshape(-1, x.shape[-1])
    turned = {k: np.ascontiguousarray(w[k].T) for k in ("out", "mix", "key", "value", "query")}
    p = np.exp(np.minimum(f["logits"], 60, out=f["logits"]), out=f["logits"])
    weight = counted[..., None] / np.float32(max(1, counted.sum()))
    p *= weight / row_sums(p)
    flat(p)[np.arange(classes.size), classes.ravel()] -= weight.ravel()
    dh = p @ turned["out"]
    do = dh @ turned["mix"]
    da = do @ f["v"].transpose(0, 2, 1)
    da -= row_sums(do * f["o"])
    ds = np.multiply(f["a"], da, out=da)
    dq, dk, dv = ds @ f["k"], ds.transpose(0, 2, 1) @ f["q"], f["a"].transpose(0, 2, 1) @ do
    de = dk @ turned["key"] + dv @ turned["value"]
    de[:, CONTEXT:] += dh + dq @ turned["query"]
    embed = np.zeros_like(w["embed"])
    ids = inputs.ravel().astype(np.uint16)  # short numbers sort faster
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    embed[ids[first]] = np.add.reduceat(flat(de).take(order, axis=0), first)
    apart, by_place = _distances(), ds.sum(axis=0)
    seen = flat(f["e"][:, CONTEXT:])
    return {
        "embed": embed, "query": seen.T @ flat(dq), "key": flat(f["e"]).T @ flat(dk), "value": flat(f["e"]).T @ flat(dv),
        "mix": flat(f["o"]).T @ flat(dh),
        "distance": np.bincount(apart[apart >= 0], by_place[apart >= 0], SPAN).astype(np.float32),
        "out": flat(f["h"]).T @ flat(p),
    }


def train(w: dict[str, np.ndarray], inputs: np.ndarray, real: np.ndarray, classes: np.ndarray, counted: np.ndarray,
          batch: int = 64, rate: float = 0.01) -> dict[str, np.ndarray]:
    """One pass of Adam over the windows, in their order."""
    w = {k: v.copy() for k, v in w.items()}
    mean, square, change = ({k: np.zeros_like(v) for k, v in w.items() if k != "next"} for _ in range(3))
    for step, at in enumerate(range(0, len(inputs), batch), 1):
        some = slice(at, at + batch)
        for k, g in gradients(w, inputs[some], real[some], classes[some], counted[some]).items():
            m, s, c = mean[k], square[k], change[k]  # all steps in place, as new arrays would take most of the time
            m *= 0.9
            m += np.multiply(g, 0.1, out=c)
            s *= 0.99
            g *= g
            g *= 0.01
            s += g
            np.sqrt(s, out=c)
            c += 1e-8 * (1 - 0.99**step) ** 0.5
            np.divide(m, c, out=c)
            c *= rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            w[k] -= c
    return w


def train_on(w: dict[str, np.ndarray], inputs: np.ndarray, classes: np.ndarray) -> dict[str, np.ndarray]:
    """``train`` on windows whose ``classes`` are CLASSES where nothing is scored."""
    return train(w, inputs, real_inputs(inputs), np.minimum(classes, CLASSES - 1), classes < CLASSES)


def to_bytes(w: dict[str, np.ndarray]) -> bytes:
    return b"".join(w[k].tobytes() for k in sorted(w))


def from_bytes(data: bytes) -> dict[str, np.ndarray]:
    like, flat, at, out = new_weights(np.zeros((INPUTS + 1, CLASSES), np.float32)), np.frombuffer(data, np.float32), 0, {}
    for k in sorted(like):
        out[k] = flat[at : at + like[k].size].reshape(like[k].shape)
        at += like[k].size
    return out
