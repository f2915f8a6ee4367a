"""Secrets in texts: known formats, and what a small network takes for a secret.

Assigned passwords and tokens, access keys and long hexadecimal strings are found by format.
Every other long run of key characters with a digit is a candidate. A convolutional network over
characters reads each candidate with the text around it. It learns from labelled findings:
those of the known formats against all other candidates. So that it judges more than these
formats, findings are also shown with values drawn anew, from other alphabets and in other places.

It learns from the windows of all texts. Learners in separate tasks each take a share of them;
after every pass their weights are averaged, and all go on from there.

The network's scores are calibrated on findings that it did not learn from. For each style
of value the threshold is the highest one that still finds the wanted share of secrets.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tillwise.llm.common import read_table, slices, stored, unused
from tillwise.llm.personal_data import listed

# Formats by kind, in the order in which spans of one start are listed: a pattern, the group
# that is measured, and the least number of characters in it. Shorter matches are dropped.
FORMATS = {
    "assign": (r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
PATTERNS = {kind: (re.compile(pattern), group, least) for kind, (pattern, group, least) in FORMATS.items()}
ASSIGNED = re.compile(r"(?ai)passw|secret|token|api_?key")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{11,}")
DIGIT = re.compile("[0-9]")

BEFORE, VALUE, AFTER = 24, 40, 8  # characters of a window; longer candidates have several
WIDTH = BEFORE + VALUE + AFTER
REACH, FILTERS = 4, 32  # characters that a filter sees; number of filters
SHARE = 4096  # windows of a learner, about
DRAWN = 2000  # values drawn anew for each kind: one for every window, and at least so many for a learner
EPOCHS, RATE, STEP = 8, 0.004, 64
DOUBT_EPOCHS, DOUBT = 3, -1.0  # of the networks that judge what others may hold
STEPS = 256  # margins are counted in steps of 1 / STEPS
RECALL = 0.95

SPAN = "struct<start:int,order:int,end:int,kind:string>"
FOUND = pa.list_(pa.struct([("start", pa.int32()), ("order", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
CANDIDATES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()), ("windows", pa.string())]))


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, order, end, kind) of all matches of known formats, sorted."""
    out = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if kind != "assign" or ASSIGNED.search(text):
            out += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(out)


def windows(text: str, start: int, end: int) -> str:
    """A candidate in windows of ``WIDTH`` characters, each with the text before and after it."""
    before, after = text[max(0, start - BEFORE):start].rjust(BEFORE, "\0"), text[end:end + AFTER].ljust(AFTER, "\0")
    return "".join(before + text[at:min(at + VALUE, end)].ljust(VALUE, "\0") + after for at in range(start, end, VALUE))


def candidates(text: str, known: list[tuple[int, int, int, str]]) -> list[tuple[int, int, bool, str]]:
    """(start, end, whether a known span overlaps, windows) of every candidate."""
    out, at = [], 0
    reach = np.maximum.accumulate([end for _, _, end, _ in known]) if known else ()
    for m in CANDIDATE.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip("."))
        if end - start >= 12 and DIGIT.search(m[0]):
            while at < len(known) and known[at][0] < end:
                at += 1
            out.append((start, end, bool(at and reach[at - 1] > start), windows(text, start, end)))
    return out


def codes(text: str) -> np.ndarray:
    """Windows as numbers from 0 to 127: ASCII as it is, all else as 127."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 127).astype(np.uint8).reshape(-1, WIDTH)


def styles(read: np.ndarray) -> np.ndarray:
    """0 for values without letters, 1 with letters of one case, 2 of both."""
    value = read[:, BEFORE:BEFORE + VALUE]
    return ((value >= 65) & (value <= 90)).any(axis=1) * 1 + ((value >= 97) & (value <= 122)).any(axis=1)


@dataclass
class Network:
    """Filters over characters, pooled over the text before a value and over the value."""

    filters: np.ndarray  # (place in the filter, character, filter)
    bias: np.ndarray
    output: np.ndarray  # weights of the three pooled parts, and a constant
    scale: np.ndarray = None  # slope and shift of the calibration
    thresholds: np.ndarray = None  # by style

    def layers(self, read: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the filters answer at each place, and the pooled answers."""
        places = WIDTH - REACH + 1
        answers = np.maximum(sum(self.filters[k][read[:, k:k + places]] for k in range(REACH)) + self.bias, 0)
        value = answers[:, BEFORE:BEFORE + VALUE]
        return answers, np.concatenate([answers[:, :BEFORE].max(axis=1), value.max(axis=1), value.mean(axis=1), np.ones((len(read), 1))], axis=1)

    def margins(self, read: np.ndarray) -> np.ndarray:
        return np.concatenate([self.layers(read[i:i + 1024])[1] @ self.output for i in range(0, len(read), 1024)] or [np.empty(0)])

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.scale[0] * margins + self.scale[1])))

    def secrets(self, read: np.ndarray) -> np.ndarray:
        """Which windows reach the threshold of their style."""
        return self.probability(self.margins(read)) >= self.thresholds[styles(read)]


def drawn_values(read: np.ndarray, secret: bool, rng: np.random.Generator) -> np.ndarray:
    """Windows with other values in them: random keys, or words and numbers of the windows."""
    signs = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    alphabets = [signs, signs + "+/", signs + "-_", signs[26:], signs[:26] + signs[52:]]
    words = sorted(set(re.findall("[A-Za-z]{3,9}", bytes(read[:, :BEFORE]).decode("latin-1")))) or ["a"]
    one = lambda choices: choices[rng.integers(len(choices))]
    out = read.copy()
    for row in out:
        if secret:
            alphabet = one(alphabets)
            value = "".join(alphabet[i] for i in rng.integers(len(alphabet), size=rng.integers(20, 65)))
            value = (one(words)[:4] + one("-_") if rng.random() < 0.3 else "") + value
        else:
            parts = [one(words) if rng.random() < 0.6 else str(rng.integers(10 ** rng.integers(1, 9))) for _ in range(rng.integers(2, 6))]
            value = one("-_./").join([*parts, str(rng.integers(100))]).ljust(12, "0")
        row[BEFORE:BEFORE + VALUE] = np.frombuffer(value[:VALUE].ljust(VALUE, "\0").encode(), np.uint8)
    return out


def untrained(rng: np.random.Generator) -> Network:
    return Network(rng.normal(0, 0.1, (REACH, 128, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, 3 * FILTERS + 1).astype(np.float32))


def fit(start: Network, read: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Weights after one pass of gradient descent with adaptive steps on the logistic loss."""
    net = Network(start.filters.copy(), start.bias.copy(), start.output.copy())
    weights = [net.filters, net.bias, net.output]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    places, count, order = WIDTH - REACH + 1, 0, rng.permutation(len(read))
    for own in (order[i:i + STEP] for i in range(0, len(order), STEP)):
        answers, pooled = net.layers(read[own])
        error = (1 / (1 + np.exp(-(pooled @ net.output))) - labels[own]) / len(own)
        back = error[:, None] * net.output[:-1]
        change, rows = np.zeros_like(answers), np.arange(len(own))[:, None]
        for part, first, last in ((0, 0, BEFORE), (1, BEFORE, BEFORE + VALUE)):
            change[rows, first + answers[:, first:last].argmax(axis=1), np.arange(FILTERS)] += back[:, part * FILTERS:(part + 1) * FILTERS]
        value = change[:, BEFORE:BEFORE + VALUE]
        value += back[:, None, 2 * FILTERS:] / value.shape[1]
        change *= answers > 0
        flat = change.reshape(-1, FILTERS)
        seen = [np.eye(128, dtype=np.float32)[read[own, k:k + places].ravel()] for k in range(REACH)]
        count += 1
        for w, g, m, s in zip(weights, (np.stack([x.T @ flat for x in seen]), flat.sum(axis=0), error @ pooled), mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= RATE * (m / (1 - 0.9 ** count)) / (np.sqrt(s / (1 - 0.999 ** count)) + 1e-8)
    return np.concatenate([w.ravel() for w in weights])


def network(weights: np.ndarray) -> Network:
    """The network of weights as ``fit`` returns them."""
    filters, bias, output = np.split(weights.astype(np.float32), np.cumsum([REACH * 128 * FILTERS, FILTERS]))
    return Network(filters.reshape(REACH, 128, FILTERS), bias, output)


def calibrate(net: Network, margins: np.ndarray, labels: np.ndarray, style: np.ndarray, counts: np.ndarray, recall: float) -> None:
    """Fit the scale of the probabilities, then the highest thresholds that keep ``recall``.

    ``counts`` says how many findings have a margin, label and style. A style with fewer than
    20 labelled secrets takes the threshold of all styles.
    """
    inputs, secrets = np.column_stack([margins, np.ones(len(margins))]), counts[labels == 1].sum()
    targets = np.where(labels == 1, (secrets + 1) / (secrets + 2), 1 / (counts.sum() - secrets + 2))  # never quite sure
    loss = lambda scale: counts @ (np.logaddexp(0, inputs @ scale) - targets * (inputs @ scale)) + 5e-4 * ((scale - [1, 0]) ** 2).sum()
    net.scale = np.zeros(2)
    for _ in range(50):
        p = np.exp(-np.logaddexp(0, -inputs @ net.scale))
        curve = inputs.T @ (inputs * (counts * p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        change = np.linalg.solve(curve, inputs.T @ (counts * (p - targets)) + 1e-3 * (net.scale - [1, 0]))
        while np.abs(change).max() > 1e-9 and loss(net.scale - change) > loss(net.scale):  # a full step may go too far
            change = change / 2
        net.scale = net.scale - change

    def highest(own):
        order = np.flatnonzero(own)[np.argsort(margins[own])]
        total = np.cumsum(counts[order])
        return net.probability(margins[order[np.searchsorted(total, int((1 - recall) * total[-1]), side="right")]])

    found = labels == 1
    net.thresholds = np.array([highest(found & (style == k) if counts[found & (style == k)].sum() >= 20 else found) for k in range(3)])


def examples(share: pa.Table, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A learner's windows and windows with drawn values, their labels, which are held back and a half of them.

    Every fourth window of each kind is held back: it only serves the calibration.
    """
    known = share.column("known").to_numpy()
    every = codes("".join(share.column("window").to_pylist()))
    new = every[np.resize(rng.permutation(len(every)), max(len(every), DRAWN))]
    parts = [(every[known], 1), (drawn_values(new, True, rng), 1), (every[~known], 0), (drawn_values(new, False, rng), 0)]
    read, labels = np.concatenate([p for p, _ in parts]), np.concatenate([np.full(len(p), y) for p, y in parts])
    return read, labels, np.concatenate([np.arange(len(p)) % 4 == 3 for p, _ in parts]), rng.random(len(read)) < 0.5


def train(found: DataFrame, recall: float = RECALL, seed: int = 7) -> Network | None:
    """A network from all rows of ``found``: a ``window``, and whether it holds a ``known`` secret.

    Others may hold secrets of unknown formats. So two networks, each from one half of the
    windows, first judge the other half, and what they take for a secret teaches nothing.
    None without any window.
    """
    learners = -(-found.count() // SHARE)
    if not learners:
        return None
    shares = found.withColumn("learner", F.pmod(F.xxhash64("window"), F.lit(learners))).repartition(learners, "learner").groupBy("learner")

    def of_each(work, schema):
        """What ``work`` makes of every learner's examples."""
        def run(key, share):
            rng = np.random.default_rng([seed, key[0].as_py()])
            return pa.table(work(*examples(share.sort_by([("window", "ascending"), ("known", "ascending")]), rng), rng))
        return shares.applyInArrow(run, schema)

    def averaged(work):
        """Networks with the mean weights of all learners. Decimals add up to the same in any order."""
        each = of_each(lambda *given: {"net": range(len(nets := work(*given))), "weights": [w.tolist() for w in nets]}, "net long, weights array<double>")
        mean = each.select("net", F.posexplode("weights").alias("at", "weight")).groupBy("net", "at").agg(
            F.avg(F.col("weight").cast("decimal(28,16)")).cast("double").alias("weight")).toArrow().sort_by([("net", "ascending"), ("at", "ascending")])
        return [network(w) for w in np.split(mean["weight"].to_numpy(), mean["net"].to_numpy()[-1] + 1)]

    def doubtful(judges, read, labels, half):
        """Which others the network that learned from the other half takes for secrets."""
        first, second = (judge.margins(read) > DOUBT for judge in judges)
        return (labels == 0) & np.where(half, first, second)

    rng = np.random.default_rng(seed)
    judges, net = [untrained(rng), untrained(rng)], untrained(rng)
    for _ in range(DOUBT_EPOCHS):
        judges = averaged(lambda read, labels, held, half, rng, now=judges: [
            fit(judge, read[own], labels[own], rng) for judge, own in zip(now, (~half, half))])
    for _ in range(EPOCHS):
        def learn(read, labels, held, half, rng, now=net):
            own = ~held & ~doubtful(judges, read, labels, half)
            return [fit(now, read[own], labels[own], rng)]
        net, = averaged(learn)

    def judged(read, labels, held, half, rng):
        own = held & ~doubtful(judges, read, labels, half)
        return {"label": labels[own], "style": styles(read[own]).astype(np.int64), "step": np.floor(net.margins(read[own]) * STEPS).astype(np.int64)}

    counts = of_each(judged, "label long, style long, step long").groupBy("label", "style", "step").count().toArrow().sort_by(
        [(c, "ascending") for c in ("label", "style", "step")])
    label, style, step, count = (c.to_numpy() for c in counts.columns)
    calibrate(net, step / STEPS, label, style, count, recall)
    return net


def find_secrets(df: DataFrame, text: str = "text", recall: float = RECALL) -> DataFrame:
    """``df`` without ``text``, with spans of known formats (``known``) and all spans (``spans``).

    Both are arrays of ``SPAN``, sorted by start; places count code points and ends are
    exclusive. The network's findings have the kind ``secret`` and don't overlap known ones.
    It learns from all candidates, each with what its first window shows, and then reads every
    one of them in full. Null and empty texts have no spans.
    ``df`` may hold repeated rows; columns named ``known`` and ``spans`` are replaced.
    """
    names = [c for c in df.columns if c not in (text, "known", "spans")]
    maybe, added = unused(df, "candidates", "added")
    others = df.select(*(F.col(f"`{c}`") for c in names)).schema.fields
    nested = df.sparkSession.createDataFrame([], f"known array<{SPAN}>, c array<struct<start:int,end:int,known:boolean,windows:string>>").schema

    def look(batches):
        for batch in batches:
            for part in slices(batch, text):
                texts = [t or "" for t in part.column(text).to_pylist()]
                known = [known_spans(t) for t in texts]
                own = [candidates(t, k) for t, k in zip(texts, known)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *(pa.array([[dict(zip((f.name for f in kind.value_type), x)) for x in row] for row in rows], kind)
                                                  for rows, kind in ((known, FOUND), (own, CANDIDATES)))], [*names, "known", maybe])

    looked = stored(df.select(*(F.col(f"`{c}`") for c in [*names, text])).mapInArrow(look, StructType(
        [*others, nested["known"], StructField(maybe, nested["c"].dataType)])), "candidates")
    each = looked.select(F.explode(maybe).alias("c")).select("c.known", F.substr("c.windows", F.lit(1), F.lit(WIDTH)).alias("window"))
    net = train(stored(each.distinct(), "windows"), recall)

    def judge(batches):
        for batch in batches:
            rows = batch.column(maybe).to_pylist()
            open_ = [(i, c) for i, row in enumerate(rows) for c in row if not c["known"]]
            out = [[] for _ in rows]
            if open_:
                counts = np.array([len(c["windows"]) // WIDTH for _, c in open_])
                found = np.logical_or.reduceat(net.secrets(codes("".join(c["windows"] for _, c in open_))), np.cumsum(counts) - counts)
                for k in np.flatnonzero(found):
                    i, c = open_[k]
                    out[i].append({"start": c["start"], "order": len(FORMATS), "end": c["end"], "kind": "secret"})
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in [*names, "known"]), pa.array(out, FOUND)], [*names, "known", added])

    judged = looked.mapInArrow(judge, StructType([*others, nested["known"], StructField(added, ArrayType(nested["known"].dataType.elementType))]))
    return judged.select(*(F.col(f"`{c}`") for c in names), "known", F.sort_array(F.concat("known", added)).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document.

    One row per document: ``doc_id``, a count for each known format, ``base_sha256`` (digest of
    the list of known spans) and ``spans`` (the list of all spans).
    """
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FORMATS), F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))
