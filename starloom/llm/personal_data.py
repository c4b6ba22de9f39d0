"""Personal data in texts: exact rules, and a skip-chain conditional random field.

The rules find e-mail and IP addresses, card and phone numbers. The field then
labels the tokens that the rules passed over, secrets among them: neighbours
share a potential, and all mentions of a token in a document share one with a
node of their own, so that loopy message passing carries a label from one
mention to the others, however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order of spans that start together; label 0 is none.
KINDS = ["email", "ip", "card", "phone"]
#: Kinds with those that only the field labels.
LABELS = [*KINDS, "secret"]
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Keys and passwords look like letters and digits drawn at random.
RANDOM, TURN = re.compile(r"[A-Za-z0-9+/_-]{20,}"), re.compile(r"[0-9][A-Za-z]|[A-Za-z](?=[0-9])")
TOKEN, NORMAL = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^0-9a-z]+")

#: Buckets of token shapes, and documents that the field is fitted on, about.
SHAPES, SAMPLE = 4096, 20_000
#: A shape counts for less, and a label costs something, where the rules found nothing.
SHAPE_WEIGHT, UNFOUND = 0.25, 2.0
#: Message passing ends when no message changes by more than SETTLED. Loops may
#: keep it from settling, so it ends after ROUNDS in any case.
SETTLED, ROUNDS = 0.01, 200


class Field(NamedTuple):
    """Log potentials: by shape and label, of neighbours and of repeats."""

    shape: np.ndarray
    neighbours: np.ndarray
    repeats: np.ndarray


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address begins as far left of its @ as the characters allow."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all that the rules find, in order."""
    spans = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c in "0123456789" for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def secrets(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Random-looking strings outside the given spans."""
    kind = LABELS.index("secret")
    random = [(m.start(), kind, m.end()) for m in RANDOM.finditer(text) if len(TURN.findall(m[0])) >= 5]
    return [s for s in random if not any(a < s[2] and s[0] < b for a, _, b in found)] if random else random


def shape(token: str) -> int:
    """A bucket for the pattern of letters, digits and signs of a token."""
    pattern = re.sub(r"[^\W\d_]+", "a", token)
    return crc32(re.sub(r"[0-9]+", lambda m: f"{min(len(m[0]), 20)}.", pattern).encode()) % SHAPES


class Graph(NamedTuple):
    """Tokens of several documents that may be personal data, and their links."""

    text: list[int]
    start: list[int]
    end: list[int]
    shape: list[int]
    label: list[int]  # by the rules
    neighbours: list[tuple[int, int]]
    repeats: list[tuple[int, int]]  # each mention with the first one of its form


def likely_tokens(text: str, found: list[tuple[int, int, int]], known: set[str]) -> Iterator[tuple[int, int, str, str, int]]:
    """Place among the tokens, start, token, normal form and label by the rules
    of each token that has a digit or @ or whose normal form is known."""
    k = 0
    for i, m in enumerate(TOKEN.finditer(text)):
        token = m[0]
        signed = "@" in token or any(d in token for d in "0123456789")
        if not signed and not known:
            continue
        core = token.strip(".,;:!?()[]{}\"'<>")
        same = NORMAL.sub("", core.lower())
        if not signed and same not in known:
            continue
        start = m.start() + token.find(core)
        while k < len(found) and found[k][2] <= start:
            k += 1
        yield i, start, core, same, next((s[1] + 1 for s in found[k:k + 4] if s[0] < start + len(core) and start < s[2]), 0)


def token_graph(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Graph:
    g = Graph([], [], [], [], [], [], [])
    for row, (text, found) in enumerate(zip(texts, spans)):
        first, before = {}, -2
        # Only addresses can do without digits, so only they are looked for in plain words.
        known = {same for *_, same, label in likely_tokens(text, found, set()) if label and len(same) >= 5} if any(s[1] == 0 for s in found) else set()
        for i, start, core, same, inside in likely_tokens(text, found, known):
            node = len(g.text)
            for values, v in zip(g[:5], (row, start, start + len(core), shape(core), inside)):
                values.append(v)
            if before == i - 1:
                g.neighbours.append((node - 1, node))
            before = i
            if len(same) >= 5:  # shorter ones repeat by chance
                if first.setdefault(same, node) != node:
                    g.repeats.append((first[same], node))
    return g


def beliefs(unary: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Label probabilities of every node after loopy message passing."""
    source = np.concatenate([np.concatenate([e[:, 0], e[:, 1]]) for e, _ in links])
    target = np.concatenate([np.concatenate([e[:, 1], e[:, 0]]) for e, _ in links])
    potential = np.concatenate([np.concatenate([np.repeat(p[None], len(e), 0), np.repeat(p.T[None], len(e), 0)]) for e, p in links])
    back = np.concatenate([np.roll(np.arange(2 * len(e)), len(e)) + 2 * sum(len(x) for x, _ in links[:i]) for i, (e, _) in enumerate(links)])
    messages = np.zeros((len(source), unary.shape[1]))
    total = unary.copy()
    for _ in range(ROUNDS if len(source) else 0):
        rest, old = total[source] - messages[back], messages
        messages = np.logaddexp.reduce(rest[:, :, None] + potential, axis=1)
        messages -= messages.max(1, keepdims=True)
        if np.abs(messages - old).max() < SETTLED:
            break
        total = unary.copy()
        np.add.at(total, target, messages)
    p = np.exp(total - total.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def all_spans(texts: list[str], field: Field) -> tuple[list, list]:
    """For each text, what the rules find, and that with what the field adds."""
    base = [rule_spans(t) for t in texts]
    more = [[*s, *secrets(t, s)] for t, s in zip(texts, base)]
    g = token_graph(texts, [sorted(s) for s in more])
    if not g.text:
        return base, [sorted(s) for s in more]
    label, n = np.array(g.label), len(LABELS) + 1
    unary = SHAPE_WEIGHT * field.shape[g.shape] - UNFOUND * (np.arange(n) > 0)
    # Mentions of one form meet in a node of their own. Those without a label
    # look alike and were missed alike, so together they weigh as much as one.
    repeats = np.array(g.repeats, np.int64).reshape(-1, 2)
    forms, hub = np.unique(repeats[:, 0], return_inverse=True)
    mentions = np.concatenate([np.column_stack([len(label) + hub, repeats[:, 1]]), np.column_stack([len(label) + np.arange(len(forms)), forms])])
    missed = np.bincount(mentions[:, 0], label[mentions[:, 1]] == 0, len(label) + len(forms))
    unary[mentions[:, 1]] /= np.maximum(missed[mentions[:, 0]], 1)[:, None]
    unary[label > 0] = np.where(np.arange(n) == label[label > 0][:, None], 0, -30.0)
    unary = np.concatenate([unary, np.zeros((len(forms), n))])
    p = beliefs(unary, [(np.array(g.neighbours, np.int64).reshape(-1, 2), field.neighbours), (mentions, field.repeats)])
    for i in np.flatnonzero((label == 0) & (p[:len(label), 0] < 0.5)).tolist():
        more[g.text[i]].append((g.start[i], int(p[i, 1:].argmax()), g.end[i]))
    return base, [sorted(s) for s in more]


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Field:
    """Estimate each potential from rule labels in about :data:`SAMPLE` documents.

    The sample is drawn by a hash of the id. Potentials are fitted piece by
    piece, as smoothed log ratios of counts.
    """
    n, count = len(LABELS) + 1, docs.count()
    sample = docs.where(F.pmod(F.xxhash64(id_col), F.lit(max(1, count // SAMPLE))) == 0).select(F.col(text_col).alias("text"))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _with_signs(batch.column(0))[0]
            spans = [rule_spans(t) for t in texts]
            g = token_graph(texts, [sorted([*s, *secrets(t, s)]) for t, s in zip(texts, spans)])
            label = np.array(g.label, np.int64)
            cells = [np.array(g.shape, np.int64) * n + label]
            for j, e in enumerate((g.neighbours, g.repeats)):
                e = np.array(e, np.int64).reshape(-1, 2)
                cells.append((SHAPES + j * n) * n + label[e[:, 0]] * n + label[e[:, 1]])
            cell, times = np.unique(np.concatenate(cells), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(times)], ["cell", "n"])

    found = sample.mapInArrow(counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((SHAPES + 2 * n) * n)
    table[found["cell"].to_numpy(np.int64)] = found["n"]
    shapes, links = table[:SHAPES * n].reshape(-1, n), table[SHAPES * n:].reshape(2, n, n)
    links[1, 0, 1:] = links[1, 1:, 0] = 0  # a repeat without a label may be one that the rules missed
    prior = (shapes.sum(0) + 1) / (shapes.sum() + n)
    shape_part = np.log((shapes + prior) / (shapes.sum(1, keepdims=True) + 1))
    # Neighbours, and mentions of one form far more, agree unless seen otherwise.
    pairs = links + links.transpose(0, 2, 1) + 1 + np.array([9, 99])[:, None, None] * np.eye(n)
    share = pairs / pairs.sum((1, 2), keepdims=True)
    ratio = np.log(share / (share.sum(2, keepdims=True) * share.sum(1, keepdims=True)))
    return Field(shape_part, ratio[0], ratio[1])


def _with_signs(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Texts with a digit or @, which all personal data and secrets have, and their rows."""
    has = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)
    return texts.filter(has).to_pylist(), np.flatnonzero(has.to_numpy(zero_copy_only=False))


def spans_finder(field: Field):
    """A function from a text column to its spans.

    The result has ``base`` (found by the rules) and ``spans`` (with those
    that the field adds), arrays of kind, start and end in code points.
    NULL and empty texts have none.
    """
    item = "array<struct<kind:string,start:long,end:long>>"

    @F.arrow_udf(f"struct<base:{item},spans:{item}>")
    def personal_spans(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts, rows = _with_signs(column)
            made = all_spans(texts, field)
            yield pa.StructArray.from_arrays([_span_lists(s, rows, len(column)) for s in made], ["base", "spans"])

    return personal_spans


def _span_lists(spans: list, rows: np.ndarray, n: int) -> pa.ListArray:
    flat = [x for s in spans for x in s]
    counts = np.zeros(n + 1, np.int32)
    counts[rows + 1] = [len(s) for s in spans]
    values = pa.StructArray.from_arrays(
        [pa.array([LABELS[k] for _, k, _ in flat], pa.string()), pa.array([a for a, _, _ in flat], pa.int64()), pa.array([b for _, _, b in flat], pa.int64())],
        ["kind", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), values)


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets.

    Overlapping spans are replaced as one, under the kind of the first.
    """
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("upto"))
    piece = lambda a, s: F.when(s["start"] >= a["upto"], F.concat(
        a["out"], F.substring(text, (a["upto"] + 1).cast("int"), (s["start"] - a["upto"]).cast("int")), F.lit("<"), s["kind"], F.lit(">"))).otherwise(a["out"])
    done = F.aggregate(spans, start, lambda a, s: F.struct(piece(a, s).alias("out"), F.greatest(a["upto"], s["end"]).alias("upto")),
                       lambda a: F.concat(a["out"], F.substring(text, (a["upto"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
