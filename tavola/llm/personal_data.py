"""Personal data in texts: rules for well-formed entities and a semi-Markov model for the rest.

Rules find e-mail addresses, IPv4 addresses, payment card and international phone numbers. A
semi-Markov conditional random field then reads the stretches of text that hold digits or an at
sign. It scores whole candidate spans, such as a phone number without its plus sign, by features
of the span, and picks boundaries and kinds together with dynamic programming over spans of a
bounded number of pieces. What rules found stays; the model adds spans that overlap none of it.

The model learns from the rules' own findings in a bounded sample of texts, and from phone numbers
among them without the plus sign or country code that the rule needs. Offsets count characters; ends are exclusive.

Defined results: null and empty texts have no spans; repeated rows get equal results. Other
columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.tables import table

KINDS = ("email", "ip", "card", "phone")
TRAINING_TEXTS = 600
# Shapes of stretches to learn from, for each kind and for stretches without an entity.
SHAPES_PER_KIND = 12
MOST_PIECES = 24
# A span is added only if the model prefers it to plain text by this much (log-odds).
MARGIN = 3.0
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_STRETCH = re.compile(r"\S+")
_PIECE = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")
_FEATURES = 64

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from each at sign outwards, so that long runs cost no more."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = _LOCAL.match(text[free:at][::-1]).end()
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield "email", at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def rule_spans(text: str) -> list[Span]:
    """All well-formed entities, by kind in the order of ``KINDS``, then by place."""
    if not _MARKED.search(text):
        return []
    spans = list(_emails(text))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.group().split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match.group())
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", match.group())) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def _marked_stretches(text: str) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring words that all hold a digit or an at sign."""
    start = end = None
    for match in _STRETCH.finditer(text):
        if _MARKED.search(match.group()):
            if start is not None and match.start() > end + 1:
                yield start, end
                start = None
            start, end = match.start() if start is None else start, match.end()
        elif start is not None:
            yield start, end
            start = None
    if start is not None:
        yield start, end


def _span_features(pieces: list[str], before: str, after: str) -> list[int]:
    """Places of the features that hold for a whole candidate span."""
    numbers = [piece for piece in pieces if piece.isdigit()]
    letters = [piece for piece in pieces if piece.isalpha()]
    marks = [piece for piece in pieces if not piece.isalnum()]
    digits = "".join(numbers)
    at = pieces.index("@") if "@" in pieces else -1
    held = [0, 1 + min(len(digits), 20), 22 + min(len(numbers), 6), 29 + min(marks.count("."), 4), 34 + min(marks.count("-"), 3)]
    tests = (pieces[0] == "+", at > 0, at > 0 and "." in pieces[at:], bool(letters) and at < 0, "(" in marks, " " in marks,
             13 <= len(digits) <= 19 and passes_luhn(digits), len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers),
             before.isalnum() or before in ("@", "."), after.isalnum() or after == "@", len(marks) > len(numbers) + len(letters),
             marks.count("@") > 1, bool(numbers) and len(numbers[-1]) == 4, bool(set(marks) - set("+.-()@ _%")))
    return held + [38 + k for k, holds in enumerate(tests) if holds]


def _candidates(text: str) -> tuple[list[int], list[tuple[int, int, list[int]]]]:
    """Piece bounds of a stretch, and its candidate spans (first piece, end piece, features)."""
    found = [match.group() for match in _PIECE.finditer(text)]
    bounds = [0, *np.cumsum([len(piece) for piece in found]).tolist()]
    spans = []
    for first, piece in enumerate(found):
        if not (piece.isalnum() or piece in "+("):
            continue
        digits, at = 0, False
        for end in range(first + 1, min(len(found), first + MOST_PIECES) + 1):
            last = found[end - 1]
            digits, at = digits + len(last) * last.isdigit(), at or last == "@"
            if last.isalnum() and last.isascii() and (digits >= 7 or digits >= 4 and end - first >= 7 or at and end - first >= 5):
                spans.append((first, end, _span_features(found[first:end], found[first - 1] if first else "", found[end] if end < len(found) else "")))
    return bounds, spans


def _scores(weights: np.ndarray, spans: list[tuple[int, int, list[int]]]) -> np.ndarray:
    """One row per span, one column per kind."""
    return np.array([weights[:, held].sum(axis=1) for _, _, held in spans]).reshape(-1, len(KINDS))


def _expected(size: int, spans: list, scores: np.ndarray) -> np.ndarray:
    """Probability of each span and kind over all ways to divide a stretch into spans and plain pieces."""
    ahead, behind = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
    ahead[0] = behind[size] = 0.0
    totals = np.logaddexp.reduce(scores, axis=1)
    by_end, by_start = [[] for _ in range(size + 1)], [[] for _ in range(size + 1)]
    for k, (first, end, _) in enumerate(spans):
        by_end[end].append(k)
        by_start[first].append(k)
    for place in range(1, size + 1):
        ahead[place] = np.logaddexp.reduce([ahead[place - 1], *(ahead[spans[k][0]] + totals[k] for k in by_end[place])])
    for place in range(size - 1, -1, -1):
        behind[place] = np.logaddexp.reduce([behind[place + 1], *(behind[spans[k][1]] + totals[k] for k in by_start[place])])
    outer = np.array([ahead[first] + behind[end] for first, end, _ in spans])
    return np.exp(scores + outer[:, None] - ahead[size])


def _variants(part: str, own: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """The stretch itself and, for a phone number, forms without its plus sign or country code."""
    yield part, own
    if len(own) == 1 and own[0] == ("phone", 0, len(part)):
        for cut in {1, part.find(" ") + 1} - {0}:
            yield part[cut:], [("phone", 0, len(part) - cut)]


def _examples(texts: list[str]) -> list[tuple]:
    """(weight, pieces, candidate spans, which of them are right) of stretches that differ in shape.

    Each kind has the same weight in all, and so have stretches without an entity.
    """
    seen, examples, of_kind = set(), [], Counter()
    for text in texts:
        known = rule_spans(text)
        for start, end in _marked_stretches(text):
            own = [(kind, a - start, b - start) for kind, a, b in known if start <= a and b <= end]
            for part, spans_in in _variants(text[start:end], own) if end - start <= 100 else ():
                shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]", "9", part))
                bounds, spans = _candidates(part)
                kinds = " ".join(sorted({kind for kind, _, _ in own}))
                if shape in seen or not spans or of_kind[kinds] >= SHAPES_PER_KIND:
                    continue
                seen.add(shape)
                of_kind[kinds] += 1
                gold = np.zeros((len(spans), len(KINDS)))
                for k, (first, last, _) in enumerate(spans):
                    for kind, a, b in spans_in:
                        if (bounds[first], bounds[last]) == (a, b) and not gold[k].any():
                            gold[k, KINDS.index(kind)] = 1
                examples.append((kinds, len(bounds) - 1, spans, gold))
    return [(1 / of_kind[kinds], *example) for kinds, *example in examples]


def train(texts: list[str], rounds: int = 60, rate: float = 0.7, penalty: float = 0.002) -> np.ndarray:
    """Span weights by kind: gradient ascent on the likelihood of what rules find in ``texts``."""
    examples = _examples(texts)
    weights = np.zeros((len(KINDS), _FEATURES))
    squares = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        slope = -penalty * weights
        for weight, size, spans, gold in examples:
            change = gold - _expected(size, spans, _scores(weights, spans))
            for (_, _, held), row in zip(spans, change):
                slope[:, held] += weight * row[:, None]
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
    return weights


def model_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The best division of each marked stretch, by dynamic programming over whole spans."""
    result = []
    for start, end in _marked_stretches(text):
        bounds, spans = _candidates(text[start:end])
        if not spans:
            continue
        scores = _scores(weights, spans) - MARGIN
        by_end: list[list[int]] = [[] for _ in bounds]
        for k, (_, last, _) in enumerate(spans):
            by_end[last].append(k)
        best, choice = [0.0] * len(bounds), [-1] * len(bounds)
        for place in range(1, len(bounds)):
            best[place] = best[place - 1]
            for k in by_end[place]:
                reached = best[spans[k][0]] + scores[k].max()
                if reached > best[place]:
                    best[place], choice[place] = reached, k
        place = len(bounds) - 1
        while place > 0:
            k = choice[place]
            if k >= 0:
                result.append((KINDS[scores[k].argmax()], start + bounds[spans[k][0]], start + bounds[place]))
            place = spans[k][0] if k >= 0 else place - 1
    return result


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """What rules find, and that together with the model's additions, both in order."""
    base = rule_spans(text)
    if not base and not _MARKED.search(text):
        return base, base
    added = [span for span in model_spans(text, weights) if all(span[2] <= a or b <= span[1] for _, a, b in base)]
    return base, sorted(base + added, key=lambda span: (KINDS.index(span[0]), span[1]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(documents: DataFrame) -> DataFrame:
    """Per row: counts of what rules find, a digest of it, and all spans as kind:start:end."""
    marked = documents.select("text").where(F.col("text").rlike("[0-9@]"))
    # Twice as many as needed by hash, whatever the number of tasks; copies count once.
    share = min(1.0, 2 * TRAINING_TEXTS / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < int(share * (1 << 40))).distinct()
    sample = chosen.orderBy(F.xxhash64("text")).limit(TRAINING_TEXTS).toPandas()["text"].tolist()
    weights = train(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(text.as_py() or "", weights) for text in batch.column("text")]
            counts = {f"n_{kind}": pa.array([sum(span[0] == kind for span in base) for base, _ in found], pa.int64()) for kind in KINDS}
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **counts, "base_sha256": pa.array(
                [hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found], pa.string()),
                "spans": pa.array([_listed(spans) for _, spans in found], pa.string())})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def personal_data_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(table(spark, data_dir, "documents"))
