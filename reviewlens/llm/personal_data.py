"""Personal data in texts: exact patterns plus spans learned by weak supervision.

E-mail and IP addresses, payment cards and phone numbers follow exact rules.
Other tokens with digits may be credentials. Four simple labelers vote on
each (format, word list, context, shape); none is right every time. Their
vote patterns are counted over the whole corpus, expectation-maximisation
estimates how reliable each labeler is, and a logistic classifier trained on
the resulting probabilities decides from votes and shape together.

The texts are read once and never shuffled. The fit sees only counts of
distinct patterns, of which there are a few thousand at most.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.frames import map_batches, stored

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\s,;\"'()<>]+")

# Formats of access keys and tokens that their issuers publish.
_KEY_FORMAT = re.compile(r"(AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abps]-[A-Za-z0-9-]{10,}|eyJ[\w-]+\.[\w-]+\.[\w-]+|[0-9a-f]{16,}|[A-Za-z0-9+/]{32,}={0,2}")
# Words that name a credential.
_NAMES = re.compile(r"passw(or)?d|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential", re.IGNORECASE)
_CUES = re.compile(r"\b(login|account|key|pin|auth\w*|bearer|signed?)\b[^\w]*$", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Address by address from each @ outwards, so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def exact_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind in ``KINDS`` as code points, end exclusive, in order."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    spans["email"] = list(_emails(text))
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
            spans["ip"].append(m.span())
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans["card"].append(m.span())
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans["phone"].append(m.span())
    return spans


def _votes(text: str, start: int, end: int) -> tuple[int, int]:
    """The four labelers' votes (0 no, 1 abstains, 2 yes) and the token's shape, each as one number."""
    token = text[start:end]
    value = re.split(r"[=:]", token)[-1].strip(".!?")
    letters, digits = sum(c.isalpha() for c in value), sum(c.isdigit() for c in value)
    before = text[max(0, start - 24) : start]
    format_vote = 2 if _KEY_FORMAT.fullmatch(value) else 0 if len(value) < 8 else 1
    name_vote = 2 if _NAMES.search(token[: len(token) - len(value)] or before[-14:]) else 1 if letters and digits else 0
    context_vote = 2 if re.search(r"[=:]\s*$", text[max(0, start - 2) : start] + token[: len(token) - len(value)]) or _CUES.search(before) else 1 if len(value) >= 12 else 0
    shape_vote = 2 if len(value) >= 12 and letters >= 2 and digits >= 2 else 0 if not letters or len(value) < 8 else 1
    shape = min(len(value) // 4, 7) * 8 + min(3, int(4 * digits / max(1, len(value)))) * 2 + int(value != value.lower())
    return ((format_vote * 3 + name_vote) * 3 + context_vote) * 3 + shape_vote, shape


def _scan(text: str) -> tuple[dict[str, list[tuple[int, int]]], list[dict[str, int]]]:
    if not re.search("[0-9@]", text):
        return {kind: [] for kind in KINDS}, []
    spans = exact_spans(text)
    taken = sorted(span for found in spans.values() for span in found)
    candidates, k = [], 0
    # Only tokens with a digit are candidates.
    digit = re.search("[0-9]", text)
    at = 0
    while digit:
        begin = digit.start()
        while begin > at and not text[begin - 1].isspace() and text[begin - 1] not in ",;\"'()<>":
            begin -= 1
        token = _TOKEN.match(text, begin)
        at = token.end()
        while k < len(taken) and taken[k][1] <= begin:
            k += 1
        if k == len(taken) or taken[k][0] >= at:
            votes, shape = _votes(text, begin, at)
            candidates.append({"start": begin, "end": at, "votes": votes, "shape": shape})
        digit = re.compile("[0-9]").search(text, at)
    return spans, candidates


_SCANNED = (
    "n_email long, n_ip long, n_card long, n_phone long, base string, base_sha256 string, "
    "candidates array<struct<start: int, end: int, votes: int, shape: int>>"
)


def fit_labelers(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern is positive, by expectation-maximisation.

    ``votes`` has one row per pattern and one column per labeler with 0 (no),
    1 (abstains) or 2 (yes). Labelers count as independent given the truth.
    """
    belief = np.clip((votes - 1).mean(axis=1) * 0.5 + 0.5, 0.02, 0.98)
    for _ in range(rounds):
        logit = np.zeros(len(votes))
        for sign, weight in ((1, belief * counts), (-1, (1 - belief) * counts)):
            logit += sign * np.log(weight.sum() + 1)
            for labeler in range(votes.shape[1]):
                rate = np.bincount(votes[:, labeler], weights=weight, minlength=3) + 0.5
                logit += sign * np.log(rate / rate.sum())[votes[:, labeler]]
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return belief


def _features(votes: np.ndarray, shape: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(votes)), votes == 2, votes == 0, shape // 8 / 7, shape % 8 // 2 / 3, shape % 2]).astype(float)


def fit_span_classifier(patterns: np.ndarray, counts: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Probability that a candidate of each ``(votes, shape)`` pattern is a credential."""
    votes = np.stack([patterns[:, 0] // 3**k % 3 for k in (3, 2, 1, 0)], axis=1)
    belief = fit_labelers(votes, counts)
    x, weights = _features(votes, patterns[:, 1]), None
    weights = np.zeros(x.shape[1])
    share = counts / counts.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (share * (belief - p)) - penalty * weights / len(x)
        curvature = (x * (share * p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1]) / len(x)
        step = np.linalg.solve(curvature, gradient)
        weights += np.clip(step, -2, 2)
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each ``(doc_id, text)`` row.

    Returns ``doc_id``, counts ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base`` (exact spans as ``kind:start:end``, by kind, then start),
    ``base_sha256`` (lower-case hex of ``base``) and ``spans`` (``base``, then
    learned ``secret`` spans). A null text counts as empty.
    """
    names = [part.split()[0] for part in _SCANNED.split(", candidates")[0].split(", ")]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in [*names, "candidates"]}
            for text in batch.column("text"):
                spans, candidates = _scan(text.as_py() or "")
                for kind in KINDS:
                    rows[f"n_{kind}"].append(len(spans[kind]))
                base = ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])
                rows["base"].append(base)
                rows["base_sha256"].append(hashlib.sha256(base.encode()).hexdigest())
                rows["candidates"].append(candidates)
            span = pa.struct([(n, pa.int32()) for n in ("start", "end", "votes", "shape")])
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.list_(span)]
            arrays = [pa.array(values, type=kind) for values, kind in zip(rows.values(), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=["doc_id", *rows])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.select("doc_id", "text").transform(map_batches, scan, f"doc_id {id_type}, {_SCANNED}"), "personal-data")

    patterns = found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.shape").count().orderBy("votes", "shape").collect()
    accepted: list[int] = []
    if patterns:
        table = np.array([(r["votes"], r["shape"]) for r in patterns])
        chance = fit_span_classifier(table, np.array([r["count"] for r in patterns], dtype=float))
        accepted = [int(v) * 64 + int(s) for (v, s), p in zip(table, chance, strict=True) if p >= 0.5]
    codes = F.array(*map(F.lit, accepted)) if accepted else F.array().cast("array<int>")
    learned = F.transform(
        F.filter("candidates", lambda c: F.array_contains(codes, c["votes"] * 64 + c["shape"])),
        lambda c: F.concat_ws(":", F.lit(SECRET), c["start"].cast("string"), c["end"].cast("string")),
    )
    spans = F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), F.when(F.size(learned) > 0, F.array_join(learned, ",")))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", spans.alias("spans"), "base")
