"""Finding secrets in text: known patterns, and high-entropy strings.

Patterns catch assignments (``token = ...``), cloud access keys and long hex
strings. Other secrets look like nothing but noise. For those, every long
run of key characters is scanned with a sliding window: counts of the
window's characters are updated as it moves, giving its Shannon entropy in
constant time per step. A window counts if its entropy reaches the limit of
its character class. Runs on the allow-list (identifiers such as UUIDs,
documented sample keys, alphabets) are let through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{24}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")


@dataclass(frozen=True)
class EntropyLimits:
    """Window length, and bits per character from which a window of each class is a secret."""

    window: int = 20
    hex: float = 3.0
    alphanumeric: float = 3.7
    base64: float = 3.8


#: Words run together, each with one capital at most but for one abbreviation. Letters in random case rarely fit.
NAME = r"[a-z]*+(?:[A-Z][a-z]++)*+[A-Z]*+(?:[a-z]++(?:[A-Z][a-z]++)*+)?+"
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    r"[0-9_=+/-]+",                                         # numbers, dates, rulers
    rf"(?:{NAME}[_=+/-]++)*+{NAME}",                        # words joined by separators, paths
    r"(?i).{0,40}(example|sample|dummy|placeholder|changeme|redacted).{0,40}",
    r"(?i).{0,40}(abcdefghij|0123456789).{0,40}",           # alphabets
    r"([A-Za-z]+[_/-]+|[0-9]+[_/-]+)+([A-Za-z]+|[0-9]+)",     # names and numbers joined by separators
)


def _class_limit(run: str, limits: EntropyLimits) -> float:
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", run):
        return limits.hex
    return limits.alphanumeric if run.isalnum() else limits.base64


def entropy_stretch(run: str, limits: EntropyLimits) -> tuple[int, int] | None:
    """From the first to the last window of ``run`` whose entropy reaches its class's limit."""
    width, limit = limits.window, _class_limit(run, limits)
    weight = [n * log2(n) if n else 0.0 for n in range(width + 1)]
    counts = dict.fromkeys(run, 0)
    total, first, last = 0.0, None, None
    for at, letter in enumerate(run):
        n = counts[letter]
        total += weight[n + 1] - weight[n]
        counts[letter] = n + 1
        if at >= width - 1:
            if log2(width) - total / width >= limit:
                first, last = at - width + 1 if first is None else first, at + 1
            gone = run[at - width + 1]
            n = counts[gone]
            total += weight[n - 1] - weight[n]
            counts[gone] = n - 1
    return None if first is None else (first, last)


def find_secrets(text: str | None, limits: EntropyLimits = EntropyLimits(),
                 allowed: tuple[str, ...] = ALLOWED) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then in the order of ``KINDS``."""
    if not text:
        return []
    found: list[tuple[str, int, int]] = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    longest = max(map(len, text.split()), default=0)
    if longest >= 24 and LONG_HEX.search(text):
        found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    if longest >= limits.window:
        found += _noise(text, sorted((a, b) for _, a, b in found), limits, allowed)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _noise(text: str, known: list[tuple[int, int]], limits: EntropyLimits,
           allowed: tuple[str, ...]) -> Iterator[tuple[str, int, int]]:
    """Noisy stretches of the candidates, which are cut where ``known`` spans (sorted) lie in them."""
    at = 0
    for match in CANDIDATE.finditer(text):
        if any(re.fullmatch(rule, match[0]) for rule in allowed):
            continue
        start, end = match.span()
        while at < len(known) and known[at][1] <= start:
            at += 1
        later = at
        while start < end:
            cut = min(known[later][0], end) if later < len(known) else end
            part = text[start:cut]
            if len(part) >= limits.window and not any(re.fullmatch(rule, part) for rule in allowed):
                stretch = entropy_stretch(part, limits)
                if stretch:
                    yield "entropy", start + stretch[0], start + stretch[1]
            start = max(start, known[later][1]) if later < len(known) else end
            later += 1


def secret_spans(text: Column | str, limits: EntropyLimits = EntropyLimits(),
                 allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Array of structs (kind, start, end) over each whole text; empty for NULL and empty texts."""
    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(x.as_py(), limits, allowed)]
                for x in column]
        return pa.array(rows, kind)

    return scan(F.col(text) if isinstance(text, str) else text)


def redact_secrets(text: Column | str, mark: str = "[REDACTED]", limits: EntropyLimits = EntropyLimits(),
                   allowed: tuple[str, ...] = ALLOWED) -> Column:
    """The text with every secret span replaced by ``mark``; overlapping spans become one mark. NULL stays NULL."""
    def clean(text: str | None) -> str | None:
        parts, done = [], 0
        for _, start, end in find_secrets(text, limits, allowed):
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join(parts) + text[done:] if parts else text

    @F.arrow_udf("string")
    def scan(column: pa.Array) -> pa.Array:
        return pa.array([clean(x.as_py()) for x in column], pa.string())

    return scan(F.col(text) if isinstance(text, str) else text)
