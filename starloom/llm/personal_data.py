"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass over the text finds anchors: at signs, digits, URL schemes and keywords. A
small parser for each PII type then expands the anchor to the full span and validates it. Text
without anchors is never rescanned, and no parser reads a character more than a few times, so the
scan runs in linear time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.personal_parsers import DETECTORS
from starloom.llm.texts import map_texts
from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

PII_TYPES = tuple(DETECTORS)

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_pii(
    documents: DataFrame,
    text: str = "text",
    output: str = "spans",
    pii_types: Sequence[str] = PII_TYPES,
) -> DataFrame:
    """Add an array of ``(kind, start, end)`` PII spans. Offsets are in code points, and ``end`` is exclusive.

    Spans are sorted by start, then by the order of ``pii_types``. Spans of the same type never
    overlap, but spans of different types may. A null or empty text has no spans.
    """
    scanner = PiiScanner(pii_types)

    def scan_batch(texts: list[str]) -> pa.Array:
        return pa.array([scanner.spans(text) for text in texts], _SPANS)

    return documents.withColumn(
        output,
        map_texts(
            text, scan_batch, "array<struct<kind: string, start: int, end: int>>"
        ),
    )


def redact_pii(
    documents: DataFrame, text: str = "text", pii_types: Sequence[str] = PII_TYPES
) -> DataFrame:
    """Replace each PII span with a placeholder for its type, such as ``[EMAIL]``. No rows are dropped.

    Overlapping spans are merged under the first span's placeholder. Other text and nulls are preserved.
    """
    scanner = PiiScanner(pii_types)
    redacted = map_texts(
        text, lambda texts: pa.array(map(scanner.redact, texts), pa.string()), "string"
    )
    return documents.withColumn(text, F.when(F.isnotnull(text), redacted))


class PiiScanner:
    """Scans for the given PII types with a single Aho-Corasick automaton. Anchors are case-insensitive."""

    def __init__(self, pii_types: Sequence[str] = PII_TYPES) -> None:
        if not pii_types or not set(pii_types) <= set(PII_TYPES):
            raise ValueError(f"Choose at least one kind, from {', '.join(PII_TYPES)}")
        self.parsers = {pii_type: DETECTORS[pii_type].parse for pii_type in pii_types}
        self.automaton = ahocorasick.Automaton()
        for pii_type in self.parsers:
            for anchor in DETECTORS[pii_type].anchors:
                self.automaton.add_word(
                    anchor, (*self.automaton.get(anchor, ()), (pii_type, len(anchor)))
                )
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        spans_by_type = {pii_type: [] for pii_type in self.parsers}
        scan_offsets = dict.fromkeys(self.parsers, 0)
        # Unlike ``str.lower``, this preserves character offsets.
        lowercased = text.encode("ascii", "replace").lower().decode()
        for last_pos, anchors in self.automaton.iter(lowercased):
            for pii_type, length in anchors:
                if last_pos + 1 - length >= scan_offsets[pii_type]:
                    min_start = (
                        spans_by_type[pii_type][-1].end
                        if spans_by_type[pii_type]
                        else 0
                    )
                    start, end, is_valid = self.parsers[pii_type](
                        text, last_pos + 1 - length, last_pos + 1, min_start
                    )
                    scan_offsets[pii_type] = end
                    if is_valid:
                        spans_by_type[pii_type].append(Span(pii_type, start, end))
        return sorted(
            (span for spans in spans_by_type.values() for span in spans),
            key=lambda span: span.start,
        )

    def redact(self, text: str) -> str:
        parts, cursor = [], 0
        for pii_type, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{pii_type.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])
