"""A plain-Python reading of page files, used as the tests' oracle.

It parses each file with the standard library's lenient HTML parser, which
lower-cases tag names, skips comments, decodes references and tolerates
missing end tags, then applies the settings rules line by line. It shares no
code with the Spark expressions it checks.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy

STEP = "ocrprocessingstep"
SETTINGS = "processingstepsettings"
BL = "bl_newspaper"

METRICS = [
    "character_count",
    "predicted_word_accuracy",
    "suspicious_character_count",
    "word_count",
    "suspicious_word_count",
    "width",
    "height",
    "xdpi",
    "ydpi",
]


class _Scan(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags = set()
        self.step_depth = 0  # >0 while inside the first OCR step
        self.steps_seen = 0
        self.in_settings = 0
        self.settings = None  # text of the first settings element of step 1

    def handle_starttag(self, tag, attrs):
        self.tags.add(tag)
        if tag == STEP:
            self.steps_seen += 1
            if self.steps_seen == 1:
                self.step_depth = 1
            elif self.step_depth:
                self.step_depth += 1
        elif tag == SETTINGS and self.step_depth and self.settings is None:
            self.settings = ""
            self.in_settings = 1
        elif tag == SETTINGS and self.in_settings:
            self.in_settings += 1

    def handle_startendtag(self, tag, attrs):
        self.tags.add(tag)
        if tag == STEP:
            self.steps_seen += 1
        elif tag == SETTINGS and self.step_depth and self.settings is None:
            self.settings = ""

    def handle_endtag(self, tag):
        if tag == SETTINGS and self.in_settings:
            self.in_settings -= 1
        elif tag == STEP and self.step_depth:
            self.step_depth -= 1
            if self.step_depth == 0:
                self.in_settings = 0

    def handle_data(self, data):
        if self.in_settings:
            self.settings += data


def scan(content: str) -> _Scan:
    p = _Scan()
    p.feed(content)
    p.close()
    return p


def classify(file_name: str, content: str) -> tuple[str, bool, str | None]:
    """(format, has_settings, settings text) of one non-empty file."""
    if ".xml" not in file_name:
        return "other", False, None
    if "_mets.xml" in file_name:
        return "mets", False, None
    p = scan(content)
    if STEP in p.tags:
        has = p.settings is not None
        return "alto", has, p.settings if has else None
    if BL in p.tags:
        return "bl_newspaper", False, None
    return "other", False, None


def values_of(settings: str) -> list[str] | None:
    text = settings.replace("\r\n", "\n").replace("\r", "\n")
    lines = [] if text == "" else text.removesuffix("\n").split("\n")
    out = []
    for line in lines:
        parts = line.strip().replace("%", "").split(": ")
        if len(parts) < 2:
            return None
        out.append(parts[1])
    return out


def _count(v: str | None):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -(2**63) <= n < 2**63 else None


def _accuracy(v: str | None):
    if v is None:
        return None
    if re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", v) or re.fullmatch(
        r"(?i)[+-]?(?:nan|inf|infinity)", v
    ):
        return float(numpy.float32(float(v)))
    return None


def typed(values: list[str]) -> dict:
    out = {}
    for i, name in enumerate(METRICS):
        v = values[i] if i < len(values) else None
        out[name] = _accuracy(v) if name == "predicted_word_accuracy" else _count(v)
    return out


def parse(file_name: str, content: str) -> dict:
    """Everything the OCR job derives from one non-empty file."""
    fmt, has, settings = classify(file_name, content)
    row = {"format": fmt, "has_settings": has, "settings": settings, "values": None, "reason": None}
    if has:
        vals = values_of(settings)
        row["values"] = vals
        if vals is None:
            row["reason"] = "missing_separator"
        elif len(vals) < 9:
            row["reason"] = "too_few_lines"
            row.update(typed(vals))
        else:
            row.update(typed(vals))
            if any(row[m] is None for m in METRICS):
                row["reason"] = "bad_value"
    row["valid"] = has and row["reason"] is None
    return row
