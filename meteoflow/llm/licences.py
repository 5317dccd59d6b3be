"""Find licence notices and identifier tags in texts and evaluate licence expressions.

One Aho-Corasick automaton finds all phrases in a single pass over each text's words.
After an identifier tag, the licence expression is read by a shunting-yard parser:
``with`` binds closest, then ``and``, then ``or``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrase -> label. These are reported as base labels with their places.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further notices, as words; the method's own labels.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "gnu gpl": "gpl",
    "gnu agpl": "gpl",
    "gnu lgpl": "gpl",
    "gplv2": "gpl",
    "gplv3": "gpl",
    "agplv3": "gpl",
    "lgplv3": "gpl",
    "eclipse public license": "epl",
    "mozilla public license": "mpl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "cc0": "cc0",
    "creative commons zero": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "reserved",
}
# After a "cc-by" notice, these words make it one of a stricter licence.
STRICTER = {
    " sa ": "cc-by-sa", " sharealike ": "cc-by-sa", " share alike ": "cc-by-sa",
    " nc ": "cc-by-nc", " noncommercial ": "cc-by-nc", " non commercial ": "cc-by-nc",
}
TAG = "spdx license identifier"
# How freely a text under each label may be reused, from 0 (not at all) to 1.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "bsl": 0.9, "apache": 0.9, "cc-by": 0.8,
    "mpl": 0.6, "epl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.1
# An exception ("with") lifts some duties of a licence.
EXCEPTION_FREEDOM = 0.1
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Bytes that are part of words (A-Z as lower case); all others separate words.
_WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)
_EXPRESSION = re.compile(r"spdx-license-identifier:?[ \t]*([^\r\n]*)", re.IGNORECASE)
# Identifiers hold a version, name an exception or a licence of one's own, or are one of these.
_IDENTIFIER = re.compile(
    r".*\d.*|.*-exception|licenseref-.+|mit|isc|zlib|unlicense|wtfpl|curl|ntp|postgresql|openssl|ruby|vim|apache|gpl|lgpl|agpl|bsd|mpl|cc-by.*",
    re.IGNORECASE,
)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+\-]+|\S")


def identifier_label(identifier: str) -> str:
    """Label of a licence identifier: its family, or the identifier itself in lower case."""
    name = identifier.lower()
    families = {"mit": "mit", "apache": "apache", "gpl": "gpl", "agpl": "gpl", "lgpl": "gpl", "bsd": "bsd", "mpl": "mpl", "cc0": "cc0"}
    if re.match(r"cc-by(-|$)", name):
        return re.sub(r"-\d.*", "", name)
    return families.get(re.split(r"[-.+]", name)[0], name)


def expression_value(text: str) -> tuple[set[str], float] | None:
    """Labels and freedom of the licence expression that ``text`` starts with.

    ``or`` leaves the choice (the freer side counts), ``and`` binds to both (the stricter
    side counts), ``with`` adds an exception to a licence. Words after a complete
    expression are left out. Returns None if there is no valid expression.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left[0], min(1.0, left[1] + EXCEPTION_FREEDOM)))
        else:
            values.append((left[0] | right[0], (max if operator == "or" else min)(left[1], right[1])))

    operand_next = True
    for token in _TOKEN.findall(text):
        word = token.lower()
        if operand_next:
            if word == "(":
                operators.append(word)
            elif not _IDENTIFIER.fullmatch(word):
                if not (operators and operators[-1] in PRECEDENCE):
                    return None
                operators.pop()  # "and" or "or" before other words
                operand_next = False
                break
            else:
                label = identifier_label(token)
                values.append(({label}, FREEDOM.get(label, UNKNOWN_FREEDOM)))
                operand_next = False
        elif word in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[word]:
                apply()
            operators.append(word)
            operand_next = True
        elif word == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    if operand_next or "(" in operators:
        return None
    while operators:
        apply()
    return values[0]


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | NOTICE_PHRASES | {TAG: TAG}).items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def scan_text(text: str) -> tuple[int, list[int], set[str], set[str], float]:
    """Words, places of base phrases, base labels, all labels and freedom of one text."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places: list[int] = []
    base: set[str] = set()
    labels: set[str] = set()
    values: list[float] = []
    tagged, counted, word = False, 0, 0
    for end, (phrase, label) in _automaton().iter(line):
        if phrase == TAG:
            tagged = True
            continue
        if phrase in BASE_PHRASES:
            start = end - len(phrase) - 1
            if start >= counted:  # words are counted once from left to right
                word += line.count(" ", counted, start)
                counted = start
                at = word
            else:
                at = word - line.count(" ", start, counted)
            places.append(at)
            base.add(label)
        if label == "cc-by":
            label = next((full for words_after, full in STRICTER.items() if line.startswith(words_after, end)), label)
        labels.add(label)
        values.append(FREEDOM[label])
    if tagged:
        for match in _EXPRESSION.finditer(text):
            if value := expression_value(match[1]):
                labels |= value[0]
                values.append(value[1])
    return len(words), places, base, labels, min(values, default=0.0)


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of every whole text, one row per row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and
    ``last_word`` (where the first and last of them start, else null), ``base_labels``,
    ``labels`` (sorted, joined by commas) and ``score``: how freely the text may be reused
    by the strictest notice in it, 0 if it has none. Null texts count as empty.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for words, places, base, labels, score in (scan_text(t or "") for t in batch["text"]):
                first, last = (min(places), max(places)) if places else (None, None)
                rows.append((words, len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score))
            found = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            found = found.astype({"first_word": "Int64", "last_word": "Int64"})
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        run,
        f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )
