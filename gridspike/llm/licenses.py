"""License mentions in text, found by ordered signature rules.

Each rule is a hand-written regular expression over normalised words (see
``license_rules.txt``). One pass of a keyword automaton over a text picks the few rules that can
match there. Of overlapping detections, one that lies inside another of equal or higher priority
is suppressed, so "gnu lesser general public license" is no hit for the general one.

The base phrases are the rules of the highest priority. They are counted wherever they stand
and are never suppressed.

Defined cases: a null or empty text has no words and no labels; repeated rows give repeated
results; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from gridspike.llm.staging import texts_as_bytes

#: Confidence that a document is under a license, by the priority of the rule that found it.
CONFIDENCE = {1: 0.4, 2: 0.6, 3: 0.8, 4: 0.95, 5: 1.0}
BASE = 5
# Letters and digits stay, A-Z in lower case; all other ASCII separates words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_RESULT = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
           "labels string, score double")


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    find: re.Pattern


class Detection(NamedTuple):
    start: int
    end: int
    priority: int
    label: str


def read_rules(lines: list[str]) -> list[Rule]:
    """Rules from ``label | priority | keyword | expression`` lines; # starts a comment."""
    rules = []
    for line in lines:
        if line.strip() and not line.startswith("#"):
            label, priority, keyword, expression = (part.strip() for part in line.split("|", 3))
            rules.append(Rule(label, int(priority), keyword, re.compile(rf"(?<![^ ])(?:{expression})(?![^ ])")))
    return rules


class Scanner:
    def __init__(self, rules: list[Rule]) -> None:
        import ahocorasick

        self.keywords = ahocorasick.Automaton()
        by_keyword: dict[str, list[Rule]] = {}
        for rule in rules:
            by_keyword.setdefault(rule.keyword, []).append(rule)
        for keyword, gated in by_keyword.items():
            self.keywords.add_word(keyword, (keyword, gated))
        self.keywords.make_automaton()

    def detections(self, text: str) -> list[Detection]:
        """What stays after suppression, in text order. ``text`` holds words joined by one space."""
        gated = {keyword: rules for _, (keyword, rules) in self.keywords.iter(text)}
        found = [Detection(m.start(), m.end(), rule.priority, rule.label)
                 for rules in gated.values() for rule in rules for m in rule.find.finditer(text)]
        # By start, longest first: whatever holds a detection comes before it.
        found.sort(key=lambda d: (d.start, -d.end, -d.priority, d.label))
        kept: list[Detection] = []
        reach = dict.fromkeys(CONFIDENCE, -1)  # furthest end so far, by priority
        for d in found:
            if d.priority == BASE or all(reach[p] < d.end for p in reach if p >= d.priority):
                kept.append(d)
            reach[d.priority] = max(reach[d.priority], d.end)
        return kept


@lru_cache(maxsize=1)
def scanner() -> Scanner:
    """The packaged rules, compiled once for each Python worker."""
    return Scanner(read_rules(resources.files(__package__).joinpath("license_rules.txt").read_text().splitlines()))


def normalised(text: bytes) -> tuple[str, int]:
    """Lower-case words joined by one space, and their number."""
    words = text.translate(_WORDS).split()
    return b" ".join(words).decode(), len(words)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find = scanner().detections
    names = [field.split()[0] for field in _RESULT.split(", ")]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
    for batch in batches:
        out = []
        for doc_id, raw in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text, n_words = normalised(raw.as_py())
            found = find(text)
            base = [d for d in found if d.priority == BASE]
            starts = [text.count(" ", 0, d.start) for d in (base[:1] + base[-1:])]
            out.append((doc_id, n_words, len(base), starts[0] if base else None, starts[-1] if base else None,
                        ",".join(sorted({d.label for d in base})), ",".join(sorted({d.label for d in found})),
                        max([CONFIDENCE[d.priority] for d in found], default=0.0)))
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)


def license_mentions(docs: DataFrame) -> DataFrame:
    """Per document: its number of words, the places and labels of base phrases, all labels and a score.

    ``first_word`` and ``last_word`` are the first and last word at which a base phrase starts.
    """
    return texts_as_bytes(docs).mapInArrow(_scan, _RESULT)
