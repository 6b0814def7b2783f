"""Find licence notices in texts.

Word n-grams of the templates are winnowed into an inverted index. A text that has an indexed
one is a candidate; an alignment around the place that it suggests then says how much of the
template is there, in order, and where. Names, years or missing words in between cost coverage
but do not hide a notice. Templates are a list given by the caller, from notices of three words
to whole licences; texts are scanned whole, each by itself.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.decontamination import Words, words_of
from ordermill.llm.licence_templates import standard_templates
from ordermill.llm.rolling import sliding_minima

COVERAGE = 0.8
LONG = 16  # with a fifth of its words missing, a template this long still has four words in a row
BAND = 4


def licence_words(text: str | None) -> list[bytes]:
    """The words of a text, "licence" spelt "license"."""
    joined = b" ".join(words_of(text))
    return joined.replace(b"licence", b"license").split(b" ") if joined else []


class Template:
    """A notice's words, and the runs of words in braces that it cannot do without."""

    def __init__(self, licence: str, text: str) -> None:
        self.licence, self.words = licence, licence_words(text)
        self.marked = [licence_words(run) for run in re.findall(r"\{([^}]*)\}", text)]
        self.band = max(BAND, len(self.words) // 5)

    def seeds(self) -> tuple[int, dict[int, int]]:
        """An n-gram size, and the hashes of that size to look for with their places. Any text
        with the notice has one of them."""
        run = max(self.marked, key=len, default=[])
        if len(run) > 1:
            pairs = Words(run).grams(2)
            at = next(i for i in range(len(self.words)) if self.words[i : i + len(run)] == run)
            return 2, {int(pairs.min()): at + int(pairs.argmin())}
        size, window = (3, 2) if len(self.words) >= LONG else (2, 1)
        grams = Words(self.words).grams(size)
        kept = set(sliding_minima(grams, window).tolist())
        return size, {gram: at for at, gram in enumerate(grams.tolist()) if gram in kept}

    @cached_property
    def places(self) -> tuple[dict[bytes, int], dict[bytes, int]]:
        """Where each word stands, as bits, from the start and from the end."""
        ahead, back = defaultdict(int), defaultdict(int)
        for at, word in enumerate(self.words):
            ahead[word] |= 1 << at
            back[word] |= 1 << len(self.words) - 1 - at
        return dict(ahead), dict(back)

    def has_marked(self, words: list[bytes]) -> bool:
        joined = b" %b " % b" ".join(words)
        return all(b" %b " % b" ".join(run) in joined for run in self.marked)

    def found(self, words: list[bytes], low: int, high: int, coverage: float) -> Iterator[tuple[int, int, int]]:
        """(matched words, first, end) of each place in words[low:high] with enough of the template."""
        ahead, back = self.places
        wanted = coverage * len(self.words)
        if high - low < wanted or not self.has_marked(words[low:high]):
            return
        known = [at for at in range(low, high) if words[at] in ahead]
        if len(known) < wanted:
            return
        matched, last = _in_order(words, known, ahead, len(self.words))
        if matched < wanted:
            return
        _, first = _in_order(words, [at for at in reversed(known) if at <= last], back, len(self.words), matched)
        if self.has_marked(words[first : last + 1]):
            yield matched, first, last + 1
        yield from self.found(words, low, first, coverage)
        yield from self.found(words, last + 1, high, coverage)


def _in_order(words: list[bytes], places: list[int], bits: dict[bytes, int], size: int, enough: int | None = None) -> tuple[int, int]:
    """The length of the longest common subsequence of a template of ``size`` words, given as
    ``bits``, with the words at ``places``, and the place where it is first reached."""
    every = left = (1 << size) - 1
    best, reached = 0, -1
    for at in places:
        same = left & bits[words[at]]
        if same:
            left = (left + same | left - same) & every
            matched = size - left.bit_count()
            if matched > best:
                best, reached = matched, at
                if best == enough:
                    break
    return best, reached


class Index:
    """Hashes of kept n-grams by size -> the templates that have them, and where."""

    def __init__(self, templates: Iterable[tuple[str, str]]) -> None:
        by_size: dict[int, dict[int, list[tuple[Template, int]]]] = defaultdict(lambda: defaultdict(list))
        for licence, text in templates:
            template = Template(licence, text)
            size, seeds = template.seeds()
            for gram, at in seeds.items():
                by_size[size][gram].append((template, at))
        self.by_size = {size: (np.array(sorted(grams), np.uint64), dict(grams)) for size, grams in by_size.items()}

    def starts(self, words: Words) -> dict[Template, set[int]]:
        """Where each template may begin in a text."""
        starts = defaultdict(set)
        for size, (known, templates) in self.by_size.items():
            grams = words.grams(size)
            near = known[np.minimum(np.searchsorted(known, grams), len(known) - 1)]
            for at in np.flatnonzero(near == grams).tolist():
                for template, offset in templates[int(grams[at])]:
                    starts[template].add(at - offset)
        return starts


@lru_cache(maxsize=4)
def index_of(templates: tuple[tuple[str, str], ...]) -> Index:
    """The index of ``templates``, built once per worker."""
    return Index(templates)


def notices_in(text: str | None, index: Index, coverage: float = COVERAGE) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, first word, end word) of each notice; of overlapping ones, the one
    with most words beyond those it lacks."""
    words = licence_words(text)
    if not words:
        return []
    found = set()
    for template, places in index.starts(Words(words)).items():
        size, last = len(template.words), None
        for start in sorted(places):
            if last is None or start > last + template.band // 2:
                low, high = max(0, start - template.band), min(len(words), start + size + template.band)
                found.update((2 * matched - size, first, end, template.licence, matched / size) for matched, first, end in template.found(words, low, high, coverage))
                last = start
    kept: list[tuple[str, float, int, int]] = []
    for _, first, end, licence, share in sorted(found, key=lambda f: (-f[0], f[2] - f[1], f[1:])):
        if all(end <= k[2] or first >= k[3] for k in kept):
            kept.append((licence, share, first, end))
    return sorted(kept, key=lambda k: k[2])


def licence_notices(docs: DataFrame, templates: Iterable[tuple[str, str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """One row per notice in ``docs`` (doc_id, text): doc_id, licence, coverage (share of the
    template's words found in order), first_word and end_word (word numbers in the text).

    ``templates`` are (licence, text) pairs, the standard ones if not given. A text with no
    notice, null and empty ones included, has no row; several notices have several. Repeated
    rows are reported each. Other columns are ignored.
    """
    wanted = tuple(standard_templates() if templates is None else templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_of(wanted)
        for batch in batches:
            rows = [(i.as_py(), *found) for i, text in zip(*batch.columns, strict=True) for found in notices_in(text.as_py(), index, coverage)]
            yield pa.RecordBatch.from_pylist([dict(zip(out.names, row, strict=True)) for row in rows], out)

    out = pa.schema([("doc_id", pa.int64()), ("licence", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, licence string, coverage double, first_word long, end_word long")
