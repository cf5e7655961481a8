"""Language identification by cross-parsing against labelled text of each language.

A suffix automaton of a language's sample accepts exactly the strings that occur in it.  A
text is cut greedily into the longest phrases that it accepts; the language that needs the
fewest, weighed by the bits to point into its sample, explains the text best.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents that a language is learned from, at most, and how many characters each may have.
SAMPLE_DOCS, SAMPLE_LENGTH = 60, 1_000
#: Hashes of documents are whole numbers below this.
HASHES = 1 << 30
#: Letters that are parsed in one go; a phrase ends at the end of such a block.
BLOCK = 1024
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Which code points below 2**16 are letters."""
    return np.array([chr(i).isalpha() for i in range(1 << 16)])


def plain_letters(text: str | None) -> np.ndarray:
    """Code points of the lower-cased letters, with one space for what stands between words.

    Letters beyond the basic plane count as U+FFFF.  Empty if the text has no letter.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    far = points > 0xFFFF
    if far.any():
        is_letter = {int(p): chr(p).isalpha() for p in np.unique(points[far])}
        points = points.copy()
        points[far] = [0xFFFF if is_letter[int(p)] else 32 for p in points[far]]
    letter = _letters()[points] | (points == 0xFFFF)
    if not letter.any():
        return np.empty(0, np.uint16)
    first_gap = ~letter & np.append(True, letter[:-1])
    return np.where(letter, points, 32)[letter | first_gap].astype(np.uint16)


def suffix_automaton(text: list[int], classes: int) -> np.ndarray:
    """Next state by state and letter class; -1 where a string does not occur in ``text``."""
    steps, link, length, last = [[-1] * classes], [-1], [0], 0
    for letter in text:
        new = len(steps)
        steps.append([-1] * classes)
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and steps[state][letter] < 0:
            steps[state][letter] = new
            state = link[state]
        if state >= 0:
            after = steps[state][letter]
            if length[after] == length[state] + 1:
                link[new] = after
            else:
                copy = len(steps)
                steps.append(steps[after].copy())
                length.append(length[state] + 1)
                link.append(link[after])
                link[after] = link[new] = copy
                while state >= 0 and steps[state][letter] == after:
                    steps[state][letter] = copy
                    state = link[state]
        last = new
    return np.array(steps, np.int32)


class PhraseCounter:
    """Counts the phrases that a text needs in each language."""

    def __init__(self, samples: dict[str, np.ndarray]):
        self.languages = sorted(samples)
        known = np.unique(np.concatenate([samples[x] for x in self.languages]))
        self.classes = len(known) + 2  # 0: a letter in no sample, the last: past the end
        self.class_of = np.zeros(1 << 16, np.uint16)
        self.class_of[known] = np.arange(1, len(known) + 1)
        self.bits = np.array([np.log2(len(samples[x]) + 1) for x in self.languages])
        self.tables = [self._table(samples[x]) for x in self.languages]

    def _table(self, sample: np.ndarray) -> np.ndarray:
        """Next states; where a phrase ends, the complement of the state that the next one starts in."""
        steps = suffix_automaton(self.class_of[sample].tolist(), self.classes)
        steps = np.where(steps < 0, ~np.maximum(steps[0], 0), steps).astype(np.int32)
        steps[:, -1] = np.arange(len(steps))
        return steps.ravel()

    def cost(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits for each letter, by text and language."""
        blocks = [-(-len(text) // BLOCK) for text in texts]
        owner = np.repeat(np.arange(len(texts)), blocks)
        letters = np.full((len(owner), BLOCK), self.classes - 1, np.uint16)
        starts = np.cumsum([0, *blocks]) * BLOCK
        for text, start in zip(texts, starts):
            letters.ravel()[start:start + len(text)] = self.class_of[text]
        columns = np.ascontiguousarray(letters.T).astype(np.int32)
        found = np.zeros((len(texts), len(self.languages)))
        for place, table in enumerate(self.tables):
            state, phrases = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for column in columns:
                step = table[state * self.classes + column]
                ended = step >> 31  # -1 or 0
                phrases -= ended
                state = step ^ ended
            found[:, place] = np.bincount(owner, phrases, len(texts))
        return found * self.bits / np.maximum(1, [len(text) for text in texts])[:, None]


def language_samples(docs: DataFrame) -> dict[str, np.ndarray]:
    """The whole text of up to ``SAMPLE_DOCS`` documents of each language in column ``lang``.

    They are those with the smallest hashes among the documents of at most ``SAMPLE_LENGTH``
    characters, so that a rerun takes the same ones; a language that has none so short is learned
    from one longer text.  Documents are counted first.  Only those whose hash is small enough for
    so many documents, a few hundred for each language, are then compared.
    """
    text = F.col("text").cast("string")
    rows = docs.where("lang is not null and text is not null").select(
        "lang", "doc_id", text.alias("text"), F.pmod(F.xxhash64("doc_id"), F.lit(HASHES)).alias("hash"), (F.length(text) > SAMPLE_LENGTH).alias("long"))
    least = {}  # by language: whether its texts are long, and up to which hash they are compared
    for r in sorted(rows.groupBy("lang", "long").count().collect(), key=lambda r: r["long"]):
        least.setdefault(r["lang"], (r["long"], min(HASHES, 8 * SAMPLE_DOCS * HASHES // r["count"])))
    if not least:
        return {}
    most = F.create_map(*[F.lit(x) for lang, (long, most) in least.items() for x in (f"{int(long)}{lang}", most)])
    few = rows.where(F.col("hash") <= F.try_element_at(most, F.concat(F.col("long").cast("int"), F.col("lang"))))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id", "text"))
    samples = {}
    found = few.withColumn("place", place).where(F.col("place") <= F.when(F.col("long"), 1).otherwise(SAMPLE_DOCS))
    for language, group in found.select("lang", "place", "text").toPandas().sort_values("place").groupby("lang"):
        letters = np.concatenate([plain_letters(text) for text in group["text"]])
        if len(letters):
            samples[language] = letters
    return samples


def predict(samples: dict[str, np.ndarray]):
    """A function from a text column to a struct of ``lang_pred`` and ``score``."""

    @F.arrow_udf("lang_pred string, score double")
    def predicted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PhraseCounter(samples) if samples else None
        for column in columns:
            names, scores = [], []
            for start in range(0, len(column), 1024):
                texts = [plain_letters(text) for text in column.slice(start, 1024).to_pylist()]
                if counter is None:
                    texts = [text[:0] for text in texts]
                cost = counter.cost(texts) if counter else np.zeros((len(texts), 1))
                best = cost.argmin(axis=1)
                ranked = np.sort(np.column_stack([cost, np.full(len(texts), 16.0)]), axis=1)
                names += [counter.languages[b] if len(text) else UNKNOWN for b, text in zip(best, texts)]
                scores += [max(0.0, 1 - a / b) if len(text) else 0.0 for (a, b), text in zip(ranked[:, :2], texts)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang_pred", "score"])

    return predicted


def identify(docs: DataFrame, labelled: DataFrame) -> Column:
    """A struct column for ``docs``: the language of ``text`` and how clearly it leads (0 to 1).

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; only the text of ``docs`` counts.  A text
    that is null or has no letter is ``und`` with score 0, as is every text if nothing is labelled.
    Of languages with equal cost the first by name wins.
    """
    return predict(language_samples(labelled))(docs["text"].cast("string"))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predicts every document's language, learning only from four fifths of the documents.

    ``held_out`` marks the others, those whose CRC-32 of ``doc_id`` as text is divisible by 5,
    to measure accuracy on.  A row without ``doc_id`` teaches nothing and is not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    learned = docs.where(~held_out & F.col("doc_id").isNotNull())
    return docs.select("doc_id", held_out.alias("held_out"), identify(docs, learned).alias("found")).select(
        "doc_id", "held_out", "found.*")
