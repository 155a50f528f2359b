"""Language identification in two steps: the language family, then the language in it.

Each step lets linear support vector machines vote, one for every two families or
every two languages of a family. So a machine only has to learn what tells apart
close relatives, such as Spanish and French. Inputs are byte-trigram counts of the
lower-case text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.features import gram_counts, labelled_sample, to_matrix, unit_rows
from airgrid.llm.quality import held_out
from airgrid.llm.shingles import text_batches
from airgrid.sources.tables import read_table

BITS = 12
PER_LANGUAGE = 1000
UNKNOWN = "und"

# Language codes by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"],
    "romance": ["es", "fr", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


def _features(texts: list[bytes]) -> np.ndarray:
    return unit_rows(np.sqrt(gram_counts(texts, 3, BITS)))


def _lower(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index("text"), "text", pc.utf8_lower(batch.column("text")))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_batches(_lower(batch)):
            rows = _features(texts)
            ends = np.arange(0, rows.size + 1, rows.shape[1])
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(rows.ravel()))], ["lang", "vector"])


def train_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss.

    Both sides weigh the same, however many rows they have. Accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (penalty * ahead - 2 * x.T @ (share * y * slack)) / (4 + penalty)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


class Duel:
    """One-versus-one machines over a few classes; the class with most wins is chosen."""

    def __init__(self, x: np.ndarray, labels: np.ndarray) -> None:
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        machines = []
        for a, b in self.pairs:
            two = np.isin(labels, [self.classes[a], self.classes[b]])
            machines.append(train_machine(x[two], labels[two] == self.classes[a]))
        self.weights = np.array(machines, np.float32).reshape(len(self.pairs), x.shape[1] + 1).T

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each row's class, and how sure its closest duel was, from 0 to 1.

        Equal numbers of wins are settled by the sum of margins."""
        margins = x @ self.weights[:-1] + self.weights[-1]
        wins = np.zeros((len(x), len(self.classes)))
        closest = np.full(wins.shape, 50.0)
        for k, (a, b) in enumerate(self.pairs):
            for own, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                wins[:, own] += (margin > 0) + 1e-3 * np.tanh(margin)
                closest[:, own] = np.minimum(closest[:, own], margin)
        chosen = wins.argmax(1)
        return chosen, 1 / (1 + np.exp(-3 * closest[np.arange(len(x)), chosen]))


class LanguageModel:
    def __init__(self, x: np.ndarray, languages: np.ndarray) -> None:
        families = np.array([FAMILY_OF.get(code, code) for code in languages])
        self.families = Duel(x, families)
        self.languages = [Duel(x[families == f], languages[families == f]) for f in self.families.classes]

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        x = _features(texts)
        family, score = self.families.decide(x)
        names = np.empty(len(texts), object)
        for i, duel in enumerate(self.languages):
            rows = np.flatnonzero(family == i)
            if len(rows):
                chosen, sure = duel.decide(x[rows])
                names[rows] = np.array(duel.classes, object)[chosen]
                score[rows] *= sure
        return names, score


def learn_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """A model from about `per_language` rows of each language of `labelled` (`doc_id`, `text`, `lang`).

    Rows without a language are skipped; without any other there is no model."""
    rows = labelled_sample(labelled.filter("lang is not null"), "lang", per_language)
    found = rows.select("lang", "text").mapInArrow(_feature_rows, "lang string, vector array<float>").toArrow()
    if not len(found):
        return None
    return LanguageModel(to_matrix(found["vector"]), found["lang"].to_numpy())


def _predicted(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_batches(_lower(batch)):
            lettered = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\p{L}"), False)
            known = lettered.to_numpy(zero_copy_only=False) & (model.value is not None)
            names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                names[known], score[known] = model.value.predict([t for t, k in zip(texts, known, strict=True) if k])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of `docs` (`doc_id`, `text`).

    A text that is null or has no letter is `und` with score 0, and so is every text
    where there is no model. Other columns are ignored; repeated rows get equal
    results; an empty table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda b: _predicted(shared, b),
                                                    f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents of the folder, learnt from those that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, learn_languages(docs.filter(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
