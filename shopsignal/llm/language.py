"""Language identification in two steps: the family first, then the language within it.

A linear support vector machine tells each language family from the others.
Within a family, one machine per pair of languages votes. All of them read the
same features, the relative frequencies of hashed byte n-grams of the
lower-cased letters of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shopsignal.llm.tasks import on_batches
from shopsignal.llm.words import mix, sliced, text_buffers

FEATURES = 4096
SAMPLE_PER_LANGUAGE = 1500
UNDETERMINED = "und"

# ISO 639-1 codes by family. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is", "fy", "lb"),
    "romance": ("es", "fr", "pt", "it", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk", "bs"),
}


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


# Letters weigh as themselves in lower case; every other ASCII byte is a gap.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_SLOTS = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(FEATURES)).astype(np.uint16)


def features(texts: pa.Array) -> np.ndarray:
    """One row of n-gram frequencies per text: single bytes, pairs and triples, each summing to 1."""
    data, offsets = text_buffers(texts)
    out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False)):
        counts = np.zeros(FEATURES)
        for at in range(a, b, 1 << 20):
            # Two bytes more, so that no n-gram is lost between chunks.
            x = _FOLD[data[max(a, at - 2):min(b, at + (1 << 20))]]
            x = x[np.append(True, (x[1:] != 32) | (x[:-1] != 32))]
            pairs = x[:-1] * 251 + x[1:]
            triples = (pairs[:-1] * 241 + x[2:] * 7919) & 0xFFFF
            counts += np.bincount(_SLOTS[pairs & 0xFFFF], minlength=FEATURES)
            counts += np.bincount(_SLOTS[triples], minlength=FEATURES)
        out[i] = counts / max(1.0, counts.sum())
    return np.sqrt(out)


@dataclass
class Machine:
    """A linear separator: positive margins speak for ``yes``, others for ``no``."""

    yes: str
    no: str
    weights: np.ndarray
    bias: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias


@dataclass
class LanguageModel:
    """Machines by family (against the rest) and by pair of languages of one family."""

    languages: list[str]
    families: list[Machine]
    pairs: list[Machine]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language of each feature row and a score from 0 to 1."""
        names = sorted({family(code) for code in self.languages})
        margins = np.zeros((len(x), len(names)))
        for machine in self.families:
            margins[:, names.index(machine.yes)] = machine.margins(x)
            if machine.no in names:
                margins[:, names.index(machine.no)] = -machine.margins(x)
        chosen = margins.argmax(axis=1)
        sure = _squash(margins.max(axis=1)) if len(names) > 1 else np.ones(len(x))
        best = np.full(len(x), "", object)
        score = np.zeros(len(x))
        for i, name in enumerate(names):
            rows = np.flatnonzero(chosen == i)
            codes = [code for code in self.languages if family(code) == name]
            votes, least = np.zeros((len(rows), len(codes))), np.ones((len(rows), len(codes)))
            for machine in self.pairs:
                if machine.yes not in codes:
                    continue
                a, b = codes.index(machine.yes), codes.index(machine.no)
                p = _squash(machine.margins(x[rows]))
                votes[:, a] += (p >= 0.5) + p / 1e3
                votes[:, b] += (p < 0.5) + (1 - p) / 1e3
                least[:, a] = np.minimum(least[:, a], p)
                least[:, b] = np.minimum(least[:, b], 1 - p)
            winner = votes.argmax(axis=1)
            best[rows] = np.array(codes, object)[winner]
            score[rows] = sure[rows] * least[np.arange(len(rows)), winner]
        return best, score


def _squash(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(4 * margin, -50, 50)))


def _machine(rows: DataFrame, yes: str, no: str) -> Machine:
    """Train on rows with a feature ``vector`` and a ``label`` of 1 for ``yes``."""
    fitted = LinearSVC(featuresCol="vector", maxIter=30, regParam=1e-4, standardization=False,
                       aggregationDepth=2).fit(rows)
    return Machine(yes, no, fitted.coefficients.toArray().astype(np.float32), fitted.intercept)


def train(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang), using about ``sample`` texts of each language.

    The sample is chosen by a hash of doc_id, so it is the same on every run.
    Rows without text or language are left out.
    """
    docs = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], [], [])
    languages = sorted(counts)
    share = F.create_map(*[F.lit(v) for code in languages for v in (code, sample / counts[code])])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", row_bytes=4 * FEATURES):
            x = features(batch.column("text"))
            values = pa.array(x.astype(np.float64).ravel())
            cuts = pa.array(np.arange(len(x) + 1) * FEATURES, pa.int32())
            yield pa.record_batch([batch.column("lang"), pa.ListArray.from_arrays(cuts, values)],
                                  ["lang", "x"])

    rows = (on_batches(docs.where(draw < share[F.col("lang")]).select("lang", "text"), run,
                       "lang string, x array<double>")
            .select("lang", array_to_vector("x").alias("vector")))
    # The sample is small, and every step of the training starts a task for each of its partitions.
    rows = rows.coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism).cache()
    names = sorted({family(code) for code in languages})
    group = F.create_map(*[F.lit(v) for code in languages for v in (code, family(code))])[F.col("lang")]
    # With two families one machine tells them apart.
    against = names[:1] if len(names) == 2 else names if len(names) > 2 else []
    families = [_machine(rows.withColumn("label", (group == name).cast("double")), name,
                         names[1] if len(names) == 2 else "") for name in against]
    pairs = [_machine(rows.where(F.col("lang").isin(a, b))
                      .withColumn("label", (F.col("lang") == a).cast("double")), a, b)
             for a, b in combinations(languages, 2) if family(a) == family(b)]
    rows.unpersist()
    return LanguageModel(languages, families, pairs)


def identify(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add a ``language`` and its ``score`` (0 to 1) to ``docs``, from the column text alone.

    A text that is null or has no letter is ``und`` with score 0. Input columns with the added names are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop(language, score)
    schema = StructType([*docs.schema, StructField(language, StringType()), StructField(score, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", row_bytes=4 * FEATURES):
            known = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
            known = known.to_numpy(zero_copy_only=False)
            best, sure = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
            if shared.value.languages and known.any():
                best[known], sure[known] = shared.value.predict(features(batch.column("text").filter(known)))
            yield pa.record_batch([*batch.columns, pa.array(best, pa.string()), pa.array(sure)],
                                  [*batch.schema.names, language, score])

    return on_batches(docs, run, schema)


def held_out() -> Column:
    """Rows kept out of training: a third of the documents, by the CRC-32 of their id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them take no part in training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
