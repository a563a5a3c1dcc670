"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of bytes forwards and backwards and gives every
position a distribution over the languages; a document's distribution is the
mean over all its positions.  It is trained here, with numpy, by
backpropagation through time on a bounded sample of labelled text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm.common import documents, text_slices

UNDETERMINED = "und"
# The training sample: documents, and characters taken from each.
SAMPLE_DOCUMENTS = 3000
SAMPLE_CHARS = 400
WINDOW = 96
HIDDEN = 12
LETTER = regex.compile(r"\p{L}")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x *= np.float32(0.5)
    x += np.float32(0.5)
    return x


@dataclass
class Direction:
    """A gated recurrent layer: ``reads`` has a row of gate inputs for each byte."""

    reads: np.ndarray
    gates: np.ndarray
    fresh: np.ndarray

    def run(self, letters: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States at every position; ``letters`` is position by window."""
        size = self.fresh.shape[0]
        state = np.zeros((letters.shape[1], size), np.float32)
        states = np.empty((*letters.shape, size), np.float32)
        for t, row in enumerate(letters):
            read = self.reads[row]
            gates = state @ self.gates
            gates += read[:, : 2 * size]
            gates = _sigmoid(gates)
            keep, use = gates[:, :size], gates[:, size:]
            new = (use * state) @ self.fresh
            new += read[:, 2 * size :]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((state, keep, use, new))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def slopes(self, letters: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the three arrays, given those of all states."""
        reads, gates, fresh = (np.zeros_like(x) for x in (self.reads, self.gates, self.fresh))
        carried = np.zeros_like(wanted[0])
        for t in range(len(letters) - 1, -1, -1):
            before, keep, use, new = trace[t]
            here = wanted[t] + carried
            to_new = here * (1 - keep) * (1 - new * new)
            to_keep = here * (before - new) * keep * (1 - keep)
            used = to_new @ self.fresh.T
            to_use = used * before * use * (1 - use)
            both = np.concatenate([to_keep, to_use], axis=1)
            fresh += (use * before).T @ to_new
            gates += before.T @ both
            np.add.at(reads, letters[t], np.concatenate([both, to_new], axis=1))
            carried = here * keep + used * use + both @ self.gates.T
        return [reads, gates, fresh]


class LanguageModel:
    """Labels every byte position with a distribution over ``languages``."""

    def __init__(self, languages: Sequence[str], hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, by=0.3: (rng.standard_normal(shape) * by).astype(np.float32)
        self.languages = list(languages)
        self.forward, self.backward = (Direction(draw(256, 3 * hidden), draw(hidden, 2 * hidden), draw(hidden, hidden)) for _ in range(2))
        self.out = draw(2 * hidden + 1, len(self.languages))

    def _weights(self) -> list[np.ndarray]:
        sides = (self.forward, self.backward)
        return [x for d in sides for x in (d.reads, d.gates, d.fresh)] + [self.out]

    def _label(self, letters: np.ndarray, traces: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        ahead = self.forward.run(letters, traces[0] if traces else None)
        behind = self.backward.run(letters[::-1], traces[1] if traces else None)[::-1]
        states = np.concatenate([ahead, behind], axis=2)
        scores = states @ self.out[:-1] + self.out[-1]
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores, states

    def fit(self, texts: Sequence[bytes], labels: Sequence[int], steps: int = 250, batch: int = 192, seed: int = 7) -> None:
        """Backpropagation through time over windows of the texts, with Adam steps."""
        rng = np.random.default_rng(seed)
        weights, turn = self._weights(), 0
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        labels = np.asarray(labels)
        # Rare languages are drawn as often as common ones.
        share = 1.0 / np.bincount(labels, minlength=len(self.languages))[labels]
        for turn in range(1, steps + 1):
            chosen = rng.choice(len(texts), batch, p=share / share.sum())
            length = 48
            letters = np.full((length, batch), 32, np.uint8)
            for column, i in enumerate(chosen):
                start = rng.integers(0, max(1, len(texts[i]) - length + 1))
                piece = np.frombuffer(texts[i][start : start + length], np.uint8)
                letters[: len(piece), column] = piece
            traces = [], []
            chances, states = self._label(letters, traces)
            chances[:, np.arange(batch), labels[chosen]] -= 1
            chances /= chances.shape[0] * batch
            flat = chances.reshape(-1, chances.shape[2])
            out = np.concatenate([states.reshape(-1, states.shape[2]).T @ flat, flat.sum(axis=0, keepdims=True)])
            back = chances @ self.out[:-1].T
            half = back.shape[2] // 2
            slopes = self.forward.slopes(letters, traces[0], back[:, :, :half])
            slopes += self.backward.slopes(letters[::-1], traces[1], back[::-1, :, half:]) + [out]
            rate = 0.02 * min(1.0, 2 * (1 - turn / (steps + 1)))
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= (rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8)).astype(np.float32)

    def predict(self, texts: Sequence[bytes], window: int = WINDOW, batch: int = 2048) -> np.ndarray:
        """The mean distribution over all positions of each text; texts must not be empty."""
        sizes = np.array([-(-len(t) // window) for t in texts])
        # Every text is filled up with spaces, which count for nothing.
        letters = np.frombuffer(b"".join(t.ljust(n * window) for t, n in zip(texts, sizes.tolist())), np.uint8).reshape(-1, window)
        owners = np.repeat(np.arange(len(texts)), sizes)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(letters), batch):
            part = np.ascontiguousarray(letters[at : at + batch].T)
            chances = self._label(part)[0]
            chances *= (part != 32)[:, :, None]
            np.add.at(total, owners[at : at + batch], chances.sum(axis=0))
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def train(labelled: DataFrame, most: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Fit a model to rows of (text, lang), of which at most ``most`` are used, ``chars`` characters of each.

    The sample is drawn by a hash of the text, and each part by one of its length,
    so the same rows give the same model.  Rows without text or language do not
    take part; without any labelled row the model knows no language.
    """
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1
    order = F.xxhash64("text")
    usable = labelled.filter("text is not null and lang is not null").filter(F.col("text").rlike(r"\p{L}"))
    rows = usable.select(order.alias("order"), "lang", F.substring(F.col("text"), start, F.lit(chars)).alias("part"))
    # About twice as many as needed are sorted out first, so that what tasks send does not grow with the table.
    share = min(1.0, 2 * most / max(1, labelled.filter("lang is not null").count()))
    drawn = rows.filter(F.pmod(F.xxhash64("order"), F.lit(1_000_003)) <= share * 1_000_003).distinct()
    sample = drawn.orderBy("order", "lang").limit(most).collect()
    languages = sorted({r.lang for r in sample})
    model = LanguageModel(languages)
    if len(languages) > 1:
        model.fit([r.part.encode() for r in sample], [languages.index(r.lang) for r in sample])
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns lang_pred and score, the share of the predicted language.

    A text that is null or has no letter is ``und`` with score 0.  Only the text
    is looked at.  Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select([F.col(f"`{c}`") for c in kept]).schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part, texts in text_slices(batches):
            found, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            filled = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if known.languages else []
            if filled:
                chances = known.predict([texts[i].encode() for i in filled])
                for i, row in zip(filled, chances):
                    found[i], score[i] = known.languages[int(row.argmax())], row.max()
            columns = [*part.columns, pa.array(found, pa.string()), pa.array(score.clip(0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "score"])

    return docs.select([F.col(f"`{c}`") for c in kept]).mapInArrow(run, schema)


def held_out() -> Column:
    """A third of the documents, chosen by a checksum of their ids, that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def keep_identified(docs: DataFrame, wanted: Sequence[str] = ()) -> DataFrame:
    """The rows of ``docs`` whose language can be told; those without any letter go.

    With ``wanted``, only texts predicted to be in one of these languages stay.
    A row that has no ``lang`` gets the predicted one; all else is unchanged.
    Where no row has a language to learn from, every text with a letter stays.
    """
    model = train(docs.filter(~held_out()).select("text", "lang"))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    named = identify(rows, model).filter(F.col("lang_pred") != UNDETERMINED)
    if wanted:
        named = named.filter(F.col("lang_pred").isin(list(wanted)))
    filled = {"lang": F.coalesce("doc.lang", "lang_pred").alias("lang")}
    return named.select([filled.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of them."""
    docs = documents(spark, data_dir)
    model = train(docs.filter(~held_out()).select("text", "lang"))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
