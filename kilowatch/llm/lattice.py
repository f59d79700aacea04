"""Language-model scores that sum over all ways to cut text into subwords.

An existing subword vocabulary supplies the pieces, and their use in the
training documents the unigram probabilities.  The probability of a text is the
sum over all its segmentations, computed by a forward recursion in log space.
Pieces never cross white space, so the sum factorises into words, and each
distinct word of the corpus is computed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, log, log10

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.storage import row_key, stored

SPACE = "▁"
SMOOTHING = 0.1
#: Words with at least this share of all tokens, at most its inverse in number, are looked up in memory.
FREQUENT = 1 / 500_000
HELD = 200_000
LN10 = log(10)


class Lattice:
    """Marginal probabilities of words under unigram scores of pieces.

    Characters without a piece of their own are spelled in bytes.
    """

    def __init__(self, pieces: dict[str, float], unknown_bytes: list[float]):
        self.pieces, self.unknown_bytes = pieces, unknown_bytes
        self.longest = max(map(len, pieces), default=1)

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the sum over all segmentations of ``word`` with a space before it."""
        text, pieces, longest = SPACE + word, self.pieces, self.longest
        forward = [0.0]
        for end in range(1, len(text) + 1):
            paths = []
            for start in range(max(0, end - longest), end):
                score = pieces.get(text[start:end])
                if score is not None:
                    paths.append(forward[start] + score)
            if text[end - 1] not in pieces:
                paths.append(forward[-1] + sum(self.unknown_bytes[b] for b in text[end - 1].encode("utf-8")))
            most = max(paths)
            forward.append(most if len(paths) == 1 else most + log(sum([exp(path - most) for path in paths])))
        return forward[-1]


def _tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8").lower().split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, in training rows and in all, summed over as many rows as memory allows."""
    every, training = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        words = list(every)
        batch = pa.RecordBatch.from_arrays(
            [pa.array([word.decode("utf-8") for word in words], pa.string()), pa.array([training[word] for word in words], pa.int64()),
             pa.array([every[word] for word in words], pa.int64())], names=["word", "training", "total"])
        every.clear()
        training.clear()
        return batch

    for batch in batches:
        for text, held_out in zip(batch["text"].to_pylist(), batch["held_out"].to_pylist()):
            words = _tokens(text)
            every.update(words)
            if not held_out:
                training.update(words)
            if len(every) > HELD:
                yield flush()
    yield flush()


def lattice_scores(documents: DataFrame, model_file: bytes) -> DataFrame:
    """Log10 probabilities of every document under a subword and a word model.

    Takes doc_id, text and held_out, and the bytes of a sentencepiece model.
    Both models learn from the rows that are not held out (null: held out).
    Words lie between white space; each text ends with one more token.

    Returns one row per document row: doc_id, held_out, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (words with add-one
    smoothing) and score (the subword lattice).  Null counts as empty text,
    which has the end token only; rows of equal id and text get equal results.
    """
    rows = documents.select("doc_id", "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    counts = stored(rows.select("text", "held_out").mapInArrow(_counted, "word string, training long, total long")
                    .groupBy("word").agg(F.sum("training").alias("training"), F.sum("total").alias("total")), "words")
    trained = rows.where(~F.col("held_out")).count()
    words, known, every = counts.agg(F.sum("training"), F.count_if(F.col("training") > 0), F.sum("total")).first()
    train_tokens = (words or 0) + trained
    divisor = log10(train_tokens + (known or 0) + (trained > 0) + 1)

    def pieces_used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        used = np.zeros(model.vocab_size(), dtype=np.int64)
        for batch in batches:
            often = batch["training"].to_numpy()
            cut = model.encode(batch["word"].to_pylist(), num_threads=1)
            np.add.at(used, np.concatenate([[], *cut]).astype(np.int64), np.repeat(often, [len(ids) for ids in cut]))
        seen = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(used[seen])], names=["piece", "uses"])

    model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    uses = np.full(model.vocab_size(), SMOOTHING)  # one row per piece of the vocabulary at most
    for row in (counts.where("training > 0").select("word", "training").mapInArrow(pieces_used, "piece long, uses long")
                .groupBy("piece").agg(F.sum("uses").alias("uses")).collect()):
        uses[row.piece] += row.uses
    logs = np.log(uses) - log(uses.sum() + trained + SMOOTHING)
    end_score = (log(trained + SMOOTHING) - log(uses.sum() + trained + SMOOTHING)) / LN10
    spelled = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    lattice = Lattice(
        {model.id_to_piece(i): float(logs[i]) for i in range(model.vocab_size())
         if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))},
        [float(logs[i]) if model.is_byte(i) else float(logs.min()) for i in spelled])

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lattice.log_probability(word) / LN10 for word in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=["word", "training", "total", "score"])

    table = stored(counts.repartition("word").mapInArrow(weighed, "word string, training long, total long, score double"),
                   "word-scores")
    frequent = {row.word.encode("utf-8"): (row.training, log10(row.training + 1), row.score)
                for row in table.where(F.col("total") >= F.lit((every or 0) * FREQUENT)).toLocalIterator()}
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document one row with what the frequent words add, and a row for each other word."""
        held = shared.value
        for batch in batches:
            keys, words, times, sums = [], [], [], []
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                count = Counter(_tokens(text))
                seen, base, score = 0, 0.0, 0.0
                for word, n in count.items():
                    entry = held.get(word)
                    if entry is None:
                        keys.append(row)
                        words.append(word.decode("utf-8"))
                        times.append(n)
                        sums.append(None)
                    else:
                        seen += n if entry[0] else 0
                        base += n * entry[1]
                        score += n * entry[2]
                keys.append(row)
                words.append(f" {row}")  # no word holds a space: this row meets no count
                times.append(count.total())
                sums.append({"known": seen, "base": base, "score": score})
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(words, pa.string()), pa.array(times, pa.int64()),
                 pa.array(sums, pa.struct([("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())]))],
                names=["row", "word", "n", "sums"])

    parts = rows.select(row_key().alias("row"), "text").mapInArrow(
        split, "row string, word string, n long, sums struct<known: long, base: double, score: double>")
    rare = table.where(F.col("total") < F.lit((every or 0) * FREQUENT)).select("word", "training", "score")
    n, of_text = F.col("n"), F.col("sums").isNotNull()
    summed = (parts.join(rare, "word", "left").groupBy("row").agg(
        F.count_if(of_text).alias("copies"),
        F.sum(F.when(of_text, n)).alias("n_words"),
        F.sum(F.when(of_text, F.col("sums.known")).when(F.col("training") > 0, n)).alias("n_known"),
        F.sum(F.when(of_text, F.col("sums.base")).otherwise(n * F.log10(F.col("training") + 1))).alias("base"),
        F.sum(F.when(of_text, F.col("sums.score")).otherwise(n * F.col("score"))).alias("score")))
    n_tokens = (F.col("n_words") / F.col("copies")).cast("long") + 1
    return (rows.select("doc_id", "held_out", row_key().alias("row")).join(summed, "row")
            .select("doc_id", "held_out", n_tokens.alias("n_tokens"),
                    ((F.coalesce("n_known", F.lit(0)) / F.col("copies")).cast("long") + int(trained > 0)).alias("n_known"),
                    F.lit(train_tokens).cast("long").alias("train_tokens"),
                    (F.col("base") / F.col("copies") + log10(trained + 1) - n_tokens * divisor).alias("base_score"),
                    (F.col("score") / F.col("copies") + end_score).alias("score")))
