"""Token counts under a unigram model, from one walk over a trie of words.

A word's tokens are the pieces of its most probable segmentation.  The forward
score of a prefix, the best log-probability of any segmentation that ends there,
is the same for all words that start with it.  The distinct new words of a batch
are therefore walked as a trie, in sorted order: each word keeps the forward
scores of the prefix it shares with the word before and extends them, and the
token count at its end is stored.  Documents then add up stored counts.

The pieces come from a vocabulary file, their probabilities from the corpus: all
distinct words are segmented, the pieces used are counted as often as the words
occur, and the counts give the probabilities of the next round.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.documents import SPACES, read_documents
from plexus.operators.iterate import StateWriter

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
#: Most words whose counts a worker remembers; beyond it the memory starts anew.
MAX_WORDS = 250_000
#: The most frequent words, up to this many and this long, are segmented once for all workers.
COMMON_WORDS = 200_000
COMMON_LENGTH = 64
#: Times that piece probabilities are estimated anew; later rounds change few segmentations.
ROUNDS = 3


def rank_scores(pieces: Iterable[str]) -> dict[str, float]:
    """First guess for pieces ordered from frequent to rare: probabilities follow Zipf's law by rank."""
    scores: dict[str, float] = {}
    for rank, piece in enumerate(pieces):
        scores.setdefault(piece, -math.log(rank + 2.7))
    return scores


class UnigramCounts:
    """Most probable segmentations of words, for pieces with log-probabilities.

    A character that no piece covers costs as many tokens as it has UTF-8 bytes,
    and each of them more than any piece.
    """

    def __init__(self, scores: Mapping[str, float], common: Mapping[str, int] | None = None):
        self.scores = dict(scores)
        self.common = common or {}
        self.unknown = 2 * min(self.scores.values(), default=-1.0)
        # Lengths to look up by the last three characters; one and two always are.
        lengths = defaultdict(lambda: {1, 2})
        for piece in self.scores:
            if len(piece) > 2:
                lengths[piece[-3:]].add(len(piece))
        self.lengths = {end: tuple(sorted(found)) for end, found in lengths.items()}
        self.counts = dict(self.common)

    def walk(self, words: Iterable[str]) -> Iterator[tuple[str, str, list[int], list[int]]]:
        """Each distinct word in sorted order, as written with its start mark, with two lists by prefix length.

        They hold the number of tokens, and where the last token starts (-1: bytes of one
        character).  The lists are used again for the next word, up to the prefix both share.
        """
        get, lengths, unknown = self.scores.get, self.lengths.get, self.unknown
        before, best, tokens, starts = "", [0.0], [0], [0]
        for word in sorted(words):
            written = WORD_START + word
            shared = len(os.path.commonprefix((before, written)))
            del best[shared + 1:], tokens[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, len(written) + 1):
                last = written[end - 1]
                size = 1 if last < "\x80" else len(last.encode("utf-8", "replace"))
                top, count, begin = best[end - 1] + unknown * size, tokens[end - 1] + size, -1
                for length in lengths(written[max(0, end - 3):end], (1, 2)):
                    if length > end:
                        break
                    start = end - length
                    score = get(written[start:end])
                    if score is not None and best[start] + score > top:
                        top, count, begin = best[start] + score, tokens[start] + 1, start
                best.append(top)
                tokens.append(count)
                starts.append(begin)
            yield word, written, tokens, starts
            before = written

    def piece_counts(self, occurrences: Mapping[str, int]) -> Counter:
        """How often each piece is used by words that occur so many times."""
        used: Counter = Counter()
        for word, written, _, starts in self.walk(occurrences):
            end, n = len(written), occurrences[word]
            while end:
                start = starts[end]
                if start < 0:
                    end -= 1
                else:
                    used[written[start:end]] += n
                    end = start
        return used

    def count(self, documents: list[list[str]]) -> list[int]:
        """Tokens of each document, given as its words."""
        if len(self.counts) > MAX_WORDS + len(self.common):
            self.counts = dict(self.common)
        new = set().union(*documents).difference(self.counts)
        self.counts.update((word, tokens[-1]) for word, _, tokens, _ in self.walk(new))
        return [sum(map(self.counts.__getitem__, words)) for words in documents]


def split_words(text: str | None) -> list[str]:
    """The words of a text between ASCII white space, decoded all at once."""
    spaced = b" ".join((text or "").encode().split()).decode()
    return spaced.split(" ") if spaced else []


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word occurs in all of ``docs``, in sorted parts so that neighbours share prefixes."""
    return (docs.select(F.explode(F.split("text", f"[{SPACES}]+")).alias("word")).where("word <> ''")
            .groupBy("word").agg(F.count("*").alias("n")).sortWithinPartitions("word"))


def estimate_scores(words: DataFrame, pieces: Iterable[str], rounds: int = ROUNDS) -> dict[str, float]:
    """Log-probabilities of ``pieces``, ordered from frequent to rare, estimated from ``(word, n)``.

    Every round segments each distinct word and adds up piece counts; one row per piece
    of the vocabulary comes to the driver.  One more use of each piece is assumed, so that
    none becomes impossible.  Without words the first guess stays.
    """
    scores = rank_scores(pieces)
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(scores)

        def used(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model, total = UnigramCounts(shared.value), Counter()
            for batch in batches:
                total.update(model.piece_counts(dict(zip(batch["word"], batch["n"].tolist()))))
            if total:
                yield pd.DataFrame(total.items(), columns=["piece", "n"])

        found = {r["piece"]: r["n"] for r in words.mapInPandas(used, "piece string, n long")
                 .groupBy("piece").agg(F.sum("n").alias("n")).collect()}
        shared.destroy()
        if not found:
            break
        total = sum(found.values()) + len(scores)
        scores = {piece: math.log((found.get(piece, 0) + 1) / total) for piece in scores}
    return scores


def common_words(words: DataFrame, scores: Mapping[str, float], most: int = COMMON_WORDS) -> dict[str, int]:
    """Token counts of the ``most`` most frequent words, few enough to hand to every worker."""
    shared = words.sparkSession.sparkContext.broadcast(dict(scores))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = UnigramCounts(shared.value)
        for batch in batches:
            yield pd.DataFrame({"word": batch["word"], "n": model.count([[w] for w in batch["word"]])})

    top = words.where(F.char_length("word") <= COMMON_LENGTH).orderBy(F.desc("n"), "word").limit(most)
    return dict(map(tuple, top.repartition("word").mapInPandas(counted, "word string, n long").collect()))


@lru_cache(maxsize=1)
def model_pieces(model_path: str) -> tuple[str, ...]:
    """The ordinary pieces of a ``sentencepiece`` model file, most frequent first."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return tuple(model.id_to_piece(sorted(plain, key=model.get_score, reverse=True)))


def count_tokens(docs: DataFrame, scores: Mapping[str, float], common: Mapping[str, int] | None = None) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` of every whole text, one row per row of ``docs``.

    ``scores`` has the log-probability of every piece, ``common`` token counts known already.  Words are separated by ASCII
    white space.  A null, empty or blank text has 0 words and 0 tokens, very long texts
    and words count in full, and an empty table gives no rows; other columns are not carried.
    """
    shared = docs.sparkSession.sparkContext.broadcast((dict(scores), common))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = UnigramCounts(*shared.value)
        for batch in batches:
            words = [split_words(t) for t in batch["text"]]
            counts = []
            for at in range(0, len(words), 200):
                counts += model.count(words[at:at + 200])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "n_words": list(map(len, words)), "n_tokens": counts},
                               columns=["doc_id", "n_words", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text"))
            .mapInPandas(counted, "doc_id long, n_words long, n_tokens long"))


def document_token_counts(spark: SparkSession, data_dir: str,
                          model_path: str | None = None) -> DataFrame:
    """Token counts of all documents, to size a training run before tokenising it."""
    docs = read_documents(spark, data_dir)
    pieces = model_pieces(model_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    writer = StateWriter(spark, "word-counts")
    words = writer.pin(count_words(docs))
    scores = estimate_scores(words, pieces)
    common = common_words(words, scores)
    writer.release()
    return count_tokens(docs, scores, common)
