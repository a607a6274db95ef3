"""Phrases whose words stand together far more often than chance, per language.

Every phrase of up to three words is counted in two steps.  Each task keeps its
counts in a HAT-trie: a shallow trie over word numbers whose leaves are hash
tables, a leaf being burst into smaller ones when it grows too large.  When the
trie is full, its largest subtrees leave the task as sorted runs, one row per
pair of first words with all third words that follow it.  Spark then merges the
runs per prefix: prefixes are added up first, and third words are looked at only
where the prefix is frequent, since no phrase is more frequent than its beginning.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscore.operators.materialize import materialize
from reelscore.sources.tables import read_table

MIN_COUNT = 10  # rarer phrases are no candidates
ABSORBED_PERCENT = 50  # a phrase that lies in a longer one this often is left to the longer one
LISTED = 2000
SIEVE_WORDS = 1 << 23  # most words of 64 bits that tell common phrases from rare ones in every task

# Piece separators become line feeds and tabs blanks; words are what lies between them.
_SEPARATORS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")
_ID_BITS = 21  # three word numbers fit one 63-bit key
_DIGIT_BITS = 7  # bits of a key that one trie level tells apart
_BURST = 1 << 14  # phrases in a leaf before it is burst
_CHUNK = 4 << 20  # bytes of text taken at a time
_RUN_ROWS = 1 << 16


def text_chunks(text: bytes, size: int = _CHUNK) -> Iterator[bytes]:
    """A text in lower case (A to Z only) with separators as line feeds, cut at a separator about every ``size`` bytes."""
    text, start = text.lower().translate(_SEPARATORS), 0
    while start < len(text):
        end = text.find(b"\n", start + size)
        yield text[start:end if end >= 0 else len(text)]
        start = end if end >= 0 else len(text)


class PhraseTrie:
    """Counts of the phrases of one language, by keys of three word numbers (0: no word).

    ``leaves`` maps the smallest key of each leaf to (free low bits, counts);
    together the leaves cover all keys.
    """

    def __init__(self) -> None:
        self.words: dict[bytes, int] = defaultdict(count().__next__)
        self.words[b""]  # number 0
        self.leaves: dict[int, tuple[int, Counter]] = {0: (3 * _ID_BITS, Counter())}
        self.size = self.total = 0

    def add(self, pieces: bytes) -> None:
        """Count all phrases inside the lines of ``pieces``."""
        tokens = pieces.replace(b"\n", b" \n ").split(b" ")
        ids = np.fromiter(map(self.words.__getitem__, tokens), np.int64, len(tokens))
        ids = ids[ids > 0]
        ids[ids == self.words.get(b"\n", -1)] = 0
        ids = np.append(ids, (0, 0))
        first, second, third = ids[:-2], ids[1:-1], ids[2:]
        pairs = (first > 0) & (second > 0)
        self.total += int(np.count_nonzero(first))
        keys = np.sort(np.concatenate([
            first[first > 0] << 2 * _ID_BITS, (first << 2 * _ID_BITS | second << _ID_BITS)[pairs],
            (first << 2 * _ID_BITS | second << _ID_BITS | third)[pairs & (third > 0)]]))
        self._insert(sorted(self.leaves), keys)

    def _insert(self, starts: list[int], keys: np.ndarray) -> None:
        """Count sorted ``keys`` in the leaves that begin at ``starts``; a leaf that would grow too large is burst first."""
        edges = [*np.searchsorted(keys, starts), len(keys)]
        for start, low, high in zip(starts, edges, edges[1:]):
            if low == high:
                continue
            bits, counts = self.leaves[start]
            part, before = keys[low:high], len(counts)
            if bits and before + high - low > _BURST and before + np.count_nonzero(np.diff(part)) >= _BURST:
                self._insert(self._burst(start), part)
            else:
                counts.update(part.tolist())
                self.size += len(counts) - before

    def _burst(self, start: int) -> list[int]:
        """Replace a leaf by one for each value of the next digit of its keys, and return where they begin."""
        bits, counts = self.leaves.pop(start)
        bits -= _DIGIT_BITS
        parts = {start + (digit << bits): Counter() for digit in range(1 << _DIGIT_BITS)}
        for key, n in counts.items():
            parts[key >> bits << bits][key] = n
        self.leaves |= {at: (bits, part) for at, part in parts.items()}
        return list(parts)

    def spill(self, keep: int) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
        """Take out the largest subtrees below the root until at most ``keep`` phrases stay, as sorted runs.

        A run has a row per word and per pair of words: the text, its count,
        and the words that follow a pair, each with a tab and its count if
        that is more than one.
        """
        subtrees = defaultdict(list)
        for start in self.leaves:
            subtrees[start >> 3 * _ID_BITS - _DIGIT_BITS].append(start)
        weights = {top: sum(len(self.leaves[at][1]) for at in starts) for top, starts in subtrees.items()}
        words = pa.array([*self.words], pa.binary()).cast(pa.string())
        mask = (1 << _ID_BITS) - 1
        for top in sorted(weights, key=weights.get, reverse=True):
            if self.size <= keep:
                break
            counts = [self.leaves[at][1] for at in sorted(subtrees[top])]
            keys = np.fromiter(chain.from_iterable(counts), np.int64, weights[top])
            n = np.fromiter(chain.from_iterable(part.values() for part in counts), np.int64, weights[top])
            for at in subtrees[top]:
                self.leaves[at] = (self.leaves[at][0], Counter())
            self.size -= weights[top]
            order = np.argsort(keys)
            keys, n = keys[order], n[order]
            heads = np.append(np.flatnonzero(keys & mask == 0), len(keys))  # a pair comes right before what extends it
            for at in range(0, len(heads) - 1, _RUN_ROWS):
                edges = heads[at:at + _RUN_ROWS + 1]
                run, found = keys[edges[0]:edges[-1]], n[edges[0]:edges[-1]]
                head = run & mask == 0
                second = run[head] >> _ID_BITS & mask
                prefix = pc.binary_join_element_wise(words.take(pa.array(run[head] >> 2 * _ID_BITS)),
                                                     words.take(pa.array(second, mask=second == 0)), " ", null_handling="skip")
                thirds, times = words.take(pa.array(run[~head] & mask)), pa.array(found[~head])
                thirds = pc.if_else(pc.greater(times, 1), pc.binary_join_element_wise(thirds, times.cast(pa.string()), "\t"), thirds)
                offsets = edges - edges[0] - np.arange(len(edges))
                yield prefix, pa.array(found[head]), pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), thirds), " ")


def count_in_tries(capacity: int):
    """Task code: batches of (text as binary, lang) to runs (lang, prefix, n, thirds); prefix '' counts all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = defaultdict(PhraseTrie)
        names = ["lang", "prefix", "n", "thirds"]

        def spill(lang: str, keep: int) -> Iterator[pa.RecordBatch]:
            for run in tries[lang].spill(keep):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(run[0]), pa.string()), *run], names=names)

        def take(lang: str, pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
            trie = tries[lang]
            trie.add(b"\n".join(pieces))
            while sum(t.size for t in tries.values()) > capacity:
                fullest = max(tries, key=lambda known: tries[known].size)
                yield from spill(fullest, tries[fullest].size // 2)
            if len(trie.words) > capacity:  # start a new word list, which the old counts need
                yield from spill(lang, 0)
                fresh = PhraseTrie()
                fresh.total, tries[lang] = trie.total, fresh

        for batch in batches:
            waiting, size = defaultdict(list), Counter()
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                for chunk in text_chunks(text.as_py()):
                    waiting[lang].append(chunk)
                    size[lang] += len(chunk)
                    if size[lang] >= _CHUNK:
                        yield from take(lang, waiting.pop(lang))
                        del size[lang]
            for lang, pieces in waiting.items():
                yield from take(lang, pieces)
        for lang in tries:
            yield from spill(lang, 0)
        totals = [(lang, "", trie.total, "") for lang, trie in tries.items()]
        if totals:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*totals)))))

    return run


def short_key(phrase: str | Column) -> Column:
    """A 40-bit number for a phrase of a language: its upper bytes are zero, which a shuffle compresses away."""
    return F.shiftrightunsigned(F.xxhash64("lang", phrase), 24)


def common_keys(counts: DataFrame, min_count: int) -> Callable[[DataFrame], DataFrame]:
    """A filter for rows whose ``key`` may occur ``min_count`` times, from the rows (key, n) of all tasks.

    It keeps every such row and a few others.  The keys are bits in words of
    64, a few bytes for each, so every task gets them all and the rows that are
    filtered are not shuffled.  Beyond ``SIEVE_WORDS`` words keys share bits, and more rare rows stay.
    """
    keys = materialize(counts.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count).select("key"), "common-prefixes")
    words = min(SIEVE_WORDS, keys.count() // 4 + 1)
    word, bit = F.pmod("key", F.lit(words)).alias("word"), F.pmod(F.floor(F.col("key") / words), F.lit(64)).cast("int").alias("bit")
    sieve = F.broadcast(keys.select(word, bit).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))

    def keep(rows: DataFrame) -> DataFrame:
        return rows.select("*", word, bit).join(sieve, "word").filter("getbit(bits, bit) = 1").drop("word", "bit", "bits")

    return keep


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, capacity: int = 1 << 20) -> DataFrame:
    """(lang, phrase, n) of all phrases of one to three words that occur ``min_count`` times; phrase '' counts all words.

    ``capacity`` limits the distinct phrases, and the distinct words, that a task holds at once.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    runs = texts.mapInArrow(count_in_tries(capacity), "lang string, prefix string, n long, thirds string")
    runs = materialize(runs, "phrase-runs").withColumn("key", short_key("prefix"))  # random numbers would double the files
    # Most prefixes are rare.  Summing up by a number sorts them out cheaply; two that share it only make it look more common.
    common = common_keys(runs, min_count)
    # A row stands for its prefix (third word '') and for all phrases that extend it.  The last two
    # words of a frequent phrase are a common prefix as well, so the keys of those are looked up too.
    alone = F.array(F.lit(""))
    thirds = F.when(F.col("thirds") == "", alone).otherwise(F.concat(alone, F.split("thirds", " ")))
    word, ending, whole = F.substring_index("third", "\t", 1), F.substring_index("prefix", " ", -1), F.col("third") == ""
    phrases = common(runs).select("lang", "prefix", "n", "key", F.explode(thirds).alias("third")).select(
        "lang", F.when(whole, F.col("prefix")).otherwise(F.concat_ws(" ", "prefix", word)).alias("phrase"),
        F.when(whole, F.col("key")).otherwise(short_key(F.concat_ws(" ", ending, word))).alias("key"),
        F.when(whole, F.col("n")).when(F.col("third").contains("\t"), F.substring_index("third", "\t", -1).cast("long")).otherwise(1).alias("n"))
    counted = common(phrases).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= min_count)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, absorbed_percent: int = ABSORBED_PERCENT, listed: int = LISTED) -> DataFrame:
    """The strongest phrases of two and three words of each language, best first.

    ``docs`` holds text and lang; null texts count as empty, a null lang as
    ``und``.  Texts are lower-cased (A to Z), cut into pieces at punctuation
    and line ends, and into words at blanks and tabs.  A phrase found ``a``
    times is cut in two parts found ``l`` and ``r`` times; its score is
    floor(1,000,000 * a * a / (l * r)) at the cut that scores lowest.  Phrases
    inside a longer candidate at least ``absorbed_percent`` percent as frequent
    are left out.  Returns lang, rank, phrase, a, l, r, n (all words of the
    language) and score.  Repeated rows count each time; an empty table gives no row.
    """
    counts = materialize(phrase_counts(docs, min_count), "phrase-counts")
    spaces = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit("")))
    candidates = counts.withColumn("cuts", spaces).filter("cuts > 0")
    cut = candidates.select("lang", "phrase", "cuts", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("cuts"))).alias("k"))
    head, tail = (F.expr(f"substring_index(phrase, ' ', {words})") for words in ("k", "k - cuts - 1"))

    def known(part: str, n: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n))

    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r"))
    score = F.expr("CAST(1000000 AS DECIMAL(38,0)) * aa div lr")
    scored = (cut.withColumn("head", head).join(known("head", "l"), ["lang", "head"]).drop("head").withColumn("tail", tail).join(known("tail", "r"), ["lang", "tail"])
              .withColumn("aa", a * a).withColumn("lr", l * r)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest")))
    # A phrase inside a much longer one also lies in one that is a single word longer and at least as frequent.
    inside = (cut.filter("cuts > 1 AND k = cuts").select("lang", head.alias("phrase"), F.col("a").alias("longer"))
              .unionByName(cut.filter("cuts > 1 AND k = 1").select("lang", tail.alias("phrase"), F.col("a").alias("longer")))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = scored.join(inside, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("longer") * 100 < F.col("a") * absorbed_percent, F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    totals = counts.filter("phrase = ''").select("lang", "n")
    return (free.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= listed).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(read_table(spark, data_dir, "documents"))


# Reference SQL (DuckDB dialect) over the view ``documents``: all phrases listed and counted in one plain pass.
DOCUMENT_COLLOCATIONS_SQL = r"""WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n-\r]')) AS piece
  FROM documents),
worded AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces),
sized AS (
  SELECT lang, size, unnest(list_transform(range(1, len(w) - size + 2), lambda i: array_to_string(w[i:i + size - 1], ' '))) AS phrase
  FROM worded, (VALUES (1), (2), (3)) s(size)),
counted AS (SELECT lang, size, phrase, count(*)::HUGEINT AS n FROM sized GROUP BY ALL),
candidates AS (SELECT * FROM counted WHERE size > 1 AND n >= 10),
cut AS (
  SELECT c.lang, c.phrase, c.size, c.n AS a, k, array_to_string(string_split(c.phrase, ' ')[:k], ' ') AS head,
         array_to_string(string_split(c.phrase, ' ')[k + 1:], ' ') AS tail
  FROM candidates c, (VALUES (1), (2)) ks(k) WHERE k < c.size),
scored AS (
  SELECT cut.*, h.n AS l, t.n AS r, 1000000 * a * a // (h.n * t.n) AS score,
         row_number() OVER (PARTITION BY cut.lang, cut.phrase ORDER BY 1000000 * a * a // (h.n * t.n), k) AS place
  FROM cut JOIN counted h ON h.lang = cut.lang AND h.phrase = cut.head JOIN counted t ON t.lang = cut.lang AND t.phrase = cut.tail),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM scored s
  WHERE place = 1 AND NOT EXISTS (SELECT 1 FROM cut b WHERE b.size > s.size AND b.lang = s.lang
                                  AND s.phrase IN (b.head, b.tail) AND 100 * b.a >= 50 * s.a))
SELECT lang, CAST(rank AS INTEGER) AS rank, phrase, CAST(a AS BIGINT) AS a, CAST(l AS BIGINT) AS l, CAST(r AS BIGINT) AS r,
       (SELECT CAST(sum(n) AS BIGINT) FROM counted c WHERE c.size = 1 AND c.lang = ranked.lang) AS n, CAST(score AS BIGINT) AS score
FROM ranked WHERE rank <= 2000"""
