"""Group the spelling variants of a corpus: words one edit apart, found by scanning the sorted vocabulary."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.session import stored

#: Letters of a word in lower-case text: those of English and of the Latin-1 supplement.
WORD = re.compile("[a-zÀ-ÿ]+")
#: Most words that a task counts before it hands them on, and most letters of the lists that it scans at once.
COUNTED, SCANNED = 300_000, 1_000_000


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Tell for every frequent word whether it is a variant of a much more frequent one.

    `docs` needs ``text``; other columns are ignored. Words are runs of Latin letters, with A-Z in lower case. Those of
    at least `least_length` letters and `least_count` occurrences make up the vocabulary. Returns one row for each:
    ``word, form, root``, its occurrences ``n``, ``n_near`` (how many words of the vocabulary are one letter inserted,
    deleted or replaced away) and ``form_n``. A word's ``form`` is its most frequent near word (of equal ones, the first
    in code-point order), if that is at least `ratio` times as frequent, and else null; ``form_n`` are its occurrences.
    ``root`` is where the forms lead in the end; a word without a form is its own root.

    Two words that are one edit apart agree in half of their letters before or after it. So the vocabulary is sorted
    twice, from the front and from the back, and dealt out in ranges that share this half. Within a range, each word runs
    down the sorted list with an edit matrix of three diagonals. Its rows for the letters that a word shares with the one
    before are used again, and once a prefix is more than one edit away, all words that start with it are skipped. A range
    holds words of two lengths only, so its size is bounded by the vocabulary, not by how often a word occurs.

    Null and empty texts have no words, and a table without words gives no rows. Repeated rows count again.
    """
    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_counter(least_length), "word string, n long")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "vocabulary")
    near = (_ranges(words, least_length).mapInArrow(_scan, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best")))
    much_rarer = ratio * F.col("n") <= F.col("form_n")
    words = stored(words.join(near, "word", "left").withColumn("form_n", -F.col("best.col1"))
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(much_rarer, F.col("best.form")).alias("form"),
                           F.when(much_rarer, F.col("form_n")).alias("form_n")), "near-words")
    roots = _roots(words.where("form is not null").select("word", F.col("form").alias("root")))
    return (words.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(links: DataFrame) -> DataFrame:
    """Follow each word's link to the last one. Every pass doubles the steps taken, and forms grow more frequent each time."""
    links = stored(links, "roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "roots")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def _ranges(words: DataFrame, least_length: int) -> DataFrame:
    """Sorted ranges of the vocabulary that share half of their letters, read from the front and from the back.

    ``short`` is the length of the shorter word of the pairs that a range is for. ``apart`` differs for the pairs that
    it must give: a pair that agrees at both ends is left to the range read from the front.
    """
    n = F.length("word")
    words = words.select("word", "n", F.explode(F.array(n, n - 1)).alias("short")).where(F.col("short") >= least_length)
    half = (F.col("short") / 2).cast("int")
    front = words.withColumns({"turned": F.lit(False), "letters": F.col("word"), "apart": F.col("word")})
    back = words.withColumns({"turned": F.lit(True), "letters": F.reverse("word"), "apart": F.substring("word", F.lit(1), half)})
    shared = F.substring("letters", F.lit(1), half)
    return (front.unionByName(back).withColumn("shared", shared).repartition("turned", "short", "shared")
            .sortWithinPartitions("turned", "short", "shared", "letters"))


def _counter(least_length: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                lower = (text.as_py() or "").encode().lower().decode()  # bytes have A-Z lowered only
                words.update(m[0] for m in WORD.finditer(lower))
                if len(words) > COUNTED:
                    yield _counts(words, least_length)
                    words.clear()
        yield _counts(words, least_length)
    return count


def _counts(words: Counter[str], least_length: int) -> pa.RecordBatch:
    kept = [word for word in words if len(word) >= least_length]
    return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([words[w] for w in kept], pa.int64())], ["word", "n"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan whole ranges; as many at a time as fit, or a larger one alone."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) * batch.column("short")[-1].as_py() < SCANNED:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        last = len(table) - 1
        same = pc.and_(pc.equal(table["shared"], table["shared"][last]), pc.and_(
            pc.equal(table["short"], table["short"][last]), pc.equal(table["turned"], table["turned"][last])))
        cut = pc.index(same, True).as_py()  # the last range may go on
        if cut:
            yield from _near_words(table.slice(0, cut))
        held = table.slice(cut).combine_chunks().to_batches()
    if held and sum(len(b) for b in held):
        yield from _near_words(pa.Table.from_batches(held))


def _near_words(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each word of some ranges: how many near words these hold, and the most frequent one."""
    table = table.combine_chunks()
    words, n = table["word"].combine_chunks(), table["n"].to_numpy()
    order = pc.sort_indices(table.select(["n", "word"]), [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    apart = pc.dictionary_encode(table["apart"].combine_chunks()).indices.to_numpy()
    near, best = np.zeros(len(n), np.int64), np.full(len(n), len(n))
    lists = SortedLists.of(table["letters"].to_pylist(), table["short"].to_numpy(), table["turned"].to_numpy())
    for a, b in lists.pairs():
        real = apart[a] != apart[b]
        for x, y in ((a[real], b[real]), (b[real], a[real])):
            near += np.bincount(x, minlength=len(n))
            np.minimum.at(best, x, rank[y])
    found = np.flatnonzero(near)
    form = order[best[found]]
    yield pa.RecordBatch.from_arrays([words.take(pa.array(found)), pa.array(near[found]), pa.array(n[form]), words.take(pa.array(form))],
                                     ["word", "n_near", "form_n", "form"])


@dataclass(frozen=True)
class SortedLists:
    """Sorted lists of distinct words, one after the other, that each share a number of first letters."""

    letters: np.ndarray  # a row per word, with one zero before it and two after the longest
    length: np.ndarray
    short: np.ndarray
    shared: np.ndarray  # letters that a word's whole list shares
    common: np.ndarray  # letters that a word shares with the one before it in its list, and -1 for the first
    past: np.ndarray  # by depth and word: the next word that does not share so many letters with it

    @classmethod
    def of(cls, words: list[str], short: np.ndarray, turned: np.ndarray) -> SortedLists:
        length = np.array([len(w) for w in words])
        width = int(length.max(initial=0))
        letters = np.zeros((len(words), width + 3), np.uint32)
        letters[:, 1:-2][np.arange(width) < length[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        equal = letters[1:, 1:-2] == letters[:-1, 1:-2]
        common = np.concatenate([[-1], np.argmin(np.pad(equal, ((0, 0), (0, 1))), axis=1), [-1]])
        shared = short // 2
        common[1:-1][(short[1:] != short[:-1]) | (turned[1:] != turned[:-1]) | (common[1:-1] < shared[1:])] = -1
        past = np.empty((width + 1, len(words)), np.int64)
        for depth in range(width + 1):
            ends = np.where(common[1:] < depth, np.arange(1, len(words) + 1), len(words))
            past[depth] = np.minimum.accumulate(ends[::-1])[::-1]
        return cls(letters, length, short, shared, common, past)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of words in one list that are exactly one edit apart, one of them of the length `short`.

        Every word runs down the list below it, and all do so in step. A row of a word's edit matrix belongs to a prefix
        of the words that it meets, and holds the distances from this to its own prefixes of one letter less, as many
        letters, and one letter more.
        """
        word = np.flatnonzero(self.common[1:] >= 0)
        other, depth = word + 1, self.shared[word]
        rows = np.full((len(self.length), self.past.shape[0], 3), 2, np.uint8)
        rows[word, depth] = (1, 0, 1)
        while len(word):
            letter = self.letters[other, depth + 1]
            less, same, more = rows[word, depth].T
            less = np.minimum(less + (self.letters[word, depth] != letter), same + 1)
            same = np.minimum(np.minimum(same + (self.letters[word, depth + 1] != letter), more + 1), less + 1)
            more = np.minimum(more + (self.letters[word, depth + 2] != letter), same + 1)
            depth = depth + 1
            rows[word, depth] = np.minimum(np.stack([less, same, more], axis=1), 2)
            ended = depth == self.length[other]
            longer = self.length[word] - depth
            distance = np.where(longer == 0, same, np.where(longer < 0, less, more))
            near = ended & (np.abs(longer) <= 1) & (distance == 1) & (np.minimum(self.length[word], depth) == self.short[word])
            if near.any():
                yield word[near], other[near]
            far = (less > 1) & (same > 1) & (more > 1)
            on = np.where(far, self.past[depth, other], np.where(ended, other + 1, other))
            depth = np.where(on == other, depth, self.common[on])
            left = depth >= 0
            word, other, depth = word[left], on[left], depth[left]
