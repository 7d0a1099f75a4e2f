"""Spelling variants: words of a corpus that differ from another word in one letter.

A dictionary of letter grams of varying length is built from the words
themselves: a gram that many words hold is replaced by its longer ones, a
rare gram stays short. From every letter of a word the one gram that begins
there is taken, so a gram depends on its own letters only and an edit touches
just the grams that cover it. For each place where a letter can be changed,
removed or added, the rarest grams out of its reach are known; two words that
are one edit apart share that list of grams. Only words with such a shared
list are compared letter by letter.

The dictionary is the one thing sent to every task. Its threshold is a share
of the letters of all words, so its size has a fixed bound at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.common import stored

SHORTEST, LONGEST = 2, 4  # letters in a gram
FREQUENT = 0.002  # a gram that begins at more than this share of all letters is extended
COUNTED = 0.00002  # rarer grams count as equally rare; at most 3 / COUNTED grams are kept
MERGED = 3  # untouched grams that two words must share
END = "\0"


def vocabulary(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) for every word of ``words`` that is long and frequent enough; n is its number of rows."""
    return (
        words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def gram_dictionary(words: DataFrame) -> tuple[dict[str, int], frozenset[str]]:
    """Occurrences of the grams that are not rare, and those among them that are extended."""
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    text = F.concat("word", F.lit(END))
    begins = F.sequence(F.lit(1), F.length("word"))
    grams = words.where("length(word) > 0").select(text.alias("text"), F.explode(begins).alias("at")).select(
        F.explode(F.array(*[F.expr(f"substring(text, at, {size})") for size in range(SHORTEST, LONGEST + 1)])).alias("gram"))
    counts = {
        r["gram"]: r["n"]
        for r in grams.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > letters * COUNTED).collect()
    }
    return counts, frozenset(gram for gram, n in counts.items() if n > letters * FREQUENT)


def untouched_grams(word: str, counts: dict[str, int], extended: frozenset[str]) -> set[tuple[str, bool]]:
    """The rarest grams that each possible edit of ``word`` leaves alone, as one text, and whether the edit adds a letter.

    Places count from the start of the word before the edit and from its end
    behind it, and the longer word's length comes first, so both words of a
    pair name their shared grams alike.
    """
    text, length = word + END, len(word)
    grams = []
    for start in range(length):
        end = min(start + SHORTEST, length + 1)
        while end <= length and end - start < LONGEST and text[start:end] in extended:
            end += 1
        gram = text[start:end]
        grams.append((counts.get(gram, 0), gram, start, end))
    grams.sort()
    found = set()
    for at in range(length + 1):
        for added in (False, True) if at < length else (True,):
            kept = [str(length + added)]
            for _, gram, start, end in grams:
                if end <= at:
                    kept.append(f"{gram}{start}")
                elif start >= at + (not added):
                    kept.append(f"{gram}{start - length}")
                else:
                    continue
                if len(kept) > MERGED:
                    break
            found.add((" ".join(kept), added))
    return found


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every ordered pair of ``words`` (word, n) that are one edit apart, once."""
    counts, extended = gram_dictionary(words)

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                rows = [
                    (key, added, word, n)
                    for word, n in batch.iloc[begin : begin + 1000][["word", "n"]].itertuples(index=False)
                    for key, added in untouched_grams(word, counts, extended)
                ]
                yield pd.DataFrame(rows, columns=["key", "added", "word", "n"])

    keys = stored(
        words.select("word", "n").mapInPandas(lists, "key string, added boolean, word string, n long")
        .select(F.xxhash64("key").alias("key"), "added", "word", "n"),
        "spelling",
    )
    other = keys.select("key", F.col("added").alias("shorter"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = (
        keys.where("not added").join(other, "key")
        .where("(shorter or word < near) and levenshtein(word, near, 1) = 1")
        .select("word", "n", "near", "near_n").distinct()
    )
    pair, back = F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(pair, back)))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where a word leads when forms are followed to the last.

    Each round doubles the steps taken. A form is many times as frequent as
    its word, so chains are short and never close.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                    F.col("next").isNotNull().alias("moved")), "spelling")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near, form_n.

    ``n_near`` counts the words one edit away. The most frequent of them (ties:
    the first in code-point order) is the word's ``form`` if it is at least
    ``ratio`` times as frequent, else null. ``root`` follows the forms to the
    last. Words must be unique; null words are left out, other columns
    ignored. An empty table gives an empty result.
    """
    words = stored(words.where("word is not null").select("word", "n"), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.n") >= ratio * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.n")).alias("form_n")),
        "spelling",
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
