"""Toxic documents by a lexicon that also finds misspelled terms.

The lexicon, whole words and word stems, is learned from labelled documents
and kept as a trie. Words run through the trie and a Levenshtein automaton at
once; the state after each letter is remembered, so most words end after two
or three steps. Words around a term tell abuse from quotation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import read_table, stored

# Labelled documents that the lexicon and the weights are learned from, at most.
TRAINING_ROWS = 40_000
STEM = (3, 12)
# Edits that a term of at least so many letters may have.
EDITS = ((9, 2), (5, 1))
WINDOW = 4
LETTERS = re.compile(r"[^\W_]+")
TOKEN = re.compile(r"[^\W_]+|[\"“”„«»!]")
QUOTES = frozenset("\"“”„«»")
REPORTING = frozenset("said says wrote writes called quoted quote word term phrase".split())
# Texts without insults must hold a word so often for it to be a word of its own, not a misspelling.
ORDINARY = 3
# Remembered automaton states, at most; then they are made anew.
STATES = 20_000
ADDRESSING = frozenset("you your youre ur u !".split())


class LexiconAutomaton:
    """The lexicon's trie and a Levenshtein automaton, run together over a word.

    A state is the set of (trie node, edits used) that the letters so far can
    reach. States and their successors are made when first needed.
    """

    def __init__(self, terms: dict[str, bool], ordinary: frozenset[str] = frozenset()) -> None:
        """``terms`` maps each term to whether it is a stem, which may have any ending; ``ordinary`` words are no misspellings."""
        self.ordinary = ordinary
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [-1]
        self.stem = [False]
        for term, is_stem in terms.items():
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                    self.stem.append(False)
                node = self.children[node][letter]
            self.allowed[node] = next((edits for size, edits in EDITS if len(term) >= size), 0)
            self.stem[node] = is_stem
        # Most edits that any term below a node may have; children come after their parents.
        self.most = list(self.allowed)
        for node in reversed(range(len(self.children))):
            self.most[node] = max([self.allowed[node], *(self.most[child] for child in self.children[node].values())])
        self.states: dict[frozenset, dict] = {}
        self.start = self.state({(0, 0)})

    def state(self, reached: set[tuple[int, int]]) -> dict:
        """The remembered state for these positions and those a missing letter leads to."""
        least, todo = {}, list(reached)
        while todo:
            node, used = todo.pop()
            if least.get(node, used + 1) > used:
                least[node] = used
                todo += [(child, used + 1) for child in self.children[node].values() if used < self.most[child]]
        key = frozenset(least.items())
        if key not in self.states:
            ends = [(used, self.stem[node]) for node, used in key if used <= self.allowed[node]]
            self.states[key] = {"": key, "edits": min((used for used, _ in ends), default=-1),
                                "stem": min((used for used, stem in ends if stem), default=-1)}
        return self.states[key]

    def edits(self, word: str) -> int:
        """Edits between a word and the closest term within its limit, or -1."""
        if len(self.states) > STATES:
            self.states.clear()
            self.start = self.state({(0, 0)})
        state, found = self.start, []
        for letter in word:
            if letter not in state:
                reached = set()
                for node, used in state[""]:
                    for other, child in self.children[node].items():
                        changed = used + (other != letter)
                        if changed <= self.most[child]:
                            reached.add((child, changed))
                    if used < self.most[node]:
                        reached.add((node, used + 1))
                state[letter] = self.state(reached) if reached else None
            state = state[letter]
            if state is None:
                break
            if state["stem"] >= 0:
                found.append(state["stem"])
                if not state["stem"]:
                    return 0
        if state is not None and state["edits"] >= 0:
            found.append(state["edits"])
        least = min(found, default=-1)
        return -1 if least > 0 and word in self.ordinary else least


def term_features(text: str | None, automaton: LexiconAutomaton, known: dict[str, int]) -> list[float]:
    """Terms found as they are, misspelled, quoted and addressed to someone, each as a damped count."""
    text = (text or "").lower()
    different = set(LETTERS.findall(text))
    for word in different:
        if word not in known:
            known[word] = automaton.edits(word)
    if not any(known[word] >= 0 for word in different):
        return [0.0] * 4
    words = TOKEN.findall(text)
    found = [i for i, word in enumerate(words) if known.get(word, -1) >= 0]
    exact = near = quoted = addressed = 0
    for i in found:
        before, after = words[max(0, i - WINDOW) : i], words[i + 1 : i + 1 + WINDOW]
        if QUOTES.intersection(before) and QUOTES.intersection(after) or REPORTING.intersection(before):
            quoted += 1
        elif known[words[i]]:
            near += 1
        else:
            exact += 1
        addressed += bool(ADDRESSING.intersection(before) or ADDRESSING.intersection(after))
    return [float(np.log1p(x)) for x in (exact, near, quoted, addressed)]


def learn_terms(rated: DataFrame) -> tuple[dict[str, bool], frozenset[str]]:
    """Words and stems that toxic documents hold far more often than chance allows; true for stems.

    With them come the ordinary words that are spelled almost like a term.

    Not documents are counted but the different words that follow a term in
    them, so copies of one text prove nothing. A term must pass the binomial
    bound over all words seen and be rare in other documents. Of stems that
    begin alike, the longest with the same count stays.
    """
    low, high = STEM
    totals = rated.agg(F.sum("toxic"), F.count("*")).first()
    if not totals[0] or totals[0] == totals[1]:
        return {}, frozenset()
    split = rated.select("toxic", F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)")).alias("words"))
    following = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1)))
    pairs = F.arrays_zip(F.col("words").alias("word"), following.alias("next"))
    contexts = (
        split.select("toxic", F.inline(pairs)).where(f"length(word) >= {low}").groupBy("word", "next")
        .agg(F.max("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    words = stored(contexts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxicity")
    need = (np.log(max(2, words.count())) + 3) / -np.log(totals[0] / totals[1])
    # The rated texts are a bounded sample, and so are the words that pass.
    found = (
        words.select("*", F.explode(F.expr(
            f"transform(sequence({low}, least({high}, length(word))), n -> left(word, n))")).alias("stem"))
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("words"),
             F.min("word").alias("word"))
        .where((F.col("toxic") >= need) & (F.col("clean") * 20 <= F.col("toxic")))
        .collect()
    )
    counts, forms = {r["stem"]: r["toxic"] for r in found}, {r["stem"]: (r["words"], r["word"]) for r in found}
    terms: dict[str, bool] = {}
    longer = {(stem[:-1], count) for stem, count in counts.items()}
    for stem in sorted(counts, key=lambda stem: (len(stem), stem)):
        if (stem, counts[stem]) not in longer and not any(stem[:n] in terms for n in range(low, len(stem))):
            words_seen, word = forms[stem]
            terms[stem if words_seen > 1 else word] = words_seen > 1

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = LexiconAutomaton(terms)
        for batch in batches:
            yield batch[[automaton.edits(word) > 0 for word in batch["word"]]]

    own = words.where((F.col("clean") >= ORDINARY) & (F.col("clean") > F.col("toxic"))).select("word")
    return terms, frozenset(r["word"] for r in own.mapInPandas(similar, "word string").collect())


def fit_weights(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty; the intercept comes last."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([0.5] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (toxic - p) - penalty @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: doc_id, score between 0 and 1.

    ``labels`` (doc_id, toxic 0 or 1) are learned from, at most
    ``training_rows`` of them, the same ones every time; only texts are read
    for a score. A null text counts as empty and gets the score of a text
    without terms. Without labels of both kinds every score is 0.
    """
    job = "toxicity"
    sample = (
        labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training_rows)
    )
    # The sample is bounded, so it may be sent to every task.
    rated = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), job)
    terms, ordinary = learn_terms(rated)
    if not terms:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, known = LexiconAutomaton(terms, ordinary), {}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                if len(known) > 1_000_000:
                    known.clear()
                rows.append(term_features(text, automaton, known))
            yield batch.drop(columns="text").assign(features=rows)

    # At most ``training_rows`` rows of a few counts each.
    lessons = rated.select("toxic", "text").mapInPandas(features, "toxic int, features array<double>").toPandas()
    weights = fit_weights(np.array(lessons["features"].tolist()), lessons["toxic"].to_numpy())
    counted = docs.select("doc_id", "text").mapInPandas(features, "doc_id long, features array<double>")
    total = sum((F.get("features", F.lit(i)) * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    return counted.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels.

    ``held_out`` marks the documents whose labels, if any, were not learned from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out)
    return toxicity_scores(read_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
