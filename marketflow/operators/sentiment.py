"""Lexicon sentiment of article texts.

Texts are split into tokens inside each row (no shuffle), tokens are matched
against the lexicon with a hash join, and only matched tokens (plus one
sentinel per article, so every article keeps its row) move on to the
per-article aggregate. Spark plans the join from the measured sizes.

Two scorers share that layout:

* :func:`lexicon_sum_score`: the plain sum of valence weights of the tokens,
  squashed to [-1, 1].
* :func:`rule_score`: the rule-based scorer of Hutto and Gilbert (2014):
  boosters and negators within three tokens, a contrastive "but", phrases,
  words in capitals and emphatic punctuation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Whitespace in the Unicode sense (includes the no-break space).
TOKEN_SPLIT = r"(?U)\s+"


@dataclass(frozen=True)
class RuleWeights:
    """Constants of the rule-based scorer (the published defaults)."""

    caps_boost: float = 0.733  # added to a valence word written in capitals
    damping: tuple[float, float, float] = (1.0, 0.95, 0.9)  # booster effect at distance 1, 2, 3
    before_contrast: float = 0.5  # weight of words before the contrastive word
    exclamation: float = 0.292  # per '!', at most four count
    max_exclamations: int = 4
    question: float = 0.18  # per '?', when there are two or three
    many_questions: float = 0.96  # four or more '?'
    least: float = -0.74  # factor after "least", but not after "at least" or "very least"
    never_so: float = 1.25  # factor after "never so" and "never this", which praise
    alpha: float = 15.0  # normalisation: s / sqrt(s^2 + alpha)


def _lookup_key(token: Column, keys: Sequence[str]) -> Column:
    """The token, or for an article's NULL element a value of its own that no
    lexicon holds, so these rows spread over all tasks of the join."""
    return F.coalesce(token, F.concat(F.lit("\x00"), F.xxhash64(*keys).cast("string")))


def normalise(s: Column, alpha: float = 15.0) -> Column:
    """``s / sqrt(s^2 + alpha)``, clipped to [-1, 1]; 0 for a zero sum."""
    x = s / F.sqrt(s * s + F.lit(alpha))
    return F.greatest(F.least(x, F.lit(1.0)), F.lit(-1.0))


def _with_sentinel(tokens: Column) -> Column:
    """The token array plus one NULL element, so every article keeps a row
    after unmatched tokens are dropped."""
    return F.concat(tokens, F.array(F.lit(None).cast("string")))


def lexicon_sum_score(
    articles: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("symbol", "url"),
    text: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Sum of valence weights of lower-cased pieces, squashed to [-1, 1].

    Pieces are the whitespace-separated parts of the lower-cased text with
    trailing ``. , ! ?`` removed; every occurrence counts. No match scores 0.
    ``carry`` columns of the article pass through to the result.
    """
    pieces = articles.select(
        *keys, *carry, F.explode(_with_sentinel(F.split(F.lower(F.col(text)), TOKEN_SPLIT))).alias("piece")
    ).withColumn("token", _lookup_key(F.regexp_replace("piece", r"[.,!?]+$", ""), keys))
    valence = lexicon.where(F.col("kind") == "valence").select("token", "weight")
    kept = pieces.join(valence, "token", "left").where(F.col("weight").isNotNull() | F.col("piece").isNull())
    sums = kept.groupBy(*keys).agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("s"), *[F.any_value(c).alias(c) for c in carry]
    )
    return sums.select(*keys, *carry, normalise(F.col("s")).alias("score"))


def _is_caps(token: Column) -> Column:
    return (F.upper(token) == token) & (F.lower(token) != token)


def _cleaned(token: Column) -> Column:
    """The lower-cased token without punctuation around it; whole if nothing else is in it."""
    stripped = F.regexp_replace(token, r"^\p{Punct}+|\p{Punct}+$", "")
    return F.lower(F.when(F.length(stripped) > 0, stripped).otherwise(token))


def join_phrases(tokens: Column, lengths: Sequence[int], phrases: DataFrame, articles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``articles`` with ``tokens``, in which each phrase of the lexicon is one token.

    Runs of as many tokens as some phrase has are joined with ``phrases``
    (token). Where phrases overlap, the first counts, and of those that begin
    alike the longest.
    """
    split = articles.withColumn("tokens", tokens)
    if not lengths:
        return split
    clean = F.transform("tokens", _cleaned)

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("tokens") - n + 1)
        return F.when(F.size("tokens") >= n, F.transform(starts, lambda at: F.struct(
            at.alias("at"), F.lit(n).alias("n"), F.array_join(F.slice("clean", at, n), " ").alias("token"))))

    found = split.select(*keys, "tokens", clean.alias("clean")).select(
        *keys, F.inline(F.flatten(F.array_compact(F.array(*map(runs, lengths)))))).join(phrases, "token").groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("at", (-F.col("n")).alias("n")))).alias("found"))
    last = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<at:int,n:int>>").alias("kept"))
    chosen = F.aggregate("found", last, lambda acc, p: F.when(p["at"] > acc["end"], F.struct(
        (p["at"] - p["n"] - 1).alias("end"),
        F.concat(acc["kept"], F.array(F.struct(p["at"].alias("at"), (-p["n"]).alias("n")))).alias("kept"))).otherwise(acc))["kept"]
    placed = split.join(found.select(*keys, chosen.alias("phrases")), list(keys), "left")

    def joined(token: Column, i: Column) -> Column:
        begun = F.filter("phrases", lambda p: (p["at"] <= i + 1) & (i + 1 < p["at"] + p["n"]))
        phrase = F.get(begun, F.lit(0))
        return F.when(phrase.isNull(), token).when(phrase["at"] == i + 1, F.array_join(F.slice("tokens", i + 1, phrase["n"]), " "))

    merged = F.filter(F.transform("tokens", joined), lambda token: token.isNotNull())
    return placed.withColumn("tokens", F.when(F.col("phrases").isNull(), F.col("tokens")).otherwise(merged)).drop("phrases")


def rule_score(
    articles: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("symbol", "url"),
    text: str = "text",
    weights: RuleWeights = RuleWeights(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rule-based sentiment in [-1, 1] for every article.

    A token is looked up lower-cased with surrounding punctuation removed
    (kept whole when only punctuation remains, so emoticons match). An entry
    of several words, such as an idiom, is found first and counts as one token. For each
    valence word ``v``: add ``caps_boost`` in its direction when it is in
    capitals in a mixed-case text; add each booster among the three previous
    tokens (damped by distance, in the word's direction); multiply by each
    negator's factor among the three previous tokens. "least" right before a
    word negates it unless "at" or "very" stands before; "never so" and "never
    this" strengthen it. Scale words before the
    first contrastive token by ``before_contrast`` and after it by that
    token's weight. The sum gets an emphasis for '!' and '?' in its
    direction and is normalised. ``carry`` columns pass through.
    """
    tokens = F.filter(F.split(F.col(text), TOKEN_SPLIT), lambda t: F.length(t) > 0)
    phrases = lexicon.where(F.col("token").contains(" ")).select("token").distinct()
    lengths = sorted(row["n"] for row in phrases.select(F.size(F.split("token", " ")).alias("n")).distinct().collect())
    per_article = join_phrases(tokens, lengths, phrases, articles, keys).select(
        *keys,
        *carry,
        "tokens",
        (F.length(text) - F.length(F.replace(F.col(text), F.lit("!"), F.lit("")))).alias("n_excl"),
        (F.length(text) - F.length(F.replace(F.col(text), F.lit("?"), F.lit("")))).alias("n_quest"),
    ).withColumn("n_caps", F.size(F.filter("tokens", _is_caps)))
    per_article = per_article.withColumn(
        "mixed_case", (F.col("n_caps") > 0) & (F.col("n_caps") < F.size("tokens"))
    )

    article_cols = [*keys, *carry, "n_excl", "n_quest"]
    # Each token with its clean form and the two before it; the lists are one longer, so a last row without a token remains.
    earlier = [F.slice(F.concat(F.array_repeat(F.lit(""), k), F.col("clean")), F.lit(1), F.size("clean") + 1) for k in (1, 2)]
    placed = F.arrays_zip(F.col("tokens").alias("raw"), "clean", earlier[0].alias("before"), earlier[1].alias("second"))
    exploded = per_article.withColumn("clean", F.transform("tokens", _cleaned)).select(
        *article_cols, "mixed_case", F.posexplode(placed).alias("pos", "t")
    ).select(*article_cols, "mixed_case", "pos", "t.*").select(
        *article_cols,
        "pos",
        "raw",
        (_is_caps(F.col("raw")) & F.col("mixed_case")).alias("caps"),
        _lookup_key(F.col("clean"), keys).alias("token"),
        ((F.col("before") == "least") & ~F.col("second").isin("at", "very")).alias("least"),
        F.when(F.col("before").isin("so", "this"), 1).when(F.col("second").isin("so", "this"), 2).alias("so"),
    )
    entries = lexicon.select("token", "kind", "weight")
    matched = exploded.join(entries, "token", "left").where(F.col("kind").isNotNull() | F.col("raw").isNull())

    w = Window.partitionBy(*keys).orderBy("pos")
    whole = Window.partitionBy(*keys)
    ctx = matched.withColumn("contrast_pos", F.min(F.when(F.col("kind") == "contrast", F.col("pos"))).over(whole))
    ctx = ctx.withColumn(
        "contrast_weight", F.min(F.when(F.col("kind") == "contrast", F.col("weight"))).over(whole)
    )
    for k in (1, 2, 3):
        ctx = (
            ctx.withColumn(f"k{k}", F.lag("kind", k).over(w))
            .withColumn(f"w{k}", F.lag("weight", k).over(w))
            .withColumn(f"p{k}", F.lag("pos", k).over(w))
            .withColumn(f"c{k}", F.lag("caps", k).over(w))
            .withColumn(f"t{k}", F.lag("token", k).over(w))
        )
    v = F.col("weight")
    sign = F.signum(v)
    v = v + F.when(F.col("caps"), sign * F.lit(weights.caps_boost)).otherwise(F.lit(0.0))
    # The last three lexicon words include all that stand among the last three tokens.
    for k in (1, 2, 3):
        damp = F.get(F.array(*map(F.lit, weights.damping)), F.col("pos") - F.col(f"p{k}") - 1)
        booster = damp.isNotNull() & (F.col(f"k{k}") == "booster")
        scalar = (F.col(f"w{k}") + F.when(F.col(f"c{k}"), F.lit(weights.caps_boost)).otherwise(F.lit(0.0))) * sign * damp
        v = v + F.when(booster, scalar).otherwise(F.lit(0.0))
    for k in (1, 2, 3):
        near = (F.col(f"p{k}") >= F.col("pos") - 3) & (F.col(f"k{k}") == "negator") & (F.col(f"t{k}") != "least")
        praise = (F.col(f"t{k}") == "never") & (F.col("pos") - F.col(f"p{k}") > F.col("so"))
        v = v * F.when(near & praise, F.lit(weights.never_so)).when(near, F.col(f"w{k}")).otherwise(F.lit(1.0))
    v = v * F.when(F.col("least"), F.lit(weights.least)).otherwise(F.lit(1.0))
    cpos = F.col("contrast_pos")
    v = v * (
        F.when(cpos.isNull(), F.lit(1.0))
        .when(F.col("pos") < cpos, F.lit(weights.before_contrast))
        .when(F.col("pos") > cpos, F.col("contrast_weight"))
        .otherwise(F.lit(1.0))
    )
    valence_v = F.when(F.col("kind") == "valence", v)
    sums = ctx.groupBy(*keys).agg(
        F.coalesce(F.sum(valence_v), F.lit(0.0)).alias("s"),
        *[F.any_value(c).alias(c) for c in (*carry, "n_excl", "n_quest")],
    )

    s = F.col("s")
    excl = F.least(F.col("n_excl"), F.lit(weights.max_exclamations)) * F.lit(weights.exclamation)
    quest = (
        F.when(F.col("n_quest") <= 1, F.lit(0.0))
        .when(F.col("n_quest") <= 3, F.col("n_quest") * F.lit(weights.question))
        .otherwise(F.lit(weights.many_questions))
    )
    emphasised = s + F.signum(s) * (excl + quest)
    return sums.select(*keys, *carry, normalise(emphasised, weights.alpha).alias("score"))


def daily_mean(scored: DataFrame, keys: Sequence[str] = ("symbol",), day: str = "pub_date") -> DataFrame:
    """Article count and mean score per key and day; zero scores count."""
    return scored.groupBy(*keys, F.col(day).alias("date")).agg(
        F.count(F.lit(1)).alias("articles"), F.avg("score").alias("sentiment")
    )
