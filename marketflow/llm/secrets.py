"""Secrets in texts: candidates by shape, false positives removed by a random forest.

DataFrame functions and Spark's own forest only. The forest sees a
candidate's length, character transitions, dictionary coverage, path and
neighbouring words.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import WORD_PATTERN, read_table, stored

# A run of 16 or more key characters with a digit or an inner capital.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9]|[A-Za-z]*[a-z][A-Z])[A-Za-z0-9+/_-]{16,}={0,2}"
KEY_WORDS = r"(?i)token|secret|passw|pwd|api.?key|access.?key|credential|auth|private|bearer"
DIGEST_WORDS = r"(?i)sha\d|md5|digest|checksum|commit|integrity|etag|uuid|guid|revision"
# Access keys of cloud, code and chat services, and signed web tokens.
ISSUED_KEY = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_\w{36}|^xox[abprs]-|^sk[-_]|^AIza[\w-]{35}$|^eyJ[\w-]{10,}"
# The words of a name, also of one written together with inner capitals.
NAME_PART = r"[A-Z][a-z]{2,}|[a-z]{3,}|[A-Z]{3,}(?![a-z])"
PLACEHOLDER = r"(?i)example|placeholder|changeme|your|dummy|xxxx|0000000|1234567"
UUID = r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$"
TEST_PATH = r"(?i)test|example|sample|fixture|mock|doc"
LOCK_PATH = r"(?i)lock|sum$|checksum|manifest"
# Different texts that must hold a word for it to count as a dictionary word.
DICTIONARY_DOCS = 3
# Labelled findings that the forest learns from, at most.
TRAINING_ROWS = 50_000
FEATURES = [
    "length", "lower_digit", "digit_lower", "upper_digit", "digit_upper", "lower_upper", "upper_lower", "digits",
    "variety", "coverage", "test_path", "lock_path", "key_near", "digest_near", "assigned", "quoted", "issued",
]


def candidates(docs: DataFrame, path: str) -> DataFrame:
    """One row per candidate: text_key, doc_id, path, word_number, value, before (3 words and what leads the value), after."""
    key = F.md5(F.concat_ws("\n", F.col("doc_id").cast("string"), "text"))
    wordy = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.col(path).cast("string").alias("path"), key.alias("text_key"),
        F.regexp_extract_all("text", F.lit(f"({WORD_PATTERN})")).alias("words"))
    found = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("i"), w.alias("w"))),
                     lambda x: x["w"].rlike(CANDIDATE))
    words = wordy.select("*", F.explode(found).alias("x"))
    near = F.slice("words", F.greatest(F.col("x.i") - 2, F.lit(1)), F.least(F.col("x.i"), F.lit(3)))
    values = words.select(
        "text_key", "doc_id", "path", (F.col("x.i") + 1).alias("word_number"), F.col("x.w").alias("word"),
        F.array_join(near, " ").alias("near"), F.get("words", F.col("x.i") + 1).alias("after"),
        F.explode(F.array_distinct(F.regexp_extract_all(F.col("x.w"), F.lit(f"({CANDIDATE})")))).alias("value"))
    lead = F.expr("split_part(word, value, 1)")
    return values.select("text_key", "doc_id", "path", "word_number", "value", "after",
                         F.concat_ws(" ", "near", lead).alias("before"))


def dictionary(docs: DataFrame) -> DataFrame:
    """Words of three or more letters that several different texts hold outside candidates.

    The letters of a key do not become words by being copied.
    """
    letters = F.array_distinct(F.split(F.lower(F.regexp_replace("text", CANDIDATE, " ")), "[^a-z]+"))
    return (
        docs.select(F.xxhash64("text").alias("copy"), F.explode(letters).alias("piece")).where("length(piece) >= 3")
        .groupBy("piece").agg(F.count_distinct("copy").alias("docs")).where(F.col("docs") >= DICTIONARY_DOCS).select("piece")
    )


def with_features(found: DataFrame, known: DataFrame) -> DataFrame:
    """``found`` (stored, with a column ``id``) and the forest's features."""
    pieces = found.select("id", F.explode(F.regexp_extract_all("value", F.lit(f"({NAME_PART})"))).alias("piece")).withColumn(
        "piece", F.lower("piece"))
    covered = pieces.join(known, "piece").groupBy("id").agg(F.sum(F.length("piece")).alias("covered"))
    length = F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / length

    def flag(column: str, pattern: str) -> Column:
        return F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")

    return found.join(covered, "id", "left").select(
        "*", length.cast("double").alias("length"),
        share("[a-z](?=[0-9])").alias("lower_digit"), share("[0-9](?=[a-z])").alias("digit_lower"),
        share("[A-Z](?=[0-9])").alias("upper_digit"), share("[0-9](?=[A-Z])").alias("digit_upper"),
        share("[a-z](?=[A-Z])").alias("lower_upper"), share("[A-Z](?=[a-z])").alias("upper_lower"),
        share("[0-9]").alias("digits"), (F.size(F.array_distinct(F.split("value", ""))) / length).alias("variety"),
        (F.coalesce("covered", F.lit(0)) / length).alias("coverage"),
        flag("path", TEST_PATH).alias("test_path"), flag("path", LOCK_PATH).alias("lock_path"),
        flag("before", KEY_WORDS).alias("key_near"), flag("before", DIGEST_WORDS).alias("digest_near"),
        flag("before", r"[=:]\W*$").alias("assigned"), flag("before", r"[\"'`]\s*$").alias("quoted"),
        flag("value", ISSUED_KEY).alias("issued"))


def clear_cases() -> Column:
    """1 for issued keys and values assigned to a key name, 0 for digests, ids, numbers, names and placeholders, null when unclear."""
    no = (
        F.col("value").rlike(r"^[0-9_/+-]+$") | F.col("value").rlike(UUID) | F.col("value").rlike(PLACEHOLDER)
        | (F.col("digest_near") == 1)
    )
    worded = F.col("coverage") >= 0.6
    # Code assigns names too, but neither in quotes nor with digits.
    name = worded & (F.col("quoted") == 0) & (F.col("digits") == 0)
    yes = (F.col("key_near") == 1) & (F.col("assigned") == 1) & (F.col("variety") * F.col("length") >= 8)
    issued = (F.col("issued") == 1) & ~F.col("value").rlike(PLACEHOLDER)
    return F.when(issued, 1.0).when(no | name, 0.0).when(yes, 1.0).when(worded, 0.0)


def judged_findings(docs: DataFrame, path: str = "source", labelled: DataFrame | None = None) -> DataFrame:
    """One row per candidate: text_key, doc_id, word_number, value, probability, secret.

    ``labelled`` holds reviewed findings: value, before, path and label (1 for
    a secret). Without it the forest learns from the candidates whose case is
    clear by form and context and judges the rest; at most ``TRAINING_ROWS``
    of them, the same ones every time. If all cases are of one kind, the clear
    ones decide alone.

    Null and empty texts and texts without candidates give no rows. Repeated
    rows give repeated findings. ``path`` may be null.
    """
    job = "secrets"
    known = stored(dictionary(docs), job)
    found = stored(stored(candidates(docs, path), job).withColumn("id", F.monotonically_increasing_id()), job)
    scored = stored(with_features(found, known).withColumn("label", clear_cases()), job)
    lessons = scored.where("label is not null")
    if labelled is not None:
        given = stored(labelled.withColumn("id", F.monotonically_increasing_id()), job)
        lessons = with_features(given, known)
    lessons = lessons.select("label", *FEATURES).orderBy(F.xxhash64(*FEATURES), "label").limit(TRAINING_ROWS)
    lessons = stored(lessons, job)
    columns = ["text_key", "doc_id", "word_number", "value", "probability", "secret"]
    if lessons.select("label").distinct().count() < 2:
        return scored.withColumn("probability", F.coalesce("label", F.lit(0.0))).withColumn(
            "secret", F.col("probability") >= 0.5).select(columns)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=20, probabilityCol="chances")
    judged = forest.fit(vectors.transform(lessons)).transform(vectors.transform(scored))
    return judged.withColumn("probability", vector_to_array("chances")[1]).withColumn(
        "secret", F.col("probability") >= 0.5).select(columns)


def redact(docs: DataFrame, path: str = "source", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, and ``n_chars``, if there, counted anew.

    No row is dropped. Texts without secrets stay as they are.
    """
    secrets = judged_findings(docs, path).where("secret").groupBy("text_key").agg(F.collect_set("value").alias("_values"))
    key = F.md5(F.concat_ws("\n", F.col("doc_id").cast("string"), "text"))
    joined = docs.withColumn("_key", key).join(
        stored(secrets, "secrets").withColumnRenamed("text_key", "_key"), "_key", "left")
    # Longest first, so that a value inside another leaves nothing behind.
    ordered = F.reverse(F.array_sort(F.transform("_values", lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))))
    clean = F.aggregate(ordered, F.col("text"), lambda text, x: F.replace(text, x["v"], F.lit(mark)))
    out = joined.withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_values").isNull(), F.col("n_chars")).otherwise(
            F.char_length("text").cast(docs.schema["n_chars"].dataType)))
    return out.select(docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate in the documents with the forest's verdict; values only as digest and first characters."""
    found = judged_findings(read_table(spark, folder, "documents"))
    return found.select("doc_id", "word_number", F.concat(F.left("value", F.lit(4)), F.lit("...")).alias("preview"),
                        F.sha2("value", 256).alias("value_sha256"), "probability", "secret")
