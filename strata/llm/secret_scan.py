"""Finds secrets in texts and keeps false alarms out with a random forest.

Candidates are runs of at least ``MIN_LENGTH`` key characters with a digit in them, and
any value of ``MIN_ASSIGNED`` characters that is assigned to a name such as password.  The
forest judges each by its length, changes between letters and digits, distinct
characters, the share that dictionary words cover, whether it is part of a path or
address, and the words next to it.  It is trained from distinct labelled findings; at most
``MAX_TRAINING_ROWS`` of each label, those of least hash, weighted to stand for all.
:func:`certain_labels` labels the findings that their form decides, for corpora that
nobody has labelled; there, known forms of keys are secrets whatever the forest says.

Everything runs as DataFrame operations and Spark's own forest.  Null and empty texts
have no candidates.  A text may hold the same candidate several times; each is judged.
With findings of one label only there is nothing to learn and that label holds for all.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.config import ensure_checkpoint_dir, scratch_path
from strata.llm import text as T

MIN_LENGTH = 16
MIN_ASSIGNED = 4
MAX_TRAINING_ROWS = 50_000
TREES, DEPTH = 20, 6
MIN_SCORE = 0.5
MASK = "[SECRET]"

_NAMES = "(?:token|secret|passw(?:or)?d|api[_ -]?key|access[_ -]?key|private[_ -]?key|auth|bearer|credential)"
_KEY = "[A-Za-z0-9_+/-]"
_VALUE = r"[^\s\"'<>(){}\[\],;&]"
# The first two conditions are quick to refuse most places.
_ASSIGNED = (
    r"(?<=[=:\s\"'])(?<=[=:]\s{0,2}[\"']?)(?<=(?i:" + _NAMES + r")s?[\"']?\s{0,2}[=:]{1,2}\s{0,2}[\"']?)(?![=:]|//|\w+://)"
    rf"(?:(?<=[\"'])[^\s\"']{{{MIN_ASSIGNED},}}+(?=[\"'])|{_VALUE}{{{MIN_ASSIGNED},}}(?<![.:!?]))"
)
# An equals sign belongs to a key only as padding at its end.
_LONG = f"(?<!{_KEY})(?=[A-Za-z_+/-]*+[0-9]){_KEY}{{{MIN_LENGTH},}}+(?:={{1,2}}(?![\"'=]?{_KEY}))?"
CANDIDATE = f"(?:{_ASSIGNED}|{_LONG})"
_CONTEXT = 40
_SECRET_WORDS = f"(?i){_NAMES}s?(_id)?\\W{{0,6}}$"
_OTHER_WORDS = r"(?i)(order|invoice|isbn|phone|card|account|commit|revision|sha\d*|md5|checksum|digest|uuid|guid|id|serial|version)\W{0,6}$"
_DICTIONARY = (
    "(example|sample|test|dummy|placeholder|your|here|name|user|file|image|page|index|article|html|http|www|com|"
    "the|and|for|with|from|this|that|data|table|value|number|default|changeme|insert|none|null|true|false|xxxx+|0000+|1234+)"
)
_KNOWN_FORMS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{30,}|xox[abp]-[0-9A-Za-z-]{10,}|sk_live_[0-9A-Za-z]{16,}|eyJ[A-Za-z0-9_=-]{20,})$"


def findings(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, hash, place, found, before, after) for every candidate of every text."""
    id_, hash_ = T.document_key(documents, doc, text)
    some = documents.select(id_.alias("doc"), hash_.alias("hash"), F.col(text).alias("text")).where(F.col("text").rlike(CANDIDATE))
    # The texts between the candidates, and the candidates next to them, are their surroundings.
    cut = some.select(
        "doc", "hash", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
        F.transform(F.split("text", CANDIDATE), lambda t: F.struct(F.right(t, F.lit(_CONTEXT)).alias("before"), F.left(t, F.lit(_CONTEXT)).alias("after"))).alias("around"),
    )
    near = lambda step: F.coalesce(F.get("all", F.col("place") + step), F.lit(""))
    return cut.select("doc", "hash", "around", F.col("found").alias("all"), F.posexplode("found").alias("place", "found")).select(
        "doc", "hash", "place", "found",
        F.right(F.concat(near(-1), F.element_at("around", F.col("place") + 1)["before"]), F.lit(_CONTEXT)).alias("before"),
        F.left(F.concat(F.element_at("around", F.col("place") + 2)["after"], near(1)), F.lit(_CONTEXT)).alias("after"),
    )


def _share(column: Column, pattern: str) -> Column:
    """The share of characters in matches of ``pattern``."""
    return 1 - F.length(F.regexp_replace(column, F.lit(pattern), F.lit(""))) / F.length(column)


def _stands_alone() -> Column:
    """Whether a value is quoted, follows its sign at once or ends its line, unlike a word of a sentence."""
    return F.col("before").rlike("[=:\"']$") | F.col("after").rlike(r"^[ \t]*([\r\n]|$)")


def finding_features() -> Column:
    found, before, after = F.col("found"), F.col("before"), F.col("after")
    number = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return F.array(
        F.length(found).cast("double"),
        F.regexp_count(found, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")) / F.length(found),
        F.regexp_count(found, F.lit("[a-z](?=[A-Z])|[A-Z](?=[a-z])")) / F.length(found),
        F.size(F.array_distinct(F.split(found, ""))) / F.length(found),
        _share(found, "[0-9]"), _share(found, "[A-Z]"), _share(F.lower(found), _DICTIONARY),
        number(before.rlike(r"[/\\.@?&#]$") | after.rlike(r"^([/\\@]|\.[A-Za-z])") | found.rlike("/.*/")),
        number(before.rlike(_SECRET_WORDS)), number(before.rlike(_OTHER_WORDS)), number(before.rlike(r"[=:]\s*[\"']?$")), number(after.rlike("^[\"']")),
        number(_stands_alone()), number(found.rlike(_KNOWN_FORMS)),
    )


def certain_labels(found: DataFrame) -> DataFrame:
    """The findings that their form decides, with ``label`` 1 for a secret and 0 for a false alarm.

    Secrets: known forms of keys, and values assigned to a name that says so.
    False alarms: numbers, identifiers, parts of addresses, placeholders, and plain words
    of a sentence.
    """
    long = (F.length("found") >= MIN_LENGTH) & F.col("found").rlike("[0-9]")
    secret = F.col("found").rlike(_KNOWN_FORMS) | (
        F.col("before").rlike(_SECRET_WORDS) & F.col("before").rlike(r"[=:]\s*[\"']?$") & F.col("found").rlike("[A-Za-z]") & (_share(F.lower("found"), _DICTIONARY) < 0.3)
        & (long | _stands_alone())
    )
    harmless = (
        ~F.col("found").rlike("[A-Za-z]") | F.col("found").rlike("^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")
        | F.col("before").rlike(r"(://\S*|[/\\])$") | (_share(F.lower("found"), _DICTIONARY) > 0.5)
        | (F.col("found").rlike("^[A-Za-z][a-z]*$") & ~_stands_alone())
    )
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def train(labelled: DataFrame) -> RandomForestClassificationModel | float:
    """A forest from labelled findings, or their one label."""
    spark = labelled.sparkSession
    distinct = labelled.select(F.col("label").cast("double").alias("label"), "found", "before", "after").distinct()
    rows = distinct.select("label", array_to_vector(finding_features()).alias("features"), F.xxhash64("found", "before", "after").alias("draw")).checkpoint()
    counts = {r["label"]: r["count"] for r in rows.where("label is not null").groupBy("label").count().collect()}  # two at most
    if len(counts) < 2:
        return next(iter(counts), 0.0)
    # Drawn for each label, so that a rare one is never left out.
    drawn = [
        rows.where(F.col("label") == label).orderBy("draw").limit(MAX_TRAINING_ROWS).withColumn("weight", F.lit(max(1.0, n / MAX_TRAINING_ROWS)))
        for label, n in sorted(counts.items())
    ]
    rows = drawn[0].unionAll(drawn[1]).drop("draw").checkpoint()
    path = scratch_path(spark, "secret-forest")
    RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5, weightCol="weight").fit(rows).write().save(path)
    return RandomForestClassificationModel.load(path)  # without the training summary, which holds the session


def find_secrets(documents: DataFrame, labelled: DataFrame | None = None, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, hash, place, found, score) for the candidates that the forest takes for secrets.

    ``labelled`` has the columns of :func:`findings` and ``label``; without it the
    findings of certain form among the documents themselves are the examples.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    found = findings(documents, doc, text).checkpoint()
    model = train(certain_labels(found) if labelled is None else labelled)
    if isinstance(model, float):
        return found.select("doc", "hash", "place", "found", F.lit(model).alias("score")).where(F.col("score") >= MIN_SCORE)
    judged = model.transform(found.withColumn("features", array_to_vector(finding_features())))
    score = vector_to_array("probability")[1]
    if labelled is None:
        score = F.when(F.col("found").rlike(_KNOWN_FORMS), 1.0).otherwise(score)
    return judged.select("doc", "hash", "place", "found", score.alias("score")).where(F.col("score") >= MIN_SCORE)


def mask_secrets(documents: DataFrame, labelled: DataFrame | None = None, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents, with each secret in their texts replaced by MASK."""
    own = T.unused_name(documents, "_secrets")
    secrets = find_secrets(documents, labelled, doc, text).groupBy("doc", "hash").agg(F.collect_set("found").alias(own))
    # Longer secrets first, since one may begin another.
    longest_first = F.transform(F.sort_array(F.transform(own, lambda s: F.struct(F.length(s), s.alias("s"))), asc=False), lambda s: s["s"])
    id_, hash_ = T.document_key(documents, doc, text)
    joined = documents.join(secrets, (id_ == secrets["doc"]) & (hash_ == secrets["hash"]), "left").select(*[documents[c] for c in documents.columns], own)
    # A short secret may be part of other words, which stay.
    word = lambda s: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    masked = F.aggregate(
        longest_first, F.col(text),
        lambda t, s: F.when(F.length(s) >= MIN_LENGTH, F.replace(t, s, F.lit(MASK))).otherwise(F.regexp_replace(t, word(s), F.lit(MASK))),
    )
    return joined.withColumn(text, F.when(F.col(own).isNull(), F.col(text)).otherwise(masked)).drop(own)
