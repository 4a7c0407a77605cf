"""Secrets in documents: candidates by shape, false positives removed by a random forest.

A candidate is a long word with a digit, or any word that is assigned to a name or stands beside a
credential's name. The forest judges it by its length, how often the kind of
character changes along it, how much of it dictionary words cover, whether it is part of a path or
address, and the words beside it. It is trained on labelled findings. Values in the format of a
well-known kind of key need no verdict.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from tradelake.llm.frames import words_of

SHORTEST = 16
EDGES = r"""^[^A-Za-z0-9]+|[^A-Za-z0-9=]+$"""
CREDENTIAL = r"(?i)token|secret|passw|pwd|api.?key|access.?key|auth|bearer|credential|private"
HARMLESS = r"(?i)example|sample|dummy|placeholder|test|hash|sha\d|md5|commit|checksum|digest|uuid|version"
ASSIGNED = r"""[=:]["']?$"""
ASSIGNS = r"""^\W*[A-Za-z][\w.-]*["']?[=:]+["']?[^\s/=:"']"""  # A name and its value in one word.

# Formats of keys that say themselves what they are: of code hosts, cloud and payment services, chats, signed
# tokens, and the base64 text of private keys.
KEY_FORMATS = (r"^(gh[pousr]_\w{30,}|github_pat_\w{30,}|glpat-[\w-]{20,}|A[KS]IA[A-Z0-9]{16}|AIza[\w-]{35}"
               r"|[rs]k_(live|test)_\w{16,}|xox[abeoprs]-[\w-]{10,}|eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]+"
               r"|MII[A-Za-z0-9+/=]{40,})$")
# Short words in small letters stand where a value is described, not given: ``password: required``.
PLAIN_WORD = r"^[a-z]{1,12}$"

FEATURES = ["length", "changes", "digits", "coverage", "plain", "in_path", "harmless_path", "credential_near",
            "harmless_near", "quoted"]


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per candidate: ``doc_id``, its ``place`` in words, ``path``, ``raw`` (the word),
    ``value`` (without the signs around it) and ``before``, ``last`` and ``next``, the words beside it.
    """
    def marked(words):
        return F.transform(words, lambda w: F.struct(
            w.alias("word"), w.rlike(CREDENTIAL).alias("names"), w.rlike(ASSIGNED).alias("assigns")))

    def found(words):
        def beside(i, what, default):
            return F.coalesce(F.get(words, i)[what], F.lit(default))

        return F.filter(F.transform(words, lambda w, i: F.when(
            (F.length(w["word"]) >= SHORTEST) & w["word"].rlike("[0-9]")
            | beside(i - 1, "assigns", False) | beside(i - 2, "names", False) | beside(i - 1, "names", False)
            | beside(i + 1, "names", False) | w["word"].rlike(ASSIGNS), F.struct(
                i.cast("long").alias("place"), w["word"].alias("raw"),
                beside(i - 2, "word", "").alias("before"), beside(i - 1, "word", "").alias("last"),
                beside(i + 1, "word", "").alias("next")))), lambda c: c.isNotNull())

    return (docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(path), F.lit("")).alias("path"),
                        F.explode(F.flatten(F.transform(F.array(marked(words_of(F.col(text)))), found))).alias("c"))
            .select("doc_id", "path", "c.*")
            .withColumn("value", F.regexp_replace("raw", EDGES, ""))
            .where(F.length("value") > 0))


def common_words(docs: DataFrame, text: str = "text", most: int = 300) -> list[str]:
    """The dictionary: the words of four letters or more that are in the most documents."""
    words = F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) >= 4))
    return [r["w"] for r in docs.select(F.explode(words).alias("w")).groupBy("w").count()
            .orderBy(F.desc("count"), "w").limit(most).collect()]


def described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Candidates with the forest's features."""
    value, near = F.col("value"), F.concat_ws(" ", "before", "last")
    longest_first = sorted(dictionary, key=lambda w: (-len(w), w))
    rest = F.regexp_replace(F.lower(value), "|".join(longest_first), "") if dictionary else value
    # The value as kinds of character, then without repeats: what is left are the changes.
    kinds = value
    for pattern, kind in (("[a-z]", "a"), ("[A-Z]", "B"), ("[0-9]", "1"), ("[^aB1]", "-")):
        kinds = F.regexp_replace(kinds, pattern, kind)
    changes = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
    return found.withColumns({
        "length": F.length(value).cast("double"),
        "changes": changes / F.length(value),
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value),
        "coverage": 1 - F.length(rest) / F.length(value),
        "in_path": F.col("raw").rlike(r"://|@|\w/\w|\.\w+\.").cast("double"),
        "harmless_path": F.col("path").rlike(HARMLESS).cast("double"),
        "credential_near": F.concat_ws(" ", near, "raw").rlike(CREDENTIAL).cast("double"),
        "harmless_near": F.concat_ws(" ", near, "next").rlike(HARMLESS).cast("double"),
        "plain": value.rlike(PLAIN_WORD).cast("double"),
        "quoted": F.col("raw").rlike("[\"'`]").cast("double"),
        "assigned": is_assigned(), "known": value.rlike(KEY_FORMATS)})


def is_assigned():
    """Whether the text assigns the candidate to a name."""
    return F.col("last").rlike(ASSIGNED) | F.col("raw").rlike(ASSIGNS)


def labelled_by_assignment(found: DataFrame) -> DataFrame:
    """Labels for findings where nobody has reviewed any: 1 for keys of a known format and for values that the
    text assigns to a credential's name (``password: ...``), 0 for plain words, parts of addresses, values that the
    text calls harmless or assigns to another name, and null where nothing tells."""
    named = F.concat_ws(" ", "before", "last", "raw").rlike(CREDENTIAL)
    harmless = (F.col("plain") + F.col("in_path") + F.col("harmless_near") > 0) | F.col("raw").rlike(HARMLESS)
    return found.withColumn("label", F.when(F.col("known"), 1.0).when(
        F.col("assigned") & named & (F.col("plain") == 0) & ~F.col("raw").rlike(HARMLESS), 1.0).when(
        harmless | F.col("assigned"), 0.0))


def train(findings: DataFrame, trees: int = 30, depth: int = 6, sample: int = 20_000) -> PipelineModel | None:
    """A forest from described findings with ``label`` (1 secret, 0 not; others don't count).

    About ``sample`` findings of each label are used at most, chosen by a hash. Without findings of
    both labels there is nothing to learn and no model.
    """
    findings = findings.where("label in (0, 1)")
    counts = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}
    if not counts.get(0.0) or not counts.get(1.0):
        return None
    chance = F.pmod(F.xxhash64("doc_id", "place", "value"), F.lit(1_000_000))
    chosen = findings.where(chance < F.when(
        F.col("label") == 1, int(1e6 * min(1, sample / counts[1.0]))).otherwise(
        int(1e6 * min(1, sample / counts[0.0]))))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees,
                                    maxDepth=depth, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(chosen)


def secrets(found: DataFrame, model: PipelineModel | None, least: float = 0.5) -> DataFrame:
    """The described candidates that the forest takes for secrets or whose format is known: ``doc_id``, ``place``,
    ``shown`` (the value's first four characters), ``length`` and ``score``. Without a model only the latter.

    Null and empty texts have no candidates. Repeated rows are reported each.
    """
    if model is None:
        scored = found.withColumn("score", F.lit(0.0))
    else:
        scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    scored = scored.withColumn("score", F.when(F.col("known"), 1.0).otherwise(F.col("score")))
    return scored.where(F.col("score") >= least).select(
        "doc_id", "place", F.substring("value", 1, 4).alias("shown"),
        F.col("length").cast("int").alias("length"), "score")
