"""Find secrets in documents, with a random forest that sorts out the false alarms.

One pattern finds every value assigned to a credential word and every password
in an address, another every long run of key-like characters that holds a digit,
all with the words around them.  A random forest then judges each by its length,
by how unusual its character transitions are, by how much of it is made of common
words, by whether it reads like prose or a path, and by the neighbouring words.
It is trained from labelled findings: reviewed ones where there are any, else those
that plain rules can label beyond doubt.  To these come ordinary words of the
documents, put after a credential word, so that it knows prose in every language
of the documents: "Forgot your password: click here" holds no secret.
"""

from __future__ import annotations

from functools import reduce
from math import log
from operator import or_

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recall_lake.session import stored, work_dir

# A run of at least so many key-like characters with a digit among them.
SHORTEST = 16
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{%d,}" % SHORTEST
NAME = r"[A-Za-z_-]+="
# Words for credentials; "author" and "secretary" are none, and "authentication" names a method.
PASSWORD = r"(?i:passwords?|passwd|passphrase|pwd)"
CREDENTIAL = rf"(?:{PASSWORD}|(?i:token|secret(?!ar)|api[_-]?key|credential|auth(?!or(?!i)|entic)))"
# What is assigned to a credential word: the text in quotes, else all up to the next
# white space, without the punctuation that closes a sentence or a bracket.
ASSIGNED = (
    rf"({CREDENTIAL}[\w-]*+[\"']?\s*+(?:=>|:=|==?|:)\s*+[\"']?)"
    r"((?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|[^\s\"']\S*(?<![.,;:)\]}>\"'])|[^\s\"'.,;:)\]}>])"
)
# A password in an address, between the user's name and the host.
IN_ADDRESS = r"(://[^\s:/@]*+:)([^\s/@]++)(?=@)"
NAMED = f"(?:{ASSIGNED}|{IN_ADDRESS})"
# Each match of NAMED has one of these in lower case, and a colon or an equals sign.
NAMED_PARTS = ("passw", "passphrase", "pwd", "token", "secret", "api", "credential", "auth", "://")
# What separates words, in any script.
NO_LETTER = r"[^\p{L}\p{M}]+"
# Words as prose writes them, with capitals at the start only, and abbreviations with their
# version, like "WPA2".  One ASCII mark may stand in or after them, and any other punctuation.
ASCII_MARK = r"[!-/:-@\[-`{-~]"
PROSE = (
    rf"^(?=.?\p{{L}}{{2}})(?!(?:[^!-/:-@\[-`{{-~]*+{ASCII_MARK}){{2}})"
    r"(?:(?:\p{Lu}?+[\p{Ll}\p{Lo}\p{Lm}\p{M}]++|\p{Lu}{2,}+\p{Ll}*+[0-9]?+)(?:\p{P}++|$))++$"
)
# Characters that no text has for its own use; they mark a name, its value, and the value's end.
NAME_MARK, VALUE_MARK, END_MARK = "\ufdd0", "\ufdd1", "\ufdd2"
MARKS = f"[{NAME_MARK}{VALUE_MARK}{END_MARK}]"
# Published form of one provider's access key ids.
ACCESS_KEY_ID = r"^AKIA[A-Z0-9]{16}$"
# Training: labelled findings at most.
SAMPLE_FINDINGS = 20_000
# A common word is at least one in so many.
COMMON_WORD = 10_000_000
# Training: ordinary words at most, and at least where there are few findings.
ORDINARY_WORDS = (100, 5_000)
REDACTED = "[SECRET]"

FEATURES = ("length", "digit_share", "surprise", "word_cover", "path_marks", "credential_near", "capitals", "assigned", "prose")


def _may_be_named(text: Column) -> Column:
    """Whether NAMED can match at all; most texts are ruled out at a fraction of its cost."""
    assigns = F.contains(text, F.lit(":")) | F.contains(text, F.lit("="))
    # As an array's only element, the text is put in lower case once, not for each part.
    has_part = lambda low: reduce(or_, (F.contains(low, F.lit(part)) for part in NAMED_PARTS))
    return assigns & F.exists(F.array(F.lower(text)), has_part)


def _has_candidate(text: Column) -> Column:
    return (_may_be_named(text) & text.rlike(NAMED)) | (text.rlike("[0-9]") & text.rlike(CANDIDATE))


def _marked(text: Column) -> Column:
    """The text with marks around each candidate and the name before it; its white space stays."""
    clean = F.regexp_replace(text, MARKS, "")
    assigned = F.regexp_replace(clean, NAMED, f"{NAME_MARK}$1$3{VALUE_MARK}$2$4{END_MARK}")
    # An assigned value is not searched again: it is copied, and an empty candidate follows it.
    known = f"({NAME_MARK}[^{END_MARK}]*+{END_MARK})"
    runs = F.regexp_replace(assigned, f"{known}|({CANDIDATE})", f"$1{NAME_MARK}{VALUE_MARK}$2{END_MARK}")
    return F.regexp_replace(runs, f"{NAME_MARK}{VALUE_MARK}({NAME})", f"{NAME_MARK}$1{VALUE_MARK}")


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate with its place: ``doc_id, word, value, before, after``.

    ``word`` counts the white-space separated words before it, ``value`` is the
    candidate without the name it is assigned to and without quotes, and
    ``before`` and ``after`` are the neighbouring words in lower case, that name
    included.  Texts without a candidate, null and empty ones too, give no rows.
    """
    words = (
        docs.where(_has_candidate(F.col(text_col)))
        .select(F.col(id_col).alias("doc_id"), _marked(F.col(text_col)).alias("text"))
        .select(
            "doc_id",
            F.split("text", r"\s+").alias("words"),
            F.regexp_extract_all("text", F.lit(f"{NAME_MARK}([^{VALUE_MARK}]*){VALUE_MARK}"), F.lit(1)).alias("names"),
            F.regexp_extract_all("text", F.lit(f"{VALUE_MARK}([^{END_MARK}]*){END_MARK}"), F.lit(1)).alias("values"),
        )
    )
    # The place of each value's first word, once for each value that starts in that word.
    starts = F.transform("words", lambda word: F.length(word) - F.length(F.replace(word, F.lit(VALUE_MARK), F.lit(""))))
    places = F.flatten(F.transform(starts, lambda count, k: F.array_repeat(k, count)))
    found = words.withColumn("places", places).select(
        "doc_id",
        F.explode(
            F.transform(
                "places",
                lambda k, n: F.struct(
                    k.alias("word"),
                    F.get("values", n).alias("value"),
                    F.concat_ws(" ", F.get("words", k - 2), F.get("words", k - 1), F.get("names", n)).alias("before"),
                    F.coalesce(F.get("words", k + F.size(F.split(F.get("values", n), r"\s+"))), F.lit("")).alias("after"),
                ),
            )
        ).alias("at"),
    )
    plain = lambda name: F.lower(F.regexp_replace(f"at.{name}", MARKS, "")).alias(name)
    return found.where("at.value != ''").select("doc_id", "at.word", "at.value", plain("before"), plain("after"))


def language_statistics(docs: DataFrame, text_col: str = "text") -> tuple[list[float], DataFrame]:
    """How surprising each letter is after another, and the common words (``word``).

    Both come from the words of all documents, in any script.  The list has the
    negative logarithm of each transition's probability at ``27 * first + second``,
    letters counted from 0 and 26 for anything else.  Candidates are left out,
    as their pieces may be no words.
    """
    text = F.col("text")
    unnamed = F.when(_may_be_named(text), F.regexp_replace(text, NAMED, " ")).otherwise(text)
    prose = F.when(text.rlike("[0-9]"), F.regexp_replace(unnamed, CANDIDATE, " ")).otherwise(unnamed)
    words = (
        docs.select(F.lower(text_col).alias("text"))
        .select(F.explode(F.split(prose, NO_LETTER)).alias("word"))
        .where(F.length("word") > 1)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    # Counted once for both.
    words = stored(words, "word_uses")
    total = words.agg(F.sum("uses")).first()[0] or 0
    common = words.where((F.length("word") > 2) & (F.col("uses") >= total / COMMON_WORD)).select("word")
    pairs = words.select("uses", F.explode(_neighbours(F.col("word"))).alias("pair"))
    uses = dict(pairs.groupBy("pair").agg(F.sum("uses")).collect())
    surprise = []
    for first in range(27):
        row = [1 + uses.get(27 * first + second, 0) for second in range(27)]
        surprise += [log(sum(row) / each) for each in row]
    return surprise, common


def _neighbours(text: Column) -> Column:
    """The places of a text's character transitions in the surprise list; letters beyond ASCII are passed over."""

    def pairs(text: Column) -> Column:
        def place(k: Column) -> Column:
            code = F.ascii(F.substr(text, k, F.lit(1))) - ord("a")
            return F.when(code.between(0, 25), code).otherwise(26)

        starts = F.slice(F.sequence(F.lit(0), F.length(text)), F.lit(2), F.greatest(F.length(text) - 1, F.lit(0)))
        return F.transform(starts, lambda k: place(k) * 27 + place(k + 1))

    # As an array's only element, the text is cleaned once, not for each character.
    return F.get(F.transform(F.array(F.regexp_replace(text, r"[^\x00-\x7F]+", "")), pairs), F.lit(0))


def describe(candidates: DataFrame, surprise: list[float], common: DataFrame) -> DataFrame:
    """Add the forest's features to the candidates.

    ``word_cover`` is the share of a value's letters that are in common words,
    and ``path_marks`` the share of its characters that part a path or a name.
    ``assigned`` is 2 for what is assigned to a password's name or stands as one
    in an address, 1 for another credential's, else 0.  ``prose`` is 1 for what
    reads like words of a text, 2 if it also follows a colon and a space.
    """
    value = F.col("value")
    size = F.greatest(F.length(value), F.lit(1))
    letters = F.greatest(F.length(F.regexp_replace(value, NO_LETTER, "")), F.lit(1))
    surprises = F.lit(surprise)
    parts = candidates.select("value").distinct().select("value", F.explode(F.split(F.lower("value"), NO_LETTER)).alias("word"))
    covered = parts.join(common, "word").groupBy("value").agg(F.sum(F.length("word")).alias("in_words"))
    before = F.col("before")
    named = lambda word: before.rlike(rf"{word}[\w-]*+[\"']?\s*+(?:=>|:=|==?|:)\s*+[\"']?$")
    in_address = before.rlike(r"://[^\s:/@]*+:$")
    return candidates.join(covered, "value", "left").withColumns(
        {
            "length": F.length(value).cast("double"),
            "digit_share": F.length(F.regexp_replace(value, "[^0-9]", "")) / size,
            "surprise": F.aggregate(
                _neighbours(F.lower(value)), F.lit(0.0), lambda total, at: total + F.get(surprises, at)
            )
            / size,
            "word_cover": F.coalesce("in_words", F.lit(0)) / letters,
            "path_marks": F.length(F.regexp_replace(value, "[^/_-]", "")) / size,
            "credential_near": (before.rlike(CREDENTIAL) | in_address).cast("double"),
            "capitals": F.length(F.regexp_replace(value, "[^A-Z]", "")) / size,
            "assigned": F.when(named(PASSWORD) | in_address, 2.0).when(named(CREDENTIAL), 1.0).otherwise(0.0),
            "prose": F.when(value.rlike(PROSE), F.when(before.rlike(r":\s+$"), 2.0).otherwise(1.0)).otherwise(0.0),
        }
    ).drop("in_words")


def ordinary_values(surprise: list[float], common: DataFrame) -> DataFrame:
    """Common words described as if they followed a credential word in a sentence, with ``label`` 0.

    A text may hold words that no other has, with spellings of its own.  For these
    stand words read backwards, and for the names of standards short abbreviations
    with a digit.
    """
    at, word = F.xxhash64("word"), F.col("word")
    kind = F.pmod(at, F.lit(8))
    spelled = F.when(kind < 4, word).when(kind < 6, F.reverse(word)).otherwise(F.concat(F.upper(F.left(word, F.lit(4))), F.lit("2")))
    words = common.orderBy(at).limit(ORDINARY_WORDS[1]).select(
        F.when(kind % 2 == 0, spelled).otherwise(F.concat(F.upper(F.left(spelled, F.lit(1))), F.substr(spelled, F.lit(2)))).alias("value"),
        F.when(F.shiftright(at, 3) % 2 == 0, "the password: ").otherwise("a token: ").alias("before"),
    )
    return describe(words, surprise, common).select("value", F.lit(0.0).alias("label"), *FEATURES)


def rule_label(described: DataFrame) -> DataFrame:
    """Add ``label`` to findings that plain rules can settle: 1 a secret, 0 a false alarm, else null.

    Paths and names are told by their words, not by their marks, which random
    keys have too.  Dates and phone numbers are digits with marks; beside a
    credential word they stay open, and so do words that are not common where a
    sentence may go on after a colon.  Else a password may be anything but a single
    common word; other credentials are no short numbers and no plain words.
    """
    near = F.col("credential_near") == 1
    has_letters = F.col("value").rlike(r"\p{L}")
    wordy = F.col("word_cover") >= 0.5
    one_word = F.col("value").rlike(r"^[\p{L}\p{M}]+$") & wordy
    plain = (F.col("digit_share") == 1) | wordy | (~has_letters & ~near)
    return described.withColumn(
        "label",
        F.when(F.col("value").rlike(ACCESS_KEY_ID), 1.0)
        .when((F.col("prose") == 2) & (F.col("assigned") > 0), F.when(wordy, 0.0))
        .when(F.col("assigned") == 2, F.when(one_word, 0.0).otherwise(1.0))
        .when((F.col("assigned") == 1) & has_letters, F.when(wordy & (F.col("digit_share") == 0), 0.0).otherwise(1.0))
        .when(plain, 0.0)
        .when(has_letters & near, 1.0),
    )


def train(
    labelled: DataFrame, ordinary: DataFrame, sample_findings: int = SAMPLE_FINDINGS
) -> RandomForestClassificationModel | None:
    """Fit the forest on at most ``sample_findings`` findings with a ``label``, those with the smallest hashes.

    As many ``ordinary`` values are added, within the bounds of ``ORDINARY_WORDS``.
    Without findings of both labels there is nothing to learn, and no model.
    """
    sample = labelled.where(F.col("label").isNotNull()).orderBy(F.xxhash64("value", "doc_id", "word")).limit(sample_findings)
    sample = stored(sample.select("label", *FEATURES), "labelled_findings")
    words = ordinary.orderBy(F.xxhash64("value")).limit(max(ORDINARY_WORDS[0], sample.count()))
    sample = stored(sample.unionByName(words.select("label", *FEATURES)), "training_findings")
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7, featuresCol="features", labelCol="label")
    # Saved and loaded, the model no longer holds on to the session that trained it.
    path = work_dir(labelled.sparkSession, "secret_forest")
    forest.fit(_assembled(sample)).save(path)
    return RandomForestClassificationModel.load(path)


def _assembled(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)


def scan(
    docs: DataFrame, reviewed: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All candidates in all documents, each with the forest's verdict.

    Returns ``doc_id, word, value, before, after, score, is_secret`` and the
    features.  ``reviewed`` may hold findings with people's labels (``doc_id,
    word, label``), which go before the rules'.  If no forest can be trained,
    the rules decide, and what they leave open counts as a secret unless it reads like prose.  Documents
    without candidates have no rows; other columns are ignored.
    """
    surprise, common = language_statistics(docs, text_col)
    candidates = stored(find_candidates(docs, id_col, text_col), "secret_candidates")
    described = stored(describe(candidates, surprise, common), "described_candidates")
    labelled = rule_label(described)
    if reviewed is not None:
        people = reviewed.select("doc_id", "word", F.col("label").cast("double").alias("reviewed"))
        labelled = labelled.join(people, ["doc_id", "word"], "left").withColumn("label", F.coalesce("reviewed", "label"))
    model = train(labelled, ordinary_values(surprise, common))
    if model is None:
        judged = labelled.withColumn("score", F.coalesce("label", (F.col("prose") == 0).cast("double")))
    else:
        judged = model.transform(_assembled(described)).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    findings = judged.select(
        "doc_id", "word", "value", "before", "after", "score", (F.col("score") >= 0.5).alias("is_secret"), *FEATURES
    )
    # The forest runs once, however often the findings are used.
    return stored(findings, "secret_findings")


def redact(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all their columns kept, with every secret in their text replaced.

    Secrets of ``SHORTEST`` characters or more are replaced wherever they stand,
    shorter ones only as whole candidates, since they may be part of other words.
    """
    secrets = (
        findings.where("is_secret").groupBy(F.col("doc_id").alias("_found_in")).agg(F.collect_set("value").alias("_secrets"))
    )
    # Values stand at the odd places.
    pieces = F.split(_marked(F.col(text_col)), f"[{VALUE_MARK}{END_MARK}]")
    placed = F.transform(
        pieces,
        lambda piece, k: F.when((k % 2 == 1) & F.array_contains("_secrets", piece), REDACTED).otherwise(
            F.replace(piece, F.lit(NAME_MARK), F.lit(""))
        ),
    )
    # Longer ones first, as one secret can be part of another.
    long = F.array_sort(F.filter("_secrets", lambda each: F.length(each) >= SHORTEST), lambda a, b: F.length(b) - F.length(a))
    clean = F.aggregate(long, F.array_join(placed, ""), lambda text, secret: F.replace(text, secret, F.lit(REDACTED)))
    return (
        docs.join(secrets, docs[id_col].eqNullSafe(secrets["_found_in"]), "left")
        .withColumn(text_col, F.when(F.col("_secrets").isNull(), F.col(text_col)).otherwise(clean))
        .drop("_found_in", "_secrets")
    )
