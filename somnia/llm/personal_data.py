"""Personal data in texts, with labelers that vote and a classifier that learns from their votes.

Addresses and numbers that follow strict rules are always reported.  Looser
candidates are judged by labelers: a pattern, a way of writing, a gazetteer of
prefixes and domains, and the words before.  Nobody has labelled the corpus, so
expectation-maximisation estimates how reliable each labeler is from how they
agree; the resulting probabilities train a logistic regression, which decides.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.llm.spans import Pattern, apart_from, find_spans, span_report
from somnia.llm.tables import read_corpus
from somnia.session import materialize

_LOCAL = "[A-Za-z0-9._%+-]"
BASE = {
    "email": Pattern(rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": Pattern(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": Pattern(r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}"),
    "phone": Pattern(r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
LOOSE = {
    "spelled": Pattern(rf"(?<!{_LOCAL}){_LOCAL}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?[\[(]dot[\])] ?|\.)[A-Za-z0-9-]++", r"[\[(]at[\])]"),
    "number": Pattern(r"\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+", r"[0-9](?:[ ().-]{0,2}+[0-9]){6}"),
}
#: First digits of payment cards, country codes, and top-level domains.
CARD_PREFIXES = "3[47]|4|5[1-5]|2[2-7]|6011|65"
COUNTRY_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
DOMAINS = "com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu"
#: Address ranges that belong to no person.
RESERVED = r"0|10|127|22[4-9]|23\d|24\d|25\d|192\.168|169\.254|172\.(1[6-9]|2\d|3[01])"
FOR = r"(?i)\b(e-?mail|mail|phone|tel|telephone|mobile|fax|call|contact|card|visa|mastercard|credit|ip|address)\b"
AGAINST = r"(?i)\b(order|invoice|isbn|issn|version|page|no|nr|article|serial|build|release|total)\b"
VOTES = ["rule_vote", "form_vote", "gazetteer_vote", "context_vote"]


def _digits(column: str = "match") -> Column:
    return F.regexp_replace(F.col(column), "[^0-9]", "")


def _luhn(digits: str) -> Column:
    """Whether the last digit checks the others: from the right, every second digit counts twice."""
    return F.expr(
        f"""aggregate(sequence(1, length({digits})), 0, (sum, i) -> sum + IF(i % 2 = 1, 1, 0) * int(substr({digits}, -i, 1))
            + IF(i % 2 = 0, 1, 0) * (int(substr({digits}, -i, 1)) * 2 - IF(substr({digits}, -i, 1) > '4', 9, 0))) % 10 = 0"""
    )


def _passes() -> Column:
    """Whether a match of a base pattern keeps its kind's rule."""
    n = F.length("digits")
    small = F.forall(F.split("match", r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", small)
        .when(F.col("kind") == "card", F.when(n.between(14, 19), _luhn("digits")).otherwise(False))
        .when(F.col("kind") == "phone", n.between(10, 15))
        .otherwise(False)
    )


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _with_votes(spans: DataFrame) -> DataFrame:
    """Candidates with the vote of each labeler: 1 for personal data, -1 against, 0 for no opinion."""
    kind, match = F.col("kind"), F.col("match")
    written = match.rlike(r"[@+\[]|^\(?\d{3}\)?[ .-]{1,2}\d{3}[ .-]\d{4}$|^\d{4}([ -])\d{4}\1\d{4}\1\d{4}$|^\d+\.\d+\.\d+\.\d+$")
    listed = (
        F.when(kind == "email", match.rlike(rf"(?i)({DOMAINS})$"))
        .when(kind == "ip", ~match.rlike(rf"^({RESERVED})\."))
        .when(kind == "card", F.col("digits").rlike(f"^({CARD_PREFIXES})"))
        .otherwise(F.col("digits").rlike(f"^({COUNTRY_CODES})"))
    )
    return (
        spans.withColumn("rule_vote", _vote(F.col("base"), ~F.col("base")))
        .withColumn("form_vote", _vote(written, match.rlike(r"^\d+$")))
        .withColumn("gazetteer_vote", _vote(listed, ~listed))
        .withColumn("context_vote", _vote(F.col("before").rlike(FOR), F.col("before").rlike(AGAINST)))
    )


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns the logarithmic odds of personal data before any vote, and what
    each vote of each labeler adds to them.  Labelers are taken to err
    independently, and at first to be right more often than not.
    """
    belief = [1 / (1 + math.exp(-sum(votes))) for votes, _ in patterns]
    prior, weights = 0.0, []
    for _ in range(rounds):
        yes = [(votes, n * b) for (votes, n), b in zip(patterns, belief, strict=True)]
        no = [(votes, n * (1 - b)) for (votes, n), b in zip(patterns, belief, strict=True)]
        total = [sum(n for _, n in side) + 3 for side in (yes, no)]
        prior = math.log(total[0] / total[1])
        weights = [
            {vote: math.log((sum(n for v, n in yes if v[k] == vote) + 1) / total[0]) - math.log((sum(n for v, n in no if v[k] == vote) + 1) / total[1]) for vote in (-1, 0, 1)}
            for k in range(len(VOTES))
        ]
        odds = [prior + sum(w[v] for w, v in zip(weights, votes, strict=True)) for votes, _ in patterns]
        belief = [1 / (1 + math.exp(-max(-500.0, min(500.0, o)))) for o in odds]
    return prior, weights


def _decision(voted: DataFrame) -> Column:
    """Train the span classifier on all candidates and return its decision as a column."""
    features = [*(F.col(v).cast("double") for v in VOTES), *((F.col("kind") == k).cast("double") for k in BASE), F.least(F.length("digits"), F.lit(20)) / 20.0]
    grouped = materialize(voted.groupBy(*VOTES, F.array(*features).alias("features")).agg(F.count("*").alias("n")))
    counts = grouped.groupBy(*VOTES).agg(F.sum("n")).collect()  # three votes of each labeler: 81 rows at most
    if not counts:
        return F.lit(False)
    prior, weights = reliabilities([(tuple(r[:-1]), r[-1]) for r in counts])
    odds = F.lit(prior)
    for name, weight in zip(VOTES, weights, strict=True):
        odds = odds + F.when(F.col(name) == 1, weight[1]).when(F.col(name) == -1, weight[-1]).otherwise(weight[0])
    belief = 1 / (1 + F.exp(-odds))
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("n") * belief).alias("weight")), F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - belief)).alias("weight"))))
    rows = grouped.select(array_to_vector("features").alias("features"), sides.alias("side")).select("features", "side.*")
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30).fit(rows)
    return sum((f * float(c) for f, c in zip(features, model.coefficients, strict=True)), F.lit(float(model.intercept))) > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each document: (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans).

    Counts and checksum are of spans that keep their kind's rule: IP parts up
    to 255, 14 to 19 card digits with a right check digit, 10 to 15 phone
    digits.  ``spans`` also has the candidates that the classifier accepts and
    that overlap none of these: spelled-out addresses, and numbers written
    without a country code or with a wrong check digit.  A missing text counts
    as empty; repeated rows and rows without doc_id get a row each.
    """
    found = find_spans(docs, BASE | LOOSE).withColumn("digits", _digits()).withColumn("base", _passes()).where(F.col("base") | F.col("kind").isin(*LOOSE))
    apart = found.withColumn("apart", apart_from(found, F.col("base"))).where("base or apart")
    meant = F.when(F.col("kind") == "spelled", "email").when(F.col("kind") == "number", F.when(F.length("digits") > 12, "card").otherwise("phone")).otherwise(F.col("kind"))
    voted = materialize(_with_votes(apart.withColumn("kind", meant)).drop("before", "inner", "apart"))
    return span_report(docs, voted.where(F.col("base") | _decision(voted)), list(BASE))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_corpus(spark, folder))
