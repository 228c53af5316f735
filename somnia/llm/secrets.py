"""Secrets in texts: assignments, access keys, hex strings, and strings too random to be words.

A string counts as random by the Shannon entropy of its most random stretch.  A
window slides over the string, and the counts of its characters are updated by
the one that enters and the one that leaves.  What is random but harmless, such
as checksums and example keys, is on an allow-list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.llm.spans import Pattern, apart_from, find_spans, span_report
from somnia.llm.tables import read_corpus

BASE = {
    "assign": Pattern(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", "(?i)passw|secret|token|api_?key", 2
    ),
    "access": Pattern("AKIA[A-Z0-9]{16,}+", "AKIA"),
    "hex": Pattern("[0-9a-f]{24,}+", "[0-9a-f]{24}"),
}
CANDIDATE = Pattern("(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", "[A-Za-z0-9+/_=-]{20}")

#: Characters in the sliding window.
WINDOW = 20
#: Bits a character that a window needs, by the characters of the whole string: first that matches.
#: 20 random characters come to about 3.4 bits in hex and 4.0 in base 64; strings of words and numbers stay below 3.5.
#: Long words reach 3.82 (German compounds), while 32 random letters in mixed case nearly always pass 3.85.
CLASSES = {"[0-9]*[+/_=-]*[0-9+/_=-]*": None, "[A-Za-z+/_=-]*": 3.85, "[0-9a-f]*|[0-9A-F]*": 3.0, ".*": 3.7}
#: Words joined by capitals, as in names of classes.
JOINED = "[A-Za-z]?[a-z]{2,}([A-Z][a-z]{2,})+"
#: What is judged of a string: of one without digits each unbroken run of letters, so that joined words don't count as random.
JUDGED = f"""IF(match RLIKE '^[A-Za-z+/_=-]*$',
    filter(regexp_extract_all(match, '[A-Za-z]{{{WINDOW},}}', 0), run -> NOT run RLIKE '^{JOINED}$'), array(match))"""
#: Random strings that give nothing away, as patterns of the string and of the text before it.
HARMLESS = ["[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", ".*(?i:example|sample|dummy).*"]
HARMLESS_AFTER = ["(?i)(sha-?(1|256|512)|md5|checksum|digest|commit|integrity)[\"']?[ :=-]*$"]


def peak_entropy(string: str) -> str:
    """The highest entropy of any window of a string, in bits a character, as an SQL expression."""
    term = "({0} * log2(greatest({0}, 1)))"
    count = "element_at(state.counts, {0} + 1)"
    char = "least(ascii(substr({0}, {1}, 1)), 127)"
    enter, leave = char.format(string, "i"), char.format(string, f"i - {WINDOW}")
    gone = f"i > {WINDOW}"
    # One character after the other: first the leaving one, then the entering one.
    change = f"""
        transform(array(struct({enter} AS new, IF({gone}, {leave}, -1) AS old)), c -> struct(
            c.new AS new, c.old AS old,
            {count.format("c.new")} - IF(c.new = c.old, 1, 0) AS before_new,
            IF(c.old < 0, 0, {count.format("greatest(c.old, 0)")}) AS before_old))[0]"""
    step = f"""
        transform(array({change}), d -> named_struct(
            'counts', transform(state.counts, (n, k) -> n + IF(k = d.new, 1, 0) - IF(k = d.old, 1, 0)),
            'load', state.load - {term.format("d.before_old")} + {term.format("greatest(d.before_old - 1, 0)")}
                - {term.format("d.before_new")} + {term.format("(d.before_new + 1)")},
            'least', state.least))[0]"""
    noted = f"transform(array({step}), s -> named_struct('counts', s.counts, 'load', s.load, 'least', IF(i >= {WINDOW}, least(s.least, s.load), s.least)))[0]"
    return f"""aggregate(sequence(1, length({string})), named_struct('counts', array_repeat(0, 128), 'load', 0D, 'least', 1e9D),
        (state, i) -> {noted}, state -> greatest(log2({WINDOW}) - state.least / {WINDOW}, 0D))"""


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row for each document: (doc_id, n_assign, n_access, n_hex, base_sha256, spans).

    Base spans are assignments of six characters or more to a telling name,
    access keys, and hex strings of 24 characters or more.  ``spans`` also has
    those of kind ``entropy``: strings of 20 characters or more with a window
    above the limit of their character class, unless they are on the allow-list
    or overlap a base span.  Strings of digits only aren't judged, nor are words
    joined by separators or capitals.  A missing text counts as empty; repeated rows and rows without
    doc_id get a row each.
    """
    found = find_spans(docs, BASE | {"entropy": CANDIDATE})
    base = F.col("kind") != "entropy"
    kept = found.where((F.col("kind") != "assign") | (F.length("inner") >= 6))
    limit = F.coalesce(*(F.when(F.col("match").rlike(f"^({chars})$"), F.lit(99.0 if bits is None else bits)) for chars, bits in CLASSES.items()))
    harmless = F.lit(False)
    for pattern in HARMLESS:
        harmless |= F.col("match").rlike(f"^({pattern})$")
    for pattern in HARMLESS_AFTER:
        harmless |= F.col("before").rlike(pattern)
    placed = kept.withColumn("apart", apart_from(kept, base)).withColumn("limit", limit)
    judged = F.when(F.col("apart") & (F.col("limit") < 99) & ~harmless, F.expr(f"exists({JUDGED}, run -> {peak_entropy('run')} >= limit)"))
    spans = placed.withColumn("base", base).where(F.col("base") | F.coalesce(judged, F.lit(False)))
    return span_report(docs, spans, list(BASE))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_corpus(spark, folder))
