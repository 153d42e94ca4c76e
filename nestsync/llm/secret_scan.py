"""Find credentials in texts with regular expressions behind a trigram index.

From each rule's expression follows which trigrams a match can't lack: one set for each
way to spell its fixed parts. An inverted index says which documents have which of
those trigrams; a document that has a whole set is a candidate of the rule, and only
candidates are searched. Rules without mandatory trigrams are searched for everywhere.
"""

from __future__ import annotations

from itertools import product
from re import _parser as regex_syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestsync.session import materialise

MOST_SPELLINGS = 32


class Rule(NamedTuple):
    """Matches of `pattern` whose group has at least `least` characters are secrets of this kind."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A private key runs to its END line. Where that is missing, the header and base64 lines that follow belong to
# the key, as do long base64 runs whose line breaks were lost, quoted or written as an escape.
BETWEEN = r"""(?:[\x20\x09-\x0D"',+>]|\\[rn])++"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{BETWEEN}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:{BETWEEN}[A-Za-z0-9+/=]{{16,}}+"
    r"""|[\x20\t\r>]*+(?:\n|(?:\\r)?\\n)[\x20\t>]*+[A-Za-z0-9+/=]++(?![\x20\t]*[^\x20\t\r\n\\"']))*+)""")

# Kinds in the order in which spans at one place are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("repository_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
)


def spellings(items) -> list[list[str]]:
    """Each way to spell an expression's fixed parts, as the pieces of text between the parts that vary."""
    ways = [[""]]
    for kind, value in items:
        kind = str(kind)
        if kind == "LITERAL":
            options = [[chr(value)]]
        elif kind == "SUBPATTERN":
            options = spellings(value[3])
        elif kind == "BRANCH":
            options = [way for branch in value[1] for way in spellings(branch)]
        elif kind == "IN" and len(value) <= 4 and all(str(k) == "LITERAL" for k, _ in value):
            options = [[chr(c)] for _, c in value]
        elif kind == "MAX_REPEAT" and value[:2] == (0, 1) and str(value[2][0][0]) == "LITERAL":
            options = [[""], *spellings(value[2])]
        else:
            options = [["", ""]]
        if len(ways) * len(options) > MOST_SPELLINGS:
            options = [["", ""]]
        ways = [[*a[:-1], a[-1] + b[0], *b[1:]] for a, b in product(ways, options)]
    return ways


def trigram_sets(pattern: str) -> set[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match has whole; empty if a match may lack any."""
    sets = {frozenset(part[k:k + 3].lower() for part in way for k in range(len(part) - 2)) for way in spellings(regex_syntax.parse(pattern))}
    return set() if frozenset() in sets else {s for s in sets if not any(other < s for other in sets)}


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for the given trigrams: (trigram, doc_id, text_key)."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.lower("text").alias("lower"))
    present = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams)))
    return texts.select(F.explode(present).alias("trigram"), "doc_id", "text_key")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, text_key, kinds): documents that have all trigrams of a set of these rules."""
    sets = [(rule.kind, k, t, len(s)) for rule in rules for k, s in enumerate(trigram_sets(rule.pattern)) for t in s]
    terms = docs.sparkSession.createDataFrame(sets, "kind string, spelling int, trigram string, of int")
    index = postings(docs, sorted({t for _, _, t, _ in sets}))
    whole = (index.join(F.broadcast(terms), "trigram")  # as long as the rules
             .groupBy("doc_id", "text_key", "kind", "spelling", "of").agg(F.count_distinct("trigram").alias("have")).where("have = of"))
    return whole.groupBy("doc_id", "text_key").agg(F.collect_set("kind").alias("kinds"))


def _matches(rule: Rule, text: Column) -> Column:
    """Each match as (kind, number, characters since the last one, length, whether it is long enough)."""
    expression = F.lit(rule.pattern)
    lengths = lambda x: F.transform(x, lambda s: F.char_length(s))
    parts = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"), lengths(F.regexp_extract_all(text, expression, F.lit(0))).alias("length"),
                         lengths(F.regexp_extract_all(text, expression, F.lit(rule.group))).alias("value"))
    return F.transform(F.filter(parts, lambda x: x["length"].isNotNull()), lambda x, i: F.struct(
        F.lit(rule.kind).alias("kind"), i.alias("number"), x["gap"].alias("gap"), x["length"].alias("length"), (x["value"] >= rule.least).alias("valid")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find the spans of every rule in every whole text.

    Matches of one rule are the leftmost ones that don't overlap. `docs` needs doc_id and text;
    other columns are ignored. Returns one row for each input row: doc_id, text_key (a hash
    that tells apart rows of one doc_id) and spans, an array of (start, place of the rule
    in `rules`, kind, end) in order, in code points with the end exclusive.

    A null or empty text has no spans. Repeated rows are answered alike. No rows give no rows.
    """
    indexed = tuple(r for r in rules if trigram_sets(r.pattern))
    everywhere = [r for r in rules if r not in indexed]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<struct<kind:string,number:int,gap:int,length:int,valid:boolean>>")
    found = [texts.select("doc_id", "text_key", F.explode(F.concat(none, *(F.when(F.col("text").rlike(r.pattern), _matches(r, F.col("text"))).otherwise(none)
                                                                           for r in everywhere))).alias("x"))]
    if indexed:
        asked = materialise(candidates(docs, indexed), "candidates").alias("c")
        read = texts.alias("t").join(asked, F.col("t.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("t.text_key") == F.col("c.text_key")))
        found.append(read.select("t.doc_id", "t.text_key", F.explode(F.concat(*(
            F.when(F.array_contains("kinds", r.kind), _matches(r, F.col("text"))).otherwise(none) for r in indexed))).alias("x")))
    matches = found[0] if len(found) == 1 else found[0].union(found[1])
    matches = matches.select("doc_id", "text_key", "x.*").distinct()  # once for repeated rows

    so_far = Window.partitionBy("doc_id", "text_key", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")
    order = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("kind")).cast("int")
    spans = (matches.withColumn("end", end).where("valid").groupBy("doc_id", "text_key")
             .agg(F.array_sort(F.collect_list(F.struct((F.col("end") - F.col("length")).alias("start"), order.alias("place"), "kind", "end"))).alias("spans")))
    spans = materialise(spans, "spans").alias("s")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key")).alias("d")
    both = rows.join(spans, F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_key") == F.col("s.text_key")), "left")
    return both.select("d.doc_id", "d.text_key", F.coalesce("spans", F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, or spans that overlap, replaced by a mark."""
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("end"))

    def add(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["end"]
        piece = F.array(F.substring(text, done["end"] + 1, span["start"] - done["end"]), F.lit(mark))
        return F.struct(F.when(apart, F.concat(done["parts"], piece)).otherwise(done["parts"]).alias("parts"), F.greatest(done["end"], span["end"]).alias("end"))

    return F.aggregate(spans, start, add, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["end"] + 1, F.char_length(text))))
