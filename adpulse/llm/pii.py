"""Personal data in texts: fixed formats, and identifiers that their context gives away.

Emails, addresses, cards and phone numbers have formats of their own. Those and other
strings of a known form are the seeds of a graph: a mention such as ``token = "…"`` links a
lexical pattern (``token =``, or the words before and after) with a value. Patterns that mostly introduce seeds become
trusted, trusted patterns raise the values they introduce, and so on for a few
rounds. Values of trusted patterns count as identifiers, whatever their form.
All steps are column expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import stored

_LOCAL = "[A-Za-z0-9._%+-]"
#: Patterns by kind. Possessive repeats, the look-behinds and the look-aheads for a digit only spare the matcher work: they change no match. The card pattern
#: finds whole runs of 14 to 19 digits that single spaces or hyphens may part.
FORMATS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FOUND = "identifier"
KINDS = [*FORMATS, FOUND]
#: A label and its value, which runs to its delimiter. Possessive repeats keep this linear without a bound on either.
MENTION = r"""(?<![\w-])([A-Za-z][\w-]++\s{0,2}[:=]\s{0,2}["']?)([^\s"',;<>()]++)"""
#: What parts words. White space is spelled out: the matcher looks up single characters in one table, but tests \s apart, which took ten times as long.
_BREAK = r""" \t\n\x0B\f\r"',;<>()=:"""
#: A word with a digit, without the punctuation around it: what running text may introduce.
NUMBERED = rf"(?<![^{_BREAK}])[^{_BREAK}0-9]*+[0-9](?:[^{_BREAK}]*[\p{{L}}\p{{N}}])?"
#: Every match of these patterns has one of these characters. Texts without them need no matcher.
SIGNS = {FORMATS["email"]: "@", MENTION: ":="}
#: Words of a context, and how far from the value they are looked for, in characters.
CONTEXT_WORD, CONTEXT_WORDS, CONTEXT_REACH = r"\p{L}[\p{L}_-]*+", 3, 100
#: A value of 20 or more letters and digits with both in it has the form of a key or a hash.
KEY_FORM = r"^(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}$"
_SPAN = "array<struct<start:int,kind:int,stop:int>>"
_BLOCK = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it: lambdas compute outer expressions anew for each element."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """The results of ``step``, which gets a running position and an item and returns the next position and a result.

    Results gather in blocks, so that an array of many thousands isn't copied for every item.
    """
    def one(now: Column, item: Column) -> Column:
        at, result = step(now["at"], item)
        return F.struct(at.alias("at"), F.concat(now["out"], F.array(result)).alias("out"))

    def block(now: Column, part: Column) -> Column:
        begin = F.struct(now["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
        join = lambda end: F.struct(end["at"].alias("at"), F.concat(now["done"], F.array(end["out"])).alias("done"))
        return _once(F.aggregate(part, begin, one), join)

    def cut(every: Column) -> Column:
        last = F.floor(F.greatest(F.size(every) - 1, F.lit(0)) / _BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(every, i * _BLOCK + 1, F.lit(_BLOCK)))

    blocks = _once(items, cut)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("done"))
    return F.flatten(F.aggregate(blocks, start, block, lambda end: end["done"]))


def _has(text: Column, pattern: str) -> Column:
    """True if ``pattern`` matches anywhere in ``text``."""
    signs = [text.contains(sign) for sign in SIGNS.get(pattern, "")]
    return reduce(or_, signs) & text.rlike(pattern) if signs else text.rlike(pattern)


def _pieces(text: Column, pattern: str) -> Column:
    """Each match of ``pattern`` as (start, stop, value, left, right), then the end of the text with a null value; empty without a match.

    start and stop count code points. left and right are the end and the start of what lies between the match and the one before.
    """
    kind = "struct<start:int,stop:int,value:string,left:string,right:string>"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + F.char_length(piece["gap"])
        stop = start + F.coalesce(F.char_length(piece["value"]), F.lit(0))
        left, right = F.substring(piece["gap"], -CONTEXT_REACH, CONTEXT_REACH), F.substring(piece["gap"], 1, CONTEXT_REACH)
        return stop, F.struct(start.alias("start"), stop.alias("stop"), piece["value"].alias("value"), left.alias("left"), right.alias("right"))

    placed = _running(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value")), place, kind)
    return F.when(_has(text, pattern), placed).otherwise(F.array().cast(f"array<{kind}>"))


def matches(text: Column, pattern: str) -> Column:
    """Each match of ``pattern`` as (start, stop, value, …), in code points; empty without one."""
    return F.filter(_pieces(text, pattern), lambda m: m["value"].isNotNull())


def _contexts(left: Column, right: Column) -> Column:
    """The patterns around a value: the one to three words before it, and those after it."""
    words = lambda near: F.regexp_extract_all(F.lower(near), F.lit(CONTEXT_WORD), F.lit(0))
    before, after = words(left), words(right)
    sides = [F.when(F.size(before) >= k, F.concat(F.array_join(F.slice(before, -k, k), " "), F.lit(" _"))) for k in range(1, CONTEXT_WORDS + 1)]
    sides += [F.when(F.size(after) >= k, F.concat(F.lit("_ "), F.array_join(F.slice(after, 1, k), " "))) for k in range(1, CONTEXT_WORDS + 1)]
    return F.array_compact(F.array(*sides))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.coalesce(part(p).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Spans of the fixed formats: (start, kind as a place in ``KINDS``, stop)."""

    def of_kind(i: int, kind: str) -> Column:
        valid = F.filter(matches(text, FORMATS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(i).alias("kind"), m["stop"].alias("stop"))).cast(_SPAN)

    return F.array_sort(F.concat(*(of_kind(i, kind) for i, kind in enumerate(FORMATS))))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def _refuted(value: Column) -> Column:
    """True for a value in the form of an address, card or phone. Where it is none by that kind's own rule, no context makes it one."""
    return value.rlike("|".join(f"^(?:{FORMATS[kind]})$" for kind in ("ip", "card", "phone")))


def trusted_mentions(mentions: DataFrame, rounds: int, least: float, support: int) -> DataFrame:
    """The pairs of ``mentions`` (pattern, value, seed) that are trusted after some ``rounds`` over the graph.

    A value's score is 1 if it is a seed, else the trust of its best pattern. A pattern's trust is the mean score of its
    different values, weighed down while it has few of them. A value without a digit may be a plain word, such as
    "none", so all its patterns together must be trusted.
    """
    edges = stored(mentions.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "mention-graph")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = stored(scored.groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"), F.count(F.lit(1)).alias("values")), "pattern-trust")
        values = edges.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.when(~_refuted(F.col("value")), F.max("trust")), F.max(F.col("seed").cast("double"))).alias("score"), F.avg("trust").alias("usual"))
        values = stored(values, "value-scores")
        scored = edges.join(values, "value").select("pattern", "value", "score", "usual")
    trusted = patterns.where((F.col("trust") >= least) & (F.col("values") >= support)).select("pattern")
    return scored.where(~_refuted(F.col("value")) & (F.col("value").rlike("[0-9]") | (F.col("usual") >= least))).join(trusted, "pattern").select("pattern", "value")


def find_personal_data(docs: DataFrame, rounds: int = 3, least: float = 0.7, support: int = 5) -> DataFrame:
    """(doc_id, text_key, base, spans), one row for each input row; text_key is a hash of the text.

    base holds the spans of the fixed formats, spans those and the identifiers found by context (which never overlap
    base ones): values that a label introduces, and words with a digit that one to three words before or after give away.
    Offsets count code points; stop is exclusive. A null text is empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), base_spans(text).alias("base"),
        matches(text, MENTION).alias("labelled"), _pieces(text, NUMBERED).alias("numbered"),
    )
    found = stored(found, "personal-data")
    label = F.lower(F.regexp_replace(F.regexp_extract("m.value", MENTION, 1), r"\s+", " "))
    value = F.regexp_extract("m.value", MENTION, 2)
    labelled = found.select("doc_id", "text_key", "base", F.explode("labelled").alias("m")).select(
        "doc_id", "text_key", "base", F.array(label).alias("patterns"), value.alias("value"), (F.col("m.stop") - F.char_length(value)).alias("start"), F.col("m.stop").alias("stop")
    )
    beside = F.transform("numbered", lambda m, i: F.struct(m.alias("m"), F.get("numbered", i + 1)["right"].alias("right")))
    numbered = found.select("doc_id", "text_key", "base", F.explode(beside).alias("n")).where("n.m.value is not null").select(
        "doc_id", "text_key", "base", _contexts(F.col("n.m.left"), F.col("n.right")).alias("patterns"), "n.m.value", "n.m.start", "n.m.stop"
    )
    taken = F.exists("base", lambda b: (b["start"] < F.col("stop")) & (b["stop"] > F.col("start")))
    mentions = labelled.unionByName(numbered).withColumn("taken", taken).withColumn("seed", (F.col("taken") | F.col("value").rlike(KEY_FORM)).cast("int"))
    mentions = stored(mentions.drop("base").withColumn("pattern", F.explode("patterns")).drop("patterns"), "mentions")
    trusted = stored(trusted_mentions(mentions, rounds, least, support), "trusted-mentions")
    span = F.struct("start", F.lit(KINDS.index(FOUND)).alias("kind"), "stop")
    extra = mentions.where("not taken").join(trusted, ["pattern", "value"]).groupBy(F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_key").agg(F.collect_set(span).alias("extra"))
    joined = found.join(extra.withColumnRenamed("text_key", "key"), (F.coalesce("doc_id", F.lit(-1)) == F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    spans = F.concat("base", F.coalesce(F.col("extra").cast(_SPAN), F.array().cast(_SPAN)))
    return joined.select("doc_id", "text_key", "base", F.array_sort(spans).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` replaced by its kind in brackets. Spans that overlap count as one of the first one's kind."""
    names = F.array(*(F.lit(f"[{k}]") for k in KINDS))
    end = F.struct(F.char_length(text).alias("start"), F.lit(None).cast("int").alias("kind"), F.char_length(text).alias("stop"))

    def keep(at: Column, span: Column) -> tuple[Column, Column]:
        apart = span["start"] >= at
        return F.greatest(at, span["stop"]), F.when(apart, F.struct(at.alias("start"), span["kind"].alias("kind"), span["start"].alias("stop")))

    kept = F.filter(_running(F.concat(spans, F.array(end)), keep, "struct<start:int,kind:int,stop:int>"), lambda k: k.isNotNull())
    # A place in a long text is found by its block, not by counting from the text's start.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))

    def clean(state: Column) -> Column:
        def piece(k: Column) -> Column:
            first = F.floor(k["start"] / _BLOCK).cast("int")
            near = F.array_join(F.slice(state["blocks"], first + 1, F.floor(k["stop"] / _BLOCK).cast("int") - first + 1), "")
            return F.concat(F.substring(near, k["start"] - first * _BLOCK + 1, k["stop"] - k["start"]), F.coalesce(F.get(names, k["kind"]), F.lit("")))

        return F.array_join(F.transform(state["kept"], piece), "")

    return F.when(F.size(spans) > 0, _once(F.struct(blocks.alias("blocks"), kept.alias("kept")), clean)).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind, as in ``[email]``. All columns and rows stay.

    Fixed formats are replaced where the text is read. Only texts with a mention that may be an identifier are joined with what was found.
    """
    found = find_personal_data(docs).where("size(spans) > size(base)")
    found = found.select(F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_id", "_key"])
    found = stored(found, "spans-to-redact")
    mentioned = F.coalesce(_has(docs["text"], MENTION) | _has(docs["text"], NUMBERED), F.lit(False))
    some, others = docs.where(mentioned), docs.where(~mentioned)
    own = (F.coalesce(some["doc_id"].cast("long"), F.lit(-1)) == found["_id"]) & (F.xxhash64(some["text"]) == found["_key"])
    clean = lambda frame, spans: [redact(frame["text"], spans).alias(c) if c == "text" else frame[c] for c in frame.columns]
    joined = some.join(found, own, "left").select(*clean(some, F.coalesce(found["_spans"], base_spans(some["text"]))))
    return others.select(*clean(others, base_spans(others["text"]))).unionByName(joined)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in ``documents``: counts by kind, a digest of the base spans, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda spans, i: F.size(F.filter(spans, lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id",
        *(count("base", i).alias(f"n_{kind}") for i, kind in enumerate(FORMATS)),
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
        count("spans", KINDS.index(FOUND)).alias(f"n_{FOUND}"),
    )
