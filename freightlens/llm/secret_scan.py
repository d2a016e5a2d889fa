"""Find credentials in whole texts, and weak candidates only where their counterparts stand nearby.

Strong kinds are reported wherever they match.  Login names, random-looking
keys and service addresses are common in harmless text; they are parts of a
credential only together.  An interval join inside each text links the parts
that share a block of it, however long, and those within ``REACH`` characters
of each other across blocks; a weak part is reported only if the parts that
complete it are there.  A block is a paragraph or a section of settings.  The
parts are sorted by position, so of each kind only the nearest before and
after a weak part need a look, and the work grows with their number.

Everything is a projection of the text: nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.operators.selection import rows_where

REACH = 200
SCAN_BLOCK = 256
TEXT_BLOCK = 1024
MASK = "[SECRET]"

#: The line end in front of a new block: a section's header, or after a blank line text that neither is indented nor sets or comments something.
BLOCK_END = (r"""\n(?=\[[^\]\n]{1,100}\][\x20\t\r]*+(?:\n|\z))|"""
             r"""\n(?![\s#;]|//|(?:[\w.$"'-]++\x20){0,2}[\w.$"'-]++\x20*+[:=]|\z)(?<=\n[\x20\t\r]{0,20}\n)""")
#: Stands for such a line end while blocks are counted; white space that no pattern below matches.
BLOCK_MARK = "\x0B"

#: A run of at least 20 characters of any base64 alphabet or of dotted tokens, padding included, that looks random: it has digits and
#: changes between small letters, capitals and digits three times or more.
#: Left out are other kinds' matches (AKIA and hex), host and file names, the rest of a URL behind its scheme or port, and a login's own name.
RANDOM_KEY = (
    r"(?<![A-Za-z0-9+/_.~-])(?=[A-Za-z0-9+/_.~-]{20})(?=[A-Za-z+/_.~-]*+[0-9])"
    r"(?=[+/_.~-]*+(?:[a-z][a-z+/_.~-]*+|[A-Z][A-Z+/_.~-]*+|[0-9][0-9+/_.~-]*+){4})"
    r"(?!(?:AKIA[A-Z0-9]{16,}+|[0-9a-f]{24,}+)(?![A-Za-z0-9+/_~-]))"
    r"(?!(?:[A-Za-z0-9_-]++\.){1,8}+[a-z]{2,10}(?![A-Za-z0-9+_~-]))"
    r"(?!(?<=[A-Za-z]:)//)(?!(?<=//[A-Za-z0-9.-]{1,253}:)[0-9]{1,5}/)"
    r"""(?<!(?i:user_?name|login|client_id|access_key_id)["']?\x20{0,8}[:=]\x20{0,8}["']?)"""
    r"[A-Za-z0-9+/_.~-]{19,}[A-Za-z0-9+/_~-]={0,2}")

#: kind, pattern, group and its least length: what counts as a match of each kind, in reporting order.
STRONG = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
WEAK = (
    ("login", r"""(?i)\b(?:user_?name|login|client_id|access_key_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}""", 0, 6),
    ("key", RANDOM_KEY, 0, 20),
    ("endpoint", r"""(?i)\b(?:https?|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3|ftp)://[^\x20\x09-\x0D"'<>]+""", 0, 8),
)
#: Parts that complete others: who or where a credential belongs to, and what is secret about it.
OWNERS = ("access", "login")
SECRETS = ("assign", "hex", "key")
#: The parts that complete a weak one: one kind of each group must be linked to it.
COMPLETED_BY = {"login": (SECRETS,), "key": (OWNERS,), "endpoint": (OWNERS, SECRETS)}


def before_each(values: Column, first: Column, combine) -> Column:
    """For each value all earlier ones combined, from ``first`` on; in blocks, so that long arrays stay cheap."""
    add = lambda found, value: F.array_append(found, combine(F.element_at(found, -1), value))
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(SCAN_BLOCK))
    blocks = F.transform(starts, lambda at: F.aggregate(F.slice(values, at, SCAN_BLOCK), F.array(first), add))
    bases = lambda found: F.aggregate(found, F.array(first), lambda bases, block: add(bases, F.element_at(block, -1)))
    # The array of one element gives the blocks a name, so that they are computed once.
    joined = F.transform(F.array(blocks), lambda found: F.zip_with(found, F.slice(bases(found), 1, F.size(found)), lambda block, base: F.transform(
        F.slice(block, 1, F.size(block) - 1), lambda value: combine(base, value))))
    return F.flatten(F.get(joined, F.lit(0)))


def sums_before(values: Column) -> Column:
    """For each value the sum of those before it."""
    return before_each(values, F.lit(0), lambda total, value: total + value)


def spans_between(kind: str, rank: int, matches: Column, parts: Column, gaps: Column, least: int) -> Column:
    """The spans of ``matches``, which lie between the stretches ``gaps``, without those whose part is too short."""
    match_sizes = F.transform(matches, lambda m: F.length(m))
    before = sums_before(F.zip_with(F.slice(gaps, 1, F.size(matches)), match_sizes, lambda gap, size: F.length(gap) + size))
    marks = F.transform(F.slice(gaps, 1, F.size(matches)), lambda gap: F.length(gap) - F.length(F.replace(gap, F.lit(BLOCK_MARK), F.lit(""))))
    spans = F.transform(F.arrays_zip(before.alias("before"), gaps_sizes(gaps, matches).alias("gap"), match_sizes.alias("size"), parts.alias("part"),
                                     sums_before(marks).alias("blocks"), marks.alias("marks")),
                        lambda m: F.struct((m["before"] + m["gap"]).alias("start"), F.lit(rank).alias("rank"),
                                           (m["before"] + m["gap"] + m["size"]).alias("end"), F.lit(kind).alias("kind"),
                                           (F.length(m["part"]) >= least).alias("long_enough"), (m["blocks"] + m["marks"]).alias("block")))
    return F.filter(spans, lambda s: s["long_enough"])


def gaps_sizes(gaps: Column, matches: Column) -> Column:
    """Characters in front of each match since the one before it."""
    return F.transform(F.slice(gaps, 1, F.size(matches)), lambda gap: F.length(gap))


def completed(spans: Column) -> Column:
    """The spans, sorted by position, without the weak ones that no part completes.

    The parts of a group lie in order, so the last one before a span has the
    greatest end and block of all before it, and the next one the smallest
    start and block.
    """
    nothing = F.lit(None).cast("struct<block:int,at:int>")
    place = lambda kinds, at, sign: lambda s: F.when(s["kind"].isin(*kinds), F.struct((sign * s["block"]).alias("block"), (sign * s[at]).alias("at")))
    nearest = lambda values: before_each(values, nothing, F.greatest)
    sides = []
    for name, kinds in (("owner", OWNERS), ("secret", SECRETS)):
        sides += [nearest(F.transform(spans, place(kinds, "end", 1))).alias(f"{name}_before"),
                  F.reverse(nearest(F.reverse(F.transform(spans, place(kinds, "start", -1))))).alias(f"{name}_after")]

    def complete(found: Column) -> Column:
        span = found["span"]

        def linked(name: str) -> Column:
            before, after = found[f"{name}_before"], found[f"{name}_after"]
            near = (before["block"] == span["block"]) | (before["at"] > span["start"] - REACH)
            return F.coalesce(near, F.lit(False)) | F.coalesce((-after["block"] == span["block"]) | (-after["at"] < span["end"] + REACH), F.lit(False))

        groups = {OWNERS: linked("owner"), SECRETS: linked("secret")}
        weak = [(span["kind"] != kind) | reduce(and_, [groups[group] for group in needed]) for kind, needed in COMPLETED_BY.items()]
        return reduce(and_, weak)

    return F.transform(F.filter(F.arrays_zip(spans.alias("span"), *sides), complete), lambda found: found["span"])


def with_spans(docs: DataFrame, text_col: str) -> DataFrame:
    """(row, text, strong, spans): the input row as a struct, its text, and the spans found, sorted."""
    found = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kinds = [*STRONG, *WEAK]
    found = found.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"match_{k}") for k, p, _, _ in kinds])
    # Blocks matter only where there is a weak part to link; the marks keep every position.
    weak = reduce(or_, [F.size(f"match_{k}") > 0 for k, _, _, _ in WEAK])
    marked = F.regexp_replace(F.replace("text", F.lit(BLOCK_MARK), F.lit("\n")), BLOCK_END, BLOCK_MARK)
    found = found.withColumn("marked", F.when(weak, marked).otherwise(F.col("text")))
    none = F.array().cast("array<string>")
    matched = lambda kind, value: F.when(F.size(f"match_{kind}") > 0, value).otherwise(none)
    found = found.select("*", *[matched(k, F.split("marked", p, -1)).alias(f"gaps_{k}") for k, p, _, _ in kinds],
                         *[matched(k, F.regexp_extract_all("text", F.lit(p), F.lit(g)) if g else F.col(f"match_{k}")).alias(f"part_{k}")
                           for k, p, g, _ in kinds])
    found = found.select("row", "text", *[
        F.when(F.size(f"match_{k}") > 0, spans_between(k, i, F.col(f"match_{k}"), F.col(f"part_{k}"), F.col(f"gaps_{k}"), least))
        .otherwise(F.array()).alias(k) for i, (k, _, _, least) in enumerate(kinds)])
    strong = F.sort_array(F.concat(*[F.col(k) for k, _, _, _ in STRONG]))
    found = found.select("row", "text", strong.alias("strong"), F.concat(*[F.col(k) for k, _, _, _ in WEAK]).alias("weak"))
    found = found.select("row", "text", "strong", F.when(F.size("weak") > 0, F.sort_array(F.concat("strong", "weak"))).alias("all"))
    spans = F.when(F.col("all").isNull(), F.col("strong")).otherwise(completed(F.col("all")))
    # Taken through a generator, so that no filter on the spans is pushed into their computation.
    return rows_where(found, F.lit(True), ["row", "text", "strong", spans.alias("spans")])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every document.

    One row per input row: doc_id, strong and spans, both arrays of (start,
    rank, end, kind) sorted by start and then by kind in the order of the
    tables above.  Positions count characters from 0, the end is exclusive.
    ``strong`` has the certain kinds only, ``spans`` also linked weak parts.
    A null or empty text has none; repeated rows and null ids stay; other
    columns are ignored.
    """
    return with_spans(docs, text_col).select(F.col("row")[id_col].alias("doc_id"), "strong", "spans")


def text_between(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text given in blocks of ``TEXT_BLOCK`` characters."""
    first = F.floor(start / TEXT_BLOCK).cast("int")
    touched = F.array_join(F.slice(blocks, first + 1, F.ceil(end / TEXT_BLOCK).cast("int") - first), "")
    return F.when(end > start, F.substring(touched, start - first * TEXT_BLOCK + 1, end - start)).otherwise("")


def mask_secrets(docs: DataFrame, text_col: str = "text", size_col: str | None = None) -> DataFrame:
    """The documents with every found span replaced by a mask; ``size_col``, if given, is the text's length in characters.

    All rows and columns stay.  Texts without a secret, nulls and empty ones
    among them, stay as they are, and so do their sizes; spans that overlap
    get one mask.
    """
    reached = before_each(F.transform("spans", lambda s: s["end"]), F.lit(0), F.greatest)
    pieces = F.filter(F.arrays_zip(F.col("spans").alias("span"), reached.alias("from")), lambda piece: piece["span"]["start"] >= piece["from"])
    cut = with_spans(docs, text_col).select(
        "row", "text", F.when(F.size("spans") > 0, F.transform(pieces, lambda p: F.struct(p["from"].alias("from"), p["span"]["start"].alias("to")))).alias("kept"),
        F.array_max(F.transform("spans", lambda s: s["end"])).alias("rest"))
    cut = cut.withColumn("blocks", F.when(F.col("kept").isNotNull(), F.regexp_extract_all("text", F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0))))
    between = F.transform("kept", lambda piece: text_between(F.col("blocks"), piece["from"], piece["to"]))
    rest = text_between(F.col("blocks"), F.col("rest"), F.length("text"))
    masked = cut.select("row", F.when(F.col("kept").isNotNull(), F.array_join(F.array_append(between, rest), MASK)).alias("masked"))
    value = {text_col: F.coalesce("masked", F.col("row")[text_col])}
    if size_col:
        value[size_col] = F.when(F.col("masked").isNotNull(), F.length("masked").cast("long")).otherwise(F.col("row")[size_col])
    return masked.select(*[value.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
