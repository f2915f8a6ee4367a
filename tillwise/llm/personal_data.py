"""Personal data in texts: known formats, and identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by format. They
are the seeds of a bootstrap: what stands in front of them, a label (``contact: ...``) or three
words (``passport number is ...``), is a lexical pattern. Patterns and the values behind them form a
graph, and what is found behind one pattern is a seed for the others, until no pattern is
added. What else stands behind such a pattern and looks like an identifier is personal data
too. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import read_table, stored, unused

# Formats by kind, in the order in which spans of one start are listed. Possessive
# quantifiers and the look-behinds keep the time linear in very long runs of characters.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A label, a colon or equals sign, and a value: groups with digits and spaces between them,
# which may start and end with letters alone, or one word. Each group is taken to its end.
GROUP = r"""(?=[^\s"']*[0-9])[A-Za-z0-9().+/-]++(?=[,;:!?]*+(?:[\s"']|\z))"""
GROUPS = rf"""(?:[A-Z]{{1,4}} )?+{GROUP}(?: ++(?:[-/] ++)?+{GROUP})*+(?: [A-Z](?![^\s"'.,;:!?]))?+"""
LABEL = r"""[\p{L}\p{N}_-]{2,40}+ ?[:=] ?["']?"""
# Three words, and a value with a digit or an at sign that is no label itself.
WORDS = r"(?:\p{L}[\p{L}'’]{0,39}+ ){3}"
TELLING = r"""(?=[^\s"']*[0-9@])[^\s"':=]++(?![:=])"""
ANNOUNCED = rf"""(?<![\p{{L}}\p{{N}}_'’-])(?:{LABEL}(?:{GROUPS}|[^\s"']++)|{WORDS}(?:{GROUPS}|{TELLING}))"""
PATTERN = rf"""^(?:{LABEL}|{WORDS})"""
SEEDS_LEAST = 5  # different seeds that a pattern needs
CONFIDENCE = 0.6  # least share of seeds among a pattern's values; labels leave out unknown identifiers
IDENTIFIER = "id"  # kind of what is found by its pattern
SPAN = "struct<start:int,order:int,end:int,kind:string>"
MATCH = "struct<start:int,end:int,value:string>"


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def chunks(values: Column, then) -> Column:
    """``then(chunk)`` for consecutive chunks of an array, the square root of its size each.

    Growing an array copies it, and finding a place in a text starts at its beginning. In
    chunks this stays cheap for arrays of any size.
    """
    size = F.ceil(F.sqrt(F.size(values))).cast("int")
    return F.when(F.size(values) > 0, F.transform(F.sequence(F.lit(1), F.size(values), size), lambda i: then(F.slice(values, i, size))))


def before(values: Column, combine) -> Column:
    """For each of an array's whole numbers, what ``combine`` makes of 0 and all those before it."""
    state = "struct<at:int,out:array<int>>"

    def inside(chunk: Column) -> Column:
        return F.aggregate(chunk, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out")).cast(state), lambda s, x: F.struct(
            combine(s["at"], x).alias("at"), F.concat(s["out"], F.array(s["at"])).alias("out")).cast(state))

    return let(chunks(values, inside), lambda parts: F.flatten(F.zip_with(
        parts, inside(F.transform(parts, lambda c: c["at"]))["out"], lambda c, first: F.transform(c["out"], lambda x: combine(first, x)))))


def located(text: Column, pattern: str) -> Column:
    """All matches with their places, in code points: an array of ``MATCH``.

    Places follow from the lengths of the matches and of what lies between them.
    """
    none = F.array().cast(f"array<{MATCH}>")

    def place(found: Column) -> Column:
        parts = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, value: F.struct(
            F.length(gap).alias("gap"), F.length(value).alias("length"), value.alias("value")))
        at = lambda p: before(F.transform(p, lambda x: x["gap"] + x["length"]), lambda s, x: s + x)
        return let(parts, lambda p: F.zip_with(p, at(p), lambda x, first: F.struct(
            (first + x["gap"]).alias("start"), (first + x["gap"] + x["length"]).alias("end"), x["value"].alias("value"))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(place(found)))


def valid(kind: str, value: Column) -> Column:
    """Whether a match of a format is what it looks like."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: let(F.ltrim(part, F.lit("0")), lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255"))))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def spans_of(kind: str, text: Column) -> Column:
    """Valid spans of one format."""
    order = F.lit(list(FORMATS).index(kind)).alias("order")
    right = F.filter(located(text, FORMATS[kind]), lambda m: valid(kind, m["value"]))
    return F.transform(right, lambda m: F.struct(
        m["start"].alias("start"), order, m["end"].alias("end"), F.lit(kind).alias("kind"))).cast(f"array<{SPAN}>")


def known_spans(text: Column) -> Column:
    """Sorted spans (``SPAN``) of all four formats in a text."""
    none = F.array().cast(f"array<{SPAN}>")
    signs = {"email": "@", "phone": "+"}  # without them there is nothing to look for
    return F.sort_array(F.concat(*(F.when(F.contains(text, F.lit(signs.get(kind, ""))), spans_of(kind, text)).otherwise(none) for kind in FORMATS)))


def announced_values(text: Column) -> Column:
    """Patterns and the places and texts of the values behind them."""
    def parts(m: Column) -> Column:
        return let(F.regexp_extract(m["value"], PATTERN, 0), lambda front: F.struct(
            (m["start"] + F.length(front)).alias("start"), F.lower(F.regexp_replace(front, r"""[\s"']+$""", "")).alias("pattern"),
            F.regexp_replace(F.substr(m["value"], F.length(front) + 1), "[.,;:!?)]+$", "").alias("value")))

    return F.when(text.rlike("[0-9@:=]"), F.transform(located(text, ANNOUNCED), parts))


def with_seeds(values: Column, known: Column) -> Column:
    """``values`` with their ends, and whether a known span overlaps each (``seed``).

    Both are put in one order, in which a value comes after the spans that start before its
    end. It overlaps one if the furthest end among these lies behind its start.
    """
    none = F.lit(None).cast("struct<start:int,pattern:string,value:string>")
    end = lambda v: v["start"] + F.length(v["value"])
    event = lambda at, order, reach, v: F.struct(at.alias("at"), F.lit(order).alias("order"), reach.alias("reach"), v.alias("v"))
    events = F.sort_array(F.concat(F.transform(values, lambda v: event(end(v), 0, F.lit(0), v)),
                                   F.transform(known, lambda k: event(k["start"], 1, k["end"], none))))
    marked = let(events, lambda all: F.zip_with(all, before(F.transform(all, lambda e: e["reach"]), F.greatest), lambda e, reach: F.struct(
        e["v"]["start"].alias("start"), e["at"].alias("end"), e["v"]["pattern"].alias("pattern"), e["v"]["value"].alias("value"),
        (reach > e["v"]["start"]).alias("seed"))))
    return F.filter(marked, lambda v: v["value"] != "")


def identifier(value: str) -> Column:
    """Whether a value looks like an identifier."""
    return F.col(value).rlike("[0-9]") & (F.length(value) >= 6)


def announcing_patterns(values: DataFrame) -> DataFrame:
    """The patterns that announce personal data, in column ``pattern``.

    ``values`` has a row for each announced value: ``pattern``, ``value``, and ``seed``, whether
    it has a known format. A pattern with enough seeds makes seeds for all patterns of the
    identifiers behind it, in the next round. Values that are no seeds speak against a
    pattern. Behind a label this leaves out identifiers, as they may be what it announces;
    common words meet so many numbers by chance that they get no such credit. Patterns are
    only ever added, so the rounds end.
    """
    edges = stored(values.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "patterns")
    trusted = 0
    while True:
        against = F.count_if(~F.col("seed") & ~(identifier("value") & F.col("pattern").rlike("[:=]$")))
        patterns = stored(edges.groupBy("pattern").agg(F.count_if("seed").alias("seeds"), against.alias("against")).filter(
            (F.col("seeds") >= SEEDS_LEAST) & (F.col("seeds") >= CONFIDENCE * (F.col("seeds") + F.col("against")))).select("pattern"), "announcing")
        before, trusted = trusted, patterns.count()
        if trusted == before:
            return patterns
        found = edges.filter(~F.col("seed") & identifier("value")).join(patterns, "pattern").select("value", F.lit(True).alias("found")).distinct()
        edges = stored(edges.join(found, "value", "left").select("pattern", "value", (F.col("seed") | F.coalesce("found", F.lit(False))).alias("seed")), "patterns")


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without ``text``, with its known spans (``known``) and all spans (``spans``).

    Both are arrays of ``SPAN``, sorted by start; places count code points and ends are
    exclusive. Null and empty texts have none. Spans found by a pattern have the kind
    ``IDENTIFIER`` and don't overlap known ones. ``df`` may hold repeated rows; columns named ``known`` and ``spans`` are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    others = [F.col(f"`{c}`") for c in df.columns if c not in (text, "known", "spans")]
    row, behind, new = unused(df, "row", "values", "new")
    found = stored(df.select(*others, known_spans(value).alias("known"), announced_values(value).alias(behind),
                             F.monotonically_increasing_id().alias(row)), "personal-data")
    values = stored(found.filter(F.size(behind) > 0).select(F.col(row).alias("row"), F.inline(with_seeds(F.col(behind), F.col("known")))), "announced-values")
    span = F.struct("start", F.lit(len(FORMATS)).alias("order"), "end", F.lit(IDENTIFIER).alias("kind")).cast(SPAN)
    added = values.filter(~F.col("seed") & identifier("value")).join(announcing_patterns(values), "pattern").groupBy(
        F.col("row").alias(row)).agg(F.collect_set(span).alias(new))
    spans = F.when(F.col(new).isNull(), F.col("known")).otherwise(F.sort_array(F.concat("known", new)))
    return found.join(added, row, "left").select(*others, "known", spans.alias("spans"))


def listed(spans: str) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping ones by the first."""
    reach = before(F.transform(spans, lambda s: s["end"]), F.greatest)  # where the text before each span is done
    placed = F.zip_with(spans, reach, lambda s, at: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), at.alias("at")))

    def part(own: Column) -> Column:
        first = F.get(own, F.lit(0))["at"]
        shown = F.substr(text, first + 1, F.greatest(F.array_max(F.transform(own, lambda s: s["start"])) - first, F.lit(0)))
        return let(F.struct(shown.alias("text"), first.alias("at")), lambda here: F.array_join(F.transform(own, lambda s: F.when(s["start"] < s["at"], "").otherwise(
            F.concat(F.substr(here["text"], s["at"] - here["at"] + 1, s["start"] - s["at"]), F.lit("<"), s["kind"], F.lit(">")))), ""))

    rest = F.substr(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1)
    return F.when(F.size(spans) > 0, F.concat(F.array_join(let(placed, lambda p: chunks(p, part)), ""), rest)).otherwise(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document.

    One row per document: ``doc_id``, a count for each format, ``base_sha256`` (digest of
    the list of known spans) and ``spans`` (the list of all spans).
    """
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FORMATS), F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))
