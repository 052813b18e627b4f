"""Find and remove personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  A
removed address can still be told from what stands around it, so the corpus is asked
which words reveal which entity: how much of the information that names the entity
does a word carry?  It is the word's pointwise mutual information with the entity, as a
share of the entity's own information content.  All words of the documents that hold
the entity are asked, wherever they stand.

Any rare word of a single document would seem to reveal what that document holds, so the
share counts as far as it is confirmed: by other documents that hold both and are no
copies, or by other passages of one document that have both side by side.  Each of them
would hold the entity by chance as often as any document does.  Words above the threshold
are removed from the documents that hold the entity, those just below are generalised to
a shape.

Everything is built from DataFrame functions.  A null text is empty and has no spans.
Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.staging import stage
from meterline.llm.words import WORD

#: Patterns by kind.  They start only where a run of the first characters starts or the last match
#: ended, and possessive repeats never step back, so long runs of characters cost no more than others.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this string has no match, which is quick to see.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: Characters on each side of an entity that make a passage, where one document has it several times.
NEAR = 60
#: Copies agree in one of so many bands of so many least hashes.
BANDS, BAND_HASHES = 16, 4
#: Shares of the entity's information from which a word is removed, or generalised.
REMOVE, GENERALISE = 0.9, 0.8
#: Numbers in a block of a running total, and characters in a piece of a text.
RUN, CHUNK = 256, 1024
SPAN = "struct<start: long, kind: string, end: long, value: string>"


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit counts double."""
    size = F.length(digits)

    def worth(i: Column) -> Column:
        digit = F.substr(digits, size - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.transform(F.sequence(F.lit(0), size - 1), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(numbers: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each number, what ``step`` makes of all numbers before it, from 0.

    Arrays grow by copying, so each block of numbers gets an array of its own: a list of
    100,000 numbers costs little more for each than a short one.
    """
    zero = F.lit(0).cast("long")

    def before(items: Column, start: Column) -> Column:
        begin = F.struct(start.alias("now"), F.array().cast("array<long>").alias("seen"))
        add = lambda state, x: F.struct(step(state["now"], x).alias("now"), F.concat(state["seen"], F.array(state["now"])).alias("seen"))
        return F.aggregate(items, begin, add, lambda state: state["seen"])

    def by_block(items: Column) -> Column:
        last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / RUN).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * RUN + 1, F.lit(RUN)))
        return _let(blocks, lambda b: F.flatten(F.zip_with(b, before(F.transform(b, lambda one: F.aggregate(one, zero, step)), zero), before)))

    return _let(numbers, by_block)


def _chunks(text: Column | str) -> Column:
    """The text in pieces of equal length, so that a passage is found without counting from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def _between(chunks: Column, start: Column, end: Column) -> Column:
    first, last = F.floor(start / CHUNK).cast("int"), F.floor(end / CHUNK).cast("int")
    near = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return F.substr(near, (start - first * CHUNK + 1).cast("int"), (end - start).cast("int"))


def spans_of(text: Column, kind: str, pattern: Column, matches: Column) -> Column:
    """Start, kind, end and value of each match, given all matches: what lies between them gives their places."""

    def placed(pairs: Column) -> Column:
        sizes = F.transform(pairs, lambda p: (p["gap"] + F.length(p["value"])).cast("long"))

        def span(pair: Column, at: Column) -> Column:
            start = at + pair["gap"]
            return F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(pair["value"])).alias("end"), pair["value"].alias("value"))

        return F.zip_with(pairs, running(sizes, lambda a, b: a + b), span)

    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    pairs = F.zip_with(gaps, matches, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    return F.when(F.size(matches) > 0, _let(pairs, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_entities(documents: DataFrame) -> DataFrame:
    """The documents with ``entities``: valid matches of all patterns, by start and then in the order of the patterns."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    matched = documents.select("*", *[
        (F.when(F.contains(text, F.lit(NEEDS[kind])), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none) if kind in NEEDS else F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias(f"_{kind}")
        for kind, pattern in PATTERNS.items()
    ])
    valid = lambda kind: lambda value: _valid(kind, value)
    valid_span = lambda kind: lambda span: _valid(kind, span["value"])
    found = []
    for kind, pattern in PATTERNS.items():
        # A card pattern matches any number, so most texts with matches have no valid one.
        values = F.col(f"_{kind}")
        checked = F.when(F.exists(values, valid(kind)), values).otherwise(none)
        spans = spans_of(text, kind, F.lit(pattern), checked)
        found.append(F.filter(spans, valid_span(kind)))
    place = lambda s: F.array_position(F.array(*[F.lit(k) for k in PATTERNS]), s["kind"])
    ordered = F.array_sort(F.concat(*found), lambda a, b: F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(place(a) - place(b))).cast("int"))
    return matched.withColumn("entities", ordered).drop(*[f"_{kind}" for kind in PATTERNS])


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def origins(texts: DataFrame) -> DataFrame:
    """key and ``origin``, which exact and near copies share; ``texts`` has one row per key, with its text.

    Texts are compared by the least hashes of their runs of three words.
    """
    follow = lambda a, b: F.xxhash64(a, b)
    rest = lambda column, start: F.slice(column, F.lit(start), F.size(column))
    words = texts.select("key", _words("text").alias("words"))
    runs = words.select("key", F.explode(F.zip_with(F.zip_with("words", rest("words", 2), follow), rest("words", 3), follow)).alias("run"))
    least = [F.min(F.col("run").bitwiseXOR(F.xxhash64(F.lit(k)))).alias(f"_{k}") for k in range(BANDS * BAND_HASHES)]
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"_{k}" for k in range(b * BAND_HASHES, (b + 1) * BAND_HASHES)]) for b in range(BANDS)])
    placed = stage(runs.groupBy("key").agg(*least).select("key", F.explode(bands).alias("band")), "text-bands")
    shared = placed.groupBy("band").agg(F.min("key").alias("origin"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return placed.join(shared, "band").groupBy("key").agg(F.min("origin").alias("origin"))


def _passages(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """group, term, and the most passages of one text in which the term stands beside the same value of the group.

    ``repeated`` holds key, value and group of what one text mentions more than once.
    """
    edge = r"[^\x20\x09-\x0D]*"

    # A passage ends at the next mention, so that no word counts for two; a word at its edge may be cut off.
    def sides(chunks: Column, e: Column) -> Column:
        before = _between(chunks, F.greatest(e["start"] - NEAR, F.lit(0)), e["start"])
        before = F.regexp_replace(F.when(e["start"] <= NEAR, before).otherwise(F.regexp_replace(before, "^" + edge, "")), edge + "$", "")
        after = F.call_function("substring_index", _between(chunks, e["end"], e["end"] + NEAR), e["value"], F.lit(1))
        after = F.regexp_replace(after, f"^{edge}|{edge}$", "")
        return F.struct(e["value"].alias("value"), F.array(F.call_function("substring_index", before, e["value"], F.lit(-1)), after).alias("sides"))

    mentions = texts.join(repeated.select("key").distinct(), "key", "left_semi").select("key", F.explode(_let(_chunks("text"), lambda chunks: F.transform("entities", lambda e: sides(chunks, e)))).alias("m"))
    beside = mentions.select("key", "m.value", F.posexplode("m.sides").alias("side", "passage")).join(repeated, ["key", "value"]).distinct()
    counted = beside.select("key", "group", "value", "side", F.explode(F.array_distinct(_words("passage"))).alias("term")).groupBy("key", "group", "value", "side", "term").agg(F.count("*").alias("n"))
    return counted.groupBy("group", "term").agg(F.max("n").alias("passages"))


def revealing_terms(documents: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which words reveal which entities, and the confirmed share of an entity's information that a word carries.

    ``texts`` has one row per text that holds entities: key, text, entities and copies.
    Entities that the same texts hold agree in all counts and form a group.  Returns the
    groups (value, group) and their words (group, term, share).
    """
    total = F.greatest(F.lit(float(documents.count())), F.lit(2.0))
    held = texts.select("key", "copies", F.explode("entities").alias("e")).groupBy("key", F.col("e.value").alias("value")).agg(F.first("copies").alias("copies"), F.count("*").alias("mentions"))
    own_texts = F.xxhash64(F.bit_xor("key"), F.bit_xor(F.xxhash64("key")), F.count("*"))
    # What one text says once has nothing to confirm it: its words would all get a share of zero.
    values = held.groupBy("value").agg(own_texts.alias("group"), F.sum("copies").alias("n_value"), F.count("*").alias("n_texts"), F.max("mentions").alias("most")).filter("n_texts > 1 OR most > 1")
    held = stage(held.join(values, "value"), "entity-values")
    places = held.groupBy("group", "key").agg(F.first("n_value").alias("n_value"), F.first("n_texts").alias("n_texts"), F.first("copies").alias("copies"))
    origin = origins(texts.join(places.filter("n_texts > 1").select("key").distinct(), "key", "left_semi"))
    words = texts.select("key", F.array_distinct(_words("text")).alias("words"))
    pairs = places.join(origin, "key", "left").join(words, "key").select("group", "n_value", "copies", F.coalesce("origin", "key").alias("origin"), F.explode("words").alias("term"))
    by_origin = pairs.groupBy("group", "n_value", "term", "origin").agg(F.sum("copies").alias("n_both"))
    both = by_origin.groupBy("group", "n_value", "term").agg(F.sum("n_both").alias("n_both"), F.count("*").alias("origins"))
    passages = _passages(texts, held.filter("mentions > 1").select("key", "value", "group"))
    support = F.greatest("origins", F.coalesce("passages", F.lit(1)))
    both = stage(both.join(passages, ["group", "term"], "left").withColumn("support", support).filter("support > 1").drop("origins", "passages"), "confirmed-terms")
    # Words are counted before any join: frequent ones become a row in each task, however many of them reveal something.
    with_term = documents.select(F.explode(F.array_distinct(_words(F.coalesce("text", F.lit(""))))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    information = F.greatest(F.log(total / F.col("n_value")), F.lit(1e-9))
    share = F.log(F.col("n_both") * total / (F.col("n_term") * F.col("n_value"))) / information
    confirmed = 1 - F.pow(F.col("n_value") / total, F.col("support") - 1)
    shares = both.join(with_term, "term").select("group", "term", (share * confirmed).alias("share")).filter(F.col("share") >= GENERALISE)
    return held.select("value", "group").distinct(), shares


def _key(text: str) -> Column:
    """Tells apart the texts of documents that share a doc_id or have none."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _apart(spans: Column, entities: Column) -> Column:
    """The spans that overlap no entity; both are in order of their places."""
    marked = lambda column, own: F.transform(column, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(own).alias("own"), s.alias("span")))
    every = F.sort_array(F.concat(marked(spans, 1), marked(entities, 0)))
    latest = lambda items: running(F.transform(items, lambda s: F.when(s["own"] == 0, s["end"]).otherwise(F.lit(0))), lambda a, b: F.greatest(a, b))
    # Seen from the end, the nearest entity is the one with the largest negated start.
    far = F.lit(1 << 60)
    nearest = lambda items: F.reverse(running(F.transform(F.reverse(items), lambda s: F.when(s["own"] == 0, far - s["start"]).otherwise(F.lit(0))), lambda a, b: F.greatest(a, b)))

    def free(items: Column) -> Column:
        clear = F.zip_with(F.zip_with(items, latest(items), lambda s, end: F.struct(s["own"].alias("own"), s["end"].alias("end"), (end <= s["start"]).alias("clear"), s["span"].alias("span"))), nearest(items),
                           lambda s, left: F.when((s["own"] == 1) & s["clear"] & (far - left >= s["end"]), s["span"]))
        return F.array_compact(clear)

    return _let(every, free)


def _locate(documents: DataFrame) -> DataFrame:
    """What ``find_personal_data`` returns, with the key of each document's text."""
    found = find_entities(documents.select("doc_id", "text"))
    # Few documents hold an entity; only their texts are kept for the terms.
    holders = stage(found.select("doc_id", _key("text").alias("key"), F.when(F.size("entities") > 0, F.coalesce("text", F.lit(""))).alias("text"), "entities"), "entities")
    texts = stage(holders.filter(F.size("entities") > 0).groupBy("key").agg(F.first("text").alias("text"), F.first("entities").alias("entities"), F.count("*").alias("copies")), "entity-texts")
    groups, terms = revealing_terms(documents, texts)
    by_group = terms.groupBy("group").agg(F.collect_set(F.when(F.col("share") >= REMOVE, F.col("term"))).alias("remove"), F.collect_set(F.when(F.col("share") < REMOVE, F.col("term"))).alias("shape"))
    values = texts.select("key", F.explode(F.array_distinct(F.transform("entities", lambda e: e["value"]))).alias("value"))
    own = values.join(groups, "value").select("key", "group").distinct().join(by_group, "group").groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("remove"))).alias("remove"), F.array_distinct(F.flatten(F.collect_list("shape"))).alias("shape"))
    present = lambda column: F.array_intersect(column, _words("text")).alias(column)
    own = texts.join(own, "key").select("key", "text", "entities", present("remove"), present("shape")).withColumn("shape", F.array_except("shape", "remove"))

    def words(column: str, kind: str) -> Column:
        quoted = F.transform(column, lambda t: F.regexp_replace(t, r"([^\p{L}\p{N}])", r"\\$1"))
        pattern = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![^\x20\x09-\x0D])"))
        spans = spans_of(F.col("text"), kind, pattern, F.regexp_extract_all("text", pattern, F.lit(0)))
        return F.when(F.size(column) > 0, _apart(spans, F.col("entities"))).otherwise(F.array().cast(f"array<{SPAN}>"))

    marked = own.select("key", F.concat(words("remove", "term"), words("shape", "shape")).alias("terms"))
    none = F.array().cast(f"array<{SPAN}>")
    return holders.select("doc_id", "key", "entities").join(marked, "key", "left").select("doc_id", "key", "entities", F.coalesce("terms", none).alias("terms"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, ``entities``, and ``terms``: spans of revealing words, of kind ``term`` (to remove) or ``shape`` (to generalise)."""
    return _locate(documents).drop("key")


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, or by its shape; where spans overlap, the first one stands for both."""

    def tag(span: Column) -> Column:
        shape = F.regexp_replace(F.regexp_replace(span["value"], r"\p{L}+", "x"), r"\p{N}+", "0")
        return F.when(span["kind"] == "term", F.lit("[removed]")).when(span["kind"] == "shape", shape).otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))

    def rebuilt(chunks: Column) -> Column:
        until = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        pieces = F.zip_with(spans, until, lambda s, at: F.when(s["start"] < at, "").otherwise(F.concat(_between(chunks, at, s["start"]), tag(s))))
        last = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0).cast("long"))
        rest = _between(chunks, last, F.length(text).cast("long"))
        return F.array_join(F.concat(pieces, F.array(rest)), "")

    return _let(_chunks(text), rebuilt)


def sanitise(documents: DataFrame) -> DataFrame:
    """The documents with each entity replaced by its kind in brackets, and revealing words removed or generalised."""
    found = _locate(documents).filter((F.size("entities") > 0) | (F.size("terms") > 0)).dropDuplicates(["doc_id", "key"])
    spans = found.select(F.col("doc_id").alias("_doc"), F.col("key").alias("_key"), F.sort_array(F.concat("entities", "terms")).alias("_spans"))
    joined = documents.join(spans, F.col("doc_id").eqNullSafe(F.col("_doc")) & (_key("text") == F.col("_key")), "left")
    clean = F.when(F.col("_spans").isNotNull(), replace_spans(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    return joined.withColumn("text", clean).select(*documents.columns)


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


__all__ = ["PATTERNS", "describe", "find_entities", "find_personal_data", "replace_spans", "revealing_terms", "sanitise"]
