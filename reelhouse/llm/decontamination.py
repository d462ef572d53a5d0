"""Benchmark decontamination that sees through changed numbers and names.

Texts are reduced to templates: numbers, names and units of measure become
typed placeholders, all else is lower-cased without punctuation.  Whether a
word that opens a sentence is a name cannot be seen, so both readings are
tried, and the plain words too.  Windows of a document in any of these forms
are joined by hash with those of the benchmark items.  Each of the latter has
an anchor: its longest word that is no placeholder, and the word beside it.
Windows of a document without one can't match, so templates are only worked
out for texts that hold an anchor, and only windows around it are hashed.
Successive windows that match along one alignment form a run.  Runs that lie
within about an item's length count together, so words put in or left out do
not hide an item.  It is found when they cover it and fill its slots
consistently: a repeated value must be replaced by one and the same value.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import broadcast_up_to, stored, table

WINDOW = 8
SHORTEST_ITEM = 5
COVERED = 0.5
MOST_BITS = 1 << 27
BROADCAST_ROWS = 1_000_000
UNITS = ("mm cm m km in ft yd mi mg g kg lb lbs oz ml l cl s sec secs min mins h hr hrs ms second seconds minute minutes "
         "hour hours day days week weeks month months year years meter meters metre metres mile miles foot feet inch "
         "inches pound pounds gram grams liter liters litre litres dollar dollars cent cents euro euros percent degrees "
         "mph kmh usd eur w kw v hz").split()
NAME = r"(?<=[\p{Ll}\p{N},;:] )\p{Lu}\p{Ll}+"
NUMBER = r"\p{N}+(?:[.,:/]\p{N}+)*"
UNIT = r"(?<=\{number\} ?)(?:" + "|".join(UNITS) + r")(?![\p{L}\p{N}])"
OPENING = r"(?<![\p{L}\p{M}\p{N}}])\p{Lu}\p{Ll}+"
PUNCTUATION = r"[^\p{L}\p{M}\p{N}\s{}<]+"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _tokens(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\s+"), "")


def plain_tokens(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    return _tokens(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}\s]+", ""))


def token_forms(text: Column) -> Column:
    """The tokens of a text in three forms, position by position: ``plain``
    words in lower case; ``strict`` with ``{number}``, ``{name}`` and
    ``{unit}`` in place of such; and ``loose``, where capitalised words that
    open a sentence or a line are names too."""
    bare = F.regexp_replace(text, r"[{}<]", "")
    marked = F.lower(F.regexp_replace(F.regexp_replace(bare, NAME, "{name}"), OPENING, "<$0"))
    slots = F.regexp_replace(F.regexp_replace(F.regexp_replace(marked, NUMBER, "{number}"), UNIT, "{unit}"), PUNCTUATION, "")
    return _bind(slots, lambda clean: F.struct(
        plain_tokens(text).alias("plain"),
        _tokens(F.translate(clean, "<", "")).alias("strict"),
        _tokens(F.regexp_replace(clean, r"<\p{L}+", "{name}")).alias("loose")))


def window_hash(tokens: Column, start: Column, size: int) -> Column:
    """Hash of the ``size`` tokens from position ``start`` on."""
    return F.xxhash64(F.slice(tokens, start + 1, size))


def item_windows(items: DataFrame) -> DataFrame:
    """Windows of the benchmark: ``item``, ``windows`` (how many it has),
    ``size``, ``at``, ``hash``, ``word`` (the longest) and ``anchor`` (a hash),
    one for each form that differs.  Items shorter than a window are one.
    Windows of slots alone say nothing, so they count in plain words only."""
    sized = items.withColumn("size", F.least(F.lit(WINDOW), F.size("plain"))).withColumn(
        "form", F.explode(F.array("plain", "strict", "loose")))

    def window(start: Column, size: int) -> Column:
        def literal(at: Column) -> Column:
            return F.when((at >= start) & (at < start + size), F.get("form", at).contains("{") == F.lit(False))

        places = F.filter(F.sequence(start, start + size - 1), literal)
        at = F.array_max(F.transform(places, lambda at: F.struct(F.length(F.get("form", at)), at.alias("at"))))["at"]
        step = F.when(literal(at + 1), 1).when(literal(at - 1), -1).otherwise(0)
        word = F.get("form", at)
        return F.struct(start.alias("at"), window_hash(F.col("form"), start, size).alias("hash"), word.alias("word"),
                        F.xxhash64(word, step, F.get("form", at + step)).alias("anchor"))

    per_size = [sized.where(F.col("size") == size).select("item", "size", F.transform(
        F.sequence(F.lit(0), F.size("form") - size), lambda start: window(start, size)).alias("found"))
        for size in range(SHORTEST_ITEM, WINDOW + 1)]
    return reduce(DataFrame.unionByName, per_size).select(
        "item", "size", F.size("found").alias("windows"), F.inline("found")).where("word IS NOT NULL").distinct()


def bit_test(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test whether a value may be one of the column ``hash``.  It looks into
    a literal array of 64 bits per hash, ``MOST_BITS`` at most."""
    bits = min(MOST_BITS, 1 << max(12, (64 * hashes.count()).bit_length()))
    place = F.col("hash").bitwiseAND(bits - 1)
    rows = (hashes.groupBy(F.shiftright(place, 6).cast("int").alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")).collect())
    words = [0] * (bits // 64)
    for row in rows:
        words[row.word] = row.bits
    array = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")

    def may_match(value: Column) -> Column:
        place = value.bitwiseAND(bits - 1)
        return F.getbit(F.get(array, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1
    return may_match


def _runs(at: Column, shift: Column) -> Column:
    """Runs of successive window positions in the sorted array ``at``."""
    firsts = F.filter(at, lambda x: ~F.array_contains(at, x - 1))
    lasts = F.filter(at, lambda x: ~F.array_contains(at, x + 1))
    return F.zip_with(firsts, lasts, lambda first, last: F.struct(
        shift.alias("shift"), first.alias("first"), last.alias("last")))


def _filled(run: Column) -> Column:
    """A run with what its slots hold in the item and in the document.

    Words that open a sentence are compared when the item has them as names
    elsewhere.  A name next to another one in the document only may be part of
    a longer name, so it is not compared."""
    def longer(i: Column, step: int) -> Column:
        def named(tokens: str, at: Column) -> Column:
            return F.when(at >= 0, F.coalesce(F.get(tokens, at.cast("int")).contains("{name}"), F.lit(False))).otherwise(False)
        return named("forms", i + run["shift"] + step) & ~named("loose", i + step)

    def compared(i: Column) -> Column:
        slot = F.get("strict", i).contains("{") | (
            F.get("loose", i).contains("{name}") & F.array_contains("names", F.get("plain", i)))
        return slot & ~(F.get("loose", i).contains("{name}") & (longer(i, -1) | longer(i, 1)))

    def words(i: Column) -> Column:
        return F.struct(F.get("plain", i).alias("item"), F.get("words", (i + run["shift"]).cast("int")).alias("document"))

    tokens = F.sequence(run["first"], run["last"] + F.col("size") - 1)
    return F.struct((run["first"] - run["last"]).alias("order"),
                    F.exists(tokens, lambda i: ~words(i)["item"].eqNullSafe(words(i)["document"])).alias("altered"),
                    F.sequence(run["first"], run["last"]).alias("at"),
                    F.array_distinct(F.transform(F.filter(tokens, compared), words)).alias("pairs"))


def _consistent(runs: Column) -> Column:
    """Window positions ``at`` of the runs that fill the slots alike.  The
    longest come first; later ones must agree with them and add windows."""
    start = F.struct(F.lit(False).alias("altered"), F.array().cast("array<int>").alias("at"),
                     F.array().cast("array<struct<item:string,document:string>>").alias("pairs"))

    def add(found: Column, run: Column) -> Column:
        at, pairs = F.array_union(found["at"], run["at"]), F.array_union(found["pairs"], run["pairs"])
        agree = F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda pair: pair["item"])))
        return F.when(agree & (F.size(at) > F.size(found["at"])), F.struct(
            (found["altered"] | run["altered"]).alias("altered"), at.alias("at"), pairs.alias("pairs"))).otherwise(found)

    return F.aggregate(runs, start, add)


def short_item_lines(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Items of fewer than ``SHORTEST_ITEM`` words, which are too common to
    look for within sentences, where they make up a whole line."""
    short = items.where(F.size("plain").between(1, SHORTEST_ITEM - 1)).select("item", F.array_join("plain", " ").alias("line"))
    if short.isEmpty():
        return short.select(F.lit(None).alias("id"), "item").limit(0)
    lines = rows.select("id", F.explode(F.split("text", r"[\r\n]+")).alias("line"))
    return lines.select("id", F.array_join(plain_tokens(F.col("line")), " ").alias("line")).join(
        broadcast_up_to(short, BROADCAST_ROWS), "line").select("id", "item").distinct()


def find_leaks(documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", covered: float = COVERED) -> DataFrame:
    """One row per document and benchmark item found in it: ``coverage`` (share
    of the item's windows, at the best place) and ``altered`` (whether
    slots hold other values than the item's).

    Items of fewer than ``SHORTEST_ITEM`` words count as whole lines only.
    Different texts under one id, of items or documents, are searched apart; the
    best match counts.  NULL ids and texts are in no row."""
    def keyed(rows: DataFrame, key: str, text: str, name: str) -> DataFrame:
        return rows.select(F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text")).alias(name),
                           F.col(text).alias("text")).where(f"{name}.id IS NOT NULL AND text IS NOT NULL")

    items = stored(keyed(benchmark, item_column, item_text_column, "item").dropDuplicates(["item"])
                   .select("item", token_forms(F.col("text")).alias("forms")).select("item", "forms.*"), "benchmark-templates")
    windows = stored(item_windows(items), "benchmark-windows")
    sizes = [row.size_ for row in windows.select(F.col("size").alias("size_")).distinct().collect()] or [WINDOW]
    may_match = bit_test(windows.select("hash"))
    may_be_word = bit_test(windows.select(F.xxhash64("word").alias("hash")).distinct())
    shortest = windows.agg(F.min(F.length("word"))).first()[0] or 0
    may_be_anchor = bit_test(windows.select(F.col("anchor").alias("hash")).distinct())

    def starts(anchors: Column, tokens: Column, size: int) -> Column:
        """Where the windows that hold an anchor start."""
        around = F.transform(anchors, lambda at: F.sequence(F.greatest(at - size + 1, F.lit(0)), F.least(at, F.size(tokens) - size)))
        return F.when(F.size(tokens) >= size, F.array_distinct(F.flatten(around))).otherwise(F.array().cast("array<int>"))

    def anchors(tokens: Column) -> Column:
        """Positions of words that stand as an anchor has them."""
        words = F.array_compact(F.transform(tokens, lambda token, at: F.when(
            (F.length(token) >= shortest) & may_be_word(F.xxhash64(token)), at)))
        steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
        return F.filter(words, lambda at: F.exists(steps, lambda step: F.when(at + step >= 0, may_be_anchor(
            F.xxhash64(F.get(tokens, at), step, F.get(tokens, at + step)))).otherwise(False)))

    def hits(forms: Column, anchored: Column) -> Column:
        found = [_bind(starts(anchored, forms["plain"], size), lambda places: F.concat(*[F.filter(
            F.transform(places, lambda at: F.struct(at.alias("at"), window_hash(forms[form], at, size).alias("hash"))),
            lambda hit: may_match(hit["hash"])) for form in ("plain", "strict", "loose")])) for size in sizes]
        return F.array_distinct(F.concat(*found))

    rows = keyed(documents, id_column, text_column, "id")
    # Templates are only worked out for texts that hold an anchor.
    matching = _bind(_bind(plain_tokens(F.col("text")), anchors), lambda anchored: F.when(
        F.size(anchored) > 0, _bind(token_forms(F.col("text")), lambda forms: hits(forms, anchored))))
    found = rows.select("id", F.explode(matching).alias("hit")).select(
        "id", F.col("hit.at").alias("doc_at"), "hit.hash")
    runs = (found.join(broadcast_up_to(windows, BROADCAST_ROWS), "hash")
            .groupBy("id", "item", (F.col("doc_at") - F.col("at")).alias("shift"))
            .agg(F.sort_array(F.collect_set("at")).alias("at"), F.first("windows").alias("windows"),
                 F.first("size").alias("size"))
            .select("id", "item", "windows", "size", F.explode(_runs(F.col("at"), F.col("shift"))).alias("run")))
    length = F.col("windows") + F.col("size") - 1
    place = F.floor(F.col("run.shift") / length)
    passages = stored(runs.withColumn("place", F.explode(F.array(place, place - 1)))
                      .groupBy("id", "item", "place", "windows", "size").agg(F.collect_set("run").alias("runs"))
                      .where(F.aggregate("runs", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
                             >= covered * F.col("windows")), "passages")

    spoken = rows.join(broadcast_up_to(passages.select("id").distinct(), BROADCAST_ROWS), "id").select(
        "id", token_forms(F.col("text")).alias("forms")).select(
        "id", F.col("forms.plain").alias("words"), F.col("forms.loose").alias("forms"))
    names = F.transform(F.filter(F.arrays_zip("plain", "strict"), lambda token: token["strict"].contains("{name}")),
                        lambda token: token["plain"])
    matched = passages.join(spoken, "id").join(items.withColumn("names", names), "item").select(
        "id", "item", "windows", _consistent(F.sort_array(F.transform("runs", _filled))).alias("matched"))
    coverage = F.size("matched.at") / F.col("windows")
    leaks = matched.where(coverage >= covered).select("id", "item", coverage.alias("coverage"), "matched.altered").unionByName(
        short_item_lines(rows, items).select("id", "item", F.lit(1.0).alias("coverage"), F.lit(False).alias("altered")))
    return leaks.groupBy(F.col("id.id").alias(id_column), F.col("item.id").alias(item_column)).agg(
        F.max("coverage").alias("coverage"), F.min("altered").alias("altered"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
